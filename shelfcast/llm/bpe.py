"""Byte-pair encoding and decoding with a vocabulary file in the ``tokenizers`` format.

Each task splits its texts into chunks at the start of whitespace runs, encodes each distinct chunk
once, and reuses the ids for every occurrence. The vocabulary (a few MB) is serialized with the
task closure.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.llm.arrays import (
    factorize,
    from_lists,
    list_lengths,
    counts_to_offsets,
    to_lists,
)
from shelfcast.llm.merging import MergeTable
from shelfcast.llm.text import (
    SPACE,
    limit_arrow_batch_size,
    release_memory,
    row_slices,
    to_binary,
    utf8_bytes,
    whole_text,
)
from shelfcast.schemas import INT, STRING, build_schema

IDS = ArrayType(INT)

# Default byte-level pre-tokenization pattern, used unless the vocabulary file specifies another.
_BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_UNSUPPORTED_IN_MODEL = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_IN_TOKEN = ("single_word", "lstrip", "rstrip", "normalized")

# Larger slices benefit more from chunk deduplication.
_SLICE_BYTES = 2**22
# A lone surrogate never occurs in valid text, and no normalizer modifies it.
_SEPARATOR = "\ud800"


def vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A byte-level BPE vocabulary with an optional end-of-word suffix.

    Encoding adds no tokens and does not truncate or pad. Special tokens found in the text map to
    their ids. Raises ValueError if the file requires any other unsupported feature.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _check_supported(config)
        model = config["model"]
        added_tokens = config["added_tokens"]
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        ids = model["vocab"] | self.special_ids
        self.size = max(ids.values()) + 1

        self._normalizers = [
            _normalizer(step) for step in _flatten_steps(config["normalizer"])
        ]
        self._word = regex.compile(
            _word_pattern(_flatten_steps(config["pre_tokenizer"]))
        )
        minimal_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._exact_normalizer = tokenizers.Tokenizer.from_str(
            json.dumps(minimal_config)
        ).normalizer
        self._exact_splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(self._word.pattern), "removed", invert=True
        )
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        alphabet = _byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids = np.array([ids[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [ids[char + suffix] for char in alphabet], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], self.size
        )

        self._spells_bytes = config["decoder"] is not None
        self.is_lossless = self._spells_bytes and not self._normalizers and not suffix
        self._spellings = self._spell(ids, alphabet)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        data, text_offsets = utf8_bytes(texts)
        chunk_offsets = _chunk_offsets(data, text_offsets)
        chunks, indices = factorize(to_binary(data, chunk_offsets))
        encoded = self._encode_chunks(chunks.cast(pa.string()).to_pylist())
        return _concat_lists(
            encoded.take(indices), np.searchsorted(chunk_offsets, text_offsets)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids, treating null lists as empty and skipping null or unknown ids.

        If the vocabulary file has no decoder, the raw token strings are joined with spaces.
        """
        offsets = counts_to_offsets(list_lengths(ids))
        values = pc.list_flatten(ids).fill_null(-1).to_numpy()
        values = np.where((values < 0) | (values > self.size), self.size, values)
        data, token_offsets = utf8_bytes(self._spellings.take(values))
        text_bytes = to_binary(data, token_offsets[offsets])
        if self._spells_bytes:
            return pa.array(
                [raw.decode(errors="replace") for raw in text_bytes.tolist()],
                pa.string(),
            )
        return pc.binary_slice(text_bytes, 0, -1).cast(pa.string())

    def _spell(self, ids: dict[str, int], alphabet: list[str]) -> pa.Array:
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        token_bytes = [b""] * (self.size + 1)
        for token, token_id in ids.items():
            if not self._spells_bytes:
                token_bytes[token_id] = f"{token} ".encode()
            elif token in self.special_ids:
                token_bytes[token_id] = token.encode()
            else:
                token_bytes[token_id] = bytes(map(char_to_byte.__getitem__, token))
        return pa.array(token_bytes, pa.large_binary())

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        """Split chunks on special tokens and encode the segments between them independently."""
        if not self._special.search(_SEPARATOR.join(chunks)):
            return self._encode_plain(chunks)
        split_chunks = [self._special.split(chunk) for chunk in chunks]
        segments = list(chain.from_iterable(split_chunks))
        special_rows = {
            token: len(segments) + row for row, token in enumerate(self.special_ids)
        }
        specials = pa.array(
            [[i] for i in self.special_ids.values()], pa.list_(pa.int32())
        )
        encoded = pa.concat_arrays([self._encode_plain(segments), specials])
        indices = [
            special_rows.get(segment, row) for row, segment in enumerate(segments)
        ]
        return _concat_lists(
            encoded.take(indices), counts_to_offsets(list(map(len, split_chunks)))
        )

    def _split_words(self, chunks: list[str]) -> Iterator[list[str]]:
        """Normalize each chunk and pre-tokenize it into words.

        Libraries disagree on characters added after Unicode 3.2, so chunks containing any fall
        back to ``tokenizers``, which is several times slower per chunk.
        """
        text = _SEPARATOR.join(chunks)
        newer_chars = {
            c for c in set(text) if unicodedata.ucd_3_2_0.category(c) == "Cn"
        }
        for normalize in self._normalizers:
            text = normalize(text)
        for chunk, normalized in zip(chunks, text.split(_SEPARATOR)):
            if not newer_chars or newer_chars.isdisjoint(chunk):
                yield self._word.findall(normalized)
            else:
                exact = (
                    self._exact_normalizer.normalize_str(chunk)
                    if self._normalizers
                    else chunk
                )
                yield [word for word, _ in self._exact_splitter.pre_tokenize_str(exact)]

    def _encode_plain(self, chunks: list[str]) -> pa.ListArray:
        words, chunk_offsets = [], [0]
        for chunk_words in self._split_words(chunks):
            words += chunk_words
            chunk_offsets.append(len(words))
        unique_words, indices = factorize(pa.array(words, pa.string()))
        data, offsets = utf8_bytes(unique_words)
        ids = self._byte_ids[data]
        ids[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        merged = to_lists(*self._merges.apply(ids, offsets))
        return _concat_lists(merged.take(indices), np.array(chunk_offsets))


def encode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Tokenize ``docs_df`` (doc_id, text) into ``doc_id`` and ``ids`` without a shuffle.

    Null or empty texts produce no tokens. Null and duplicate document ids pass through. Setting
    ``decode`` adds a ``decoded`` column, avoiding a second Python round trip via ``decode_ids``.
    """
    texts_df = docs_df.select("doc_id", whole_text("text").alias("text"))
    schema = build_schema(doc_id=texts_df.schema["doc_id"].dataType, ids=IDS)
    if decode:
        schema = build_schema(schema, decoded=STRING)
    arrow_schema = to_arrow_schema(schema)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch["text"], _SLICE_BYTES):
                ids = vocabulary.encode(batch["text"][rows])
                decoded = [vocabulary.decode(ids)] if decode else []
                yield pa.record_batch(
                    [batch["doc_id"][rows], ids, *decoded], arrow_schema
                )
        release_memory()

    limit_arrow_batch_size()
    return texts_df.mapInArrow(encode_batches, schema)


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id arrays to text using ``Vocabulary.decode``."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return arrow_udf(decode, STRING)(ids)


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each group delimited by ``group_offsets``."""
    values, offsets = from_lists(lists)
    return to_lists(values, offsets[group_offsets])


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or newlines that start a whitespace run.

    Neither words nor normalization cross these boundaries. A boundary is skipped if the preceding
    character might be whitespace; all non-ASCII whitespace starts with 0xC2 or 0xE1 to 0xE3.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == SPACE) | (data[1:] == ord("\n"))) & (
        data[:-1] > SPACE
    )
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(256))
    return [c if c.isprintable() and c != " " else next(substitutes) for c in chars]


def _flatten_steps(config: dict | None) -> list[dict]:
    if config is None or config["type"] != "Sequence":
        return [config] if config else []
    children = config.get("normalizers", []) + config.get("pretokenizers", [])
    return [step for child in children for step in _flatten_steps(child)]


def _lower_case(text: str) -> str:
    """Lowercase each character independently, bypassing the Greek final sigma rule."""
    return text.replace("Σ", "σ").lower()


def _normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        return _lower_case
    if step == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
        return lambda text: regex.sub(r"\s{2,}|[^\S ]", " ", text)
    raise ValueError(f"unsupported normalizer: {step}")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_WORDS
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.search(
            r"\s", "".join(regex.findall(pattern, "a 1 . a\n1\n.\n \n"))
        ):
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = [key for key in _UNSUPPORTED_IN_MODEL if model.get(key)]
    unsupported += [
        key
        for key in _UNSUPPORTED_IN_TOKEN
        if any(token[key] for token in added_tokens)
    ]
    if model["type"] != "BPE":
        unsupported.append(f"{model['type']} model")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"{config['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(f"unsupported vocabulary: {', '.join(unsupported)}")
