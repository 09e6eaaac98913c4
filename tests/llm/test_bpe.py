"""Test that token IDs and decoded texts match the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import merging, queries
from shelfcast.llm.bpe import Vocabulary, decode_ids, encode_documents, vocabulary_path
from shelfcast.llm.inputs import BYTE_VOCABULARY, WORD_VOCABULARY
from tests.llm import corpus

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "'s",
    "'LL",
    *" \n\t\x1c\x85\xa0\u2003\u3000aΣ1.\u0301\u1abf",
]
text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
).map("".join)


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def both(request) -> tuple[Vocabulary, Tokenizer]:
    path = vocabulary_path(request.param)
    return Vocabulary(path), Tokenizer.from_file(path)


def assert_same_as_library(
    tokenizer_pair: tuple[Vocabulary, Tokenizer], texts: list[str]
) -> None:
    vocabulary, reference = tokenizer_pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.tolist() == expected
    decoded = [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]
    assert vocabulary.decode(ids).tolist() == decoded
    assert decoded == texts or not vocabulary.is_lossless


@settings(deadline=None, derandomize=True, max_examples=80)
@given(st.lists(text_strategy, max_size=8))
def test_encode_and_decode_match_reference(both, texts):
    assert_same_as_library(both, texts)


def test_merges_match_reference_around_short_word_threshold(both):
    lengths = (
        merging.SHORT_WORD - 1,
        merging.SHORT_WORD,
        merging.SHORT_WORD + 1,
        20_000,
    )
    assert_same_as_library(
        both,
        [(pattern * n)[:n] for n in lengths for pattern in ("a", "thein", "=", " ")],
    )


def test_decode_skips_unknown_and_null_ids(both):
    id_lists = pa.array(
        [None, [], [-1, 10**6, None], [10**6, 500]], pa.list_(pa.int32())
    )
    assert both[0].decode(id_lists).tolist() == ["", "", "", both[1].decode([500])]


def test_rejects_vocabulary_with_unsupported_normalizer(tmp_path):
    config = json.loads(Path(vocabulary_path(WORD_VOCABULARY)).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "Nmt"}})
    )
    with pytest.raises(ValueError, match="Nmt"):
        Vocabulary(str(tmp_path / "other.json"))


def test_encoded_documents_round_trip(spark):
    vocabulary = Vocabulary(vocabulary_path(BYTE_VOCABULARY))
    docs = corpus.with_clashing_columns(
        corpus.make_documents_df(spark, corpus.EDGE_CASE_TEXTS)
    )
    decoded = encode_documents(docs, vocabulary).select(
        "doc_id", decode_ids("ids", vocabulary)
    )
    assert [text for _, text in sorted(decoded.collect())] == [
        t or "" for t in corpus.EDGE_CASE_TEXTS
    ]


def test_token_digests_match_reference_on_input_documents(spark, data_dir):
    reference = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    docs = corpus.read_input_table(data_dir, "documents").to_pydict()
    encodings = reference.encode_batch(
        [t or "" for t in docs["text"]], add_special_tokens=False
    )

    def compute_digests(ids: list[int]) -> list[str]:
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]

    expected = [
        (doc_id, len(enc.ids), *compute_digests(enc.ids))
        for doc_id, enc in zip(docs["doc_id"], encodings)
    ]
    assert sorted(queries.token_digests(spark, data_dir).collect()) == sorted(expected)
