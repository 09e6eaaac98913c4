"""A hierarchical Pitman-Yor bigram language model over a corpus's full vocabulary (Teh, 2006).

In the Chinese restaurant franchise representation, each context word has a restaurant whose
customers are the words that follow it. Each table is in turn a customer of one shared parent
restaurant, whose base distribution is uniform over the known tokens plus one unknown token. Gibbs
sampling alternates between the two levels, and predictions are averaged over the final samples.

Nothing is pruned, and only the codes of the most frequent words are broadcast. To limit skew, pairs
are sharded by both words, so a frequent context spreads over all shards. Keys are deduplicated
before each shuffle, so even the most frequent word or pair is sent only once per sender.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shelfcast.llm.arrays import factorize, counts_to_offsets, reduce_rows
from shelfcast.llm.parcels import (
    MESSAGES,
    Inbox,
    ShardedKeys,
    filter_by_topic,
    deliver,
    keep,
    key_hashes,
    lookup_values,
    emit_totals,
    collect_totals,
    unpack,
)
from shelfcast.llm.seating import PitmanYorParams
from shelfcast.llm.staging import scratch_tables, materialize
from shelfcast.llm.text import (
    row_bytes,
    row_slices,
    split_words,
    text_slices,
    whole_text,
)
from shelfcast.schemas import BIGINT, DOUBLE, build_schema

SCORES = build_schema(
    doc_id=BIGINT, n_tokens=BIGINT, n_known=BIGINT, base_score=DOUBLE, score=DOUBLE
)

# End-of-text token, also used as the context of each text's first word.
_END = 0
# Additive smoothing constant for the unigram baseline.
_BASE_SMOOTHING = 0.1
# Sampled values are quantized to integers for the shuffle, with this log-space floor and step.
_LOG_FLOOR, _LOG_STEP = -128, 2**-13


@dataclass(frozen=True)
class LanguageModelSettings:
    """Training settings. ``burn_in`` sweeps are discarded and the next ``n_samples`` averaged.

    By default, each level's discount is estimated from the number of n-grams seen once and twice
    (Ney et al., 1994). The last two settings only limit memory use and shuffle size: a task
    processes ``shard_bytes`` of text at a time, and the ``n_short_codes`` most frequent words are
    encoded as ranks instead of hashes.
    """

    burn_in: int = 2
    n_samples: int = 3
    discount: float | None = None
    strength: float = 10.0
    seed: int = 0
    shard_bytes: int = 2**23
    n_short_codes: int = 2**19


@dataclass(frozen=True)
class _Tokenizer:
    """Tokenizes text with ``split_words``, identifying each word by 62 bits of its hash."""

    frequent: np.ndarray
    n_shards: int
    shard_bytes: int

    def scan(
        self, docs: DataFrame, chunk_fn: Callable[[_Chunk], Iterator[pa.RecordBatch]]
    ) -> DataFrame:
        """Apply ``chunk_fn`` to each tokenized chunk of whole documents and return its messages."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ranks = pd.Index(self.frequent)
            chunk_id = TaskContext.get().partitionId() << 32
            for batch in batches:
                for rows in row_slices(batch["text"], self.shard_bytes):
                    chunk_id += 1
                    doc_ids, texts = batch[rows].columns
                    tokens, n_tokens = _tokenize(texts, ranks)
                    yield from chunk_fn(
                        _Chunk(chunk_id, doc_ids, tokens, n_tokens, self.n_shards)
                    )

        texts_df = docs.select(
            F.col("doc_id").cast("long"), whole_text("text").alias("text")
        )
        return texts_df.mapInArrow(process_partition, MESSAGES)


@dataclass(frozen=True)
class _Chunk:
    number: int
    doc_ids: pa.Array
    tokens: np.ndarray
    n_tokens: np.ndarray
    n_shards: int


@dataclass(frozen=True)
class _GlobalParams:
    """State shared by all shards: both levels' hyperparameters and the corpus totals."""

    contexts: PitmanYorParams
    parent: PitmanYorParams
    n_tokens: int
    n_words: int
    n_shards: int
    seed: int

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return a deterministic RNG for ``stream_key``, so task retries draw the same values."""
        return np.random.default_rng([self.seed, len(stream_key), *stream_key])

    def base_mass(self, parent_tables: np.ndarray | int) -> np.ndarray:
        """Return the weight that the base distribution adds to each word at the parent level."""
        return (self.parent.strength + self.parent.discount * parent_tables) / (
            self.n_words + 1
        )


@dataclass(frozen=True)
class LanguageModel:
    """Materialized pair and word statistics, plus parent customer and table totals per sample."""

    pairs: DataFrame
    words: DataFrame
    parent_totals: np.ndarray
    franchise: _GlobalParams
    tokenizer: _Tokenizer

    @property
    def n_training_tokens(self) -> int:
        return self.franchise.n_tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the ``SCORES`` columns and ``perplexity`` for each row of ``docs`` (doc_id, text).

        Tokens are a text's words plus an end token, so a null or empty text has one. ``n_known``
        counts those seen in training. ``score`` is the text's log10 probability, and ``base_score``
        is the same under the unigram baseline. Null and duplicate ids are preserved.
        """
        n_shards = self.franchise.n_shards
        n_word_values = 1 + 3 * len(self.parent_totals)
        with scratch_tables(docs.sparkSession, "scoring") as store:
            chunks = store(self.tokenizer.scan(docs, _emit_chunk_tokens), "topic")
            lookups = (
                store(_look_up(chunks, self.pairs, "pairs", 2, 2, n_shards)),
                store(
                    _look_up(chunks, self.words, "words", 1, n_word_values, n_shards)
                ),
            )
            score_fn = partial(_score_chunk, self.franchise, self.parent_totals)
            scores = materialize(
                deliver(score_fn, chunks, *lookups, schema=SCORES), "text-scores"
            )
        return scores.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )


def fit_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Fit on the full text of every row of ``docs`` (doc_id, text), regardless of partitioning.

    Null texts are treated as empty, and rows are not deduplicated. A model fitted on no documents
    contains only the unknown token and assigns it a probability of 1.
    """
    tokenizer = _fit_tokenizer(docs, settings)
    with scratch_tables(docs.sparkSession, "seating") as store:
        init_fn = partial(_init_contexts, tokenizer.n_shards)
        pairs = store(deliver(init_fn, tokenizer.scan(docs, _count_pairs)), "topic")
        words = store(
            deliver(_init_parent, filter_by_topic(pairs, "word counts")), "topic"
        )
        *rare_word_counts, n_tokens, n_words = collect_totals(words, 4)
        levels = (
            _estimate_level_params(*counts, settings)
            for counts in (collect_totals(pairs, 2), rare_word_counts)
        )
        franchise = _GlobalParams(
            *levels, n_tokens, n_words, tokenizer.n_shards, settings.seed
        )

        contexts = [pairs]
        parents = []
        totals = [(n_tokens, n_words)]
        for sweep in range(settings.burn_in + settings.n_samples + 1):
            if sweep:
                resample_fn = partial(
                    _resample_contexts, franchise, sweep, totals[-1][0]
                )
                state = deliver(
                    resample_fn,
                    filter_by_topic(pairs, "repeated"),
                    filter_by_topic(parents[-1], "draws"),
                )
                contexts.append(store(state, "topic"))
            resample_fn = partial(_resample_parent, franchise, sweep, totals[-1][1])
            state = deliver(
                resample_fn,
                filter_by_topic(words, "fixed"),
                filter_by_topic(contexts[-1], "tables"),
            )
            parents.append(store(state, "topic"))
            totals.append(collect_totals(parents[-1], 2))

        sample_sweeps = range(settings.burn_in + 1, len(parents))
        topics = [_seating_topic(sweep) for sweep in sample_sweeps]
        pair_dfs = [
            filter_by_topic(pairs, "single", "repeated"),
            *(filter_by_topic(contexts[n], *topics) for n in sample_sweeps),
        ]
        word_dfs = [
            filter_by_topic(words, "fixed"),
            *(filter_by_topic(parents[n], *topics) for n in sample_sweeps),
        ]
        all_pairs = deliver(partial(_finalize_pairs, topics), *pair_dfs)
        all_words = deliver(partial(_finalize_words, topics), *word_dfs)
        model_dfs = materialize(all_pairs, "model-pairs"), materialize(
            all_words, "model-words"
        )
    return LanguageModel(
        *model_dfs, np.array(totals[-settings.n_samples :]), franchise, tokenizer
    )


def _tokenize(texts: pa.Array, ranks: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token codes and the token count of each text."""
    word_batches = [split_words(text_slice) for text_slice in text_slices(texts)]
    hashes = np.concatenate([words.hashes for words in word_batches])
    distinct, inverse = factorize(
        (hashes >> np.uint64(2) | np.uint64(2**62)).view(np.int64)
    )
    rank = ranks.get_indexer(distinct.to_numpy())
    codes = np.where(rank < 0, distinct.to_numpy(), rank + 1)[inverse]
    n_words = np.concatenate([np.diff(words.offsets) for words in word_batches])
    return np.insert(codes, np.cumsum(n_words), _END), n_words + 1


def _ngrams(tokens: np.ndarray, size: int) -> np.ndarray:
    """Return the n-gram ending at each token. The last end token wraps round to precede the first."""
    return np.column_stack([np.roll(tokens, lag) for lag in reversed(range(size))])


def _fit_tokenizer(docs: DataFrame, settings: LanguageModelSettings) -> _Tokenizer:
    n_shards = (
        docs.agg(F.sum(row_bytes("text"))).first()[0] or 0
    ) // settings.shard_bytes + 1

    def count_words(chunk: _Chunk) -> Iterator[pa.RecordBatch]:
        words = ShardedKeys(chunk.tokens[:, None], n_shards)
        yield words.send("counts", chunk.number, words.sums())

    def select_top_words(inbox: Inbox) -> Iterator[pa.RecordBatch]:
        """Emit a shard's most frequent words, up to its share of the short codes."""
        counts = _sum_by_key(inbox.read("counts", 2), 1)
        counts = counts[counts[:, 0] != _END]
        top_idx = np.argsort(-counts[:, 1], kind="stable")[
            : settings.n_short_codes // n_shards + 1
        ]
        yield pa.record_batch({"word": counts[top_idx, 0], "n": counts[top_idx, 1]})

    hash_tokenizer = _Tokenizer(np.empty(0, np.int64), n_shards, settings.shard_bytes)
    candidates = deliver(
        select_top_words,
        hash_tokenizer.scan(docs, count_words),
        schema=build_schema(word=BIGINT, n=BIGINT),
    )
    ranked = candidates.orderBy(desc("n"), "word").limit(settings.n_short_codes)
    frequent_words = ranked.toArrow()["word"].to_numpy()
    return _Tokenizer(frequent_words, n_shards, settings.shard_bytes)


def _sum_by_key(records: np.ndarray, n_keys: int) -> np.ndarray:
    """Group by the first ``n_keys`` columns, sum the rest, and sort by key hash."""
    keys = ShardedKeys(records[:, :n_keys], 1)
    summed = np.column_stack([keys.rows, *map(keys.sums, records.T[n_keys:])])
    return summed.take(np.argsort(key_hashes(keys.rows)), axis=0)


def _estimate_level_params(
    n_once: int, n_twice: int, settings: LanguageModelSettings
) -> PitmanYorParams:
    estimate = (n_once + 1) / (n_once + 2 * n_twice + 2)
    return PitmanYorParams(settings.discount or estimate, settings.strength)


def _seating_topic(sweep: int) -> str:
    return f"seating {sweep}"


def _sum_by_role(words: ShardedKeys, values: np.ndarray) -> list[np.ndarray]:
    """Sum per-pair values by context word and, separately, by target word."""
    role_indices = words.places.reshape(-1, 2).T
    return [
        np.bincount(idx, values, len(words.rows)).astype(np.int64)
        for idx in role_indices
    ]


def _count_pairs(chunk: _Chunk) -> Iterator[pa.RecordBatch]:
    pairs = ShardedKeys(_ngrams(chunk.tokens, 2), chunk.n_shards)
    yield pairs.send("pair counts", chunk.number, pairs.sums())


def _init_contexts(n_shards: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Initialize each pair with sqrt(count) tables. Singleton pairs always have exactly one."""
    pairs = _sum_by_key(inbox.read("pair counts", 3), 2)
    counts = pairs[:, 2]
    words = ShardedKeys(pairs[:, :2].reshape(-1, 1), n_shards)
    word_counts = _sum_by_role(words, counts)[0], *_sum_by_role(words, counts == 1)
    yield words.send("word counts", inbox.shard, *word_counts)
    yield emit_totals((counts == 1).sum(), (counts == 2).sum())
    yield inbox.keep("single", pairs[counts == 1, :2])
    repeated = pairs[counts > 1]
    yield inbox.keep("repeated", repeated)
    words = ShardedKeys(repeated[:, :2].reshape(-1, 1), n_shards)
    yield words.send(
        "tables", inbox.shard, *_sum_by_role(words, np.sqrt(repeated[:, 2]).round())
    )


def _init_parent(inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Aggregate each word's count and its singleton-pair table counts as context and as target."""
    words = _sum_by_key(inbox.read("word counts", 4), 1)
    counts = words[:, 1]
    yield inbox.keep("fixed", words)
    yield emit_totals(
        (counts == 1).sum(), (counts == 2).sum(), counts.sum(), len(words)
    )


def _resample_parent(
    franchise: _GlobalParams, sweep: int, n_parent_tables: int, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    """Resample parent table counts, then draw each word's context rate and target weight."""
    fixed = inbox.read("fixed", 4)
    received = inbox.read("tables", 3)
    word_idx = pd.Index(fixed[:, 0]).get_indexer(received[:, 0])
    context_tables, customers = (
        fixed[:, col + 1]
        + np.bincount(word_idx, received[:, col], len(fixed)).astype(np.int64)
        for col in (1, 2)
    )
    parent = franchise.parent
    rng = franchise.random(sweep, inbox.shard, 0)
    rate = parent.draw_rates(n_parent_tables, franchise.random(sweep)) / (
        franchise.n_words + 1
    )
    tables = parent.draw_tables(customers, np.full(len(fixed), np.log(rate)), rng)
    yield inbox.keep(_seating_topic(sweep), context_tables, customers, tables)
    yield emit_totals(customers.sum(), tables.sum())

    discounted_counts = customers - parent.discount * tables
    weights = rng.gamma(discounted_counts + franchise.base_mass(n_parent_tables))
    draws = np.column_stack(
        [franchise.contexts.draw_rates(context_tables, rng), weights]
    )
    log_steps = (np.log(np.maximum(draws, np.exp(_LOG_FLOOR))) - _LOG_FLOOR) / _LOG_STEP
    yield inbox.reply("tables", "draws", log_steps.round().astype(np.int64)[word_idx])


def _resample_contexts(
    franchise: _GlobalParams, sweep: int, n_parent_customers: int, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    pairs = inbox.read("repeated", 3)
    words = ShardedKeys(pairs[:, :2].reshape(-1, 1), franchise.n_shards)
    context_idx, target_idx = words.places.reshape(-1, 2).T
    log_rate, log_weight = (inbox.read("draws", 2) * _LOG_STEP + _LOG_FLOOR).T
    log_prob = log_weight - np.log(franchise.parent.strength + n_parent_customers)
    rng = franchise.random(sweep, inbox.shard, 1)
    pair_log_rates = log_rate[context_idx] + log_prob[target_idx]
    tables = franchise.contexts.draw_tables(pairs[:, 2], pair_log_rates, rng)
    yield inbox.keep(_seating_topic(sweep), tables)
    yield words.send("tables", inbox.shard, *_sum_by_role(words, tables))


def _finalize_pairs(topics: Sequence[str], inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Emit each pair's count and the sum of its table counts over the Gibbs samples."""
    singletons = inbox.read("single", 2)
    tables = sum(inbox.read(topic, 1) for topic in topics)
    yield inbox.keep("pairs", inbox.read("repeated", 3), tables)
    yield inbox.keep(
        "pairs", singletons, np.full((len(singletons), 2), [1, len(topics)])
    )


def _finalize_words(topics: Sequence[str], inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Emit each word's count and per-sample context tables, parent customers and parent tables."""
    samples = (inbox.read(topic, 3) for topic in topics)
    yield inbox.keep("words", inbox.read("fixed", 4)[:, :2], *samples)


def _emit_chunk_tokens(chunk: _Chunk) -> Iterator[pa.RecordBatch]:
    has_id = chunk.doc_ids.is_valid().to_numpy(zero_copy_only=False)
    yield keep(
        "documents", chunk.number, chunk.doc_ids.fill_null(0), has_id, chunk.n_tokens
    )
    yield keep("tokens", chunk.number, chunk.tokens)


def _look_up(
    chunks: DataFrame,
    lookup_df: DataFrame,
    topic: str,
    n_keys: int,
    n_values: int,
    n_shards: int,
) -> DataFrame:
    """Fetch the values for each chunk's distinct n-grams from the sharded lookup table."""

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunk_id in enumerate(batch["shard"].tolist()):
                tokens = unpack(batch["records"][row : row + 1], 1)[:, 0]
                yield ShardedKeys(_ngrams(tokens, n_keys), n_shards).send(
                    "asked", chunk_id
                )

    def handle_requests(inbox: Inbox) -> Iterator[pa.RecordBatch]:
        values = lookup_values(
            inbox.read("asked", n_keys), inbox.read(topic, n_keys + n_values)
        )
        yield inbox.reply("asked", topic, values)

    return deliver(
        handle_requests,
        lookup_df,
        filter_by_topic(chunks, "tokens").mapInArrow(send_requests, MESSAGES),
    )


def _score_chunk(
    franchise: _GlobalParams, parent_totals: np.ndarray, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    tokens, (doc_ids, has_id, n_tokens) = (
        inbox.read("tokens", 1),
        inbox.read("documents", 3).T,
    )
    offsets = counts_to_offsets(n_tokens)
    n_samples = len(parent_totals)
    pair_idx = ShardedKeys(_ngrams(tokens[:, 0], 2), franchise.n_shards).places
    word_idx = ShardedKeys(tokens, franchise.n_shards).places.astype(np.intp)
    context_idx = np.roll(word_idx, 1)
    contexts = franchise.contexts
    parent = franchise.parent

    counts, *sample_stats = inbox.read("words", 1 + 3 * n_samples).T
    customers, total_tables = inbox.read("pairs", 2).T
    discounted_counts = n_samples * customers - contexts.discount * total_tables
    probs = discounted_counts[pair_idx] / (contexts.strength + counts)[context_idx]
    for sample, (n_customers, n_tables) in enumerate(parent_totals):
        context_tables, customers, tables = sample_stats[3 * sample : 3 * sample + 3]
        weights = customers - parent.discount * tables + franchise.base_mass(n_tables)
        parent_probs = weights / (parent.strength + n_customers)
        probs += (
            contexts.new_table_chance(counts, context_tables)[context_idx]
            * parent_probs[word_idx]
        )

    n_smoothed = franchise.n_tokens + _BASE_SMOOTHING * (franchise.n_words + 1)
    base_log_probs = np.log10((counts + _BASE_SMOOTHING) / n_smoothed)
    yield pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=has_id == 0),
            "n_tokens": n_tokens,
            "n_known": reduce_rows((counts > 0)[word_idx], offsets),
            "base_score": reduce_rows(base_log_probs[word_idx], offsets),
            "score": reduce_rows(np.log10(probs / n_samples), offsets),
        }
    )
