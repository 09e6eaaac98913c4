"""Test that each stage applies its changes and keeps clean rows. The corpus and API key are fake."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.llm.bpe import vocabulary_path
from shelfcast.llm.inputs import WORD_VOCABULARY
from shelfcast.llm.staging import materialize
from tests.llm.corpus import (
    read_input_table,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.test_plans import get_executed_plan

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    rng = random.Random(0)
    item = generate_text(rng, 2)
    benchmark = table(spark, [(1, item)], "item_id BIGINT, text STRING")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    clean_rows = [
        (n, generate_text(rng, 20, lang), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 20)
    ]
    clean_rows += [
        (None, generate_text(rng, 9), None),
        (70, generate_text(rng, 6000), "aa"),
    ]
    secret_row = (80, f"{generate_text(rng, 9)} api_key=MadeUpForTheTest1", "aa")
    bad_rows_by_stage = {
        "language_id": [(100, None, "aa"), (101, "", None), (102, "12 34 ...", "bb")],
        "near_duplicates": [
            clean_rows[0],
            (110, clean_rows[1][1].upper(), "bb"),
            (111, f"{clean_rows[3][1]} ta", "aa"),
        ],
        "decontamination": [
            (n, f"{generate_text(rng, 9)} {item[:30]}q{item[31:]}", "aa")
            for n in (120, None)
        ],
    }
    expected = Counter([*clean_rows, secret_row, *sum(bad_rows_by_stage.values(), [])])
    rows = [(*row, None, row[1] and len(row[1]) or None) for row in expected.elements()]
    docs = with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    input_dtypes = docs.dtypes

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        expected -= Counter(bad_rows_by_stage.get(name, [secret_row]))
        if name == "secret_scan":
            expected[
                80, secret_row[1].replace("MadeUpForTheTest1", "[REDACTED]"), "aa"
            ] += 1
        actual = docs.collect()
        assert (
            docs.dtypes == input_dtypes
            and Counter(row[:3] for row in actual) == expected
        ), name
        assert all(
            row.n_chars == len(row.text) and set(row[5:]) == {"x"} for row in actual
        )

    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).select(
        "doc_id", "ids"
    )
    assert dict(encoded.collect()) == {
        n: tokenizer.encode(text).ids for n, text, _ in expected
    }


@pytest.mark.parametrize("name", ["language_id", "secret_scan", "bpe_encoding"])
def test_per_document_stages_use_one_python_udf_and_no_shuffle(spark, name):
    docs = materialize(
        table(spark, [(1, "one word", "aa", None, 8)], DOCUMENTS_SCHEMA), "test"
    )
    plan = get_executed_plan(dict(corpus_pipeline.STAGES)[name](spark, docs, ""))
    assert (
        len(re.findall(r"each_slice\(|MapInArrow", plan)) == 1
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.language_model_scores,
        queries.credential_spans,
        queries.nearest_neighbours,
        queries.contaminated_documents,
    ],
)
def test_empty_tables_give_an_empty_result(spark, data_dir, tmp_path, query):
    for name in ("documents", "labels", "benchmark", "embeddings"):
        pq.write_table(
            read_input_table(data_dir, name)[:0], tmp_path / f"{name}.parquet"
        )
    assert query(spark, str(tmp_path)).collect() == []
