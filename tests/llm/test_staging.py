"""Test scratch table cleanup, Bloom filter splits and training sample limits."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col

from shelfcast.llm import staging
from shelfcast.llm.sampling import SampleLimits, sample_features
from tests.llm.corpus import make_documents_df, table


def test_only_scratch_tables_are_removed(spark):
    with staging.scratch_tables(spark, "test") as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        materialized_df = staging.materialize(scratch_df, "test")
        scratch_file = Path(urlsplit(scratch_df.inputFiles()[0]).path)
        assert scratch_file.exists()
    assert not scratch_file.exists() and materialized_df.count() == 3


@pytest.mark.parametrize("n_words, most_suspects", [(2**19, 110), (1, 1000)])
def test_bloom_filter_split_preserves_rows_at_any_saturation(
    spark, monkeypatch, n_words, most_suspects
):
    monkeypatch.setattr(staging, "FILTER_ROWS", n_words)
    df = table(spark, [(n,) for n in (*range(1000), None)], "id INT")
    candidate_ids, unmatched_ids = (
        {r.id for r in part.collect()}
        for part in staging.split_by_bloom_filter(df, spark.range(100), "id")
    )
    assert set(range(100)) <= candidate_ids and len(candidate_ids) <= most_suspects
    assert unmatched_ids == {*range(1000), None} - candidate_ids


@pytest.mark.parametrize(
    "bound", [SampleLimits(60, 10**6), SampleLimits(10**6, 60 * 100)]
)
def test_sample_respects_limits_and_balances_classes(spark, bound):
    docs = make_documents_df(spark, [f"{n:36}" for n in range(1000)])
    labels = table(
        spark, [(n, int(n % 20 == 0)) for n in range(2000)], "doc_id BIGINT, label INT"
    )
    sample = sample_features(docs, labels, col, bound)
    assert sample.equals(sample_features(docs.repartition(5), labels, col, bound))
    sample_pdf = sample.to_pandas()
    assert len(sample_pdf) == 60 and 20 <= sample_pdf.label.sum() <= 40
    assert (
        sample_pdf.weight @ sample_pdf.label / sample_pdf.weight.sum()
        == pytest.approx(0.05)
    )
