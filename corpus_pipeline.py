"""Prepare a training corpus: filter by language, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages but the last preserve the input columns,
regardless of their names. Only ``doc_id``, ``text`` and ``lang`` are read, and all are nullable.
Empty input produces empty output.

    spark-submit corpus_pipeline.py <data folder> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from shelfcast.llm.credentials import redact_credentials
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.inputs import read_text_table
from shelfcast.llm.language_id import fit_language_identifier
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.queries import encode_with_digests
from shelfcast.llm.staging import materialize
from shelfcast.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or don't confidently match a corpus language.

    The language identifier is trained on labeled documents and applied to all documents.
    """
    return docs.filter(fit_language_identifier(docs).accepts("text"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle overlap, keeping one row with the smallest id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, even if up to 10% of the item was edited."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and clean rows are unchanged."""
    redacted = redact_credentials("text")
    updates = {"text": coalesce(redacted, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumns(updates)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and digests. Null or empty text has no tokens."""
    return encode_with_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents, materializing each result in the shared directory."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
