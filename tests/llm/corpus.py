"""Small corpora for the tests. All texts here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.builders import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "12 34 ... !!!",
    "Tab\tand\x00null\xa0and\u2003spaces\x1c\x85 here  \n\n end ",
    "ΟΔΟΣ İstanbul Straße e\u0301 \u0301 😀👍🏽 漢字。かな",
    "x" * 3000,
    "again and " * 30_000 + "at last",
]

_SYLLABLES = {
    "aa": "ta ko mi ru ne sa lo pi".split(),
    "bb": "sch ung ei ch ber kt au zw".split(),
    "cc": "да но ви ре ка сто ли му".split(),
}


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, n_sentences: int, lang: str = "aa") -> str:
    sentences = (
        " ".join(words(rng, rng.randint(4, 12), lang)) for _ in range(n_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return make_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    ).coalesce(2)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id BIGINT, text STRING")


def evaluate_on_texts(
    spark: SparkSession, texts: Iterable[str | None], column: Column
) -> list:
    """Evaluate ``column`` on each text and return the values in input order."""
    return [
        value
        for _, value in sorted(
            make_documents_df(spark, texts).select("doc_id", column).collect()
        )
    ]


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    names = "a b label weight size order features score bits word_no kept ids set part shard rank"
    return rows.selectExpr(
        "*", *(f"'x' AS `{n}`" for n in names.split() if n not in rows.columns)
    )


def read_input_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")
