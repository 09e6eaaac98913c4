"""Read text tables from a data directory and define train/test splits for their documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Holdout:
    """Hold out one of ``n_folds`` from training, assigned by CRC-32 of the decimal ``doc_id``."""

    n_folds: int
    fold: int = 0

    def is_held_out(self) -> Column:
        return crc32(col("doc_id").cast("string")) % self.n_folds == self.fold

    def training_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(~self.is_held_out())


CLASSIFIER_HOLDOUT = Holdout(5)
LANGUAGE_HOLDOUT = Holdout(4, fold=2)
LANGUAGE_MODEL_HOLDOUT = Holdout(10)


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
