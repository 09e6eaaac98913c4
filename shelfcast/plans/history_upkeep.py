"""Update the stored daily history incrementally, without reaggregating or rewriting old records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfcast.operators.history import daily_totals
from shelfcast.schemas import DAILY_TOTALS
from shelfcast.session import tasks_sized_for
from shelfcast.settings import DAY_KEYS
from shelfcast.sources.ledger import Ledger, sum_by


def history_table(spark: SparkSession, path: str) -> Ledger:
    """Return the daily history ledger. Totals are additive, so each batch stores only its delta."""
    return Ledger(spark, path, DAILY_TOTALS, sum_by(*DAY_KEYS), spread_by=DAY_KEYS)


def merge_sales(history: Ledger, sales: DataFrame, batch: int) -> DataFrame:
    """Add sales to the daily totals, however late they arrive, and return this batch's totals.

    Idempotent: each ``batch`` is applied only once.
    """
    with tasks_sized_for(sales):
        return history.add(daily_totals(sales), batch)


def get_changes_since(history: Ledger, batch: int) -> DataFrame:
    """Return every stored day with its total as of ``batch``, current total, and change type."""
    y_before = F.sum(when(col("batch") <= batch, col("y"))).alias("y_before")
    action = (
        when(col("y_before").isNull(), "inserted")
        .when(col("y_before") != col("y"), "updated")
        .otherwise("kept")
    )
    grouped_by_day = history.spread_entries(apart_after=batch).groupBy(*DAY_KEYS)
    return grouped_by_day.agg(y_before, F.sum("y").alias("y")).withColumn(
        "action", action
    )
