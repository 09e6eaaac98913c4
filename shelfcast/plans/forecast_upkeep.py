"""Maintain the forecast tables as new runs and new sales arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, size

from shelfcast.functions.forecast_rows import is_forecast
from shelfcast.operators.planning import keep_newest_forecasts, restate_actuals
from shelfcast.schemas import FORECASTS, LATEST_FORECASTS
from shelfcast.session import cached
from shelfcast.settings import RUN_KEYS
from shelfcast.sources.forecast_store import split_by_training_date
from shelfcast.sources.ledger import Ledger
from shelfcast.sources.tables import overwrite_table


def latest_forecasts_table(spark: SparkSession, path: str) -> Ledger:
    """Return the ledger of the latest forecast per series and day, with that day's run dates."""
    return Ledger(spark, path, LATEST_FORECASTS, keep_newest_forecasts)


def merge_latest_forecasts(
    forecasts: DataFrame, path: str, single_batch: bool = False
) -> DataFrame:
    """Upsert runs into the planning table, which holds the latest forecast per series and day.

    Each run is written to its own directory; ``single_batch`` writes them all to one, which suits
    large backfills. Run order doesn't matter, and replaying a run adds only its missing rows.
    Returns the stored table, with the number of runs that have forecast each day.
    """
    table = latest_forecasts_table(forecasts.sparkSession, path)
    updates = forecasts.filter(is_forecast()).withColumn("runs", array("training_date"))
    for batch in [updates] if single_batch else split_by_training_date(updates):
        table.append(batch)
    return table.read().withColumn("n_runs", size("runs").cast("bigint")).drop("runs")


def backfill_actuals(
    forecasts: DataFrame, history: DataFrame, output: str
) -> DataFrame:
    """Write the forecasts with up-to-date actuals to ``<output>/forecasts``.

    Writes the changed rows to ``<output>/changes`` and returns that table.
    """
    with cached(restate_actuals(forecasts, history)) as restated:
        overwrite_table(restated.select(*FORECASTS.names), f"{output}/forecasts")
        changes = restated.filter(col("action").isNotNull())
        report = changes.select(*RUN_KEYS, "ds", "y_before", "y", "action")
        return overwrite_table(report, f"{output}/changes")
