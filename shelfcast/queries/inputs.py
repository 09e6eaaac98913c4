"""Input loaders and reporting dates shared by the queries."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.history import daily_history
from shelfcast.operators.models import get_current_models
from shelfcast.operators.series import pack_sales
from shelfcast.schemas import SALES
from shelfcast.session import new_work_dir
from shelfcast.sources.landing import land_uploads
from shelfcast.sources.tables import read_table, stream_table

RUN_DATE = date(2018, 1, 8)
NEXT_RUN_DATE = date(2018, 1, 9)
EVALUATION_CUTOFF = date(2018, 1, 1)
HOLDOUT_CUTOFF = date(2017, 10, 3)
BACKTEST_CUTOFFS = (date(2017, 4, 6), date(2017, 7, 5), HOLDOUT_CUTOFF)
COLD_START_CUTOFF = date(2017, 12, 4)

# Arrival-time cutoffs for the initial history load and the first incremental batch.
MERGE_TIMES = (
    datetime(2017, 12, 1, 12, tzinfo=timezone.utc),
    datetime(2018, 1, 1, 12, tzinfo=timezone.utc),
)
# Uploads at or after this time go to the next day's run.
FIRST_UPLOAD_CUTOFF = datetime(2018, 1, 8, 3, tzinfo=timezone.utc)
# Records arriving at or after this time are excluded from the initial training run.
FIRST_TRAINING_TIME = datetime(2018, 1, 9, tzinfo=timezone.utc)


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_records")


def sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "sales_records").select(*SALES.names)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_history(sales(spark, data_dir))


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_sales(sales(spark, data_dir))


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_forecasts")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models")


def serving_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_models(saved_models(spark, data_dir))


def landing(spark: SparkSession, data_dir: str) -> str:
    """Write the uploads to a new landing directory and return its path."""
    landing_dir = new_work_dir(spark, "landing")
    land_uploads(read_table(spark, data_dir, "csv_uploads"), landing_dir)
    return landing_dir
