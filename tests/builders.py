"""Build small test tables from dicts. Columns omitted from a row default to null."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.settings import DEFAULT_SETTINGS, SETTING_COLUMNS
from shelfcast.sources.tables import INPUT_TABLES

SETTINGS = {name: getattr(DEFAULT_SETTINGS, name) for name in SETTING_COLUMNS}


def day(text: str, offset_days: int = 0) -> date:
    return date.fromisoformat(text) + timedelta(offset_days)


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_sale(
    sale_date: date | None,
    store: int | None,
    item: int | None,
    units: int | None,
    **overrides,
) -> dict:
    """Build a sale record. ``received_at`` defaults to 23:30 UTC on the sale date."""
    received_at = datetime.combine(
        sale_date or day("2017-12-31"), time(23, 30), timezone.utc
    )
    record = {
        "date": sale_date,
        "store": store,
        "item": item,
        "sales": units,
        "received_at": received_at,
    }
    return record | overrides


def model(model_id: int, store: int, item: int, **overrides) -> dict:
    """Build a valid model record: a trend from 100 to 150 units over 2017 with mild seasonality."""
    return {
        "model_id": model_id,
        "training_date": day("2017-12-01"),
        "store": store,
        "item": item,
        "ds_min": day("2017-01-01"),
        "ds_max": day("2017-11-30"),
        "y_scale": 200.0,
        "k": 0.25,
        "m": 0.5,
        "sigma": 0.05,
        "changepoints": [0.032 * j for j in range(1, 26)],
        "deltas": [0.01 * (-1) ** j for j in range(25)],
        "weekly": [0.1, -0.05, 0.02, 0.03, -0.01, 0.04],
        "yearly": [0.1 / n for n in range(1, 21)],
        **SETTINGS,
    } | overrides


def make_forecast_row(
    run_date: date, store: int, item: int, ds: date, y, yhat: float, **overrides
) -> dict:
    row = {
        "training_date": run_date,
        "store": store,
        "item": item,
        "ds": ds,
        "y": y,
        "yhat": yhat,
    }
    return row | {"yhat_lower": yhat - 3, "yhat_upper": yhat + 3} | SETTINGS | overrides


def make_upload(
    upload_id: int, file_name: str, content: str, dataset: str = "train", **overrides
) -> dict:
    row = {
        "upload_id": upload_id,
        "dataset": dataset,
        "file_name": file_name,
        "content": content,
    }
    return row | {"uploaded_at": instant("2018-01-08 06:00")} | overrides


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
