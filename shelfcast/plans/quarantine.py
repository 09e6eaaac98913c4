"""Validate sales files: write valid records to a typed table and quarantine invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import SALES
from shelfcast.session import cached
from shelfcast.sources.csv_files import (
    validate_lines,
    get_valid_records,
    get_invalid_lines,
)
from shelfcast.sources.tables import overwrite_table


def quarantine_bad_lines(
    spark: SparkSession, sales_path: str, output: str
) -> DataFrame:
    """Write ``<output>/sales`` and ``<output>/quarantine``, and return the quarantine table.

    It contains every line that training would skip, with its file, line number and reason.
    """
    with cached(validate_lines(spark, sales_path, SALES)) as validated:
        overwrite_table(get_valid_records(validated, SALES), f"{output}/sales")
        return overwrite_table(get_invalid_lines(validated), f"{output}/quarantine")
