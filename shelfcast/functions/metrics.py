"""Forecast error metrics. Built-in aggregates allow partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide

METRIC_COLUMNS = ("mae", "mse", "rmse")


def difference(left: str, right: str) -> Column:
    """Compute ``left - right`` in double precision, regardless of the column types."""
    return col(left).cast("double") - col(right).cast("double")


def bias(error: Column) -> Column:
    return avg(error).alias("bias")


def mae(error: Column) -> Column:
    return avg(F.abs(error)).alias("mae")


def mse(error: Column) -> Column:
    return avg(error * error).alias("mse")


def rmse(error: Column) -> Column:
    return sqrt(avg(error * error)).alias("rmse")


def wape(error: Column, actual: str) -> Column:
    """Divide total absolute error by total absolute demand; null if there was no demand."""
    demand = F.sum(F.abs(col(actual).cast("double")))
    return try_divide(F.sum(F.abs(error)), demand).alias("wape")
