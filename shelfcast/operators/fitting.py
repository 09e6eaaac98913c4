"""Fit one model per packed series. Spark distributes the series; NumPy fits each within a task."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_date,
    get,
    inline,
    lit,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from shelfcast.functions.columns import zero_below
from shelfcast.functions.model import fit_status, setting_literals
from shelfcast.operators.series import (
    Solver,
    first_day,
    get_series_keys,
    last_day,
    filter_fittable_series,
    solve_series,
)
from shelfcast.schemas import (
    COEFFICIENTS,
    DOUBLE,
    DOUBLE_ARRAY,
    INT,
    MODEL,
    build_schema,
)
from shelfcast.settings import DEFAULT_SETTINGS, ModelSettings
from shelfcast.solvers import seasonal, weekday

_FITTED_COEFFICIENTS = StructType(
    [field for field in COEFFICIENTS if field.name not in ("ds_min", "ds_max")]
)
_OPTIMUM = build_schema(
    objective=DOUBLE,
    k=DOUBLE,
    m=DOUBLE,
    deltas=DOUBLE_ARRAY,
    weekly=DOUBLE_ARRAY,
    yearly=DOUBLE_ARRAY,
)
_TREND_WEEKDAY_SCHEMA = build_schema(
    intercept=DOUBLE, slope=DOUBLE, factors=DOUBLE_ARRAY, rmse=DOUBLE
)
_OUTLIERS_TYPE = ArrayType(
    build_schema(position=INT, round_no=INT, expected=DOUBLE, sd=DOUBLE)
)
_PERFECT_FIT_TOLERANCE = 1e-6


def with_fitted_model(series: DataFrame, *candidates: ModelSettings) -> DataFrame:
    """Fit each packed series' ``days`` and add the model columns, with one row per candidate."""

    def fit_candidate(settings: ModelSettings) -> Column:
        solver = partial(seasonal.fit_seasonal_model, settings=settings)
        return struct(
            solve_series(solver, _FITTED_COEFFICIENTS).alias("solved"),
            *setting_literals(settings),
        )

    fitted_df = series.select("*", inline(array(*map(fit_candidate, candidates))))
    date_bounds = (first_day().alias("ds_min"), last_day().alias("ds_max"))
    return fitted_df.select("*", *date_bounds, "solved.*").drop("solved")


def input_hash(settings: ModelSettings) -> Column:
    """Hash all inputs to a fit: the packed series' ``days`` and the model settings."""
    return xxhash64("days", lit(repr(settings))).alias("input_hash")


def training_rmse() -> Column:
    """Return a fitted model's in-sample RMSE, which ``sigma`` stores in scaled units."""
    return col("sigma") * col("y_scale")


def run_date(training_date: date | None) -> Column:
    """Return the date that identifies a run, defaulting to the current date."""
    return lit(training_date) if training_date else current_date()


def to_model_table(
    fitted_df: DataFrame, settings: ModelSettings, training_date: date | None
) -> DataFrame:
    """Convert fitted packed series to model table rows. Identical models get the same ID."""
    keys = get_series_keys(fitted_df)
    return fitted_df.select(
        xxhash64(run_date(training_date), *keys, *MODEL.names).alias("model_id"),
        run_date(training_date).alias("training_date"),
        *keys,
        *MODEL.names,
        _n_days(),
        fit_status(size("days")).alias("status"),
        input_hash(settings),
    )


def fit_models(
    series: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    training_date: date | None = None,
) -> DataFrame:
    """Build the model table: one row of coefficients per series, null if it is too short to fit."""
    return to_model_table(with_fitted_model(series, settings), settings, training_date)


def fit_additive_optimum(series: DataFrame) -> DataFrame:
    """Fit the optimal additive model per series. Its few non-zero deltas mark trend changes."""
    fitted_df = _apply_solver(
        filter_fittable_series(series), seasonal.fit_additive_optimum, _OPTIMUM
    )
    return fitted_df.withColumn(
        "objective", zero_below("objective", _PERFECT_FIT_TOLERANCE)
    )


def fit_trend_times_weekday(series: DataFrame) -> DataFrame:
    """Fit a linear trend times seven weekday factors to each series with sales on every weekday."""
    result_df = _apply_solver(
        series, weekday.fit_if_every_weekday_sells, _TREND_WEEKDAY_SCHEMA
    )
    fitted_df = result_df.filter(col("factors").isNotNull())
    return fitted_df.withColumn("rmse", zero_below("rmse", _PERFECT_FIT_TOLERANCE))


def detect_history_outliers(series: DataFrame) -> DataFrame:
    """Detect outlier days by iterative three-sigma clipping around the weekday means.

    Each series iterates within its own task, so a series that converges slowly doesn't force
    a shuffle per iteration on the others.
    """
    keys = get_series_keys(series)
    day = get("days", "position")
    return (
        series.withColumn(
            "outliers", solve_series(weekday.find_outliers, _OUTLIERS_TYPE)
        )
        .select(*keys, "days", inline("outliers"))
        .select(
            *keys,
            day["ds"].alias("ds"),
            day["y"].alias("y"),
            "round_no",
            "expected",
            "sd",
        )
    )


def _apply_solver(
    series: DataFrame, solver: Solver, result_type: StructType
) -> DataFrame:
    keys = get_series_keys(series)
    solution = solve_series(solver, result_type).alias("solved")
    return series.select(*keys, _n_days(), solution).select(*keys, "n_days", "solved.*")


def _n_days() -> Column:
    return size("days").cast("bigint").alias("n_days")
