"""Unoptimized reference implementations of the model, baselines and metrics in pandas and numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.queries.sales_sql import DAILY_HISTORY
from tests.compare import run_sql

SERIES = ["store", "item"]


def day_number(text: str) -> int:
    return int(np.datetime64(text).astype(int))


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to pandas with dates as epoch days, to avoid range limits and simplify arithmetic."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        f.with_type(pa.int32()) if f.type == pa.date32() else f for f in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pandas(integer_object_nulls=True)


def load_history(data_dir: str, sql: str = DAILY_HISTORY) -> pd.DataFrame:
    return to_pandas(run_sql(sql, data_dir)).sort_values("ds", ignore_index=True)


def to_sorted_tuples(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(df[columns].itertuples(index=False, name=None))


def harmonics(days: np.ndarray, period: float, fourier_order: int) -> np.ndarray:
    """Return Fourier terms as columns: sine then cosine for each harmonic, in increasing order."""
    orders = range(1, fourier_order + 1)
    terms = [
        trig_fn(2 * np.pi * n * days / period)
        for n in orders
        for trig_fn in (np.sin, np.cos)
    ]
    return np.reshape(terms, (2 * fourier_order, len(days))).T


def compute_seasonality(model, days: np.ndarray) -> np.ndarray:
    weekly = harmonics(days, 7, len(model.weekly) // 2) @ model.weekly
    return weekly + harmonics(days, 365.25, len(model.yearly) // 2) @ model.yearly


def predict(model, days) -> np.ndarray:
    """Predict ``days``. ``model`` has the model columns as attributes, with dates as epoch days."""
    days = np.asarray(days)
    t = (days - model.ds_min) / (model.ds_max - model.ds_min)
    changepoint_effect = (
        np.maximum(0, t[:, None] - np.asarray(model.changepoints)) @ model.deltas
    )
    trend = model.m + model.k * t + changepoint_effect
    seasonality = compute_seasonality(model, days)
    is_additive = getattr(model, "seasonality_mode", None) == "additive"
    return model.y_scale * (
        trend + seasonality if is_additive else trend * (1 + seasonality)
    )


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.asarray(values, float) ** 2)))


def predict_weekday_means(train: pd.DataFrame, days: pd.Series) -> pd.Series:
    return (days % 7).map(train.groupby(train.ds % 7).y.mean()).fillna(train.y.mean())


def assert_close_to_least_squares(
    rmse: pd.Series, history: pd.DataFrame, keys: list[str] = SERIES
) -> None:
    """Assert at least 90% of long series have MSE at most 5% above a linear + Fourier baseline."""

    def compute_baseline_rmse(series_df: pd.DataFrame) -> float:
        ds = series_df.ds.to_numpy()
        y = series_df.y.to_numpy(float)
        trend_terms = [np.ones(len(ds)), (ds - ds.mean()) / 1000]
        design_matrix = np.column_stack(
            [*trend_terms, harmonics(ds, 7, 3), harmonics(ds, 365.25, 10)]
        )
        return rms(y - design_matrix @ np.linalg.lstsq(design_matrix, y)[0])

    long_series = history[history.groupby(keys).ds.transform("size") >= 730]
    if len(long_series):
        baseline_rmse = long_series.groupby(keys)[["ds", "y"]].apply(
            compute_baseline_rmse
        )
        assert (rmse[baseline_rmse.index] ** 2 <= 1.05 * baseline_rmse**2).mean() >= 0.9


def assert_ordered_bounds(forecasts: pd.DataFrame) -> None:
    assert np.isfinite(forecasts[["yhat", "yhat_lower", "yhat_upper"]]).all(axis=None)
    assert forecasts.yhat.between(forecasts.yhat_lower, forecasts.yhat_upper).all()


def interval_coverage(forecasts: pd.DataFrame) -> float:
    return forecasts.y.between(forecasts.yhat_lower, forecasts.yhat_upper).mean()
