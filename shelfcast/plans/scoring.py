"""Scoring job: score a table of requests, or a single request, using saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfcast.functions.parsing import parse_request_date
from shelfcast.operators.models import get_current_models
from shelfcast.operators.scoring import answer, parse_form_posts, parse_requests
from shelfcast.schemas import SCORED_REQUESTS


def score_requests(log: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Score each distinct logged request with its series' current model."""
    return answer(parse_requests(log), get_current_models(saved_models)).select(
        *SCORED_REQUESTS.names
    )


def score_form_posts(posts: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Score each raw form post with its series' current model."""
    return answer(parse_form_posts(posts), get_current_models(saved_models))


def score_single_request(
    saved_models: DataFrame, day: str, store: int, item: int
) -> DataFrame:
    """Score one request. The store and item filter is pushed down to the model table scan."""
    request = saved_models.sparkSession.range(1).select(
        lit(store).cast("bigint").alias("store"),
        lit(item).cast("bigint").alias("item"),
        parse_request_date(lit(day)).alias("ds"),
    )
    series_models = saved_models.filter((col("store") == store) & (col("item") == item))
    return answer(request, get_current_models(series_models))
