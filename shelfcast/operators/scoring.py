"""Score (date, store, item) requests against a table with one model per series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from shelfcast.functions.columns import utc_day, utc_hour
from shelfcast.functions.parsing import (
    form_field,
    parse_canonical_id,
    parse_request_date,
)
from shelfcast.operators.joins import bloom_filter_by_day, left_join_lookup
from shelfcast.operators.models import get_models_as_of, filter_usable_models
from shelfcast.operators.prediction import (
    PREDICTION_COLUMNS,
    predict,
    predict_with_bounds,
    with_interval_terms,
)
from shelfcast.schemas import MODEL
from shelfcast.settings import DAY_KEYS, SERIES_KEYS

OK = "ok"
NO_MODEL = "no_model"
BAD_DATE = "bad_date"
NO_REQUEST = "no_request"


def parse_requests(log: DataFrame) -> DataFrame:
    """Parse each logged request's date string into ``ds`` and deduplicate by ``request_id``."""
    parsed = log.select(
        "request_id",
        "received_at",
        *SERIES_KEYS,
        parse_request_date("date").alias("ds"),
    )
    return parsed.dropDuplicates(["request_id"])


def parse_form_posts(posts: DataFrame) -> DataFrame:
    """Return ``post_id`` with the store, item and date ``ds`` parsed from the form-encoded body."""
    # Extract the fields in a separate step because both validation and casting reference them.
    fields = posts.withColumns(
        {name: form_field("body", name) for name in (*SERIES_KEYS, "date")}
    )
    ids = [parse_canonical_id(col(key)).alias(key) for key in SERIES_KEYS]
    return fields.select("post_id", *ids, parse_request_date("date").alias("ds"))


def join_models(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Left join (store, item, ``ds``) requests to their series' model and add a ``status``."""
    status = (
        when(col("model_id").isNull(), NO_MODEL)
        .when(col("ds").isNull(), BAD_DATE)
        .otherwise(OK)
    )
    return left_join_lookup(requests, models, SERIES_KEYS).withColumn("status", status)


def answer(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``model_id``, ``status``, prediction and bounds to (store, item, ``ds``) requests.

    All rows are preserved. Those that cannot be scored have no prediction, and ``status`` says why.
    """
    prepared_models = with_interval_terms(
        models.select(*SERIES_KEYS, "model_id", *MODEL.names)
    )
    scored = predict_with_bounds(join_models(requests, prepared_models))
    return scored.select(*requests.columns, "model_id", "status", *PREDICTION_COLUMNS)


def hourly_traffic(scored_requests: DataFrame) -> DataFrame:
    """Count requests per UTC hour and store, in total and by status."""
    status_counts = [
        count_if(col("status") == status).alias(f"n_{status}")
        for status in (NO_MODEL, BAD_DATE, OK)
    ]
    return scored_requests.groupBy(
        utc_hour("received_at").alias("hour_start"), "store"
    ).agg(count("*").alias("n_requests"), *status_counts)


def replay_requests(
    log: DataFrame, saved_models: DataFrame, history: DataFrame
) -> DataFrame:
    """Score each request with the model as of the day it was received, and join actual sales."""
    models = filter_usable_models(saved_models)
    day = utc_day("received_at")
    models_as_of = get_models_as_of(log.withColumn("day", day), models)
    requested_days = log.select(*SERIES_KEYS, parse_request_date("date").alias("ds"))
    actuals = bloom_filter_by_day(history, requested_days).withColumnRenamed(
        "y", "actual"
    )
    joined = left_join_lookup(
        parse_requests(log).withColumn("day", day), models_as_of, [*SERIES_KEYS, "day"]
    )
    joined = left_join_lookup(joined, actuals, DAY_KEYS)
    # Join the wide model rows last so that the earlier shuffles move only narrow rows.
    joined = left_join_lookup(joined, models, [*SERIES_KEYS, "model_id"])
    return predict(joined).select("request_id", *DAY_KEYS, "model_id", "yhat", "actual")


def fill_submission_template(
    template: DataFrame, test: DataFrame, models: DataFrame
) -> DataFrame:
    """Predict ``sales`` for each id in a submission template, using the id's first test record."""
    first_record = F.min(
        struct("file_name", "place", *SERIES_KEYS, col("date").alias("ds"))
    )
    requests = (
        test.groupBy("id").agg(first_record.alias("request")).select("id", "request.*")
    )
    ids = template.select("id").filter(col("id").isNotNull()).distinct()
    status = when(col("file_name").isNull(), NO_REQUEST).otherwise(col("status"))
    return answer(ids.join(requests, "id", "left"), models).select(
        "id", *DAY_KEYS, status.alias("status"), col("yhat").alias("sales")
    )
