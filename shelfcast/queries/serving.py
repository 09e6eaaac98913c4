"""Model serving queries: publish saved models, score requests and forecast without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import (
    accuracy,
    clustering,
    forecasting,
    staleness,
    uncertainty,
)
from shelfcast.operators.scoring import replay_requests
from shelfcast.plans import scoring
from shelfcast.plans.model_upkeep import publish_models
from shelfcast.plans.training import train_models
from shelfcast.queries import inputs
from shelfcast.session import new_work_dir
from shelfcast.sources.model_files import SERVICE_PREFIX, convert_model_files
from shelfcast.sources.tables import read_table, overwrite_table, stream_table
from shelfcast.streaming.requests import ScoringJob, TrafficJob
from shelfcast.streaming.sales import AccuracyJob


def publish_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the saved models to a new registry and return a summary per series."""
    models = inputs.saved_models(spark, data_dir)
    return publish_models(models, new_work_dir(spark, "registry"))


def import_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the scoring service's pickle files into a model table, recording any errors."""
    models = convert_model_files(
        read_table(spark, data_dir, "model_files"), SERVICE_PREFIX
    )
    return overwrite_table(models, new_work_dir(spark, "imported-models"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct logged request with the current model for its series."""
    requests = inputs.requests(spark, data_dir)
    models = inputs.saved_models(spark, data_dir)
    return scoring.score_requests(requests, models)


def answer_form_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw form posts and score each with the current model for its series."""
    posts = read_table(spark, data_dir, "form_posts")
    models = inputs.saved_models(spark, data_dir)
    return scoring.score_form_posts(posts, models).drop("model_id")


def train_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models, then score the logged requests using only the saved table."""
    sales = inputs.sales(spark, data_dir)
    output_dir = new_work_dir(spark, "models")
    saved_models = train_models(sales, output_dir, inputs.RUN_DATE)
    return scoring.score_requests(inputs.requests(spark, data_dir), saved_models).drop(
        "model_id"
    )


def replay_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time prediction for each request alongside actual sales."""
    requests = inputs.requests(spark, data_dir)
    models = inputs.saved_models(spark, data_dir)
    return replay_requests(requests, models, inputs.history(spark, data_dir))


def series_needing_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series with a missing or stale model, along with their request counts."""
    sales = inputs.sales(spark, data_dir)
    models = inputs.serving_models(spark, data_dir)
    return staleness.find_series_needing_refit(
        sales, models, inputs.requests(spark, data_dir)
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each current model has higher out-of-sample error than its previous version."""
    history = inputs.history(spark, data_dir)
    models = inputs.saved_models(spark, data_dir)
    return accuracy.compare_model_versions(history, models)


def forecast_from_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full forecast table from the current models and the latest history."""
    series = inputs.series(spark, data_dir)
    models = inputs.serving_models(spark, data_dir)
    return forecasting.forecast_from_models(series, models)


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each current model's forecast into trend, weekly and yearly components."""
    return forecasting.forecast_components(inputs.serving_models(spark, data_dir))


def sampled_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current model's forecast with intervals from its predictive distribution."""
    return uncertainty.sampled_intervals(inputs.serving_models(spark, data_dir))


def horizon_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current model's total demand over the horizon, with lower and upper quantiles."""
    return uncertainty.horizon_demand(inputs.serving_models(spark, data_dir))


def cluster_seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the series into at most eight clusters by weekly and yearly seasonality."""
    return clustering.cluster_seasonal_profiles(inputs.serving_models(spark, data_dir))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming scoring job over all available requests and return its output."""
    job = ScoringJob(
        spark, new_work_dir(spark, "answers"), inputs.serving_models(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "scoring_requests"))


def stream_request_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed requests per hour and store, broken down by status."""
    job = TrafficJob(
        spark, new_work_dir(spark, "traffic"), inputs.serving_models(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "scoring_requests"))


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each current model's out-of-sample error against the sales stream."""
    job = AccuracyJob(
        spark, new_work_dir(spark, "accuracy"), inputs.serving_models(spark, data_dir)
    )
    return job.catch_up(inputs.sales_stream(spark, data_dir))
