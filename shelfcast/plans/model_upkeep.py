"""Maintain the model tables: publish saved models for serving, and refit stale models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from shelfcast.operators.fitting import fit_models, training_rmse
from shelfcast.operators.models import newest_models, rejection_reason
from shelfcast.operators.staleness import find_changed_series, model_rmse
from shelfcast.schemas import MODELS, TRAINED_MODELS
from shelfcast.session import cached
from shelfcast.settings import DEFAULT_SETTINGS, SERIES_KEYS, ModelSettings
from shelfcast.sources.forecast_store import read_models, split_by_training_date
from shelfcast.sources.ledger import Ledger, latest_by
from shelfcast.sources.tables import append_new_rows, overwrite_table


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Load models from a registry's ``serving`` table, a ``model_ledger``, or a plain table."""
    ledger = model_ledger(spark, path)
    if not ledger.n_batches():
        return read_models(spark, path)
    if set(TRAINED_MODELS.names) <= set(ledger.stored_columns()):
        return ledger.read().select(*MODELS.names)
    return Ledger(spark, path, MODELS, newest_models).read()


def model_ledger(spark: SparkSession, path: str) -> Ledger:
    """Return a ledger with one fitted model per series, for jobs that refit incrementally."""
    return Ledger(spark, path, TRAINED_MODELS, latest_by(*SERIES_KEYS))


def serving_table(spark: SparkSession, registry: str) -> Ledger:
    """Return the registry's serving table, which holds one usable model per series."""
    return Ledger(spark, f"{registry}/serving", MODELS, newest_models)


def publish_models(
    models: DataFrame, registry: str, single_batch: bool = False
) -> DataFrame:
    """Upsert models into the serving table by run. A newer usable model replaces an older one.

    Unusable models are written to ``<registry>/rejected`` with a reason. Publishing is idempotent
    and independent of run order; ``single_batch`` writes all runs to one directory. Returns, for
    each input series, the model now served and the counts of usable and rejected models.
    """
    serving = serving_table(models.sparkSession, registry)
    validated = models.select(*MODELS.names, rejection_reason().alias("reason"))
    is_usable = col("reason").isNull()
    with cached(validated):
        rejected = validated.filter(~is_usable)
        usable = validated.filter(is_usable).drop("reason")
        append_new_rows(rejected, f"{registry}/rejected", "model_id", "training_date")
        for batch in [usable] if single_batch else split_by_training_date(usable):
            serving.append(batch)
    counts = validated.groupBy(*SERIES_KEYS).agg(
        count_if(is_usable).alias("n_usable"), count("reason").alias("n_rejected")
    )
    return counts.join(serving.read(), list(SERIES_KEYS), "left").select(
        *SERIES_KEYS, "model_id", "training_date", "n_usable", "n_rejected"
    )


def trained_models_table(spark: SparkSession, base_path: str) -> Ledger:
    """Return a ledger with one fitted model per series, each with a hash of its training inputs."""
    return model_ledger(spark, f"{base_path}/models")


def refit_changed(
    series: DataFrame,
    base_path: str,
    training_date: date | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and upsert models for packed series that are new or whose history or settings changed.

    Returns each stored model's ``action`` ('new', 'refitted' or 'kept'), its ``rmse``, and
    ``rmse_before``, the RMSE of the series' previous model on the same history.
    """
    table = trained_models_table(series.sparkSession, base_path)
    previous_models = table.read()
    with cached(find_changed_series(series, previous_models, settings)) as changed:
        table.append(fit_models(changed, settings, training_date))
        previous_rmse = model_rmse(changed, previous_models).withColumnRenamed(
            "rmse", "displaced_rmse"
        )
        previous_rmse = overwrite_table(
            previous_rmse, f"{base_path}/displaced/version={table.n_batches()}"
        )
    action = (
        when(col("former_id").isNull(), "new")
        .when(col("displaced_rmse").isNotNull(), "refitted")
        .otherwise("kept")
    )
    rmse_before = when(action == "kept", training_rmse()).otherwise(
        col("displaced_rmse")
    )
    previous_ids = previous_models.select(
        *SERIES_KEYS, col("model_id").alias("former_id")
    )
    return (
        table.read()
        .join(previous_ids, list(SERIES_KEYS), "left")
        .join(previous_rmse, list(SERIES_KEYS), "left")
        .select(
            *SERIES_KEYS,
            action.alias("action"),
            "n_days",
            rmse_before.alias("rmse_before"),
            training_rmse().alias("rmse"),
        )
    )
