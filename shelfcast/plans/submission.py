"""Fill in a submission template from the three landed datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.fitting import fit_models
from shelfcast.operators.models import filter_usable_models
from shelfcast.operators.scoring import fill_submission_template
from shelfcast.operators.series import pack_sales
from shelfcast.schemas import CSV_DATASETS
from shelfcast.settings import DEFAULT_SETTINGS, ModelSettings
from shelfcast.sources.csv_files import read_records
from shelfcast.sources.tables import overwrite_table, get_overwrite_writer


def write_submission(
    spark: SparkSession,
    landing_path: str,
    output: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on the sales, predict the test records, and write ``<output>/submission`` as CSV.

    Also writes and returns ``<output>/answers``, which holds each id's request and a status that
    explains any missing prediction.
    """

    def read_dataset(dataset: str) -> DataFrame:
        return read_records(spark, f"{landing_path}/{dataset}", CSV_DATASETS[dataset])

    models = filter_usable_models(
        fit_models(pack_sales(read_dataset("train")), settings)
    )
    filled = fill_submission_template(
        read_dataset("sample_submission"), read_dataset("test"), models
    )
    predictions = overwrite_table(filled, f"{output}/answers")
    writer = get_overwrite_writer(
        predictions.select("id", "sales"), f"{output}/submission"
    )
    writer.save(format="csv", header=True)
    return predictions
