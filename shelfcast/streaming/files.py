"""Ingest the sales files that appear in a watched folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from shelfcast.functions.columns import all_not_null
from shelfcast.operators.history import filter_complete_sales
from shelfcast.schemas import BIGINT, DATE, SALES, STRING, build_schema
from shelfcast.session import cached
from shelfcast.sources.tables import read_parquet_or_empty, overwrite_table
from shelfcast.streaming.job import StreamingJob

INGESTED_FILES_SCHEMA = build_schema(
    file_name=STRING,
    n_accepted=BIGINT,
    n_rejected=BIGINT,
    units=BIGINT,
    first_day=DATE,
    last_day=DATE,
)


class FileIngestJob(StreamingJob):
    """Appends complete records from ``csv_files.stream_records`` to a typed sales table.

    The checkpoint assigns each file to one batch, and each batch writes to its own table
    partition. Replaying a batch overwrites that partition, so ingestion is idempotent.
    """

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = all_not_null(*SALES.names)
        accepted_date = when(is_accepted, col("date"))
        with cached(batch_df):
            sales = filter_complete_sales(batch_df).select(*SALES.names)
            file_stats = batch_df.groupBy("file_name").agg(
                count_if(is_accepted).alias("n_accepted"),
                count_if(~is_accepted).alias("n_rejected"),
                F.sum(when(is_accepted, col("sales"))).alias("units"),
                F.min(accepted_date).alias("first_day"),
                F.max(accepted_date).alias("last_day"),
            )
            overwrite_table(sales, f"{self.folder}/sales/batch={batch_id}")
            overwrite_table(file_stats, f"{self.folder}/files/batch={batch_id}")

    def sales(self) -> DataFrame:
        """Return the typed sales table."""
        return read_parquet_or_empty(self.spark, f"{self.folder}/sales", SALES)

    def result(self) -> DataFrame:
        """Return accepted and rejected record statistics for each file that contained records."""
        return read_parquet_or_empty(
            self.spark, f"{self.folder}/files", INGESTED_FILES_SCHEMA
        )
