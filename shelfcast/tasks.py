"""Run plain Python in Spark tasks for expensive per-row work: file I/O, API calls or models."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

_ROWS_PER_BATCH = 1024


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``transform`` to each partition as an iterator of dicts, using Arrow for transfer."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(row for batch in batches for row in batch.to_pylist())
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(process_partition, schema)
