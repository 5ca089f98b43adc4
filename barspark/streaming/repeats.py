"""Streaming deduplication."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    stream: DataFrame, id_column: str, remember: str | None = None
) -> DataFrame:
    """Keep the first row for each ID. By default, seen IDs are retained in state indefinitely.

    ``remember`` sets a state TTL, such as "7 days", for sources whose duplicates arrive within that
    interval. It is measured in processing time, so late rows are never dropped for being late.

    Streaming deduplication shuffles all rows with an ID to the task that holds its state. Each task
    therefore deduplicates its Arrow batches first, to limit skew from a heavily duplicated ID.
    """

    def deduplicate_locally(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column], return_index=True)
            yield batch.take(first_indices)

    locally_deduplicated = stream.mapInArrow(deduplicate_locally, stream.schema)
    if remember is None:
        return locally_deduplicated.dropDuplicates([id_column])
    return (
        locally_deduplicated.withColumn("seen_at", F.current_timestamp())
        .withWatermark("seen_at", remember)
        .dropDuplicatesWithinWatermark([id_column])
        .drop("seen_at")
    )
