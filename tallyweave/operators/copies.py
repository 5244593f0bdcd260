"""Deduplication of rows that were delivered more than once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by `key`, assuming rows with the same key are identical.

    In batch queries, Spark partially deduplicates before the shuffle. In streaming queries it does not, and would
    send all duplicates of a row to one task, so they are first dropped within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch[key].dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(codes, return_index=True)[1])

    pre_deduplicated = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return pre_deduplicated.dropDuplicates([key])
