"""Incremental top-k tag ranking over a stream of tagged rows."""

from pyspark.sql import DataFrame

from tallyweave.operators.tags import count_tags, top_tags
from tallyweave.streaming.job import StreamJob, stream_to_top_k


def track_top_tags(stream: DataFrame, folder: str, k: int = 10) -> StreamJob:
    """Maintain the `k` most frequent `tags`. All tags are counted, so later entrants to the top-k have exact counts."""
    return stream_to_top_k(
        count_tags(stream),
        folder,
        "tag",
        "tag_count",
        lambda counts: top_tags(counts, k),
    )
