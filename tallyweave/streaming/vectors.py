"""Similarity search between a stream of vectors and a static set of probe vectors."""

from pyspark.sql import DataFrame

from tallyweave.operators.vectors.hyperplanes import Hyperplanes
from tallyweave.operators.vectors.similarity import (
    similarity_join,
    filter_valid_vectors,
)
from tallyweave.sources.batched import AppendTable
from tallyweave.streaming.job import StreamJob, stream_to_table


def match_probes(
    vectors: DataFrame,
    probes: DataFrame,
    folder: str,
    planes: Hyperplanes,
    max_distance: float,
) -> StreamJob:
    """Append each valid vector-probe pair that shares an LSH bucket and is closer than `max_distance`, exactly once.

    Each micro-batch is joined as a static DataFrame, so the probes are broadcast only if they are small enough.
    """
    valid_probes = filter_valid_vectors(probes, planes.dimension)

    def write_batch(matches: AppendTable, batch: DataFrame, label: str) -> None:
        matches.append(
            similarity_join(batch, valid_probes, planes, max_distance), label
        )

    return stream_to_table(
        filter_valid_vectors(vectors, planes.dimension),
        folder,
        AppendTable,
        write_batch,
    )
