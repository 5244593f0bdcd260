"""Packing tokenised documents into training sequences with little padding.

Documents are tokenised once and split into pieces: full windows and a remainder. Only the histogram of piece lengths
is collected to the driver. The resulting plan assigns a position to the n-th piece of each length, so positions are
computed arithmetically, without sorting the pieces or shuffling them by length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.types import StructType

from tallyweave.llm.encoding import ID_BYTES, Encoder
from tallyweave.llm.packing_plan import PackingPattern, plan_patterns
from tallyweave.llm.scratch import store
from tallyweave.llm.texts import (
    chunks,
    unflatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    with_memory_cleanup,
    broadcast_by_value,
)
from tallyweave.plans.batches import (
    arrow_schema,
    to_record_batch,
    create_small_dataframe,
)
from tallyweave.plans.joins import LookupTable

_CHUNK_BYTES = 4 << 20
_PIECE_SCHEMA = (
    "start long, length long, doc_tokens long, ids binary, task int, serial long"
)
_SLOT_SCHEMA = (
    "length long, first long, pieces long, address long, abreast long, stride long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: bytes,
    eos_id: int,
    window: int = 2048,
    min_fill: float = 0.97,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, split them into pieces and assign each piece to a training sequence.

    Returns one row per piece: `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`.
    `tokenizer` is the contents of a `tokenizers` file, and `eos_id` is appended to each document. `ids` holds
    little-endian uint32 token ids. Sequences are numbered from 0 and filled contiguously from offset 0.

    Pieces that would leave a sequence below `min_fill` of the window are concatenated and split at sequence
    boundaries, so only the last sequence can be underfilled. With `min_fill=0`, a document that fits in a window is
    never split.

    Every row is a document, even if its id is null or duplicated. A null or empty text produces only `eos_id`, a long
    one spans multiple sequences, and empty input returns no rows. Pieces of equal length are assigned positions in
    read order. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = broadcast_by_value(spark, Encoder(tokenizer))
    texts = docs.select(
        col(id_col).alias("doc_id"),
        make_valid_utf8(col(text_col).cast("string")).alias("text"),
    )
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    batch_schema = arrow_schema(schema)
    tokenize = with_memory_cleanup(
        lambda batches: _tokenize_and_split(
            batches, encoder.value, eos_id, window, batch_schema
        )
    )
    pieces = store(texts.mapInArrow(tokenize, schema), "pieces")

    cumulative_window = Window.partitionBy("length").orderBy("task")
    counts = pieces.groupBy("task", "length").count()
    counts = counts.withColumn(
        "before", F.sum("count").over(cumulative_window) - col("count")
    )
    counts = LookupTable(counts, ["task", "length"], weight="count")
    histogram = dict(counts.table.groupBy("length").sum("count").collect())
    slots = create_small_dataframe(
        spark,
        _assign_slots(plan_patterns(histogram, window), window, min_fill),
        _SLOT_SCHEMA,
    )

    assigned_pieces = (
        counts.join(pieces)
        .join(broadcast(slots), "length")
        .withColumn("turn", expr("before + serial - first"))
        .where("turn >= 0 AND turn < pieces")
        .withColumn(
            "address",
            expr("address + (turn div abreast) * stride + turn % abreast * length"),
        )
    )
    sequence_ids = expr(
        f"sequence(address div {window}, (address + length - 1) div {window})"
    )
    return (
        assigned_pieces.withColumn("sequence_id", explode(sequence_ids))
        .withColumn(
            "head", expr(f"greatest(address, sequence_id * {window}) - address")
        )
        .withColumn(
            "tail", expr(f"least(length, (sequence_id + 1) * {window} - address)")
        )
        .selectExpr(
            "doc_id",
            "start + head AS start",
            "tail - head AS length",
            "doc_tokens",
            "sequence_id",
            f"(address + head) % {window} AS offset",
            f"substring(ids, int(head * {ID_BYTES} + 1), int((tail - head) * {ID_BYTES})) AS ids",
        )
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate pieces into one row per sequence: `sequence_id`, `ids` padded to the window, and piece `lengths`."""
    padding = lit(pad_id.to_bytes(ID_BYTES, "little") * window)
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        pieces.groupBy("sequence_id")
        .agg(sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts"))
        .select(
            "sequence_id",
            substring(concat(token_ids, padding), 1, window * ID_BYTES).alias("ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    eos_id: int,
    window: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Tokenise and split a partition's documents. `serial` indexes the pieces of each length within the partition."""
    length_counts = np.zeros(window + 1, np.int64)
    for chunk in chunks(batches, "text", _CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"].fill_null(""))
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
        doc_tokens = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-doc_tokens // window))
        doc_indices = offsets_to_segment_ids(piece_offsets)
        starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        order = np.argsort(lengths, kind="stable")
        serials = length_counts[lengths]
        serials[order] += np.arange(len(order)) - np.searchsorted(
            lengths[order], lengths[order]
        )
        length_counts += np.bincount(lengths, minlength=window + 1)
        columns = {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": unflatten_bytes(
                ids.view(np.uint8), lengths_to_offsets(lengths) * ID_BYTES
            ),
            "task": np.full(len(doc_indices), TaskContext.get().partitionId()),
            "serial": serials,
        }
        yield to_record_batch(columns, schema)


def _assign_slots(
    patterns: list[PackingPattern], window: int, min_fill: float
) -> Iterator[tuple[int, ...]]:
    """Yield `_SLOT_SCHEMA` rows that map runs of equal-length pieces to token offsets in the concatenated sequences.

    Starting at `address`, pieces are placed in contiguous groups of `abreast`, one group every `stride` tokens.
    """
    assigned = Counter()
    deferred = Counter()
    address = 0
    for lengths, repeats in patterns:
        if sum(lengths) < min_fill * window:
            deferred.update(
                {
                    length: per_sequence * repeats
                    for length, per_sequence in Counter(lengths).items()
                }
            )
            continue
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, assigned[
                length
            ], per_sequence * repeats, address + offset, per_sequence, window
            assigned[length] += per_sequence * repeats
            offset += per_sequence * length
        address += repeats * window
    for length, count in sorted(deferred.items(), reverse=True):
        yield length, assigned[length], count, address, 1, length
        address += count * length
