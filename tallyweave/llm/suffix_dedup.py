"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

Prefix doubling finds the suffixes that share a core. A substring is duplicated if and only if its core repeats along
with its flanks, the remaining bytes on either side. The suffixes of each core are therefore sorted by flank, and the
longest common prefixes (LCP) of adjacent entries identify duplicates with byte precision. This runs in blocks of
bounded size. When a core's suffixes cross a block boundary, however many there are, the block's distinct substrings
go through an additional distributed sort.
"""

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    substring,
    unhex,
    zip_with,
)
from xxhash import xxh3_128_digest

from tallyweave.llm.prefix_doubling import split_phrases, find_repeated_cores, rerank
from tallyweave.llm.scratch import Materializer, passing_tables, release_shuffles
from tallyweave.llm.texts import chunks, flatten_bytes
from tallyweave.plans.batches import arrow_schema, to_record_batch
from tallyweave.plans.joins import LookupTable

_FLANK_SCHEMA = "rank long, core_phrases byte, core_bytes int, text_id long, start long, left binary, right binary"
_MATCH_SCHEMA = "rank long, next long, text_id long, start long, end long"
_CORE_KEY = ["rank", "core_phrases", "core_bytes"]
_ROW_BATCH_SIZE = 8192
_BLOCK_BYTES = 2 << 20


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    text_col: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `carry` columns, `n_bytes`, maximal `removed` spans (`start`, `end`) and `kept` bytes of each text.

    Texts are processed as UTF-8 bytes. A byte is removed if it is part of a substring of `min_bytes` bytes that also
    occurs at another position, in the same text or another. All occurrences are removed, and substrings never cross
    text boundaries. A span boundary can fall inside a multi-byte character.

    Each row is a separate text regardless of its id, so duplicate rows match each other. Null texts are treated as
    empty. A text is never split and needs about 25 bytes of memory per input byte. Result columns replace `carry`
    columns of the same name, and empty input gives empty output.
    """
    if min_bytes < 4:
        raise ValueError("min_bytes must be at least 4")
    passthrough_cols = [
        name for name in carry if name not in ("n_bytes", "removed", "kept")
    ]
    content = coalesce(col(text_col).cast("binary"), lit(b""))
    digest = unhex(sha2(content, 256)).alias("digest")
    keyed_docs = docs.select(
        F.struct(*passthrough_cols).alias("row"), content.alias("content"), digest
    )
    with passing_tables(docs.sparkSession) as materialize:
        texts = materialize(
            _deduplicate_texts(keyed_docs.where(F.length("content") >= min_bytes)),
            "texts",
        )
        release_shuffles(docs.sparkSession)
        full_text_spans = texts.where("copied").selectExpr(
            "text_id", "0L AS start", "end"
        )
        spans = _merge(
            _find_duplicate_spans(texts, min_bytes, materialize).unionByName(
                full_text_spans
            )
        )
        removals = LookupTable(
            spans.join(texts.select("text_id", "digest"), "text_id").drop("text_id"),
            ["digest"],
        )
    release_shuffles(docs.sparkSession)
    return (
        removals.join(keyed_docs, "left")
        .withColumn("removed", coalesce("removed", array()))
        .select(
            "row.*",
            F.length("content").cast("long").alias("n_bytes"),
            "removed",
            _remove_spans(col("content"), col("removed")).alias("kept"),
        )
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate `content` so that identical texts are processed once, flagging those with duplicates as `copied`."""
    return (
        docs.groupBy("digest")
        .agg(any_value("content").alias("content"), (count("*") > 1).alias("copied"))
        .withColumns(
            {
                "text_id": monotonically_increasing_id(),
                "end": F.length("content").cast("long"),
            }
        )
    )


def _find_duplicate_spans(
    texts: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Find possibly overlapping spans that cover exactly the repeated substrings in the deduplicated texts."""
    suffixes = (
        find_repeated_cores(texts, min_bytes, materialize)
        .groupBy("text_id")
        .agg(collect_list(F.struct("phrase", "rank")).alias("suffixes"))
        .join(texts.select("text_id", "content"), "text_id")
    )
    flank_schema = arrow_schema(_FLANK_SCHEMA)
    match_schema = arrow_schema(_MATCH_SCHEMA)

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chunks(batches, "right", _BLOCK_BYTES):
            yield from _compare_flanks(block, min_bytes, match_schema)

    matches = materialize(
        suffixes.mapInArrow(
            lambda batches: _extract_flanks(batches, min_bytes, flank_schema),
            _FLANK_SCHEMA,
        )
        .repartitionByRange(*_CORE_KEY, "text_id", "start")
        .sortWithinPartitions(*_CORE_KEY)
        .mapInArrow(find_matches, _MATCH_SCHEMA),
        "repeated_strings",
    )
    release_shuffles(texts.sparkSession)
    cross_block_matches = rerank(matches.where("rank IS NOT NULL"), materialize).drop(
        "rank"
    )
    return (
        matches.where("rank IS NULL")
        .drop("rank", "next")
        .unionByName(cross_block_matches)
    )


def _extract_flanks(
    batches: Iterator[pa.RecordBatch], min_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes before (reversed) and after each core, limited to the extent of substrings with that core."""
    rows = []
    for chunk in chunks(batches, "content"):
        for text_id, suffixes, content in zip(*chunk.columns, strict=True):
            for row in _extract_text_flanks(
                text_id.as_py(), suffixes.values, content.as_py(), min_bytes
            ):
                rows.append(row)
                if len(rows) == _ROW_BATCH_SIZE:
                    yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
                    rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def _extract_text_flanks(
    text_id: int, suffixes: pa.StructArray, content: bytes, min_bytes: int
) -> Iterator[tuple]:
    starts, left_starts, core_phrases = split_phrases(content, min_bytes)
    for offset in range(0, len(suffixes), _ROW_BATCH_SIZE):
        phrases, ranks = (
            field.to_numpy()
            for field in suffixes.slice(offset, _ROW_BATCH_SIZE).flatten()
        )
        sizes = core_phrases[phrases]
        stops = np.minimum(left_starts[phrases + 1] - 1 + min_bytes, len(content))
        cores = np.column_stack(
            [
                ranks,
                sizes,
                left_starts[phrases],
                starts[phrases],
                starts[phrases + sizes],
                stops,
            ]
        )
        for rank, size, left_start, start, end, stop in cores.tolist():
            if stop - left_start >= min_bytes:
                yield rank, size, end - start, text_id, start, content[
                    left_start:start
                ][::-1], content[end:stop]


def _compare_flanks(
    block: pa.RecordBatch, min_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans within a block, then cross-block candidates with their digest in (`rank`, `next`)."""
    cores = np.stack([block[name].to_numpy() for name in _CORE_KEY], axis=1)
    groups = np.r_[0, np.cumsum((cores[1:] != cores[:-1]).any(1))]
    is_boundary = (groups == 0) | (groups == groups[-1])
    left = _SortedFlanks(groups, block["left"])
    right = _SortedFlanks(groups, block["right"])
    flank_bytes = min_bytes - cores[:, -1]
    min_left_len = np.full(len(groups), min_bytes)
    max_left_len = np.full(len(groups), -1)
    boundary_rows, left_lens = [], []
    for left_len in range(left.lengths.max() + 1):
        rows = np.flatnonzero(
            (left_len <= left.lengths) & (flank_bytes - left_len <= right.lengths)
        )
        substring_ids = left.classes(left_len, rows) * (
            len(groups) + 1
        ) + right.classes(flank_bytes - left_len, rows)
        _, first_indices, inverse, counts = np.unique_all(substring_ids)
        repeated = rows[counts[inverse] > 1]
        min_left_len[repeated], max_left_len[repeated] = (
            np.minimum(min_left_len[repeated], left_len),
            left_len,
        )
        boundary_rows += rows[first_indices][is_boundary[rows[first_indices]]].tolist()
        left_lens += [left_len] * (len(boundary_rows) - len(left_lens))

    text_ids = block["text_id"].to_numpy()
    starts = block["start"].to_numpy()
    rows = np.flatnonzero(max_left_len >= 0)
    spans = {
        "start": starts[rows] - max_left_len[rows],
        "end": starts[rows] - min_left_len[rows] + min_bytes,
    }
    null_digests = dict.fromkeys(["rank", "next"], pa.nulls(len(rows)))
    yield to_record_batch({"text_id": text_ids[rows], **null_digests, **spans}, schema)

    left_flanks = block["left"].to_pylist()
    right_flanks = block["right"].to_pylist()
    core_keys = cores.tolist()

    def hash_substring(row: int, left_len: int) -> bytes:
        flanks = (
            left_flanks[row][:left_len]
            + right_flanks[row][: flank_bytes[row] - left_len]
        )
        return xxh3_128_digest(struct.pack("<4q", *core_keys[row], left_len) + flanks)

    digests = b"".join(map(hash_substring, boundary_rows, left_lens))
    digest_halves = np.frombuffer(digests, np.int64)
    span_starts = starts[boundary_rows] - np.array(left_lens, np.int64)
    candidates = {
        "text_id": text_ids[boundary_rows],
        "start": span_starts,
        "end": span_starts + min_bytes,
    }
    yield to_record_batch(
        {"rank": digest_halves[::2], "next": digest_halves[1::2], **candidates}, schema
    )


class _SortedFlanks:
    """A longest common prefix (LCP) array over byte strings sorted within their groups."""

    def __init__(self, groups: np.ndarray, flanks: pa.Array) -> None:
        keys = pa.table({"group": groups, "flank": flanks})
        order = pc.sort_indices(
            keys, [(name, "ascending") for name in keys.column_names]
        ).to_numpy()
        content, offsets = flatten_bytes(flanks)
        self.lengths = np.diff(offsets)
        width = self.lengths.max() + 1
        lengths = self.lengths[order]
        matrix = np.lib.stride_tricks.sliding_window_view(
            np.pad(content, (0, width)), width
        )[offsets[order]]
        mismatches = matrix[1:] != matrix[:-1]
        mismatches[:, -1] = True
        lcp = np.minimum.reduce([mismatches.argmax(1), lengths[1:], lengths[:-1]])
        self._shared = np.r_[-1, np.where(groups[1:] == groups[:-1], lcp, -1)]
        self._places = np.argsort(order)

    def classes(self, length: int | np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return equivalence class ids for `rows`, by group and first `length` bytes. `length` may vary by group."""
        return np.cumsum(self._shared < length)[self._places[rows]]


def _merge(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted array per text."""
    window = Window.partitionBy("text_id").orderBy("start")
    max_preceding_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > max_preceding_end)
        .withColumn("run", count_if("opens").over(window))
        .groupBy("text_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("text_id")
        .agg(sort_array(collect_list(F.struct("start", "end"))).alias("removed"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"].cast("array<int>"), 0)
    ends = array_append(spans["start"].cast("array<int>"), F.length(content))
    # Casts between binary and string neither copy nor validate, and only strings can be concatenated in one step.
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return concat_ws("", parts).cast("binary")
