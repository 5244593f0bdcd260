"""Near-duplicate detection by SimHash, with deletion-variant signatures (Zhang et al. 2013).

When fingerprints within Hamming distance d are split into d // 2 + 1 segments, one segment must differ in at most one
bit. Each segment is indexed once per bit with that bit as a wildcard, so two such fingerprints share a signature. For
d = 4 this gives keys of 20 or 21 bits, compared with 12 or 13 for exact segment matching.

Fingerprints are deduplicated first. With billions of documents, chance collisions make every signature bucket large,
so oversized buckets are subdivided by an exact match on a stripe (an interleaved subset) of the other bits. Buckets
that remain oversized are large clusters of near-duplicates, and are split into blocks. Each pair of blocks (a tile)
can be compared in a separate task. A task emits only enough edges to connect its matches, never all pairs.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyweave.llm.components import find_connected_components, build_spanning_forest
from tallyweave.llm.scratch import passing_tables, store
from tallyweave.llm.texts import map_texts
from tallyweave.plans.joins import LookupTable
from tallyweave.plans.workspace import checkpoint

SEED = 42
BLOCK_SIZE = 512
_BITS = 64
_SHINGLES_AT_ONCE = 1 << 15
_PAIRS_AT_ONCE = 1 << 20
_HELD_LINKS = 1 << 14


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Cluster near-duplicates, returning `key`, `carry` columns, `fingerprint`, `component` and `component_id` per row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. `component` is the smallest
    fingerprint and `component_id` the smallest key in the connected component.

    A null text or one without words has fingerprint 0 and is matched like any other. Texts are not truncated. Rows
    with duplicate keys are each clustered by their own text. `component_id` ignores null keys, and is null if all keys
    in the component are null. A tied vote sets the bit to 0, empty input gives empty output, and result columns
    replace `carry` columns of the same name.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must lie between 0 and {_BITS - 1}")

    def hash_texts(texts: pa.Array) -> list[list[int]]:
        return [
            [
                fingerprint(content, shingle_words)
                for content in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    hashed_docs = store(
        map_texts(docs, text_col, [key, *carry], "fingerprint long", hash_texts),
        "fingerprints",
    )
    with passing_tables(docs.sparkSession) as materialize:
        counts = hashed_docs.groupBy("fingerprint").agg(
            F.min(key).alias("_first"), count("*").alias("_rows")
        )
        distinct = materialize(counts, "distinct")
        roots = find_connected_components(link_fingerprints(distinct, max_distance))
        members = roots.selectExpr(
            "explode(array(node, root)) AS fingerprint", "root AS _root"
        ).distinct()
        duplicates = distinct.join(members, "fingerprint", "left").where(
            "_root IS NOT NULL OR _rows > 1"
        )
        duplicates = materialize(
            duplicates.withColumn("_root", coalesce("_root", "fingerprint")), "shared"
        )
        component_ids = LookupTable(
            duplicates.groupBy("_root").agg(F.min("_first").alias("_name")), ["_root"]
        )
        components = LookupTable(
            component_ids.join(duplicates).drop("_first"),
            ["fingerprint"],
            weight="_rows",
        )
    return components.join(hashed_docs, "left").select(
        *[
            name
            for name in hashed_docs.columns
            if name not in ("component", "component_id")
        ],
        coalesce("_root", "fingerprint").alias("component"),
        coalesce("_name", key).alias("component_id"),
    )


def fingerprint(content: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text with too few words forms a single shingle.
    """
    words = content.lower().split()
    size = min(shingle_words, len(words))
    num_shingles = len(words) - size + 1 if words else 0
    votes = np.zeros(_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_AT_ONCE):
        stop = min(start + _SHINGLES_AT_ONCE, num_shingles)
        shingles = map(
            b" ".join,
            zip(
                *(words[start + shift : stop + shift] for shift in range(size)),
                strict=True,
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", stop - start
        )
        votes += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS).sum(0, np.uint16)
        )
    return int(np.packbits(2 * votes > num_shingles).view("<i8")[0])


def link_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Return edges from a `node` to a smaller `parent` that connect all fingerprints within `max_distance` bits."""
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signatures = explode(_signatures(F.col("fingerprint"), max_distance))
    index = (
        distinct.select("fingerprint")
        .repartition(partitions, "fingerprint")
        .withColumn("signature", signatures)
    )
    tiles = _build_candidate_tiles(index, _stripes(F.col("fingerprint"), max_distance))
    return tiles.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance),
        "node long, parent long",
    )


def _build_candidate_tiles(index: DataFrame, stripes: Column) -> DataFrame:
    """Self-join the index on `signature`, returning pairs of size-bounded fingerprint lists (`ones`, `others`)."""
    skewed = LookupTable(
        _find_skewed_signatures(index, stripes), ["signature"], weight="blocks"
    )
    tiles = (
        skewed.join(index, "anti")
        .repartition(
            "signature"
        )  # Most signatures are unique, so map-side aggregation would not help.
        .groupBy("signature")
        .agg(collect_list("fingerprint").alias("ones"))
        .where("size(ones) > 1")
        .selectExpr("ones", "ones AS others")
    )
    any_diverse, any_dense = skewed.table.selectExpr(
        "any(diverse)", "any(NOT diverse)"
    ).first()
    if any_diverse:
        striped = (
            skewed.join(index)
            .where("diverse")
            .select("*", posexplode(stripes).alias("stripe", "bits"))
        )
        refined_index = striped.select(
            "fingerprint", xxhash64("signature", "stripe", "bits").alias("signature")
        )
        tiles = tiles.union(_build_candidate_tiles(refined_index, stripes=lit([0])))
    if any_dense:
        block_id = expr("pmod(xxhash64(fingerprint), blocks) AS block")
        dense = skewed.join(index).where("NOT diverse")
        blocks = checkpoint(
            dense.groupBy("signature", block_id).agg(
                collect_list("fingerprint").alias("ones")
            )
        )
        replicated_blocks = blocks.selectExpr(
            "signature", "explode(sequence(0, block)) AS block", "ones AS others"
        )
        tiles = tiles.union(
            blocks.join(replicated_blocks, ["signature", "block"]).select(
                "ones", "others"
            )
        )
    return tiles


def _find_skewed_signatures(index: DataFrame, stripes: Column) -> DataFrame:
    """Find signatures that need multiple `blocks`, flagged as `diverse` if splitting by stripe saves comparisons."""
    stripe_counts = index.groupBy(
        "signature", stripes[0].alias("bits"), F.size(stripes).alias("stripes")
    ).count()
    bucket_stats = stripe_counts.groupBy("signature").agg(
        ceil(F.sum("count") / BLOCK_SIZE).alias("blocks"),
        expr("2 * sum(stripes * pow(count, 2)) < pow(sum(count), 2) AS diverse"),
    )
    return bucket_stats.where("blocks > 1")


def _stripes(fingerprints: Column, max_distance: int) -> Column:
    """Split the bits into `max_distance + 1` interleaved stripes, so that near-duplicates match on at least one."""
    mask = sum(1 << bit for bit in range(0, _BITS - 1, max_distance + 1))
    return array(
        *(
            shiftrightunsigned(fingerprints, shift).bitwiseAND(mask)
            for shift in range(max_distance + 1)
        )
    )


def _signatures(fingerprints: Column, max_distance: int) -> Column:
    """Build one deletion-variant signature per bit, combining the rest of its segment with the bit's index."""
    num_segments = max(2, max_distance // 2 + 1)
    variants = []
    for low, high in pairwise(
        _BITS * segment // num_segments for segment in range(num_segments + 1)
    ):
        for bit in range(low, high):
            mask = (1 << (high - low)) - 1 - (1 << (bit - low))
            variants.append(
                shiftrightunsigned(fingerprints, low).bitwiseAND(mask) * _BITS + bit
            )
    return array(*variants)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting the matches in each tile. Tiles of similar size are padded and compared in batches."""
    nodes = parents = np.zeros(0, np.int64)
    for tiles in batches:
        left_lists = tiles["ones"]
        right_lists = tiles["others"]
        widths = 1 << np.ceil(
            np.log2(np.maximum(left_lists.value_lengths(), right_lists.value_lengths()))
        ).astype(int)
        for width in np.unique(widths):
            indices = np.flatnonzero(widths == width)
            for rows in np.array_split(
                indices,
                min(len(indices), -(-len(indices) * width**2 // _PAIRS_AT_ONCE)),
            ):
                left = _pad_lists(left_lists, rows, width)
                right = _pad_lists(right_lists, rows, width)
                distances = np.bitwise_count(
                    (left[:, :, None] ^ right[:, None, :]).view(np.uint64)
                )
                tile, row, col = np.nonzero(
                    (distances > 0) & (distances <= max_distance)
                )
                if len(tile):
                    nodes, parents = build_spanning_forest(
                        np.r_[nodes, left[tile, row]], np.r_[parents, right[tile, col]]
                    )
                if len(nodes) > _HELD_LINKS:
                    yield pa.record_batch({"node": nodes, "parent": parents})
                    nodes = parents = nodes[:0]
    yield pa.record_batch({"node": nodes, "parent": parents})


def _pad_lists(lists: pa.ListArray, rows: np.ndarray, width: int) -> np.ndarray:
    """Return the selected lists as a matrix, padding each to `width` with its last value."""
    offsets = lists.offsets.to_numpy()
    return lists.values.to_numpy()[
        np.minimum(offsets[rows, None] + np.arange(width), offsets[rows + 1, None] - 1)
    ]
