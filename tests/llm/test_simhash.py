import random
import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tallyweave.llm import queries, simhash
from tallyweave.llm.components import find_connected_components
from tallyweave.llm.simhash import fingerprint, group_near_duplicates, link_fingerprints
from tallyweave.plans.batches import create_small_dataframe
from tests.compare import assert_same_rows, data_folder, to_tuples
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents,
    load_table_rows,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def brute_force_components(fingerprints: list[int], max_distance: int) -> list[int]:
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(values)).min(1), labels
    ):
        labels = next_labels
    return labels.tolist()


@pytest.mark.parametrize(
    "text", ["", " \n", "One", "a B c", "a b c d e", "É é X x\x1c y\x0bz w w w w w w"]
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 4) == signed(reference_fingerprint(text))


@pytest.mark.parametrize("distance", [1, 4])
def test_linked_components_match_brute_force_with_skewed_signatures(
    spark, monkeypatch, any_size, distance
):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 16)
    rng = random.Random(distance)
    # The last 300 centers simulate a chance collision on the first segment; their neighbors differ in all other segments.
    centers = [rng.getrandbits(64) for _ in range(150)] + [
        rng.getrandbits(32) << 32 for _ in range(300)
    ]
    bit_flips = [
        rng.sample(range(64), rng.choice([distance, distance + 1])) for _ in range(150)
    ]
    bit_flips += [
        (rng.sample(range(32, 42), 2) + rng.sample(range(42, 64), 2))[:distance]
        for _ in range(300)
    ]
    values = {
        *centers,
        *(
            center ^ sum(1 << bit for bit in bits)
            for center, bits in zip(centers, bit_flips, strict=True)
        ),
    }
    values = sorted(
        values | {centers[0] ^ rng.getrandbits(14) for _ in range(250)}, key=signed
    )
    fingerprints_df = create_small_dataframe(
        spark, [(signed(value),) for value in values], "fingerprint long"
    )
    edges = set(to_tuples(link_fingerprints(fingerprints_df, distance)))
    components = {signed(value): {signed(value)} for value in values}
    for node, parent in edges:
        merged = components[node] | components[parent]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        signed(values[root_idx])
        for root_idx in brute_force_components(values, distance)
    ]
    assert [min(components[signed(value)]) for value in values] == expected


def test_near_duplicate_clique_produces_linear_edge_count(spark):
    values = [
        (1 << high_bit | 1 << low_bit,)
        for high_bit in range(60)
        for low_bit in range(high_bit)
    ]
    assert link_fingerprints(
        create_small_dataframe(spark, values, "fingerprint long"), 4
    ).count() < 4 * len(values)


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(1000, 1100), 100)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (500, leaf) for leaf in range(300)
    ]
    roots_df = find_connected_components(
        create_small_dataframe(spark, edges, "node long, parent long")
    )
    assert_same_rows(
        roots_df,
        [(node, 1000) for node in range(1001, 1100)]
        + [(node, 0) for node in [*range(1, 300), 500]],
    )


def test_groups_edge_case_rows_by_text(spark):
    rows = make_edge_case_rows()
    result_df = group_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    ).drop("component")
    expected_group_ids = [1, 1, 2, 2, None, 3, 3, 3, 3, 6, 7, 8, -9]
    fingerprints = [
        (doc_id, signed(reference_fingerprint(text))) for doc_id, text, _ in rows
    ]
    assert_same_rows(
        result_df,
        [
            (*row, group_id)
            for row, group_id in zip(fingerprints, expected_group_ids, strict=True)
        ],
    )


def test_empty_table_returns_no_groups(spark):
    assert group_near_duplicates(make_documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    docs = sorted(
        (doc["doc_id"], reference_fingerprint(doc["text"]))
        for doc in load_table_rows("documents")
    )
    root_indices = brute_force_components([value for _, value in docs], 4)
    expected = [
        (doc_id, f"{value:016x}", docs[root_idx][0])
        for (doc_id, value), root_idx in zip(docs, root_indices, strict=True)
    ]
    assert_same_rows(
        queries.find_near_duplicate_groups(spark, data_folder("sf0.01")), expected
    )


def test_skewed_signature_block_count_uses_all_fingerprints(spark):
    sizes_df = spark.range(40).selectExpr(
        "id AS signature", f"{simhash.BLOCK_SIZE} + id % 2 AS size"
    )
    index_df = sizes_df.selectExpr(
        "signature", "explode(sequence(signature + 1, signature + size)) AS fingerprint"
    )
    skewed_df = simhash._find_skewed_signatures(index_df, lit([0]))
    assert_same_rows(
        skewed_df.select("signature", "blocks"),
        [(signature, 2) for signature in range(1, 40, 2)],
    )
