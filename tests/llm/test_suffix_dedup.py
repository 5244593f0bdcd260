import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest

from tallyweave.llm import queries
from tallyweave.llm.prefix_doubling import split_phrases, rerank
from tallyweave.llm.scratch import store
from tallyweave.llm.suffix_dedup import remove_duplicate_substrings
from tallyweave.plans.batches import create_small_dataframe
from tests.compare import assert_same_rows, data_folder, to_tuples
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents,
    make_documents_from_texts,
    generate_text,
    load_table_rows,
    with_conflicting_columns,
)


def brute_force_dedup(texts: list[str | None], window_size: int) -> list[tuple]:
    """Return each text's byte length, removed spans and retained bytes by counting every sliding window."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(content[start : start + window_size])
        for content in contents
        for start in range(len(content) - window_size + 1)
    )
    results = []
    for content in contents:
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if window_counts[hash(content[start : start + window_size])] > 1:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(content)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                len(content),
                [{"start": run[0], "end": run[-1] + 1} for run in runs],
                retained_bytes,
            )
        )
    return results


@pytest.mark.parametrize("size", [4, 13, 64, 400])
def test_equal_substrings_have_same_core_phrases_at_any_offset(size):
    rng = random.Random(size)
    for _ in range(200):
        substring = bytes(rng.choices(b"abc"[: rng.randint(1, 3)], k=size))
        cores = set()
        for offset in (0, rng.randint(1, size), rng.randint(1, size)):
            content = (
                rng.randbytes(offset) + substring + rng.randbytes(rng.choice([0, size]))
            )
            phrase_starts, window_starts, core_phrase_counts = split_phrases(
                content, size
            )
            phrase_idx = window_starts.searchsorted(offset, "right") - 1
            assert core_phrase_counts[phrase_idx] >= 2
            cores.add(
                tuple(
                    phrase_starts[
                        phrase_idx : phrase_idx + core_phrase_counts[phrase_idx] + 1
                    ]
                    - offset
                )
            )
        (core,) = cores
        assert 0 <= core[0] and core[-1] <= size


def test_rerank_gives_hot_pair_one_rank_across_partitions_and_drops_unique_pairs(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    pairs = [(5, 5)] * 300 + [(i % 60, i % 4) for i in range(90)]
    pairs_df = create_small_dataframe(
        spark,
        [(*pair, position) for position, pair in enumerate(pairs)],
        "rank long, next long, place long",
    )
    ranks = {position: rank for rank, position in to_tuples(rerank(pairs_df, store))}
    assert set(ranks) == {
        position for position, pair in enumerate(pairs) if pairs.count(pair) > 1
    }
    assert (
        len({(pairs[position], rank) for position, rank in ranks.items()})
        == len(set(ranks.values()))
        == 31
    )


def test_random_and_periodic_texts_match_brute_force_with_small_batches(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 300))) for _ in range(40)]
    texts += [f"{i} the same passage in many texts {i * 7}" for i in range(100)]
    texts += ["a" * 21, "z" * 22, "y" * 21, "xyz" * 40, "é" * 30 + "è"]
    expected = [(i, *result) for i, result in enumerate(brute_force_dedup(texts, 21))]
    assert_same_rows(
        remove_duplicate_substrings(make_documents_from_texts(spark, texts), 21),
        expected,
    )


def test_applies_exact_length_threshold_and_handles_edge_case_rows(spark):
    at_threshold_text, below_threshold_text, split_text = (
        generate_text(seed, 200) for seed in (11, 12, 13)
    )
    injected_texts = [
        f"A{at_threshold_text[:400]}B",
        f"C{at_threshold_text[:400]}D",
        f"E{below_threshold_text[:399]}F",
        f"G{below_threshold_text[:399]}H",
    ]
    injected_texts += [split_text[:250], split_text[250:500]]
    rows = make_edge_case_rows() + [
        (20 + i, text, "en")
        for i, text in enumerate([*injected_texts, split_text[:500]])
    ]
    expected = brute_force_dedup([text for _, text, _ in rows], 400)
    assert [retained_bytes for _, _, retained_bytes in expected[-7:]] == [
        b"AB",
        b"CD",
        *(text.encode() for _, text, _ in rows[-5:]),
    ]
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(make_documents(spark, rows)), carry=["doc_id", "kept"]
    )
    assert_same_rows(
        result_df,
        [(row[0], *result) for row, result in zip(rows, expected, strict=True)],
    )


def test_empty_table_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    docs = load_table_rows("documents")
    results = brute_force_dedup([doc["text"] for doc in docs], 400)
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc, (size, spans, retained_bytes) in zip(docs, results, strict=True)
    ]
    assert_same_rows(
        queries.summarize_removed_repeats(spark, data_folder("sf0.01")), expected
    )
