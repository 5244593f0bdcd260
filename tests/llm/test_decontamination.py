import random
import re

import numpy as np
import pytest

from tallyweave.llm import queries
from tallyweave.llm.alignment import (
    compute_lcs_lengths,
    build_match_masks,
    has_exact_match,
)
from tallyweave.llm.decontamination import (
    BenchmarkPassages,
    LatentIndex,
    LeakSearchConfig,
)
from tallyweave.llm.passages import WordHasher, WordWeights
from tallyweave.llm.randomized_svd import compute_truncated_svd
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

ITEM_SCHEMA = "item_id long, text string"


def reference_lcs_length(left: list, right: list) -> int:
    lengths = [0] * (len(right) + 1)
    for left_word in left:
        previous = lengths.copy()
        for j, right_word in enumerate(right):
            lengths[j + 1] = (
                previous[j] + 1
                if left_word == right_word
                else max(previous[j + 1], lengths[j])
            )
    return lengths[-1]


def test_bit_parallel_alignment_matches_reference():
    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 33, 300)
    patterns = rng.integers(1, 4, (300, 32), np.uint32) * (
        np.arange(32) < lengths[:, None]
    )
    regions = rng.integers(0, 5, (300, 64), np.uint32)
    regions[::5, 20:52] = patterns[::5]
    pairs = [
        (pattern[pattern > 0].tolist(), region.tolist())
        for pattern, region in zip(patterns, regions, strict=True)
    ]
    masks = build_match_masks(patterns, regions)
    assert compute_lcs_lengths(masks).tolist() == [
        reference_lcs_length(*pair) for pair in pairs
    ]
    assert has_exact_match(masks, lengths).tolist() == [
        bool(pattern) and bytes(pattern) in bytes(region) for pattern, region in pairs
    ]


def test_truncated_svd_matches_numpy(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 80)) + 0.05 * rng.normal(
        size=(300, 80)
    )
    vectors = [(list(range(80)), row.tolist()) for row in matrix]
    vectors_df = create_small_dataframe(
        spark, vectors, "indices array<int>, values array<float>"
    )
    singular_values, singular_vectors = compute_truncated_svd(
        vectors_df.coalesce(3), 80, 5
    )
    expected = np.linalg.svd(matrix)
    assert singular_values == pytest.approx(expected.S[:5], rel=1e-3)
    assert np.abs(expected.Vh[:5] @ singular_vectors) == pytest.approx(
        np.eye(5), abs=1e-2
    )


def test_recall_on_edited_items_is_close_to_exhaustive_search(spark):
    rng = random.Random(0)
    items = [tuple(item.values()) for item in load_table_rows("benchmark", "sf0.1")]
    tokenized_docs = [doc["text"].split() for doc in load_table_rows("documents")]
    texts = []
    for (_, item), doc_words in zip(items, tokenized_docs, strict=False):
        edited = [
            rng.choices([word, "other", "", f"{word} more"], [12, 2, 1, 1])[0]
            for word in item.upper().split()
        ]
        texts.append(
            " ".join([*doc_words[: rng.randint(0, 40)], *edited, *doc_words[40:60]])
        )
    docs = make_documents_from_texts(spark, texts)
    config = LeakSearchConfig()
    matches = set(
        to_tuples(
            config.find(docs, create_small_dataframe(spark, items, ITEM_SCHEMA)).select(
                "doc_id", "item_id"
            )
        )
    )

    passages, (blocks, block_doc_ids) = BenchmarkPassages.cut(
        [(*item, None) for item in items]
    ), WordHasher().blocks(texts)
    index = LatentIndex(config, WordWeights.learn(docs), passages, basis=None)
    block_indices = np.flatnonzero(blocks[:, 0])
    exhaustive_matches = {
        (doc_id, item_id)
        for passage_idx, item_id in enumerate(passages.item_ids)
        for doc_id in block_doc_ids[
            block_indices[
                index.confirm(
                    blocks, block_indices, np.full(len(block_indices), passage_idx)
                )[0]
            ]
        ].tolist()
    }
    assert matches <= exhaustive_matches and len(matches) >= 0.97 * len(
        exhaustive_matches
    )
    assert sum(
        (i, item_id) in matches for i, (item_id, _) in enumerate(items)
    ) >= 0.95 * len(items)


def test_paraphrase_match_requires_word_order_proximity_and_answer(spark):
    words = [f"term{i}" for i in range(20)]
    paraphrase = " ".join(word if i % 2 else f"new{i}" for i, word in enumerate(words))
    reversed_text = " ".join(reversed(words))
    texts = [
        f"{paraphrase}? It is Port Blue.",
        f"{paraphrase}? It is Port Red.",
        f"{reversed_text} Port Blue",
        generate_text(1, 900),
    ]
    texts.append(" far far away ".join(words))
    item = ("a", " ".join(words), "port blue")
    benchmark = create_small_dataframe(
        spark, [item], "item_id string, text string, solution string"
    )
    leaks_df = LeakSearchConfig().find(
        make_documents_from_texts(spark, texts), benchmark, answer="solution"
    )
    assert_same_rows(leaks_df.drop("cosine"), [(0, "a", 0.5, True)])


def test_detects_quote_at_any_offset_in_item_and_document(spark):
    items = {
        size: [f"item{size}word{i}" for i in range(size)]
        for size in (32, 33, 44, 59, 64, 100)
    }
    quotes = [
        (size, words[start : start + 13])
        for size, words in items.items()
        for start in range(size - 12)
    ]
    quotes += [(59, items[59][15:45]), (64, items[64][13:51])]
    texts = [
        " ".join(
            [generate_text(seed, seed % 37), *quote, generate_text(-seed, seed % 23)]
        )
        for seed, (_, quote) in enumerate(quotes)
    ]
    texts += [
        " ".join(items[64][26:38]),
        " ".join([*items[64][25:32], "other", *items[64][32:39]]),
    ]
    benchmark = create_small_dataframe(
        spark, [(size, " ".join(words)) for size, words in items.items()], ITEM_SCHEMA
    )
    leaks_df = LeakSearchConfig().find(
        make_documents_from_texts(spark, texts), benchmark
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"),
        [(i, size) for i, (size, _) in enumerate(quotes)],
    )


def test_detects_edited_quote_from_middle_of_long_item(spark):
    words = [f"term{i}" for i in range(59)]
    edited = " ".join(word if i % 6 else "other" for i, word in enumerate(words[15:45]))
    docs = make_documents_from_texts(spark, [edited, generate_text(1, 900)])
    benchmark = create_small_dataframe(spark, [(1, " ".join(words))], ITEM_SCHEMA)
    assert_same_rows(
        LeakSearchConfig().find(docs, benchmark).select("doc_id", "item_id", "overlap"),
        [(0, 1, 25 / 30)],
    )


def test_handles_edge_case_rows_with_multiple_benchmark_blocks(spark):
    doc_suffix = " ".join(generate_text(6, 40_000).split()[-20:])
    short_quote = " ".join(generate_text(4, 100).split()[30:35])
    items = [
        (1, generate_text(1, 120)),
        (1, generate_text(1, 120)),
        (2, doc_suffix),
        (None, short_quote),
    ]
    items += [(3, None), (4, ""), (5, "?!"), (6, generate_text(99, 40))]
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    benchmark = with_conflicting_columns(
        create_small_dataframe(spark, items, ITEM_SCHEMA)
    )
    leaks_df = LeakSearchConfig(block_bytes=600).find(
        docs, benchmark, carry=["doc_id", "item_id"]
    )
    expected = [(1, 1, 1.0), (1, 1, 1.0), (7, 2, 1.0), (None, None, 1.0)]
    assert_same_rows(leaks_df.select("doc_id", "item_id", "overlap"), expected)


def test_benchmark_blocks_share_corpus_scans(spark):
    items = [(i, generate_text(i, 30)) for i in range(6)]
    rows_read = spark.sparkContext.accumulator(0)
    block_bytes = sum(len(text) for _, text in items) // 3 + 1

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    quotes_df = make_documents_from_texts(spark, [text for _, text in items])
    docs = quotes_df.mapInArrow(count_rows, quotes_df.schema)
    scan_counts = {}
    for blocks_per_scan in (1, 3):
        config = LeakSearchConfig(
            rank=16, block_bytes=block_bytes, blocks_per_scan=blocks_per_scan
        )
        rows_read_before = rows_read.value
        leaks_df = config.find(
            docs, create_small_dataframe(spark, items, ITEM_SCHEMA)
        ).select("doc_id", "item_id")
        assert_same_rows(leaks_df, [(i, i) for i, _ in items])
        scan_counts[blocks_per_scan] = (rows_read.value - rows_read_before) / len(items)
    assert scan_counts[1] - scan_counts[3] == 2


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert (
        LeakSearchConfig()
        .find(
            make_documents(spark, []),
            create_small_dataframe(spark, [(1, "a b")], ITEM_SCHEMA),
        )
        .count()
        == 0
    )
    assert (
        LeakSearchConfig()
        .find(
            make_documents_from_texts(spark, ["a b"]),
            create_small_dataframe(spark, [], ITEM_SCHEMA),
        )
        .count()
        == 0
    )


def test_query_flags_exactly_the_documents_quoting_an_item(spark):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize_text(item["text"]) for item in load_table_rows("benchmark")]
    texts = {
        doc["doc_id"]: normalize_text(doc["text"])
        for doc in load_table_rows("documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.detect_benchmark_leaks(spark, data_folder("sf0.01")).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_all_corpus_passages_contribute_to_latent_space(spark):
    texts_df = spark.range(20_000).selectExpr(
        "if(id < 100, 'seldom seen words', 'the usual text') AS text"
    )
    summary = (
        LeakSearchConfig()._summary(texts_df, WordWeights.learn(texts_df)).collect()
    )
    squared_singular_values = np.linalg.svd([row["values"] for row in summary]).S ** 2
    assert squared_singular_values == pytest.approx([19_900, 100], rel=1e-2)
