import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, inline

from tallyweave.llm import queries
from tallyweave.llm.quality import QualityGate, binomial_tail
from tallyweave.llm.quality_signals import measure
from tallyweave.plans.batches import create_small_dataframe
from tests.compare import assert_same_rows, data_folder, get_physical_plan
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents,
    make_documents_from_texts,
    generate_text,
    load_table_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality long"
BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_text_with_symbols(seed: int, n_symbols: int) -> str:
    return f"{generate_text(seed, 60)} {'#' * n_symbols}"


def sample(first_id: int, n_good: int) -> list[tuple]:
    """Generate labeled documents. Good `code` has as many symbols as bad prose, and the `rare` stratum is small."""
    rng = random.Random(first_id)
    doc_specs = (
        [("en", 1, 0, 30)] * n_good
        + [("en", 0, 25, 150)] * n_good
        + [("code", 1, 20, 150)] * (n_good // 5)
    )
    doc_specs += (
        [("code", 0, 400, 900)] * 30
        + [("rare", 1, 0, 10)] * 5
        + [("rare", 0, 500, 900)] * 5
    )
    return [
        (
            doc_id,
            make_text_with_symbols(doc_id, rng.randint(min_symbols, max_symbols)),
            stratum,
            quality,
        )
        for doc_id, (stratum, quality, min_symbols, max_symbols) in enumerate(
            doc_specs, first_id
        )
    ]


@pytest.fixture(scope="module")
def gate(spark):
    rows = sample(100, 1000)
    labels = [(row[0], row[3]) for row in rows] + [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (3, 1),
        (10**6, 0),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [row[:3] for row in rows] + make_edge_case_rows())
    )
    return QualityGate.calibrate(
        docs,
        with_conflicting_columns(create_small_dataframe(spark, labels, LABEL_SCHEMA)),
    )


def test_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b\t", "a\n", " ", "<\r\n", "😀\xa0 "]
    texts = [
        "".join(rng.choices(fragments, [9, 3, 2, 1, 1, 1], k=size))
        for size in range(120)
    ]
    texts += [
        "w " * 8,
        "w " * 9,
        "1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7 8",
        *(text for _, text, _ in make_edge_case_rows()),
    ]
    counts_df = make_documents_from_texts(spark, texts).select(
        "doc_id", inline(array(measure(col("text"))))
    )
    assert_same_rows(
        counts_df.select("doc_id", *BASE_COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_binomial_tail_is_exact_when_individual_terms_underflow(spark):
    cases = [(0, 0), (0, 59), (3, 100), (10, 10), (760, 16_000)]
    tail = binomial_tail(col("k"), col("n"), 0.05)
    exact = [
        float(
            Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        )
        for k, n in cases
    ]
    expected = [(*case, value) for case, value in zip(cases, exact, strict=True)]
    assert_same_rows(
        create_small_dataframe(spark, cases, "k long, n long").select("k", "n", tail),
        expected,
    )


def test_false_rejection_rate_is_bounded_per_stratum_on_held_out_documents(spark, gate):
    rows = sample(50_000, 1500)
    results_by_id = {
        row.doc_id: row
        for row in gate.assess(
            make_documents(spark, [row[:3] for row in rows])
        ).collect()
    }
    totals = Counter(row[2:] for row in rows)
    rejected = Counter(row[2:] for row in rows if not results_by_id[row[0]].kept)
    assert all(
        rejected[stratum, 1] <= 0.05 * totals[stratum, 1]
        for stratum in ("en", "code", "rare")
    )
    assert all(
        rejected[stratum, 0] >= 0.85 * totals[stratum, 0]
        for stratum in ("en", "code", "rare")
    )
    guarantees = {(row.lang, row.guarantee) for row in results_by_id.values()}
    assert guarantees == {("en", "stratum"), ("code", "stratum"), ("rare", "pooled")}


def test_rejects_defect_seen_in_two_percent_of_negative_labels(spark):
    # The low-quality text is synthetic test data.
    def make_text_with_repeated_words(seed: int) -> str:
        return " ".join(
            word for word in generate_text(seed, 15).split() for _ in range(4)
        )

    texts = [generate_text(seed, 60) for seed in range(1000)] + [
        make_text_with_symbols(seed, 200) for seed in range(980)
    ]
    texts += map(make_text_with_repeated_words, range(20))
    labels = create_small_dataframe(
        spark,
        [(doc_id, int(doc_id < 1000)) for doc_id in range(len(texts))],
        LABEL_SCHEMA,
    )
    gate = QualityGate.calibrate(make_documents_from_texts(spark, texts), labels)
    result_df = gate.assess(
        make_documents_from_texts(
            spark,
            [
                generate_text(5000, 60),
                make_text_with_symbols(5001, 200),
                make_text_with_repeated_words(5002),
            ],
        )
    )
    expected = [(0, False, True), (1, False, False), (2, False, False)]
    assert_same_rows(result_df.select("doc_id", "base_failed", "kept"), expected)


@pytest.mark.parametrize("size", [0, 30])
def test_applies_only_base_rules_with_too_few_labels(spark, size):
    rows = [
        (doc_id, make_text_with_symbols(doc_id, 500 * (doc_id % 2)), "en")
        for doc_id in range(size)
    ]
    labels = create_small_dataframe(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(size)], LABEL_SCHEMA
    )
    gate = QualityGate.calibrate(make_documents(spark, rows), labels)
    result_df = gate.assess(
        make_documents_from_texts(spark, [make_text_with_symbols(0, 500), "short"])
    )
    assert_same_rows(
        result_df.select("doc_id", "kept", "guarantee"),
        [(0, True, "none"), (1, False, "none")],
    )


def test_assesses_every_edge_case_row(spark, gate):
    rows = make_edge_case_rows()
    result_df = gate.assess(
        with_conflicting_columns(make_documents(spark, rows))
    ).select("doc_id", "base_failed", "kept")
    too_short_flags = [
        (doc_id, reference_counts(text)[0] < 20) for doc_id, text, _ in rows
    ]
    assert_same_rows(
        result_df,
        [
            (doc_id, is_too_short, not is_too_short)
            for doc_id, is_too_short in too_short_flags
        ],
    )
    assert gate.assess(make_documents(spark, [])).count() == 0


def test_query_matches_reference_counts_and_labels_without_python_udfs(spark):
    result_df = queries.evaluate_document_quality(spark, data_folder("sf0.01"))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc in load_table_rows("documents"):
        counts, row = reference_counts(doc["text"]), results_by_id[doc["doc_id"]]
        assert row[1:7] == (*counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)
    labeled_rows = [
        (results_by_id[label["doc_id"]], label["quality"])
        for label in load_table_rows("labels")
    ]
    label_matches = [
        row.kept == quality for row, quality in labeled_rows if not row.base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
