import zlib

import numpy as np
import pytest

from tallyweave.llm import language, queries
from tallyweave.llm.language import LanguageFilter
from tests.compare import assert_same_rows, data_folder
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_rows,
    make_documents,
    generate_text,
    load_table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def learned(spark):
    doc_counts = dict.fromkeys(SYLLABLES, 10) | {"en": 20}
    rows = [
        (seed, generate_text(100 + seed, 200, lang), lang)
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    return LanguageFilter.learn(
        with_conflicting_columns(make_documents(spark, rows + make_edge_case_rows()))
    )


def test_identifies_language_of_edge_case_rows(spark, learned):
    rows = make_edge_case_rows()
    predictions_df = learned.identify(
        with_conflicting_columns(make_documents(spark, rows)), carry=["doc_id", "score"]
    )
    expected_langs = "en en de ru en und und und und en en en en".split()
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred"),
        [(row[0], lang) for row, lang in zip(rows, expected_langs, strict=True)],
    )
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in predictions_df.collect()
    )


def test_scores_full_text_and_breaks_ties_by_most_frequent_language(learned):
    predictions, scores = learned.decide(
        [
            generate_text(1, 500, "ru") + generate_text(2, 2000, "de"),
            "12 + 34!",
            "ΩΨΦ",
            "SCHÜßUNG",
        ]
    )
    assert predictions.tolist() == ["de", "und", "en", "de"]
    assert scores[1] == scores[2] == 0


def test_saturated_bloom_filter_false_positives_do_not_change_prediction(learned):
    noise = (np.random.default_rng(0).random(learned.masks.shape) < 0.9).astype(
        np.uint8
    ) << 3
    saturated_filter = LanguageFilter(
        (*learned.languages, "noise"), learned.orders, learned.masks | noise
    )
    assert saturated_filter.false_positive_rates[-1] == pytest.approx(0.9**3, abs=0.01)
    predictions, scores = saturated_filter.decide(
        [generate_text(1, 600, "ru") + generate_text(2, 400, "de")]
    )
    assert predictions.tolist() == ["ru"] and scores[0] < 0.9**3


def test_supports_language_masks_wider_than_one_byte(spark):
    rows = [
        (doc_id, f"{letter * 3} {letter * 6}", letter)
        for doc_id, letter in enumerate("abcdefghijklmnopqrs")
    ]
    predictions, scores = LanguageFilter.learn(make_documents(spark, rows)).decide(
        [text for _, text, _ in rows]
    )
    assert predictions.tolist() == [
        lang for _, _, lang in rows
    ] and scores.tolist() == [1] * len(rows)


def test_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        LanguageFilter.learn(make_documents(spark, make_edge_case_rows()))


def test_empty_tables(spark, learned):
    assert learned.identify(make_documents(spark, [])).count() == 0
    empty_filter = LanguageFilter.learn(make_documents(spark, []))
    assert_same_rows(
        empty_filter.identify(make_documents(spark, [(1, "text", "en")])),
        [(1, "und", 0.0)],
    )


def test_query_is_accurate_on_held_out_documents(spark):
    labels = {doc["doc_id"]: doc["lang"] for doc in load_table_rows("documents")}
    predictions = queries.detect_document_languages(
        spark, data_folder("sf0.01")
    ).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.99
    )
