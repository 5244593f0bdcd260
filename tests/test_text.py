import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyweave.functions.text import tokenize_ascii
from tallyweave.jobs.reviews import build_matrix_from_files
from tallyweave.operators.text import partners as partners_module
from tallyweave.operators.text import tfidf
from tallyweave.operators.text.partners import find_similar_documents
from tallyweave.operators.text.tfidf import Vocabulary
from tallyweave.plans.batches import create_small_dataframe
from tallyweave.queries import reviews, reviews_sql
from tests.compare import (
    assert_same_rows,
    data_folder,
    get_physical_plan,
    run_sql,
    to_tuples,
)
from tests.text_model import bucket_counts, is_train, load_reviews

COMMON, RARE = math.log(5 / 3), math.log(5 / 2)


def make_tokenized_documents(spark, texts):
    return create_small_dataframe(
        spark, enumerate(texts, 1), "doc_id int, text string"
    ).withColumn("words", tokenize_ascii("text"))


@pytest.fixture
def documents(spark):
    return make_tokenized_documents(
        spark, ["Nice hotel, NICE room!", "nice  view", "café\nroom", "!!!"]
    )


def test_scores_with_raw_and_binary_term_frequency(documents):
    vocabulary = Vocabulary.learn(documents, size=2)
    other_scores = [(2, "nice", COMMON), (3, "cafroom", RARE)]
    assert_same_rows(
        vocabulary.scores(documents, "doc_id"), [(1, "nice", 2 * COMMON), *other_scores]
    )
    assert_same_rows(
        vocabulary.scores(documents, "doc_id", binary=True),
        [(1, "nice", COMMON), *other_scores],
    )


def test_matrix_uses_words_as_column_names(documents):
    vocabulary = Vocabulary.learn(documents, size=2)
    matrix = vocabulary.matrix(documents, "doc_id")
    assert matrix.columns == ["doc_id", "cafroom", "nice"]
    assert_same_rows(
        matrix, [(1, None, 2 * COMMON), (2, None, COMMON), (3, RARE, None)]
    )
    with pytest.raises(ValueError, match="share its name"):
        vocabulary.matrix(documents.withColumnRenamed("doc_id", "Nice"), "Nice")


def test_counting_and_scoring_do_not_shuffle(documents):
    vocabulary = Vocabulary(["nice"], [1.0])
    for operator in (tfidf.term_counts, vocabulary.scores, vocabulary.matrix):
        assert "Exchange" not in get_physical_plan(operator(documents, "doc_id"))


def test_keyword_extraction_and_search(documents, any_size):
    expected_keywords = [
        (1, 1, "nice", 2, 2 * COMMON),
        (2, 1, "view", 1, RARE),
        (3, 1, "cafroom", 1, RARE),
    ]
    assert_same_rows(
        tfidf.extract_keywords(documents, "doc_id", k=1), expected_keywords
    )
    cosine = 2 * RARE**2 / math.hypot(COMMON, RARE) / math.hypot(2 * RARE, math.log(5))
    assert_same_rows(
        tfidf.search(documents, "doc_id", lit(["view", "unheard", "view"])),
        [(1, 2, cosine)],
    )


def test_unpivoted_matrices_match_long_format_scores(spark, tables):
    def unpivot_scores(matrix):
        return matrix.unpivot(matrix.columns[0], None, "word", "tf_idf").dropna(
            subset="tf_idf"
        )

    scores = to_tuples(run_sql(reviews_sql.TFIDF_SCORES, tables))
    assert_same_rows(
        unpivot_scores(reviews.tfidf_matrix_named_columns(spark, tables)), scores
    )
    assert_same_rows(
        unpivot_scores(reviews.hotel_word_matrix(spark, tables)),
        to_tuples(run_sql(reviews_sql.HOTEL_WORD_PEAKS, tables)),
    )


def test_approximate_document_frequencies_are_within_tolerance(spark, tables):
    exact = {
        word: doc_freq
        for word, doc_freq, _ in to_tuples(
            run_sql(reviews_sql.WORD_DOCUMENT_FREQUENCY, tables)
        )
    }
    estimates = dict(to_tuples(reviews.approx_top_vocabulary(spark, tables)))
    assert len(estimates) == min(100, len(exact))
    assert estimates == pytest.approx(
        {word: exact[word] for word in estimates}, rel=0.05
    )
    min_doc_freq = min(exact[word] for word in estimates)
    assert all(
        doc_freq <= 1.11 * min_doc_freq
        for word, doc_freq in exact.items()
        if word not in estimates
    )


@pytest.mark.parametrize("common_words", [5, 3000])
def test_saturated_sketches_stay_accurate_or_fall_back_to_exact_counts(
    spark, common_words
):
    documents = spark.range(30_000).selectExpr(
        f"array(concat('common', id % {common_words}), string(id)) AS words"
    )
    estimates = dict(
        to_tuples(
            tfidf.estimate_top_words_by_doc_freq(
                documents, size=5, counters=512, shards=2
            )
        )
    )
    assert all(word.startswith("common") for word in estimates)
    assert list(estimates.values()) == pytest.approx(
        [30_000 / common_words] * 5, rel=0.05
    )


def test_hashed_features_match_python_reference(spark, tables):
    texts = {
        review_id: row["review"] for review_id, row in load_reviews(tables).items()
    }
    counts = {
        review_id: bucket_counts(text)
        for review_id, text in texts.items()
        if text is not None
    }
    expected_tf = [
        (review_id, bucket, tf)
        for review_id, buckets in counts.items()
        for bucket, tf in buckets.items()
    ]
    assert_same_rows(reviews.hashed_term_counts(spark, tables), expected_tf)

    num_train_docs = sum(map(is_train, counts))
    doc_freqs = Counter(
        bucket for review_id, bucket, _ in expected_tf if is_train(review_id)
    )
    expected_tfidf = [
        (
            review_id,
            bucket,
            "train" if is_train(review_id) else "test",
            tf * math.log((num_train_docs + 1) / (doc_freqs[bucket] + 1)),
        )
        for review_id, bucket, tf in expected_tf
    ]
    assert_same_rows(reviews.hashed_tfidf_features(spark, tables), expected_tfidf)


def test_similar_reviews_returns_one_valid_match_per_matchable_review(spark, tables):
    cosines = {
        (a, b): cosine
        for a, b, cosine in to_tuples(run_sql(reviews_sql.SIMILAR_REVIEW_PAIRS, tables))
    }
    matches = to_tuples(reviews.similar_reviews(spark, tables))
    assert [cosine for _, _, cosine in matches] == pytest.approx(
        [cosines[a, b] for a, b, _ in matches]
    )
    assert (
        len(matches) == len({a for a, _, _ in matches}) == len({a for a, _ in cosines})
    )


def test_matches_every_document_in_large_duplicate_group(spark):
    words_expr = "if(id % 3 = 0, array('same', 'text'), array(string(id))) AS words"
    matches = to_tuples(
        find_similar_documents(spark.range(30_000).selectExpr("id", words_expr), "id")
    )
    assert sorted(doc_id for doc_id, _, _ in matches) == list(range(0, 30_000, 3))
    assert all(
        similar_id != doc_id and similar_id % 3 == 0
        for doc_id, similar_id, _ in matches
    )


def test_finds_matches_when_bucket_representatives_are_dissimilar(spark, any_size):
    template = " ".join(f"shared{i}" for i in range(60))
    # Each decoy's marker also occurs in a filler, so decoys have no unique words. The near-duplicates do,
    # which makes decoys the representatives of their buckets.
    decoys = [f"{template} mark{i} mark{i}" for i in range(100)]
    fillers = [f"mark{i} filler{i} filler{i}" for i in range(2900)]
    near_duplicates = [f"{template} {template} one", f"{template} {template} other"]
    matches = find_similar_documents(
        make_tokenized_documents(spark, decoys + fillers + near_duplicates),
        "doc_id",
        min_similarity=0.9,
    )
    assert_same_rows(matches.drop("similarity"), [(3001, 3002), (3002, 3001)])


def test_templated_documents_with_unique_words_are_pruned_before_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(partners_module, "_cosines_within_buckets", None)
    template_expr = "transform(sequence(1, 200), word -> concat('shared', word))"
    words_expr = (
        f"array_append(if(id % 3 = 0, {template_expr}, array()), string(id)) AS words"
    )
    assert (
        find_similar_documents(
            spark.range(6000).selectExpr("id", words_expr), "id"
        ).count()
        == 0
    )


@pytest.mark.parametrize("size", [4000, 4200, 70_000])
def test_finds_all_similar_pairs_with_different_term_counts(spark, size):
    def build_pair_words_expr(word_group, count):
        return f"transform(sequence(1, {count}), word -> concat_ws('x', {word_group}, id div 2, word))"

    words_expr = f"concat({build_pair_words_expr(0, 8)}, {build_pair_words_expr(1, 8)}, {build_pair_words_expr('id % 2', 8)}, {build_pair_words_expr(2, 10)}) AS words"
    matches = find_similar_documents(
        spark.range(size).selectExpr("id", words_expr), "id"
    )
    assert matches.where("similar_id = id ^ 1").count() == size


def test_comparisons_scale_linearly_for_documents_sharing_a_template(
    spark, monkeypatch
):
    original_best_matches = partners_module._best_matches
    comparisons = Counter()

    def best_matches_spy(bucket_members, *args):
        pair_counts = bucket_members.groupBy("bucket").agg(
            expr("count_if(is_left) * count_if(NOT is_left) AS pairs")
        )
        comparisons[size] += pair_counts.agg(F.sum("pairs")).first()[0] or 0
        return original_best_matches(bucket_members, *args)

    monkeypatch.setattr(partners_module, "_best_matches", best_matches_spy)
    template_expr = "transform(sequence(1, 60), word -> concat('shared', word))"
    for size in (6000, 12_000):
        filler_expr = f"transform(sequence(1, 3), word -> string(pmod(xxhash64(id, word), {size} div 2)))"
        words_expr = (
            f"concat(if(id % 10 = 0, {template_expr}, array()), {filler_expr}) AS words"
        )
        find_similar_documents(spark.range(size).selectExpr("id", words_expr), "id")
    assert comparisons[12_000] < 2.3 * comparisons[6000]


def test_full_vectors_are_shuffled_only_to_buckets_with_candidate_matches(
    spark, monkeypatch
):
    original_map_tiles = partners_module.map_tiles_between
    shuffled_ids = set()

    def map_tiles_spy(members, *args):
        if "weights" in members.columns:
            shuffled_ids.update(
                doc_id for (doc_id,) in to_tuples(members.select("member"))
            )
        return original_map_tiles(members, *args)

    monkeypatch.setattr(partners_module, "map_tiles_between", map_tiles_spy)
    words_expr = "transform(sequence(1, 40), word -> string(pmod(xxhash64(greatest(id, 1), word), 5000))) AS words"
    assert_same_rows(
        find_similar_documents(spark.range(2000).selectExpr("id", words_expr), "id"),
        [(0, 1, 1.0), (1, 0, 1.0)],
    )
    assert shuffled_ids == {0, 1}


def test_csv_matrix_keys_rows_by_file_name_and_line_id(spark, tmp_path):
    for name, line in {"a.csv": '"Nice, nice",5', "b.csv": "room,1"}.items():
        (tmp_path / name).write_text(f'Review,Rating\n{line}\n"cut off\n')
    matrix = build_matrix_from_files(spark, f"{tmp_path}/*.csv", f"{tmp_path}/matrix")
    assert matrix.columns == ["file_name", "line_id", "nice", "room"]
    assert_same_rows(
        matrix.select("nice", "room"),
        [(2 * math.log(3 / 2), None), (None, math.log(3 / 2))],
    )


def test_imported_reviews_get_unique_ids(spark, tables):
    imported = reviews.review_csv_import(spark, tables)
    assert_same_rows(
        imported.drop("review_id"),
        to_tuples(run_sql(reviews_sql.REVIEW_RECORDS, tables)),
    )
    assert imported.selectExpr("count(DISTINCT review_id) = count(*)").first()[0]


def test_sample_contains_unmodified_reviews_without_duplicates(spark):
    data_dir = data_folder("sf0.01")
    reviews_by_id = load_reviews(data_dir)
    sample = reviews.review_sample(spark, data_dir).collect()
    assert all(
        row.asDict().items() <= reviews_by_id[row.review_id].items() for row in sample
    )
    assert len(sample) == len({row.review_id for row in sample})
    assert abs(len(sample) - 0.05 * len(reviews_by_id)) <= 5 * math.sqrt(
        0.0475 * len(reviews_by_id)
    )
