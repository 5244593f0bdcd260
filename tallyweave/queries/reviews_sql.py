"""DuckDB SQL equivalents of the review queries."""

from tallyweave.queries.common_sql import (
    CSV_FIELDS,
    IS_CSV_RECORD,
    skip_headers_sql,
    parse_decimal_sql,
)

_ASCII_WORDS = "string_split(regexp_replace(lower(review), '[^a-z0-9 ]', '', 'g'), ' ')"
_UNICODE_WORDS = r"regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')"


def tfidf_ctes(
    key: str = "review_id", source: str = "reviews", tokens_expr: str = _ASCII_WORDS
) -> str:
    """Build the `counts`, `weights` and `vocabulary` CTEs, treating all texts with the same key as one document."""
    return f"""
texts AS (SELECT DISTINCT * FROM {source}),
counts AS (
    SELECT {key}, word, count(*) AS tf FROM (SELECT {key}, unnest({tokens_expr}) AS word FROM texts)
    WHERE word <> '' GROUP BY ALL
),
weights AS (
    SELECT word, count(*) AS df, ln(((SELECT count(DISTINCT {key}) FROM texts) + 1) / (count(*) + 1)) AS idf
    FROM counts GROUP BY word
),
vocabulary AS (SELECT * FROM weights ORDER BY df DESC, word LIMIT 100)"""


def _keywords_sql(key: str, columns: str, top_k: int) -> str:
    return f"""
SELECT {key}, CAST(row_number() OVER w AS INT) AS place, {columns}, tf * idf AS tf_idf
FROM counts JOIN weights USING (word)
WINDOW w AS (PARTITION BY {key} ORDER BY round(tf * idf, 9) DESC, word)
QUALIFY place <= {top_k}"""


_UNIT_VECTORS = """units AS (
    SELECT review_id, word, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY review_id)) AS value
    FROM counts JOIN weights USING (word) WHERE idf > 0
)"""

REVIEW_RECORDS = f"""
SELECT line_id, nullif(fields[1], '') AS review, {parse_decimal_sql("fields[2]")} AS rating
FROM (SELECT line_id, {CSV_FIELDS} AS fields FROM {skip_headers_sql("review_lines")} WHERE {IS_CSV_RECORD})
WHERE len(fields) = 2"""

REVIEW_MATRIX_JOB = f"""
WITH {tfidf_ctes("line_id", f"({REVIEW_RECORDS})")},
scored AS (SELECT DISTINCT line_id FROM counts JOIN vocabulary USING (word))
SELECT line_id, list(tf * idf ORDER BY word) AS scores
FROM (SELECT * FROM scored, vocabulary) LEFT JOIN counts USING (line_id, word) GROUP BY line_id"""

REVIEW_RANDOM_SPLIT = """
SELECT DISTINCT review_id, CASE WHEN md5('1337:' || review_id) < 'cccccccd' THEN 'train' ELSE 'test' END AS split
FROM reviews"""

HOTEL_RATING_MOMENTS = """
SELECT hotel_id, count(*) AS n_reviews, count(rating) AS n_rated, avg(rating) AS mean, var_pop(rating) AS variance
FROM (SELECT DISTINCT * FROM reviews) GROUP BY hotel_id"""

REVIEW_TERM_COUNTS = f"WITH {tfidf_ctes()} SELECT * FROM counts"

WORD_DOCUMENT_FREQUENCY = f"WITH {tfidf_ctes()} SELECT * FROM weights"

TOP_VOCABULARY = f"WITH {tfidf_ctes()} SELECT * FROM vocabulary"

TFIDF_SCORES = f"""
WITH {tfidf_ctes()} SELECT review_id, word, tf * idf AS tf_idf FROM counts JOIN vocabulary USING (word)"""

HOTEL_WORD_PEAKS = f"""
SELECT hotel_id, word, max(tf_idf) AS tf_idf FROM ({TFIDF_SCORES}) JOIN reviews USING (review_id) GROUP BY ALL"""

TFIDF_BINARY_SCORES = f"""
WITH {tfidf_ctes()} SELECT review_id, word, idf AS tf_idf FROM counts JOIN vocabulary USING (word)"""

TFIDF_UNICODE_WORDS = f"""
WITH {tfidf_ctes("doc_id", "documents", _UNICODE_WORDS)}
SELECT doc_id, word, tf * idf AS tf_idf FROM counts JOIN vocabulary USING (word)"""

REVIEW_KEYWORDS = f"WITH {tfidf_ctes()} {_keywords_sql('review_id', 'word', 5)}"

HOTEL_KEYWORDS = f"""
WITH {tfidf_ctes("hotel_id", "reviews WHERE hotel_id IS NOT NULL")} {_keywords_sql("hotel_id", "word, tf", 10)}"""

REVIEW_SEARCH = f"""
WITH {tfidf_ctes()}, {_UNIT_VECTORS},
wanted AS (
    SELECT word, ln(((SELECT count(*) FROM texts) + 1) / (coalesce(df, 0) + 1)) AS weight
    FROM (VALUES ('quiet'), ('clean'), ('room')) w(word) LEFT JOIN weights USING (word)
),
matches AS (
    SELECT review_id, sum(value * weight) / (SELECT sqrt(sum(weight * weight)) FROM wanted) AS similarity
    FROM units JOIN wanted USING (word) GROUP BY review_id
)
SELECT CAST(row_number() OVER (ORDER BY round(similarity, 9) DESC, review_id) AS INT) AS place, review_id, similarity
FROM matches QUALIFY place <= 10"""

SIMILAR_REVIEW_PAIRS = f"""
WITH {tfidf_ctes()}, {_UNIT_VECTORS}
SELECT a.review_id, b.review_id AS similar_id, sum(a.value * b.value) AS similarity
FROM units a JOIN units b ON a.word = b.word AND a.review_id <> b.review_id
GROUP BY ALL HAVING similarity > 0.8"""
