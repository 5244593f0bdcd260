"""DuckDB reference SQL for the price queries."""

from tallyweave.queries.common_sql import parse_decimal_sql

PRICES = f"prices AS (SELECT *, CAST(priced_at AS DATE) AS price_date, {parse_decimal_sql('line')} AS price FROM price_lines)"
MOMENTS = "count(price) AS n, avg(price) AS mean, var_pop(price) AS variance"

_LINE_NO = "row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no"

_SUMMARIES = rf"""
fields AS (SELECT DISTINCT chunk_id, feed_id, regexp_extract_all(line, '[^ \t]+') AS f FROM summary_lines),
summaries AS (
    SELECT feed_id, TRY_CAST(f[1] AS BIGINT) AS c, {parse_decimal_sql("f[2]")} AS m, {parse_decimal_sql("f[3]")} AS v
    FROM fields
    WHERE regexp_full_match(f[1], '[0-9]{{1,12}}') AND c > 0 AND m IS NOT NULL
      AND (len(f) = 2 OR len(f) = 3 AND v >= 0)
)"""

_MERGED = """CAST(sum(c) AS BIGINT) AS n, any_value(centre) AS mean,
    CASE WHEN count(v) = count(*) THEN sum(c * (v + pow(m - centre, 2))) / sum(c) END AS variance"""

PRICE_MEAN_JOB = f"WITH {PRICES} SELECT count(price) AS n, avg(price) AS mean, count(*) - n AS rejected FROM prices"

PRICE_VARIANCE_JOB = f"""
WITH {PRICES} SELECT count(price) AS n, var_pop(price) AS variance, count(*) - n AS rejected FROM prices"""

PRICE_FILE_IMPORT = f"""
WITH {PRICES}
SELECT line_id, file_name, {_LINE_NO}, price,
    CASE
        WHEN price IS NOT NULL THEN 'ok' WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank' ELSE 'malformed'
    END AS status
FROM prices"""

FILE_HEAD_LINES = (
    f"SELECT file_name, {_LINE_NO}, line FROM price_lines QUALIFY line_no <= 3"
)

FILE_TAIL_LINES = f"""
SELECT file_name, {_LINE_NO}, line FROM price_lines QUALIFY line_no > count(*) OVER (PARTITION BY file_name) - 3"""

PRICE_CHUNK_SUMMARIES = (
    f"WITH {PRICES} SELECT file_name, {MOMENTS} FROM prices GROUP BY ALL HAVING n > 0"
)

PRICE_SUMMARY_MERGE = f"""
WITH {_SUMMARIES},
scoped AS (SELECT 'feed' AS scope, * FROM summaries UNION ALL SELECT 'all', NULL, c, m, v FROM summaries),
centred AS (SELECT *, sum(c * m) OVER w / sum(c) OVER w AS centre FROM scoped WINDOW w AS (PARTITION BY scope, feed_id))
SELECT scope, feed_id, count(*) AS chunks, {_MERGED} FROM centred GROUP BY scope, feed_id"""

PRICE_MOMENTS_BY_LEVEL = f"""
WITH {PRICES},
dated AS (SELECT * FROM prices WHERE price IS NOT NULL AND priced_at IS NOT NULL)
SELECT 'day' AS level, feed_id, price_date AS period_start, {MOMENTS} FROM dated GROUP BY 2, 3
UNION ALL SELECT 'month', feed_id, CAST(date_trunc('month', price_date) AS DATE), {MOMENTS} FROM dated GROUP BY 2, 3
UNION ALL SELECT 'feed', feed_id, NULL, {MOMENTS} FROM dated GROUP BY 2"""

PRICE_SUMMARY_UPSERT = f"""
WITH {PRICES}, {_SUMMARIES},
parts AS (
    SELECT *, false AS is_new FROM summaries WHERE v IS NOT NULL
    UNION ALL SELECT feed_id, 1, price, 0, true FROM prices WHERE price IS NOT NULL
),
centred AS (SELECT *, sum(c * m) OVER w / sum(c) OVER w AS centre FROM parts WINDOW w AS (PARTITION BY feed_id)),
merged AS (SELECT feed_id, count(*) FILTER (is_new) AS new_n, {_MERGED} FROM centred GROUP BY feed_id)
SELECT feed_id, n, new_n, mean, variance FROM merged"""

PRICE_RUNNING_MOMENTS = f"""
WITH {PRICES},
dated AS (SELECT * FROM prices WHERE price IS NOT NULL AND priced_at IS NOT NULL),
days AS (SELECT feed_id, price_date, count(*) AS day_n FROM dated GROUP BY ALL)
SELECT d.feed_id, d.price_date, day_n, {MOMENTS}
FROM days d JOIN dated p ON p.feed_id IS NOT DISTINCT FROM d.feed_id AND p.price_date <= d.price_date
GROUP BY ALL"""

PRICE_OUTLIERS = f"""
WITH {PRICES}
SELECT line_id, feed_id, price, (price - avg(price) OVER w) / stddev_pop(price) OVER w AS z_score
FROM prices WINDOW w AS (PARTITION BY feed_id)
QUALIFY min(price) OVER w < max(price) OVER w AND round(abs(z_score), 9) > 3"""
