"""DuckDB reference SQL for the catalog queries."""

from tallyweave.queries.common_sql import (
    CSV_FIELDS,
    DECIMAL,
    IS_CSV_RECORD,
    skip_headers_sql,
    parse_bigint_sql,
)

_ARTIST_COLUMNS = f"""
    f[1] AS mbid, f[2] AS artist_mb, f[3] AS artist_lastfm, f[4] AS country_mb, f[5] AS country_lastfm,
    f[6] AS tags_mb, f[7] AS tags_lastfm, {parse_bigint_sql("f[8]")} AS listeners_lastfm, {parse_bigint_sql("f[9]")} AS scrobbles_lastfm,
    CASE lower(f[10]) WHEN 'true' THEN true WHEN 'false' THEN false END AS ambiguous_artist"""


def tag_ctes(table: str = "artists") -> str:
    """Build the CTEs `tagged` (one row per tag occurrence) and `leading_tags` (the ten most frequent tags)."""
    return f"""
tagged AS (
    SELECT *, unnest(tags) AS tag, CAST(generate_subscripts(tags, 1) AS INT) AS tag_no
    FROM (SELECT *, [t FOR t IN string_split(tags_lastfm, ';') IF t <> ''] AS tags FROM {table})
),
leading_tags AS (SELECT tag, count(*) AS tag_count FROM tagged GROUP BY tag ORDER BY tag_count DESC, tag LIMIT 10)"""


def _most_played_sql(table: str) -> str:
    return f"""
SELECT artist_lastfm, scrobbles_lastfm FROM {table} QUALIFY scrobbles_lastfm = max(scrobbles_lastfm) OVER ()"""


_TOP_TAG = "SELECT * FROM leading_tags ORDER BY tag_count DESC, tag LIMIT 1"

_TOP_IN_LEADING_TAGS = """
SELECT DISTINCT artist_lastfm, listeners_lastfm FROM tagged WHERE tag IN (SELECT tag FROM leading_tags)
ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 10"""

_TOP_FEATURED = """
SELECT DISTINCT artist_lastfm, scrobbles_lastfm FROM tagged WHERE tag = 'witch house' AND country_lastfm = 'Russia'
ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 10"""

ARTIST_TABLE_LOAD = rf"""
SELECT {_ARTIST_COLUMNS}
FROM (SELECT [nullif(x, '\N') FOR x IN string_split(line, ',')] AS f FROM {skip_headers_sql("artist_lines")})"""

ARTIST_QUOTED_CSV_LOAD = rf"""
SELECT line_id, {_ARTIST_COLUMNS}
FROM (
    SELECT line_id, [nullif(nullif(x, ''), '\N') FOR x IN {CSV_FIELDS}] AS f
    FROM {skip_headers_sql("artist_lines")} WHERE {IS_CSV_RECORD}
)
WHERE len(f) = 10"""

ARTIST_REPORT_JOB = f"""
WITH loaded AS ({ARTIST_TABLE_LOAD}), {tag_ctes("loaded")}
SELECT 'top_artist' AS report, artist_lastfm AS name, scrobbles_lastfm AS amount FROM ({_most_played_sql("loaded")})
UNION ALL SELECT 'top_tag', * FROM ({_TOP_TAG})
UNION ALL SELECT 'top_tag_artists', * FROM ({_TOP_IN_LEADING_TAGS})
UNION ALL SELECT 'tag_country_artists', * FROM ({_TOP_FEATURED})"""

ARTIST_CATALOG_UPSERT = f"""
WITH changes AS (
    SELECT * EXCLUDE (line_id) FROM ({ARTIST_QUOTED_CSV_LOAD})
    WHERE mbid IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY mbid)
)
SELECT *, 'kept' AS outcome FROM artists ANTI JOIN changes USING (mbid)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN artists USING (mbid)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN artists USING (mbid)"""

CSV_SCHEMA_INFERENCE = rf"""
WITH lines AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY source, file_name) AS is_header,
        CASE WHEN {IS_CSV_RECORD} THEN {CSV_FIELDS} END AS fields
    FROM (SELECT 'artist_lines' AS source, * FROM artist_lines UNION ALL SELECT 'review_lines', * FROM review_lines)
),
cells AS (
    SELECT source, file_name, is_header, line, len(fields) AS width, unnest(fields) AS field,
        CAST(generate_subscripts(fields, 1) AS INT) AS column_no
    FROM lines
),
names AS (SELECT * FROM cells WHERE is_header AND trim(line, ' ' || chr(9)) <> ''),
filled AS (SELECT * FROM cells WHERE NOT is_header AND field NOT IN ('', '\N'))
SELECT source, file_name, column_no, names.field AS column_name, count(filled.field) AS n_values,
    CASE
        WHEN n_values = 0 THEN 'string'
        WHEN count({parse_bigint_sql("filled.field")}) = n_values THEN 'bigint'
        WHEN bool_and(regexp_full_match(filled.field, '{DECIMAL}') AND isfinite(TRY_CAST(filled.field AS DOUBLE)))
            THEN 'double'
        WHEN bool_and(lower(filled.field) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type
FROM names LEFT JOIN filled USING (source, file_name, width, column_no)
GROUP BY 1, 2, 3, 4"""

MOST_SCROBBLED_ARTISTS = _most_played_sql("artists")

MOST_USED_TAG = f"WITH {tag_ctes()} {_TOP_TAG}"

TOP_ARTISTS_IN_TOP_TAGS = f"WITH {tag_ctes()} {_TOP_IN_LEADING_TAGS}"

TOP_ARTISTS_FOR_TAG_AND_COUNTRY = f"WITH {tag_ctes()} {_TOP_FEATURED}"

TOP_ARTISTS_PER_TAG = f"""
WITH {tag_ctes()}
SELECT tag, CAST(row_number() OVER w AS INT) AS place, tag_count, artist_lastfm, listeners_lastfm
FROM (SELECT DISTINCT tag, tag_count, artist_lastfm, listeners_lastfm FROM tagged JOIN leading_tags USING (tag))
WINDOW w AS (PARTITION BY tag ORDER BY listeners_lastfm DESC NULLS LAST, artist_lastfm NULLS LAST)
QUALIFY place <= 10"""

ARTIST_CHARTS_BY_COUNTRY_AND_TAG = f"""
WITH {tag_ctes()}
SELECT country, tag, CAST(row_number() OVER w AS INT) AS place, artist_lastfm, scrobbles_lastfm
FROM (SELECT DISTINCT country_lastfm AS country, tag, artist_lastfm, scrobbles_lastfm FROM tagged WHERE country <> '')
WINDOW w AS (PARTITION BY country, tag ORDER BY scrobbles_lastfm DESC NULLS LAST, artist_lastfm NULLS LAST)
QUALIFY place <= 10"""

TOP_TAGS_PER_COUNTRY = f"""
WITH {tag_ctes()}
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY tag_count DESC, tag) AS INT) AS place,
    tag, tag_count, tag_count / sum(tag_count) OVER (PARTITION BY country) AS share
FROM (SELECT country_lastfm AS country, tag, count(*) AS tag_count FROM tagged WHERE country <> '' GROUP BY ALL)
QUALIFY place <= 10"""

TOP_COUNTRIES_IN_TOP_TAGS = f"""
WITH {tag_ctes()}
SELECT country_lastfm AS country, count(DISTINCT mbid) AS n_artists FROM tagged JOIN leading_tags USING (tag)
WHERE country <> '' GROUP BY country ORDER BY n_artists DESC, country LIMIT 10"""

COUNTRY_AUDIENCES = """
SELECT country_lastfm AS country, count(*) AS n_rows, count(DISTINCT mbid) AS n_artists,
    max(listeners_lastfm) AS max_listeners,
    sum(scrobbles_lastfm) FILTER (listeners_lastfm <> 0)
        / nullif(sum(listeners_lastfm) FILTER (scrobbles_lastfm IS NOT NULL), 0) AS plays_per_listener
FROM artists WHERE country <> '' GROUP BY country"""

ARTIST_TAG_ROWS = f"WITH {tag_ctes()} SELECT mbid, artist_lastfm, listeners_lastfm, tag_no, tag FROM tagged"

TRIMMED_TAG_STATISTICS = """
WITH lists AS (
    SELECT *, [trim(t, ' ') FOR t IN string_split(tags_lastfm, ';') IF trim(t, ' ') <> ''] AS tags FROM artists
),
uses AS (
    SELECT tag, count(*) AS occurrences, count(DISTINCT mbid) AS n_artists
    FROM (SELECT mbid, unnest(tags) AS tag FROM lists) GROUP BY tag
),
audiences AS (
    SELECT tag, max(listeners_lastfm) AS max_listeners, avg(listeners_lastfm) AS mean_listeners
    FROM (SELECT listeners_lastfm, unnest(list_distinct(tags)) AS tag FROM lists) GROUP BY tag
)
SELECT * FROM uses JOIN audiences USING (tag)"""

RELATED_TAGS = f"""
WITH {tag_ctes()},
carried AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS owners
    FROM (SELECT DISTINCT mbid, tag FROM tagged WHERE mbid IS NOT NULL)
),
pairs AS (
    SELECT a.tag, b.tag AS related_tag, count(*) AS shared, count(*) / sqrt(a.owners * b.owners) AS similarity
    FROM carried a JOIN carried b ON a.mbid = b.mbid AND a.tag <> b.tag
    GROUP BY a.tag, b.tag, a.owners, b.owners
)
SELECT tag, CAST(row_number() OVER w AS INT) AS place, related_tag, shared, similarity
FROM pairs WINDOW w AS (PARTITION BY tag ORDER BY round(similarity, 9) DESC, related_tag)
QUALIFY place <= 10"""

ARTISTS_PER_TAG = f"""
WITH {tag_ctes()} SELECT tag, count(DISTINCT mbid) AS artists FROM tagged WHERE mbid IS NOT NULL GROUP BY tag"""
