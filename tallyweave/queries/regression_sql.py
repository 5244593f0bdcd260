"""DuckDB SQL equivalents of the regression queries that require no training."""

from tallyweave.queries.common_sql import is_finite_list, parse_decimal_sql

_MODELS = f"models AS (SELECT * FROM linear_models WHERE {is_finite_list('weights', 10)} AND isfinite(bias))"
_PREDICTION = "list_sum([features[i] * weights[i] FOR i IN range(1, 11)]) + bias"

SCORED_OBSERVATIONS = f"""
WITH {_MODELS}
SELECT *, CASE WHEN {is_finite_list("features", 10)} THEN {_PREDICTION} END AS prediction
FROM observations, (SELECT * FROM models ORDER BY model_id DESC LIMIT 1)"""

FEATURE_MATRIX = f"""
SELECT row_no, CASE WHEN {is_finite_list("fields", 10)} THEN fields END AS features
FROM (
    SELECT row_number() OVER (ORDER BY line_pos) - 1 AS row_no,
        [{parse_decimal_sql("f")} FOR f IN string_split(line, ',')] AS fields
    FROM feature_lines
)"""

FEATURE_TARGET_PAIRS = f"""
WITH labels AS (SELECT row_number() OVER (ORDER BY line_pos) - 1 AS row_no, {parse_decimal_sql("line")} AS label FROM target_lines)
SELECT row_no, features, label FROM ({FEATURE_MATRIX}) FULL JOIN labels USING (row_no)"""

ORDERED_SPLIT = """
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_no,
    CASE WHEN row_no < count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS split
FROM observations"""

FEATURE_COLUMN_MOMENTS = """
WITH cells AS (
    SELECT unnest(range(11)) AS column_no, unnest(list_concat([label], features)) AS value
    FROM observations WHERE len(features) = 10
),
judged AS (SELECT column_no, true AS seen, CASE WHEN isfinite(value) THEN value END AS value FROM cells)
SELECT CAST(column_no AS INT) AS column_no, count(value) AS n, count(seen) - n AS n_missing,
    avg(value) AS mean, var_pop(value) AS variance
FROM range(11) c(column_no) LEFT JOIN judged USING (column_no) GROUP BY 1"""

LINREG_BATCH_PREDICTIONS = (
    f"SELECT row_id, model_id, prediction FROM ({SCORED_OBSERVATIONS})"
)

LINREG_MODEL_RMSE = f"""
WITH {_MODELS}
SELECT model_id, CASE WHEN grouping(site_id) = 1 THEN 'all' ELSE 'site' END AS scope, site_id, count(*) AS n,
    sqrt(avg(pow({_PREDICTION} - label, 2))) AS rmse
FROM observations, models
WHERE {is_finite_list("features", 10)} AND isfinite(label)
GROUP BY GROUPING SETS ((model_id, site_id), (model_id))"""
