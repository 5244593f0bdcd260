"""DuckDB SQL equivalents of the vector queries, using brute-force pairwise comparison."""

from itertools import product

from tallyweave.queries.common_sql import is_finite_list, is_train

DISTANCE = """CASE
    WHEN a.norm * b.norm = 0 THEN 1
    WHEN 1 - list_dot_product(a.v, b.v) / (a.norm * b.norm) < 1e-12 THEN 0
    ELSE 1 - list_dot_product(a.v, b.v) / (a.norm * b.norm)
END"""
_SCALED_DISTANCE = "1 - list_dot_product(a.v, b.v) / a.norm * b.norm"


def vector_signature_ctes(num_planes: int, keep_zero: bool = False) -> str:
    """Build the `vectors` and `probes` CTEs, with each vector `v`, its `norm` and its signature bit string `signs`."""

    def build_signature_cte(table: str, id_col: str) -> str:
        return f"""MATERIALIZED (
    WITH finite AS MATERIALIZED (
        SELECT * EXCLUDE (features), CAST(features AS DOUBLE[]) AS v FROM {table} WHERE {is_finite_list("features", 128)}
    )
    SELECT *, sqrt(list_dot_product(v, v)) AS norm
    FROM finite JOIN (
        SELECT {id_col}, string_agg(if(list_dot_product(v, normal) >= 0, '1', '0'), '' ORDER BY p) AS signs
        FROM finite, planes GROUP BY {id_col}
    ) USING ({id_col})
    WHERE {keep_zero} OR norm > 0
)"""

    return f"""
planes AS MATERIALIZED (
    SELECT p, [CASE WHEN md5('1337:' || p || ':' || j) >= '8' THEN 1e0 ELSE -1e0 END FOR j IN range(128)] AS normal
    FROM range({num_planes}) t(p)
),
vectors AS {build_signature_cte("review_vectors", "vec_id")},
probes AS {build_signature_cte("probe_vectors", "probe_id")}"""


def collision_condition(tables: int, bits: int = 1) -> str:
    """Build a predicate that is true when vectors `a` and `b` share a bucket in at least one hash table."""
    band_slices = (
        f"[{table_idx * bits + 1}:{table_idx * bits + bits}]"
        for table_idx in range(tables)
    )
    return (
        "("
        + " OR ".join(
            f"a.signs{band_slice} = b.signs{band_slice}" for band_slice in band_slices
        )
        + ")"
    )


def _nearest_neighbors_sql(num_planes: int, condition: str) -> str:
    return f"""
WITH {vector_signature_ctes(num_planes)}
SELECT probe_id, CAST(row_number() OVER w AS INT) AS place, vec_id, distance
FROM (SELECT probe_id, vec_id, {DISTANCE} AS distance FROM vectors a, probes b WHERE {condition})
WINDOW w AS (PARTITION BY probe_id ORDER BY round(distance, 9), vec_id)
QUALIFY place <= 10"""


def _train_test_join_sql(distance: str) -> str:
    return f"""
WITH {vector_signature_ctes(3)}
SELECT a.vec_id AS train_id, b.vec_id AS test_id, {distance} AS distance FROM vectors a, vectors b
WHERE {is_train("a.vec_id")} AND NOT {is_train("b.vec_id")} AND {collision_condition(3)} AND distance < 0.7"""


def _predictions_sql(tables: int, bits: int, threshold: float) -> str:
    return f"""
SELECT vec_id, rating, count(*) AS num_neighbors, sum((1 - distance) * vote) / sum(1 - distance) AS prediction
FROM (
    SELECT b.vec_id, b.rating, a.rating AS vote, {DISTANCE} AS distance FROM vectors a, vectors b
    WHERE {is_train("a.vec_id")} AND NOT {is_train("b.vec_id")} AND {collision_condition(tables, bits)}
)
WHERE distance < {threshold} AND rating IS NOT NULL AND vote IS NOT NULL GROUP BY ALL"""


def _grid_point_sql(tables: int, bits: int, threshold: float) -> str:
    test_count_sql = (
        f"SELECT nullif(count(rating), 0) FROM vectors WHERE NOT {is_train('vec_id')}"
    )
    return f"""
SELECT {tables} AS num_tables, {threshold}e0 AS threshold, coalesce(count(*) / ({test_count_sql}), 0) AS coverage,
    avg(num_neighbors) AS avg_neighbors, sqrt(avg(pow(prediction - rating, 2))) AS rmse
FROM ({_predictions_sql(tables, bits, threshold)})"""


def _grid_search_sql(table_counts: tuple[int, ...], bits: int) -> str:
    grid_queries = (
        _grid_point_sql(tables, bits, threshold)
        for tables in table_counts
        for threshold in (0.7, 0.8)
    )
    return f"""
WITH {vector_signature_ctes(max(table_counts) * bits)}, grid AS ({" UNION ALL ".join(grid_queries)})
SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 9), num_tables, threshold) = 1 AS is_best
FROM grid"""


def _banded_grid_point_sql(tables: int, bits: int, threshold: float) -> str:
    bucket_expr = f"signs[{bits} * t + 1:{bits} * t + {bits}]"
    pair_count_expr = f"count(*) FILTER ({is_train('vec_id')}) * count(*) FILTER (NOT {is_train('vec_id')})"
    return f"""
SELECT {bits} AS bits, *, (
    SELECT CAST(coalesce(sum(pairs), 0) AS BIGINT) FROM (
        SELECT {pair_count_expr} AS pairs FROM vectors, range({tables}) numbers(t) WHERE rating IS NOT NULL GROUP BY t, {bucket_expr}
    )
) AS n_candidates
FROM ({_grid_point_sql(tables, bits, threshold)})"""


def _model_join_sql(metric: str, distance: str) -> str:
    signature_template = (
        "[CASE WHEN {}.signs[p] = '1' THEN 1 ELSE -1 END FOR p IN range(1, 6)]"
    )
    return f"""
SELECT '{metric}' AS metric, vec_id, probe_id, rating, {signature_template.format("a")} AS vec_signature,
    {signature_template.format("b")} AS probe_signature, {distance} AS distance
FROM vectors a, probes b WHERE {collision_condition(5)} AND distance < 0.8"""


def _recall_sql(tables: int, bits: int) -> str:
    return f"""
SELECT {tables} AS num_tables, {bits} AS bits, count(*) AS n_pairs, count(*) FILTER (candidate) AS n_candidates,
    count(*) FILTER (near) AS n_close, count(*) FILTER (near AND candidate) AS n_found,
    n_found / nullif(n_close, 0) AS recall
FROM (SELECT {collision_condition(tables, bits)} AS candidate, {DISTANCE} < 0.7 AS near FROM vectors a, probes b)"""


VECTOR_NORM_AUDIT = f"""
WITH measured AS (
    SELECT vec_id, CAST(len(features) AS INT) AS dim, {is_finite_list("features", 128)} AS finite,
        CAST(len([x FOR x IN features IF x <> 0]) AS INT) AS filled,
        list_sum([CAST(x AS DOUBLE) * x FOR x IN features]) AS squares
    FROM review_vectors
)
SELECT vec_id, dim,
    CASE
        WHEN dim IS NULL THEN 'missing' WHEN dim <> 128 THEN 'wrong_dim' WHEN NOT finite THEN 'not_finite'
        WHEN filled = 0 THEN 'zero' ELSE 'ok'
    END AS status,
    CASE WHEN finite THEN filled END AS nonzeros, CASE WHEN finite THEN sqrt(squares) END AS norm
FROM measured"""

VECTOR_PAIR_DISTANCES = f"""
WITH {vector_signature_ctes(5, keep_zero=True)}
SELECT probe_id, vec_id, list_dot_product(a.v, b.v) AS dot, {DISTANCE} AS cosine_distance,
    CASE WHEN a.norm * b.norm > 0 THEN hamming(a.signs, b.signs) / 5 END AS hash_distance
FROM vectors a, probes b"""

LSH_MODEL_SAVE_LOAD = f"""
WITH {vector_signature_ctes(5)}
SELECT vec_id, [CASE WHEN signs[p] = '1' THEN 1 ELSE -1 END FOR p IN range(1, 6)] AS signature FROM vectors"""

LSH_BUCKET_INDEX = f"""
WITH {vector_signature_ctes(192)}
SELECT CAST(t AS INT) AS table_no,
    CAST(list_sum([CAST(signs[12 * t + k + 1] AS INT) << k FOR k IN range(12)]) AS INT) AS bucket,
    count(*) AS n_vectors, min(vec_id) AS first_vec_id
FROM vectors, range(16) numbers(t) GROUP BY 1, 2"""

LSH_SIMILARITY_JOIN = _train_test_join_sql(DISTANCE)

LSH_JOIN_SCALED_DISTANCE = _train_test_join_sql(_SCALED_DISTANCE)

LSH_BANDED_SELF_JOIN = f"""
WITH {vector_signature_ctes(192)},
buckets AS (SELECT vec_id, t, signs[12 * t + 1:12 * t + 12] AS bucket FROM vectors, range(16) numbers(t)),
pairs AS (SELECT DISTINCT a.vec_id AS id_a, b.vec_id AS id_b FROM buckets a JOIN buckets b USING (t, bucket))
SELECT id_a, id_b, {DISTANCE} AS distance
FROM pairs JOIN vectors a ON a.vec_id = id_a JOIN vectors b ON b.vec_id = id_b
WHERE distance < 0.7"""

LSH_NEAREST_NEIGHBORS = _nearest_neighbors_sql(3, collision_condition(3))

LSH_INDEX_SEARCH = _nearest_neighbors_sql(192, collision_condition(16, 12))

EXACT_NEAREST_NEIGHBORS = _nearest_neighbors_sql(1, "true")

LSH_RECALL_REPORT = f"WITH {vector_signature_ctes(256)}" + " UNION ALL ".join(
    _recall_sql(tables, bits) for tables, bits in [(3, 1), (5, 1), (16, 6), (32, 8)]
)

NEIGHBOR_RATING_PREDICTIONS = (
    f"WITH {vector_signature_ctes(5)} {_predictions_sql(5, 1, 0.7)}"
)

LSH_GRID_SEARCH = _grid_search_sql((3, 5), bits=1)

_BANDED_POINTS = [
    _banded_grid_point_sql(*params) for params in product((8, 16), (12, 20), (0.7, 0.8))
]

LSH_BANDED_GRID_SEARCH = f"""
WITH {vector_signature_ctes(320)}, grid AS ({" UNION ALL ".join(_BANDED_POINTS)})
SELECT *, rmse IS NOT NULL
    AND row_number() OVER (ORDER BY round(rmse, 9), n_candidates, bits, num_tables, threshold) = 1 AS is_best
FROM grid"""

LSH_MODEL_JOIN = f"""
WITH {vector_signature_ctes(5)} {_model_join_sql("cosine", DISTANCE)} UNION ALL {_model_join_sql("scaled", _SCALED_DISTANCE)}"""

LSH_MATCH_AUDIT = f"""
WITH {vector_signature_ctes(5)}
SELECT probe_id, vec_id, {DISTANCE} AS cosine_distance, {_SCALED_DISTANCE} AS scaled_distance,
    hamming(a.signs, b.signs) / 5 AS hash_distance
FROM vectors a, probes b WHERE {collision_condition(5)} AND cosine_distance < 0.7"""

NEAR_VECTOR_PAIRS = f"""
WITH {vector_signature_ctes(1)}
SELECT a.vec_id AS id_a, b.vec_id AS id_b, {DISTANCE} AS distance FROM vectors a, vectors b
WHERE a.vec_id <> b.vec_id AND distance < 0.3"""
