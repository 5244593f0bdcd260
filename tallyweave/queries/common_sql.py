"""DuckDB SQL fragments shared by the `*_sql` modules."""

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
CSV_FIELD = '"(?:[^"]|"")*"|[^",]*'
IS_CSV_RECORD = f"regexp_full_match(line, '({CSV_FIELD})(,({CSV_FIELD}))*')"
CSV_FIELDS = f"""[
    CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
    FOR f IN regexp_extract_all(line || ',', '({CSV_FIELD}),', 1)
]"""


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses a finite decimal number, ignoring surrounding spaces and tabs; null if invalid."""
    cast_expr = f"TRY_CAST(trim({expr}, ' ' || chr(9)) AS DOUBLE)"
    return rf"CASE WHEN regexp_full_match({expr}, '[ \t]*{DECIMAL}[ \t]*') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_bigint_sql(expr: str) -> str:
    """Build SQL that parses an optionally signed digit string as a 64-bit integer; null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def is_finite_list(list_expr: str, length: int) -> str:
    """Build a predicate that checks whether a list has exactly `length` elements, all finite."""
    return f"(len({list_expr}) = {length} AND len([x FOR x IN {list_expr} IF isfinite(x)]) = {length})"


def is_train(key: str) -> str:
    """Build a predicate that checks whether a key is in the training set of the default random split."""
    return f"(md5('1337:' || {key}) < 'cccccccd')"


def skip_headers_sql(table: str) -> str:
    """Build a subquery that drops each file's header from a table of lines."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) > 1)"
