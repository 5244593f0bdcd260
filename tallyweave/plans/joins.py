"""Skew-aware joins that broadcast a table only if its measured size allows, and otherwise split hot keys.

All join keys are compared with null-safe equality, so null matches null.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    equal_null,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tallyweave.plans.workspace import checkpoint

BROADCAST_SETTING = "spark.tallyweave.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
HOT_KEYS = 100_000
HOT_BYTES = 64 << 20
MOST_PUSHED_KEYS = 10_000


class LookupTable:
    """A checkpointed table with one row per key, for joining to larger, possibly skewed tables.

    `weight` names a column holding each key's frequency on the other side of the join, which avoids counting keys
    there. Set it only if the table contains every key that is frequent on that side.
    """

    def __init__(
        self, table: DataFrame, join_keys: Sequence[str], weight: str | None = None
    ) -> None:
        self.table = checkpoint(table)
        self._keys = list(join_keys)
        self._weight = weight
        self._small = fits_broadcast(self.table)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` (the left side) to this table; `how` is `inner`, `left`, `semi` or `anti`.

        A table too large to broadcast is split into hot and cold keys. A key is hot if it accounts for more than
        1/`HOT_KEYS` of the rows, so there are fewer than `HOT_KEYS` of them. The most frequent are broadcast with their
        lookup rows, if any, up to `HOT_BYTES`. Only rows with the remaining keys are shuffled.
        """
        join_keys = self._keys
        if self._small:
            return join_null_safe(rows, broadcast(self.table), join_keys, how)
        entries_df = checkpoint(self._hot_entries(rows))
        hot_keys_df = broadcast(entries_df.select(*join_keys))
        hot_lookup_df = broadcast(entries_df.where("_listed").drop("_listed"))
        hot_df = join_null_safe(
            join_null_safe(rows, hot_keys_df, join_keys, "semi"),
            hot_lookup_df,
            join_keys,
            how,
        )
        cold_df = join_null_safe(
            join_null_safe(rows, hot_keys_df, join_keys, "anti"),
            self.table.hint("merge"),
            join_keys,
            how,
        )
        return hot_df.unionByName(cold_df)

    def _hot_entries(self, rows: DataFrame) -> DataFrame:
        """Return the most frequent hot keys with their lookup rows; `_listed` flags keys present in the table."""
        lookup_df = self.table.withColumn("_listed", lit(True))
        if self._weight:
            entries_df = _filter_hot_keys(
                lookup_df.withColumn("_heat", col(self._weight))
            )
        else:
            key_counts_df = _filter_hot_keys(
                checkpoint(rows.groupBy(*self._keys).agg(count("*").alias("_heat")))
            )
            entries_df = join_null_safe(
                key_counts_df, lookup_df.hint("merge"), self._keys, "left"
            )
        sized_df = entries_df.withColumn(
            "_bytes", _variable_length_bytes(struct("*"), entries_df.schema)
        )
        cumulative_window = Window.orderBy(desc("_heat")).rowsBetween(
            Window.unboundedPreceding, 0
        )
        cumulative_df = sized_df.withColumn(
            "_bytes", F.sum("_bytes").over(cumulative_window)
        )
        return cumulative_df.where(col("_bytes") <= HOT_BYTES).drop("_heat", "_bytes")


def fetch_rows_by_key(
    source_df: DataFrame, keys_df: DataFrame, key: str, within: str | None = None
) -> DataFrame:
    """Return the rows of `source_df` that match `keys_df` on the integer columns `key` and, if given, `within`.

    Up to `MOST_PUSHED_KEYS` non-null keys are pushed down as a scan filter, which prunes partitions and skips pages
    when the table is partitioned by `within` and sorted by `key`. Larger key sets fall back to a semi join.
    """
    join_keys = [key, within] if within else [key]
    distinct_keys_df = checkpoint(keys_df.select(*join_keys).dropna().distinct())
    key_rows = distinct_keys_df.limit(MOST_PUSHED_KEYS + 1).collect()
    if len(key_rows) > MOST_PUSHED_KEYS:
        return LookupTable(distinct_keys_df, join_keys).join(source_df, "semi")
    keys_by_partition = defaultdict(list)
    for row in key_rows:
        keys_by_partition[f"{within} = {row[within]:d}" if within else "true"].append(
            f"{row[key]:d}"
        )
    predicates = (
        f"({partition} AND {key} IN ({', '.join(values)}))"
        for partition, values in keys_by_partition.items()
    )
    return source_df.where(" OR ".join(predicates) or "false")


def join_many_to_many(
    rows: DataFrame, right_df: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join two tables where a key can have many rows on both sides.

    `right_df` is broadcast if it is small enough. Otherwise `rows` is salted by a hash of `salt_by` to distribute each
    key across the shuffle partitions, and the matching rows of `right_df` are replicated for each salt that key uses.
    """
    right_df = checkpoint(right_df)
    if fits_broadcast(right_df):
        return join_null_safe(rows, broadcast(right_df), join_keys)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    key_salts_df = salted_df.groupBy(*join_keys).agg(
        collect_set("_salt").alias("_salt")
    )
    replicated_df = (
        LookupTable(key_salts_df, join_keys)
        .join(right_df)
        .withColumn("_salt", explode("_salt"))
    )
    return join_null_safe(
        salted_df, replicated_df.hint("merge"), [*join_keys, "_salt"]
    ).drop("_salt")


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on `join_keys` with null-safe equality, keeping only the left side's copy of the key columns."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table fits within the broadcast threshold."""
    return measure(table)[1] <= get_broadcast_threshold(table.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, configured by `spark.tallyweave.broadcastBytes`."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def measure(table: DataFrame) -> tuple[int, int]:
    """Return a materialized table's row count and estimated in-memory size in bytes."""
    row_count, size_bytes = table.agg(
        count("*"), F.sum(_variable_length_bytes(struct("*"), table.schema))
    ).collect()[0]
    return row_count, size_bytes or 0


def _filter_hot_keys(keys_df: DataFrame) -> DataFrame:
    return keys_df.where(col("_heat") > keys_df.agg(F.sum("_heat")).scalar() / HOT_KEYS)


def _variable_length_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes, excluding its fixed eight-byte slot in the row."""
    if isinstance(kind, (StringType, BinaryType)):
        size = octet_length(value)
    elif isinstance(kind, AtomicType):
        return lit(0)
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        size = array_size(value) * 8
    elif isinstance(kind, StructType):
        size = sum(
            (
                _variable_length_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(8 * (len(kind) + 1)),
        )
    else:
        size = octet_length(value.cast("string"))
    return coalesce(size, lit(0))
