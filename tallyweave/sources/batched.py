"""Parquet tables with exactly-once batch writes.

Each batch is written to its own folder and becomes visible only once a commit marker references that folder. A failed
write therefore leaves the table unchanged, and a replayed batch is detected by its label. Concurrent writers are not
supported. An instance sees only the batches committed before it was created, plus its own.
"""

from collections.abc import Callable, Iterable, KeysView
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyweave.plans.workspace import checkpoint, generate_unique_name
from tallyweave.sources.notes import JsonStore, resolve_hadoop_path

_FULL_TABLE_PARTITION = "all"


class BatchedTable:
    """Base class for snapshot and append tables that commits batches and tracks them by label."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._markers = JsonStore(spark, f"{path}/_commits")
        commits = (marker.split(".", 1) for marker in self._markers.names())
        self._folders = {unquote(label): folder for folder, label in commits}

    def labels(self) -> KeysView[str]:
        """Return the labels of all committed batches, oldest first."""
        return self._folders.keys()

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._folders)

    def _new_folder(self) -> str:
        return generate_unique_name(f"{len(self._folders):010d}")

    def _commit(
        self, folder: str, label: str, schema: StructType, **metadata: Any
    ) -> None:
        self._markers.write(
            _marker_name(label, folder), {"schema": schema.jsonValue(), **metadata}
        )
        self._folders[label] = folder

    def _last_commit(self) -> dict[str, Any]:
        if not self._folders:
            raise FileNotFoundError(f"nothing has been written to {self._path}")
        return self._markers.read(_marker_name(*next(reversed(self._folders.items()))))

    def _read(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._last_commit()["schema"])
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{folder}" for folder in folders)
        )


class SnapshotTable(BatchedTable):
    """A table where each batch overwrites either the full contents or only the affected partitions.

    The latest `keep` snapshots written by this instance are retained for active readers. Data from earlier runs is
    never deleted; cleanup jobs can use `current_folders` to find the folders that must be preserved.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 5) -> None:
        if keep < 1:
            raise ValueError("at least the current snapshot must be kept")
        super().__init__(spark, path)
        self._keep = keep
        self._parts: dict[str, str] = (
            self._last_commit()["parts"] if self.exists() else {}
        )
        self._inherited = set(self._parts.values())
        self._replaced: list[set[str]] = []

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._read(self.current_folders())

    def current_folders(self) -> list[str]:
        """Return the current snapshot's folders, relative to the table path."""
        return sorted(self._parts.values())

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with `df`, unless a batch with this label is already committed."""
        if label not in self._folders:
            folder = self._new_folder()
            df.write.parquet(f"{self._path}/{folder}")
            self._publish(folder, label, df.schema, {_FULL_TABLE_PARTITION: folder})

    def merge(
        self,
        df: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str,
    ) -> None:
        """Overwrite only the partitions present in `df`, applying `merge_fn` to the union of existing and new rows.

        `partition_expr` must be a non-null integer with bounded cardinality, such as a day or a hash bucket.
        `merge_fn` must preserve the columns that `partition_expr` references and at least one row per partition.
        """
        if label in self._folders:
            return
        if _FULL_TABLE_PARTITION in self._parts:
            raise ValueError(f"{self._path} is not divided into parts")
        df, folder = checkpoint(df), self._new_folder()
        affected_partitions = [
            str(value) for (value,) in df.select(partition_expr).distinct().collect()
        ]
        existing_folders = [
            self._parts[partition]
            for partition in affected_partitions
            if partition in self._parts
        ]
        merged_df = merge_fn(
            df.unionByName(self._read(existing_folders)) if existing_folders else df
        )
        partitioned_df = merged_df.withColumn("table_part", partition_expr).hint(
            "rebalance", "table_part"
        )
        partitioned_df.write.partitionBy("table_part").parquet(f"{self._path}/{folder}")
        new_partition_folders = {
            partition: f"{folder}/table_part={partition}"
            for partition in affected_partitions
        }
        self._publish(
            folder, label, merged_df.schema, self._parts | new_partition_folders
        )

    def _publish(
        self,
        folder: str,
        label: str,
        schema: StructType,
        partition_folders: dict[str, str],
    ) -> None:
        self._commit(folder, label, schema, parts=partition_folders)
        self._replaced.append(
            set(self._parts.values())
            - set(partition_folders.values())
            - self._inherited
        )
        self._parts = partition_folders
        if len(self._replaced) >= self._keep:
            for expired_folder in self._replaced.pop(0):
                fs, hadoop_path = resolve_hadoop_path(
                    self._spark, f"{self._path}/{expired_folder}"
                )
                fs.delete(hadoop_path, True)


class AppendTable(BatchedTable):
    """An append-only table where each batch adds rows."""

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self._folders.values())

    def read_last(self) -> DataFrame:
        """Read the latest committed batch."""
        return self._read(list(self._folders.values())[-1:])

    def append(self, df: DataFrame, label: str) -> None:
        """Append `df` to the table, unless a batch with this label is already committed."""
        if label not in self._folders:
            folder = self._new_folder()
            df.write.parquet(f"{self._path}/{folder}")
            self._commit(folder, label, df.schema)


def _marker_name(label: str, folder: str) -> str:
    return f"{folder}.{quote(label, safe='')}"
