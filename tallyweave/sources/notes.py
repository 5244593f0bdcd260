"""Read and write small JSON files, such as reports and checkpoints, on any Hadoop-compatible file system."""

import json
import logging
from typing import Any

from pyspark.sql import SparkSession

from tallyweave.plans.workspace import generate_unique_name

_SUFFIX = ".json"
_log = logging.getLogger(__name__)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class JsonStore:
    """A directory of named JSON documents. Writes are atomic and never overwrite an existing document."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files, self._folder = resolve_hadoop_path(spark, folder)

    def names(self) -> list[str]:
        """Return the sorted names of all committed documents."""
        if not self._files.exists(self._folder):
            return []
        file_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._folder)
        )
        return sorted(
            name.removesuffix(_SUFFIX) for name in file_names if name.endswith(_SUFFIX)
        )

    def read(self, name: str) -> Any:
        """Read and deserialize the named document."""
        stream = self._files.open(self._folder.suffix(f"/{name}{_SUFFIX}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, name: str, document: Any) -> None:
        """Write a new document to a temporary file, then commit it with a rename."""
        temp_path = self._folder.suffix(f"/_{generate_unique_name('draft')}")
        final_path = self._folder.suffix(f"/{name}{_SUFFIX}")
        if self._files.exists(final_path):
            raise FileExistsError(final_path.toString())
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(document, indent=2), "utf-8"))
        finally:
            stream.close()
        if not self._files.rename(temp_path, final_path):
            raise OSError(f"could not publish {final_path.toString()}")


def write_report(spark: SparkSession, folder: str, report: dict[str, Any]) -> None:
    """Log a job's report and save it as `report.json` in the output directory."""
    _log.info("%s: %s", folder, report)
    JsonStore(spark, folder).write("report", report)
