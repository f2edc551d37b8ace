"""Stored state of streaming jobs: tables that are replaced as a whole, one version after another.

A version is a small file that lists the folders with the state's rows.  It is written
after the rows and appears in one step, so that a stop at any moment leaves the version
before it in force, and readers never see half of one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class StoredState:
    """The versions below one folder, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _versions(self) -> list[str]:
        place = self._path(f"{self.root}/versions")
        if not self._files.exists(place):
            return []
        return sorted(f.getPath().getName() for f in self._files.listStatus(place) if f.getPath().getName().endswith(".json"))

    def folders(self) -> list[str]:
        """Folders of the version in force; none before the first."""
        versions = self._versions()
        if not versions:
            return []
        return json.loads(self.spark.read.text(f"{self.root}/versions/{versions[-1]}", wholetext=True).first()[0])

    def new_folder(self) -> str:
        return f"{self.root}/rows/part={uuid.uuid4().hex}"

    def read(self, folders: list[str], schema: str) -> DataFrame:
        """The rows of some folders; none if there are no folders."""
        none = self.spark.createDataFrame([], schema)
        if not folders:
            return none
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/rows").parquet(*folders).select(none.columns)

    def switch(self, folders: list[str]) -> None:
        """Put a new version in force."""
        versions = self._versions()
        number = int(versions[-1].split(".")[0]) + 1 if versions else 0
        draft = self._path(f"{self.root}/versions/{uuid.uuid4().hex}.draft")
        out = self._files.create(draft, False)
        out.write(bytearray(json.dumps(folders).encode()))
        out.close()
        if not self._files.rename(draft, self._path(f"{self.root}/versions/{number:09d}.json")):
            raise RuntimeError(f"version {number} of {self.root} was written by another job")


def process_new_files(spark: SparkSession, source: str, root: str, merge: Callable[[DataFrame, StoredState], None],
                      files_per_batch: int | None = None) -> None:
    """Merge all files of a Parquet table that were not merged before into the state below ``root``.

    Progress is kept beside the state.  A batch whose merge was stopped, or whose end was not noted, comes again after a
    restart, so that ``merge`` must not count rows twice.
    """
    stream = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)

    # Streams take a folder or a pattern; the pattern below matches the path alone, so that it may be a single file too.
    pattern = f"{source[:-1]}[{source[-1]}]"

    def one(batch: DataFrame, _: int) -> None:
        merge(batch, StoredState(batch.sparkSession, root))

    query = (stream.parquet(pattern).writeStream.foreachBatch(one).option("checkpointLocation", f"{root}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
