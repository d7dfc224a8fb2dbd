"""Publishing tables in the shared work folder.

``publish_table`` replaces a named table in one overwrite. ``VersionedTable`` is for jobs
that read a table and write its next state (merges, upserts, history): every write goes
to a fresh version folder and becomes visible only when a one-row commit record is
appended after the data is complete. A run that stops before its commit leaves the
previous version current, and its rerun overwrites the unfinished folder, so no rows are
lost or doubled.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Writes ``df`` as table ``name`` stored at ``path``; a rerun replaces it."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet. Files that can't be read are an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without files
            raise
        return None


class VersionedTable:
    """A folder of versions ``data/v=N`` and a commit log ``_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        return read_parquet_or_none(self.spark, f"{self.root}/_commits")

    def head(self) -> tuple[int | None, dict]:
        """The latest committed version and the metadata stored with it."""
        log = self._log()
        if log is None:
            return None, {}
        row = log.orderBy(log["version"].desc()).select("version", "meta").first()
        return (None, {}) if row is None else (int(row["version"]), json.loads(row["meta"]))

    def path(self, version: int) -> str:
        return f"{self.root}/data/v={version}"

    def read(self, version: int | None = None) -> DataFrame | None:
        if version is None:
            version, _ = self.head()
        if version is None:
            return None
        return self.spark.read.parquet(self.path(version))

    def commit(self, df: DataFrame, meta: dict | None = None, partition_by: list[str] | None = None) -> int:
        """Writes ``df`` as the next version, then appends its commit record."""
        version = self.write(df, partition_by)
        self.record(version, meta)
        return version

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Writes ``df`` as the next version, which nobody sees before ``record``."""
        current, _ = self.head()
        version = 0 if current is None else current + 1
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(version))
        return version

    def record(self, version: int, meta: dict | None = None) -> None:
        """Makes a version that was written the current one."""
        record = self.spark.createDataFrame(
            [(version, json.dumps(meta or {}))], "version int, meta string"
        )
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
