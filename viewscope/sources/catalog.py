"""Inputs as catalog tables: reading them by name, and naming the files of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.sources.readers import table_path
from viewscope.sources.schemas import PROFILES_SCHEMA, SESSIONS_SCHEMA


def _read(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """The declared columns of a table in their declared types; a missing one fails here and not in a report."""
    return spark.table(name).select(*(F.col(f.name).cast(f.dataType) for f in schema))


def sessions_table(spark: SparkSession, name: str) -> DataFrame:
    """The session feed, from a table named as in SQL (``catalog.schema.table`` or shorter)."""
    return _read(spark, name, SESSIONS_SCHEMA)


def profiles_table(spark: SparkSession, name: str) -> DataFrame:
    """The subscriber export, from a table named as in SQL."""
    return _read(spark, name, PROFILES_SCHEMA)


def name_inputs(spark: SparkSession, source_dir: str, schema: str) -> tuple[str, str]:
    """Gives the session and profile files of a folder names in the catalog, and returns these.

    The tables only point to the files: dropping them deletes nothing.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    names = []
    for table, columns in (("viewing_sessions", SESSIONS_SCHEMA), ("subscriber_profiles", PROFILES_SCHEMA)):
        name = f"{schema}.{table}"
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path=table_path(source_dir, table), source="parquet", schema=columns)
        spark.catalog.refreshTable(name)  # files may have come since
        names.append(name)
    return names[0], names[1]
