"""Readers of the raw tables and first-look helpers (describe, preview).

Each reader takes the folder holding the tables (one Parquet file or folder per table)
and applies the declared schema, so a file that drifts fails loudly instead of being
re-typed by inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.sources.schemas import (
    CATALOG_SCHEMA,
    PROFILES_SCHEMA,
    SESSIONS_SCHEMA,
    UPDATES_SCHEMA,
)


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def _read(spark: SparkSession, source_dir: str, table: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(source_dir, table))


def read_raw_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """All seven columns of the session feed, as delivered."""
    return _read(spark, source_dir, "viewing_sessions", SESSIONS_SCHEMA)


def read_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The subscriber export, every row and value unchanged."""
    return _read(spark, source_dir, "subscriber_profiles", PROFILES_SCHEMA)


def read_profile_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "profile_updates", UPDATES_SCHEMA)


def read_channel_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "channel_catalog", CATALOG_SCHEMA)


def copy_mismatch_count(sessions: DataFrame) -> DataFrame:
    """One row: rows whose user_id_copy differs from user_id (NULL-safe)."""
    return sessions.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~F.col("user_id").eqNullSafe(F.col("user_id_copy"))).alias("differing_rows"),
    ).withColumn("identical", F.col("differing_rows") == 0)


def load_sessions(spark: SparkSession, source_dir: str, report: dict | None = None) -> DataFrame:
    """The session feed with its redundant subscriber id copy dropped.

    When ``report`` is a dict, the number of rows whose copy disagrees with user_id is
    counted first (one small aggregate job) and stored under ``differing_user_id_copy``
    so the drop never hides a disagreement silently.
    """
    raw = read_raw_sessions(spark, source_dir)
    if report is not None:
        report["differing_user_id_copy"] = copy_mismatch_count(raw).first()["differing_rows"]
    return raw.drop("user_id_copy")


def load_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_profiles(spark, source_dir)


def describe_tables(frames: dict[str, DataFrame]) -> DataFrame:
    """Column names and SQL types of each named DataFrame, one row per column."""
    spark = next(iter(frames.values())).sparkSession
    rows = [
        (name, field.name, pos, field.dataType.simpleString())
        for name, df in frames.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string"
    )


def describe_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schemas of the stored session and profile tables, as the files declare them."""
    frames = {
        "viewing_sessions": spark.read.parquet(table_path(source_dir, "viewing_sessions")),
        "subscriber_profiles": spark.read.parquet(table_path(source_dir, "subscriber_profiles")),
    }
    return describe_tables(frames)


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Up to ``n`` rows for a first look; the limit is the feature here."""
    return df.limit(n)
