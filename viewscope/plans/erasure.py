"""Erasing subscribers from a published table of cleaned sessions.

The table is stored in parts by subscriber, and an erasure rewrites only the parts that hold someone
to erase. The rewritten files replace the old ones, so no copy with the erased subscribers stays behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.functions import columns as C
from viewscope.operators.master import MASTER_COLUMNS, viewing_master
from viewscope.sources.schemas import PROFILE_VALUE_COLUMNS

#: Parts of the table, and tasks that share the writing of one part when an account dominates it.
PARTS, WRITERS = 64, 8
PERSONAL = ["user_id", "customer_name", *(c for c in PROFILE_VALUE_COLUMNS if c in MASTER_COLUMNS)]


def _write(rows: DataFrame, path: str) -> None:
    """Replaces the parts that ``rows`` has rows of, and leaves all others."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("viewer_part").parquet(path)


def publish_by_viewer(sessions: DataFrame, profiles: DataFrame, path: str, rules: R.Rules = R.DEFAULT_RULES) -> None:
    """Writes the cleaned session table to ``path``, in parts by subscriber.

    ``profile_no`` numbers the profiles that a subscriber has more than one of, as each gives a row for every session.
    """
    numbered = profiles.withColumn("profile_no", F.row_number().over(Window.partitionBy("user_id").orderBy(*PROFILE_VALUE_COLUMNS)))
    parted = sessions.withColumn("viewer_part", F.coalesce(F.pmod(F.xxhash64("user_id"), F.lit(PARTS)), F.lit(0)).cast("int"))
    writer = F.pmod(F.xxhash64("session_id"), F.lit(WRITERS))
    _write(viewing_master(parted, numbered, rules, keep=["profile_no", "viewer_part"]).repartition("viewer_part", writer), path)


def erase_subscribers(spark: SparkSession, path: str, erased: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Takes the subscribers in ``erased`` (user_id) out of the table at ``path`` and returns its rows.

    Their sessions stay, each once, without subscriber and profile and with the unknown labels. Erasing the same
    subscribers again finds none and writes nothing.
    """
    table = spark.read.parquet(path)
    erased = erased.select("user_id").where("user_id is not null").distinct().withColumn("_erased", F.lit(True)).checkpoint()
    touched = [r[0] for r in table.join(erased, "user_id", "left_semi").select("viewer_part").distinct().collect()]  # PARTS numbers at most
    if touched:
        rows = table.where(F.col("viewer_part").isin(touched)).join(erased, "user_id", "left")
        rows = rows.where("_erased is null or coalesce(profile_no, 1) = 1")
        rows = rows.withColumns({c: F.when(F.col("_erased").isNull(), F.col(c)) for c in [*PERSONAL, "profile_no"]})
        # Every file holds rows of one part, so the rows needn't be dealt out again.
        _write(rows.withColumns(C.label_columns(rules)).select(*table.columns), path)
        spark.catalog.refreshByPath(path)
    return spark.read.parquet(path).select(*MASTER_COLUMNS)
