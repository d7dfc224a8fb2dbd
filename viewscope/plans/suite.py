"""The reporting job: publish the cleaned table once, run the fourteen reports over it,
write each report to its own folder, and feed the three dashboards.

Every output is written with overwrite, so a rerun after a stop leaves exactly what a
clean run leaves. Reports read the published table, whose columnar files let each one
scan only the two or three columns it groups and measures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.operators.master import ROLLUP_MEASURES, labelled_user_rows, profile_dimensions, session_facts, viewing_master
from viewscope.operators.reports import REPORTS, report_on_master
from viewscope.plans.tables import publish_table

MASTER_TABLE = "viewing_master"
MASTER_VIEW = "viewing_master_view"

DEMOGRAPHICS_REPORTS = (
    "subscribers_by_gender",
    "sessions_by_gender",
    "subscribers_by_age_group",
    "sessions_by_age_group",
    "subscribers_by_province",
    "subscribers_by_race",
)
TIME_TREND_REPORTS = ("minutes_by_hour", "usage_by_weekday", "usage_by_month", "lowest_consumption_days")
CONTENT_REPORTS = (
    "minutes_by_channel",
    "channel_sessions_by_age_group",
    "channel_sessions_by_gender",
    "minutes_by_province",
)

LONG_SCHEMA = "report string, key1 string, key2 string, measure string, value bigint"


def publish_viewing_master(
    spark: SparkSession, sessions: DataFrame, profiles: DataFrame, base: str, rules=R.DEFAULT_RULES
) -> DataFrame:
    """Writes the cleaned table as ``viewing_master`` (replaced on rerun) and publishes
    the view ``viewing_master_view`` over it for reports to read."""
    table = publish_table(viewing_master(sessions, profiles, rules), MASTER_TABLE, f"{base}/tables/{MASTER_TABLE}")
    table.createOrReplaceTempView(MASTER_VIEW)
    return spark.table(MASTER_VIEW)


def to_long(report: DataFrame, name: str) -> DataFrame:
    """One row per report row and measure: report, key1, key2 (text), measure, value."""
    _, keys, measures = REPORTS[name]
    key1 = F.col(keys[0]).cast("string")
    key2 = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("value")) for m in measures])
    return report.select(
        F.lit(name).alias("report"), key1.alias("key1"), key2.alias("key2"), F.inline(pairs)
    )


def report_suite(
    spark: SparkSession,
    sessions: DataFrame,
    profiles: DataFrame,
    base: str,
    names=tuple(REPORTS),
    rules=R.DEFAULT_RULES,
) -> DataFrame:
    """Builds the cleaned table once, writes each report to ``{base}/reports/{name}`` and
    returns all of them as one long table read back from those folders."""
    master = publish_viewing_master(spark, sessions, profiles, base, rules)
    for name in names:
        to_long(report_on_master(master, name), name).write.mode("overwrite").parquet(f"{base}/reports/{name}")
    parts = [spark.read.schema(LONG_SCHEMA).parquet(f"{base}/reports/{name}") for name in names]
    return reduce(DataFrame.unionByName, parts)


def dashboard_feed(
    spark: SparkSession, sessions: DataFrame, profiles: DataFrame, base: str, dashboard: str, names, rules=R.DEFAULT_RULES
) -> DataFrame:
    """The given reports in one long table, written as the dashboard's own.

    The sessions are read once and counted by all keys that these reports use (and by viewer where
    one counts viewers). Every report then groups these few rows. The cleaned session table is neither
    needed nor touched.
    """
    keys = list(dict.fromkeys(k for n in names for k in REPORTS[n][1]))
    labels = [k for k in keys if k in profile_dimensions(rules)]
    rows = labelled_user_rows(session_facts(sessions, rules), profiles, [k for k in keys if k not in labels], labels, rules)
    if not any("subscribers" in REPORTS[n][2] for n in names):
        rows = rows.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.sum("_m").alias("_m"))
    path = f"{base}/dashboards/{dashboard}"
    rows.write.mode("overwrite").parquet(path)
    counted = spark.read.schema(rows.schema).parquet(path)
    parts = [to_long(report_on_master(counted, n, ROLLUP_MEASURES), n) for n in names]
    return publish_table(reduce(DataFrame.unionByName, parts), dashboard, f"{base}/tables/{dashboard}")
