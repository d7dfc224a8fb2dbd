"""Keeping the tables current: validating feeds, merging late and corrected sessions,
and applying the subscriber change feed.

Jobs that read their own previous output write the next state through
``VersionedTable``, so a failed run never leaves a half-merged table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.functions import columns as C
from viewscope.operators.master import MASTER_COLUMNS, dedupe_sessions, viewing_master
from viewscope.operators.ordered import hour_bucket, next_value
from viewscope.plans.tables import VersionedTable, publish_table
from viewscope.sources.schemas import PROFILE_COLUMNS, PROFILE_VALUE_COLUMNS

# ---------------------------------------------------------------------------
# Session feed validation


def reject_reason(rules: R.Rules = R.DEFAULT_RULES):
    """The first failing check of a raw session row, or NULL for a valid row."""
    user, copy = F.col("user_id"), F.col("user_id_copy")
    channel = F.col("channel")
    return (
        F.when(user.isNull(), F.lit("missing_user"))
        .when(copy.isNull() | (copy != user), F.lit("user_copy_mismatch"))
        .when(channel.isNull() | (F.regexp_replace(channel, r"\s", "") == ""), F.lit("missing_channel"))
        .when(C.parse_recorded_utc("recorded_at", rules.recorded_at_pattern).isNull(), F.lit("bad_recorded_at"))
        .when(C.clock_minutes("duration", rules.duration_pattern).isNull(), F.lit("bad_duration"))
    )


def session_quarantine(
    spark: SparkSession, sessions_raw: DataFrame, base: str, rules=R.DEFAULT_RULES
) -> DataFrame:
    """Splits raw sessions into a clean table and a quarantine table with reasons.

    The checked rows are written once; both tables are filters of that one write, so
    clean plus quarantined rows are exactly the input rows.
    """
    checked_path = f"{base}/staging/session_checks"
    sessions_raw.withColumn("reject_reason", reject_reason(rules)).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    publish_table(checked.where(F.col("reject_reason").isNull()).drop("reject_reason"), "sessions_clean", f"{base}/tables/sessions_clean")
    publish_table(checked.where(F.col("reject_reason").isNotNull()), "sessions_quarantine", f"{base}/tables/sessions_quarantine")
    clean = spark.table("sessions_clean").withColumn("reject_reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.table("sessions_quarantine"))


# ---------------------------------------------------------------------------
# Subscriber export validation


def profile_issues(profiles: DataFrame) -> DataFrame:
    """Each profile row with the array of checks it fails, in a fixed order."""
    dup_keys = (
        profiles.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select("user_id", F.lit(True).alias("_dup"))
    )
    flagged = profiles.join(dup_keys, "user_id", "left")
    checks = [
        ("duplicate_user_id", F.coalesce("_dup", F.lit(False))),
        ("ghost", C.is_ghost("name", "surname")),
        ("suspect_age", F.coalesce(F.col("age") <= 0, F.lit(True))),
        ("nonstandard_province", ~F.coalesce(F.col("province").isin(*R.STANDARD_PROVINCES), F.lit(False))),
    ]
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return flagged.withColumn("issues", issues).drop("_dup")


def profile_validation(spark: SparkSession, profiles: DataFrame, base: str) -> DataFrame:
    """Writes rows without issues to a clean table and the rest to a quarantine table."""
    path = f"{base}/staging/profile_checks"
    profile_issues(profiles).write.mode("overwrite").parquet(path)
    checked = spark.read.parquet(path)
    publish_table(checked.where(F.size("issues") == 0).drop("issues"), "profiles_clean", f"{base}/tables/profiles_clean")
    publish_table(checked.where(F.size("issues") > 0), "profiles_quarantine", f"{base}/tables/profiles_quarantine")
    return spark.table("profiles_clean").withColumn("issues", F.array().cast("array<string>")).unionByName(
        spark.table("profiles_quarantine")
    ).select("user_id", "issues")


# ---------------------------------------------------------------------------
# Subscriber change feed


def _event_version():
    return F.struct(F.col("changed_at"), F.col("update_id"))


def counting_events(updates: DataFrame) -> DataFrame:
    """Events that count: op exactly 'upsert' or 'delete', each update_id once."""
    return updates.where(F.col("op").isin("upsert", "delete")).dropDuplicates(["update_id"])


def latest_events(events: DataFrame) -> DataFrame:
    """The winning event per user: greatest changed_at, then greatest update_id."""
    cols = ["update_id", "changed_at", "op", *PROFILE_VALUE_COLUMNS]
    win = events.groupBy("user_id").agg(F.max_by(F.struct(*cols), _event_version()).alias("_w"))
    return win.select("user_id", *[F.col(f"_w.{c}").alias(c) for c in cols])


def current_profiles(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """The subscribers after all changes: export rows of unchanged ones and each changed one's latest values."""
    winners = latest_events(counting_events(updates)).checkpoint()
    kept = profiles.join(winners.select("user_id"), "user_id", "left_anti")
    return kept.select(*PROFILE_COLUMNS).unionByName(winners.where("op = 'upsert'").select(*PROFILE_COLUMNS))


def apply_profile_updates(
    spark: SparkSession, profiles: DataFrame, updates: DataFrame, base: str
) -> DataFrame:
    """Merges the change feed into the persistent subscriber table and returns it.

    The table keeps, per changed user, the version (changed_at, update_id) of the event
    it shows and a tombstone for deletes, so an event older than what is already applied
    never wins: applying a feed twice, in parts or out of order gives the same table.
    """
    table = VersionedTable(spark, f"{base}/tables/subscribers")
    current = table.read()
    if current is None:
        current = profiles.select(
            *PROFILE_COLUMNS,
            F.lit(None).cast("timestamp").alias("_changed_at"),
            F.lit(None).cast("bigint").alias("_update_id"),
            F.lit(False).alias("_deleted"),
        )
    winners = latest_events(counting_events(updates))
    applied = current.groupBy("user_id").agg(
        F.max(F.struct(F.col("_changed_at"), F.col("_update_id"))).alias("_have")
    )
    newer = winners.join(applied, "user_id", "left").where(
        F.col("_have._changed_at").isNull() | (F.struct("changed_at", "update_id") > F.col("_have"))
    )
    replaced = newer.select(
        "user_id",
        *[F.when(F.col("op") == "upsert", F.col(c)).alias(c) for c in PROFILE_VALUE_COLUMNS],
        F.col("changed_at").alias("_changed_at"),
        F.col("update_id").alias("_update_id"),
        (F.col("op") == "delete").alias("_deleted"),
    )
    kept = current.join(newer.select("user_id"), "user_id", "left_anti")
    table.commit(kept.unionByName(replaced))
    return table.read().where(~F.col("_deleted")).select(*PROFILE_COLUMNS)


def history_rows(export: DataFrame, events: DataFrame) -> DataFrame:
    """Every version of each subscriber with its validity interval.

    Export rows are valid until the user's first event; each counting event is valid
    until the user's next one. The next event is found within hour buckets of a user's
    events plus a carry from the following bucket, so an account with a large share of
    all events is still spread over many tasks.
    """
    ev = counting_events(events).withColumn("_bucket", hour_bucket(F.col("changed_at")))
    ev = next_value(ev, ["user_id"], "_bucket", ["changed_at", "update_id"], "changed_at", "_next")
    versions = ev.select(
        "user_id",
        "update_id",
        F.col("changed_at").alias("valid_from"),
        F.col("_next").alias("valid_to"),
        (F.col("op") == "delete").alias("is_deleted"),
        *[F.when(F.col("op") == "upsert", F.col(c)).alias(c) for c in PROFILE_VALUE_COLUMNS],
    )
    first = ev.groupBy("user_id").agg(F.min("changed_at").alias("_first"))
    base_rows = export.join(first, "user_id", "left").select(
        "user_id",
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.col("_first").alias("valid_to"),
        F.lit(False).alias("is_deleted"),
        *PROFILE_VALUE_COLUMNS,
    )
    rows = versions.unionByName(base_rows)
    return rows.withColumn("is_current", F.col("valid_to").isNull()).select(
        "user_id", "update_id", "valid_from", "valid_to", "is_current", "is_deleted", *PROFILE_VALUE_COLUMNS
    )


def append_profile_history(
    spark: SparkSession, export: DataFrame, new_events: DataFrame, base: str
) -> DataFrame:
    """Adds a batch of change events to the history table and returns the table.

    Only users named in the batch are recomputed, from their stored versions plus the
    new events; the versions they supersede get their valid_to closed.
    """
    table = VersionedTable(spark, f"{base}/tables/profile_history")
    current = table.read()
    if current is None:
        table.commit(history_rows(export, new_events))
        return table.read()
    touched = counting_events(new_events).select("user_id").distinct()
    mine = current.join(touched, "user_id", "left_semi")
    old_events = mine.where(F.col("update_id").isNotNull()).select(
        "update_id",
        "user_id",
        F.col("valid_from").alias("changed_at"),
        F.when(F.col("is_deleted"), F.lit("delete")).otherwise(F.lit("upsert")).alias("op"),
        *PROFILE_VALUE_COLUMNS,
    )
    old_export = mine.where(F.col("update_id").isNull()).select(*PROFILE_COLUMNS)
    events = old_events.unionByName(new_events.select(*old_events.columns))
    redone = history_rows(old_export, events)
    untouched = current.join(touched, "user_id", "left_anti")
    table.commit(untouched.unionByName(redone))
    return table.read()


# ---------------------------------------------------------------------------
# Incremental master refresh


def refresh_master(
    spark: SparkSession,
    sessions_raw: DataFrame,
    profiles: DataFrame,
    base: str,
    until=None,
    rules=R.DEFAULT_RULES,
) -> DataFrame:
    """One merge run: takes the session rows landed after the last merged load time (and
    up to ``until`` when given), and upserts them by session_id into the master table.

    A run writes its own rows as a new version, and beside it which sessions of earlier
    versions they replace; ``read_master`` leaves those out. So a run's writing follows
    what landed and not the size of the table. Both are complete before the commit record,
    which carries the high-water load time.
    """
    table = VersionedTable(spark, f"{base}/tables/viewing_master_merged")
    _, meta = table.head()
    high = meta.get("high_water_us")
    landed = sessions_raw
    if high is not None:
        landed = landed.where(F.col("loaded_at") > F.timestamp_micros(F.lit(high).cast("bigint")))
    if until is not None:
        landed = landed.where(F.col("loaded_at") <= F.lit(until).cast("timestamp"))
    high = landed.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    if high is None:
        return read_master(table)
    version = table.write(viewing_master(dedupe_sessions(landed), profiles, rules))
    if version:
        # Rows of this run landed after all merged ones, so they replace those of their session.
        merged = _versions(table, version - 1).select("session_id", "v")
        newer = table.read(version).select("session_id")
        merged.join(newer, "session_id", "left_semi").distinct().write.mode("overwrite").parquet(_replaced_path(table, version))
    table.record(version, {"high_water_us": high})
    return read_master(table)


def _versions(table: VersionedTable, last: int) -> DataFrame:
    """The rows of all versions up to ``last``, with their version as ``v``."""
    paths = [table.path(v) for v in range(last + 1)]
    return table.spark.read.option("basePath", f"{table.root}/data").parquet(*paths)


def _replaced_path(table: VersionedTable, version: int) -> str:
    return f"{table.root}/replaced/{version}"


def read_master(table: VersionedTable) -> DataFrame | None:
    """The current merged master: the rows of all versions but those that a later one replaces."""
    last, _ = table.head()
    if last is None:
        return None
    rows = _versions(table, last)
    if last:
        paths = [_replaced_path(table, v) for v in range(1, last + 1)]
        rows = rows.join(table.spark.read.schema("session_id bigint, v int").parquet(*paths), ["session_id", "v"], "left_anti")
    return rows.select(*MASTER_COLUMNS)
