"""Joining sessions to the version of a subscriber's profile that was valid when they were watched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.functions import columns as C
from viewscope.operators.master import bounded_broadcast, session_facts
from viewscope.operators.ordered import running_aggregate
from viewscope.sources.schemas import PROFILE_VALUE_COLUMNS

HOUR_MICROS = 3_600_000_000
LABELS = ["age_group", "gender_cleaned", "race_cleaned", "province_cleaned"]


def join_in_parts(left: DataFrame, right: DataFrame, keys: list[str], counted: DataFrame, spread_by: str, rows_per_part: int = 2_000_000) -> DataFrame:
    """A left join on ``keys`` that deals the left rows of a frequent key over several tasks.

    ``counted`` has the first key of every left row. Values with more than ``rows_per_part`` rows are
    frequent, so there are few of them at any size. Their left rows are parted by the hash of
    ``spread_by``, and their right rows repeated for each part.
    """
    key = keys[0]
    frequent = counted.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows_per_part).cast("int").alias("_parts")).where(F.col("_parts") > 1)
    frequent = bounded_broadcast(frequent.checkpoint())
    parts = F.coalesce("_parts", F.lit(1))
    left = left.join(frequent, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread_by), parts).cast("int")).drop("_parts")
    right = right.join(frequent, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return left.join(right, [*keys, "_part"], "left").drop("_part")


def sessions_with_profile_as_of(sessions: DataFrame, versions: DataFrame, rules: R.Rules = R.DEFAULT_RULES, rows_per_part: int = 2_000_000) -> DataFrame:
    """Each session with the labels of its subscriber's profile at that moment.

    ``versions`` are rows with user_id, update_id, valid_from (NULL: from the start), valid_to (NULL: until now) and the profile
    columns. The changes of a subscriber part time into spans with one start each. The start that a
    session falls under is a running maximum over changes and sessions in order of time, kept by hour,
    so a subscriber with many sessions or changes never lands in one task. What is left is a join on equal keys. Sessions
    without a usable time or subscriber keep one row with the unknown labels.
    """
    facts = session_facts(sessions, rules).withColumn("at", C.epoch_micros_ntz(C.parse_recorded_utc("recorded_at", rules.recorded_at_pattern)))
    facts = facts.select("session_id", "user_id", "channel", "local_ts", "duration_minutes", "at")
    timed = F.col("user_id").isNotNull() & F.col("at").isNotNull()

    versions = versions.where("valid_to is null or valid_from is null or valid_from < valid_to")  # others never apply
    versions = versions.select("user_id", "update_id", F.unix_micros("valid_from").alias("start"), *PROFILE_VALUE_COLUMNS)
    changes = versions.where("start is not null").select("user_id", F.col("start").alias("at"), "start", F.lit(0).alias("is_session"))
    line = facts.where(timed).withColumn("is_session", F.lit(1)).unionByName(changes, allowMissingColumns=True)
    line = line.withColumn("_hour", F.floor(F.col("at") / HOUR_MICROS))
    placed = running_aggregate(line, ["user_id"], "_hour", ["at", "is_session"], "start", "since", how="max").where("is_session = 1")

    first = F.lit(-(1 << 63))  # the span before the first change
    placed = placed.withColumn("span", F.coalesce("since", first)).select(*facts.columns, "span")
    versions = versions.withColumn("span", F.coalesce("start", first)).drop("start")
    counted = sessions.where("user_id is not null").select("user_id")
    found = join_in_parts(placed, versions, ["user_id", "span"], counted, "session_id", rows_per_part)
    found = found.unionByName(facts.where(~F.coalesce(timed, F.lit(False))), allowMissingColumns=True)
    return found.withColumns(C.label_columns(rules)).select("session_id", "user_id", "channel", "local_ts", "duration_minutes", "update_id", *LABELS)
