"""Audience measurement: ratings by clock hour, growth of the viewer base and what session length depends on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.functions import columns as C
from viewscope.operators.master import labelled_user_rows, session_facts

#: What may explain how long a session lasts, in the order of the result.
FACTORS = ("age_group", "gender_cleaned", "race_cleaned", "province_cleaned", "channel", "hour_of_day", "day_of_week", "year_month")


def audience_ratings(sessions: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Viewer-minutes, average audience, reach and share of each channel in each clock hour.

    A session counts in the hours in which it was watched, in its last loaded version. Of each hour, a viewer's
    minutes on a channel are the bits of one number, so sessions that overlap or repeat add nothing, tasks join what they have before
    the shuffle, and an account has at most one row for each channel and hour after it.
    """
    last = sessions.groupBy("session_id").agg(F.max("loaded_at").alias("loaded_at"))
    facts = session_facts(sessions, rules).withColumn("normalized_channel", C.normalize_channel("channel"))
    facts = facts.where("user_id is not null and normalized_channel <> '' and local_ts is not null and duration_minutes > 0")
    facts = facts.join(last, ["session_id", "loaded_at"], "left_semi")

    start = F.unix_date("local_date").cast("long") * 1440 + F.col("hour_of_day") * 60 + F.minute("local_ts")
    rows = facts.select("user_id", "normalized_channel", start.alias("start"), (start + F.col("duration_minutes")).alias("end"))
    hours = F.sequence(F.floor(F.col("start") / 60), F.floor((F.col("end") - 1) / 60))
    rows = rows.withColumn("hour", F.explode(hours))
    below = lambda minute: F.call_function("shiftleft", F.lit(1).cast("long"), (minute - F.col("hour") * 60).cast("int")) - 1
    covered = below(F.least("end", F.col("hour") * 60 + 60)) - below(F.greatest("start", F.col("hour") * 60))
    watched = rows.groupBy("user_id", "normalized_channel", "hour").agg(F.bit_or(covered).alias("minutes"))
    rated = watched.groupBy("normalized_channel", "hour").agg(F.sum(F.bit_count("minutes")).alias("viewer_minutes"), F.count(F.lit(1)).alias("reach"))
    return rated.select(
        "normalized_channel",
        F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("local_date"),
        F.pmod("hour", F.lit(24)).cast("int").alias("hour_of_day"),
        "viewer_minutes",
        (F.col("viewer_minutes") / 60).alias("average_audience"),
        "reach",
        (F.col("viewer_minutes") / F.sum("viewer_minutes").over(Window.partitionBy("hour"))).alias("share"),
    )


def monthly_viewer_growth(sessions: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """New, retained, returned and lost viewers of every calendar month.

    Viewers with the same active months are counted as one row, which then says for each of its months what those viewers were.
    """
    facts = session_facts(sessions, rules).where("user_id is not null and local_ts is not null")
    active = facts.select("user_id", (F.col("year") * 12 + F.col("month") - 1).alias("at")).distinct()
    patterns = active.groupBy("user_id").agg(F.sort_array(F.collect_list("at")).alias("months")).groupBy("months").agg(F.count(F.lit(1)).alias("n"))
    each = patterns.select("n", "months", F.posexplode("months").alias("i", "at"))
    before, after = F.get("months", F.col("i") - 1), F.get("months", F.col("i") + 1)
    count = lambda condition: F.when(condition, F.col("n")).otherwise(0)
    here = F.struct(
        F.col("at"),
        F.col("n").alias("active_viewers"),
        count(F.col("i") == 0).alias("new_viewers"),
        count(before == F.col("at") - 1).alias("retained_viewers"),
        count(before < F.col("at") - 1).alias("returned_viewers"),
        F.lit(0).cast("long").alias("lost_viewers"),
    )
    none = F.lit(0).cast("long")
    next_month = F.struct(
        (F.col("at") + 1).alias("at"), *(none.alias(f"{k}_viewers") for k in ("active", "new", "retained", "returned")), count(after.isNull() | (after > F.col("at") + 1)).alias("lost_viewers")
    )
    measures = [f"{k}_viewers" for k in ("active", "new", "retained", "returned", "lost")]
    totals = each.select(F.inline(F.array(here, next_month))).groupBy("at").agg(*(F.sum(c).alias(c) for c in measures))
    span = active.agg(F.min("at").alias("first"), F.max("at").alias("last")).select(F.explode(F.sequence("first", "last")).alias("at"))
    return span.join(totals, "at", "left").select(
        F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"), *(F.coalesce(c, none).alias(c) for c in measures)
    )


def consumption_factors(sessions: DataFrame, profiles: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """How much of the differences in session length each factor explains.

    One pass counts rows, minutes and squared minutes for each value of each factor; the spread between groups and the
    whole spread follow from these sums. NULL and unknown values are groups, too. Without any usable session, the factors have no groups.
    """
    facts = session_facts(sessions, rules).where("duration_minutes is not null")
    labels = [f for f in FACTORS if f.endswith("_cleaned") or f == "age_group"]
    rows = labelled_user_rows(facts, profiles, ["channel", "hour_of_day", "day_of_week", "year", "month", "duration_minutes"], labels, rules)
    rows = rows.withColumn("year_month", F.col("year") * 100 + F.col("month"))
    values = F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("value")) for f in FACTORS))
    minutes = F.col("duration_minutes").cast("long")
    groups = (
        rows.select("_n", minutes.alias("m"), F.inline(values))
        .groupBy("factor", "value")
        .agg(F.sum("_n").alias("n"), F.sum(F.col("_n") * F.col("m")).alias("s"), F.sum(F.col("_n") * F.col("m") * F.col("m")).alias("q"), F.min("m").alias("low"), F.max("m").alias("high"))
        .withColumn("mean", F.col("s") / F.col("n"))
    )
    overall = F.sum("s") * (F.sum("s") / F.sum("n"))
    explained = (F.sum(F.col("s") * F.col("mean")) - overall) / (F.sum("q") - overall)
    found = groups.groupBy("factor").agg(
        F.count(F.lit(1)).alias("group_count"),
        F.min("mean").alias("lowest_mean"),
        F.max("mean").alias("highest_mean"),
        F.when(F.min("low") < F.max("high"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), explained))).alias("explained_share"),
    )
    names = sessions.sparkSession.createDataFrame([(f,) for f in FACTORS], "factor string")
    return names.join(found, "factor", "left").withColumn("group_count", F.coalesce("group_count", F.lit(0).cast("long")))
