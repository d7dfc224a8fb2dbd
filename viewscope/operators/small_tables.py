"""Small tables that answer many questions without going back to the sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.operators.master import labelled_user_rows, session_facts

FILTERS = ["month_start", "age_group", "gender_cleaned", "race_cleaned", "province_cleaned"]


def demographics_cube(sessions: DataFrame, profiles: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Viewers, sessions and minutes for every mix of month and demographic filters; NULL stands for a filter that isn't set.

    Sessions are counted by viewer and month first, so the cube expands these counts and not the sessions.
    """
    month = F.make_date("year", "month", F.lit(1))
    facts = session_facts(sessions, rules).withColumn("month_start", F.when(F.col("local_date").isNotNull(), month))
    rows = labelled_user_rows(facts, profiles, FILTERS[:1], FILTERS[1:], rules)
    cube = rows.cube(*FILTERS).agg(
        F.count_distinct("user_id").alias("subscribers"), F.sum("_n").alias("sessions"), F.sum("_m").alias("minutes"), F.grouping("month_start").alias("any_month")
    )
    return cube.where("any_month = 1 or month_start is not null").drop("any_month")


def restated_daily_minutes(sessions: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """How sessions and minutes of each local date changed from one day of loading to the next.

    A session's version of a load date replaces its version before, so it takes one session and its minutes from
    the old version's date and adds its own. The sums of these changes, added up over load dates, are the figures as they stood.
    """
    loaded = F.date_from_unix_date(F.floor((F.unix_micros("loaded_at") / 1_000_000 + rules.offset_hours * 3600) / 86_400).cast("int"))
    facts = session_facts(sessions, rules).select("session_id", "loaded_at", loaded.alias("load_date"), "local_date", "duration_minutes")
    versions = facts.groupBy("session_id", "load_date").agg(F.max(F.struct("loaded_at", "local_date", "duration_minutes")).alias("v"))
    before = F.lag("v").over(Window.partitionBy("session_id").orderBy("load_date"))
    change = lambda version, sign: F.struct(
        version["local_date"].alias("local_date"), F.lit(sign).cast("long").alias("n"), (sign * F.coalesce(version["duration_minutes"], F.lit(0))).cast("long").alias("m")
    )
    changes = versions.withColumn("before", before).select("load_date", F.inline(F.array(change(F.col("v"), 1), change(F.col("before"), -1))))
    daily = changes.where("local_date is not null").groupBy("local_date", "load_date").agg(F.sum("n").alias("n"), F.sum("m").alias("m")).where("n <> 0 or m <> 0")
    day = Window.partitionBy("local_date")
    so_far = day.orderBy("load_date")
    states = daily.select("local_date", "load_date", F.sum("n").over(so_far).alias("sessions"), F.sum("m").over(so_far).alias("minutes"), F.sum("m").over(day).alias("final"))
    return states.withColumn("final_share", F.when(F.col("final") != 0, F.col("minutes") / F.col("final"))).drop("final")
