"""What lies behind a quiet day, and what goes with viewers who stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.functions import columns as C
from viewscope.operators.master import bounded_broadcast, labelled_user_rows, session_facts, with_catalog

#: First and last day, counted from a viewer's first one, of the start and of the time in which one who stays is seen again.
START, LATER = (0, 27), (56, 83)


def daily_shortfall_causes(sessions: DataFrame, profiles: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Each date's minutes against the mean of the other dates of its weekday, by channel, hour, province and age band.

    Every value seen on a weekday is set against each of its dates, with 0 minutes where it is missing. The mean of the
    others follows from the weekday's total, so dates are never paired with each other. Dates that are the only one of
    their weekday are left out. Shortfalls are negative where a date had more than usual.
    """
    facts = session_facts(sessions, rules).where("local_date is not null").withColumn("channel", C.normalize_channel("channel"))
    rows = labelled_user_rows(facts, profiles, ["local_date", "channel", "hour_of_day"], ["province_cleaned", "age_group"], rules)
    names = ("channel", "hour_of_day", "province_cleaned", "age_group")
    values = F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(n).cast("string").alias("value")) for n in names])
    daily = rows.select("local_date", F.coalesce("_m", F.lit(0)).alias("m"), F.inline(values))
    # Read again for the dates and for the totals of weekdays.
    daily = daily.groupBy("local_date", "dimension", "value").agg(F.sum("m").alias("minutes")).checkpoint()

    weekday = F.dayofweek("local_date").alias("weekday")
    dates = daily.select("local_date", weekday).distinct()
    peers = dates.groupBy("weekday").agg((F.count("*") - 1).alias("peers")).where("peers > 0")
    totals = daily.groupBy(weekday, "dimension", "value").agg(F.sum("minutes").alias("total"))
    usual = totals.join(bounded_broadcast(dates.join(F.broadcast(peers), "weekday")), "weekday")
    keys = ["local_date", "dimension", "value"]
    usual, daily = usual.alias("usual"), daily.alias("daily")
    same = [F.col(f"usual.{c}").eqNullSafe(F.col(f"daily.{c}")) for c in keys]
    minutes = F.coalesce("daily.minutes", F.lit(0).cast("long"))
    compared = usual.join(daily, same, "left").select(*[f"usual.{c}" for c in keys], minutes.alias("minutes"), ((F.col("total") - minutes) / F.col("peers")).alias("usual_minutes"))
    return compared.withColumn("shortfall", F.col("usual_minutes") - F.col("minutes"))


def retention_drivers(sessions: DataFrame, catalog: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """For each genre, how many who watched it in their first four weeks still watch two months later, and how many others.

    ``adjusted_gap`` compares only viewers with equally many sessions at the start, as busy viewers see more genres and
    also stay more often: the mean difference over groups that have both kinds, weighted by their size. Viewers whose two
    months aren't over at the last date don't count.
    """
    facts = session_facts(sessions, rules).where("user_id is not null and local_date is not null")
    last = F.lit(facts.select(F.max("local_date")).scalar())
    first = facts.groupBy("user_id").agg(F.min("local_date").alias("first")).where(F.col("first") <= F.date_sub(last, LATER[1]))
    day = F.datediff("local_date", "first")
    rows = with_catalog(facts, catalog).join(first, "user_id").select("user_id", "session_id", "genre", day.between(*START).alias("early"), day.between(*LATER).alias("late"))
    viewers = rows.groupBy("user_id").agg(F.count_distinct(F.when(F.col("early"), F.col("session_id"))).alias("activity"), F.bool_or("late").cast("int").alias("kept")).checkpoint()
    groups = viewers.groupBy("activity").agg(F.count("*").alias("n"), F.sum("kept").alias("k")).checkpoint()

    seen = rows.where("early").select("user_id", "genre").distinct().join(viewers, "user_id")
    seen = seen.groupBy("genre", "activity").agg(F.count("*").alias("n_with"), F.sum("kept").alias("k_with")).join(groups, "activity")
    others = F.col("n") - F.col("n_with")
    gap = F.when(others > 0, F.col("k_with") / F.col("n_with") - F.try_divide(F.col("k") - F.col("k_with"), others))
    genres = seen.withColumn("gap", gap).groupBy("genre").agg(
        F.sum("n_with").alias("viewers_with"),
        F.sum("k_with").alias("k_with"),
        F.try_divide(F.sum(F.col("gap") * F.col("n")), F.sum(F.when(F.col("gap").isNotNull(), F.col("n")))).alias("adjusted_gap"),
    )
    everyone, stayed = (groups.select(F.sum(c)).scalar() for c in ("n", "k"))
    return genres.withColumn("viewers_without", everyone - F.col("viewers_with")).select(
        "genre",
        "viewers_with",
        "viewers_without",
        (F.col("k_with") / F.col("viewers_with")).alias("kept_with"),
        F.try_divide(stayed - F.col("k_with"), F.col("viewers_without")).alias("kept_without"),
        "adjusted_gap",
    )
