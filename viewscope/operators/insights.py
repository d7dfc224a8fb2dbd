"""Insight reports beyond the fourteen standard ones: engagement, reach, genre and time
patterns, coverage of the profile data, and content to promote on weak days.

Reports over viewing_master rows go through ``labelled_user_rows``/``profile_rollup``
(sessions pre-aggregated per subscriber before the profile join). Rankings and shares
are computed over those small aggregated results, never over sessions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.functions import columns as C
from viewscope.operators.master import (
    labelled_user_rows,
    profile_rollup,
    session_facts,
    viewing_master,
    with_catalog,
)

# Demographic dimensions used by the segment reports: output name -> label column.
SEGMENT_DIMENSIONS = {
    "gender": "gender_cleaned",
    "age_group": "age_group",
    "race": "race_cleaned",
    "province": "province_cleaned",
}


def _facts(sessions, rules):
    return session_facts(sessions, rules)


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def sessions_at_least(sessions, profiles, minutes: int = 1, rules=R.DEFAULT_RULES) -> DataFrame:
    """Cleaned sessions of at least ``minutes`` whole minutes; NULL durations dropped."""
    m = viewing_master(sessions, profiles, rules)
    return m.where(F.col("duration_minutes") >= minutes).select(
        "session_id", "user_id", "channel", "local_ts", "duration_minutes"
    )


def average_session_minutes(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Mean whole minutes per session by age band and by raw channel."""
    facts = _facts(sessions, rules)
    by_age = profile_rollup(facts, profiles, [], ["age_group"], ["sessions", "minutes", "valued"], rules)
    by_channel = profile_rollup(facts, profiles, ["channel"], [], ["sessions", "minutes", "valued"], rules)
    parts = [
        by_age.select(F.lit("age_group").alias("dimension"), F.col("age_group").alias("segment"), "*"),
        by_channel.select(F.lit("channel").alias("dimension"), F.col("channel").alias("segment"), "*"),
    ]
    return reduce(
        DataFrame.unionByName,
        [
            p.select(
                "dimension",
                "segment",
                "sessions",
                _ratio(F.col("minutes"), F.col("valued")).alias("avg_minutes"),
            )
            for p in parts
        ],
    )


def usage_by_genre(sessions, profiles, catalog, rules=R.DEFAULT_RULES) -> DataFrame:
    """Sessions, distinct viewers and minutes per catalog genre ('Other' when unmatched)."""
    facts = with_catalog(_facts(sessions, rules), catalog)
    return profile_rollup(facts, profiles, ["genre"], [], ["sessions", "subscribers", "minutes"], rules)


def preference_matrix(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Sessions per age band (rows) and channel (one column each), empty cells 0.

    Columns are channel names without regard to case and extra white space; sessions
    without a channel name are in ``(none)``. Only the small table of counts per band and
    channel is pivoted.
    """
    facts = _facts(sessions, rules)
    rows = labelled_user_rows(facts, profiles, ["channel"], ["age_group"], rules)
    name = F.coalesce(F.nullif(C.normalize_channel("channel"), F.lit("")), F.lit("(none)"))
    counts = rows.groupBy("age_group", name.alias("channel")).agg(F.sum("_n").cast("bigint").alias("n")).checkpoint()
    channels = [r.channel for r in counts.select("channel").distinct().orderBy("channel").collect()]
    wide = counts.groupBy("age_group").pivot("channel", channels).agg(F.first("n"))
    return wide.na.fill(0).orderBy("age_group")


def weekday_hour_heatmap(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Sessions and minutes for every (weekday, hour) of parsed local times."""
    facts = _facts(sessions, rules).where(F.col("local_ts").isNotNull())
    return profile_rollup(
        facts, profiles, ["day_of_week", "hour_of_day"], [], ["sessions", "minutes"], rules
    ).orderBy("day_of_week", "hour_of_day")


def daily_active_viewers(sessions, rules=R.DEFAULT_RULES) -> DataFrame:
    """Distinct viewers, sessions and minutes per local date (session table only)."""
    facts = _facts(sessions, rules).where(F.col("local_date").isNotNull())
    return facts.groupBy("local_date").agg(
        F.count_distinct("user_id").alias("viewers"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("duration_minutes").cast("bigint").alias("minutes"),
    )


def rolling_7day_active_viewers(sessions, rules=R.DEFAULT_RULES, days: int = 7) -> DataFrame:
    """Distinct viewers over the trailing ``days`` local days, for every calendar date
    from the first to the last date with a session.

    Each distinct (viewer, date) is spread to the ``days`` window ends it falls in, so
    the distinct count per window end is an ordinary grouped aggregation.
    """
    facts = _facts(sessions, rules).where(F.col("local_date").isNotNull())
    active = facts.where(F.col("user_id").isNotNull()).select("user_id", "local_date").distinct()
    spread = active.select(
        "user_id",
        F.explode(F.sequence(F.col("local_date"), F.date_add("local_date", days - 1))).alias("end_date"),
    )
    counts = spread.groupBy("end_date").agg(F.count_distinct("user_id").alias("viewers_7d"))
    bounds = facts.agg(F.min("local_date").alias("lo"), F.max("local_date").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("local_date")
    )
    return calendar.join(counts, calendar["local_date"] == counts["end_date"], "left").select(
        "local_date", F.coalesce("viewers_7d", F.lit(0)).cast("bigint").alias("viewers_7d")
    )


def profile_coverage(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Sessions, viewers and minutes split by complete, ghost or missing profile."""
    return profile_rollup(
        _facts(sessions, rules), profiles, [], ["status"], ["sessions", "subscribers", "minutes"], rules
    )


def _segments(rows: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """One row per input row and dimension: (dimension, segment) beside the measures."""
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("dimension"), F.col(col).alias("segment"))
            for name, col in dimensions.items()
        ]
    )
    return rows.select("user_id", "_n", "_m", F.inline(pairs))


def demographics_without_ghosts(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Viewers and sessions per demographic segment, complete profiles only."""
    rows = labelled_user_rows(
        _facts(sessions, rules), profiles, [], ["status", *SEGMENT_DIMENSIONS.values()], rules
    ).where(F.col("status") == R.STATUS_COMPLETE)
    return _segments(rows, SEGMENT_DIMENSIONS).groupBy("dimension", "segment").agg(
        F.count_distinct("user_id").alias("subscribers"), F.sum("_n").cast("bigint").alias("sessions")
    )


def engagement_gap(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Each segment's share of viewers against its share of sessions.

    The totals come from an extra all-rows segment in the same aggregation; a window over
    the few aggregated rows hands them to every segment.
    """
    rows = labelled_user_rows(_facts(sessions, rules), profiles, [], list(SEGMENT_DIMENSIONS.values()), rules)
    dims = {**SEGMENT_DIMENSIONS, "_all": None}
    pairs = F.array(
        *[
            F.struct(
                F.lit(name).alias("dimension"),
                (F.col(col) if col else F.lit(None).cast("string")).alias("segment"),
            )
            for name, col in dims.items()
        ]
    )
    grouped = (
        rows.select("user_id", "_n", F.inline(pairs))
        .groupBy("dimension", "segment")
        .agg(F.count_distinct("user_id").alias("subscribers"), F.sum("_n").alias("sessions"))
    )
    everything = Window.partitionBy(F.lit(1))
    total_users = F.max(F.when(F.col("dimension") == "_all", F.col("subscribers"))).over(everything)
    total_rows = F.max(F.when(F.col("dimension") == "_all", F.col("sessions"))).over(everything)
    out = grouped.select(
        "dimension",
        "segment",
        F.col("subscribers").cast("bigint"),
        F.col("sessions").cast("bigint"),
        _ratio(F.col("subscribers"), total_users).alias("subscriber_share"),
        _ratio(F.col("sessions"), total_rows).alias("session_share"),
    ).where(F.col("dimension") != "_all")
    return out.withColumn("share_gap", F.col("session_share") - F.col("subscriber_share"))


def campaign_reach(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Distinct viewers per age band by the campaign channels that reach them."""
    facts = _facts(sessions, rules).where(F.col("user_id").isNotNull())
    return profile_rollup(facts, profiles, [], ["age_group", "reach"], ["subscribers"], rules)


def low_day_recommendations(sessions, profiles, rules=R.DEFAULT_RULES, days: int = 10, n: int = 3):
    """For each of the lowest-minute dates, the ``n`` channels with the most minutes on
    that weekday over all data."""
    from viewscope.operators.reports import lowest_consumption_days

    low = (
        lowest_consumption_days(sessions, profiles, rules, days)
        .where(F.col("local_date").isNotNull())
        .select("local_date", F.dayofweek("local_date").alias("day_of_week"))
    )
    facts = _facts(sessions, rules).where(
        F.col("channel").isNotNull() & (F.regexp_replace("channel", r"\s", "") != "")
    )
    per_day = profile_rollup(facts, profiles, ["day_of_week", "channel"], [], ["minutes"], rules).where(
        F.col("minutes").isNotNull() & F.col("day_of_week").isNotNull()
    )
    ranked = per_day.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("day_of_week").orderBy(F.desc("minutes"), F.asc("channel"))
        ),
    ).where(F.col("rank") <= n)
    return low.join(ranked, "day_of_week").select(
        "local_date",
        "day_of_week",
        F.col("rank").cast("int"),
        "channel",
        F.col("minutes").alias("weekday_minutes"),
    )


def top_channels_per_segment(sessions, profiles, rules=R.DEFAULT_RULES, n: int = 3) -> DataFrame:
    """The ``n`` channels with the most sessions within each age band and gender label."""
    facts = _facts(sessions, rules).where(F.col("channel").isNotNull())
    rows = labelled_user_rows(facts, profiles, ["channel"], ["age_group", "gender_cleaned"], rules)
    dims = {"age_group": "age_group", "gender": "gender_cleaned"}
    pairs = F.array(
        *[F.struct(F.lit(k).alias("dimension"), F.col(v).alias("segment")) for k, v in dims.items()]
    )
    counts = (
        rows.select("channel", "_n", F.inline(pairs))
        .groupBy("dimension", "segment", "channel")
        .agg(F.sum("_n").cast("bigint").alias("sessions"))
    )
    w = Window.partitionBy("dimension", "segment").orderBy(F.desc("sessions"), F.asc("channel"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("dimension", "segment", F.col("rank").cast("int"), "channel", "sessions")
    )


def monthly_channel_share(sessions, rules=R.DEFAULT_RULES) -> DataFrame:
    """Each raw channel's share of its month's minutes (session table only)."""
    facts = _facts(sessions, rules).where(F.col("local_ts").isNotNull())
    monthly = facts.groupBy("year", "month", "channel").agg(
        F.sum("duration_minutes").cast("bigint").alias("minutes")
    )
    total = F.sum("minutes").over(Window.partitionBy("year", "month"))
    return monthly.withColumn("share", _ratio(F.col("minutes"), total))


def channel_growth_month_over_month(sessions, rules=R.DEFAULT_RULES) -> DataFrame:
    """Month-over-month change in each channel's minutes.

    The previous month is looked up by a key join on (channel, month index) over the
    monthly totals, so a channel missing a month gets 0, and the months before the first
    month of data get NULL.
    """
    facts = _facts(sessions, rules).where(F.col("local_ts").isNotNull())
    monthly = facts.groupBy("channel", "year", "month").agg(
        F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("bigint").alias("minutes")
    ).withColumn("_idx", F.col("year") * 12 + F.col("month") - 1)
    first = F.min("_idx").over(Window.partitionBy(F.lit(1)))
    monthly = monthly.withColumn("_first", first).where(F.col("channel").isNotNull())
    prev = monthly.select(
        F.col("channel").alias("_pc"), (F.col("_idx") + 1).alias("_pidx"), F.col("minutes").alias("_pm")
    )
    joined = monthly.join(
        prev, (monthly["channel"] == prev["_pc"]) & (monthly["_idx"] == prev["_pidx"]), "left"
    )
    prev_minutes = F.when(F.col("_idx") - 1 < F.col("_first"), F.lit(None)).otherwise(
        F.coalesce("_pm", F.lit(0))
    )
    out = joined.select("channel", "year", "month", "minutes", prev_minutes.cast("bigint").alias("prev_minutes"))
    return out.withColumn(
        "growth",
        F.when(
            F.col("prev_minutes") != 0,
            (F.col("minutes") - F.col("prev_minutes")).cast("double") / F.col("prev_minutes"),
        ),
    )


def peak_hour_by_province(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """The local hour with the most minutes in each known province."""
    facts = _facts(sessions, rules).where(
        F.col("hour_of_day").isNotNull() & F.col("duration_minutes").isNotNull()
    )
    hourly = profile_rollup(
        facts, profiles, ["hour_of_day"], ["province_cleaned"], ["minutes"], rules,
        where=F.col("province_cleaned") != R.UNKNOWN_PROVINCE,
    )
    return hourly.groupBy("province_cleaned").agg(
        F.max_by("hour_of_day", F.struct("minutes", F.negative("hour_of_day"))).alias("peak_hour"),
        F.max("minutes").alias("minutes"),
    )


def minutes_percentiles_by_age_group(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Exact nearest-rank median, 90th percentile and maximum of minutes per age band.

    Whole minutes of one session lie in 0..1439, so a per-band histogram (at most 1,440
    rows per band) holds everything the exact ranks need; no band's sessions are ever
    sorted or gathered in one place.
    """
    facts = _facts(sessions, rules).where(F.col("duration_minutes").isNotNull())
    hist = profile_rollup(facts, profiles, ["duration_minutes"], ["age_group"], ["sessions"], rules)
    w = Window.partitionBy("age_group").orderBy("duration_minutes")
    cum = hist.select(
        "age_group",
        "duration_minutes",
        F.sum("sessions").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("sessions").over(Window.partitionBy("age_group")).alias("_n"),
    )

    def nearest_rank(pct: int):
        return F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * pct, F.col("duration_minutes")))

    return cum.groupBy("age_group").agg(
        F.max("_n").cast("bigint").alias("n"),
        nearest_rank(50).alias("p50"),
        nearest_rank(90).alias("p90"),
        F.max("duration_minutes").alias("max_minutes"),
    )


def genre_mix_by_age_group(sessions, profiles, catalog, rules=R.DEFAULT_RULES) -> DataFrame:
    """Share of each age band's minutes that goes to each catalog genre."""
    facts = with_catalog(_facts(sessions, rules), catalog)
    mix = profile_rollup(facts, profiles, ["genre"], ["age_group"], ["minutes"], rules)
    total = F.sum("minutes").over(Window.partitionBy("age_group"))
    return mix.select("age_group", "genre", "minutes", _ratio(F.col("minutes"), total).alias("share"))


def premium_channel_uptake(sessions, profiles, catalog, rules=R.DEFAULT_RULES) -> DataFrame:
    """Per province: viewers, viewers of premium add-on channels and premium minutes."""
    facts = with_catalog(_facts(sessions, rules), catalog)
    rows = labelled_user_rows(facts, profiles, ["premium"], ["province_cleaned"], rules)
    return rows.groupBy("province_cleaned").agg(
        F.count_distinct("user_id").alias("viewers"),
        F.count_distinct(F.when(F.col("premium"), F.col("user_id"))).alias("premium_viewers"),
        F.coalesce(F.sum(F.when(F.col("premium"), F.col("_m"))), F.lit(0)).cast("bigint").alias(
            "premium_minutes"
        ),
    )


def late_arrival_report(sessions, rules=R.DEFAULT_RULES) -> DataFrame:
    """How late rows land after their recorded time, per local date."""
    utc = C.parse_recorded_utc("recorded_at", rules.recorded_at_pattern)
    rows = sessions.select(
        C.to_local(utc, rules.offset_hours).cast("date").alias("local_date"),
        (F.unix_micros("loaded_at") - C.epoch_micros_ntz(utc)).alias("_delay"),
    ).where(F.col("local_date").isNotNull())
    hour = 3_600_000_000
    return rows.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_delay") > hour).alias("late_over_1h"),
        F.count_if(F.col("_delay") > 24 * hour).alias("late_over_24h"),
        F.floor(F.max("_delay") / F.lit(60_000_000.0)).cast("bigint").alias("max_delay_minutes"),
    )


def usage_by_channel_group(sessions, profiles, groups: DataFrame, rules=R.DEFAULT_RULES, default: str = "Other") -> DataFrame:
    """Sessions, distinct viewers and minutes per caller-defined channel group.

    ``groups`` has columns (channel, channel_group); a channel matches when its raw
    name equals ``channel`` after trimming and ignoring case. Unmatched and NULL
    channels fall into ``default``. The mapping is broadcast after a size check.
    """
    from viewscope.operators.master import bounded_broadcast

    lookup = bounded_broadcast(
        groups.groupBy(C.catalog_key("channel").alias("_gkey")).agg(F.min("channel_group").alias("_group"))
    )
    facts = _facts(sessions, rules)
    facts = facts.join(lookup, C.catalog_key("channel") == F.col("_gkey"), "left").withColumn(
        "channel_group", F.coalesce("_group", F.lit(default))
    ).drop("_gkey", "_group")
    return profile_rollup(facts, profiles, ["channel_group"], [], ["sessions", "subscribers", "minutes"], rules)


def channel_reach_by_province(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Distinct viewers and sessions per province and raw channel, with the channel's
    share of the province's viewers, to plan regional promotion.

    A viewer counts in every province of their profile rows (the viewing_master rule);
    'Unknown Province' is kept as its own row. Both distinct counts run over rows already
    reduced to one per (viewer, channel), so a communal account adds one row per channel.
    """
    rows = labelled_user_rows(_facts(sessions, rules), profiles, ["channel"], ["province_cleaned"], rules)
    reach = rows.groupBy("province_cleaned", "channel").agg(
        F.count_distinct("user_id").cast("bigint").alias("viewers"),
        F.sum("_n").cast("bigint").alias("sessions"),
    )
    totals = rows.groupBy("province_cleaned").agg(
        F.count_distinct("user_id").cast("bigint").alias("province_viewers")
    )
    return (
        reach.join(totals, "province_cleaned")
        .withColumn("viewer_share", _ratio(F.col("viewers"), F.col("province_viewers")))
        .orderBy("province_cleaned", F.desc("viewers"), F.asc_nulls_last("channel"))
    )


# Upper edges, in whole minutes, of the session-length bands: under 1, 1-15, 15-60, 60+.
LENGTH_BAND_EDGES = (1, 15, 60)


def length_band(minutes, edges=LENGTH_BAND_EDGES):
    """Band label of a whole-minute count ('unknown' when NULL), from ascending edges."""
    expr = F.when(minutes.isNull(), F.lit("unknown")).when(minutes < edges[0], F.lit(f"under {edges[0]}"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(minutes < hi, F.lit(f"{lo}-{hi}"))
    return expr.otherwise(F.lit(f"{edges[-1]}+"))


def length_band_start(minutes, edges=LENGTH_BAND_EDGES):
    """Lower edge of the band (0 for the first, NULL for unknown), for ordering."""
    expr = F.when(minutes.isNull(), F.lit(None).cast("int"))
    for lo, hi in zip((0, *edges), edges):
        expr = expr.when(minutes < hi, F.lit(lo))
    return expr.otherwise(F.lit(edges[-1]))


def session_length_bands(sessions, rules=R.DEFAULT_RULES, edges=LENGTH_BAND_EDGES) -> DataFrame:
    """Sessions and minutes per raw channel and session-length band, with the band's share
    of the channel's sessions, to see where short sessions cluster.

    Counts session rows as loaded (no profile join: length is a property of the session).
    The share is a window over the aggregated rows, a handful per channel.
    """
    facts = _facts(sessions, rules)
    m = F.col("duration_minutes")
    banded = facts.groupBy(
        "channel", length_band(m, edges).alias("length_band"), length_band_start(m, edges).alias("band_start")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("sessions"), F.sum(m).cast("bigint").alias("minutes"))
    per_channel = Window.partitionBy("channel")
    return banded.withColumn(
        "session_share", F.col("sessions").cast("double") / F.sum("sessions").over(per_channel)
    ).orderBy(F.asc_nulls_last("channel"), F.asc_nulls_last("band_start"))


def channel_daypart_mix(sessions, rules=R.DEFAULT_RULES) -> DataFrame:
    """Sessions and minutes per raw channel and daypart of the local start time, with the
    daypart's share of the channel's minutes, to place promotions in the hours a channel
    is watched.

    Counts session rows as loaded (no profile join); rows whose time does not parse fall
    in 'unknown'. One partial aggregation, then a window over a handful of rows per channel.
    """
    facts = _facts(sessions, rules)
    h = F.col("hour_of_day")
    m = F.col("duration_minutes")
    mix = facts.groupBy(
        "channel",
        F.coalesce(C.daypart(h), F.lit("unknown")).alias("daypart"),
        C.daypart_start(h).alias("part_start"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("sessions"), F.sum(m).cast("bigint").alias("minutes"))
    per_channel = Window.partitionBy("channel")
    return mix.withColumn(
        "minutes_share", _ratio(F.col("minutes"), F.sum("minutes").over(per_channel))
    ).orderBy(F.asc_nulls_last("channel"), F.asc_nulls_last("part_start"))
