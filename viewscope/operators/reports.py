"""The fourteen standard viewership reports.

Each report takes the raw session rows and the subscriber export and returns its group
keys followed by its measures, ordered as the report is read. All of them group the
rows of the cleaned session table; they get there through ``profile_rollup`` so the
sessions are aggregated per subscriber before profiles are attached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.operators.master import profile_rollup, session_facts



def _known_province():
    return F.col("province_cleaned") != R.UNKNOWN_PROVINCE


def _rollup(sessions, profiles, session_keys, profile_keys, measures, rules, where=None):
    facts = session_facts(sessions, rules)
    return profile_rollup(facts, profiles, session_keys, profile_keys, measures, rules, where)


def subscribers_by_gender(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Distinct viewers per cleaned gender label, unknown kept."""
    df = _rollup(sessions, profiles, [], ["gender_cleaned"], ["subscribers"], rules)
    return df.orderBy(F.desc("subscribers"), "gender_cleaned")


def sessions_by_gender(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Sessions per cleaned gender label, repeats and orphans included."""
    df = _rollup(sessions, profiles, [], ["gender_cleaned"], ["sessions"], rules)
    return df.orderBy(F.desc("sessions"), "gender_cleaned")


def subscribers_by_age_group(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    df = _rollup(sessions, profiles, [], ["age_group"], ["subscribers"], rules)
    return df.orderBy(F.desc("subscribers"), "age_group")


def sessions_by_age_group(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    df = _rollup(sessions, profiles, [], ["age_group"], ["sessions"], rules)
    return df.orderBy(F.desc("sessions"), "age_group")


def subscribers_by_province(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Distinct viewers per raw province label, the unknown province left out."""
    df = _rollup(
        sessions, profiles, [], ["province_cleaned"], ["subscribers"], rules, _known_province()
    )
    return df.orderBy(F.desc("subscribers"), "province_cleaned")


def subscribers_by_race(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    df = _rollup(sessions, profiles, [], ["race_cleaned"], ["subscribers"], rules)
    return df.orderBy(F.desc("subscribers"), "race_cleaned")


def minutes_by_hour(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Minutes per local hour; a session's minutes all go to the hour it started."""
    df = _rollup(sessions, profiles, ["hour_of_day"], [], ["minutes"], rules)
    return df.orderBy(F.asc_nulls_first("hour_of_day"))


def minutes_by_channel(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    df = _rollup(sessions, profiles, ["channel"], [], ["minutes"], rules)
    return df.orderBy(F.desc_nulls_last("minutes"), "channel")


def usage_by_weekday(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    df = _rollup(sessions, profiles, ["day_of_week"], [], ["sessions", "minutes"], rules)
    return df.orderBy(F.asc_nulls_first("day_of_week"))


def usage_by_month(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    df = _rollup(sessions, profiles, ["year", "month"], [], ["sessions", "minutes"], rules)
    return df.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))


def channel_sessions_by_age_group(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Channel preference per age band; bands sort alphabetically, then by sessions."""
    df = _rollup(sessions, profiles, ["channel"], ["age_group"], ["sessions"], rules)
    return df.select("age_group", "channel", "sessions").orderBy(
        "age_group", F.desc("sessions"), "channel"
    )


def channel_sessions_by_gender(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Channel preference per gender label, least-watched pairs first."""
    df = _rollup(sessions, profiles, ["channel"], ["gender_cleaned"], ["sessions"], rules)
    return df.select("gender_cleaned", "channel", "sessions").orderBy(
        "sessions", "gender_cleaned", "channel"
    )


def lowest_consumption_days(
    sessions, profiles, rules=R.DEFAULT_RULES, days: int = 10
) -> DataFrame:
    """The ``days`` local dates with the fewest minutes (a NULL total counts as smallest).

    The limit is the report itself: Spark plans it as a top-k over the per-date totals.
    """
    df = _rollup(sessions, profiles, ["local_date"], [], ["minutes"], rules)
    return df.orderBy(F.asc_nulls_first("minutes"), F.asc_nulls_first("local_date")).limit(days)


def minutes_by_province(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    df = _rollup(
        sessions, profiles, [], ["province_cleaned"], ["minutes"], rules, _known_province()
    )
    return df.orderBy(F.desc_nulls_last("minutes"), "province_cleaned")


# The fourteen reports in reading order, with the key and measure columns each exposes.
REPORTS = {
    "subscribers_by_gender": (subscribers_by_gender, ["gender_cleaned"], ["subscribers"]),
    "sessions_by_gender": (sessions_by_gender, ["gender_cleaned"], ["sessions"]),
    "subscribers_by_age_group": (subscribers_by_age_group, ["age_group"], ["subscribers"]),
    "sessions_by_age_group": (sessions_by_age_group, ["age_group"], ["sessions"]),
    "subscribers_by_province": (subscribers_by_province, ["province_cleaned"], ["subscribers"]),
    "subscribers_by_race": (subscribers_by_race, ["race_cleaned"], ["subscribers"]),
    "minutes_by_hour": (minutes_by_hour, ["hour_of_day"], ["minutes"]),
    "minutes_by_channel": (minutes_by_channel, ["channel"], ["minutes"]),
    "usage_by_weekday": (usage_by_weekday, ["day_of_week"], ["sessions", "minutes"]),
    "usage_by_month": (usage_by_month, ["year", "month"], ["sessions", "minutes"]),
    "channel_sessions_by_age_group": (
        channel_sessions_by_age_group, ["age_group", "channel"], ["sessions"]
    ),
    "channel_sessions_by_gender": (
        channel_sessions_by_gender, ["gender_cleaned", "channel"], ["sessions"]
    ),
    "lowest_consumption_days": (lowest_consumption_days, ["local_date"], ["minutes"]),
    "minutes_by_province": (minutes_by_province, ["province_cleaned"], ["minutes"]),
}


def _order_for(name: str) -> list:
    """Sort order of each report, group keys appended as tie-breaks."""
    return {
        "subscribers_by_gender": [F.desc("subscribers"), "gender_cleaned"],
        "sessions_by_gender": [F.desc("sessions"), "gender_cleaned"],
        "subscribers_by_age_group": [F.desc("subscribers"), "age_group"],
        "sessions_by_age_group": [F.desc("sessions"), "age_group"],
        "subscribers_by_province": [F.desc("subscribers"), "province_cleaned"],
        "subscribers_by_race": [F.desc("subscribers"), "race_cleaned"],
        "minutes_by_hour": [F.asc_nulls_first("hour_of_day")],
        "minutes_by_channel": [F.desc_nulls_last("minutes"), "channel"],
        "usage_by_weekday": [F.asc_nulls_first("day_of_week")],
        "usage_by_month": [F.asc_nulls_first("year"), F.asc_nulls_first("month")],
        "channel_sessions_by_age_group": ["age_group", F.desc("sessions"), "channel"],
        "channel_sessions_by_gender": ["sessions", "gender_cleaned", "channel"],
        "lowest_consumption_days": [F.asc_nulls_first("minutes"), F.asc_nulls_first("local_date")],
        "minutes_by_province": [F.desc_nulls_last("minutes"), "province_cleaned"],
    }[name]


_MASTER_MEASURES = {
    "sessions": lambda: F.count(F.lit(1)).alias("sessions"),
    "subscribers": lambda: F.count_distinct("user_id").alias("subscribers"),
    "minutes": lambda: F.sum("duration_minutes").cast("bigint").alias("minutes"),
}


def report_on_master(master: DataFrame, name: str, measures_of=_MASTER_MEASURES) -> DataFrame:
    """Runs one of the fourteen reports directly over cleaned viewing_master rows, as a
    shared published table lets every report read only the columns it needs. With
    ``ROLLUP_MEASURES``, the rows may be counts of sessions, as ``labelled_user_rows`` makes them."""
    _, keys, measures = REPORTS[name]
    rows = master
    if name in ("subscribers_by_province", "minutes_by_province"):
        rows = rows.where(_known_province())
    out = rows.groupBy(*keys).agg(*[measures_of[m]() for m in measures]).orderBy(*_order_for(name))
    return out.limit(10) if name == "lowest_consumption_days" else out
