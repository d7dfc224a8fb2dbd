"""Lasting catalog views of the cleaned sessions and the fourteen reports.

A view is a stored statement, so it outlives the session that made it and always shows the
current rows of its inputs. The statements are rendered from the cleaning rules. Report views
count sessions for each subscriber before they look at profiles, as the reports themselves do,
so an account with a large share of all sessions costs a few rows in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewscope import rules as R
from viewscope.operators.master import MASTER_COLUMNS
from viewscope.operators.reports import REPORTS
from viewscope.sources.schemas import PROFILE_COLUMNS

MASTER_NAME = "viewing_master"

#: How the rows of each report are ordered.
REPORT_ORDER = {
    "subscribers_by_gender": "subscribers DESC, gender_cleaned",
    "sessions_by_gender": "sessions DESC, gender_cleaned",
    "subscribers_by_age_group": "subscribers DESC, age_group",
    "sessions_by_age_group": "sessions DESC, age_group",
    "subscribers_by_province": "subscribers DESC, province_cleaned",
    "subscribers_by_race": "subscribers DESC, race_cleaned",
    "minutes_by_hour": "hour_of_day NULLS FIRST",
    "minutes_by_channel": "minutes DESC NULLS LAST, channel",
    "usage_by_weekday": "day_of_week NULLS FIRST",
    "usage_by_month": "year NULLS FIRST, month NULLS FIRST",
    "channel_sessions_by_age_group": "age_group, sessions DESC, channel",
    "channel_sessions_by_gender": "sessions, gender_cleaned, channel",
    "lowest_consumption_days": "minutes NULLS FIRST, local_date NULLS FIRST LIMIT 10",
    "minutes_by_province": "minutes DESC NULLS LAST, province_cleaned",
}

_MEASURES = {
    "sessions": "sum(n_sessions) AS sessions",
    "minutes": "sum(sum_minutes) AS minutes",
    "subscribers": "count(DISTINCT user_id) AS subscribers",
}


def text_literal(text: str) -> str:
    """A string as Spark SQL reads it back."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _cut(text: str, *steps: tuple[str, int]) -> str:
    for mark, count in steps:
        text = f"substring_index({text}, '{mark}', {count})"
    return text


def session_select(sessions_table: str, rules: R.Rules = R.DEFAULT_RULES) -> str:
    """The session rows with local time, its calendar fields and whole minutes."""
    fields = [
        _cut("recorded_at", (" ", 1), ("/", -1)),
        _cut("recorded_at", ("/", 1)),
        _cut("recorded_at", ("/", 2), ("/", -1)),
        _cut("recorded_at", (" ", -1), (":", 1)),
        _cut("recorded_at", (":", -1)),
    ]
    utc = f"try_make_timestamp_ntz({', '.join(f'CAST({f} AS INT)' for f in fields)}, 0)"
    hours, minutes = _cut("duration", (" ", -1), (":", 1)), _cut("duration", (" ", -1), (":", 2), (":", -1))
    return f"""
SELECT *, CAST(local_ts AS DATE) AS local_date, month(local_ts) AS month, year(local_ts) AS year, day(local_ts) AS day,
  hour(local_ts) AS hour_of_day, dayofweek(local_ts) AS day_of_week
FROM (
  SELECT session_id, user_id, channel, duration,
    CASE WHEN recorded_at RLIKE {text_literal(rules.recorded_at_pattern)} THEN timestampadd(HOUR, {rules.offset_hours}, {utc}) END AS local_ts,
    CASE WHEN duration RLIKE {text_literal(rules.duration_pattern)} THEN CAST({hours} AS INT) * 60 + CAST({minutes} AS INT) END AS duration_minutes
  FROM {sessions_table})"""


def _recode(column: str, labels: dict[str, str], other: str) -> str:
    cases = " ".join(f"WHEN {text_literal(raw)} THEN {text_literal(label)}" for raw, label in labels.items())
    return f"CASE {column} {cases} ELSE {text_literal(other)} END"


def label_expressions(rules: R.Rules = R.DEFAULT_RULES) -> dict[str, str]:
    """The demographic labels of a profile ``p``; without one, all are unknown."""
    none = text_literal(R.NONE_TEXT)
    bands = " ".join(f"WHEN p.age >= {low}{'' if high is None else f' AND p.age <= {high}'} THEN {text_literal(label)}" for label, low, high in rules.age_bands)
    return {
        "social_media_presence": f"CASE WHEN p.social_media_handle = {none} THEN {text_literal(R.NO_SOCIAL)} ELSE {text_literal(R.HAS_SOCIAL)} END",
        "email_presence": f"CASE WHEN p.email IS NULL OR p.email IN ('', {none}) THEN {text_literal(R.NO_EMAIL)} ELSE {text_literal(R.HAS_EMAIL)} END",
        "age_group": f"CASE {bands} ELSE {text_literal(R.UNKNOWN_AGE)} END",
        "gender_cleaned": _recode("p.gender", rules.gender_labels, R.UNKNOWN_GENDER),
        "race_cleaned": _recode("p.race", rules.race_labels, R.UNKNOWN_RACE),
        "province_cleaned": f"CASE WHEN p.province IS NULL OR p.province = {none} THEN {text_literal(R.UNKNOWN_PROVINCE)} ELSE p.province END",
    }


def master_select(sessions_table: str, profiles_table: str, rules: R.Rules = R.DEFAULT_RULES) -> str:
    """The cleaned session table: every session with every profile of its subscriber."""
    derived = {**label_expressions(rules), "customer_name": "p.name || ' ' || p.surname"}
    columns = [f"{derived[c]} AS {c}" if c in derived else f"{'p' if c in PROFILE_COLUMNS and c != 'user_id' else 's'}.{c}" for c in MASTER_COLUMNS]
    return f"SELECT {', '.join(columns)}\nFROM ({session_select(sessions_table, rules)}) s\nLEFT JOIN {profiles_table} p ON s.user_id = p.user_id"


def report_select(name: str, sessions_table: str, profiles_table: str, rules: R.Rules = R.DEFAULT_RULES) -> str:
    """One of the fourteen reports."""
    _, keys, measures = REPORTS[name]
    labels = {k: text for k, text in label_expressions(rules).items() if k in keys}
    session_keys = ["user_id", *(k for k in keys if k not in labels)]
    counted = f"SELECT {', '.join(session_keys)}, count(*) AS n_sessions, sum(duration_minutes) AS sum_minutes FROM ({session_select(sessions_table, rules)}) GROUP BY {', '.join(session_keys)}"
    labelled = "".join(f", {text} AS {k}" for k, text in labels.items())
    known = f"WHERE province_cleaned <> {text_literal(R.UNKNOWN_PROVINCE)}" if "province_cleaned" in keys else ""
    return f"""SELECT {', '.join(keys)}, {', '.join(_MEASURES[m] for m in measures)}
FROM (SELECT s.*{labelled} FROM ({counted}) s LEFT JOIN {profiles_table} p ON s.user_id = p.user_id)
{known} GROUP BY {', '.join(keys)} ORDER BY {REPORT_ORDER[name]}"""


def publish_reporting_views(spark: SparkSession, sessions_table: str, profiles_table: str, schema: str, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Creates or replaces the view ``viewing_master`` and one view for each report in ``schema``.

    The inputs are catalog tables, named as in SQL (``catalog.schema.table`` or shorter). Returns view_name and
    row_count for each view.
    """
    views = {MASTER_NAME: master_select(sessions_table, profiles_table, rules)}
    views |= {name: report_select(name, sessions_table, profiles_table, rules) for name in REPORTS}
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, text in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {text}")
    return spark.sql("\nUNION ALL ".join(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {schema}.{name}" for name in views))
