"""Cleaning rules on hand-made edge values (all rows below are made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from viewscope.functions import columns as C
from viewscope.operators.master import viewing_master
from viewscope.sources.schemas import PROFILES_SCHEMA, SESSIONS_SCHEMA


def _one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_recorded_at_is_strict(spark):
    values = [
        "1/2/2024 3:04", "12/31/2023 23:59", "2/30/2024 5:00", " 1/2/2024 3:04", "1/2/24 3:04",
        "2024-01-02 03:04", "1/2/2024 3:04:00", "", None, "13/1/2024 1:00", "1/2/2024 24:00", "1/2/2024 3:04\n",
    ]
    got = _one_col(spark, values, C.local_timestamp)
    assert got[0] == dt.datetime(2024, 1, 2, 5, 4)
    assert got[1] == dt.datetime(2024, 1, 1, 1, 59)
    assert got[2:] == [None] * 10


def test_clock_minutes_drop_seconds(spark):
    values = ["0:00:59", "00:25:13", "1:02:03", "1899-12-31 01:02:03", "23:59:59", "24:00:00", "", None, "1:2:03", "1:02"]
    assert _one_col(spark, values, C.clock_minutes) == [0, 25, 62, 62, 1439, None, None, None, None, None]


def test_age_bands(spark):
    ages = [0, 12, 13, 17, 18, 29, 30, 59, 60, 120, -1, None]
    want = ["Kids", "Kids", "Teenagers", "Teenagers", "Youth", "Youth", "Adults", "Adults",
            "Pensioners", "Pensioners", "Unknown Age", "Unknown Age"]
    assert _one_col(spark, ages, C.age_band, "int") == want


def test_labels_are_exact_matches(spark):
    assert _one_col(spark, ["male", "Male", " female", None], lambda c: C.recode(c, {"male": "Male", "female": "Female"}, "Unknown Gender")) == [
        "Male", "Unknown Gender", "Unknown Gender", "Unknown Gender"]
    assert _one_col(spark, ["None", None, "", "@a"], C.social_presence) == [
        "No Social Media", "Has Social Media", "Has Social Media", "Has Social Media"]
    assert _one_col(spark, ["None", None, "", "a@b"], C.email_presence) == ["No Email", "No Email", "No Email", "Has Email"]
    assert _one_col(spark, ["None", None, "", "Gauteng "], C.province_label) == [
        "Unknown Province", "Unknown Province", "", "Gauteng "]


def _edge_tables(spark):
    loaded = dt.datetime(2024, 1, 3, 0, 0)
    sessions = spark.createDataFrame(
        [
            (1, 10, "Kwela Music", "1/2/2024 3:04", "0:30:00", 10, loaded),
            (2, 10, "Kwela Music", "1/2/2024 3:04", "0:30:00", 10, loaded),
            (3, 20, "kwela music", "1/2/2024 22:30", "0:00:59", 20, loaded),
            (4, 30, None, "2/30/2024 1:00", "1:00:00", 30, loaded),
            (5, None, "News", "3/10/2024 1:30", None, None, loaded),
        ],
        SESSIONS_SCHEMA,
    )
    profiles = spark.createDataFrame(
        [
            (10, "Ann", "Lee", "a@x", "female", "black", 34, "Gauteng", "@ann"),
            (20, "None", "None", "None", "None", "None", 0, "None", "None"),
            (20, "Bo", None, "", "male", "white", 70, "", None),
        ],
        PROFILES_SCHEMA,
    )
    return sessions, profiles


def test_master_on_edge_rows(spark):
    sessions, profiles = _edge_tables(spark)
    rows = {(r.session_id, r.customer_name): r for r in viewing_master(sessions, profiles).collect()}
    assert len(rows) == 6
    ann = rows[(1, "Ann Lee")]
    assert (ann.local_ts, ann.hour_of_day, ann.day_of_week, ann.duration_minutes) == (dt.datetime(2024, 1, 2, 5, 4), 5, 3, 30)
    ghost = rows[(3, "None None")]
    assert (ghost.age_group, ghost.social_media_presence, ghost.province_cleaned, ghost.local_date) == (
        "Kids", "No Social Media", "Unknown Province", dt.date(2024, 1, 3))
    assert rows[(3, None)].province_cleaned == ""
    orphan = rows[(4, None)]
    assert (orphan.local_ts, orphan.age_group, orphan.social_media_presence, orphan.gender_cleaned) == (
        None, "Unknown Age", "Has Social Media", "Unknown Gender")
    assert rows[(5, None)].user_id is None


def test_master_ignores_session_time_zone(spark):
    sessions, profiles = _edge_tables(spark)
    before = sorted(r.local_ts for r in viewing_master(sessions, profiles).collect() if r.local_ts)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(r.local_ts for r in viewing_master(sessions, profiles).collect() if r.local_ts)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert dt.datetime(2024, 3, 10, 3, 30) in after


def test_dayparts_cover_the_day(spark):
    hours = [0, 5, 6, 11, 12, 17, 18, 23, None]
    assert _one_col(spark, hours, C.daypart, "int") == [
        "night", "night", "morning", "morning", "afternoon", "afternoon", "evening", "evening", None]
    assert _one_col(spark, hours, C.daypart_start, "int") == [0, 0, 6, 6, 12, 12, 18, 18, None]
