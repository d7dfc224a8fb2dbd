"""Slot plans, profile history joins, erasure, forecasts and dashboards against plain versions."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck, rows_of_duck, rows_of_spark
from viewscope.functions import columns as C
from viewscope.operators import forecast
from viewscope.operators.as_of import sessions_with_profile_as_of
from viewscope.operators.insights import low_day_recommendations
from viewscope.operators.master import session_facts
from viewscope.operators.oracle_sql import WINBACK_ADDRESSES
from viewscope.operators.promotion import promotion_slot_plan
from viewscope.plans import erasure, on_tables, refresh
from viewscope.plans.tables import read_parquet_or_none
from viewscope.sources import readers as rd

SESSIONS = "session_id long, user_id long, channel string, recorded_at string, duration string, user_id_copy long, loaded_at timestamp"


def _greedy(members: dict[tuple, set], picks: int) -> list[tuple]:
    everyone, reached, plan = set().union(*members.values()) if members else set(), set(), []
    while len(plan) < picks and members:
        slot = min(members, key=lambda s: (-len(members[s] - reached), s))
        new = len(members[slot] - reached)
        if not new:
            break
        reached |= members[slot]
        plan.append((len(plan) + 1, *slot, new, len(reached), len(reached) / len(everyone)))
    return plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("candidates", [2, 2048])
def test_slots_match_plain_greedy(spark, data_root, folder, candidates):
    sessions = rd.load_sessions(spark, os.path.join(data_root, folder))
    members = defaultdict(set)
    facts = session_facts(sessions).withColumn("name", C.normalize_channel("channel")).where("user_id is not null and local_ts is not null and name <> ''")
    for r in facts.select("name", "day_of_week", "hour_of_day", "user_id").collect():
        members[tuple(r[:3])].add(r.user_id)
    picks = 10 if candidates > 2 else 4
    assert [tuple(r) for r in promotion_slot_plan(sessions, picks, candidates).orderBy("pick").collect()] == _greedy(members, picks)


def test_slots_run_out(spark):
    # Made-up sessions of two viewers; the third has no usable channel.
    rows = [(1, 1, "B", "1/1/2024 5:00"), (2, 1, "a ", "1/1/2024 5:00"), (3, 2, "b", "1/1/2024 5:30"), (4, 3, " \t", "1/1/2024 5:30")]
    sessions = spark.createDataFrame([(*r, None, None, None) for r in rows], SESSIONS)
    assert [tuple(r) for r in promotion_slot_plan(sessions).collect()] == [(1, "b", 2, 7, 2, 2, 1.0)]
    assert promotion_slot_plan(sessions.where("false")).count() == 0


def test_frequent_subscribers_are_split_without_a_change(spark, data_root):
    folder = os.path.join(data_root, "odd")
    sessions = rd.load_sessions(spark, folder)
    versions = refresh.history_rows(rd.load_profiles(spark, folder), rd.read_profile_updates(spark, folder))
    whole, split = (rows_of_spark(sessions_with_profile_as_of(sessions, versions, rows_per_part=n)) for n in (2_000_000, 3))
    assert whole == split


def test_erasure_leaves_no_trace_and_can_be_repeated(spark, data_root, scratch_dir):
    folder, path = os.path.join(data_root, "odd"), f"{scratch_dir}/master"
    sessions, profiles = rd.load_sessions(spark, folder), rd.load_profiles(spark, folder)
    twice = profiles.groupBy("user_id").count().where("count > 1").join(sessions, "user_id", "left_semi").select("user_id").limit(1)
    busiest = sessions.where("user_id is not null").groupBy("user_id").count().orderBy(F.desc("count")).select("user_id").limit(1)
    gone = {r[0] for r in twice.union(busiest).collect()}
    erasure.publish_by_viewer(sessions, profiles, path)
    before = spark.read.parquet(path)
    assert gone <= {r[0] for r in before.select("user_id").distinct().collect()}
    erased = spark.createDataFrame([(i,) for i in gone], "user_id long")
    found = rows_of_spark(erasure.erase_subscribers(spark, path, erased))
    blank = sessions.withColumn("user_id", F.when(~F.col("user_id").isin(*gone), F.col("user_id")))
    assert found == rows_of_spark(erasure.viewing_master(blank, profiles))

    files = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    stored = spark.read.option("recursiveFileLookup", "true").parquet(scratch_dir)
    assert stored.where(F.col("user_id").isin(*gone)).count() == 0
    assert rows_of_spark(erasure.erase_subscribers(spark, path, erased)) == found
    assert all(os.path.getmtime(f) == t for f, t in files.items())


def test_erasure_rewrites_rows_where_they_are(spark, data_root, scratch_dir, monkeypatch):
    folder, path = os.path.join(data_root, "odd"), f"{scratch_dir}/master"
    sessions, profiles = rd.load_sessions(spark, folder), rd.load_profiles(spark, folder)
    erasure.publish_by_viewer(sessions, profiles, path)
    erased = sessions.select("user_id").where("user_id is not null").limit(1)
    monkeypatch.setattr(type(sessions), "repartition", lambda *args: pytest.fail("dealt out all rows again"))
    assert erasure.erase_subscribers(spark, path, erased).join(erased, "user_id").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_mean(spark, data_root, folder):
    sessions = rd.load_sessions(spark, os.path.join(data_root, folder))
    found = forecast.low_day_forecast(sessions).orderBy("local_date").collect()
    daily = dict(map(tuple, session_facts(sessions).where("local_date is not null").groupBy("local_date").agg(F.coalesce(F.sum("duration_minutes"), F.lit(0))).collect()))
    last = max(daily)
    assert [(r.local_date - last).days for r in found] == list(range(-27, 29))
    assert [r.actual_minutes for r in found] == [daily.get(r.local_date, 0) if r.is_backtest else None for r in found]
    assert all(r.predicted_minutes >= 0 for r in found)
    # The plain mean from 2023-12 on, the first month of the feed but for mistyped years.
    past = [m for day, m in daily.items() if (last - day).days > 27 and day.year > 2022]
    error = lambda guess: np.mean([abs(guess(r) - r.actual_minutes) for r in found if r.is_backtest])
    assert error(lambda r: r.predicted_minutes) <= error(lambda r: np.mean(past))


def test_forecast_follows_weekdays_and_sees_nothing_of_the_future():
    pattern = np.array([5, 6, 7, 5, 20, 30, 25.0])
    days = np.resize(pattern, 7 * 30 + 3)
    assert forecast.forecast_days(days).tolist() == np.resize(np.roll(pattern, -3), 28).tolist()
    odd = days.copy()
    odd[-10] = 1000
    assert forecast.forecast_days(odd).tolist() == forecast.forecast_days(days).tolist()
    assert forecast.forecast_days(days[:0]).tolist() == [0] * 28 and forecast.forecast_days(days[:3]).tolist() == [6] * 28


def test_forecast_of_nothing(spark):
    assert forecast.low_day_forecast(spark.createDataFrame([], SESSIONS)).count() == 0


def test_blank_channels_are_not_recommended(spark):
    # Made-up sessions: most minutes fall to a channel name of a tab and a space.
    rows = [(1, 1, "\t ", "1/1/2024 5:00", "5:00:00"), (2, 1, "Kids", "1/1/2024 5:00", "0:10:00")]
    sessions = spark.createDataFrame([(*r, None, None) for r in rows], SESSIONS)
    profiles = spark.createDataFrame([], rd.PROFILES_SCHEMA)
    assert [r.channel for r in low_day_recommendations(sessions, profiles).collect()] == ["Kids"]


def test_dashboards_leave_the_cleaned_table_alone(spark, small_dir):
    on_tables.viewing_master(spark, small_dir)
    place = lambda: spark.sql("DESCRIBE TABLE EXTENDED viewing_master").where("col_name = 'Location'").first().data_type
    before = place()
    on_tables.dashboard_content(spark, small_dir)
    assert place() == before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_winback_addresses_and_their_control_group(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    found = on_tables.winback_send_list(spark, folder)
    assert rows_of_spark(found.drop("is_control")) == rows_of_duck(duck(folder), WINBACK_ADDRESSES)
    rows = found.collect()
    assert abs(sum(r.is_control for r in rows) - len(rows) / 10) <= 1.2 * len(rows) ** 0.5


def test_unreadable_files_are_not_taken_for_no_table(spark, scratch_dir):
    assert read_parquet_or_none(spark, f"{scratch_dir}/missing") is None
    os.makedirs(f"{scratch_dir}/broken")
    with open(f"{scratch_dir}/broken/part-0.parquet", "w") as file:
        file.write("made up for this test: not a Parquet file")
    with pytest.raises(Exception):
        read_parquet_or_none(spark, f"{scratch_dir}/broken").count()
