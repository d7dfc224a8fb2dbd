"""Results don't depend on the session time zone, nor on how rows are dealt into runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from viewscope.operators import audits, insights
from viewscope.plans import refresh
from viewscope.sources import readers
from viewscope.streaming import feeds


@pytest.fixture()
def zone(spark):
    yield lambda name: spark.conf.set("spark.sql.session.timeZone", name)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lateness_inside_a_skipped_hour(spark, zone):
    # Made-up rows in the hour that New York skipped on 2024-03-10.
    rows = [("3/10/2024 2:15", 1710040500 + 7200), ("3/10/2024 0:30", 1710030600 + 60)]
    feed = spark.createDataFrame(rows, "recorded_at string, at long").withColumn("loaded_at", F.timestamp_seconds("at"))
    found = []
    for name in ("UTC", "America/New_York"):
        zone(name)
        found.append(insights.late_arrival_report(feed).collect())
    assert found[0] == found[1]
    assert [r.late_over_1h for r in found[0]] == [1]


def test_merge_runs_in_two_zones_keep_every_session(spark, zone, small_dir, scratch_dir):
    raw, profiles = spark.read.parquet(f"{small_dir}/viewing_sessions.parquet"), readers.load_profiles(spark, small_dir)
    half = raw.selectExpr("percentile(unix_micros(loaded_at), 0.5)").first()[0]
    half = raw.select(F.timestamp_micros(F.lit(int(half))).alias("t")).first()["t"]
    refresh.refresh_master(spark, raw, profiles, scratch_dir, until=half)
    zone("America/New_York")
    merged = refresh.refresh_master(spark, raw, profiles, scratch_dir)
    assert merged.select("session_id").distinct().count() == raw.select("session_id").distinct().count()


def test_closed_windows_do_not_depend_on_batches(spark, small_dir, scratch_dir):
    raw = spark.read.parquet(f"{small_dir}/viewing_sessions.parquet")
    found = []
    for n in (1, 3):
        source = f"{scratch_dir}/{n}"
        raw.repartition(n).write.parquet(f"{source}/viewing_sessions.parquet")
        stream = feeds.read_session_stream(spark, source, files_per_trigger=1)
        hourly = feeds.late_tolerant_hourly_minutes(spark, stream, f"{source}/out")
        assert dict(hourly.dtypes)["window_start"] == "timestamp_ntz"
        closed = {tuple(r) for r in spark.table("hourly_minutes_closed").collect()}
        found.append(({tuple(r) for r in hourly.collect()}, closed))
    assert found[0] == found[1]
    assert 0 < len(found[0][1]) <= len(found[0][0])


def test_sessions_are_distinct_before_the_inactive_join(spark, small_dir):
    found = audits.inactive_subscribers(readers.load_sessions(spark, small_dir), readers.load_profiles(spark, small_dir))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("LeftAnti")[1].split("subscriber_profiles")[-1] or plan.count("Aggregate") == 2
