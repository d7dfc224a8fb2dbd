"""Queries whose answer has ties, estimates or models, checked against brute-force
versions built here from the same tables, exact round trips or held-out accuracy."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import duck, rows_of_duck, rows_of_spark
from viewscope.functions import columns as C
from viewscope.operators import approx, insights, master, reports
from viewscope.operators.oracle_sql import MASTER_CTE
from viewscope.plans import on_tables, refresh, suite
from viewscope.sources import readers as rd


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _tables(spark, d):
    return rd.load_sessions(spark, d), rd.load_profiles(spark, d)


def test_dedupe_keeps_one_latest_row_per_session(spark, odd):
    raw = rd.read_raw_sessions(spark, odd)
    out = master.dedupe_sessions(raw)
    assert out.count() == raw.select("session_id").distinct().count()
    latest = raw.groupBy("session_id").agg(F.max("loaded_at").alias("mx"))
    joined = out.join(latest, "session_id")
    assert joined.where(F.col("loaded_at") != F.col("mx")).count() == 0
    assert out.exceptAll(raw.distinct()).count() == 0


def test_incremental_refresh_equals_master_over_deduped_rows(spark, odd, scratch_dir):
    raw = rd.read_raw_sessions(spark, odd)
    profiles = rd.load_profiles(spark, odd)
    want = rows_of_spark(master.viewing_master(master.dedupe_sessions(raw), profiles))
    one = refresh.refresh_master(spark, raw, profiles, os.path.join(scratch_dir, "one"))
    assert rows_of_spark(one) == want
    cuts = raw.select(F.percentile_approx("loaded_at", [0.3, 0.6, 0.9], 1000)).first()[0]
    base = os.path.join(scratch_dir, "many")
    for cut in [*cuts, None]:
        many = refresh.refresh_master(spark, raw, profiles, base, until=cut)
    assert rows_of_spark(many) == want
    again = refresh.refresh_master(spark, raw, profiles, base)
    assert rows_of_spark(again) == want


def test_a_merge_run_writes_only_what_landed(spark, odd, scratch_dir):
    raw, profiles = rd.read_raw_sessions(spark, odd), rd.load_profiles(spark, odd)
    half = raw.select(F.percentile_approx("loaded_at", 0.5)).first()[0]
    refresh.refresh_master(spark, raw, profiles, scratch_dir, until=half)
    refresh.refresh_master(spark, raw, profiles, scratch_dir)
    landed = raw.where(F.col("loaded_at") > F.lit(half))
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/tables/*/data/v=1")
    assert written.count() == master.viewing_master(master.dedupe_sessions(landed), profiles).count()


def test_sessions_are_not_sorted_to_attach_profiles(spark, odd, capsys):
    master.attach_profiles(*_tables(spark, odd)).explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out


def test_profile_updates_are_idempotent_and_order_free(spark, odd, scratch_dir):
    profiles = rd.load_profiles(spark, odd)
    updates = rd.read_profile_updates(spark, odd)
    whole = rows_of_spark(refresh.apply_profile_updates(spark, profiles, updates, os.path.join(scratch_dir, "a")))
    twice = rows_of_spark(refresh.apply_profile_updates(spark, profiles, updates, os.path.join(scratch_dir, "a")))
    assert whole == twice
    late = F.col("update_id") % 2 == 0
    base = os.path.join(scratch_dir, "b")
    refresh.apply_profile_updates(spark, profiles, updates.where(late), base)
    parts = rows_of_spark(refresh.apply_profile_updates(spark, profiles, updates.where(~late), base))
    assert parts == whole


def test_history_in_two_batches_equals_one(spark, odd, scratch_dir):
    profiles = rd.load_profiles(spark, odd)
    updates = rd.read_profile_updates(spark, odd)
    whole = rows_of_spark(refresh.append_profile_history(spark, profiles, updates, os.path.join(scratch_dir, "h1")))
    median = updates.select(F.percentile_approx("changed_at", 0.5)).first()[0]
    base = os.path.join(scratch_dir, "h2")
    refresh.append_profile_history(spark, profiles, updates.where(F.col("changed_at") <= median), base)
    split = rows_of_spark(refresh.append_profile_history(spark, profiles, updates.where(F.col("changed_at") > median), base))
    assert split == whole


def test_suite_and_dashboards_agree_with_reports(spark, small_dir, scratch_dir):
    sessions, profiles = _tables(spark, small_dir)
    long = suite.report_suite(spark, sessions, profiles, scratch_dir)
    want = Counter()
    for name in reports.REPORTS:
        want += rows_of_spark(suite.to_long(reports.REPORTS[name][0](sessions, profiles), name))
    assert rows_of_spark(long) == want
    dash = suite.dashboard_feed(spark, sessions, profiles, scratch_dir, "dash_test", suite.CONTENT_REPORTS)
    assert rows_of_spark(dash) == rows_of_spark(long.where(F.col("report").isin(*suite.CONTENT_REPORTS)))
    rerun = suite.report_suite(spark, sessions, profiles, scratch_dir)
    assert rows_of_spark(rerun) == want


def test_report_order(spark, small_dir):
    sessions, profiles = _tables(spark, small_dir)
    hours = [r.hour_of_day for r in reports.minutes_by_hour(sessions, profiles).collect()]
    assert hours[0] is None and hours[1:] == sorted(hours[1:])
    rows = reports.channel_sessions_by_age_group(sessions, profiles).collect()
    assert [r.age_group for r in rows] == sorted(r.age_group for r in rows)
    by_gender = [r.sessions for r in reports.channel_sessions_by_gender(sessions, profiles).collect()]
    assert by_gender == sorted(by_gender)


def _master_rows(d):
    return duck(d).execute(MASTER_CTE + " SELECT * FROM m").fetchdf()


def test_preference_matrix_matches_long_counts(spark, odd, scratch_dir):
    sessions, profiles = _tables(spark, odd)
    path = f"{scratch_dir}/matrix"
    insights.preference_matrix(sessions, profiles).write.parquet(path)
    wide = spark.read.parquet(path).collect()
    cells = Counter()
    for row in wide:
        for ch, v in row.asDict().items():
            if ch != "age_group" and v:
                cells[(row.age_group, ch)] = v
    long = Counter()
    for r in reports.channel_sessions_by_age_group(sessions, profiles).collect():
        long[r.age_group, " ".join((r.channel or "").lower().split()) or "(none)"] += r.sessions
    assert dict(cells) == long


def test_top_channels_and_peak_hours_are_true_maxima(spark, odd):
    sessions, profiles = _tables(spark, odd)
    m = _master_rows(odd)
    counts = m[m.channel.notna()].groupby(["age_group", "channel"]).size()
    for r in insights.top_channels_per_segment(sessions, profiles).where(F.col("dimension") == "age_group").collect():
        group = counts[r.segment].sort_values(ascending=False)
        assert r.sessions == counts[(r.segment, r.channel)] == group.iloc[r.rank - 1]
    hourly = m[(m.province_cleaned != "Unknown Province") & m.hour_of_day.notna() & m.duration_minutes.notna()]
    hourly = hourly.groupby(["province_cleaned", "hour_of_day"]).duration_minutes.sum()
    for r in insights.peak_hour_by_province(sessions, profiles).collect():
        assert r.minutes == hourly[r.province_cleaned].max() == hourly[(r.province_cleaned, r.peak_hour)]


def test_low_day_recommendations_rank_weekday_minutes(spark, odd):
    sessions, profiles = _tables(spark, odd)
    m = _master_rows(odd)
    ok = m[m.channel.notna() & (m.channel.str.strip() != "")]
    per = ok.groupby(["day_of_week", "channel"]).duration_minutes.sum(min_count=1).dropna()
    days = {r.local_date for r in reports.lowest_consumption_days(sessions, profiles).collect() if r.local_date}
    recs = insights.low_day_recommendations(sessions, profiles).collect()
    assert {r.local_date for r in recs} == days
    for r in recs:
        ranked = per[r.day_of_week].sort_values(ascending=False)
        assert r.weekday_minutes == per[(r.day_of_week, r.channel)] == ranked.iloc[r.rank - 1]


def _intervals(d):
    return duck(d).execute(
        MASTER_CTE + """, dd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id
          ORDER BY loaded_at DESC NULLS LAST, duration DESC NULLS LAST, recorded_at DESC NULLS LAST, channel DESC NULLS LAST,
          user_id DESC NULLS LAST, user_id_copy DESC NULLS LAST) AS rn FROM sl) WHERE rn = 1)
        SELECT channel, local_ts AS st, local_ts + to_minutes(CAST(duration_minutes AS BIGINT)) AS en FROM dd
        WHERE channel IS NOT NULL AND local_ts IS NOT NULL AND duration_minutes > 0"""
    ).fetchall()


def test_approx_distinct_within_bounds(spark, odd):
    sessions, profiles = _tables(spark, odd)
    exact = {(r.dimension, r.segment): r.subscribers for r in insights.engagement_gap(sessions, profiles).collect()}
    for r in approx.approx_distinct_viewers_by_segment(sessions, profiles).collect():
        e = exact[(r.dimension, r.segment)]
        assert r.approx_subscribers == e if e <= 100 else abs(r.approx_subscribers - e) <= 0.05 * e


def test_approx_quantile_ranks_within_one_percent(spark, odd):
    m = duck(odd).execute(MASTER_CTE + " SELECT channel, duration_minutes FROM s WHERE channel IS NOT NULL AND duration_minutes IS NOT NULL").fetchall()
    values = defaultdict(list)
    for ch, v in m:
        values[ch].append(v)
    for r in approx.approx_session_minutes_quantiles(rd.load_sessions(spark, odd)).collect():
        vs = sorted(values[r.channel])
        n = len(vs)
        assert r.n == n
        tol = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_approx_top_channels_thresholds(spark, odd):
    rows = duck(odd).execute(MASTER_CTE + " SELECT CAST(local_ts AS DATE), channel FROM sl WHERE local_ts IS NOT NULL AND channel IS NOT NULL").fetchall()
    per_day = defaultdict(Counter)
    for d, ch in rows:
        per_day[d][ch] += 1
    got = defaultdict(dict)
    for r in approx.approx_top_channels_by_day(rd.load_sessions(spark, odd)).collect():
        got[r.local_date][r.channel] = (r.approx_sessions, r.day_sessions)
    for d, counts in per_day.items():
        s = sum(counts.values())
        for ch, c in counts.items():
            if c >= 0.05 * s:
                assert ch in got[d]
            if c < 0.04 * s:
                assert ch not in got[d]
        for ch, (a, ds) in got[d].items():
            assert ds == s and abs(a - counts[ch]) <= 0.01 * s


def test_streams_equal_batch_results_after_restart(spark, small_dir, scratch_dir):
    from viewscope.streaming import feeds

    profiles = rd.load_profiles(spark, small_dir)
    sessions = rd.load_sessions(spark, small_dir)
    want = rows_of_spark(master.viewing_master(rd.read_raw_sessions(spark, small_dir), profiles))
    for _ in range(2):
        got = feeds.streaming_master_ingest(spark, feeds.read_session_stream(spark, small_dir), profiles, scratch_dir)
        assert rows_of_spark(got) == want
    hourly = rows_of_spark(reports.minutes_by_hour(sessions, profiles))
    for _ in range(2):
        live = feeds.streaming_minutes_by_hour(spark, feeds.read_session_stream(spark, small_dir), profiles, scratch_dir)
        assert rows_of_spark(live) == hourly
    board = feeds.streaming_channel_leaderboard(spark, feeds.read_session_stream(spark, small_dir), scratch_dir)
    facts = master.session_facts(sessions).where(
        F.col("local_date").isNotNull() & F.col("channel").isNotNull() & F.col("duration_minutes").isNotNull()
    )
    totals = {(r.local_date, r.channel): r.m for r in facts.groupBy("local_date", "channel").agg(F.sum("duration_minutes").alias("m")).collect()}
    per_date = defaultdict(list)
    for (d, ch), v in totals.items():
        per_date[d].append(v)
    for r in board.collect():
        assert totals[(r.local_date, r.channel)] == r.minutes == sorted(per_date[r.local_date], reverse=True)[r.rank - 1]
    assert board.count() == sum(min(10, len(v)) for v in per_date.values())


def test_quarantine_and_validation_split_their_input(spark, odd, scratch_dir):
    raw = rd.read_raw_sessions(spark, odd)
    out = refresh.session_quarantine(spark, raw, scratch_dir)
    assert rows_of_spark(out.drop("reject_reason")) == rows_of_spark(raw)
    assert spark.table("sessions_clean").count() + spark.table("sessions_quarantine").count() == raw.count()
    profiles = rd.load_profiles(spark, odd)
    refresh.profile_validation(spark, profiles, scratch_dir)
    assert spark.table("profiles_clean").count() + spark.table("profiles_quarantine").count() == profiles.count()


def test_registered_functions_cover_shared_folder(spark, small_dir):
    master_df = on_tables.viewing_master(spark, small_dir)
    assert spark.table("viewing_master_view").count() == master_df.count()
    assert rows_of_spark(spark.table("viewing_master")) == rows_of_spark(master_df)
