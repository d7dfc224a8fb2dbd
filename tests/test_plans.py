"""Physical plans: built-in expressions only, pruned scans, pushed filters, top-k."""

from __future__ import annotations

from viewscope.operators import reports
from viewscope.sources import readers as rd


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_and_prune_columns(spark, small_dir):
    sessions, profiles = rd.load_sessions(spark, small_dir), rd.load_profiles(spark, small_dir)
    for name, (fn, _, _) in reports.REPORTS.items():
        plan = _plan(fn(sessions, profiles))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
        assert "recorded_at:string,duration:string,user_id_copy" not in plan, name


def test_province_report_reads_two_columns_and_pushes_filters(spark, small_dir):
    df = reports.minutes_by_province(rd.load_sessions(spark, small_dir), rd.load_profiles(spark, small_dir))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,duration:string>" in plan
    assert "ReadSchema: struct<user_id:bigint,province:string>" in plan
    assert "PushedFilters: [IsNotNull(user_id)]" in plan


def test_lowest_days_is_a_top_k(spark, small_dir):
    df = reports.lowest_consumption_days(rd.load_sessions(spark, small_dir), rd.load_profiles(spark, small_dir))
    assert "TakeOrderedAndProject" in _plan(df)
