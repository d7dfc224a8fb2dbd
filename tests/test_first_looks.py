"""Describing, previewing and profiling the raw tables, on small rows made up for the tests."""

from __future__ import annotations

from viewscope.operators.audits import missing_value_profile
from viewscope.sources import readers as rd


def _people(spark):
    rows = [(1, "None", 0, 1.5), (2, "", 5, None), (3, None, None, 0.0), (4, "none", 0, 0.0)]
    return spark.createDataFrame(rows, "user_id long, name string, age int, score double")


def test_describe_lists_columns_in_order(spark):
    found = rd.describe_tables({"people": _people(spark), "ids": _people(spark).select("user_id")}).collect()
    wanted = [("people", "user_id", 1, "bigint"), ("people", "name", 2, "string"), ("people", "age", 3, "int"), ("people", "score", 4, "double"), ("ids", "user_id", 1, "bigint")]
    assert [tuple(r) for r in found] == wanted


def test_describe_reads_the_files_own_types(spark, small_dir):
    found = {(r.table_name, r.column_name): r.data_type for r in rd.describe_inputs(spark, small_dir).collect()}
    assert found["viewing_sessions", "recorded_at"] == "string" and found["subscriber_profiles", "age"] == "int"
    assert len(found) == len(rd.SESSIONS_SCHEMA) + len(rd.PROFILES_SCHEMA)


def test_preview_keeps_rows_as_they_are(spark):
    people = _people(spark)
    assert rd.preview(people, 2).count() == 2
    assert {tuple(r) for r in rd.preview(people, 3).collect()} <= {tuple(r) for r in people.collect()}
    assert rd.preview(people).count() == 4


def test_missing_values_by_kind(spark):
    kinds = ["column_name", "total_rows", "null_count", "empty_count", "none_text_count", "zero_count"]
    found = {tuple(r) for r in missing_value_profile({"people": _people(spark)}).select(*kinds).collect()}
    assert found == {("user_id", 4, 0, None, None, 0), ("name", 4, 1, 1, 1, None), ("age", 4, 1, None, None, 2), ("score", 4, 1, None, None, None)}
