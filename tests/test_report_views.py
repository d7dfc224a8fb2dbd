"""Published views: readable from other sessions, current, and equal to the reports themselves."""

from __future__ import annotations

import os
import uuid
from dataclasses import replace

import pytest

from compare import diff, rows_of_spark
from viewscope.operators.master import viewing_master
from viewscope.operators.reports import REPORTS
from viewscope.plans.report_views import publish_reporting_views
from viewscope.rules import DEFAULT_RULES
from viewscope.sources import readers as rd
from viewscope.sources.catalog import name_inputs, profiles_table, sessions_table


@pytest.fixture()
def schema(spark) -> str:
    """A schema with tables of its own that hold the copy full of nulls and repeats."""
    name = f"views_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name}")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rd.read_raw_sessions(spark, folder).write.saveAsTable(f"{name}.feed")
    rd.read_profiles(spark, folder).write.saveAsTable(f"{name}.people")
    return name


def _publish(spark, schema: str, **options):
    return publish_reporting_views(spark, f"spark_catalog.{schema}.feed", f"{schema}.people", f"{schema}_views", **options)


def test_views_equal_the_reports_in_another_session(spark, schema):
    counts = {r.view_name: r.row_count for r in _publish(spark, schema).collect()}
    other = spark.newSession()
    sessions, profiles = sessions_table(other, f"{schema}.feed"), profiles_table(other, f"{schema}.people")
    wanted = {"viewing_master": viewing_master(sessions, profiles)} | {name: report(sessions, profiles) for name, (report, *_) in REPORTS.items()}
    assert set(counts) == set(wanted) and len(counts) == 15
    for name, report in wanted.items():
        view = other.table(f"{schema}_views.{name}")
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in report.schema], name
        got, want = rows_of_spark(view), rows_of_spark(report)
        assert got == want, (name, diff(got, want))
        assert counts[name] == sum(want.values())


def test_rows_added_later_show_and_a_rerun_replaces(spark, schema):
    _publish(spark, schema)
    before = spark.table(f"{schema}_views.viewing_master").count()
    spark.sql(f"INSERT INTO {schema}.feed VALUES (-1, -1, 'New', '1/2/2024 3:04', '0:10:00', -1, current_timestamp())")
    assert spark.newSession().table(f"{schema}_views.viewing_master").count() == before + 1
    assert spark.table(f"{schema}_views.minutes_by_channel").where("channel = 'New'").first().minutes == 10
    _publish(spark, schema)
    assert spark.sql(f"SHOW VIEWS IN {schema}_views").where("not isTemporary").count() == 15


def test_views_follow_the_rules(spark, schema):
    # Made-up labels with the marks that end and escape text in SQL.
    rules = replace(DEFAULT_RULES, offset_hours=-5, gender_labels={"male": "M'n\\"}, age_bands=(("All", 0, None),))
    _publish(spark, schema, rules=rules)
    master = viewing_master(sessions_table(spark, f"{schema}.feed"), profiles_table(spark, f"{schema}.people"), rules)
    assert rows_of_spark(spark.table(f"{schema}_views.viewing_master")) == rows_of_spark(master)


def test_files_get_names(spark, small_dir):
    schema = f"named_{uuid.uuid4().hex}"
    for _ in range(2):
        sessions, profiles = name_inputs(spark, small_dir, schema)
    assert rows_of_spark(sessions_table(spark, sessions)) == rows_of_spark(rd.read_raw_sessions(spark, small_dir))
    assert profiles_table(spark, profiles).count() == rd.read_profiles(spark, small_dir).count()
