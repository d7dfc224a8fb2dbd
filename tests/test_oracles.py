"""Every query with a DuckDB statement returns the same rows as that statement, on the
small tables and on the copy full of nulls, repeats and duplicated keys."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from viewscope.operators.oracle_sql import ORACLE_SQL
from viewscope.plans import on_tables

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_duckdb(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    got = rows_of_spark(getattr(on_tables, name)(spark, d))
    want = rows_of_duck(duck(d), ORACLE_SQL[name])
    assert got == want, diff(got, want)
