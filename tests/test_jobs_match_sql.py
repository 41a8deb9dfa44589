"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from catalog import JOBS_WITH_SQL
from oracle import assert_same


@pytest.mark.parametrize("job,sql,ordered", JOBS_WITH_SQL, ids=[j.__name__ for j, _, _ in JOBS_WITH_SQL])
def test_matches_sql(spark, tables_dir, job, sql, ordered):
    assert_same(job(spark, tables_dir), tables_dir, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", JOBS_WITH_SQL, ids=[j.__name__ for j, _, _ in JOBS_WITH_SQL])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql, ordered):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the test data")
    assert_same(job(spark, odd), odd, sql, ordered=ordered)
