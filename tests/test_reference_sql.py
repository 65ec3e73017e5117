"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from guidescope.plans import jobs
from guidescope.plans.reference_sql import reference_queries

from conftest import assert_same_rows, duck

# The smallest scale, and the copy with nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    result = getattr(jobs, name)(spark, path)
    sql = reference_queries()[name]
    con = duck(path)
    expected = con.execute(sql).fetchall()
    columns = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert result.columns == columns
    assert_same_rows([tuple(r) for r in result.collect()], expected)
