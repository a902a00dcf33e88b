"""Each job with reference SQL matches it on DuckDB, on two data sizes and odd rows."""

import os

import duckdb
import pytest

from conftest import data_root, duck_views, rows_equal
from gridrisk.plans.catalog import JOBS
from gridrisk.plans.reference import reference_sql, reference_sql_jobs

SIZES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("job", reference_sql_jobs())
def test_job_matches_reference_sql(spark, job, size):
    data_dir = os.path.join(data_root(), size)
    got = JOBS[job](spark, data_dir)
    columns = got.columns
    rows = got.collect()
    con = duckdb.connect()
    duck_views(con, data_dir)
    rel = con.sql(reference_sql(job))
    exp = rel.fetchall()
    assert [c.lower() for c in rel.columns] == [c.lower() for c in columns]
    rows_equal(rows, exp, columns)
