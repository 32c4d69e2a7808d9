"""Every job with a SQL statement of its result agrees with DuckDB on that SQL."""

import os

import pytest

from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from conftest import data_root
from sql_cases import CASES


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    data_dir = os.path.join(data_root(), scale)
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_sql(duck(data_dir), sql)
    assert_same_rows(got, want)
