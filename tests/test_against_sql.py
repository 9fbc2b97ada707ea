"""Every job with reference SQL returns exactly the SQL's rows, on a scale table and the odd copy."""

import os

import pytest

from sql_pairs import PAIRS, compare, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, tables, name):
    path, con = tables
    job, sql = PAIRS[name]
    df = job(spark, path)
    problems = compare(df.collect(), df.columns, con.execute(sql))
    assert not problems, "\n".join(problems)
