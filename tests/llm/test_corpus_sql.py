"""The corpus jobs that SQL can state, compared with it."""

import os

import duckdb
import pytest

from popflow.llm import exact_dedup, url_rules


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (exact_dedup.document_copies, "documents", exact_dedup.DOCUMENT_COPIES_SQL),
        (url_rules.page_verdicts, "pages", url_rules.PAGE_VERDICTS_SQL),
    ],
)
def test_job_equals_its_sql(spark, data_dir, folder, job, table, sql):
    path = os.path.join(data_dir, folder)
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW {table} AS SELECT * FROM '{path}/{table}.parquet'")
        wanted = db.sql(sql)
        found = job(spark, path).select(*wanted.columns)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted.fetchall(), key=str)
