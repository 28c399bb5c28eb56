"""Each job that has a checking SQL statement must return the same rows as DuckDB over the raw tables."""

from __future__ import annotations

import duckdb
import pytest

from sparklens import jobs
from sparklens.plans import check_sql, check_sql_names
from sparklens.sources import RAW_TABLES, table_path

from .compare import assert_same_rows


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", check_sql_names())
def test_job_matches_sql(spark, data_root, name, folder):
    tables_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, check_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(df.collect(), expected, df.columns)
