"""Every job that plain SQL can state is compared with its DuckDB statement."""

from __future__ import annotations

import duckdb
import pytest

from coinlake.plans import analytics, behavior, checks, incremental, models
from coinlake.plans.oracles import ORACLE_SQL
from coinlake.sources.raw import RAW_TABLES
from tests.helpers import duck_rows, rows_of

MODULES = (models, analytics, behavior, checks, incremental)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, small_dir, duck, name):
    got, cols = rows_of(job(name)(spark, small_dir))
    want = duck_rows(duck, ORACLE_SQL[name], cols)
    assert got == want
