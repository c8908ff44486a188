"""Jobs over the given tables, checked against independent DuckDB SQL."""

import os

import duckdb
import pytest

from tabulon.plans import jobs_sources


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in ("source_catalog", "remote_files", "listing_pages", "run_requests"):
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_jobs_match_sql(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    for name, sql in jobs_sources.EXPECTED_SQL.items():
        want = sorted(tuple(r) for r in duck(folder, sql))
        got = sorted(tuple(r) for r in getattr(jobs_sources, name)(spark, folder).collect())
        assert got == want, name
