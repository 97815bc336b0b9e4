"""Spark jobs against the DuckDB SQL kept beside their code."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from masteraudit import jobs
from masteraudit.oracles import ORACLE_SQL
from masteraudit.sources.tables import TABLE_NAMES


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, data_set):
    folder = f"{data_dir}/{data_set}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(ORACLE_SQL[name])
    cols = rel.columns
    want = Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    got_df = getattr(jobs, name)(spark, folder).select(*cols)
    got = Counter(tuple(_norm(v) for v in row) for row in got_df.collect())
    assert got == want
