"""Spark jobs against their DuckDB statements on the sf0.001 tables."""


import duckdb
import pytest

from kwaal.plans import queries as q

TABLES = ["archive_lines", "export_rows", "stored_messages", "scored_batches", "reports", "vectors"]


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return c


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(q.ORACLE_SQL))
def test_job_matches_sql(spark, sf001, con, name):
    df = getattr(q, name)(spark, sf001)
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    res = con.execute(q.ORACLE_SQL[name])
    names = [d[0] for d in res.description]
    want = sorted((tuple(_norm(dict(zip(names, row))[c]) for c in cols) for row in res.fetchall()), key=repr)
    assert got == want
