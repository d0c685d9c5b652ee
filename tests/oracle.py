"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def normalise(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_matches(df, data_dir: str, sql: str, digits: int = 6) -> None:
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalise([tuple(r) for r in df.collect()], digits)
    exp = normalise(expected, digits)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
