"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return value.item()
    if value is pd.NaT:
        return None
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall())


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _round_floats(row):
    return tuple(round(v, 4) if isinstance(v, float) else v for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False, cols=None):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: _key(_round_floats(r)))
        want = sorted(want, key=lambda r: _key(_round_floats(r)))
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"width {len(g)} != {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            name = cols[j] if cols else j
            assert _close(a, b), f"row {i} column {name}: spark {a!r} != sql {b!r}\n{g}\n{w}"


def assert_matches_sql(df, con, sql: str, ordered: bool = False):
    cols, want = duck_rows(con, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows(spark_rows(df), want, ordered=ordered, cols=cols)
