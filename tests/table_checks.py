"""Table folders for tests, and comparisons of Spark results with DuckDB's.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os

TOPICS = ("span_records", "span_dumps", "trace_feed")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_folder(sf: str = "sf0.001") -> str:
    return os.path.join(data_dir(), sf)


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TOPICS:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def normalize(v):
    """Plain comparable Python values from Spark rows and DuckDB results."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple((k, normalize(x)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    return repr(row)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(normalize(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_sort_key)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(normalize(r[i]) for i in idx) for r in res.fetchall()), key=_sort_key)


def assert_same_rows(df, con, sql, columns=None):
    cols = columns or df.columns
    got = spark_rows(df, cols)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"


def data_folders() -> list[str]:
    """The smallest scale folder, plus the folder of odd rows when it is present."""
    out = [sf_folder("sf0.001")]
    odd = os.path.join(data_dir(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out
