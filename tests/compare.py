"""Result comparison between a Spark DataFrame and a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("telemetry_samples", "uplink_messages", "hub_messages", "landing_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return df.columns, rows


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    sel = ", ".join(
        f'epoch_us("{n}") AS "{n}"' if t.startswith("TIMESTAMP") else f'"{n}"' for n, t in zip(names, types)
    )
    rows = [tuple(r) for r in con.sql(f"SELECT {sel} FROM ({sql})").fetchall()]
    return names, rows


def _key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        return (1, round(float(v), 6))
    return (3, str(v))


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}"
    s_sorted = sorted(s_rows, key=lambda r: tuple(_key(v) for v in r))
    d_sorted = sorted(d_rows, key=lambda r: tuple(_key(v) for v in r))
    for i, (a, b) in enumerate(zip(s_sorted, d_sorted)):
        for c, x, y in zip(s_cols, a, b):
            assert _same(x, y, rel), f"row {i} column {c}: spark {x!r} vs duckdb {y!r}\n{a}\n{b}"
    return len(s_rows)
