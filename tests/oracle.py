"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("wildfires", "aq_readings", "monitor_sites", "fire_updates", "state_codes", "size_classes", "border_fires", "border_readings")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in r) for r in cur.fetchall()]


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6):
                return False
        elif x != y:
            return False
    return True


def _shape(row) -> tuple:
    return tuple("<f>" if isinstance(v, float) else v for v in row)


# DuckDB result types and the Spark types they stand for.
DUCK_TYPES = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
    "BOOLEAN": "boolean", "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def assert_same_types(df, con, sql: str) -> None:
    rel = con.sql(sql)
    want = [(c, DUCK_TYPES.get(str(t), str(t))) for c, t in zip(rel.columns, rel.types)]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == want, [(a, b) for a, b in zip(got, want) if a != b]


def assert_same(df, con, sql: str, ordered: bool = False) -> int:
    assert_same_types(df, con, sql)
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duck(con, sql)
    assert scols == dcols, (scols, dcols)
    if ordered:
        assert len(srows) == len(drows) and all(_close(a, b) for a, b in zip(srows, drows)), (srows[:5], drows[:5])
        return len(srows)
    cs, cd = Counter(srows), Counter(drows)
    only_s, only_d = list((cs - cd).elements()), list((cd - cs).elements())
    # Rows left over after exact matching may differ only in the last digits of
    # floating-point sums; pair them by their non-float values and compare closely.
    pending = {}
    for r in only_d:
        pending.setdefault(_shape(r), []).append(r)
    unmatched = []
    for r in only_s:
        cands = pending.get(_shape(r), [])
        hit = next((i for i, c in enumerate(cands) if _close(r, c)), None)
        if hit is None:
            unmatched.append(r)
        else:
            cands.pop(hit)
    left_d = [r for v in pending.values() for r in v]
    if unmatched or left_d:
        raise AssertionError(f"{len(srows)} vs {len(drows)} rows; spark only {unmatched[:5]}; duckdb only {left_d[:5]}")
    return len(srows)
