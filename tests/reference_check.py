"""Order-insensitive comparison of a Spark result with DuckDB SQL over the raw tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW = ("flight_records", "flight_dump_recent", "plane_registry", "airport_list", "carrier_codes", "carrier_names")
VOLATILE = {"ingestion_ts_utc"}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def _rows(table):
    cols = [c for c in table.column_names if c not in VOLATILE]
    out = [tuple(_value(r[c]) for c in cols) for r in table.select(cols).to_pylist()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_matches(sdf, con, sql: str) -> int:
    left = sdf.toArrow()
    right = con.sql(sql).to_arrow_table()
    assert left.column_names == right.column_names
    a, b = _rows(left), _rows(right)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b, (sorted(set(a) - set(b))[:3], sorted(set(b) - set(a))[:3])
    return len(a)
