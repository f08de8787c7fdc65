"""Compare a job's DataFrame with its DuckDB reference SQL over the same Parquet files."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str, digits: int = 6):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(x, digits) for x in r) for r in res.fetchall()), key=_key)


def reference_sql(modules) -> dict[str, tuple[object, str]]:
    """``NAME_SQL`` constants of the plan modules, keyed by the job name they check."""
    out = {}
    for mod in modules:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                out[attr[:-4].lower()] = (mod, getattr(mod, attr))
    return out
