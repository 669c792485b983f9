"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return v


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif not isinstance(v, (str, bytes)) and v is not None:
                try:
                    if pd.isna(v):
                        v = None
                except (TypeError, ValueError):
                    pass
            vals.append(_norm_value(v))
        out.append(tuple(vals))
    return out


def rows_of_spark(df, columns: list[str]) -> list[tuple]:
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(_norm_value(r[c]) for c in columns))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def assert_same_rows(spark_df, sql: str, sf_dir: str, columns: list[str] | None = None,
                     rel_tol: float = 1e-9):
    """Multiset equality of the Spark result and the DuckDB result (floats within tolerance)."""
    columns = columns or spark_df.columns
    con = duck(sf_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    expected = [tuple(_norm_value(r[i]) for i in idx) for r in cur.fetchall()]
    got = rows_of_spark(spark_df, columns)
    assert len(got) == len(expected), f"row count {len(got)} != oracle {len(expected)}"
    got_s = sorted(got, key=_key)
    exp_s = sorted(expected, key=_key)
    for i, (g, e) in enumerate(zip(got_s, exp_s)):
        for c, a, b in zip(columns, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"row {i} col {c}: {a!r} != {b!r}\n{g}\n{e}"
                else:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), \
                        f"row {i} col {c}: {a!r} != {b!r}\n{g}\n{e}"
            else:
                assert a == b, f"row {i} col {c}: {a!r} != {b!r}\n{g}\n{e}"
