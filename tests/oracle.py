"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
                and all(_close(x, y, rel, abs_) for x, y in zip(a, b)))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def assert_frames_match(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame,
                        rel: float = 1e-6, abs_: float = 1e-9) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    cols = list(spark_pdf.columns)

    def rows(pdf):
        out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
        return sorted(out, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else "", x if isinstance(x, (int, float)) and not isinstance(x, bool) else 0) for x in r))

    left, right = rows(spark_pdf), rows(duck_pdf)
    for a, b in zip(left, right):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel, abs_), f"column {c}: {x!r} != {y!r}\nspark row {a}\nduck row {b}"


def check_against_sql(df, sql: str, data_dir: str, rel: float = 1e-6, abs_: float = 1e-9) -> None:
    spark_pdf = df.toPandas()
    duck_pdf = duck(sql, data_dir)
    assert_frames_match(spark_pdf, duck_pdf, rel, abs_)
