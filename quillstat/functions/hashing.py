"""Seeded, partition-independent pseudo-random numbers from row ids.

u(seed, id) = first 8 hex digits of md5("<seed>:<id>") read as an unsigned
integer and divided by 2^32. Spark and DuckDB compute it alike, so splits,
folds and samples are reproducible across engines and partitionings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(id_col, seed) -> Column:
    """Uniform in [0, 1) determined by (seed, id) only."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat(F.lit(f"{seed}:"), ident.cast("string"))
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("double") / F.lit(4294967296.0)


def seeded_uniform_sql(id_sql: str, seed) -> str:
    """The same number in DuckDB SQL."""
    return (f"(('0x' || substr(md5('{seed}:' || CAST({id_sql} AS VARCHAR)), 1, 8))::UBIGINT"
            f" / 4294967296.0)")
