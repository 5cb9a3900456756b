"""Projections, filters and cleaning: header repair, text normalisation,
missing-value codes, recoding, ordinal and one-hot encoding, row validation.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_name(name: str) -> str:
    """Remove every blank, tab, CR and LF from a column name."""
    return re.sub(r"[ \t\r\n]", "", name)


def clean_column_names(df: DataFrame, renamer=clean_name) -> DataFrame:
    """Rename all columns with `renamer` (by default strip blanks and line breaks)."""
    return df.toDF(*[renamer(c) for c in df.columns])


def normalise_text(col: Column) -> Column:
    """Trimmed and lower-cased text; null stays null."""
    return F.lower(F.trim(col))


def ordinal_code(col: Column, levels: list[str]) -> Column:
    """1..k for the ordered levels, null for anything else."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), col), F.lit(0)).cast("int")


def sentinel_to_null(df: DataFrame, cols: list[str], codes: list) -> DataFrame:
    """Missing-value codes become NULL in the given columns."""
    return df.withColumns({c: F.when(~F.col(c).isin(*codes), F.col(c)) for c in cols})


def recode(col: Column, mapping: dict, default=None) -> Column:
    """Map codes to labels; unmapped values become `default` (null by default)."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(col == F.lit(k), F.lit(v)) if expr is None else expr.when(col == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def validate_rows(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Add `failed_rules` (names of rules whose condition is not true, in order) and `valid`.

    Each rule is (name, condition that a good row satisfies); a null condition
    counts as failed. Rules are checked independently per row, with no shuffle.
    """
    failed = F.filter(F.array(*[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    return df.withColumn("failed_rules", failed).withColumn("valid", F.size("failed_rules") == 0)


def write_validated(checked: DataFrame, output_dir: str) -> tuple[str, str]:
    """Write valid rows to `<dir>/clean` and failed rows with their rule names to `<dir>/quarantine`."""
    clean = os.path.join(output_dir, "clean")
    quarantine = os.path.join(output_dir, "quarantine")
    checked.where("valid").drop("failed_rules", "valid").write.mode("overwrite").parquet(clean)
    checked.where("NOT valid").drop("valid").write.mode("overwrite").parquet(quarantine)
    return clean, quarantine


def distinct_levels(df: DataFrame, col: str, max_levels: int = 10000) -> list:
    """Sorted distinct non-null values of a column; the count is checked before collecting."""
    rows = (df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)
            .limit(max_levels + 1).collect())
    if len(rows) > max_levels:
        raise ValueError(f"{col} has more than {max_levels} levels")
    return [r[0] for r in rows]


def one_hot_long(df: DataFrame, id_col: str, cols: list[str], drop_first: bool = True,
                 max_levels: int = 10000) -> DataFrame:
    """0/1 indicators per sorted level (code-point order), in long form.

    Levels come from the whole table (one distinct job per column, bounded by
    `max_levels`); with drop_first the first level is the reference and gets
    no indicator. The indicator is null where the value is null.
    """
    items = []
    for c in cols:
        levels = distinct_levels(df, c, max_levels)
        levels = sorted(levels, key=lambda s: [ord(ch) for ch in str(s)])
        if drop_first:
            levels = levels[1:]
        for lv in levels:
            items.append(F.struct(F.lit(c).alias("column_name"), F.lit(str(lv)).alias("level"),
                                  F.when(F.col(c).isNotNull(), (F.col(c) == F.lit(lv)).cast("int"))
                                  .alias("indicator")))
    if not items:
        return df.sparkSession.createDataFrame([], f"{id_col} bigint, column_name string, level string, indicator int")
    return df.select(id_col, F.explode(F.array(*items)).alias("x")).select(id_col, "x.*")


def indicator_columns(df: DataFrame, col: str, levels: list, prefix: str | None = None,
                      reference=None) -> tuple[DataFrame, list[str], list[str]]:
    """Treatment-contrast indicators against `reference` (default the first level).

    Returns the frame with the new columns, their (safe) column names and their
    display names `col[level]`.
    """
    prefix = prefix or col
    ref = levels[0] if reference is None else reference
    names, labels = [], []
    for lv in levels:
        if lv == ref:
            continue
        safe = f"{prefix}__{lv}"
        df = df.withColumn(safe, (F.col(col) == F.lit(lv)).cast("double"))
        names.append(safe)
        labels.append(f"{col}[{lv}]")
    return df, names, labels
