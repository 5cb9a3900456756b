"""Distribution tails and quantiles as vectorised Column functions.

They are Arrow-batched pandas UDFs meant for aggregated rows (one per group or
per model), where the row count is small; the heavy work stays in the Spark
aggregations that produce those rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from . import distributions as D


def _series(values) -> pd.Series:
    return pd.Series(values, dtype="float64")


@pandas_udf(DoubleType())
def _t_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    return _series(D.t_two_sided_p(t.to_numpy(float), df.to_numpy(float)))


@pandas_udf(DoubleType())
def _t_upper(t: pd.Series, df: pd.Series) -> pd.Series:
    return _series(D.t_sf(t.to_numpy(float), df.to_numpy(float)))


@pandas_udf(DoubleType())
def _t_quantile(p: pd.Series, df: pd.Series) -> pd.Series:
    return _series(D.t_ppf(p.to_numpy(float), df.to_numpy(float)))


@pandas_udf(DoubleType())
def _f_upper(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _series(D.f_sf(f.to_numpy(float), d1.to_numpy(float), d2.to_numpy(float)))


@pandas_udf(DoubleType())
def _chi2_upper(x: pd.Series, k: pd.Series) -> pd.Series:
    return _series(D.chi2_sf(x.to_numpy(float), k.to_numpy(float)))


@pandas_udf(DoubleType())
def _norm_two_sided(z: pd.Series) -> pd.Series:
    return _series(D.norm_two_sided_p(z.to_numpy(float)))


@pandas_udf(DoubleType())
def _norm_upper(z: pd.Series) -> pd.Series:
    return _series(D.norm_sf(z.to_numpy(float)))


@pandas_udf(DoubleType())
def _norm_quantile(p: pd.Series) -> pd.Series:
    return _series(D.norm_ppf(p.to_numpy(float)))


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def _d(x) -> Column:
    return _c(x).cast("double")


def t_two_sided_p(t, df) -> Column:
    """2 P(T_df > |t|); null when t or df is null."""
    return F.when(_c(t).isNotNull() & _c(df).isNotNull(), _t_two_sided(_d(t), _d(df)))


def t_upper_p(t, df) -> Column:
    """P(T_df > t)."""
    return F.when(_c(t).isNotNull() & _c(df).isNotNull(), _t_upper(_d(t), _d(df)))


def t_quantile(p, df) -> Column:
    """Quantile of Student t with df degrees of freedom."""
    return F.when(_c(df).isNotNull() & (_c(df) > 0), _t_quantile(_d(p), _d(df)))


def f_upper_p(f, d1, d2) -> Column:
    """P(F_{d1,d2} > f)."""
    return F.when(_c(f).isNotNull() & _c(d1).isNotNull() & _c(d2).isNotNull(),
                  _f_upper(_d(f), _d(d1), _d(d2)))


def chi2_upper_p(x, k) -> Column:
    """Upper tail of chi-square with k degrees of freedom."""
    return F.when(_c(x).isNotNull() & _c(k).isNotNull(), _chi2_upper(_d(x), _d(k)))


def norm_two_sided_p(z) -> Column:
    return F.when(_c(z).isNotNull(), _norm_two_sided(_d(z)))


def norm_upper_p(z) -> Column:
    return F.when(_c(z).isNotNull(), _norm_upper(_d(z)))


def norm_quantile(p) -> Column:
    return F.when(_c(p).isNotNull(), _norm_quantile(_d(p)))
