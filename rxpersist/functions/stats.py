"""Chi-square tail probabilities and p-value labels.

Spark SQL has no ``erfc`` or incomplete gamma function, so the upper tail is
computed in a vectorised pandas UDF.  It is applied to test results -- one row
per analysis -- never to patient rows.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_quantile(level: float) -> float:
    """Two-sided normal quantile for a confidence level (0.95 -> 1.959964)."""
    if not 0.0 < level < 1.0:
        raise ValueError(f"confidence level must be in (0, 1), got {level!r}")
    return NormalDist().inv_cdf(0.5 + level / 2.0)


def chisq_upper_tail(chisq: float | None, df: int | None) -> float | None:
    """P(X >= chisq) for X chi-square with ``df`` degrees of freedom.

    With ``a = df / 2`` and ``x = chisq / 2`` this is the regularised upper
    incomplete gamma Q(a, x), reached from Q(1/2, x) = erfc(sqrt(x)) or
    Q(1, x) = exp(-x) by the recurrence Q(a + 1) = Q(a) + x^a e^-x / Gamma(a + 1).
    """
    if chisq is None or df is None or (isinstance(chisq, float) and math.isnan(chisq)):
        return None
    df = int(df)
    if df <= 0:
        return None
    if chisq <= 0:
        return 1.0
    x = chisq / 2.0
    if df % 2 == 1:
        a, q = 0.5, math.erfc(math.sqrt(x))
    else:
        a, q = 1.0, math.exp(-x)
    target = df / 2.0
    log_x = math.log(x)
    while a < target - 1e-9:
        q += math.exp(a * log_x - x - math.lgamma(a + 1.0))
        a += 1.0
    return min(1.0, q)


def p_label(p: float | None) -> str | None:
    """'p < 0.0001' below 1e-4, else 'p = ' and two significant digits."""
    if p is None or (isinstance(p, float) and math.isnan(p)):
        return None
    if p < 1e-4:
        return "p < 0.0001"
    return "p = " + ("%.2g" % p)


@F.pandas_udf(T.DoubleType())
def _pvalue_udf(chisq: pd.Series, df: pd.Series) -> pd.Series:
    out = [
        chisq_upper_tail(None if pd.isna(c) else float(c), None if pd.isna(d) else int(d))
        for c, d in zip(chisq, df)
    ]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.StringType())
def _label_udf(p: pd.Series) -> pd.Series:
    return pd.Series([p_label(None if pd.isna(v) else float(v)) for v in p], dtype="object")


def chisq_pvalue(chisq: Column, df: Column) -> Column:
    return _pvalue_udf(chisq.cast("double"), df.cast("int"))


def pvalue_label(p: Column) -> Column:
    return _label_udf(p.cast("double"))
