"""Log-rank tests comparing Kaplan-Meier curves.

Input is an event table (``group`` columns identify one analysis, ``strata``
one curve within it).  For every analysis the pooled event times are
crossed with its strata -- k curves x at most a few hundred times -- so each
stratum has an at-risk count at every pooled event time, including times
where it has no row.  Observed and expected counts are aggregations over
that grid.  For the k-group test, one grouped NumPy step per analysis forms
the k x k variance matrix from the grid rows and solves it; its input is
k x distinct event times rows, bounded by the time resolution.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxpersist.functions.stats import chisq_pvalue, chisq_upper_tail, p_label, pvalue_label


def _grid(events: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per analysis, stratum and pooled event time: d_g, n_g, pooled d and n."""
    group = list(group)
    pooled = (events.groupBy(*group, "time").agg(F.sum("n_event").alias("d"))
              .where(F.col("d") > 0))
    strata = events.select(*group, "strata").distinct()
    # One zero-count row per stratum and pooled time, so the reverse running
    # sum gives each stratum's at-risk count at every pooled time.
    zeros = (strata.join(pooled.select(*group, "time"), on=group)
             .withColumn("n_event", F.lit(0).cast("long")).withColumn("cnt", F.lit(0).cast("long")))
    rows = events.select(*group, "strata", "time", "n_event",
                         (F.col("n_event") + F.col("n_censor")).alias("cnt"))
    merged = (rows.unionByName(zeros)
              .groupBy(*group, "strata", "time")
              .agg(F.sum("n_event").alias("d_g"), F.sum("cnt").alias("cnt")))
    back = (Window.partitionBy(*group, "strata").orderBy(F.col("time").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_risk = merged.withColumn("n_g", F.sum("cnt").over(back))
    at_times = with_risk.join(pooled, on=[*group, "time"])
    total = Window.partitionBy(*group, "time")
    return at_times.withColumn("n", F.sum("n_g").over(total)).select(
        *group, "strata", "time",
        F.col("d_g").cast("double").alias("d_g"), F.col("n_g").cast("double").alias("n_g"),
        F.col("d").cast("double").alias("d"), F.col("n").cast("double").alias("n"))


def logrank_expected(events: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Observed and expected events per stratum under equal survival.

    ``expected = sum over pooled event times of d * n_g / n``; the totals of
    observed and expected agree.  ``n`` is the stratum size.
    """
    group = list(group)
    events, keys = _one_analysis(events, group)
    grid = _grid(events, keys)
    oe = grid.groupBy(*keys, "strata").agg(
        F.sum("d_g").alias("observed"),
        F.sum(F.col("d") * F.col("n_g") / F.col("n")).alias("expected"))
    sizes = events.groupBy(*keys, "strata").agg(
        F.sum(F.col("n_event") + F.col("n_censor")).cast("long").alias("n"))
    return (sizes.join(oe, on=[*keys, "strata"], how="left")
            .select(*group, "strata", "n",
                    F.coalesce(F.col("observed"), F.lit(0.0)).alias("observed"),
                    F.coalesce(F.col("expected"), F.lit(0.0)).alias("expected")))


def _one_analysis(events: DataFrame, group: list[str]):
    """Without group columns, treat the whole table as one analysis."""
    if group:
        return events, group
    return events.withColumn("_analysis", F.lit(1)), ["_analysis"]


def _one_row(result: DataFrame, group: list[str], fields: list[str], defaults: dict) -> DataFrame:
    """Drop the helper column and return exactly one row, even for no input."""
    if group != ["_analysis"]:
        return result
    spark = result.sparkSession
    anchor = spark.createDataFrame([(1,)], "_analysis int")
    joined = anchor.join(result, on="_analysis", how="left")
    return joined.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults
                           else F.col(c) for c in fields])


def logrank_two_sample(events: DataFrame, group: Sequence[str] = (), first: str = "drug=A",
                       second: str = "drug=B") -> DataFrame:
    """Two-curve log-rank chi-square ``(O - E)^2 / V`` for ``first``, 1 df.

    NULL when either curve is missing or there are no events.
    """
    events, keys = _one_analysis(events, list(group))
    pair = events.where(F.col("strata").isin(first, second))
    grid = _grid(pair, keys)
    n, d, n_g = F.col("n"), F.col("d"), F.col("n_g")
    stats = grid.where(F.col("strata") == first).groupBy(*keys).agg(
        F.sum("d_g").alias("o"),
        F.sum(d * n_g / n).alias("e"),
        F.sum(F.when(n > 1, d * (n - d) / (n - 1) * (n_g / n) * (1 - n_g / n)).otherwise(0.0)).alias("v"))
    present = events.select(*keys).distinct().join(
        pair.groupBy(*keys).agg(F.countDistinct("strata").alias("k")), on=keys, how="left")
    chisq = F.when((F.col("k") == 2) & (F.col("v") > 0), (F.col("o") - F.col("e")) ** 2 / F.col("v"))
    result = present.join(stats, on=keys, how="left").select(
        *keys, chisq.alias("chisq"), F.lit(1).alias("df"))
    return _one_row(result, keys, ["chisq", "df"], {"df": 1})


_TEST_FIELDS = [T.StructField("chisq", T.DoubleType()), T.StructField("df", T.IntegerType())]
_P_FIELDS = [T.StructField("p_value", T.DoubleType()), T.StructField("p_label", T.StringType())]


def _solve(frame: pd.DataFrame, group: list[str], pvalue: bool = False) -> pd.DataFrame:
    """The k-group statistic of one analysis from its grid rows.

    ``frame`` holds one row per stratum and pooled event time (``d_g``,
    ``n_g``, pooled ``d`` and ``n``), at most k x distinct times rows.
    ``V = sum_t c_t (diag(p_t) - p_t p_t')`` with ``p_t = n_g / n`` and
    ``c_t = d (n - d) / (n - 1)`` over times with ``n > 1``; strata with no
    expected events are left out and the first remaining one is dropped.
    """
    out = {c: frame[c].iloc[0] for c in group}
    at = frame.pivot(index="time", columns="strata", values="n_g").fillna(0.0).sort_index()
    pooled = frame.groupby("time")[["d", "n"]].first().loc[at.index]
    observed = frame.groupby("strata")["d_g"].sum()
    share = at.to_numpy() / pooled["n"].to_numpy()[:, None]
    expected = pd.Series((share * pooled["d"].to_numpy()[:, None]).sum(axis=0), index=at.columns)
    used = [s for s in sorted(at.columns) if expected[s] > 0]
    k = len(used)
    chisq = None
    if k >= 2:
        keep = used[1:]
        cols = [at.columns.get_loc(s) for s in keep]
        d, n = pooled["d"].to_numpy(), pooled["n"].to_numpy()
        c = np.where(n > 1, d * (n - d) / np.where(n > 1, n - 1, 1.0), 0.0)
        p = share[:, cols]
        v = np.diag((c[:, None] * p).sum(axis=0)) - (p * c[:, None]).T @ p
        z = np.array([observed[s] - expected[s] for s in keep])
        if np.linalg.cond(v) < 1.0 / np.finfo(float).eps:
            chisq = float(z @ np.linalg.solve(v, z))
    out["chisq"] = chisq
    out["df"] = max(k - 1, 0)
    if pvalue:
        out["p_value"] = chisq_upper_tail(chisq, out["df"])
        out["p_label"] = p_label(out["p_value"])
    return pd.DataFrame([out])


def logrank_k_sample(events: DataFrame, group: Sequence[str] = (), pvalue: bool = False) -> DataFrame:
    """One log-rank test across all curves of each analysis (k - 1 df).

    Curves with no expected events are left out; NULL chisq for fewer than
    two remaining curves, no events or a singular variance matrix.  This
    compares k groups; it is not a stratified (adjusted) test.  With
    ``pvalue`` the same grouped step also adds ``p_value`` and ``p_label``.

    Spark builds the grid (each stratum's events and at-risk count at every
    pooled event time); one grouped step per analysis then forms the k x k
    variance matrix and solves it.  A group holds k x distinct-times rows,
    bounded by the time resolution, whatever the number of patients.
    """
    events, keys = _one_analysis(events, list(group))
    grid = _grid(events, keys).select(*keys, "strata", "time", "d_g", "n_g", "d", "n")
    key_fields = [f for f in grid.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + _TEST_FIELDS + (_P_FIELDS if pvalue else []))
    solved = grid.groupBy(*keys).applyInPandas(lambda pdf: _solve(pdf, keys, pvalue), schema)
    extra = ["p_value", "p_label"] if pvalue else []
    result = (events.select(*keys).distinct().join(solved, on=keys, how="left")
              .select(*keys, "chisq", F.coalesce(F.col("df"), F.lit(0)).alias("df"), *extra))
    return _one_row(result, keys, ["chisq", "df", *extra], {"df": 0})


def with_pvalue(tests: DataFrame) -> DataFrame:
    """Add the chi-square upper-tail p-value and its display label."""
    p = tests.withColumn("p_value", chisq_pvalue(F.col("chisq"), F.col("df")))
    return p.withColumn("p_label", pvalue_label(F.col("p_value")))
