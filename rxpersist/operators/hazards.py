"""Proportional hazards regression on aggregated follow-up.

The patient table is reduced to counts per distinct time, outcome and combination of the
terms, which the time resolution bounds whatever the number of patients.  One grouped step
then maximises the partial likelihood by Newton's method, with Efron's treatment of tied
event times.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpersist.functions.stats import normal_quantile

RATIO_SCHEMA = ("term string, coef double, std_err double, hazard_ratio double, lower double, upper double, "
                "p_value double, n bigint, events bigint")
MAX_TERMS = 4


def unbounded(x: np.ndarray, died: np.ndarray, at_risk: np.ndarray) -> bool:
    """Whether the partial likelihood lacks a unique finite maximum.

    ``x`` holds the distinct term combinations; ``died`` and ``at_risk`` say, per event time, which
    of them had events and which were at risk.  The maximum is missing exactly if some direction
    never ranks anyone at risk above those with an event.  Such directions form a cone, and it is
    enough to try its possible edges: the directions orthogonal to all but one dimension of the
    differences.
    """
    pairs = np.argwhere((died[:, :, None] & at_risk[:, None, :]).any(axis=0))
    rises = np.unique(x[pairs[:, 1]] - x[pairs[:, 0]], axis=0) if len(pairs) else np.zeros((1, x.shape[1]))
    if np.linalg.matrix_rank(rises) < x.shape[1]:
        return True
    for rows in combinations(rises[np.any(rises != 0, axis=1)], x.shape[1] - 1):
        edge = np.linalg.svd(np.reshape(rows, (-1, x.shape[1])))[2][-1] if rows else np.ones(1)
        along = rises @ edge
        if np.all(along <= 1e-9) or np.all(along >= -1e-9):
            return True
    return False


def partial_likelihood(beta: np.ndarray, x: np.ndarray, died: np.ndarray, at_risk: np.ndarray):
    """Log partial likelihood, its gradient and the observed information, with Efron's ties.

    ``died`` and ``at_risk`` count persons per event time and term combination.  The d tied events
    of a time leave the risk set one after the other, each carrying an equal share of the rest.
    """
    weight = np.exp(x @ beta)
    value, slope, curve = float((died @ (x @ beta)).sum()), (died @ x).sum(axis=0), np.zeros((len(beta), len(beta)))
    for d, r in zip(died, at_risk):
        count = int(d.sum())
        for start in range(0, count, 1 << 16):
            share = np.arange(start, min(count, start + (1 << 16)))[:, None] / count
            mass = weight * (r - share * d)
            total = mass.sum(axis=1)
            mean = mass @ x / total[:, None]
            value -= np.log(total).sum()
            slope = slope - mean.sum(axis=0)
            curve += (x.T * (mass / total[:, None]).sum(axis=0)) @ x - mean.T @ mean
    return value, slope, curve


def fit(x: np.ndarray, died: np.ndarray, at_risk: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and their standard errors, or None without a unique finite maximum."""
    if not died.any() or unbounded(x, died > 0, at_risk > 0):
        return None
    beta = np.zeros(x.shape[1])
    value, slope, curve = partial_likelihood(beta, x, died, at_risk)
    for _ in range(100):
        step = np.linalg.solve(curve, slope)
        while True:
            tried = partial_likelihood(beta + step, x, died, at_risk)
            if tried[0] >= value - 1e-9 * abs(value) or np.abs(step).max() < 1e-12:
                break
            step = step / 2
        beta, (value, slope, curve) = beta + step, tried
        if np.abs(step).max() < 1e-10:
            break
    return beta, np.sqrt(np.diag(np.linalg.inv(curve)))


def ratio_rows(counts: pd.DataFrame, terms: list[str], level: float) -> pd.DataFrame:
    """One row per term from counts per time, outcome and term combination."""
    columns = [f"x{i}" for i in range(len(terms))]
    counts = counts[counts["n"] > 0]
    n, events = int(counts["n"].sum()), int(counts.loc[counts["event"] == 1, "n"].sum())
    fitted = None
    if events:
        x, which = np.unique(counts[columns].to_numpy(float), axis=0, return_inverse=True)
        times, when = np.unique(counts["time"].to_numpy(), return_inverse=True)
        everyone, died = np.zeros((len(times), len(x))), np.zeros((len(times), len(x)))
        np.add.at(everyone, (when, which.ravel()), counts["n"])
        np.add.at(died, (when, which.ravel()), counts["n"].where(counts["event"] == 1, 0))
        at_risk = everyone[::-1].cumsum(axis=0)[::-1]
        held = died.any(axis=1)
        fitted = fit(x, died[held], at_risk[held])
    z, rows = normal_quantile(level), []
    for i, term in enumerate(terms):
        found = [None] * 6
        if fitted:
            b, se = float(fitted[0][i]), float(fitted[1][i])
            found = [b, se, math.exp(b), math.exp(b - z * se), math.exp(b + z * se), math.erfc(abs(b / se) / math.sqrt(2))]
        rows.append([term, *found, n, events])
    return pd.DataFrame(rows, columns=[f.split()[0] for f in RATIO_SCHEMA.split(", ")])


def hazard_ratios(df: DataFrame, terms: Mapping[str, Column], time: str = "time_months", event: str = "disc",
                  level: float = 0.95) -> DataFrame:
    """Hazard ratio of each term, all in one model: one row per term, always.

    ``terms`` names up to four conditions, true or false.  Rows with a NULL condition or time are left
    out.  Without a unique finite maximum (no events, a group without events, terms that
    repeat each other) the estimates are NULL.
    """
    if not 1 <= len(terms) <= MAX_TERMS:
        raise ValueError(f"between 1 and {MAX_TERMS} terms are possible, got {len(terms)}")
    names = list(terms)
    columns = [c.cast("int").alias(f"x{i}") for i, c in enumerate(terms.values())]
    rows = df.select(F.col(time).cast("double").alias("time"), (F.col(event) == 1).cast("int").alias("event"), *columns)
    counts = rows.dropna().groupBy(*rows.columns).agg(F.count("*").alias("n"))
    # An empty input still has one (empty) group, and so its rows.
    anchor = df.sparkSession.range(1).select(F.lit(0.0).alias("time"), *[F.lit(0).alias(c) for c in rows.columns[1:]],
                                             F.lit(0).cast("bigint").alias("n"))
    one_model = counts.unionByName(anchor).withColumn("model", F.lit(1)).groupBy("model")
    return one_model.applyInPandas(lambda part: ratio_rows(part, names, level), RATIO_SCHEMA)
