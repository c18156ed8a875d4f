"""Bootstrap confidence limits for median persistence.

Persons are resampled with replacement, each with all their cohort rows.  A resampled curve
depends only on how often each *kind* of person is drawn, where persons whose rows have equal
drugs, times and outcomes are of one kind.  So persons are counted by kind first (a table
bounded by the time resolution), and every resample is one multinomial draw over the kinds: the
same distribution as drawing person by person, at a cost that doesn't grow with them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMITS_SCHEMA = "comparison string, estimate double, lower double, upper double"
#: Resamples are dealt to this many tasks.
PARTS = 16


def person_kinds(first: DataFrame) -> DataFrame:
    """Persons counted by the set of their cohort rows: ``rows`` and ``n``."""
    row = F.struct("drug", F.col("time_months").cast("double").alias("time"), "disc")
    return (first.where("time_months IS NOT NULL").groupBy("person_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))
            .groupBy("rows").agg(F.count("*").alias("n")))


def median_time(times: np.ndarray, events: np.ndarray, everyone: np.ndarray) -> float:
    """First time with a Kaplan-Meier share of 0.5 or less; the middle of the step where it is exactly 0.5.

    ``times`` ascend; the counts are per time.  NaN if the curve stays above.
    """
    seen = everyone > 0
    times, events, everyone = times[seen], events[seen], everyone[seen]
    at_risk = everyone[::-1].cumsum()[::-1]
    surv = np.cumprod(1 - events / at_risk) if len(times) else times
    hit = np.flatnonzero(surv <= 0.5 + 1e-12)
    if not len(hit):
        return np.nan
    at = hit[0]
    between = abs(surv[at] - 0.5) <= 1e-12 and at + 1 < len(times)
    return (times[at] + times[at + 1]) / 2 if between else times[at]


def medians(kinds: pd.DataFrame, resamples: list[int], drugs: list[str], seed: int) -> pd.DataFrame:
    """Median per drug for each resample; resample -1 is the cohort as it is."""
    kinds = kinds.assign(text=[repr([tuple(r.values()) for r in rows]) for rows in kinds["rows"]]).sort_values("text")
    count = kinds["n"].to_numpy()
    rows = [(i, r["drug"], r["time"], r["disc"]) for i, own in enumerate(kinds["rows"]) for r in own]
    kind, drug, time, disc = (np.array(c) for c in zip(*rows)) if rows else (np.empty(0, int),) * 4
    grids = {}
    for name in drugs:
        own = np.flatnonzero(drug == name)
        times, at = np.unique(time[own].astype(float), return_inverse=True)
        grids[name] = kind[own], disc[own], times, at
    out = []
    for resample in resamples:
        drawn = count if resample < 0 or not len(count) else np.random.default_rng([seed, resample]).multinomial(
            count.sum(), count / count.sum())
        found = []
        for own, ended, times, at in grids.values():
            everyone = np.bincount(at, drawn[own], len(times))
            found.append(median_time(times, np.bincount(at, drawn[own] * ended, len(times)), everyone))
        out.append([resample, *found])
    return pd.DataFrame(out, columns=["resample", "a", "b"])


def median_limits(first: DataFrame, drugs=("A", "B"), resamples: int = 1000, seed: int = 123,
                  level: float = 0.95) -> DataFrame:
    """Median persistence of two drugs and their difference, with bootstrap percentile limits.

    Always three rows.  The estimate is NULL if a median is missing; a limit is NULL if it falls among
    resamples without one.  The result depends on the seed and the cohort's content only.
    """
    if resamples < 1:
        raise ValueError(f"resamples must be at least 1, got {resamples}")
    one, two = drugs
    numbers = [-1, *range(resamples)]

    def draw(key: tuple, kinds: pd.DataFrame) -> pd.DataFrame:
        return medians(kinds[kinds["n"] > 0], numbers[key[0]::PARTS], [one, two], seed)

    kinds = person_kinds(first)
    # An empty cohort still gives one (empty) group per part, and so the three rows.
    empty = kinds.sparkSession.range(1).select(F.lit(None).cast(kinds.schema["rows"].dataType).alias("rows"), F.lit(0).cast("bigint").alias("n"))
    dealt = kinds.unionByName(empty).select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    drawn = dealt.groupBy("part").applyInPandas(draw, "resample int, a double, b double")
    values = drawn.select("resample", F.inline(F.array(*[
        F.struct(F.lit(name).alias("comparison"), value.alias("value")) for name, value in
        ((f"drug={one}", F.col("a")), (f"drug={two}", F.col("b")), (f"{two} minus {one}", F.col("b") - F.col("a")))])))
    # A missing median lies beyond every time.
    missing = F.lit(float("inf"))
    ordered = F.array_sort(F.collect_list(F.when(F.col("resample") >= 0, F.coalesce("value", missing))))
    tail = (1 - level) / 2
    at = lambda share: F.nullif(F.element_at("all", min(resamples, max(1, round(share * resamples)))), missing)
    own = F.max(F.when(F.col("resample") < 0, F.col("value")))
    return values.groupBy("comparison").agg(own.alias("estimate"), ordered.alias("all")).select(
        "comparison", "estimate", at(tail).alias("lower"), at(1 - tail).alias("upper"))
