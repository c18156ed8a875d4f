"""Kaplan-Meier estimation on Spark.

All functions are generic: ``by`` names the columns that identify one curve
(for example ``["strata"]`` or ``["scenario_id", "strata"]``), ``time`` and
``event`` name the outcome.  The patient-level table is reduced once, by an
aggregation with a map-side partial step, to an *event table* with one row
per curve and distinct time; every later window runs on that table.  With
follow-up rounded to 0.1 month over a five-year study a curve has at most a
few hundred rows, whatever the number of patients, so windows partitioned by
curve stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxpersist.functions.stats import normal_quantile

CURVE_COLUMNS = ["time", "n_risk", "n_event", "n_censor", "surv", "std_err", "lower", "upper", "cumhaz"]


def event_counts(df: DataFrame, by: Sequence[str], time: str = "time_months", event: str = "disc",
                 weight: str | None = None) -> DataFrame:
    """Events and censorings per curve and observed time (censor-only times included).

    Rows with a NULL curve key or time are left out.  ``weight`` names a count
    column when ``df`` is already aggregated.
    """
    w = F.col(weight) if weight else F.lit(1)
    kept = df
    for c in [*by, time]:
        kept = kept.where(F.col(c).isNotNull())
    return kept.groupBy(*by, F.col(time).cast("double").alias("time")).agg(
        F.sum(F.when(F.col(event) == 1, w).otherwise(0)).cast("long").alias("n_event"),
        F.sum(F.when(F.col(event) == 1, 0).otherwise(w)).cast("long").alias("n_censor"),
    )


def with_at_risk(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``n_risk``: rows of the curve with time >= t (a reverse running sum)."""
    w = (Window.partitionBy(*by).orderBy(F.col("time").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn("n_risk", F.sum(F.col("n_event") + F.col("n_censor")).over(w).cast("long"))


def event_table(df: DataFrame, by: Sequence[str], time: str = "time_months", event: str = "disc",
                weight: str | None = None) -> DataFrame:
    """Per curve and distinct time: ``n_risk``, ``n_event``, ``n_censor``."""
    table = with_at_risk(event_counts(df, by, time, event, weight), by)
    return table.select(*by, "time", "n_risk", "n_event", "n_censor")


def _cumulative(by: Sequence[str]):
    return Window.partitionBy(*by).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def km_curve(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Kaplan-Meier survival and Nelson-Aalen cumulative hazard.

    ``surv`` is the running product of ``1 - d / n`` (a product, not
    ``exp(sum(log))``, so a curve that reaches 0 stays at 0) and ``cumhaz``
    the running sum of ``d / n``.
    """
    cum = _cumulative(by)
    d = F.col("n_event").cast("double")
    n = F.col("n_risk").cast("double")
    return (events
            .withColumn("surv", F.product(F.lit(1.0) - d / n).over(cum))
            .withColumn("cumhaz", F.sum(d / n).over(cum)))


def km_confidence(events: DataFrame, by: Sequence[str], level: float = 0.95) -> DataFrame:
    """Kaplan-Meier curve with Greenwood error and a log-scale band.

    ``std_err`` is the Greenwood error of ``log(surv)``:
    ``sqrt(sum d / (n (n - d)))``.  The band is ``surv * exp(+-z * std_err)``
    with the upper limit capped at 1.  Where ``surv`` is 0 the error and both
    limits are NULL.
    """
    z = normal_quantile(level)
    curve = km_curve(events, by)
    d = F.col("n_event").cast("double")
    n = F.col("n_risk").cast("double")
    greenwood = F.sum(F.try_divide(d, n * (n - d))).over(_cumulative(by))
    alive = F.col("surv") > 0
    return (curve
            .withColumn("std_err", F.when(alive, F.sqrt(greenwood)))
            .withColumn("lower", F.when(alive, F.col("surv") * F.exp(-z * F.col("std_err"))))
            .withColumn("upper", F.when(alive, F.least(F.lit(1.0), F.col("surv") * F.exp(z * F.col("std_err")))))
            .select(*by, *CURVE_COLUMNS))


def default_breaks(step: float = 6.0, last: float = 60.0) -> list[float]:
    n = int(round(last / step))
    return [float(i * step) for i in range(n + 1)]


def _grid_values(values: Sequence[float]) -> list[float]:
    out = sorted({float(v) for v in values})
    if not out:
        raise ValueError("at least one break is required")
    return out


def _literal_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def risk_table(events: DataFrame, by: Sequence[str], breaks: Sequence[float] | None = None) -> DataFrame:
    """Number at risk per curve at each break: rows with time >= break.

    Every curve gets every break, with 0 after its last observation.  Each
    event-table row emits the breaks it still counts at (those <= its time)
    and a partial aggregation sums them, so no join is needed; the breaks
    are a short caller-given list held as a literal array.
    """
    grid = _literal_array(_grid_values(breaks if breaks is not None else default_breaks()))
    cnt = F.col("n_event") + F.col("n_censor")
    covered = events.select(*by, cnt.alias("cnt"),
                            F.explode(F.filter(grid, lambda b: b <= F.col("time"))).alias("break"))
    at = covered.groupBy(*by, "break").agg(F.sum("cnt").alias("at_risk"))
    full = events.select(*by).distinct().select(*by, F.explode(grid).alias("break"))
    return (full.join(at, on=[*by, "break"], how="left")
            .select(*by, F.col("break").alias("time"),
                    F.coalesce(F.col("at_risk"), F.lit(0)).cast("long").alias("n_risk")))


def censor_marks(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Curve points where follow-up was censored."""
    return curve.where(F.col("n_censor") > 0).select(*by, "time", "surv", "n_censor")


def km_steps(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """The step function from the origin: one row per step with its end.

    Each curve starts with an origin row at time 0 where survival and both
    limits are 1; it sorts before a real row at time 0.  ``time_next`` is the
    next row's time, NULL for the last row.
    """
    origin = (curve.select(*by).distinct()
              .withColumn("time", F.lit(0.0)).withColumn("surv", F.lit(1.0))
              .withColumn("lower", F.lit(1.0)).withColumn("upper", F.lit(1.0))
              .withColumn("_origin", F.lit(0)))
    rows = curve.select(*by, "time", "surv", "lower", "upper").withColumn("_origin", F.lit(1))
    both = origin.unionByName(rows)
    w = Window.partitionBy(*by).orderBy("time", "_origin")
    return (both
            .withColumn("seq", (F.row_number().over(w) - 1).cast("long"))
            .withColumn("time_next", F.lead("time").over(w))
            .select(*by, "seq", "time", "time_next", "surv", "lower", "upper"))


def stratum_summary(df: DataFrame, by: Sequence[str], time: str = "time_months", event: str = "disc") -> DataFrame:
    """Size, events, censored and mean follow-up per curve (NULL keys left out)."""
    kept = df
    for c in [*by, time]:
        kept = kept.where(F.col(c).isNotNull())
    return kept.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum(F.when(F.col(event) == 1, 1).otherwise(0)).cast("long").alias("events"),
        F.sum(F.when(F.col(event) == 1, 0).otherwise(1)).cast("long").alias("censored"),
        F.avg(F.col(time).cast("double")).alias("mean_months"),
    )


def median_survival(curve: DataFrame, by: Sequence[str], column: str = "median_months") -> DataFrame:
    """Median time per curve: the first time with ``surv <= 0.5``.

    When the curve sits at exactly 0.5 over an interval the median is the
    midpoint of that time and the next curve time.  Curves that never reach
    0.5 get NULL.
    """
    w = Window.partitionBy(*by).orderBy("time")
    marked = curve.withColumn("_next", F.lead("time").over(w))
    eps = 1e-12
    hit = marked.where(F.col("surv") <= 0.5 + eps)
    first = hit.groupBy(*by).agg(F.min_by(F.struct("time", "_next", "surv"), F.col("time")).alias("h"))
    value = (F.when((F.abs(F.col("h.surv") - 0.5) <= eps) & F.col("h._next").isNotNull(),
                    (F.col("h.time") + F.col("h._next")) / 2.0)
             .otherwise(F.col("h.time")))
    found = first.select(*by, value.alias(column))
    return curve.select(*by).distinct().join(found, on=list(by), how="left")


def at_horizons(curve: DataFrame, by: Sequence[str], horizons: Sequence[float]) -> DataFrame:
    """Survival, band and number at risk per curve at fixed follow-up horizons.

    At horizon ``h`` the values are those of the last curve row with
    ``time <= h`` (1, 1, 1 before the first row); ``n_risk`` counts rows with
    time >= h.  Each curve row emits the horizons it reaches or precedes, and
    two aggregations per curve and horizon pick the values; the horizons are
    a short literal array.
    """
    grid = _literal_array(_grid_values(horizons))
    past = (curve.select(*by, "time", "surv", "lower", "upper",
                         F.explode(F.filter(grid, lambda h: h >= F.col("time"))).alias("horizon"))
            .groupBy(*by, "horizon")
            .agg(F.max_by(F.struct("surv", "lower", "upper"), F.col("time")).alias("p")))
    ahead = (curve.select(*by, (F.col("n_event") + F.col("n_censor")).alias("cnt"),
                          F.explode(F.filter(grid, lambda h: h <= F.col("time"))).alias("horizon"))
             .groupBy(*by, "horizon").agg(F.sum("cnt").alias("n_risk")))
    curves = curve.select(*by).distinct().select(*by, F.explode(grid).alias("horizon"))
    return (curves.join(past, on=[*by, "horizon"], how="left")
            .join(ahead, on=[*by, "horizon"], how="left")
            .select(*by, "horizon",
                    F.coalesce(F.col("n_risk"), F.lit(0)).cast("long").alias("n_risk"),
                    F.when(F.col("p").isNull(), F.lit(1.0)).otherwise(F.col("p.surv")).alias("surv"),
                    F.when(F.col("p").isNull(), F.lit(1.0)).otherwise(F.col("p.lower")).alias("lower"),
                    F.when(F.col("p").isNull(), F.lit(1.0)).otherwise(F.col("p.upper")).alias("upper")))


def approx_quartiles(df: DataFrame, by: Sequence[str], time: str = "time_months",
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of follow-up per curve.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error about ``1 / accuracy``) with a map-side partial step, so it does not
    gather a group's rows in one task.
    """
    kept = df
    for c in [*by, time]:
        kept = kept.where(F.col(c).isNotNull())
    q = F.percentile_approx(F.col(time).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return kept.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q")).select(
        *by, "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
