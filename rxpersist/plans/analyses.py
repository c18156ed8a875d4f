"""Persistence analyses: cohorts, curves, risk tables and tests.

The central plan, ``settings_event_tables``, evaluates any number of
settings in one job:

1. daily totals are computed once and hash-partitioned by person;
2. they are crossed with the distinct grace periods (a handful of rows,
   broadcast) and episodes are built per grace period -- all windows reuse
   the person partitioning;
3. per grace period and window start, each person's first episode is found
   once; the row is tagged with the smallest window end that still contains
   it, so settings that differ only in their window end share the work;
4. the cohort is reduced to counts per grace, window, drug, sex, age group,
   follow-up time and outcome -- a table bounded by the number of settings
   and distinct times, not by the number of patients;
5. only then are the counts spread over the settings and stratum labels, and
   the Kaplan-Meier windows run per setting and curve.

A single analysis is the same plan with a one-row settings table, so a sweep
row always equals the matching single run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxpersist.functions.dates import as_date, followup_months
from rxpersist.functions.labels import GROUPING_NAMES, GROUPINGS, strata_label
from rxpersist.operators import cohort as co
from rxpersist.operators import episodes as ep
from rxpersist.operators import logrank as lr
from rxpersist.operators import survival as sv
from rxpersist.plans.settings import MAX_GRACE_COLUMNS, distinct_graces, settings_frame, small_side

CURVE_KEY = ["scenario_id", "strata"]


def prepared_daily(fills: DataFrame) -> DataFrame:
    """Daily totals, partitioned by person for the per-person steps."""
    return ep.by_person(ep.daily_totals(fills).select("person_id", "drug", "disp_date", "total_tab"))


def cohort_by_grace(fills: DataFrame, demographics: DataFrame, grace_days: int = 90,
                    window_from=co.STUDY_START, window_to=None, study_end=co.STUDY_END,
                    units_per_day: float = 2) -> DataFrame:
    """The analysis cohort for one grace period and start window."""
    grace_days = ep.validate_grace(grace_days)
    eps = ep.build_episodes(prepared_daily(fills), grace_days, units_per_day)
    return co.cohort_from_episodes(eps, demographics, window_from, window_to, study_end)


def episodes_by_grace(daily: DataFrame, graces: DataFrame, units_per_day: float = 2) -> DataFrame:
    """Episodes for every grace period of a one-column ``grace_days`` table.

    The grace periods come from a settings table (a parameter list, checked
    for size before it is read).  Up to a few dozen share one ordered pass
    over the daily rows; a longer list runs in chunks of that size whose
    results are stacked, so any number of grace periods is handled exactly.
    """
    values = distinct_graces(graces)
    if not values:
        return ep.episodes_for_graces(daily, [0], units_per_day).where(F.lit(False))
    chunks = [values[i:i + MAX_GRACE_COLUMNS] for i in range(0, len(values), MAX_GRACE_COLUMNS)]
    parts = [ep.episodes_for_graces(daily, chunk, units_per_day) for chunk in chunks]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def settings_cohort_counts(daily: DataFrame, demographics: DataFrame, settings: DataFrame,
                           units_per_day: float = 2, study_end=co.STUDY_END) -> DataFrame:
    """Cohort counts per grace, window start, window bucket, drug and demographics."""
    end = F.lit(as_date(study_end))
    eff_to = F.least(F.coalesce(F.col("window_to"), end), end)
    windows = small_side(
        settings.groupBy("grace_days", "window_from")
        .agg(F.array_sort(F.collect_set(eff_to)).alias("tos")))
    eps = episodes_by_grace(daily, settings.select("grace_days").distinct(), units_per_day)
    in_window = (eps.join(windows, on="grace_days")
                 .where((F.col("start_date") >= F.col("window_from"))
                        & (F.col("start_date") <= F.element_at("tos", -1))))
    first = co.first_episode(in_window, keys=("grace_days", "window_from"))
    bucketed = first.withColumn(
        "bucket_to", F.array_min(F.filter("tos", lambda t: t >= F.col("start_date"))))
    with_demo = bucketed.join(demographics.select("person_id", "sex", "age_group"), "person_id", "left")
    censored = with_demo.select(
        "grace_days", "window_from", "bucket_to", "drug", "sex", "age_group",
        followup_months(F.col("start_date"), F.least(F.col("end_date"), end)).alias("time_months"),
        (F.col("end_date") < end).cast("int").alias("disc"))
    return censored.groupBy(*censored.columns).agg(F.count(F.lit(1)).alias("cnt"))


def settings_event_tables(daily: DataFrame, demographics: DataFrame, settings: DataFrame,
                          units_per_day: float = 2, study_end=co.STUDY_END) -> DataFrame:
    """Event table per setting and curve: ``scenario_id, strata, time, n_risk, n_event, n_censor``."""
    counts = settings_cohort_counts(daily, demographics, settings, units_per_day, study_end)
    end = F.lit(as_date(study_end))
    scen = small_side(settings.select(
        "scenario_id", "grace_days", "window_from", "group_by",
        F.least(F.coalesce(F.col("window_to"), end), end).alias("window_to")))
    spread = counts.join(scen, on=["grace_days", "window_from"]).where(
        F.col("bucket_to") <= F.col("window_to"))
    labelled = spread.withColumn(
        "strata", strata_label(F.col("group_by"), F.col("drug"), F.col("sex"), F.col("age_group")))
    return sv.event_table(labelled, CURVE_KEY, time="time_months", event="disc", weight="cnt")


@dataclass
class Analysis:
    """Outputs of one or more analyses keyed by ``scenario_id`` and ``strata``."""

    events: DataFrame

    def curves(self, level: float = 0.95) -> DataFrame:
        return sv.km_confidence(self.events, CURVE_KEY, level)

    def risk_tables(self, breaks: Sequence[float] | None = None) -> DataFrame:
        return sv.risk_table(self.events, CURVE_KEY, breaks)

    def tests(self) -> DataFrame:
        return lr.logrank_k_sample(self.events, ["scenario_id"], pvalue=True)


def run_settings(fills: DataFrame, demographics: DataFrame, settings: DataFrame,
                 units_per_day: float = 2, study_end=co.STUDY_END) -> Analysis:
    events = settings_event_tables(prepared_daily(fills), demographics, settings, units_per_day, study_end)
    return Analysis(events)


def validate_grouping(group_by) -> str:
    """A grouping is one of none, sex, age_group."""
    if group_by not in GROUPINGS:
        raise ValueError(f"group_by must be one of {GROUPINGS}, got {group_by!r}")
    return group_by


def single_settings(spark: SparkSession, grace_days, window_from, window_to, group_by: str) -> DataFrame:
    grace_days = ep.validate_grace(grace_days)
    validate_grouping(group_by)
    lo = as_date(window_from)
    hi = None if window_to is None else as_date(window_to)
    return settings_frame(spark, [(0, grace_days, lo, hi, group_by)])


def persistence_by_grace(fills: DataFrame, demographics: DataFrame, grace_days: int = 30,
                         window_from=co.STUDY_START) -> Analysis:
    """Curves by drug for one grace period, starts from ``window_from`` on."""
    settings = single_settings(fills.sparkSession, grace_days, window_from, None, "none")
    return run_settings(fills, demographics, settings)


def persistence_explorer(fills: DataFrame, demographics: DataFrame, grace_days: int = 30,
                         years: tuple[int, int] = (co.FIRST_YEAR, co.LAST_YEAR),
                         group_by: str = "none") -> Analysis:
    """Curves for a grace period, start-year range and optional grouping."""
    lo, hi = co.year_window(*years)
    settings = single_settings(fills.sparkSession, grace_days, lo, hi, group_by)
    return run_settings(fills, demographics, settings)


def cohort_event_tables(cohort: DataFrame, groupings: Sequence[str] = GROUPINGS) -> DataFrame:
    """Event tables of several groupings of one cohort, in one aggregation.

    Each cohort row is labelled once per grouping (``scenario_id`` is the
    grouping's position in ``groupings``) and the labelled rows are counted
    per grouping, stratum and time; rows with a NULL label leave only that
    grouping's fit.  The partial aggregation runs before the shuffle, so
    three groupings cost one pass over the cohort.
    """
    for g in groupings:
        validate_grouping(g)
    drug, sex, age = F.col("drug"), F.col("sex"), F.col("age_group")
    labels = F.array(*[
        F.struct(F.lit(i).cast("long").alias("scenario_id"), strata_label(g, drug, sex, age).alias("strata"))
        for i, g in enumerate(groupings)])
    labelled = cohort.select(F.inline(labels), "time_months", "disc")
    return sv.event_table(labelled, CURVE_KEY, time="time_months", event="disc")


def grouping_names(df: DataFrame) -> DataFrame:
    """Replace ``scenario_id`` 0, 1, 2 of the report by 'drug', 'drug_sex', 'drug_age'."""
    names = F.element_at(F.array(*[F.lit(GROUPING_NAMES[g]) for g in GROUPINGS]),
                         (F.col("scenario_id") + 1).cast("int"))
    return df.withColumn("grouping", names).drop("scenario_id")


def episode_counts_by_grace(fills: DataFrame, graces: Sequence[int] = (0, 30, 60, 90, 180),
                            window_from=co.STUDY_START, study_end=co.STUDY_END,
                            units_per_day: float = 2) -> DataFrame:
    """Episodes, cohort rows and censored rows for several grace periods in one pass.

    Episodes for all grace periods come from one ordered pass over the daily
    totals.  One rank per grace period and person,
    in-window episodes first, marks each person's first in-window episodes;
    a single aggregation then counts all episodes, the marked ones and the
    marked ones that reach study end.
    """
    spark = fills.sparkSession
    values = sorted({ep.validate_grace(g) for g in graces})
    grid = F.broadcast(spark.createDataFrame([(g,) for g in values], "grace_days int"))
    eps = ep.episodes_for_graces(prepared_daily(fills), values, units_per_day)
    lo, hi = as_date(window_from), as_date(study_end)
    inside = F.col("start_date").between(F.lit(lo), F.lit(hi))
    order = Window.partitionBy("grace_days", "person_id").orderBy(F.when(inside, 0).otherwise(1), "start_date")
    first = inside & (F.rank().over(order) == 1)
    counted = eps.withColumn("_first", first).groupBy("grace_days").agg(
        F.count(F.lit(1)).cast("long").alias("all_episodes"),
        F.sum(F.when(F.col("_first"), 1).otherwise(0)).cast("long").alias("cohort_rows"),
        F.sum(F.when(F.col("_first") & (F.col("end_date") >= F.lit(hi)), 1).otherwise(0)).cast("long")
        .alias("censored"))
    return (grid.join(counted, "grace_days", "left")
            .select("grace_days",
                    F.coalesce("all_episodes", F.lit(0)).cast("long").alias("all_episodes"),
                    F.coalesce("cohort_rows", F.lit(0)).cast("long").alias("cohort_rows"),
                    F.coalesce("censored", F.lit(0)).cast("long").alias("censored")))
