"""From episodes to the analysis cohort.

The cohort holds each person's first treatment episode in the study window,
with its censoring date, discontinuation flag and follow-up in calendar
months.  Episodes are built from all fills before the window filter, so fills
before the window still decide where episodes start.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpersist.functions.dates import as_date, followup_months
from rxpersist.functions.labels import GROUPINGS, strata_label

STUDY_START = dt.date(2020, 1, 1)
STUDY_END = dt.date(2024, 12, 31)
FIRST_YEAR, LAST_YEAR = 2020, 2024

COHORT_COLUMNS = ["person_id", "drug", "epi_id", "start_date", "end_date", "sex", "age_group",
                  "censor_date", "disc", "time_months"]


def index_from_date(episodes: DataFrame, start=STUDY_START, study_end=STUDY_END) -> DataFrame:
    """Episodes starting on or after ``start`` and not after ``study_end``."""
    lo, hi = as_date(start), as_date(study_end)
    return episodes.where(F.col("start_date").between(F.lit(lo), F.lit(hi)))


def validate_years(y1, y2, first=FIRST_YEAR, last=LAST_YEAR) -> tuple[int, int]:
    for y in (y1, y2):
        if y is None or isinstance(y, bool) or not float(y).is_integer():
            raise ValueError(f"years must be whole years, got {(y1, y2)!r}")
    y1, y2 = int(y1), int(y2)
    if not first <= y1 <= y2 <= last:
        raise ValueError(f"years must satisfy {first} <= y1 <= y2 <= {last}, got {(y1, y2)}")
    return y1, y2


def year_window(y1: int, y2: int) -> tuple[dt.date, dt.date]:
    """Start window of a year range: 1 January of y1 to 1 January of y2.

    The upper bound is deliberately 1 January of ``y2``, not 31 December, so
    equal years select a single day.  Pass explicit dates to
    ``index_from_date`` for other windows.
    """
    y1, y2 = validate_years(y1, y2)
    return dt.date(y1, 1, 1), dt.date(y2, 1, 1)


def index_year_range(episodes: DataFrame, y1: int = FIRST_YEAR, y2: int = LAST_YEAR) -> DataFrame:
    """Episodes starting between 1 January of y1 and 1 January of y2, inclusive."""
    lo, hi = year_window(y1, y2)
    return episodes.where(F.col("start_date").between(F.lit(lo), F.lit(hi)))


def first_episode(episodes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each person's earliest episode across drugs, keeping start-date ties.

    ``rank() == 1`` keeps every drug started on the person's first day; Spark
    plans it as a per-partition group limit.  ``keys`` are extra setting
    columns that separate independent cohorts.
    """
    w = Window.partitionBy(*keys, "person_id").orderBy("start_date")
    return episodes.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def censor(first: DataFrame, study_end=STUDY_END) -> DataFrame:
    """Censoring date (end clipped at study end) and discontinuation flag.

    ``disc`` is 1 when the episode ends strictly before study end; ending on
    the last study day is censored.  Study end is the only cause of
    censoring.
    """
    end = F.lit(as_date(study_end))
    return first.withColumn("censor_date", F.least(F.col("end_date"), end)).withColumn(
        "disc", (F.col("end_date") < end).cast("int"))


def add_followup(censored: DataFrame) -> DataFrame:
    """Follow-up months from start to censoring date, one decimal."""
    return censored.withColumn("time_months", followup_months(F.col("start_date"), F.col("censor_date")))


def add_strata(cohort: DataFrame, group_by: str = "none") -> DataFrame:
    """Stratum label: drug alone, or drug with sex or age group."""
    if group_by not in GROUPINGS:
        raise ValueError(f"group_by must be one of {GROUPINGS}, got {group_by!r}")
    return cohort.withColumn("strata", strata_label(group_by, F.col("drug"), F.col("sex"), F.col("age_group")))


def cohort_from_episodes(episodes: DataFrame, demographics: DataFrame, window_from=STUDY_START,
                         window_to=None, study_end=STUDY_END) -> DataFrame:
    """Window filter, first episode, demographics, censoring and follow-up.

    Demographics are joined after the first-episode step, when the table is
    down to about one row per person, so no string columns travel through the
    episode aggregation.
    """
    hi = as_date(study_end) if window_to is None else min(as_date(window_to), as_date(study_end))
    windowed = episodes.where(F.col("start_date").between(F.lit(as_date(window_from)), F.lit(hi)))
    first = first_episode(windowed)
    with_demo = first.join(demographics.select("person_id", "sex", "age_group"), on="person_id", how="left")
    return add_followup(censor(with_demo, study_end)).select(*COHORT_COLUMNS)


def with_first_pharmacy_kind(cohort: DataFrame, fills: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Add ``kind``: the kind of pharmacy of the fill that starts each cohort row.

    Of several fills on the first day, the lowest ``dispensing_id`` counts.  Rows whose first
    fill names no known pharmacy are left out.
    """
    key = ["person_id", "drug", "start_date"]
    first = (fills.withColumnRenamed("disp_date", "start_date").groupBy(*key)
             .agg(F.min_by("pharmacy_id", "dispensing_id").alias("pharmacy_id")))
    kinds = pharmacies.groupBy("pharmacy_id").agg(F.min(F.lower(F.trim("kind"))).alias("kind"))
    return cohort.join(first, key).join(kinds.where(F.col("kind").isNotNull()), "pharmacy_id").drop("pharmacy_id")


def switched_rows(ended: DataFrame, episodes: DataFrame, grace_days: int) -> DataFrame:
    """Whether each ended row ``switched``: ``person_id``, ``drug`` and the answer.

    A row is switched when the person starts an episode of another drug between the day the
    supply runs out and the end of the grace period, both included.
    """
    ended = ended.select("person_id", "drug", "end_date")
    starts = episodes.select("person_id", F.col("drug").alias("other"), F.col("start_date").alias("other_start"))
    within = F.col("other_start").between(F.date_sub("e.end_date", grace_days), F.col("e.end_date"))
    met = ended.alias("e").join(
        starts.alias("s"), (F.col("e.person_id") == F.col("s.person_id")) & (F.col("drug") != F.col("other")) & within, "left")
    return met.groupBy("e.person_id", "drug").agg(F.bool_or(F.col("other").isNotNull()).alias("switched"))


def switching(cohort: DataFrame, episodes: DataFrame, grace_days: int) -> DataFrame:
    """Per drug: discontinued cohort rows, how many switched to the other drug, and their share."""
    rows = switched_rows(cohort.where(F.col("disc") == 1), episodes, grace_days)
    hit = F.col("switched").cast("int")
    return rows.groupBy("drug").agg(
        F.count("*").alias("discontinued"), F.sum(hit).alias("switched"), F.avg(hit).alias("share"))
