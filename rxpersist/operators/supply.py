"""Days covered by dispensed supply, and episodes with supply carried over."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpersist.functions.dates import as_date
from rxpersist.operators.cohort import STUDY_END
from rxpersist.operators.episodes import HISTORY, validate_grace


def adherence(first: DataFrame, daily: DataFrame, days: int = 365, study_end=STUDY_END, units_per_day: float = 2) -> DataFrame:
    """Share of the first ``days`` days after each start that are covered by supply.

    A fill covers the days its tablets last, from its own day on.  Overlapping supply counts once and
    is not carried forward.  Fills before the start don't count, and the period stops at study end.
    """
    last = F.least(F.date_add("start_date", days - 1), F.lit(as_date(study_end)))
    own = first.select(*HISTORY, "start_date", last.alias("last"))
    # A fill can't cover more than the period, whatever its size.
    lasts = F.least(F.ceil(F.col("total_tab") / F.lit(float(units_per_day))), F.lit(days)).cast("int")
    met = daily.join(own, [*HISTORY]).where("disp_date BETWEEN start_date AND last")
    spans = met.select(*HISTORY, "start_date", "last", "disp_date", F.least(F.date_add("disp_date", lasts - 1), "last").alias("to"))
    earlier = Window.partitionBy(*HISTORY).orderBy("disp_date").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.max("to").over(earlier)
    new = F.greatest(F.datediff("to", F.greatest(covered_to, F.date_sub("disp_date", 1))), F.lit(0))
    totals = spans.withColumn("new", new).groupBy(*HISTORY, "start_date", "last").agg(F.sum("new").cast("int").alias("covered_days"))
    observed = F.datediff("last", "start_date") + 1
    return totals.select(*HISTORY, "start_date", observed.alias("observed_days"), "covered_days",
                         (F.col("covered_days") / observed).alias("pdc"))


def daily_doses(daily: DataFrame, doses: DataFrame, default: int = 2) -> DataFrame:
    """Add ``dose``: tablets a day by the drug's latest ``valid_from`` on or before the fill date.

    Of several rows with that date the highest ``dose_id`` counts.  Fills without a dose of at least 1
    get ``default``.  ``doses`` holds the history of each drug as one array, so a fill meets
    one row; it is for the caller to broadcast it where it is small.
    """
    valid = F.filter("doses", lambda d: d["valid_from"] <= F.col("disp_date"))
    found = F.array_max(valid)["units_per_day"]
    return daily.join(doses, "drug", "left").withColumn(
        "dose", F.when(found >= 1, found).otherwise(default)).drop("doses")


def dose_history(doses: DataFrame) -> DataFrame:
    """One row per drug with all its doses."""
    return doses.groupBy("drug").agg(F.collect_list(F.struct("valid_from", "dose_id", "units_per_day")).alias("doses"))


def carryover_episodes(daily: DataFrame, grace_days: int = 90) -> DataFrame:
    """Treatment episodes when earlier tablets are used up first.

    Supply begins on the fill date, or when the previous supply runs out if that is later.  With S the
    running total of days supplied, it therefore runs out S days after the latest value of
    (fill date - S before the fill) so far: a running sum and a running maximum give it without
    going through the fills one by one.  A fill more than ``grace_days`` after the previous
    supply ran out starts a new episode.
    """
    grace_days = validate_grace(grace_days)
    history = Window.partitionBy(*HISTORY).orderBy("disp_date")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = daily.select(*HISTORY, "disp_date", F.ceil(F.col("total_tab") / F.col("dose")).alias("days"))
    rows = rows.withColumn("sum", F.sum("days").over(so_far))
    latest = F.max(F.unix_date("disp_date") - F.col("sum") + F.col("days")).over(so_far)
    rows = rows.withColumn("out", latest + F.col("sum"))
    late = F.unix_date("disp_date") - F.lag("out").over(history) > grace_days
    rows = rows.withColumn("begins", F.coalesce(late, F.lit(True)).cast("int"))
    episodes = rows.withColumn("epi_id", F.sum("begins").over(so_far)).groupBy(*HISTORY, "epi_id").agg(
        F.min("disp_date").alias("start_date"), F.max_by("out", "disp_date").alias("out"), F.sum("days").alias("days"))
    supply_end = F.date_from_unix_date(F.col("out").cast("int"))
    return episodes.select(*HISTORY, "epi_id", "start_date", supply_end.alias("supply_end"),
                           F.date_add(supply_end, grace_days).alias("end_date"),
                           (F.col("out") - F.unix_date("start_date") - F.col("days")).cast("int").alias("gap_days"))
