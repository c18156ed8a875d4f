"""Daily totals, supply end dates and treatment episodes.

Each step takes ``keys``: the columns that identify one treatment history,
``("person_id", "drug")`` by default.  A sensitivity analysis prepends its own
setting columns (such as ``grace_days``) to run many settings in one pass.

Scale.  ``daily_totals`` deals fills by person, drug and day, so a person with
very many rows is spread over many tasks.  After it, a history holds at most
one row per calendar day, so every later window works on groups bounded by the
length of the data period, whatever the data volume.  ``by_person`` hash-partitions the daily rows by ``person_id`` once;
the episode windows, the episode aggregation and the first-episode window all
reuse that partitioning without another shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxpersist.sources import store

HISTORY = ("person_id", "drug")

# Stored fills take about 12 bytes each.  Sorted, with running values for many grace periods,
# they take over 100 times that in a task's memory.
INPUT_PER_PARTITION = 4_000_000


def daily_totals(fills: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Merge same-day fills per person and drug.

    ``total_tab`` is the sum of units x packs, ``total_ddd`` the sum of
    DDD x packs over fills that have a DDD (NULL if none).  Separate fills
    of one day add up; repeated rows count every time.  Few fills share a day, so
    they are dealt into partitions that stay the same size when the tables grow
    rather than combined before the shuffle.
    """
    keys = ["person_id", "drug", "disp_date", *extra]
    return dealt_by(fills, *keys).groupBy(*keys).agg(
        F.sum(F.col("ddd_pack").cast("long") * F.col("num_pack")).alias("total_ddd"),
        F.sum(F.col("units_pack").cast("long") * F.col("num_pack")).alias("total_tab"),
    )


def partitions_for(df: DataFrame) -> int:
    """As many partitions as the session's shuffles have, and more for large tables.

    There is at least one for each ``INPUT_PER_PARTITION`` bytes of the files that ``df`` is computed from.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, math.ceil(store.input_bytes(df) / INPUT_PER_PARTITION))


def dealt_by(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition by ``columns`` into partitions that stay the same size when the tables grow."""
    return df.repartition(partitions_for(df), *columns)


def by_person(df: DataFrame) -> DataFrame:
    """Hash-partition by person so all per-person steps share one shuffle.

    Because the number of partitions is given, adaptive execution doesn't merge them.  It would go
    by their packed bytes, and histories take many times that memory once they are sorted and grouped.
    """
    return dealt_by(df, "person_id")


def validate_grace(grace_days) -> int:
    """A grace period is a whole number of days, at least 0."""
    if grace_days is None or isinstance(grace_days, bool):
        raise ValueError("grace_days is required")
    if isinstance(grace_days, float):
        if not grace_days.is_integer():
            raise ValueError(f"grace_days must be a whole number of days, got {grace_days!r}")
        grace_days = int(grace_days)
    if not isinstance(grace_days, int):
        raise ValueError(f"grace_days must be an integer, got {grace_days!r}")
    if grace_days < 0:
        raise ValueError(f"grace_days must be at least 0, got {grace_days}")
    return grace_days


def validate_units_per_day(units_per_day) -> float:
    if units_per_day is None or isinstance(units_per_day, bool) or not units_per_day > 0:
        raise ValueError(f"units_per_day must be positive, got {units_per_day!r}")
    return units_per_day


def supply_end(daily: DataFrame, grace_days: int | Column = 90, units_per_day: float = 2) -> DataFrame:
    """Days of supply and the end of supply plus grace period.

    ``days_supply = total_tab / units_per_day``; the end date is the fill date
    plus the supply rounded up plus the grace period.  Supply never comes from
    DDD.  ``grace_days`` may be a column, one value per row.
    """
    if not isinstance(grace_days, Column):
        grace_days = F.lit(validate_grace(grace_days))
    units_per_day = validate_units_per_day(units_per_day)
    days = F.col("total_tab") / F.lit(float(units_per_day))
    return daily.withColumn("days_supply", days).withColumn(
        "end_date",
        F.date_add(F.col("disp_date"), (F.ceil(days) + grace_days).cast("int")),
    )


def _history_window(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("disp_date")


def overlap_flag(supplied: DataFrame, keys: Sequence[str] = HISTORY) -> DataFrame:
    """True when a fill is on or before the previous daily row's end date.

    The comparison is with the immediately previous row, not the running
    maximum of end dates; the first row of a history gets NULL.
    """
    prev_end = F.lag("end_date").over(_history_window(keys))
    return supplied.withColumn("overlap", F.col("disp_date") <= prev_end)


def episode_ids(flagged: DataFrame, keys: Sequence[str] = HISTORY) -> DataFrame:
    """Running count of episode starts (rows whose overlap is false or NULL)."""
    starts = F.when(F.coalesce(~F.col("overlap"), F.lit(True)), 1).otherwise(0)
    running = _history_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("epi_id", F.sum(starts).over(running).cast("long"))


def episodes(numbered: DataFrame, keys: Sequence[str] = HISTORY) -> DataFrame:
    """One row per episode: earliest fill date and largest end date.

    The end is the largest end date in the episode, which need not be the last
    fill's; episodes of one drug may therefore overlap.
    """
    return numbered.groupBy(*keys, "epi_id").agg(
        F.min("disp_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
    )


def build_episodes(daily: DataFrame, grace_days: int | Column = 90, units_per_day: float = 2,
                   keys: Sequence[str] = HISTORY) -> DataFrame:
    """Daily totals to episodes: supply end, overlap flag, ids, aggregation."""
    flagged = overlap_flag(supply_end(daily, grace_days, units_per_day), keys)
    return episodes(episode_ids(flagged, keys), keys)


def episodes_for_graces(daily: DataFrame, graces: Sequence[int], units_per_day: float = 2,
                        keys: Sequence[str] = HISTORY) -> DataFrame:
    """Episodes for several grace periods from one ordered pass over the daily rows.

    Whether a fill starts a new episode depends on the grace period only
    through ``gap > grace``, where ``gap`` is the days from the previous
    row's supply end (without grace) to the fill.  One window computes the
    gap and one running count per grace period; only then are rows spread
    over the grace periods, into an aggregation that reuses the history
    partitioning.  The result equals ``build_episodes`` run once per grace
    period: ``grace_days``, the keys, ``epi_id``, ``start_date``, ``end_date``.
    """
    values = sorted({validate_grace(g) for g in graces})
    if not values:
        raise ValueError("at least one grace period is required")
    units_per_day = validate_units_per_day(units_per_day)
    supply = F.ceil(F.col("total_tab") / F.lit(float(units_per_day))).cast("int")
    w = _history_window(keys)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    based = daily.withColumn("_supply_end", F.date_add(F.col("disp_date"), supply))
    gapped = based.withColumn("_gap", F.datediff(F.col("disp_date"), F.lag("_supply_end").over(w)))
    ids = [F.sum(F.when(F.col("_gap").isNull() | (F.col("_gap") > F.lit(g)), 1).otherwise(0))
           .over(running).cast("long").alias(f"_epi{i}") for i, g in enumerate(values)]
    numbered = gapped.select(*keys, "disp_date", "_supply_end", *ids)
    spread = numbered.select(
        *keys, "disp_date", "_supply_end",
        F.inline(F.array(*[F.struct(F.lit(g).alias("grace_days"), F.col(f"_epi{i}").alias("epi_id"))
                           for i, g in enumerate(values)])))
    return spread.groupBy("grace_days", *keys, "epi_id").agg(
        F.min("disp_date").alias("start_date"),
        F.max("_supply_end").alias("_last_supply_end"),
    ).select("grace_days", *keys, "epi_id", "start_date",
             F.date_add(F.col("_last_supply_end"), F.col("grace_days")).alias("end_date"))
