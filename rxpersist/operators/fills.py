"""Current fills and clean demographics.

Raw dispensings arrive with re-sent copies, corrections that repeat a
``dispensing_id`` and malformed values.  ``current_fills`` reduces them to one
valid row per dispensing; ``clean_demographics`` gives one row per person with
canonical labels.  Every persistence job reads these two tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxpersist.functions.labels import clean_age_group, clean_drug, clean_sex
from rxpersist.operators.episodes import dealt_by

FILL_COLUMNS = ["dispensing_id", "person_id", "disp_date", "drug", "num_pack",
                "units_pack", "ddd_pack", "pharmacy_id", "recorded_at"]

VALID_DRUGS = ("A", "B")


def version_order() -> Column:
    """A raw record's fields in the order that decides which version of a dispensing is current."""
    return F.struct(
        F.col("recorded_at"), F.col("num_pack"), F.col("units_pack"), F.col("ddd_pack"),
        F.col("disp_date"), F.col("pharmacy_id"), F.col("person_id"), clean_drug(F.col("drug")).alias("drug"),
    )


def latest_per_dispensing(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per ``dispensing_id``: the latest version of the record.

    The latest ``recorded_at`` wins; on equal arrival the larger ``num_pack``
    wins, NULL lowest; the remaining columns only make the choice
    deterministic.  Exact copies collapse into one.  Records are dealt by id
    into partitions that stay the same size when the tables grow: nearly every
    id comes once, so combining versions before the shuffle would sort all
    records and save nothing.  ``drug`` is trimmed and upper-cased before
    versions are compared.  With ``by`` it is the latest version per
    ``dispensing_id`` and those columns.
    """
    latest = dealt_by(raw, "dispensing_id").groupBy("dispensing_id", *by).agg(F.max(version_order()).alias("r"))
    return latest.select(
        "dispensing_id", *by,
        F.col("r.person_id").alias("person_id"),
        F.col("r.disp_date").alias("disp_date"),
        F.col("r.drug").alias("drug"),
        F.col("r.num_pack").alias("num_pack"),
        F.col("r.units_pack").alias("units_pack"),
        F.col("r.ddd_pack").alias("ddd_pack"),
        F.col("r.pharmacy_id").alias("pharmacy_id"),
        F.col("r.recorded_at").alias("recorded_at"),
    )


def fill_problem(drug="drug", num_pack="num_pack", units_pack="units_pack"):
    """Why a fill is excluded, or NULL when it is valid."""
    d, n, u = F.col(drug), F.col(num_pack), F.col(units_pack)
    return (F.when(~d.isin(*VALID_DRUGS) | d.isNull(), F.lit("bad_drug"))
            .when(n.isNull(), F.lit("null_num_pack"))
            .when(n < 1, F.lit("nonpositive_num_pack"))
            .when(u.isNull(), F.lit("null_units_pack")))


def dispensing_versions(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Latest version per dispensing with its exclusion reason (NULL if valid)."""
    return latest_per_dispensing(raw, by).withColumn("reason", fill_problem())


def current_fills(raw: DataFrame) -> DataFrame:
    """Valid current fills: latest version per dispensing, invalid ones removed."""
    return dispensing_versions(raw).where(F.col("reason").isNull()).select(*FILL_COLUMNS)


def clean_demographics(patients: DataFrame) -> DataFrame:
    """One row per person with canonical ``sex`` and ``age_group`` (or NULL)."""
    return patients.select(
        "person_id",
        clean_sex(F.col("sex")).alias("sex"),
        clean_age_group(F.col("age_group")).alias("age_group"),
    )


def attach_demographics(fills: DataFrame, demographics: DataFrame) -> DataFrame:
    """Left join fills to clean demographics; unknown persons keep NULLs.

    Demographics hold one row per person and grow with the registry, so the
    join is left to the planner (adaptive execution broadcasts it only while
    it is small) rather than forced into a broadcast.
    """
    return fills.join(demographics, on="person_id", how="left").select(
        "dispensing_id", "person_id", "disp_date", "drug", "num_pack", "units_pack",
        "ddd_pack", "sex", "age_group",
    )


def orphan_fills(fills: DataFrame, patients: DataFrame) -> DataFrame:
    """Fills whose person is not in the registry (an anti join)."""
    known = patients.select("person_id")
    return fills.join(known, on="person_id", how="left_anti").select(
        "dispensing_id", "person_id", "disp_date", "drug", "pharmacy_id")


def person_sequence(fills: DataFrame) -> DataFrame:
    """Add ``seq``: each person's fills numbered 1..n by drug, date and dispensing id.

    One window over all of a person's fills would put a very active person
    into a single task.  The numbering is split instead: fills are counted
    per person, drug and day (combined inside each task before the shuffle),
    a running sum over that daily table -- at most one row per person, drug
    and calendar day -- gives each day's offset, and a row number within the
    person's day adds the rank inside it.  The join and that window share one
    shuffle, in partitions that stay the same size when the tables grow.
    """
    keys = ["person_id", "drug", "disp_date"]
    per_day = fills.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy("person_id").orderBy("drug", "disp_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_day.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy("dispensing_id")
    return (dealt_by(fills, *keys).join(offsets, on=keys)
            .withColumn("seq", (F.col("_offset") + F.row_number().over(within)).cast("long"))
            .drop("_offset"))
