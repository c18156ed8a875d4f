"""Applying the patient change feed to the registry snapshot.

The feed carries inserts, updates and deletes with full new values.  Per
person the latest change wins (ties: larger ``update_id``); a winning delete
removes the person, anything else replaces the demographic columns.
Applying the same feed again gives the same registry.  A stored registry keeps
each person's winning change, deletes included, so that changes of a later feed
compete with those already applied, whatever the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpersist.functions.dates import utc_date

REGISTRY_COLUMNS = ["person_id", "sex", "age_group", "birth_year", "region_code", "registered_on", "updated_at"]
OPS = ("insert", "update", "delete")
CHANGE_COLUMNS = ["update_id", "person_id", "op", "sex", "age_group", "birth_year", "region_code", "updated_at"]
STORED_COLUMNS = [*REGISTRY_COLUMNS, "op", "update_id"]


def winning_changes(updates: DataFrame, as_of=None) -> DataFrame:
    """The change that wins per person (repeated rows count once).

    ``as_of`` (a timestamp) replays only changes up to that instant.  The
    choice is one aggregation by person with a partial step, so a person with
    very many changes is reduced inside each task before the shuffle.
    """
    ups = updates.withColumn("op", F.lower(F.trim(F.col("op")))).where(F.col("op").isin(*OPS))
    if as_of is not None:
        ups = ups.where(F.col("updated_at") <= F.lit(as_of).cast("timestamp"))
    order = F.struct("updated_at", "update_id", "op", "sex", "age_group", "birth_year", "region_code")
    best = ups.groupBy("person_id").agg(F.max(order).alias("w"))
    return best.select(
        "person_id", F.col("w.update_id").alias("update_id"),
        F.col("w.op").alias("op"), F.col("w.sex").alias("sex"), F.col("w.age_group").alias("age_group"),
        F.col("w.birth_year").alias("birth_year"), F.col("w.region_code").alias("region_code"),
        F.col("w.updated_at").alias("updated_at"))


def remaining(stored: DataFrame) -> DataFrame:
    """The registry in a table with changes: persons whose winning change isn't a delete."""
    return stored.where(F.col("op").isNull() | (F.col("op") != "delete")).select(*REGISTRY_COLUMNS)


def apply_changes(patients: DataFrame, updates: DataFrame, as_of=None) -> DataFrame:
    """Registry after the feed: one row per remaining person."""
    return remaining(with_changes(patients, updates, as_of))


def with_changes(patients: DataFrame, updates: DataFrame, as_of=None) -> DataFrame:
    """Every person with the winning change's ``op`` and ``update_id`` (NULL without one), deleted persons too."""
    win = winning_changes(updates, as_of).select(
        "person_id", *[F.col(c).alias(f"n_{c}") for c in CHANGE_COLUMNS if c != "person_id"])
    merged = patients.select(*REGISTRY_COLUMNS).join(win, "person_id", "full_outer")
    changed = F.col("n_op").isNotNull()

    def pick(c):
        return F.when(changed, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c)

    registered = F.coalesce(F.col("registered_on"), utc_date(F.col("n_updated_at")))
    return merged.select(
        "person_id", pick("sex"), pick("age_group"), pick("birth_year"), pick("region_code"),
        F.when(changed, registered).otherwise(F.col("registered_on")).alias("registered_on"),
        pick("updated_at"), F.col("n_op").alias("op"), F.col("n_update_id").alias("update_id"))
