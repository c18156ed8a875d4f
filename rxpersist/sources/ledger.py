"""Stored tables that only grow: each load appends the rows it changed.

A ledger is a folder of loads, ``load=000001``, ``load=000002`` ...  A load counts once its
``_SUCCESS`` marker exists; one that stopped half way is ignored and its number used again.
Earlier loads are never touched, so readers keep a stable view and a small load writes a
small folder.  A load without changes writes nothing.

``replace`` keeps a keyed table in a ledger: given the table as it should be, it appends the
rows that are new or different, and marks the keys that are gone.  ``upsert`` does so for some
keys only.  ``current`` reads the table, by default as of the last load.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpersist.sources import store


def loads(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete loads, ascending."""
    return store.complete_folders(spark, root, "load=")


def read(spark: SparkSession, root: str, through: int | None = None) -> DataFrame | None:
    """All appended rows with the number of their ``load``; None before the first load."""
    numbers = [n for n in loads(spark, root) if through is None or n <= through]
    if not numbers:
        return None
    paths = [f"{root.rstrip('/')}/load={n:06d}" for n in numbers]
    return spark.read.option("basePath", root).parquet(*paths).withColumn("load", F.col("load").cast("int"))


def append(rows: DataFrame, root: str) -> int:
    """Append ``rows`` as the next load and return its number; 0 if there are none.

    The rows are written beside the ledger first and moved in when they are complete.  A first
    load is kept even without rows, so that the table exists.
    """
    spark = rows.sparkSession
    root = root.rstrip("/")
    number = max(loads(spark, root), default=0) + 1
    staged = f"{root}/_staged-{uuid.uuid4().hex}"
    if store.publish(rows, staged).isEmpty() and number > 1:
        store.remove_own(spark, staged)
        return 0
    store.move(spark, staged, f"{root}/load={number:06d}")
    return number


def current(spark: SparkSession, root: str, key: Sequence[str], through: int | None = None,
            distinct: bool = False) -> DataFrame | None:
    """The keyed table: the last row of every key that isn't gone, with the ``load`` that brought it.

    The last row is picked by an aggregation with a partial step, so a key that changed in very
    many loads is reduced before the shuffle.  ``distinct`` says that no load has a key twice; a
    table with a single load is then read as it is.
    """
    rows = read(spark, root, through)
    if rows is None:
        return None
    values = [c for c in rows.columns if c not in (*key, "load", "gone")]
    if distinct and sum(through is None or n <= through for n in loads(spark, root)) == 1:
        return rows.where(~F.col("gone")).select(*key, *values, "load")
    last = rows.groupBy(*key).agg(F.max_by(F.struct("load", "gone", *values), "load").alias("row"))
    return last.where(~F.col("row.gone")).select(*key, *[F.col(f"row.{c}").alias(c) for c in (*values, "load")])


def _bring(table: DataFrame, root: str, key: Sequence[str], others: str) -> int:
    spark, values = table.sparkSession, [c for c in table.columns if c not in key]
    stored = current(spark, root, key)
    if stored is None:
        return append(table.withColumn("gone", F.lit(False)), root)
    old = stored.select(*key, F.struct(*values).alias("old"))
    new = table.select(*key, F.struct(*values).alias("new"))
    met = new.join(old, list(key), others).where(~F.col("old").eqNullSafe(F.col("new")))
    row = F.coalesce("new", "old")
    changed = met.select(*key, *[row[c].alias(c) for c in values], F.col("new").isNull().alias("gone"))
    return append(changed, root)


def replace(table: DataFrame, root: str, key: Sequence[str]) -> int:
    """Bring the stored table to the state of ``table`` (one row per key); returns the load number, 0 if equal.

    Rows are compared in every column, NULL equal to NULL.
    """
    return _bring(table, root, key, "full_outer")


def upsert(rows: DataFrame, root: str, key: Sequence[str]) -> int:
    """Like ``replace`` for the keys of ``rows`` alone; other keys keep their rows."""
    return _bring(rows, root, key, "left_outer")
