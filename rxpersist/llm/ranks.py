"""Row numbers within a group, for groups that may hold most of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 256


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column is called so."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_rank(rows: DataFrame, group: list[str], order: list[str], name: str = "rank") -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    Rows are dealt into ``PARTS`` parts by a hash of ``order``; the parts are counted, a running total
    gives each part its first number, and only rows of one part are sorted together.  Ties are
    numbered in any order.
    """
    part, held, start = (unused_name(rows, n) for n in ("part__", "held__", "start__"))
    dealt = rows.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))
    before = F.sum(held).over(Window.partitionBy(*group).orderBy(part)) - F.col(held)
    starts = dealt.groupBy(*group, part).agg(F.count("*").alias(held)).select(*group, part, before.alias(start))
    own = F.row_number().over(Window.partitionBy(*group, part).orderBy(*order)) - 1
    return (dealt.join(starts, [*group, part]).withColumn(name, (F.col(start) + own).cast("bigint"))
            .drop(part, start))
