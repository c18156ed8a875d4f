"""Shards of equal row counts along a Hilbert curve over document metadata.

Each metadata column is quantised to ``2 ** BITS`` steps at its own quantiles, a
step combination is a cell, and the cells are visited in the order of a Hilbert
curve.  Neighbours on the curve are close in every dimension, so a run of rows
covers a small box, and a filter on any of the columns skips most shards.

Rows never pass through one task: the cells (at most ``2 ** (BITS * dimensions)``)
are counted first, and a running total over these counts gives every row its place.
A cell that holds a third of all rows is numbered by many tasks.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxpersist.llm.ranks import with_rank
from rxpersist.session import scratch_path
from rxpersist.sources.store import publish

BITS = 4
DIMENSIONS = ("lang", "source", "n_chars")


def text_cuts(df: DataFrame, name: str, steps: int) -> list[str]:
    """The values that end each of ``steps`` equal shares of a string column's rows, the last share left out.

    The distinct values are counted and sorted in ranges; running totals over the ranges and inside them
    give every value its place.
    """
    counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    ranges = publish(counts.repartitionByRange("value").select("value", "n", F.spark_partition_id().alias("range")),
                     scratch_path(df.sparkSession, "value-counts"))
    starts = ranges.groupBy("range").agg(F.sum("n").alias("held")).select(
        "range", (F.sum("held").over(Window.orderBy("range")) - F.col("held")).alias("start"),
        F.sum("held").over(Window.partitionBy()).alias("total"))
    seen = F.col("start") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    # A value ends every share between the rows before it and the rows up to it.
    ended = ranges.join(F.broadcast(starts), "range").select("value", "n", "total", seen.alias("seen")).withColumn(
        "share", F.expr(f"seen * {steps} div total"))
    found = ended.where(F.expr(f"share > (seen - n) * {steps} div total AND (seen - n) * {steps} < {steps - 1} * total"))
    return sorted(r["value"] for r in found.select("value").collect())


def quantised(df: DataFrame, names: tuple[str, ...], bits: int = BITS) -> list[Column]:
    """Step (0 to ``2 ** bits - 1``) of each column between its own quantiles; NULL takes step 0."""
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    texts = {n for n in names if dict(df.dtypes)[n] == "string"}
    numbers = [n for n in names if n not in texts]
    found = df.agg(F.count("*"), *(F.percentile_approx(F.col(n).cast("double"), shares, 10_000) for n in numbers)).first()
    cuts = {n: sorted(set(q or [])) for n, q in zip(numbers, found[1:])} | {n: text_cuts(df, n, 2 ** bits) for n in texts}
    return [reduce(Column.__add__, (F.coalesce((F.col(n) > F.lit(q)).cast("int"), F.lit(0)) for q in cuts[n]), F.lit(0)) for n in names]


def hilbert_position(steps: tuple[int, ...], bits: int = BITS) -> int:
    """Position of a cell on the Hilbert curve through all cells.

    Skilling's transform (AIP Conf. Proc. 707, 2004): from the highest bit down, each coordinate
    reflects or swaps the lower bits of the first one; a Gray code over the coordinates follows.
    """
    x = list(steps)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            if x[i] & bit:
                x[0] ^= bit - 1
            else:
                swap = (x[0] ^ x[i]) & (bit - 1)
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = reduce(int.__xor__, (bit - 1 for bit in (1 << b for b in range(1, bits)) if x[-1] & bit), 0)
    return int("".join(str((v ^ flip) >> b & 1) for b in range(bits - 1, -1, -1) for v in x), 2)


def curve_position(steps: list[Column], bits: int = BITS) -> Column:
    """Curve position of a row's cell, from a constant table of all cells."""
    cells = itertools.product(range(1 << bits), repeat=len(steps))
    table = F.split(F.lit(",".join(str(hilbert_position(c, bits)) for c in cells)), ",").cast("array<int>")
    return F.get(table, reduce(lambda at, step: at * (1 << bits) + step, steps, F.lit(0)))


def curve_shards(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = DIMENSIONS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the documents into ``shards`` runs along the curve; row counts differ by one at most.

    Returns per document ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard``, ``slot`` (place in the shard, from 0 without gaps) and ``curve``.  A NULL text has no
    bytes; NULL metadata sorts first; repeated ids keep one row each.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    curve = curve_position(quantised(docs, dimensions)).alias("curve")
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 8).cast("bigint").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), curve)
    cells = docs.select(curve).groupBy("curve").agg(F.count("*").alias("held")).select(
        "curve", F.sum("held").over(Window.partitionBy()).alias("total"),
        (F.sum("held").over(Window.orderBy("curve")) - F.col("held")).alias("cell_start"))
    rows = with_rank(rows, ["curve"], ["doc_id"]).join(F.broadcast(cells), "curve")
    rows = rows.withColumn("place", F.col("cell_start") + F.col("rank"))
    rows = rows.withColumn("shard", F.expr(f"place * {shards} div total").cast("int"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return rows.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - first).alias("slot"), "curve")


def write_shards(docs: DataFrame, shards: int, path: str, dimensions: tuple[str, ...] = DIMENSIONS,
                 id_col: str = "doc_id", text_col: str = "text") -> str:
    """Write the documents as one folder of Parquet files per shard, in curve order; returns the path.

    Every file holds one shard, so its column statistics describe a small box of the metadata.
    """
    places = curve_shards(docs, shards, dimensions, id_col, text_col).select(
        F.col("doc_id").alias(id_col), "shard", "slot")
    (docs.join(places, id_col).repartition(shards, "shard").sortWithinPartitions("shard", "slot")
     .drop("slot").write.partitionBy("shard").parquet(path))
    return path
