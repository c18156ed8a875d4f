"""Connected components of an undirected graph: stars within parts of the edges, then star contractions.

The edges are dealt into parts of bounded size, and each part is reduced to one link per node, to the smallest
node it reaches there.  If there are several parts, passes over all links join them: each links every node's larger
neighbours to its smallest one, then the smaller ones (Kiveris et al., 2014).  Passes write to shared files, so a
lost executor repeats one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpersist.session import scratch_path
from rxpersist.sources.store import publish

#: Edges that one task reduces at a time.
PART_EDGES = 1_000_000


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some edges, and the smallest node that each of them reaches."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = place[:len(a)], place[len(a):], np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def reduce_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [(x.column("a").to_numpy(), x.column("b").to_numpy()) for x in batches if x.num_rows]
    if held:
        node, root = stars(*(np.concatenate(side) for side in zip(*held)))
        yield pa.record_batch([pa.array(node[node != root]), pa.array(root[node != root])], ["a", "b"])


def components(edges: DataFrame, part_edges: int = PART_EDGES) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with an edge (``a``, ``b``)."""
    spark = edges.sparkSession
    edges = edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a <> b")
    parts = max(1, -(-edges.count() // part_edges))
    links = publish(edges.repartition(parts).mapInArrow(reduce_part, "a bigint, b bigint"), scratch_path(spark, "components"))
    before = None
    while parts > 1:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = publish(small.select("e.*").where("a <> b").distinct(), scratch_path(spark, "components"))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
