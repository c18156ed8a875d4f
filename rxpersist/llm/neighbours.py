"""Nearest neighbours by inner product through randomly rotated one-bit codes.

Every vector is turned by one random rotation and kept as its signs, packed to a bit per
dimension, with two correction numbers.  The signs estimate the inner product with a query
without bias, and the second number bounds the error (Gao and Long, RaBitQ, 2024).  A
query is first compared exactly with its k best estimates; after that, a candidate is compared
only when its upper bound reaches the k-th best score.

Vectors and queries are dealt into blocks of bounded size by a hash of their id.  Each block
of queries meets each block of vectors once, and only the k best of a meeting leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, QUERY_BLOCK = 16_384, 1_024
#: Standard deviations of the estimate's error that the bounds allow for.
BOUND = 2.0


def usable(vector: Column) -> Column:
    """True for a vector with at least one component other than 0 and none missing or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dims: int, seed: int = 11) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, factor from sign sum to inner product, and error of the estimate per unit of query length."""
    turned, dims = vectors @ turn, vectors.shape[1]
    length = np.sqrt((turned ** 2).sum(1))
    aligned = np.abs(turned).sum(1) / (length * np.sqrt(dims))
    error = length * np.sqrt(np.maximum(0, 1 - aligned ** 2) / aligned ** 2 / max(1, dims - 1))
    return np.packbits(turned > 0, axis=1), length / (aligned * np.sqrt(dims)), BOUND * error


def search(ids: np.ndarray, vectors: np.ndarray, codes: tuple, query_ids: np.ndarray, queries: np.ndarray,
           turn: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query: ids and exact scores of its ``k`` nearest vectors of the block."""
    bits, factor, error = codes
    signs = np.unpackbits(bits, axis=1, count=vectors.shape[1]).astype(np.float32) * 2 - 1
    for start in range(0, len(queries), 128):
        part = queries[start:start + 128]
        estimates = ((part @ turn).astype(np.float32) @ signs.T) * factor
        for query_id, query, estimate in zip(query_ids[start:start + 128], part, estimates):
            estimate = np.where(ids == query_id, -np.inf, estimate)
            level = -np.inf
            if len(ids) > k:
                level = (vectors[np.argpartition(estimate, -k)[-k:]] @ query).min() - 1e-9
            near = np.flatnonzero(estimate + error * np.sqrt((query ** 2).sum()) >= level)
            near = near[(vectors[near] @ query >= level) & (ids[near] != query_id)]
            score = (vectors[near] * query).sum(1)
            best = np.lexsort((ids[near], -score))[:k]
            yield int(query_id), ids[near[best]], score[best]


def nearest(embeddings: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``queries`` is true, itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.  Vectors
    that are NULL, zero, not finite or not of the table's usual length take no part.
    """
    rows = embeddings.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                             queries.alias("asked")).where(usable(F.col("v")))
    sizes = rows.groupBy(F.size("v").alias("dims")).agg(F.count("*").alias("n"), F.count_if("asked").alias("asked")).collect()
    n, dims, asked = max(((r["n"], r["dims"], r["asked"]) for r in sizes), default=(0, 1, 0))
    blocks, query_blocks = -(-max(1, n) // BLOCK), -(-max(1, asked) // QUERY_BLOCK)
    rows = rows.where(F.size("v") == dims)

    def gather(with_codes: bool):
        def pack(key: tuple, table: pa.Table) -> pa.Table:
            vectors = table.column("v").combine_chunks().flatten().to_numpy().reshape(-1, dims)
            made = [table.column("id").to_numpy().tobytes(), vectors.tobytes()]
            if with_codes:
                made += [x.tobytes() for x in encode(vectors, rotation(dims))]
            return pa.table([pa.array([key[0].as_py()], pa.int32()), *(pa.array([x], pa.binary()) for x in made)],
                            names=names[:len(made) + 1])
        return pack

    names = ["block", "ids", "vectors", "bits", "factor", "error"]
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block")
    packed = rows.select("id", "v", block(blocks)).groupBy("block").applyInArrow(
        gather(True), "block int, ids binary, vectors binary, bits binary, factor binary, error binary")
    wanted = rows.where("asked").select("id", "v", block(query_blocks)).groupBy("block").applyInArrow(
        gather(False), "block int, ids binary, vectors binary")
    wanted = wanted.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(dims)
        for batch in batches:
            for row in range(len(batch)):
                own = {c: np.frombuffer(batch.column(c)[row].as_buffer(), t) for c, t in (
                    ("ids", np.int64), ("vectors", float), ("bits", np.uint8), ("factor", float), ("error", float),
                    ("query_ids", np.int64), ("queries", float))}
                codes = own["bits"].reshape(len(own["ids"]), -1), own["factor"], own["error"]
                found = list(search(own["ids"], own["vectors"].reshape(-1, dims), codes, own["query_ids"],
                                    own["queries"].reshape(-1, dims), turn, k))
                yield pa.record_batch([
                    pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                    pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))],
                    ["query_id", "vec_id", "score"])

    found = packed.join(wanted, "block").mapInArrow(meet, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
