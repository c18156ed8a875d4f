"""Which hashed keys occur in more than one document, for corpora with a key per few bytes.

Documents are dealt into blocks of bounded size.  A block sends each of its distinct keys
once, packed into one binary value per key range, so a key found in a third of all
documents costs one entry per block.  The owner of a key range adds the counts up and
answers each block with the keys that repeat.  Keys are cut to 32 bits within their range:
a rare collision can make a single key look repeated, never the reverse, so callers use
the answer to rule documents out and verify what is left.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
#: Blocks per key range; an owner then holds about as many keys as a few blocks.
BLOCKS_PER_RANGE = 4


def in_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and ``block`` of every document, and the number of key ranges to use."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    count = -(-max(1, size) // BLOCK_BYTES)
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
                       F.pmod(F.xxhash64(F.col(id_col).cast("bigint")), F.lit(count)).cast("int").alias("block"))
    return rows, 1 << max(0, (count // BLOCKS_PER_RANGE).bit_length())


def cut(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Keys as range number and the next 32 bits."""
    return keys >> np.uint64(32 - (ranges - 1).bit_length())


def repeated(blocks: DataFrame, ranges: int, keys_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Per block the keys that occur in more than one document: ``block``, ``keys`` and ``counts``.

    ``keys_of`` gives a block's keys, each once for every document that has it.
    """
    def send(table: pa.Table) -> pa.Table:
        keys = np.sort(cut(keys_of(table), ranges))
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        counts = np.minimum(np.diff(np.append(first, len(keys))), 255).astype(np.uint8)
        keys = keys[first]
        ends = np.searchsorted(keys, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32))
        low = keys.astype(np.uint32)
        used = np.flatnonzero(np.diff(ends))
        block = table.column("block")[0].as_py()
        return pa.table({"range": pa.array(used, pa.int32()), "block": pa.array(np.full(len(used), block), pa.int32()),
                         "keys": pa.array([low[ends[r]:ends[r + 1]].tobytes() for r in used], pa.binary()),
                         "counts": pa.array([counts[ends[r]:ends[r + 1]].tobytes() for r in used], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(b, np.uint32) for b in table.column("keys").to_pylist()]
        counts = [np.frombuffer(b, np.uint8) for b in table.column("counts").to_pylist()]
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        ordered = every[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        totals = np.add.reduceat(np.concatenate(counts)[order].astype(np.int64), first)
        found, totals = ordered[first][totals > 1], totals[totals > 1].astype(np.uint32)
        high = np.uint64(table.column("range")[0].as_py()) << np.uint64(32)
        sent = []
        for own in keys:
            at = np.searchsorted(found, own)
            hit = np.zeros(len(own), bool) if not len(found) else found[np.minimum(at, len(found) - 1)] == own
            sent.append(((own[hit].astype(np.uint64) | high).tobytes(), totals[at[hit]].tobytes()))
        return pa.table({"block": table.column("block"), "keys": pa.array([k for k, _ in sent], pa.binary()),
                         "counts": pa.array([c for _, c in sent], pa.binary())})

    sent = blocks.groupBy("block").applyInArrow(send, "range int, block int, keys binary, counts binary")
    return sent.groupBy("range").applyInArrow(answer, "block int, keys binary, counts binary")


def counts_of(keys: np.ndarray, ranges: int, answers: pa.Table) -> np.ndarray:
    """Number of documents with each key, from a block's answers; 1 for keys that don't repeat."""
    known = np.concatenate([np.frombuffer(b, np.uint64) for b in answers.column("keys").to_pylist()] or [np.empty(0, np.uint64)])
    if not len(known) or not len(keys):
        return np.ones(len(keys), np.int64)
    counts = np.concatenate([np.frombuffer(b, np.uint32) for b in answers.column("counts").to_pylist()])
    order = np.argsort(known)
    known, counts, own = known[order], counts[order], cut(keys, ranges)
    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
    return np.where(known[at] == own, counts[at], 1).astype(np.int64)
