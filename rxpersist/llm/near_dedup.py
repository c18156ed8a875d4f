"""Similarity join on word n-grams: which texts are near copies of each other.

A text is the set of its word shingles.  Sets are ordered rarest shingle first, and two sets
that overlap enough must share a shingle among their first few (prefix filtering; Xiao et
al., PPJoin+, 2008).  Most shingles of most texts occur nowhere else, so most texts drop out
before anything is joined.  Candidates must also be of similar length, meet early enough in
both prefixes, and agree in the spread of their remaining shingles; then the whole sets are
compared, once per pair.

A bitmap of each set rules out most pairs that merely share a common passage: bits that
differ are shingles that only one of the sets has (Sandes et al., Bitmap Filter, 2020).

Equal sets are one class and join as one.  In a large group of near copies, each text is
first compared with one other per round: of the few leaders drawn for each of its shingles,
the one whose bitmap is nearest.  Rounds go on as long as they join groups.  Pairs that are connected
by then are not compared again.  Every candidate pair between different groups is still compared, so the
components are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpersist.llm.blocks import counts_of, in_blocks, repeated
from rxpersist.llm.components import components
from rxpersist.llm.words import column, distinct, shingle_hashes, slices, utf8, word_hashes
from rxpersist.session import scratch_path
from rxpersist.sources.store import publish

#: Leaders drawn for each shingle and round.
LEADERS = 8
#: 64-bit words in the bitmap of a set.
BITMAP = 8


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, in order."""
    out = []
    for _, part in slices(texts):
        words, at, _ = word_hashes(*utf8(part))
        hashes, at = shingle_hashes(words, at, size)
        out += [distinct(hashes[a:b]) for a, b in zip(at, at[1:])]
    return out


def sketch(docs: DataFrame, size: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: ``n``, ``digest`` of its set, repeated prefix shingles (``tokens``, ``places``), and ``shingles`` and ``bits`` of candidates."""
    blocks, ranges = in_blocks(docs, id_col, text_col)

    def keys(table: pa.Table) -> np.ndarray:
        sets = {s.tobytes(): s for s in shingle_sets(column(table.column("text")), size)}  # copies in a block count once
        return np.concatenate([np.empty(0, np.uint64), *sets.values()])

    def write(left: pa.Table, right: pa.Table) -> pa.Table:
        sets = shingle_sets(column(left.column("text")), size)
        at = np.cumsum([0, *map(len, sets)])
        counts = counts_of(np.concatenate([np.empty(0, np.uint64), *sets]), ranges, right)
        rows = {"n": [], "digest": [], "tokens": [], "places": [], "shingles": [], "bits": []}
        for own, start in zip(sets, at):
            n = len(own)
            first = n - (percent * n + 99) // 100 + 1 if n else 0
            held = counts[start:start + n]
            order = np.lexsort((own, held))[:first]
            places = np.flatnonzero(held[order] > 1)
            rows["n"].append(n)
            rows["digest"].append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if n else None)
            rows["tokens"].append(own[order[places]].view(np.int64))
            rows["places"].append(places.astype(np.int32))
            rows["shingles"].append(own.tobytes() if len(places) else None)
            rows["bits"].append(bitmap(own) if len(places) else None)
        kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()))
        return pa.table([left.column("doc_id"), *(pa.array(v, k) for v, k in zip(rows.values(), kinds))], names=["doc_id", *rows])

    answers = repeated(blocks, ranges, keys)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda left, right: write(left, right) if len(left) else empty(),
        "doc_id bigint, n bigint, digest binary, tokens array<bigint>, places array<int>, shingles binary, bits array<bigint>")


def empty() -> pa.Table:
    return pa.table({"doc_id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "digest": pa.array([], pa.binary()),
                     "tokens": pa.array([], pa.list_(pa.int64())), "places": pa.array([], pa.list_(pa.int32())),
                     "shingles": pa.array([], pa.binary()), "bits": pa.array([], pa.list_(pa.int64()))})


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of ``64 * BITMAP`` hash classes: whether the set has an odd number of shingles there."""
    odd = np.bincount((shingles % np.uint64(64 * BITMAP)).astype(np.int64), minlength=64 * BITMAP) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                wanted = -(-percent * (len(x) + len(y)) // (100 + percent))
                # The shingles that fall into each of 32 hash ranges bound what the sets can share.
                spread = [np.diff(np.searchsorted(s, np.arange(32, dtype=np.uint64) << np.uint64(59)), append=0) for s in (x, y)]
                spread = [np.append(s[:-1], len(v) - s[:-1].sum()) for s, v in zip(spread, (x, y))]
                if np.minimum(*spread).sum() < wanted:
                    kept.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]))
                kept.append(int((both[1:] == both[:-1]).sum()) >= wanted)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    x, y = (sets.select(F.col("id").alias(i), F.col("shingles").alias(s)) for i, s in (("a", "x"), ("b", "y")))
    return pairs.select("a", "b").join(x, "a").join(y, "b").mapInArrow(verify, "a bigint, b bigint")


def possible(percent: int) -> Column:
    """Length and positional filters on a pair that meets at places ``i`` and ``j`` of its prefixes.

    What a pair can still share shrinks from place to place, so a similar pair passes where it first meets.
    """
    wanted = (F.lit(percent) * (F.col("n") + F.col("m"))) / (100 + percent)
    rest = F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j"))
    return (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent) & (rest >= wanted - 1e-6)


def apart() -> Column:
    """Bits that differ between the bitmaps of a pair; each stands for a shingle that only one of them has."""
    return reduce(Column.__add__, (F.bit_count(F.get("bits", F.lit(k)).bitwiseXOR(F.get("its_bits", F.lit(k)))) for k in range(BITMAP)))


def alike(percent: int) -> Column:
    """Bitmap filter: whether the shingles that are surely not shared leave enough for a similar pair."""
    both = F.col("n") + F.col("m")
    return (both - apart()) * (100 + percent) >= both * (2 * percent)


def near_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's component of near copies: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two texts are linked when their sets of ``size``-word shingles overlap by at least ``percent`` of
    their union.  Letters A-Z count in either case.  A text with fewer words is one shingle; NULL, empty
    and blank texts have none and are linked with nothing.  ``component_id`` is the smallest id reachable.
    """
    spark = docs.sparkSession
    sketches = publish(sketch(docs, size, percent, id_col, text_col), scratch_path(spark, "shingle-sketches"))
    classes = sketches.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("id"))
    heads = sketches.join(classes.where("id IS NOT NULL").select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    heads = heads.where("shingles IS NOT NULL").withColumnRenamed("doc_id", "id")
    sets = publish(heads.select("id", "n", "tokens", "places", "shingles", "bits"), scratch_path(spark, "candidate-sets"))
    postings = sets.select("id", "n", "bits", F.explode(F.arrays_zip("tokens", "places")).alias("p")).select(
        F.col("p.tokens").alias("token"), "id", "n", F.col("p.places").alias("i"), "bits")
    shared = postings.groupBy("token").agg(F.count("*").alias("held")).where("held > 1").select("token")
    postings = publish(postings.join(shared, "token"), scratch_path(spark, "postings"))

    links = tested = labels = None
    turn, leading = 0, True
    while True:
        rows = postings if labels is None else postings.join(labels, F.col("id") == F.col("node"), "left").drop("node")
        rows = rows.withColumn("component", F.coalesce("component", "id") if labels is not None else F.col("id"))
        its = {"id": "other", "n": "m", "i": "j", "component": "its", "bits": "its_bits"}
        if leading:
            draw = F.xxhash64(F.lit(turn), "id")
            leads = rows.groupBy("token", F.pmod(draw, F.lit(LEADERS)).alias("slot")).agg(F.min(F.struct(draw.alias("draw"), *its)).alias("lead"))
            leads = leads.select("token", *(F.col(f"lead.{own}").alias(other) for own, other in its.items()))
            met = rows.join(leads, "token").where("component <> its").where(possible(percent) & alike(percent))
            nearest = F.min(F.struct((apart() / (F.col("n") + F.col("m"))).alias("apart"), "other"))
            pairs = met.groupBy("id").agg(nearest.alias("best")).select("id", "best.other")
        else:
            mixed = rows.groupBy("token").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c <> d")
            rows = rows.join(mixed.select("token"), "token")
            others = rows.select("token", *(F.col(own).alias(other) for own, other in its.items()))
            pairs = rows.join(others, "token").where("id < other AND component <> its").where(possible(percent) & alike(percent))
        pairs = pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = publish(pairs, scratch_path(spark, "pairs"))
        found = publish(similar(pairs, sets, percent), scratch_path(spark, "links"))
        joined = not found.isEmpty()
        if joined or labels is None:
            links = found if links is None else links.unionByName(found)
            labels = components(links)
        if not leading:
            break
        tested = pairs if tested is None else tested.unionByName(pairs)
        turn, leading = turn + 1, joined
    members = sketches.select("doc_id", "n", "digest").join(classes, "digest", "left")
    return members.join(labels, F.col("id") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each component of near copies, the one with the smallest id; all columns as they were."""
    gone = near_groups(docs, size, percent, id_col, text_col).where("component_id <> doc_id")
    return docs.join(gone.select(F.col("doc_id").alias(id_col)), id_col, "left_anti")
