"""Exact de-duplication of texts through an extendible-hash index.

Every document gets an index row in shared files: a 64-bit hash key and a digest
of its text without white space.  A directory over the leading key bits doubles
until no bucket holds more than ``bucket_keys`` keys, so each bucket is a bounded
key range that one task can own.  Documents whose key occurs once need no further
look.  The texts of the others go to the owner of their bucket, which chains them by
key; two texts count as copies only when all their bytes are equal.

A key with very many rows is shared out among several owners, and their groups are
combined, so a text that makes up a third of the corpus never goes to one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpersist.session import scratch_path
from rxpersist.sources.store import publish

BUCKET_KEYS = 100_000
#: Largest bitmap of repeated keys, in bits.
FILTER_BITS = 1 << 29
#: Rows of one key that a task compares; keys with more are shared out.
OWNED_ROWS = 2_000


def without_space(text: Column) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One narrow row per document, in shared files: id, length in code points, key and digest."""
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.length(text), F.lit(0)).alias("n_points"),
                       without_space(text).alias("bare"))
    rows = rows.select("doc_id", "n_points", F.xxhash64("bare").alias("key"), F.sha2("bare", 256).alias("digest"))
    return publish(rows, scratch_path(docs.sparkSession, "text-index"))


def prefix(key: Column, depth: int | Column) -> Column:
    """The leading ``depth`` bits of a 64-bit key, as a number."""
    return F.when(F.lit(depth) == 0, F.lit(0).cast("bigint")).otherwise(
        F.call_function("shiftrightunsigned", key, (F.lit(64) - F.lit(depth)).cast("int")))


def directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Directory of an extendible hash over distinct keys: ``slot`` (leading bits) to ``bucket``.

    The directory is four times finer than evenly spread keys need.  Each slot belongs to the
    largest key range around it that holds at most ``bucket_keys`` keys, which is where repeated
    splitting of overfull buckets ends.  It has at most ``8 * keys / bucket_keys`` slots.
    """
    total = keys.count()
    depth = math.ceil(math.log2(max(1, total / bucket_keys))) + 2
    slots = keys.groupBy(prefix(F.col("key"), depth).alias("slot")).agg(F.count("*").alias("n"))
    ranges = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits"))
    start = F.expr(f"shiftright(slot, {depth} - bits)")
    ranges = ranges.withColumn("start", start)
    fits = (ranges.groupBy("bits", "start").agg(F.sum("n").alias("held"))
            .where((F.col("held") <= bucket_keys) | (F.col("bits") == depth)).drop("held"))
    return (ranges.join(fits, ["bits", "start"]).groupBy("slot")
            .agg(F.min(F.struct("bits", "start")).alias("bucket"))
            .withColumn("depth", F.lit(depth)))


def repeated_filter(keys: DataFrame) -> tuple[DataFrame, int]:
    """A bitmap over the hashes of the given keys, in rows of 4 KB, and its number of bits.

    It has 16 bits or more for each key, and ``FILTER_BITS`` (64 MB) at most, so it can always be broadcast.
    """
    bits = min(FILTER_BITS, max(1 << 15, 16 << max(0, keys.count() - 1).bit_length()))
    place = filter_place(F.col("key"), bits)
    return keys.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")), bits


def filter_place(key: Column, bits: int) -> Column:
    """Where a key's bit stands in a bitmap of that many bits, from 1."""
    return F.pmod(F.xxhash64(key), F.lit(bits)) + 1


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """The group of equal texts of every document.

    Texts are equal when identical without ASCII white space.  Of equal texts, the one with the
    most code points in its original form stays, then the one with the smallest id.  NULL counts as
    an empty text, so NULL and blank texts form one group.  A row that occurs twice counts twice in its
    group, and both of its rows get the same answer.  An empty table gives no rows.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    index = build_index(docs, id_col, text_col)
    keys = publish(index.groupBy("key").agg(F.count("*").alias("n")), scratch_path(docs.sparkSession, "text-keys"))
    slots = directory(keys, bucket_keys)
    depth = slots.select(F.max("depth")).first()[0] or 0
    bitmap, bits = repeated_filter(keys.where("n > 1"))

    # Only texts whose key repeats leave the scan, apart from the few that share a bit with one.
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.length(text), F.lit(0)).alias("n_points"),
                       without_space(text).alias("bare")).withColumn("key", F.xxhash64("bare"))
    rows = rows.withColumn("place", filter_place(F.col("key"), bits)).withColumn("page", F.bitmap_bucket_number("place"))
    bit = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("bigint")
    rows = rows.join(F.broadcast(bitmap), "page").where(F.getbit(byte, (bit % 8).cast("int")) == 1)

    # The owner of a bucket chains its texts by key and compares their bytes; a key with many rows has several owners.
    large = keys.where(F.col("n") > OWNED_ROWS).select("key", F.ceil(F.col("n") / OWNED_ROWS).alias("owners"))
    rows = (rows.withColumn("slot", prefix(F.col("key"), depth)).join(F.broadcast(slots.select("slot", "bucket")), "slot")
            .join(F.broadcast(large), "key", "left")
            .withColumn("owner", F.pmod(F.xxhash64("doc_id"), F.coalesce("owners", F.lit(1)))))
    first = F.min(F.struct(-F.col("n_points"), F.col("doc_id"))).alias("first")
    owned = rows.select("bucket", "owner", "key", "bare", "n_points", "doc_id").repartition("bucket", "owner")
    owned = owned.groupBy("bucket", "owner", "key", "bare").agg(first, F.count("*").alias("n"))
    groups = (owned.groupBy("bucket", "key", "bare").agg(F.min("first").alias("first"), F.sum("n").alias("group_size"))
              .select("key", F.sha2("bare", 256).alias("digest"), F.col("first.doc_id").alias("keep_id"), "group_size"))
    return (index.join(groups, ["key", "digest"], "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
                    (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without copies: one of each group of equal texts, all columns as they were."""
    gone = copy_groups(docs, id_col, text_col).where("NOT kept").select(F.col("doc_id").alias(id_col))
    return docs.join(gone, id_col, "left_anti")
