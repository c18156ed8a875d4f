"""Finding benchmark passages in training texts with a positional inverted index.

``build_index`` stores, for every run of training texts of about ``words.SLICE_BYTES``, the places of each
of its words.  ``find`` looks up phrases: their words' lists, each shifted by the word's place in the
phrase, are intersected from the rarest word on.  What is left are the places where the whole
phrase stands, exactly or with words up to ``slop`` places off.

Words are known by 64-bit hashes.  A phrase is only found where all its words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpersist.llm.words import PUNCTUATION, column, runs, slices, utf8, word_hashes

INDEX_SCHEMA = "docs array<bigint>, starts binary, words binary, counts binary, places binary"
SPAN_SCHEMA = "doc_id bigint, item_id string, first_word bigint, last_word bigint"
#: Bytes of benchmark text that are looked up at once; they are sent to every task.
PART_BYTES = 4 << 20


def _u64(blob: pa.Scalar) -> np.ndarray:
    return np.frombuffer(blob.as_buffer(), np.uint64)


def _u32(blob: pa.Scalar) -> np.ndarray:
    return np.frombuffer(blob.as_buffer(), np.uint32).astype(np.int64)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The postings of all texts, one row per run of texts; store it before searching.

    Ids should be unique: rows that share one are reported as one document.  Repeated texts are found in every row.
    ``starts`` has the n + 1 word offsets of the run's ``docs``, ``words`` its distinct words in order of
    their hashes, ``counts`` how often each occurs and ``places`` where, word by word.  NULL texts have no words.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(column(batch.column(1))):
                hashed, at, _ = word_hashes(*utf8(part), PUNCTUATION)
                order = np.argsort(hashed, kind="stable")
                words, first = runs(hashed[order])
                blobs = [at.astype(np.uint32), words, np.diff(np.append(first, len(order))).astype(np.uint32), order.astype(np.uint32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0).slice(start, len(part)).to_pylist()], pa.list_(pa.int64())),
                     *[pa.array([b.tobytes()], pa.binary()) for b in blobs]], names=[f.split()[0] for f in INDEX_SCHEMA.split(", ")])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(index, INDEX_SCHEMA)


def phrases(texts: list[str | None], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``window`` words of some texts: words per phrase (0 where it is shorter), lengths, and the text of each.

    A text with fewer words is one phrase; one without words has none.  Repeated phrases of a text come once.
    """
    words, at, _ = word_hashes(*utf8(column(pa.array(texts, pa.string()))), PUNCTUATION)
    n = np.diff(at)
    count = np.where(n >= window, n - window + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), count)
    first = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + at[text]
    length = np.minimum(n, window)[text]
    table = np.zeros((len(text), window), np.uint64)
    for i in range(window):
        inside = i < length
        table[inside, i] = words[first[inside] + i]
    rows = np.unique(np.column_stack([text.astype(np.uint64), length.astype(np.uint64), table]), axis=0) if len(text) else None
    if rows is None:
        return table, length, text
    return rows[:, 2:], rows[:, 1].astype(np.int64), rows[:, 0].astype(np.int64)


def matches(index: dict, table: np.ndarray, length: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where phrases stand in one row of the index: phrase, first and last place."""
    words, counts, places, starts = index["words"], index["counts"], index["places"], index["starts"]
    none = (np.empty(0, np.int64),) * 3
    if not len(words) or not len(table):
        return none
    begin = np.cumsum(counts) - counts
    known = np.minimum(np.searchsorted(words, table), len(words) - 1)
    needed = np.arange(table.shape[1]) < length[:, None]
    whole = np.flatnonzero(((words[known] == table) | ~needed).all(axis=1))  # phrases whose words all occur here
    if not len(whole):
        return none
    known, needed = known[whole], needed[whole]
    rare = np.argsort(np.where(needed, counts[known], np.iinfo(np.int64).max), axis=1, kind="stable")
    number = np.arange(len(whole))
    lead = known[number, rare[:, 0]]
    phrase = np.repeat(number, counts[lead])
    inner = np.arange(len(phrase)) - np.repeat(np.cumsum(counts[lead]) - counts[lead], counts[lead])
    low = high = places[begin[lead][phrase] + inner]
    start = low - rare[phrase, 0]
    doc = np.searchsorted(starts, low, "right") - 1
    postings = np.repeat(np.arange(len(words)), counts) << 32 | places  # ascending: by word, then place
    for step in range(1, table.shape[1]):
        turn = rare[phrase, step]
        due = needed[phrase, turn]
        least = np.maximum(start + turn - slop, starts[doc])
        most = np.minimum(start + turn + slop, starts[doc + 1] - 1)
        key = known[phrase, turn] << 32
        found = postings[np.minimum(np.searchsorted(postings, key | np.maximum(least, 0)), len(postings) - 1)]
        good = ~due | ((least <= most) & (found >= key | np.maximum(least, 0)) & (found <= key | np.maximum(most, 0)))
        place = np.where(due, found & 0xFFFFFFFF, low)
        low, high = np.minimum(low, place)[good], np.maximum(high, place)[good]
        phrase, start, doc = phrase[good], start[good], doc[good]
    return whole[phrase], low, high


def merged(group: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of a group that touch or overlap become one."""
    order = np.lexsort((low, group))
    group, low, high = group[order], low[order], high[order]
    if not len(group):
        return group, low, high
    wide = int(high.max()) + 2
    reach = np.maximum.accumulate(group * wide + high)  # groups don't mix: later ones lie beyond earlier ones
    new = np.append(True, (group[1:] * wide + low[1:]) > reach[:-1] + 1)
    first = np.flatnonzero(new)
    return group[first], low[first], np.maximum.reduceat(high, first)


def _lookup(index: DataFrame, items: list[tuple[str, str | None]], window: int, slop: int) -> DataFrame:
    ids = pa.array([i for i, _ in items], pa.string())
    table, length, text = phrases([t for _, t in items], window)
    sent = index.sparkSession.sparkContext.broadcast((table, length, text, ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, length, text, ids = sent.value
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                starts = _u32(row["starts"])
                phrase, low, high = matches({"words": _u64(row["words"]), "counts": _u32(row["counts"]), "places": _u32(row["places"]),
                                             "starts": starts}, table, length, slop)
                # One group per item and document, so that only its own spans merge.
                doc, n = np.searchsorted(starts, low, "right") - 1, len(starts)
                group, low, high = merged(text[phrase] * n + doc, low, high)
                doc = group % n
                yield pa.RecordBatch.from_arrays(
                    [row["docs"].values.take(pa.array(doc)), ids.take(pa.array(group // n)), pa.array(low - starts[doc]), pa.array(high - starts[doc])],
                    names=["doc_id", "item_id", "first_word", "last_word"])

    return index.mapInArrow(search, SPAN_SCHEMA)


def find(index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0, item_col: str = "item_id",
         text_col: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """Where runs of ``window`` words of the benchmark stand in the indexed texts: ``SPAN_SCHEMA``.

    Places count words from 0; touching finds of one item are one row.  With ``slop`` every word may
    stand up to that many places from where the phrase's rarest word puts it.  A benchmark of more than
    ``part_bytes`` is looked up part by part, each of at most that size or a single item.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(text_col).alias("text"), size.alias("size"))
    parts = -(-(items.agg(F.sum("size")).first()[0] or 0) * 2 // part_bytes) or 1
    part = F.pmod(F.xxhash64("id", "text"), F.lit(parts))
    found = None
    for number in range(parts):
        spans, held, room = [], [], part_bytes
        for row in items.where(part == number).toLocalIterator():
            if held and row["size"] > room:
                spans.append(_lookup(index, held, window, slop))
                held, room = [], part_bytes
            held.append((row["id"], row["text"]))
            room -= row["size"]
        spans.append(_lookup(index, held, window, slop))
        for more in spans:
            found = more if found is None else found.unionByName(more)
    return found


def overlap(index: DataFrame, spans: DataFrame) -> DataFrame:
    """Per indexed document its words, how many lie in a span, and the ids of the items found (``item_ids``, ordered)."""
    earlier = Window.partitionBy("doc_id").orderBy("first_word", "last_word").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("last_word") - F.greatest(F.col("first_word") - 1, F.max("last_word").over(earlier)))
    hits = spans.withColumn("new", new).groupBy("doc_id").agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return sizes(index).join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def sizes(index: DataFrame) -> DataFrame:
    """Number of words of every indexed document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, starts in zip(batch.column(0), batch.column(1)):
                yield pa.RecordBatch.from_arrays([docs.values, pa.array(np.diff(_u32(starts)))], names=["doc_id", "n_words"])

    return index.select("docs", "starts").mapInArrow(count, "doc_id bigint, n_words bigint")
