"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents are cut only where they exceed a whole sequence.  What matters for packing is
how many pieces there are of each length, so the lengths are counted on Spark and the
packing is worked out on that table, which has one row per possible length whatever the
corpus size.  Its result is a list of fillings with the number of sequences that use each;
the pieces of every length are then numbered and take their places by number.

The fillings come from bin completion: take the longest piece left, enumerate the
undominated ways to fill the rest of its sequence, and use the one with the least waste as
often as the counts allow.  Branches are cut when the sequences so far plus a lower bound
for the rest cannot beat the best packing known, which at first is best-fit decreasing;
then the search goes back and tries the next filling.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpersist.llm.ranks import unused_name, with_rank
from rxpersist.llm.words import column
from rxpersist.session import scratch_path
from rxpersist.sources.store import publish

CAPACITY = 2048
CACHED_WORDS = 200_000
#: Stands for the end of a word; longer runs of letters than this, and words with other signs, take the slower way.
WORD_END, LONGEST_RUN = "\x1f", 64
#: Signs after a word that the tokenizer parts from it.
PUNCTUATION = ".,;:!?"
#: Fillings tried before the search settles for the best packing found.
NODES = 10_000

Filling = tuple[int, ...]


class WordTokenizer:
    """Token ids of words, with a table of the words seen before.

    The tokenizer drops white space and never joins over it, so a text's ids are those of its words.  Runs of
    letters, which most words are, go through ``tiktoken``: it merges the same pairs in the same order, with a
    control character for the end of a word.  All other words go through the tokenizer itself.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer, self.known, self.before = Tokenizer.from_str(definition), {"": b""}, {}
        self.letters, self.last = letter_encoder(json.loads(definition))

    def ids(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > CACHED_WORDS:  # words still in use come back from the table before
                self.before, self.known = self.known, {"": b""}
                new = set(words)
            old = {w for w in new if w in self.before}
            self.known.update((w, self.before[w]) for w in old)
            self.learn(new - old)
        known = self.known
        return b"".join([known[w] for w in words])

    def learn(self, words: set[str]) -> None:
        """Add words to the table: runs of letters, with the punctuation after them apart, and others as they are."""
        known, rest, split = self.known, set(), []
        for word in words:
            run = word.rstrip(PUNCTUATION)
            if self.letters and run.isalpha() and len(run) <= LONGEST_RUN and (run.isascii() or is_plain(run)):
                split.append((word, run.lower(), word[len(run):]))
            else:
                rest.add(word)
        runs = list({run for _, run, _ in split}.difference(known))
        if runs:
            ids = self.letters.encode_to_numpy(WORD_END.join(runs) + WORD_END).astype("<u4", copy=False)
            cuts, data = (4 * np.flatnonzero(self.last[ids]) + 4).tolist(), ids.tobytes()
            known.update(zip(runs, [data[a:b] for a, b in zip([0, *cuts], cuts)]))
        rest = list(rest.union(after for _, _, after in split).difference(known))
        if rest:
            found = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
            known.update(zip(rest, [np.array(x.ids, "<u4").tobytes() for x in found]))
        for word, run, after in split:
            known[word] = known[run] + known[after]


def is_plain(run: str) -> bool:
    """Whether normalising a run of letters only puts it in lower case, letter by letter."""
    return is_normalized("NFC", run) and run.lower().isalpha() and "\u03a3" not in run


def letter_encoder(definition: dict) -> tuple[tiktoken.Encoding | None, np.ndarray | None]:
    """An encoder for runs of letters, each followed by ``WORD_END``, and which ids end a word.

    There is none unless the vocabulary is lower-case byte pairs with word ends, numbered in the order of merging.
    """
    model, suffix = definition["model"], definition["model"].get("end_of_word_suffix")
    vocabulary = model["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", ())]
    merged = [vocabulary["".join(p)] for p in pairs]
    if not suffix or "Lowercase" not in json.dumps(definition["normalizer"]) or merged != sorted(merged):
        return None, None
    # Byte-level vocabularies write printable bytes as themselves and number the others from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["content"] for t in definition["added_tokens"]}
    ranks, last = {}, np.zeros(max(vocabulary.values()) + 1, bool)
    for token, number in vocabulary.items():
        if token not in special:
            ends = token.endswith(suffix) and token != suffix
            last[number] = ends
            ranks[bytes(letters[c] for c in token.removesuffix(suffix if ends else "")) + WORD_END.encode() * ends] = number
    return tiktoken.Encoding("letters", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={}), last


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process; later tasks of the same Python worker find it with the words it knows."""
    return WordTokenizer(definition)


def plain_ids(ids: bytes, length: int) -> bytes:
    """The ids of a piece as little-endian 32-bit numbers.  Pieces carry them compressed, as they are shuffled twice."""
    return pa.decompress(ids, 4 * length, "zstd", asbytes=True)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = CAPACITY,
                 with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text, add ``end_id``, and cut what exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``
    (compressed, see :func:`plain_ids`).  NULL counts as empty: such a document is ``end_id`` alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = word_tokenizer(definition.value)
        for batch in batches:
            rows = defaultdict(list)
            for doc, text in zip(batch.column(0).to_pylist(), column(batch.column(1)).to_pylist()):
                ids = tokenizer.ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    kept = pa.compress(own, "zstd", asbytes=True) if with_ids else None
                    for name, value in zip(schema.names, (doc, piece, at // 4, len(own) // 4, zlib.crc32(own), kept)):
                        rows[name].append(value)
            yield pa.RecordBatch.from_pydict({n: rows[n] for n in schema.names}, schema)

    names = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
             ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * with_ids
    schema = pa.schema(names)
    ddl = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(cut, ddl)


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs (Martello and Toth's L2 bound)."""
    size = np.arange(capacity + 1)
    number, mass = np.cumsum(counts), np.cumsum(counts * size)
    small = np.arange(0, capacity // 2 + 1)
    half = capacity // 2
    above = number[-1] - number[capacity - small]
    middle = number[capacity - small] - number[half]
    room = middle * capacity - (mass[capacity - small] - mass[half])
    light = mass[half] - np.where(small > 0, mass[np.maximum(small - 1, 0)], 0)
    return int(max((above + middle + np.maximum(0, -(-(light - room) // capacity))).max(), -(-mass[-1] // capacity)))


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> list[tuple[int, Filling]]:
    """Longest pieces first, each into the fullest sequence that has room for it."""
    open_by_room: dict[int, list[tuple[int, Filling]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        for room in sorted(r for r in open_by_room if r >= length) if left else ():
            fits = room // length
            old, open_by_room[room] = open_by_room[room], []
            for n, filling in old:
                full = min(n, left // fits)
                for times, k in ((full, fits), (1, min(fits, left - full * fits) if full < n else 0)):
                    if times and k:
                        open_by_room[room - k * length].append((times, filling + (length,) * k))
                        left -= times * k
                        n -= times
                if n:
                    open_by_room[room].append((n, filling))
        per = capacity // length
        if left >= per:
            open_by_room[capacity - per * length].append((left // per, (length,) * per))
        if left % per:
            open_by_room[capacity - left % per * length].append((1, (length,) * (left % per)))
    return [x for fillings in open_by_room.values() for x in fillings]


def fillings(counts: list[int], top: int, capacity: int) -> Iterator[Filling]:
    """All undominated sequences around the piece ``top``, least waste first, then longest pieces first.

    A piece that fills the gap exactly dominates every other way to fill it, and a filling that
    leaves room for another piece is dominated by the one that uses it.
    """
    gap = capacity - top
    left = lambda n: counts[n] - (n == top)
    if not gap or gap <= top and left(gap) > 0:
        yield (top, gap) if gap else (top,)
        return
    lengths = [n for n in range(min(gap, top), 0, -1) if left(n) > 0]
    # Bit s of reach[i] tells whether pieces of lengths[i:] can add up to s, so no branch ends without a filling.
    reach = [1]
    for n in reversed(lengths):
        sums, more, step = reach[-1], min(left(n), gap // n), 1
        while more:
            step = min(step, more)
            sums |= sums << step * n
            more, step = more - step, 2 * step
        reach.append(sums & (2 << gap) - 1)
    reach.reverse()

    def exactly(i: int, rest: int, filling: Filling) -> Iterator[Filling]:
        if not rest:
            yield filling
        while rest and reach[i] >> rest & 1:
            n = lengths[i]
            i += 1
            for k in range(min(left(n), rest // n), 0, -1):
                if reach[i] >> rest - k * n & 1:
                    yield from exactly(i, rest - k * n, filling + (n,) * k)

    for waste in range(gap + 1):
        if reach[0] >> gap - waste & 1:
            for filling in exactly(0, gap - waste, (top,)):
                if not any(n <= waste and counts[n] > filling.count(n) for n in lengths):
                    yield filling


def bin_completion(counts: np.ndarray, capacity: int) -> list[tuple[int, Filling]]:
    """Fillings and how many sequences use each, for the given number of pieces of each length.

    Ends at the lower bound, when nothing is left to try, or after ``NODES`` fillings with the best packing so far.
    """
    best = best_fit_decreasing(counts, capacity)
    fewest, least = sum(n for n, _ in best), lower_bound(counts, capacity)
    now, used, plan = counts.tolist(), 0, []

    def use(times: int, filling: Filling) -> None:
        for x in filling:
            now[x] -= times

    tops = [max(np.flatnonzero(counts), default=0)]
    levels = [fillings(now, int(tops[0]), capacity)]
    nodes = 0
    while levels and fewest > least and nodes < NODES:
        filling = next(levels[-1], None)
        if filling is None:
            levels.pop()
            tops.pop()
        else:
            nodes += 1
            times = min(now[x] // filling.count(x) for x in set(filling))
            use(times, filling)
            used += times
            plan.append((times, filling))
            top = int(tops[-1])
            while top and not now[top]:
                top -= 1
            if top and used + lower_bound(np.array(now), capacity) < fewest:
                tops.append(top)
                levels.append(fillings(now, top, capacity))
                continue
            if not top and used < fewest:
                best, fewest = plan.copy(), used
        if plan:
            times, filling = plan.pop()
            use(-times, filling)
            used -= times
    return best


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).

    The sequences are filled from 0 without gaps.  No pieces give no rows.  A repeated row is a piece of its own.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    taken, places, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for times, filling in bin_completion(counts, capacity):
        offset = 0
        for length in filling:
            places.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        key = (table[:, 0] << 48) | table[:, 1]
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column(rank).to_numpy()
            at = np.searchsorted(key, (length << 48) | number, "right") - 1
            kept = [n for n in batch.schema.names if n != rank]
            yield pa.record_batch([*(batch.column(n) for n in kept), pa.array(table[at, 2] + number - table[at, 1]),
                                   pa.array(table[at, 3])], [*kept, "sequence_id", "offset"])

    rank = unused_name(pieces, "rank")
    ranked = with_rank(pieces, ["length"], ["doc_id", "piece"], rank)
    schema = pieces.select("*", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")).schema
    return ranked.select(*pieces.columns, rank).mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack all documents; one row per piece (see :func:`token_pieces` and :func:`pack`)."""
    pieces = token_pieces(docs, tokenizer_file, capacity=capacity, with_ids=with_ids)
    return pack(publish(pieces, scratch_path(docs.sparkSession, "token-pieces")), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``doc_ids`` in order of place, ``n_tokens`` and the joined ``ids``.

    ``ids`` are little-endian 32-bit numbers.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    rows = packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts.length", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n_tokens"),
        F.col("parts.length").alias("lengths"), F.col("parts.ids").alias("ids"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 512) for at in range(0, whole.num_rows, 512)):
                joined = [b"".join(map(plain_ids, ids, lengths))
                          for ids, lengths in zip(batch.column("ids").to_pylist(), batch.column("lengths").to_pylist())]
                yield pa.record_batch([*batch.columns[:3], pa.array(joined, pa.binary())],
                                      ["sequence_id", "doc_ids", "n_tokens", "ids"])

    return rows.mapInArrow(join, "sequence_id bigint, doc_ids array<bigint>, n_tokens bigint, ids binary")
