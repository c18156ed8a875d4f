"""Phrases whose words belong together, mined per language by levels.

A phrase can only be frequent if the phrases it begins with are.  So the search goes from frequent
words to longer phrases: tasks get a double-array trie of the frequent phrases so far, move the
states of all their text positions through it one word at a time, and report which next words
follow its last level.  Reports that add up to the minimum become the next level of the trie.  The
finished trie is then run over all texts once more: tasks count the states their positions reach, and
the sums over all tasks are the frequencies.

Texts are first turned into numbers of frequent words.  These words' hashes and the trie go to every
task.  The number of frequent words is at most the corpus size over the minimum frequency.  A trie holds
``TRIE_PHRASES`` phrases at most; if there are more, the first words are halved and each half has
tries and passes of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpersist.llm.words import LOWER, column, mix, runs, slices, utf8, word_hashes, word_spans
from rxpersist.session import scratch_path
from rxpersist.sources.store import publish

LONGEST = 4
TRIE_PHRASES = 4_000_000
#: Words, or phrases with their next word, that a task holds before it reports them.
HELD = 1 << 20
#: Trie states in one row of counts.
STATES = 1 << 15
#: Blanks part words; punctuation and line ends part pieces, which phrases don't cross.
STOPS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
BREAKS = STOPS | np.isin(np.arange(256), list(b" \t"))
ROOT = 1
#: Parts of a language that are ranked separately at first.
PARTS = 64


class Trie:
    """A double-array trie: state ``s`` goes on with label ``c`` to ``base[s] + c`` if ``check`` there is ``s``.

    State 0 is a dead end.  Words are numbers from 1 to ``words``, each read as two labels, its high and its
    low half: with few different labels the children of many states fit between each other.
    """

    def __init__(self, words: int):
        self.half = (int(words).bit_length() + 1) // 2
        self.base, self.check, self.size = np.zeros(2, np.int32), np.full(2, -1, np.int32), 0

    def _labels(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return word >> self.half, word & (1 << self.half) - 1

    def _fit(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            more += len(self.check) // 4
            self.base = np.append(self.base, np.zeros(more, np.int32))
            self.check = np.append(self.check, np.full(more, -1, np.int32))

    def _place(self, state: np.ndarray, label: np.ndarray) -> None:
        """Find room for the children of states that have none yet; pairs come once and in order."""
        parents, first = runs(state)
        size = np.diff(np.append(first, len(state)))
        top = int(np.flatnonzero(self.check > 0).max(initial=ROOT))
        for i in np.argsort(-size, kind="stable")[:int((size > 1).sum())]:
            own = label[first[i]:first[i] + size[i]]
            self._fit(top + (2 << self.half))
            # Some places between the start and the first free end, where the family always fits.
            tried = np.linspace(ROOT + 1, top + 1, max(48, 4096 // len(own))).astype(np.int64) - own[0]
            base = int(tried[int(np.argmax((self.check[np.minimum(tried[:, None] + own, len(self.check) - 1)] < 0).all(axis=1)))])
            self.base[parents[i]] = base
            self.check[base + own] = parents[i]
            top = max(top, base + int(own[-1]))
        alone = np.flatnonzero(size == 1)
        self._fit(top + len(alone) + 2)
        free = np.flatnonzero(self.check[ROOT + 1:-1] < 0)[:len(alone)] + ROOT + 1
        self.base[parents[alone]] = free - label[first[alone]]
        self.check[free] = parents[alone]

    def add(self, state: np.ndarray, word: np.ndarray) -> None:
        """Add phrases: states that have no children yet, each with a word that follows."""
        self.size += len(word)
        high, low = self._labels(word)
        pairs = np.unique(state.astype(np.int64) << 32 | high)
        self._place(pairs >> 32, pairs & 0xFFFFFFFF)
        pairs = np.unique(self._move(state, high) << 32 | low)
        self._place(pairs >> 32, pairs & 0xFFFFFFFF)

    def _move(self, state: np.ndarray, label: np.ndarray) -> np.ndarray:
        after = np.clip(self.base[state] + label, 0, len(self.check) - 1)
        return np.where((self.check[after] == state) & (state > 0), after, 0)

    def step(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The states after one more word, 0 where there is no such phrase."""
        high, low = self._labels(word)
        return np.where(word > 0, self._move(self._move(state, high), low), 0)

    def levels(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """After one, two ... words: the positions still in the trie, and their states."""
        place, state = np.arange(len(words)), np.full(len(words), ROOT)
        for level in range(LONGEST):
            inside = place + level < len(words)
            place, state = place[inside], state[inside]
            state = self.step(state, words[place + level])
            place, state = place[state > 0], state[state > 0]
            yield place, state

    def phrases(self, states: np.ndarray) -> np.ndarray:
        """The words of each state's phrase, one row per state, shorter ones filled with 0 in front."""
        out = np.zeros((len(states), LONGEST), np.int64)
        for i in reversed(range(LONGEST)):
            for shift in (0, self.half):
                going = states > ROOT
                above = np.where(going, self.check[states], 0)
                out[:, i] += np.where(going, states - self.base[above], 0) << shift
                states = above
        return out


def _words(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, ...]:
    """Of every word: a hash of it and its language, its text's number, and whether it ends a piece; then the raw bytes and spans."""
    data, at = utf8(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool), data, np.empty(0, np.int64), np.empty(0, np.int64)
    hashed, offsets, _ = word_hashes(data, at, BREAKS)
    first, end = word_spans(data, at, BREAKS)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    codes = langs.dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little")
                      for v in codes.dictionary.to_pylist()], np.uint64)
    piece = np.cumsum(STOPS[data])[first]
    last = np.append((piece[1:] != piece[:-1]) | (text[1:] != text[:-1]), True)[:len(first)]
    return mix(hashed + seeds[codes.indices.to_numpy()][text]), text, last, data, first, end


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    for batch in batches:
        langs = column(batch.column(1))
        for start, part in slices(column(batch.column(0))):
            yield part, langs.slice(start, len(part))


def _frequent(rows: DataFrame, values_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], size: int, least: int) -> DataFrame:
    """Numbers that ``values_of`` gives at least ``least`` times over all rows: ``value``, and about how often (``n``).

    Values are dealt into ranges by their hash, for ``size`` of them in all.  A task packs its values into one
    entry per range, each once and counted no further than ``least``; the owner of a range adds them up.
    """
    ranges = -(-size // HELD) or 1

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        values, first = runs(np.sort(np.concatenate(held)))
        n = np.minimum(np.diff(np.append(first, sum(map(len, held)))), least).astype(np.int32)
        owner = (mix(values.view(np.uint64)) % np.uint64(ranges)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        used, first = runs(owner[order])
        cuts = list(zip(first.tolist(), [*first[1:].tolist(), len(order)]))
        return pa.RecordBatch.from_arrays([pa.array(used), *[pa.array([v[a:b].tobytes() for a, b in cuts], pa.binary())
                                                             for v in (values[order], n[order])]], names=["range", "held", "n"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for values in values_of(batches):
            held.append(values)
            if sum(map(len, held)) > HELD:
                yield pack(held)
                held = []
        if held:
            yield pack(held)

    def add(packs: pa.Table) -> pa.Table:
        values, n = (np.concatenate([np.frombuffer(b.as_buffer(), t) for b in packs.column(c)]) for c, t in (("held", np.int64), ("n", np.int32)))
        order = np.argsort(values)
        values, first = runs(values[order])
        n = np.add.reduceat(n[order].astype(np.int64), first) if len(values) else n.astype(np.int64)
        return pa.table({"value": values[n >= least], "n": n[n >= least]})

    return rows.mapInArrow(send, "range bigint, held binary, n binary").groupBy("range").applyInArrow(add, "value bigint, n bigint")


def frequent_words(texts: DataFrame, least: int) -> np.ndarray:
    """Hashes of the words (with their language) that occur ``least`` times, the most frequent first."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = _frequent(texts, lambda batches: (_words(part, langs)[0].view(np.int64) for part, langs in _parts(batches)), size // 6, least)
    return found.toArrow().sort_by([("n", "descending"), ("value", "ascending")]).column("value").to_numpy().view(np.uint64)


NUMBERED_SCHEMA = "words binary, names array<struct<key: bigint, lang: string, word: string>>, totals array<struct<lang: string, n: bigint>>"


def numbered(texts: DataFrame, keys: np.ndarray) -> DataFrame:
    """The texts as numbers of the words in ``keys``; a 0 stands for other words and for the end of a piece.

    Every run of texts also gives the ``names`` of words that its task hasn't named yet, and how many words
    it has per language (``totals``).
    """
    order = np.argsort(keys)
    sent = texts.sparkSession.sparkContext.broadcast((keys[order], (order + 1).astype(np.int32)))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers = sent.value
        named = np.zeros(len(known), bool)
        for part, langs in _parts(batches):
            own, text, last, data, first, end = _words(part, langs)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1) if len(known) else np.zeros(len(own), np.int64)
            hit = known[at] == own if len(known) else np.zeros(len(own), bool)
            out = np.zeros(len(own) + int(last.sum()), np.int32)
            out[np.flatnonzero(hit) + (np.cumsum(last) - last)[hit]] = numbers[at[hit]]
            out = out[(out > 0) | np.append(True, out[:-1] > 0)[:len(out)]]
            raw, names = LOWER[data].tobytes(), []
            new, place = np.unique(at[hit], return_index=True)
            for word, i in zip(new[~named[new]].tolist(), np.flatnonzero(hit)[place[~named[new]]].tolist()):
                names.append({"key": int(known[word:word + 1].view(np.int64)[0]), "lang": langs[text[i]].as_py(), "word": raw[first[i]:end[i]].decode()})
            named[new] = True
            counts = langs.take(pa.array(text)).value_counts().to_pylist()
            totals = [{"lang": c["values"], "n": c["counts"]} for c in counts]
            schema = pa.schema([("words", pa.binary()),
                                ("names", pa.list_(pa.struct([("key", pa.int64()), ("lang", pa.string()), ("word", pa.string())]))),
                                ("totals", pa.list_(pa.struct([("lang", pa.string()), ("n", pa.int64())])))])
            yield pa.RecordBatch.from_pylist([{"words": out.tobytes(), "names": names, "totals": totals}], schema)

    return texts.mapInArrow(number, NUMBERED_SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for blob in batch.column(0):
            yield np.frombuffer(blob.as_buffer(), np.int32).astype(np.int64)


def next_words(texts: DataFrame, trie: Trie, level: int, least: int) -> DataFrame:
    """Words that follow the phrases of ``level`` words at least ``least`` times: ``state`` and ``word``."""
    sent = texts.sparkSession.sparkContext.broadcast(trie)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for words in _rows(batches):
            place, state = next(found for i, found in enumerate(sent.value.levels(words), 1) if i == level)
            inside = place + level < len(words)
            after = words[place[inside] + level]
            yield (state[inside] << 32 | after)[after > 0]

    size = texts.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    return _frequent(texts, follow, size // 4, least).select(
        F.shiftright("value", 32).alias("state"), F.col("value").bitwiseAND(0xFFFFFFFF).alias("word"))


def frequencies(texts: DataFrame, trie: Trie, keys: np.ndarray) -> DataFrame:
    """How often each phrase of the trie occurs: the ``keys`` of its words, and ``f``."""
    sent = texts.sparkSession.sparkContext.broadcast((trie, np.append(np.uint64(0), keys).view(np.int64)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, total = sent.value[0], None
        for words in _rows(batches):
            for _, state in trie.levels(words):
                seen = np.bincount(state, minlength=len(trie.check))
                total = seen if total is None else total + seen
        for start in range(0, 0 if total is None else len(total), STATES):
            yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([total[start:start + STATES].tobytes()], pa.binary())], names=["start", "seen"])

    def add(shards: pa.Table) -> pa.Table:
        trie, keys = sent.value
        total = sum(np.frombuffer(b.as_buffer(), np.int64) for b in shards.column("seen"))
        states = np.flatnonzero(total)
        words = trie.phrases(states + shards.column("start")[0].as_py())
        ends = np.append(0, np.cumsum((words > 0).sum(axis=1)))
        return pa.table({"keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[words[words > 0]])), "f": total[states]})

    return texts.mapInArrow(count, "start bigint, seen binary").groupBy("start").applyInArrow(add, "keys array<bigint>, f bigint")


def phrase_counts(texts: DataFrame, keys: np.ndarray, least: int, firsts: np.ndarray | None = None,
                  most: int = TRIE_PHRASES) -> DataFrame:
    """Frequencies of all phrases of up to four of the numbered words that occur ``least`` times."""
    firsts = np.arange(1, len(keys) + 1) if firsts is None else firsts
    trie = Trie(len(keys))
    trie.add(np.full(len(firsts), ROOT), firsts)
    for level in range(1, LONGEST):
        # One row more than fits tells that the trie has to be split.
        found = next_words(texts, trie, level, least).limit(most + 1).toArrow()
        if trie.size + len(found) > most and len(firsts) > 1:
            return phrase_counts(texts, keys, least, firsts[::2], most).unionByName(phrase_counts(texts, keys, least, firsts[1::2], most))
        trie.add(found.column("state").to_numpy(), found.column("word").to_numpy())
    return frequencies(texts, trie, keys)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, text_col: str = "text", lang_col: str = "lang",
                 most: int = TRIE_PHRASES) -> DataFrame:
    """The best phrases of two to four words per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase that occurs ``a`` times is cut in two parts, with ``l`` and ``r`` occurrences, where the score
    2,000,000 a / (l + r) is lowest (the first such cut).  Phrases that mostly occur inside one longer phrase
    (80 % or more) are left out.  ``n`` counts the language's words.  NULL texts have no words, a NULL language
    is ``und``, and repeated rows count every time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(lang_col, F.lit("und")).alias("lang"))
    # Frequent words get small numbers, which keeps the trie dense.
    keys = frequent_words(texts, least)
    numbers = publish(numbered(texts, keys), scratch_path(spark, "numbered-texts"))
    counts = publish(phrase_counts(numbers.select("words"), keys, least, most=most), scratch_path(spark, "phrases"))
    names = numbers.select(F.inline("names")).distinct()
    totals = numbers.select(F.inline("totals")).groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked(counts, names, totals, top)


def ranked(counts: DataFrame, names: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Score, thin out, name and rank the counted phrases."""
    size = F.size("keys")
    long = counts.where(size > 1).select("keys", F.col("f").alias("a"), size.alias("size"))
    part = lambda name: counts.select(F.col("keys").alias(f"{name}_keys"), F.col("f").alias(name))
    cuts = long.select("keys", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "size").select(
        "*", F.slice("keys", 1, F.col("k")).alias("l_keys"), F.slice("keys", F.col("k") + 1, F.col("size") - F.col("k")).alias("r_keys"))
    score = F.expr("CAST(2000000 AS DECIMAL(20, 0)) * CAST(a AS DECIMAL(18, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    cuts = cuts.join(part("l"), "l_keys").join(part("r"), "r_keys").withColumn("score", score)
    scored = cuts.groupBy("keys", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inside = long.where("size > 2").select("a", "size", "keys", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("own")).select(
        "a", "keys", "own", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("own") + 1)).alias("from")).groupBy(
        F.slice("keys", F.col("from"), F.col("own")).alias("keys")).agg(F.max("a").alias("longer"))
    kept = scored.join(inside, "keys", "left").where("longer IS NULL OR 100 * CAST(longer AS DECIMAL(20, 0)) < 80 * CAST(a AS DECIMAL(20, 0))")
    named = (kept.select("keys", F.posexplode("keys").alias("at", "key")).join(names, "key")
             .groupBy("keys").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words")))
    named = named.select("keys", "lang", F.array_join("words.word", " ").alias("phrase"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    dealt = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    # The best of each part come first, so that one task never sorts a whole language.
    best = kept.select("keys", "a", "cut.*").join(named, "keys").withColumn("part", dealt)
    for by in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("bigint").alias("score"))
