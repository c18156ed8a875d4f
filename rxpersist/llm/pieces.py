"""SentencePiece encoding with seeded merge dropout, and decoding.

A text starts as single characters.  Neighbours merge into vocabulary pieces, best score
first, as in byte-pair encoding.  Every candidate merge is skipped when a keyed hash of the
seed, the document, the word's place in it and the merge falls below the dropout rate.  So a
word is segmented anew wherever it stands, the same seed gives the same result anywhere,
and rate 0 gives the standard encoding.  Skipping merges never loses a character, and
characters outside the vocabulary become byte pieces, so decoding restores every text.

Merges never cross the start of a word, so all words of a run of texts are segmented
together: one step takes the best merge of every word.  Without dropout, equal words are
segmented once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpersist.llm.words import column, mix, slices, utf8

DROPOUT = 0.1
SPACE, NONE = "▁", np.int64(1) << 62
RUN_BYTES = 1 << 19


class Vocabulary:
    """Pieces of a SentencePiece BPE model as arrays."""

    def __init__(self, model: bytes):
        import sentencepiece
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [sp.id_to_piece(i) for i in range(sp.vocab_size())]
        plain = {p: i for i, p in enumerate(names) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
        self.byte = np.zeros(256, np.int32)
        text = [b""] * len(names)
        for i, p in enumerate(names):
            if sp.is_byte(i):
                self.byte[int(p[3:5], 16)] = i
                text[i] = bytes([int(p[3:5], 16)])
        for p, i in plain.items():
            text[i] = p.replace(SPACE, " ").encode()
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.text_at = np.cumsum([0, *map(len, text)])
        self.char = np.full(0x110000, -1, np.int32)
        for p, i in plain.items():
            if len(p) == 1 and p != SPACE:
                self.char[ord(p)] = i
        self.char[32] = plain[SPACE]
        rank = {i: r for r, i in enumerate(sorted(plain.values(), key=lambda i: -sp.get_score(i)))}
        merges = {(plain[p[:c]] << 32) | plain[p[c:]]: (rank[i] << 32) | i for p, i in plain.items()
                  for c in range(1, len(p)) if p[:c] in plain and p[c:] in plain}
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank (high half) and id of the piece that two neighbours make, or ``NONE``."""
        key = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.merged[at], NONE)


def segment(vocabulary: Vocabulary, chars: np.ndarray, word: np.ndarray, key: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of many words, and the word each belongs to.

    ``chars`` are the words' character ids one after the other, ``word`` their word numbers in
    order, ``key`` a hash per word.  Each step merges every place of each word's best piece.
    """
    sym, place, limit = chars.copy(), np.arange(len(chars)), np.uint64(dropout * 2 ** 32)
    done_sym, done_place, done_word = [], [], []

    def candidates(i: np.ndarray) -> np.ndarray:
        after = np.minimum(i + 1, len(sym) - 1)
        made = np.where((i + 1 < len(sym)) & (word[after] == word[i]), vocabulary.merge(sym[i], sym[after]), NONE)
        if dropout:
            drawn = mix(key[word[i]] + place[i].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + made.astype(np.uint64))
            made = np.where((drawn >> np.uint64(32)) < limit, NONE, made)
        return made

    # Places are numbered within their word, so a word's draws don't depend on its neighbours.
    place = place - np.searchsorted(word, word)
    made = candidates(np.arange(len(sym)))
    while len(sym):
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(first, len(word)))
        best = np.repeat(np.minimum.reduceat(made, first), sizes)
        over = best == NONE
        if over.any():
            done_sym.append(sym[over]); done_place.append(place[over]); done_word.append(word[over])
            sym, place, word, made, best = sym[~over], place[~over], word[~over], made[~over], best[~over]
            if not len(sym):
                break
        at = np.flatnonzero(made == best)
        begins = np.append(True, np.diff(at) > 1)
        at = at[(np.arange(len(at)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]) % 2 == 0]
        sym[at] = made[at] & 0xFFFFFFFF
        kept = np.ones(len(sym), bool)
        kept[at + 1] = False
        at = np.cumsum(kept)[at] - 1
        sym, place, word, made = sym[kept], place[kept], word[kept], made[kept]
        near = np.zeros(len(sym), bool)
        near[at] = near[np.maximum(at - 1, 0)] = True
        near = np.flatnonzero(near)
        made[near] = candidates(near)
    sym, place, word = map(np.concatenate, (done_sym, done_place, done_word)) if done_sym else (sym, place, word)
    order = np.lexsort((place, word))
    return sym[order], word[order]


def encode(vocabulary: Vocabulary, texts: pa.Array, numbers: np.ndarray, dropout: float = DROPOUT,
           seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts one after the other, and the n + 1 offsets of the texts.

    ``numbers`` (one per text) and the places of its words key the draws.
    """
    data, at = utf8(texts)
    code = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.append(0, np.cumsum((data & 0xC0) != 0x80))[at]
    full = np.diff(at) > 0
    code = np.insert(code, at[:-1][full], 32)  # the encoding starts every text with a space
    at = at + np.append(0, np.cumsum(full))
    if not len(code):
        return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    chars = vocabulary.char[code]
    before = np.append(-1, chars[:-1])
    starts = (chars < 0) | (before < 0) | ((code == 32) & (np.append(0, code[:-1]) != 32))
    starts[at[:-1][full]] = True
    first = np.flatnonzero(starts)
    sizes = np.diff(np.append(first, len(code)))

    inner = np.arange(len(code)) - np.repeat(first, sizes)
    own = np.add.reduceat(mix(code.astype(np.uint64) + (inner.astype(np.uint64) << np.uint64(32))), first)
    text = np.searchsorted(at, first, "right") - 1
    if dropout:
        drawn = mix(mix(numbers.astype(np.uint64) + np.uint64(seed))[text] + (first - at[text]).astype(np.uint64))
        own = np.where(sizes > 1, mix(own + drawn), own)  # a single character has nothing to merge
    key, sample, word = np.unique(own, return_index=True, return_inverse=True)
    n = sizes[sample]
    source = np.repeat(first[sample] - np.cumsum(n) + n, n) + np.arange(n.sum())
    sym, owner = segment(vocabulary, chars[source], np.repeat(np.arange(len(key)), n), key, dropout)

    strange = sym < 0  # a word of one character outside the vocabulary
    point = code[first[sample][owner]]
    width = np.where(strange, 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000), 1)
    ids, owner = np.repeat(sym, width), np.repeat(owner, width)
    where = np.flatnonzero(strange)
    for i, start in zip(where, (np.cumsum(width) - width)[where]):
        ids[start:start + width[i]] = vocabulary.byte[list(chr(point[i]).encode())]
    begin = np.searchsorted(owner, np.arange(len(key) + 1))
    n = np.diff(begin)[word]
    ends = np.cumsum(n)
    out = ids[np.repeat(begin[word] - ends + n, n) + np.arange(ends[-1])]
    return out, np.append(0, ends)[np.searchsorted(first, at)]


def decode(vocabulary: Vocabulary, ids: np.ndarray, at: np.ndarray) -> list[bytes]:
    """The texts (UTF-8) that lists of piece ids stand for; ``at`` are the n + 1 offsets of the lists."""
    n = np.diff(vocabulary.text_at)[ids]
    ends = np.cumsum(n)
    data = vocabulary.text[np.repeat(vocabulary.text_at[ids] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)].tobytes()
    cuts = np.append(0, ends)[at].tolist()
    return [data[a + 1:b] if b > a else b"" for a, b in zip(cuts, cuts[1:])]


def with_pieces(docs: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: ``doc_id``, ``ids``, ``n_ids``, and ``restored``: whether decoding gives the text back.

    NULL and empty texts have no pieces.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model.value)
        for batch in batches:
            for start, texts in slices(column(batch.column(1)), RUN_BYTES):
                own = batch.column(0).slice(start, len(texts))
                ids, at = encode(vocabulary, texts, np.asarray(own.fill_null(0)), dropout, seed)
                data, cuts = utf8(texts)
                raw = data.tobytes()
                same = [t == raw[a:b] for t, a, b in zip(decode(vocabulary, ids, at), cuts, cuts[1:])]
                yield pa.record_batch([own, pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())),
                                       pa.array(np.diff(at)), pa.array(same)], ["doc_id", "ids", "n_ids", "restored"])

    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(
        add, "doc_id bigint, ids array<int>, n_ids bigint, restored boolean")
