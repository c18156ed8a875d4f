"""Removal of passages that other documents have already, by sorting suffixes.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts in a document with
a smaller id.  Such a string has an anchor: the smallest hash among its substrings of
``ANCHOR`` bytes.  Equal strings have equal anchors, so only places whose anchor occurs in
several documents can match.  These places, about the repeated share of the corpus, are cut
out as short contexts and brought together by anchor.

There their suffixes are sorted deep-shallow (Manzini and Ferragina, 2004), as far as
``LENGTH`` bytes.  Multikey quicksort orders them to a shallow depth, eight bytes at a time.
Groups that still agree are finished by blind tries: each suffix is compared once with its
group's first, which gives the byte where it branches off, and branches are ordered in turn.
Suffixes that end in one leaf are the same string, and its smallest document owns it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpersist.llm.blocks import counts_of, in_blocks, repeated
from rxpersist.llm.words import column, mix, runs, slices, utf8
from rxpersist.session import scratch_path
from rxpersist.sources.store import publish

LENGTH, ANCHOR, SHALLOW = 50, 20, 24


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number that sorts as they do; zeros follow the end."""
    x = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        x[:-step] = (x[:-step] << np.uint64(8 * step)) | x[step:]
    return x[:len(data)]


def anchors(data: np.ndarray) -> np.ndarray:
    """The anchor of the string of ``LENGTH`` bytes that starts at each place."""
    x = np.concatenate([eights(data), np.zeros(2 * LENGTH, np.uint64)])
    n, window = len(data), LENGTH - ANCHOR + 1
    low = mix(x[:n + LENGTH] + mix(x[8:n + LENGTH + 8] + mix(x[ANCHOR - 8:n + LENGTH + ANCHOR - 8])))
    size = 1
    while 2 * size <= window:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return mix(np.minimum(low[:n], low[window - size:window - size + n]))


def places(texts: pa.Array):
    """Per run of texts: its first text, bytes, offsets, and the runs of neighbouring places with one anchor.

    A run of places is (anchor, text in the run of texts, first byte, number of places).
    """
    for start, part in slices(texts):
        data, at = utf8(part)
        found = anchors(data)
        text = np.repeat(np.arange(len(part)), np.diff(at))
        whole = np.flatnonzero(np.arange(len(data)) + LENGTH <= at[1:][text])
        found, text = found[whole], text[whole]
        first = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (text[1:] != text[:-1]))) if len(whole) else whole
        yield start, data, at, (found[first], text[first], whole[first], np.diff(np.append(first, len(whole))))


def ordered(table: pa.Table) -> pa.Table:
    """A block's documents in an order that doesn't depend on how they arrived."""
    return table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]))


def suffix_classes(data: np.ndarray, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of ``LENGTH`` bytes that start at ``at``, within their groups.

    Returns their order, and for each place in that order whether a new string starts there.
    """
    word = eights(data)
    order = np.argsort(group, kind="stable")
    owner = group[order]
    new = np.append(True, owner[1:] != owner[:-1])
    for depth in range(0, SHALLOW, 8):  # multikey quicksort: only strings that agree so far are sorted on
        number = np.cumsum(new)
        alone = new & np.append(new[1:], True)
        open_ = np.flatnonzero(~alone)
        key = word[at[order[open_]] + depth]
        sub = np.lexsort((key, number[open_]))
        order[open_], key = order[open_[sub]], key[sub]
        if len(open_):
            new[open_[1:]] |= key[1:] != key[:-1]
    deep = [*range(SHALLOW, LENGTH - 8, 8), LENGTH - 8]
    waiting = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(waiting):  # blind tries: one level of branches of every group at a time
        number = np.cumsum(new)[waiting]
        _, first = runs(number)
        lead = np.repeat(first, np.diff(np.append(first, len(waiting))))
        own = at[order[waiting]]
        branch, after = np.full(len(own), LENGTH, np.int64), np.zeros(len(own), bool)
        for depth in reversed(deep):
            a, b = word[own + depth], word[own[lead] + depth]
            differ = np.flatnonzero(a != b)
            x = a[differ] ^ b[differ]
            same = sum((x < np.uint64(1) << np.uint64(8 * k)).astype(np.int64) for k in range(1, 8))
            branch[differ], after[differ] = depth + same, a[differ] > b[differ]
        equal = branch == LENGTH
        letter = data[np.minimum(own + branch, len(data) - 1)].astype(np.int64)
        letter[equal] = 0
        # Before the lead: early branches first.  After it: late branches first.
        side = np.where(equal, 0, np.where(after, 1, -1))
        rank = np.where(after, -branch, branch)
        sub = np.lexsort((letter, rank, side, number))
        order[waiting] = order[waiting[sub]]
        number, side, rank, letter, equal = number[sub], side[sub], rank[sub], letter[sub], equal[sub]
        changed = (side[1:] != side[:-1]) | (rank[1:] != rank[:-1]) | (letter[1:] != letter[:-1])
        new[waiting[1:]] |= changed | (number[1:] != number[:-1])
        left = waiting[~equal]
        alone = new & np.append(new[1:], True)
        waiting = left[~alone[left]]
    return order, new


def owners(table: pa.Table) -> pa.Table:
    """The owner (smallest document) of every string in the contexts of a range of anchors, as runs per context."""
    text = table.column("context").combine_chunks()
    parts = [b.as_buffer() for b in text]
    sizes = np.array([p.size for p in parts], np.int64)
    data = np.frombuffer(b"".join(parts), np.uint8)
    begin, n = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    row = np.repeat(np.arange(len(n)), n)
    inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    anchor, doc = table.column("anchor").to_numpy(), table.column("doc_id").to_numpy()
    order, new = suffix_classes(data, begin[row] + inner, anchor[row])
    first = np.flatnonzero(new)
    least = np.empty(len(row), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(doc[row[order]], first), np.diff(np.append(first, len(row))))
    turn = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (row[1:] != row[:-1])))
    # Copies of a context from several blocks give the same runs; one of them answers for all.
    key = table.column("key").to_numpy()
    _, kept = np.unique(key, return_index=True)
    ends = np.searchsorted(row[turn], np.arange(len(n) + 1))
    lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v[turn], t)).take(pa.array(kept))
             for v, t in ((inner, pa.int32()), (least, pa.int64()))]
    return pa.table([pa.array(key[kept]), *lists], names=["key", "from", "owner"])


def removed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``.

    ``kept`` holds the remaining bytes joined, which can cut a character in two.  NULL counts as empty.
    Repeats inside one document stay.  Rows with one id count as one document.
    """
    blocks, ranges = in_blocks(docs, id_col, text_col)

    def keys(table: pa.Table) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint64), *(a for _, _, _, (a, _, _, _) in places(column(table.column("text"))))])

    def contexts(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = {name: [] for name in ("anchor", "row", "at", "n", "key")}
        left, texts = ordered(left), []
        for start, data, at, (anchor, text, first, n) in places(column(left.column("text"))):
            hit = np.flatnonzero(counts_of(anchor, ranges, right) > 1)
            raw = data.tobytes()
            own = [raw[a:b] for a, b in zip(first[hit].tolist(), (first[hit] + n[hit] + LENGTH - 1).tolist())]
            texts += own
            rows["key"].append(np.array([int.from_bytes(hashlib.blake2b(t, digest_size=8).digest(), "little", signed=True) for t in own], np.int64))
            for name, value in (("anchor", anchor[hit].view(np.int64)), ("row", text[hit] + start), ("at", first[hit] - at[text[hit]]), ("n", n[hit])):
                rows[name].append(value)
        rows = {name: np.concatenate([np.empty(0, np.int64), *v]).astype(np.int64) for name, v in rows.items()}
        doc = left.column("doc_id").to_numpy()[rows["row"]]
        sent = np.zeros(len(texts), bool)
        sent[np.unique(rows["key"], return_index=True)[1]] = True  # the smallest document of the block speaks for it
        block = np.full(len(texts), left.column("block")[0].as_py() if len(left) else 0, np.int32)
        return pa.table({"block": block, "doc_id": doc, **rows, "context": pa.array(texts, pa.binary(), mask=~sent)})

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        left = ordered(left)
        data, at = utf8(column(left.column("text")))
        change = np.zeros(len(data) + 1, np.int64)
        if len(right):
            lists = right.column("owner").combine_chunks()
            sizes = pc.list_value_length(lists).to_numpy()
            begin = pc.list_flatten(right.column("from")).to_numpy()
            span = np.repeat(np.arange(len(sizes)), sizes)
            end = np.append(begin[1:], 0)
            last = np.cumsum(sizes) - 1
            end[last] = right.column("n").to_numpy()
            gone = pc.list_flatten(lists).to_numpy() < right.column("doc_id").to_numpy()[span]
            base = at[right.column("row").to_numpy()[span]] + right.column("at").to_numpy()[span]
            np.add.at(change, (base + begin)[gone], 1)
            np.add.at(change, (base + end + LENGTH - 1)[gone], -1)
        gone = np.cumsum(change)[:-1] > 0
        total = np.append(0, np.cumsum(gone))
        starts = gone & ~np.append(False, gone[:-1])
        inner = at[:-1][at[:-1] < len(data)]
        starts[inner] = gone[inner]
        begun = np.append(0, np.cumsum(starts))
        kept, cuts = data[~gone].tobytes(), (at - total[at]).tolist()
        kept = [kept[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.table({"doc_id": left.column("doc_id"), "n_bytes": np.diff(at), "n_removed": np.diff(total[at]),
                         "n_spans": np.diff(begun[at]), "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
                         "kept": pa.array(kept, pa.binary())})

    answers = repeated(blocks, ranges, keys)
    found = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        contexts, "block int, doc_id bigint, anchor bigint, row bigint, at bigint, n bigint, key bigint, context binary")
    found = publish(found, scratch_path(docs.sparkSession, "repeated-contexts"))
    near = F.pmod(F.col("anchor"), F.lit(4 * ranges)).cast("int").alias("range")
    owned = found.where("context IS NOT NULL").select(near, "anchor", "doc_id", "key", "context").groupBy("range").applyInArrow(
        owners, "key bigint, from array<int>, owner array<bigint>")
    spans = found.drop("context", "anchor").join(owned, "key").where(
        F.exists("owner", lambda o: o < F.col("doc_id"))).drop("key")
    return blocks.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        finish, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
