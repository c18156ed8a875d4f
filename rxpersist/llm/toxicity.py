"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words and word beginnings, hashed to ``2 ** HASH_BITS`` terms.
The model adds a weight for each telling term and, for each pair of terms in the text, the inner
product of their factors.  So an insult beside a mention of a group can count for more
than the two apart, which additive weights miss.

The model is fitted on a bounded sample (``SAMPLE`` labelled rows, those with the
smallest hash of their id).  Scoring is one pass over all texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpersist.llm.words import PUNCTUATION, column, distinct, runs, slices, utf8, word_hashes

HASH_BITS = 20
HEAD_BYTES = 5
SAMPLE = 20_000
#: Share of the texts that must use a term for it to get factors whatever its own use in the classes.
COMMON = 0.01
#: Terms that also get a weight, for their own difference between the classes, and the least difference.
TELLING = 2_000
LEAST_WORTH = 1.5
FACTORS = 4
STEPS = 400
BATCH = 256


@dataclass
class Model:
    """``slots`` gives each hashed term its row in ``weights`` and ``factors``; row 0 is empty."""

    slots: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float


def terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per run of texts: the distinct hashed terms of all its texts, in order of text, and the number of each term's text."""
    for start, part in slices(texts):
        words, at, heads = word_hashes(*utf8(part), PUNCTUATION, HEAD_BYTES)
        text = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(at))
        own = np.concatenate([words, heads]) >> np.uint64(64 - HASH_BITS)
        both = distinct((np.concatenate([text, text]) << np.uint64(HASH_BITS)) | own)
        yield ((both & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64),
               (both >> np.uint64(HASH_BITS)).astype(np.int64) + start)


def _term_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = column(batch.column(0))
        for ids, text in terms(texts):
            rows, first = runs(text)
            parts = np.split(ids.astype(np.int32), first[1:]) if len(rows) else []
            yield pa.record_batch([pa.array([p.tobytes() for p in parts], pa.binary()),
                                   batch.column(1).take(pa.array(rows)).cast(pa.int32())], ["terms", "label"])


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> Model:
    """Fit the model on a bounded number of rows (see ``SAMPLE``) with a label of 0 or 1.

    Rows without text or label are left out.  If only one label occurs, every text gets its share.
    """
    rows = (labelled.where(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull())
            .select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")))
    found = rows.mapInArrow(_term_sets, "terms binary, label int").toArrow()
    labels = found.column("label").to_numpy().astype(float)
    sets = [np.frombuffer(b, np.int32) for b in found.column("terms").to_pylist()]
    return _fit(sets, labels)


def _fit(sets: list[np.ndarray], labels: np.ndarray) -> Model:
    size, rng = 1 << HASH_BITS, np.random.default_rng(7)
    if not len(sets) or labels.min() == labels.max():
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(sets) else 0.01
        return Model(np.zeros(size, np.int32), np.zeros(1), np.zeros((1, FACTORS)), float(np.log(share / (1 - share))))
    sizes = np.array([len(s) for s in sets])
    ids, at = np.concatenate(sets), np.append(0, np.cumsum(sizes))
    # Terms whose use differs most between the classes, in standard errors of the log ratio, get weights and factors.
    # Other common terms get factors only: they may matter together with another term.
    on = np.bincount(ids[np.repeat(labels == 1, sizes)], minlength=size)
    off = np.bincount(ids, minlength=size) - on
    rate = np.log((on + 0.5) / (labels.sum() + 1)) - np.log((off + 0.5) / ((1 - labels).sum() + 1))
    worth = np.abs(rate) / np.sqrt(1 / (on + 0.5) + 1 / (off + 0.5))
    telling = np.flatnonzero(worth > LEAST_WORTH)
    telling = telling[np.argsort(-worth[telling], kind="stable")[:TELLING]]
    kept = np.append(telling, np.setdiff1d(np.flatnonzero(on + off >= COMMON * len(sets)), telling))
    slots = np.zeros(size, np.int32)
    slots[kept] = np.arange(1, len(kept) + 1)

    # Row 0 of ``values`` has the weights, the others the factors.
    ids, k, n = slots[ids], len(kept) + 1, len(sets)
    values, bias = rng.normal(0, 0.02, (FACTORS + 1, k)), float(np.log(labels.mean() / (1 - labels.mean())))
    values[0], values[:, 0] = 0, 0
    decay = np.array([1e-5] + [1e-2] * FACTORS)[:, None]
    m, s, order = np.zeros_like(values), np.zeros_like(values), np.empty(0, np.int64)
    for step in range(1, STEPS + 1):
        if len(order) < min(BATCH, n):
            order = rng.permutation(n)
        own, order = order[:BATCH], order[BATCH:]
        col, row = np.concatenate([ids[at[i]:at[i + 1]] for i in own]), np.repeat(np.arange(len(own)), sizes[own])
        row, col = row[col > 0], col[col > 0]
        used = values[:, col]
        total = np.stack([np.bincount(row, x, len(own)) for x in used])
        alone = np.stack([np.bincount(row, x * x, len(own)) for x in used[1:]])
        score = bias + total[0] + 0.5 * (total[1:] ** 2 - alone).sum(0)
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[own]) / len(own)
        g = decay * values + np.stack([np.bincount(col, error[row], k)] + [
            np.bincount(col, error[row] * (t[row] - x), k) for t, x in zip(total[1:], used[1:])])
        g[0, len(telling) + 1:] = 0
        m += 0.1 * (g - m)
        s += 0.01 * (g * g - s)
        rate = 0.02 * (1 - step / (STEPS + 1))
        values -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        bias -= rate * float(error.sum())
    return Model(slots, values[0], np.ascontiguousarray(values[1:].T), bias)


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability of toxicity of each text."""
    out = np.full(len(texts), model.bias)
    for ids, text in terms(texts):
        col = model.slots[ids]
        text, col = text[col > 0], col[col > 0]
        if len(col):
            rows, first = runs(text)
            v = model.factors[col]
            pairs = np.add.reduceat(v, first) ** 2 - np.add.reduceat(v ** 2, first)
            out[rows] += np.add.reduceat(model.weights[col], first) + 0.5 * pairs.sum(1)
    return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def with_toxicity(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add the score (0 to 1) to every row.  NULL and empty texts score as a text without terms."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scores(column(batch.column(text_col)), shared.value)
            yield pa.record_batch([*batch.columns, pa.array(found)], [*batch.schema.names, score_col])

    schema = docs.select("*", F.lit(0.0).alias(score_col)).schema
    return docs.mapInArrow(add, schema)
