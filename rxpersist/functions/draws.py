"""Reproducible random draws as column expressions.

A draw is a function of the seed, the name of the draw and the row's key
only, so the generated data never depends on partitioning, row order or the
number of executors.  The uniform value is the first 13 hex digits (52 bits)
of ``md5("seed:name:key")`` divided by 2^52.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(2 ** 52)


def uniform(seed: int, name: str, *key: Column) -> Column:
    """A uniform draw in [0, 1) from the seed, a draw name and key columns."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(name), *[k.cast("string") for k in key])
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("long").cast("double") / F.lit(_TWO_POW_52)


def choice(values: list, u: Column) -> Column:
    """Pick one of ``values`` with equal probability from a uniform draw."""
    idx = F.floor(u * len(values)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def poisson_cdf(rate: float, tail: float = 1e-15) -> list[float]:
    """CDF of Poisson(rate) at 0, 1, 2, ... until the remaining tail is below ``tail``."""
    if rate < 0:
        raise ValueError(f"rate must be at least 0, got {rate!r}")
    p = math.exp(-rate)
    cdf, k = [p], 0
    while 1.0 - cdf[-1] > tail and k < rate + 40 * math.sqrt(rate + 1) + 40:
        k += 1
        p *= rate / k
        cdf.append(cdf[-1] + p)
    return cdf


def poisson(rate: Column, u: Column, rates) -> Column:
    """Poisson(rate) by inverse CDF: the number of CDF values below ``u``.

    ``rates`` lists every value ``rate`` can take (a handful, known from the
    parameters); their CDF arrays are literals in the plan, so a draw is one
    map lookup and one array filter per row.  A NULL or unlisted rate gives
    NULL.
    """
    pairs = []
    for r in sorted({float(x) for x in rates}):
        pairs += [F.lit(r), F.array(*[F.lit(c) for c in poisson_cdf(r)])]
    cdf = F.element_at(F.create_map(*pairs), rate.cast("double"))
    return F.when(cdf.isNotNull(), F.size(F.filter(cdf, lambda c: c < u)))
