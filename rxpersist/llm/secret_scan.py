"""Secret scans: known credential formats, and long tokens that look random.

Known formats are found by pattern.  Other long tokens pass a battery of randomness
tests in the alphabet they seem to be written in (hexadecimal, letters and digits,
or base64): a chi-squared test of uniform character use, a runs test around the
middle of the alphabet, and a test of serial correlation.  A key drawn at random
passes all three; words, paths, ruled lines and repeated patterns fail at least one.

Calling a token structured is a discovery in the sense of Benjamini and Hochberg.
Their procedure runs over the whole corpus, separately per length band, because a
short token gives the tests less power than a long one.  At most ``FALSE_SHARE`` of
the tokens set aside as structured are expected to be random.  The p-values are
counted in bins, so the procedure sees a table of fixed size.

Everything is column expressions; spans are in code points, end exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
#: A token with both a digit and a letter, long enough for the tests to tell a key from a word.  ``=`` only pads
#: its end, so in ``NAME=value`` the name and the value are tokens of their own.
TOKEN = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
         r"(?:[A-Za-z0-9+/_-]{24,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
         r"|(?:[A-Za-z0-9+/_-]{23}={1,2}|[A-Za-z0-9+/_-]{22}==)(?![A-Za-z0-9+/_=-]))")
KINDS = ("assign", "access", "hex", "random")
#: Lower ends of the length bands.
BANDS = (24, 32, 48, 96)
FALSE_SHARE = 0.05
BINS = 10_000
SPAN = "array<struct<start:int,kind:int,end:int,found:string>>"


def spans(text: Column, pattern: str, kind: int, least: tuple[int, int] = (0, 1)) -> Column:
    """Leftmost non-overlapping matches of a pattern as spans; ``least`` is (group, least length of it).

    The pieces between matches and the matches themselves alternate, so their lengths give positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(least[0]))
    pieces = F.split(text, pattern, -1)
    walk = F.aggregate(
        F.arrays_zip(whole.alias("whole"), part.alias("part"), F.slice(pieces, 1, F.size(whole)).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out")),
        lambda acc, m: F.struct(
            (acc["at"] + F.length(m["gap"]) + F.length(m["whole"])).alias("at"),
            F.when(F.length(m["part"]) >= least[1], F.concat(acc["out"], F.array(F.struct(
                (acc["at"] + F.length(m["gap"])).alias("start"), F.lit(kind).alias("kind"),
                (acc["at"] + F.length(m["gap"]) + F.length(m["whole"])).alias("end"),
                m["whole"].alias("found"))))).otherwise(acc["out"]).alias("out")))["out"]
    return F.when(text.rlike(pattern), walk).otherwise(F.array().cast(SPAN))


def normal_tail(z: Column) -> Column:
    """Two-sided tail of the standard normal distribution (Abramowitz and Stegun 7.1.26, error below 2e-7)."""
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = 1 / (1 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), poly * F.exp(-x * x)))


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def battery(codes: Column, letters: Column) -> Column:
    """Smallest p-value of the three tests, times three, for character codes from 1 to ``letters``."""
    n = F.size(codes).cast("double")
    squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda acc, c: acc + F.pow(
        F.size(F.filter(codes, lambda x: x == c)).cast("double"), F.lit(2.0)))
    df = letters - 1.0
    uneven = (squares * letters / n - n - df) / F.sqrt(2 * df * (n - 1) / n)
    chi = F.when(uneven > 0, normal_tail(uneven) / 2).otherwise(1.0)

    nexts = F.slice(codes, 2, F.size(codes))
    pairs = F.filter(F.zip_with(codes, nexts, lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                     lambda p: p["b"].isNotNull())
    half = letters / 2
    high = F.size(F.filter(codes, lambda c: c > half)).cast("double")
    expected = 2 * high * (n - high) / n + 1
    turns = F.size(F.filter(pairs, lambda p: (p["a"] > half) != (p["b"] > half))) + 1
    spread = (expected - 1) * (expected - 2) / (n - 1)
    runs = F.when(spread > 0, normal_tail((turns - expected) / F.sqrt(spread))).otherwise(0.0)

    middle, variance = (letters + 1) / 2, (letters * letters - 1) / 12
    product = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + (p["a"] - middle) * (p["b"] - middle))
    serial = normal_tail(product / variance / F.sqrt(n - 1))
    return F.least(F.lit(1.0), 3 * F.least(chi, runs, serial))


#: Encodings a token may be written in: pattern that tells it, and its alphabet in order.
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (("^[0-9a-f-]+$", "0123456789abcdef"), ("^[0-9A-F-]+$", "0123456789ABCDEF"),
             ("^[0-9a-z]+$", DIGITS + LOWER), ("^[0-9A-Z]+$", DIGITS + LOWER.upper()),
             ("^", DIGITS + LOWER.upper() + LOWER + "+/"))


def structure_p(token: Column) -> Column:
    """How likely a token drawn at random from its alphabet looks at least this structured."""
    alphabet = F.coalesce(*(F.when(token.rlike(pattern), F.lit(letters)) for pattern, letters in ENCODINGS))
    plain = F.when(F.length(alphabet) == 16, F.regexp_replace(token, "-", "")).otherwise(
        F.translate(F.regexp_replace(token, "=+$", ""), "-_", "+/"))
    codes = F.transform(F.split(plain, "(?!^)(?!$)"), lambda c: F.instr(alphabet, c).cast("double"))
    return let(F.struct(codes.alias("codes"), F.length(alphabet).cast("double").alias("letters")), lambda x: F.when(
        F.size(x["codes"]) >= BANDS[0] // 2, battery(x["codes"], x["letters"])).otherwise(0.0))


def band(token: Column) -> Column:
    return reduce(Column.__add__, ((F.length(token) >= b).cast("int") for b in BANDS)) - 1


def random_limits(docs: DataFrame, text_col: str = "text") -> list[float]:
    """Per length band, the largest p-value at which a token counts as structured (-1: none does)."""
    found = docs.select(F.explode(spans(F.col(text_col), TOKEN, 3)).alias("s")).select(F.col("s.found").alias("token"))
    bins = found.groupBy(band(F.col("token")).alias("band"),
                         F.ceil(structure_p(F.col("token")) * BINS).cast("int").alias("bin")).count().collect()
    limits = []
    for b in range(len(BANDS)):
        counts = sorted((r["bin"], r["count"]) for r in bins if r["band"] == b)
        total, seen, limit = sum(n for _, n in counts), 0, -1.0
        for at, n in counts:
            seen += n
            if at / BINS <= FALSE_SHARE * seen / total:
                limit = at / BINS
        limits.append(limit)
    return limits


def with_secrets(docs: DataFrame, text_col: str = "text", name: str = "secrets") -> DataFrame:
    """Add ``name``, every document's spans by start, then kind (an index into ``KINDS``).

    A NULL or empty text has none.  A random token that overlaps a known format is not listed again.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    limits = F.array(*(F.lit(x) for x in random_limits(docs, text_col)))
    known = F.concat(spans(text, ASSIGN, 0, (2, 6)), spans(text, ACCESS, 1, (0, 20)), spans(text, HEX, 2))
    rows = docs.withColumn("known__", known).withColumn("tokens__", spans(text, TOKEN, 3))
    loose = F.filter("tokens__", lambda t: ~F.exists("known__", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
                     & (structure_p(t["found"]) > F.get(limits, band(t["found"]))))
    return rows.withColumn(name, F.array_sort(F.concat("known__", loose))).drop("known__", "tokens__")


def redact(docs: DataFrame, mask: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """The documents with every secret replaced by ``mask``; other texts stay as they are, NULL too."""
    text = F.col(text_col)
    cut = F.aggregate(F.col("secrets__"), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(s["start"] < acc["at"], acc["out"]).otherwise(F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))).alias("out")))
    clean = let(cut, lambda c: F.concat(c["out"], F.substring(text, c["at"] + 1, F.length(text))))
    found = with_secrets(docs, text_col, "secrets__")
    return found.withColumn(text_col, F.when(F.size("secrets__") > 0, clean).otherwise(text)).drop("secrets__")


def spans_text(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
