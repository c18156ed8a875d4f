"""Kaplan-Meier, risk table and log-rank tests on published trial data.

Weeks of remission in the 6-MP leukaemia trial (Freireich et al. 1963,
Gehan 1965); a ``+`` marks a censored time.  The expected values are the
widely quoted ones for this data.  The k-group test is also checked against
a direct NumPy computation on made-up groups.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from rxpersist.functions.stats import chisq_upper_tail, p_label
from rxpersist.operators import logrank as lr
from rxpersist.operators import survival as sv

SIX_MP = "6, 6, 6, 6+, 7, 9+, 10, 10+, 11+, 13, 16, 17+, 19+, 20+, 22, 23, 25+, 32+, 32+, 34+, 35+"
PLACEBO = "1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23"


def _rows(arm, text):
    out = []
    for item in text.split(","):
        item = item.strip()
        out.append((arm, float(item.rstrip("+")), 0 if item.endswith("+") else 1))
    return out


@pytest.fixture(scope="module")
def events(spark):
    df = spark.createDataFrame(_rows("6-MP", SIX_MP) + _rows("placebo", PLACEBO),
                               "strata string, time double, event int")
    return sv.event_table(df, ["strata"], time="time", event="event").cache()


CURVE = [
    ("6-MP", 6, 21, 3, 1, 0.857143, 0.089087, 0.719817, 1.000000, 0.142857),
    ("6-MP", 7, 17, 1, 0, 0.806723, 0.107764, 0.653124, 0.996444, 0.201681),
    ("6-MP", 10, 15, 1, 1, 0.752941, 0.127964, 0.585919, 0.967575, 0.268347),
    ("6-MP", 13, 12, 1, 0, 0.690196, 0.154760, 0.509613, 0.934769, 0.351681),
    ("6-MP", 16, 11, 1, 0, 0.627451, 0.181773, 0.439394, 0.895995, 0.442590),
    ("6-MP", 22, 7, 1, 0, 0.537815, 0.238435, 0.337037, 0.858201, 0.585447),
    ("6-MP", 23, 6, 1, 0, 0.448179, 0.300307, 0.248788, 0.807372, 0.752114),
    ("placebo", 22, 2, 1, 0, 0.047619, 0.975900, 0.007032, 0.322454, 2.527182),
    ("placebo", 23, 1, 1, 0, 0.000000, None, None, None, 3.527182),
]


def test_curve_rows(events):
    curve = {(r.strata, r.time): r for r in sv.km_confidence(events, ["strata"]).collect()}
    for arm, t, n, d, c, surv, se, lo, hi, ch in CURVE:
        r = curve[(arm, float(t))]
        assert (r.n_risk, r.n_event, r.n_censor) == (n, d, c)
        assert r.surv == pytest.approx(surv, abs=1e-6)
        assert r.cumhaz == pytest.approx(ch, abs=1e-6)
        for got, want in ((r.std_err, se), (r.lower, lo), (r.upper, hi)):
            assert (got is None) if want is None else got == pytest.approx(want, abs=1e-6)


def test_curve_never_rises_and_lies_in_band(events):
    rows = sorted(sv.km_confidence(events, ["strata"]).collect(), key=lambda r: (r.strata, r.time))
    for a, b in zip(rows, rows[1:]):
        if a.strata == b.strata:
            assert b.surv <= a.surv + 1e-12
    for r in rows:
        if r.surv > 0:
            assert r.lower <= r.surv <= r.upper <= 1.0


def test_risk_table(events):
    table = {(r.strata, r.time): r.n_risk for r in sv.risk_table(events, ["strata"], [0, 10, 20, 30]).collect()}
    assert [table[("6-MP", t)] for t in (0.0, 10.0, 20.0, 30.0)] == [21, 15, 8, 4]
    assert [table[("placebo", t)] for t in (0.0, 10.0, 20.0, 30.0)] == [21, 8, 2, 0]


def test_logrank(events):
    oe = {r.strata: r for r in lr.logrank_expected(events).collect()}
    assert oe["6-MP"].observed == 9 and oe["placebo"].observed == 21
    assert oe["6-MP"].expected == pytest.approx(19.250501, abs=1e-6)
    assert oe["placebo"].expected == pytest.approx(10.749499, abs=1e-6)
    two = lr.logrank_two_sample(events, first="6-MP", second="placebo").first()
    assert two.chisq == pytest.approx(16.792941, abs=1e-6) and two.df == 1
    k = lr.logrank_k_sample(events).first()
    assert k.chisq == pytest.approx(16.792941, abs=1e-6) and k.df == 1
    p = lr.with_pvalue(lr.logrank_k_sample(events)).first()
    assert p.p_value == pytest.approx(4.1688e-05, rel=1e-4)
    assert p.p_label == "p < 0.0001"


def test_pvalue_function():
    assert chisq_upper_tail(0.0, 3) == 1.0
    assert chisq_upper_tail(None, 1) is None
    assert chisq_upper_tail(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert chisq_upper_tail(7.814728, 3) == pytest.approx(0.05, abs=1e-6)
    assert chisq_upper_tail(9.487729, 4) == pytest.approx(0.05, abs=1e-6)
    assert p_label(0.04213) == "p = 0.042"
    assert p_label(0.5) == "p = 0.5"


def _brute_force_k_sample(rows):
    """Direct log-rank statistic over k groups (one group dropped)."""
    groups = sorted({g for g, _, _ in rows})
    times = sorted({t for _, t, e in rows if e == 1})
    k = len(groups)
    o, e, v = np.zeros(k), np.zeros(k), np.zeros((k, k))
    for t in times:
        n_g = np.array([sum(1 for g2, t2, _ in rows if g2 == g and t2 >= t) for g in groups], float)
        d_g = np.array([sum(1 for g2, t2, e2 in rows if g2 == g and t2 == t and e2 == 1) for g in groups], float)
        n, d = n_g.sum(), d_g.sum()
        o += d_g
        e += d * n_g / n
        if n > 1:
            v += d * (n - d) / (n - 1) * (np.diag(n_g / n) - np.outer(n_g, n_g) / n ** 2)
    z = (o - e)[1:]
    return float(z @ np.linalg.solve(v[1:, 1:], z)), k - 1


def test_k_sample_matches_direct_computation(spark):
    rnd = random.Random(7)
    # Made-up follow-up times for four groups with different event rates.
    rows = [(g, float(rnd.randint(1, 30)), int(rnd.random() < p))
            for g, p in (("a", 0.9), ("b", 0.6), ("c", 0.5), ("d", 0.3)) for _ in range(40)]
    df = spark.createDataFrame(rows, "strata string, time double, event int")
    got = lr.logrank_k_sample(sv.event_table(df, ["strata"], time="time", event="event")).first()
    want, df_ = _brute_force_k_sample(rows)
    assert got.df == df_
    assert got.chisq == pytest.approx(want, rel=1e-9)


def test_one_stratum_gives_null_statistic(spark):
    df = spark.createDataFrame([("x", 1.0, 1), ("x", 2.0, 0)], "strata string, time double, event int")
    got = lr.logrank_k_sample(sv.event_table(df, ["strata"], time="time", event="event")).first()
    assert got.chisq is None and got.df == 0


def test_median_and_horizons(events):
    curve = sv.km_confidence(events, ["strata"])
    med = {r.strata: r.median_months for r in sv.median_survival(curve, ["strata"]).collect()}
    assert med == {"6-MP": 23.0, "placebo": 8.0}
    at = {(r.strata, r.horizon): r for r in sv.at_horizons(curve, ["strata"], [0.5, 10.0, 40.0]).collect()}
    assert at[("6-MP", 0.5)].surv == 1.0 and at[("6-MP", 0.5)].n_risk == 21
    assert at[("6-MP", 10.0)].surv == pytest.approx(0.752941, abs=1e-6)
    assert at[("placebo", 40.0)].surv == 0.0 and at[("placebo", 40.0)].lower is None
    assert math.isclose(at[("6-MP", 40.0)].surv, 0.448179, abs_tol=1e-6)
