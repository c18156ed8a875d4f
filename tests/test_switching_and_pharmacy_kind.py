"""First-fill pharmacy kinds and switches to the other drug, on hand-made patients."""

from __future__ import annotations

import datetime as dt

from rxpersist.operators import cohort as co
from rxpersist.plans import jobs

D = dt.date.fromisoformat


def test_kind_is_that_of_the_first_fill(spark):
    cohort = spark.createDataFrame([(p, "A", D("2021-01-01")) for p in ("P1", "P2", "P3", "P4")],
                                   "person_id string, drug string, start_date date")
    fills = spark.createDataFrame([
        (2, "P1", "A", D("2021-01-01"), 20), (1, "P1", "A", D("2021-01-01"), 10), (0, "P1", "A", D("2021-02-01"), 20),
        (3, "P2", "A", D("2021-01-01"), None), (4, "P2", "A", D("2021-01-01"), 10),   # no pharmacy on the first one
        (5, "P3", "A", D("2021-01-01"), 99),                                         # an unknown pharmacy
        (6, "P4", "A", D("2021-01-01"), 20),
    ], "dispensing_id long, person_id string, drug string, disp_date date, pharmacy_id long")
    pharmacies = spark.createDataFrame([(10, " Retail"), (20, "mail_order")], "pharmacy_id long, kind string")
    rows = co.with_first_pharmacy_kind(cohort, fills, pharmacies).collect()
    assert {r.person_id: r.kind for r in rows} == {"P1": "retail", "P4": "mail_order"}


def test_switch_lies_between_supply_end_and_end_of_grace(spark):
    end = D("2021-06-30")  # with 30 days of grace the supply runs out on 31 May
    cohort = spark.createDataFrame([(p, "A", end, int(p != "P6")) for p in ("P1", "P2", "P3", "P4", "P5", "P6")],
                                   "person_id string, drug string, end_date date, disc int")
    episodes = spark.createDataFrame([
        ("P1", "B", D("2021-05-31")), ("P1", "B", D("2021-06-10")), ("P2", "B", D("2021-06-30")),
        ("P3", "B", D("2021-05-30")), ("P4", "B", D("2021-07-01")), ("P5", "A", D("2021-06-10")),
        ("P6", "B", D("2021-06-10")),
    ], "person_id string, drug string, start_date date")
    assert [tuple(r) for r in co.switching(cohort, episodes, 30).collect()] == [("A", 5, 2, 0.4)]


def test_totals_agree_with_the_cohort(spark, small_dir, tmp_path):
    events = {r.strata: r.events for r in jobs.stratum_summary(spark, small_dir).collect()}
    switched = jobs.switching_after_discontinuation(spark, small_dir).collect()
    assert {f"drug={r.drug}": r.discontinued for r in switched} == events
    curve = jobs.persistence_by_pharmacy_kind(spark, small_dir, out_dir=str(tmp_path / "kind")).collect()
    first = {}
    for r in curve:
        first[r.strata] = max(first.get(r.strata, 0), r.n_risk)
    assert sum(first.values()) == sum(r.n_event + r.n_censor for r in curve) > 0
    test = spark.read.parquet(str(tmp_path / "kind" / "tests")).first()
    assert test.df == len(first) - 1 and 0 <= test.p_value <= 1
    assert {r.strata for r in spark.read.parquet(str(tmp_path / "kind" / "risk_tables")).collect()} == set(first)
