"""Hazard ratios, treatment states, adherence, carried-over supply, competing reasons and bootstrap limits."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duckdb_rows, spark_rows
from rxpersist.operators import hazards, outcomes, resampling, supply
from rxpersist.plans import jobs
from rxpersist.plans import outcomes as oc
from rxpersist.plans import outcomes_sql as sql

D = dt.date.fromisoformat
# Weeks of remission in the 6-MP leukaemia trial (Freireich et al. 1963); negative times are censored.
SIX_MP = [6, 6, 6, -6, 7, -9, 10, -10, -11, 13, 16, -17, -19, -20, 22, 23, -25, -32, -32, -34, -35]
PLACEBO = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]

CASES = {
    "treatment_states_by_month": sql.TREATMENT_STATES_SQL,
    "treatment_restarts": sql.TREATMENT_RESTARTS_SQL,
    "treatment_end_reasons": sql.TREATMENT_END_REASONS_SQL,
    "first_year_adherence": sql.FIRST_YEAR_ADHERENCE_SQL,
    "yearly_drug_use": sql.YEARLY_DRUG_USE_SQL,
    "carryover_episodes": sql.CARRYOVER_EPISODES_SQL,
}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue("small_dir" if which == "small" else "odd_dir")
    df = getattr(oc, name)(spark, data_dir)
    assert_same_rows(spark_rows(df), duckdb_rows(CASES[name], data_dir, df.columns))


def _trial(spark, groups):
    rows = [(float(abs(t)), int(t > 0), arm) for arm, times in groups.items() for t in times]
    return spark.createDataFrame(rows, "time_months double, disc int, arm string")


def test_hazard_ratio_of_the_six_mp_trial(spark):
    row = hazards.hazard_ratios(_trial(spark, {"6-MP": SIX_MP, "placebo": PLACEBO}), {"placebo": F.col("arm") == "placebo"}).first()
    assert (round(row.coef, 6), round(row.std_err, 6), row.n, row.events) == (1.572125, 0.412397, 42, 30)
    assert row.hazard_ratio == pytest.approx(math.exp(row.coef)) and row.lower < row.hazard_ratio < row.upper
    assert row.p_value == pytest.approx(1.378e-4, rel=1e-2)


@pytest.mark.parametrize("groups", [
    {}, {"6-MP": [-3, -4], "placebo": [-5]},          # nobody, no events
    {"6-MP": SIX_MP},                                 # only one group
    {"6-MP": [-3, -9, -9], "placebo": [1, 2, 9]},     # one group without events
    {"6-MP": [5, 6], "placebo": [1, 2]},              # one group always first
])
def test_no_estimates_without_a_finite_maximum(spark, groups):
    row = hazards.hazard_ratios(_trial(spark, groups), {"placebo": F.col("arm") == "placebo"}).first()
    assert row.coef is row.std_err is row.hazard_ratio is row.lower is row.upper is row.p_value is None
    assert (row.n, row.events) == (sum(map(len, groups.values())), sum(t > 0 for g in groups.values() for t in g))


def test_terms_that_repeat_each_other_have_no_estimates(spark):
    arm = F.col("arm") == "placebo"
    rows = hazards.hazard_ratios(_trial(spark, {"6-MP": SIX_MP, "placebo": PLACEBO}), {"a": arm, "b": ~arm}).collect()
    assert [r.coef for r in rows] == [None, None]


def test_study_model_is_at_a_maximum(spark, small_dir):
    rows = oc.discontinuation_hazard_ratios(spark, small_dir).collect()
    assert {r.term for r in rows} == {"drug=B", "sex=Male", "age_group=65+"} and len({(r.n, r.events) for r in rows}) == 1
    cohort = jobs.strata(spark, small_dir).join(jobs.demographics(spark, small_dir), "person_id").dropna(
        subset=["sex", "age_group"]).collect()
    assert rows[0].n == len(cohort)
    x = np.array([[r.drug == "B", r.sex == "Male", r.age_group == "65+"] for r in cohort], float)
    time, event = np.array([r.time_months for r in cohort]), np.array([r.disc for r in cohort])
    order = {r.term: r.coef for r in rows}
    best = np.array([order["drug=B"], order["sex=Male"], order["age_group=65+"]])

    def likelihood(beta):  # the sum over persons and tied events, as published
        score, total = x @ beta, 0.0
        for t in np.unique(time[event == 1]):
            dead, there = score[(time == t) & (event == 1)], np.exp(score[time >= t]).sum()
            total += dead.sum() - sum(math.log(there - i / len(dead) * np.exp(dead).sum()) for i in range(len(dead)))
        return total

    for i in range(3):
        for step in (-1e-3, 1e-3):
            assert likelihood(best + step * np.eye(3)[i]) < likelihood(best)


def test_states_add_up_and_start_on_the_first_drug(spark, small_dir):
    rows = oc.treatment_states_by_month(spark, small_dir).collect()
    for r in rows:
        assert r.first_only + r.other_only + r.both + r.neither == r.persons > 0
        assert r.month > 0 or r.first_only + r.both == r.persons
    for drug in "AB":
        persons = [r.persons for r in sorted(rows, key=lambda r: r.month) if r.drug == drug]
        assert persons == sorted(persons, reverse=True)


def test_carried_over_supply_equals_a_walk_over_the_fills(spark):
    rng = np.random.default_rng(5)
    histories = {f"P{i}": sorted(rng.choice(900, rng.integers(1, 30), replace=False).tolist()) for i in range(60)}
    rows = [(p, "A", D("2020-01-01") + dt.timedelta(days=d), int(rng.integers(0, 400)), int(rng.integers(1, 4)))
            for p, days in histories.items() for d in days]
    daily = spark.createDataFrame(rows, "person_id string, drug string, disp_date date, total_tab long, dose int")
    expected = []
    for person in histories:
        out = epi = start = gap = None
        for _, _, day, tablets, dose in sorted(r for r in rows if r[0] == person):
            if out is None or (day - out).days > 30:
                if out is not None:
                    expected.append((person, "A", epi, start, out, out + dt.timedelta(days=30), gap))
                epi, start, gap, begin = (epi or 0) + 1, day, 0, day
            else:
                gap, begin = gap + max(0, (day - out).days), max(day, out)
            out = begin + dt.timedelta(days=math.ceil(tablets / dose))
        expected.append((person, "A", epi, start, out, out + dt.timedelta(days=30), gap))
    assert_same_rows(spark_rows(supply.carryover_episodes(daily, 30)), expected)


def test_dose_is_the_latest_one_valid(spark):
    doses = spark.createDataFrame([(1, "A", D("2020-01-01"), 1), (2, "A", D("2021-01-01"), 3), (3, "A", D("2021-01-01"), 4),
                                   (4, "A", D("2022-01-01"), 0), (5, "C", D("2019-01-01"), 1)],
                                  "dose_id long, drug string, valid_from date, units_per_day int")
    days = spark.createDataFrame([("A", D(d)) for d in ("2019-12-31", "2020-12-31", "2021-01-01", "2022-01-01")] + [("B", D("2021-01-01"))],
                                 "drug string, disp_date date")
    found = supply.daily_doses(days, supply.dose_history(doses)).collect()
    assert {(r.drug, str(r.disp_date)): r.dose for r in found} == {
        ("A", "2019-12-31"): 2, ("A", "2020-12-31"): 1, ("A", "2021-01-01"): 4, ("A", "2022-01-01"): 2, ("B", "2021-01-01"): 2}


def test_incidences_and_treated_share_add_up_to_one(spark, small_dir):
    rows = oc.treatment_end_reasons(spark, small_dir).collect()
    for r in rows:
        assert r.cif_stopped + r.cif_switched + r.cif_died + r.on_treatment == pytest.approx(1)
    nobody = spark.createDataFrame([], "exit_id long, person_id string, exit_date date, reason string")
    first, episodes = oc._first_and_all(spark, small_dir, 90)
    alone = outcomes.cumulative_incidence(outcomes.end_reasons(first, episodes, nobody, 90), ["drug"]).collect()
    surv = {(r.strata, r.time): r.surv for r in jobs.km_by_drug(spark, small_dir).collect()}
    assert {(f"drug={r.drug}", r.time) for r in alone} == set(surv)
    assert all(r.on_treatment == pytest.approx(surv[f"drug={r.drug}", r.time]) for r in alone)


def test_median_limits(spark, small_dir):
    rows = {r.comparison: r for r in oc.median_persistence_limits(spark, small_dir, resamples=200).collect()}
    medians = {r.strata: r.median_months for r in jobs.median_persistence(spark, small_dir).collect()}
    assert {k: rows[k].estimate for k in medians} == medians and set(rows) == {*medians, "B minus A"}
    assert all(r.lower <= r.estimate <= r.upper for r in rows.values())
    first, _ = oc._first_and_all(spark, small_dir, 90)
    again = resampling.median_limits(first.repartition(7, "time_months"), resamples=200).collect()
    assert {r.comparison: r for r in again} == rows


def test_median_limits_of_no_cohort_are_null(spark):
    nobody = spark.createDataFrame([], "person_id string, drug string, time_months double, disc int")
    rows = resampling.median_limits(nobody, resamples=20).collect()
    assert sorted(tuple(r) for r in rows) == [(c, None, None, None) for c in ("B minus A", "drug=A", "drug=B")]


def test_median_limits_cover_the_true_median(spark):
    # Made-up times with a known median: uniform whole numbers from 0 to 100, so 50.
    rng, hits = np.random.default_rng(11), 0
    for _ in range(5):
        rows = [(f"P{i}", "AB"[i % 2], float(t), 1) for i, t in enumerate(rng.integers(0, 101, 600))]
        first = spark.createDataFrame(rows, "person_id string, drug string, time_months double, disc int").coalesce(1)
        hits += sum(r.lower <= (0 if r.comparison == "B minus A" else 50) <= r.upper
                    for r in resampling.median_limits(first, resamples=200).collect())
    assert hits >= 12
