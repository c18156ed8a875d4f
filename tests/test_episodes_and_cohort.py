"""Episodes and cohort on nine hand-made patients that cover the boundaries.

Grace 30 days, 2 tablets a day, starts from 2020-01-01, study end
2024-12-31.  Each patient checks one rule: same-day fills add up, a fill on
the end date continues, the end is the largest not the last, the
previous-row rule splits inside covered time, a start-date tie keeps both
drugs, ending on study end is censored, no washout, zero follow-up.
"""

from __future__ import annotations

import datetime as dt

import pytest

from rxpersist.operators import cohort as co
from rxpersist.operators import episodes as ep
from rxpersist.plans import analyses as an

D = dt.date.fromisoformat

FILLS = [
    ("P0001", "2020-01-01", "A", 1, 60, 15),
    ("P0001", "2020-01-01", "A", 2, 100, 50),
    ("P0002", "2020-01-01", "A", 1, 60, 15),
    ("P0002", "2020-03-01", "A", 1, 60, 15),
    ("P0002", "2020-05-01", "A", 1, 60, 15),
    ("P0003", "2020-01-01", "A", 3, 168, 42),
    ("P0003", "2020-01-10", "A", 1, 60, 15),
    ("P0003", "2020-06-01", "A", 1, 60, 15),
    ("P0004", "2021-03-15", "A", 1, 60, 15),
    ("P0004", "2021-03-15", "B", 1, 100, 50),
    ("P0005", "2024-11-01", "B", 1, 60, 15),
    ("P0006", "2024-10-31", "B", 1, 60, 15),
    ("P0007", "2019-06-01", "A", 1, 60, 15),
    ("P0007", "2022-06-01", "B", 1, 61, 15),
    ("P0008", "2024-12-31", "A", 1, 60, 15),
    ("P0009", "2024-01-01", "B", 1, 168, 84),
]

# person, drug, epi_id, start, end, disc, time_months (None: not in the cohort)
EXPECTED = [
    ("P0001", "A", 1, "2020-01-01", "2020-06-09", 1, 5.3),
    ("P0002", "A", 1, "2020-01-01", "2020-04-30", 1, 4.0),
    ("P0002", "A", 2, "2020-05-01", "2020-06-30", None, None),
    ("P0003", "A", 1, "2020-01-01", "2020-10-09", 1, 9.3),
    ("P0003", "A", 2, "2020-06-01", "2020-07-31", None, None),
    ("P0004", "A", 1, "2021-03-15", "2021-05-14", 1, 2.0),
    ("P0004", "B", 1, "2021-03-15", "2021-06-03", 1, 2.6),
    ("P0005", "B", 1, "2024-11-01", "2024-12-31", 0, 2.0),
    ("P0006", "B", 1, "2024-10-31", "2024-12-30", 1, 2.0),
    ("P0007", "A", 1, "2019-06-01", "2019-07-31", None, None),
    ("P0007", "B", 1, "2022-06-01", "2022-08-01", 1, 2.0),
    ("P0008", "A", 1, "2024-12-31", "2025-03-01", 0, 0.0),
    ("P0009", "B", 1, "2024-01-01", "2024-04-24", 1, 3.8),
]


@pytest.fixture(scope="module")
def fills(spark):
    rows = [(i + 1, p, D(d), drug, n, u, ddd) for i, (p, d, drug, n, u, ddd) in enumerate(FILLS)]
    return spark.createDataFrame(
        rows, "dispensing_id long, person_id string, disp_date date, drug string, num_pack int, "
              "units_pack int, ddd_pack int")


@pytest.fixture(scope="module")
def demographics(spark):
    people = sorted({f[0] for f in FILLS})
    return spark.createDataFrame([(p, "Female", "65+") for p in people],
                                 "person_id string, sex string, age_group string")


def test_daily_totals_add_same_day_fills(fills):
    daily = ep.daily_totals(fills).where("person_id = 'P0001'").collect()
    assert [(r.total_tab, r.total_ddd) for r in daily] == [(260, 115)]


def test_episodes(fills):
    eps = ep.build_episodes(ep.daily_totals(fills), grace_days=30)
    got = {(r.person_id, r.drug, r.epi_id, r.start_date.isoformat(), r.end_date.isoformat())
           for r in eps.collect()}
    assert got == {e[:5] for e in EXPECTED}


def test_cohort(fills, demographics):
    cohort = an.cohort_by_grace(fills, demographics, grace_days=30)
    got = {(r.person_id, r.drug, r.epi_id, r.start_date.isoformat(), r.end_date.isoformat(), r.disc,
            r.time_months) for r in cohort.collect()}
    assert got == {e for e in EXPECTED if e[5] is not None}


def test_year_range_ends_on_first_of_january(fills, demographics):
    cohort = an.cohort_by_grace(fills, demographics, grace_days=30,
                                window_from=dt.date(2020, 1, 1), window_to=dt.date(2024, 1, 1))
    people = {r.person_id for r in cohort.collect()}
    assert "P0009" in people
    assert not people & {"P0005", "P0006", "P0008"}


def test_index_year_range_equal_years_select_one_day(fills):
    eps = ep.build_episodes(ep.daily_totals(fills), grace_days=30)
    kept = co.index_year_range(eps, 2024, 2024).collect()
    assert {r.start_date for r in kept} == {dt.date(2024, 1, 1)}


@pytest.mark.parametrize("bad", [-1, 1.5, None, "30", True])
def test_grace_period_is_validated(bad):
    with pytest.raises(ValueError):
        ep.validate_grace(bad)


@pytest.mark.parametrize("years", [(2019, 2024), (2023, 2022), (2020, 2025), (2020.5, 2021)])
def test_year_range_is_validated(years):
    with pytest.raises(ValueError):
        co.validate_years(*years)


def test_longer_grace_never_adds_episodes(fills):
    daily = ep.daily_totals(fills)
    counts = [ep.build_episodes(daily, grace_days=g).count() for g in (0, 30, 90, 180)]
    assert counts == sorted(counts, reverse=True)


def test_result_does_not_depend_on_partitioning(fills, demographics):
    one = an.cohort_by_grace(fills.coalesce(1), demographics, grace_days=30).collect()
    many = an.cohort_by_grace(fills.repartition(7, "disp_date"), demographics, grace_days=30).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_one_pass_over_graces_equals_separate_builds(spark, request, which):
    from rxpersist.plans import jobs
    from pyspark.sql import functions as F
    data_dir = request.getfixturevalue("small_dir" if which == "small" else "odd_dir")
    daily = an.prepared_daily(jobs.current_fills(spark, data_dir))
    graces = [0, 1, 30, 90, 180]
    together = ep.episodes_for_graces(daily, graces)
    for g in graces:
        alone = ep.build_episodes(daily, g).select(F.lit(g).alias("grace_days"), "*")
        mine = together.where(F.col("grace_days") == g)
        assert mine.exceptAll(alone).count() == 0 and alone.exceptAll(mine).count() == 0


def test_grace_periods_in_chunks_equal_one_pass(spark, small_dir, monkeypatch):
    from rxpersist.plans import jobs
    daily = an.prepared_daily(jobs.current_fills(spark, small_dir))
    graces = spark.createDataFrame([(g,) for g in (0, 30, 60, 90, 180)], "grace_days int")
    whole = an.episodes_by_grace(daily, graces)
    monkeypatch.setattr(an, "MAX_GRACE_COLUMNS", 2)
    chunked = an.episodes_by_grace(daily, graces)
    assert whole.exceptAll(chunked).count() == 0 and chunked.exceptAll(whole).count() == 0
    empty = an.episodes_by_grace(daily, graces.where("grace_days < 0"))
    assert empty.count() == 0 and empty.columns == whole.columns
