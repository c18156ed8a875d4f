"""What keeps the jobs small per task and free of repeated work on large tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from rxpersist.operators import episodes
from rxpersist.plans import jobs, outcomes
from rxpersist.sources.schemas import DISPENSINGS, PATIENTS


@pytest.fixture(scope="module")
def study_dir(spark, tmp_path_factory):
    """Twenty made-up persons with one fill each, and one scenario."""
    root = tmp_path_factory.mktemp("study")
    rows = [(i, f"P{i}", dt.date(2021, 1, 1 + i), "AB"[i % 2], 1 + i % 3, 60, 15, 7, dt.datetime(2021, 3, 1), None)
            for i in range(20)]
    spark.createDataFrame(rows, DISPENSINGS).write.parquet(f"{root}/dispensings.parquet")
    spark.createDataFrame([], PATIENTS).write.parquet(f"{root}/patients.parquet")
    spark.createDataFrame([(1, 30, 2020, 2024, "none")], "scenario_id long, grace_days int, year_from int, year_to int, "
                          "group_by string").write.parquet(f"{root}/scenarios.parquet")
    return str(root)


@pytest.mark.parametrize("job", [jobs.grace_sensitivity, jobs.logrank_expected, jobs.logrank_two_sample])
def test_curves_and_tests_read_the_stored_event_table(spark, study_dir, job):
    result = job(spark, study_dir)
    assert result.count() > 0
    assert not [f for f in result.inputFiles() if "dispensings" in f]


@pytest.mark.parametrize("job", [outcomes.treatment_states_by_month, outcomes.treatment_restarts])
def test_first_and_all_episodes_come_from_one_stored_table(spark, study_dir, job):
    result = job(spark, study_dir)
    assert result.count() > 0
    assert not [f for f in result.inputFiles() if "dispensings" in f]


def test_histories_stay_in_all_partitions(spark, study_dir):
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    current = jobs.current_fills(spark, study_dir)
    assert episodes.by_person(episodes.daily_totals(current)).rdd.getNumPartitions() == partitions


def test_larger_tables_get_more_partitions_of_histories(spark, study_dir, monkeypatch):
    size = sum(f.stat().st_size for f in Path(study_dir, "dispensings.parquet").glob("*.parquet"))
    monkeypatch.setattr(episodes, "INPUT_PER_PARTITION", size / 50)
    daily = episodes.daily_totals(jobs.current_fills(spark, study_dir))
    assert episodes.by_person(daily).rdd.getNumPartitions() == 50


def test_larger_tables_get_more_partitions_of_records(spark, study_dir, monkeypatch):
    size = sum(f.stat().st_size for f in Path(study_dir, "dispensings.parquet").glob("*.parquet"))
    monkeypatch.setattr(episodes, "INPUT_PER_PARTITION", size / 50)
    assert jobs.current_fills(spark, study_dir).rdd.getNumPartitions() == 50


def test_larger_tables_get_more_partitions_of_daily_totals(spark, study_dir, monkeypatch):
    size = sum(f.stat().st_size for f in Path(study_dir, "dispensings.parquet").glob("*.parquet"))
    monkeypatch.setattr(episodes, "INPUT_PER_PARTITION", size / 50)
    assert jobs.daily_totals(spark, study_dir).rdd.getNumPartitions() == 50


def test_larger_tables_get_more_partitions_of_numbered_fills(spark, study_dir, monkeypatch):
    monkeypatch.setattr(episodes, "INPUT_PER_PARTITION", 200)
    history = jobs.ordered_history(spark, study_dir)
    assert history.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted((r.person_id, r.seq) for r in history.collect()) == sorted((f"P{i}", 1) for i in range(20))
