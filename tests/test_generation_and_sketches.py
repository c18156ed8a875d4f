"""Synthetic data, approximate aggregates and the settings sweep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxpersist.operators import survival as sv
from rxpersist.operators import synth as sy
from rxpersist.plans import jobs


def test_synthetic_data_is_reproducible_and_in_range(spark):
    ids = spark.range(1, 3001).select(F.format_string("P%04d", "id").alias("person_id"))
    persons = sy.synth_persons(ids, seed=5)
    a = sy.synth_dispensings(persons, seed=5)
    b = sy.synth_dispensings(sy.synth_persons(ids.repartition(11), seed=5), seed=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    stats = a.agg(F.min("disp_date"), F.max("disp_date"), F.count(F.lit(1))).first()
    assert str(stats[0]) >= "2020-01-01" and str(stats[1]) <= "2024-12-31"
    assert 15 <= stats[2] / 3000 <= 19
    assert {r[0] for r in a.select("num_pack").distinct().collect()} == {1, 2, 3}
    assert {r[0] for r in a.select("units_pack").distinct().collect()} == {168, 60, 100}
    assert {r[0] for r in a.select("ddd_pack").distinct().collect()} == {42, 15, 50, 84}
    counts = sy.synth_fill_counts(persons, seed=5)
    assert counts.where("n_fills < 1").count() == 0
    per_drug = {r.drug: r.m for r in counts.groupBy("drug").agg(F.avg(F.col("n_fills") - 1).alias("m"),
                                                                 F.avg("rate").alias("r")).collect()}
    assert per_drug["A"] == pytest.approx(9.5, rel=0.05) and per_drug["B"] == pytest.approx(5.5, rel=0.05)


def test_fills_are_made_in_all_partitions(spark):
    ids = spark.range(1, 101, numPartitions=1).select(F.format_string("P%04d", "id").alias("person_id"))
    fills = sy.synth_dispensings(sy.synth_persons(ids))
    assert fills.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_poisson_mean_per_cell(spark):
    ids = spark.range(1, 40001).select(F.format_string("P%05d", "id").alias("person_id"))
    counts = sy.synth_fill_counts(sy.synth_persons(ids, seed=9), seed=9)
    cells = counts.groupBy("drug", "sex", "age_group").agg(
        F.avg(F.col("n_fills") - 1).alias("m"), F.first("rate").alias("rate")).collect()
    assert len(cells) == 8
    for c in cells:
        assert c.m == pytest.approx(c.rate, rel=0.02)


def test_approx_quartiles_are_close(spark, small_dir):
    cohort = jobs._cohort(spark, small_dir)
    labelled = cohort.withColumn("strata", F.concat(F.lit("drug="), "drug"))
    approx = {r.strata: r for r in sv.approx_quartiles(labelled, ["strata"]).collect()}
    for strata, rows in labelled.groupBy("strata").agg(F.sort_array(F.collect_list("time_months")).alias("t")).collect():
        n = len(rows)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            value = getattr(approx[strata], col)
            ranks = [i + 1 for i, v in enumerate(rows) if v == value]
            exact = -(-int(q * n * 1000) // 1000)
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_persons(spark, small_dir):
    approx = jobs.approx_distinct_patients_monthly(spark, small_dir)
    exact = jobs.current_fills(spark, small_dir).groupBy(
        "drug", F.trunc("disp_date", "month").alias("month")).agg(F.countDistinct("person_id").alias("exact"))
    for r in approx.join(exact, ["drug", "month"]).collect():
        if r.exact < 100:
            assert r.persons == r.exact
        else:
            assert abs(r.persons - r.exact) <= 0.05 * r.exact


def test_sweep_rows_equal_single_runs(spark, small_dir):
    sweep = jobs.persistence_sweep(spark, small_dir)
    scen = jobs.scenario_validation(spark, small_dir).where("valid").collect()
    picked = [s for s in scen if (s.grace_days, s.year_from, s.year_to, s.group_by) in
              {(30, 2020, 2024, "none"), (90, 2021, 2023, "sex")}]
    assert picked
    for s in picked:
        one = jobs.persistence_explorer(spark, small_dir, s.grace_days, (s.year_from, s.year_to), s.group_by)
        mine = sweep.where(F.col("scenario_id") == s.scenario_id).drop("scenario_id")
        assert mine.exceptAll(one).count() == 0 and one.exceptAll(mine).count() == 0
