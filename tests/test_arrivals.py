"""Stream arrivals in any order, compaction beside a running write, sweeps with empty cohorts, sessions."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from rxpersist.operators import episodes, fills
from rxpersist.plans import jobs
from rxpersist.session import checkpoint_dir
from rxpersist.sources.schemas import DISPENSINGS
from rxpersist.streaming import  pharmacy_counts

FILLS = "dispensing_id long, pharmacy_id long, disp_date date, recorded_at timestamp"


def test_rows_that_reach_the_stream_months_out_of_order_are_kept(spark, tmp_path):
    source, day = str(tmp_path / "in"), dt.datetime(2020, 1, 10, tzinfo=dt.timezone.utc)
    batches = [[(1, 7, day.replace(month=9), day.replace(month=9))],
               [(2, 7, day, day), (2, 7, day, day), (3, 7, day, day.replace(month=4))]]
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, FILLS).coalesce(1).write.mode("append").parquet(source)
        stream = lambda: spark.readStream.schema(FILLS).parquet(source)
        for start, out in ((pharmacy_counts.start_counts, "counts"), (pharmacy_counts.start_late_rows, "late")):
            start(stream(), str(tmp_path / out), str(tmp_path / f"{out}-state"), {"availableNow": True}).awaitTermination()
    counts = pharmacy_counts.current(spark, str(tmp_path / "counts")).collect()
    assert sorted((r.disp_date.month, r.fills) for r in counts) == [(1, 1), (9, 1)]
    assert [r.dispensing_id for r in spark.read.parquet(str(tmp_path / "late")).collect()] == [3]


def test_every_valid_scenario_has_one_test(spark, small_dir):
    valid = {r.scenario_id for r in jobs.scenario_validation(spark, small_dir).where("valid").collect()}
    tests = jobs.sweep_tests(spark, small_dir).collect()
    assert len(tests) == len(valid) and {r.scenario_id for r in tests} == valid
    assert all(r.chisq is None and r.p_value is None for r in tests if r.df == 0)


def test_cluster_without_shared_folder_is_an_error():
    settings = SimpleNamespace(get=lambda *_: None)
    context = SimpleNamespace(master="spark://host:7077", getConf=lambda: settings)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(SimpleNamespace(conf=settings, sparkContext=context))
