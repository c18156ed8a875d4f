"""Streaming jobs over several micro-batches: corrections, late fills, emptied histories, state on disk."""

from __future__ import annotations

import datetime as dt

import pytest
from rxpersist.operators import fills
from rxpersist.sources.schemas import DISPENSINGS
from rxpersist.streaming import  pharmacy_counts

DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def _fill(number, day, version=1, packs=1, drug="A"):
    """A made-up raw record; its ``version`` is the hour it was recorded at."""
    return (number, "P1", day, drug, packs, 60, 15, 7, dt.datetime(2021, 12, 1, version), None)


def _run_batches(spark, tmp_path, batches, start):
    """Feed the batches one by one, restarting the query for each; return the last query and all rows."""
    source, raw = str(tmp_path / "in"), []
    for rows in batches:
        raw += rows
        spark.createDataFrame(rows, DISPENSINGS).coalesce(1).write.mode("append").parquet(source)
        query = start(spark.readStream.schema(DISPENSINGS).parquet(source), str(tmp_path / "out"), str(tmp_path / "state"),
                      trigger={"availableNow": True})
        query.awaitTermination()
    return query, spark.createDataFrame(raw, DISPENSINGS)


JAN, MAR, DEC = dt.date(2021, 1, 5), dt.date(2021, 3, 5), dt.date(2021, 12, 5)
BATCHES = [
    [_fill(1, JAN), _fill(2, DEC), _fill(3, DEC, drug="B")],
    # A copy, a correction that moves fill 1, a stale version of 2, and a correction that makes 3 invalid.
    [_fill(2, DEC), _fill(1, MAR, version=3, packs=2), _fill(2, JAN, version=0), _fill(3, DEC, version=2, drug="x")],
    # Late fills close the gap between the episodes of drug A.
    [_fill(4, dt.date(2021, 6, 5), packs=5), _fill(1, JAN, version=2)],
]


@pytest.mark.parametrize("start", [pharmacy_counts.start_counts, pharmacy_counts.start_late_rows])
def test_state_is_on_disk_whatever_the_session_uses(spark, tmp_path, start):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, DEFAULT_STORE)
    try:
        query, _ = _run_batches(spark, tmp_path, BATCHES[:1], start)
        assert spark.conf.get(name) == DEFAULT_STORE
    finally:
        spark.conf.set(name, before)
    assert all("rocksdbPutCount" in o["customMetrics"] for o in query.lastProgress["stateOperators"])


def test_rows_after_an_empty_compacted_batch_are_read(spark, tmp_path):
    query, _ = _run_batches(spark, tmp_path, [[_fill(1, JAN)]], pharmacy_counts.start_counts)
    assert pharmacy_counts.current(spark, str(tmp_path / "out")).count() == 0
    pharmacy_counts.compact(spark, str(tmp_path / "out"))
    _run_batches(spark, tmp_path, [[_fill(2, DEC)]], pharmacy_counts.start_counts)
    assert [r.fills for r in pharmacy_counts.current(spark, str(tmp_path / "out")).collect()] == [1]
