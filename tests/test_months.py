"""Calendar months between anniversaries, rounded half to even."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxpersist.functions.dates import followup_months, months_elapsed

CASES = [
    ("2020-01-15", "2020-04-15", 3.0, 3.0),
    ("2021-02-01", "2021-02-08", 0.25, 0.2),
    ("2021-02-01", "2021-02-22", 0.75, 0.8),
    ("2021-01-31", "2021-02-28", 0.965517, 1.0),
    ("2021-01-31", "2021-03-01", 1.0, 1.0),
    ("2021-01-31", "2021-03-02", 1.033333, 1.0),
    ("2020-02-29", "2021-02-28", 11.967742, 12.0),
]


@pytest.mark.parametrize("start,end,months,rounded", CASES)
def test_months(spark, start, end, months, rounded):
    df = spark.createDataFrame([(dt.date.fromisoformat(start), dt.date.fromisoformat(end))], "s date, e date")
    row = df.select(months_elapsed(F.col("s"), F.col("e")).alias("m"),
                    followup_months(F.col("s"), F.col("e")).alias("r")).first()
    assert row.m == pytest.approx(months, abs=1e-6)
    assert row.r == rounded


def test_same_day_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2022, 5, 31), dt.date(2022, 5, 31))], "s date, e date")
    assert df.select(followup_months(F.col("s"), F.col("e"))).first()[0] == 0.0
