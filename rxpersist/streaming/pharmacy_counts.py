"""Streaming fill counts per pharmacy and fill date, late rows set aside.

A row is late when it is recorded 31 days or more after 00:00 UTC of its
fill date; late rows go to a side table instead of the counts.  Counts are
distinct dispensing ids per pharmacy and day, so copies and corrections of
one record count once.

Rows may reach the stream in any order and any time after they were recorded:
de-duplication is exact and has no watermark, so no row is dropped for coming
late.  Its keys stay in the state store on disk.  The busy mail-order pharmacy
is spread over tasks by the de-duplication key and combined by the partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxpersist.functions.dates import utc_midnight_micros
from rxpersist.streaming import changelog, state

LATE_AFTER_DAYS = 31
COUNT_SCHEMA = "pharmacy_id bigint, disp_date date, fills bigint"
KEY = ["pharmacy_id", "disp_date"]


def is_late(late_after_days: int = LATE_AFTER_DAYS) -> Column:
    due = utc_midnight_micros(F.date_add(F.col("disp_date"), late_after_days))
    return F.unix_micros(F.col("recorded_at")) >= due


def pharmacy_count_changes(raw_stream: DataFrame) -> DataFrame:
    ids = raw_stream.where(~is_late()).dropDuplicates(["pharmacy_id", "disp_date", "dispensing_id"])
    return ids.groupBy(*KEY).agg(F.count(F.lit(1)).cast("long").alias("fills"))


def start_counts(raw_stream: DataFrame, sink_root: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    writer = (pharmacy_count_changes(raw_stream).writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: changelog.write_batch(df, bid, sink_root)))
    return state.start(raw_stream.sparkSession, writer, checkpoint, trigger)


def start_late_rows(raw_stream: DataFrame, late_root: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Late rows, once per distinct row, appended by the exactly-once file sink."""
    late = raw_stream.where(is_late()).dropDuplicates()
    writer = (late.writeStream.format("parquet").outputMode("append")
              .option("path", late_root))
    return state.start(raw_stream.sparkSession, writer, checkpoint, trigger)


def current(spark: SparkSession, sink_root: str) -> DataFrame:
    latest = changelog.current_rows(spark, sink_root, COUNT_SCHEMA, KEY)
    return latest.select(*KEY, "fills")


def compact(spark: SparkSession, sink_root: str) -> str | None:
    """Fold the sink's logged batches into a new base snapshot (safe to run between micro-batches)."""
    return changelog.compact(spark, sink_root, COUNT_SCHEMA, KEY)
