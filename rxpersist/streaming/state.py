"""Start streaming queries whose state lives on disk.

State grows with the number of records received.  Spark's default store keeps
it on the JVM heap and copies it for every micro-batch; RocksDB keeps it on
local disk and saves only what a micro-batch changed.  A restarted query keeps
the store that its checkpoint was written with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STORE = "spark.sql.streaming.stateStore"
ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def start(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with its state on disk; the session's own settings are left as they were.

    ``trigger`` is e.g. ``{"availableNow": True}`` or ``{"processingTime": "1 minute"}``.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    before = {name: spark.conf.get(name, None) for name in ON_DISK}
    try:
        # A query copies the session's settings when it starts.
        for name, value in ON_DISK.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
