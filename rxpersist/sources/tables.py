"""Readers for the study tables.

Every table lives as ``<data_dir>/<name>.parquet`` (a file or a folder of
files).  Tables with a declared schema are read with it; others fall back to
the schema stored in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxpersist.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema when there is one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
