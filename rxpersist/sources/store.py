"""Writers for job outputs.

Outputs are Parquet tables.  A *versioned* table is a folder of numbered
snapshots ``v000001``, ``v000002`` ...; a snapshot counts once its
``_SUCCESS`` marker exists, and readers take the newest one.  Writing a new
snapshot never touches the one being read, so a job can merge into a table it
reads from, and a job that stops half way leaves the previous snapshot
current: rerunning it is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def input_bytes(df: DataFrame) -> int:
    """Size of the stored files that ``df`` is computed from; 0 for rows made in memory."""
    spark, files = df.sparkSession, set(df.inputFiles())
    jvm, total = spark.sparkContext._jvm, 0
    for folder in {f.rpartition("/")[0] for f in files}:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder))
        for status in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path):
            if status.getPath().toUri().toString() in files:
                total += status.getLen()
    return total


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write a DataFrame as a Parquet table and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def complete_folders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers of the folders ``<prefix><number>`` under ``root`` whose write is complete, ascending."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[len(prefix):]))
    return sorted(found)


def _versions(spark: SparkSession, root: str) -> list[int]:
    return complete_folders(spark, root, "v")


def current_version_path(spark: SparkSession, root: str) -> str | None:
    versions = _versions(spark, root)
    if not versions:
        return None
    return f"{root.rstrip('/')}/v{versions[-1]:06d}"


def read_versioned(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    path = current_version_path(spark, root)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def commit_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next snapshot of a versioned table."""
    spark = df.sparkSession
    versions = _versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{root.rstrip('/')}/v{nxt:06d}"
    write_table(df, path, partition_by=partition_by, mode="overwrite")
    return path


def merge_into(updates: DataFrame, root: str, key: list[str],
               replace_keys: DataFrame | None = None,
               partition_by: list[str] | None = None) -> str:
    """Upsert ``updates`` into the versioned table at ``root``.

    Rows of the current snapshot whose key appears in ``replace_keys``
    (default: the keys of ``updates``) are dropped and ``updates`` is added;
    the result becomes the next snapshot.  Running the same merge twice gives
    the same table.  The anti join shuffles both sides on the key, so the
    merge is distributed whatever the table size.
    """
    spark = updates.sparkSession
    current = read_versioned(spark, root, schema=updates.schema)
    if current is None:
        merged = updates
    else:
        keys = (replace_keys if replace_keys is not None else updates).select(*key).distinct()
        kept = current.join(keys, on=key, how="left_anti")
        merged = kept.unionByName(updates)
    return commit_version(merged, root, partition_by=partition_by)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as written.

    Later steps read the stored rows instead of recomputing them, which cuts
    the lineage: a lost executor costs a re-read of files, not a rerun of
    the plan that produced them.  Columns come back in ``df``'s order and
    with ``df``'s types.
    """
    write_table(df, path, partition_by=partition_by)
    # Read with the written schema: partition columns would otherwise come
    # back with inferred types (a bigint key as int).
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_version(df: DataFrame, root: str, number: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as snapshot ``number`` of a versioned table, replacing a partial attempt."""
    path = f"{root.rstrip('/')}/v{number:06d}"
    write_table(df, path, partition_by=partition_by, mode="overwrite")
    return path


def version_numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete snapshots of a versioned table, ascending."""
    return _versions(spark, root)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder that this run wrote; what a stopped run left at ``target`` stays in a folder of its own."""
    fs, path, jvm = _fs(spark, source)
    goal = jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(goal):
        fs.rename(goal, jvm.org.apache.hadoop.fs.Path(goal.getParent(), f"_incomplete-{path.getName()}"))
    if not fs.rename(path, goal):
        raise OSError(f"could not move {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run itself wrote."""
    fs, own, _ = _fs(spark, path)
    fs.delete(own, True)
