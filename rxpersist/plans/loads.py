"""Loads that keep stored tables current.

Every stored table here is a *versioned* Parquet table (see
``rxpersist.sources.store``): a load writes the next snapshot and readers
take the newest complete one, so a load that stops half way leaves the
previous snapshot in force and can simply be run again.

* ``merge_dispensings`` -- a load of raw dispensing rows becomes the latest
  version per ``dispensing_id``; the stored table is partitioned by
  ``status``: ``current`` holds the valid current fills, ``quarantine`` the
  excluded versions with their reason.  Upsert by ``dispensing_id``.
* ``merge_registry`` -- the patient change feed applied to the stored
  registry; applying the same feed again changes nothing.
* ``load_extract_lines`` -- raw extract lines parsed once; malformed lines
  go to quarantine with a reason and valid fills are added to a fills table
  keyed by file and line, so reloading a file does not add its rows twice.
* ``refresh_cohort`` -- the analysis cohort kept current batch by batch,
  recomputing only persons whose fills changed.  Versions are not rewritten:
  each batch adds what it brought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpersist.operators import cohort as co
from rxpersist.operators import episodes as ep
from rxpersist.operators import fills as fl
from rxpersist.operators import ingest as ig
from rxpersist.operators import registry as rg
from rxpersist.sources import store

VERSION_COLUMNS = [*fl.FILL_COLUMNS, "reason"]
CURRENT, QUARANTINE = "current", "quarantine"

# Stored bytes up to which touched persons are sent to every task, so that other histories stay where they are.
FEW_PERSONS = 10_000_000


def _status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", F.when(F.col("reason").isNull(), F.lit(CURRENT)).otherwise(F.lit(QUARANTINE)))


def stored_versions(spark: SparkSession, root: str, number: int | None = None) -> DataFrame | None:
    """Stored dispensing versions (both statuses); the newest snapshot unless ``number`` is given."""
    path = store.current_version_path(spark, root) if number is None else f"{root.rstrip('/')}/v{number:06d}"
    if path is None or not store.path_exists(spark, f"{path}/_SUCCESS"):
        return None
    return spark.read.parquet(path).select(*VERSION_COLUMNS, "status")


def stored_fills(versions: DataFrame) -> DataFrame:
    """Current fills of a stored versions table."""
    return versions.where(F.col("status") == CURRENT).select(*fl.FILL_COLUMNS)


def new_versions(load: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Latest version per ``dispensing_id`` of a load, against what is stored.

    The stored version of each id in the load competes with the load's rows
    under the same latest-wins rule, so a copy of an old version arriving
    late cannot undo a correction.
    """
    rows = load.select(*fl.FILL_COLUMNS)
    if previous is not None:
        ids = rows.select("dispensing_id").distinct()
        prior = previous.join(ids, "dispensing_id", "left_semi").select(*fl.FILL_COLUMNS)
        rows = rows.unionByName(prior)
    return fl.dispensing_versions(rows).select(*VERSION_COLUMNS)


def merge_dispensings(load: DataFrame, root: str, number: int | None = None) -> DataFrame:
    """Upsert a load of raw dispensings into the stored versions table at ``root``.

    Writes snapshot ``number`` (default: the next one) built from snapshot
    ``number - 1`` and returns the new snapshot.  Ids not in the load keep
    their stored version; ids in it take the winning version, moving between
    ``current`` and ``quarantine`` as needed.
    """
    spark = load.sparkSession
    existing = store.version_numbers(spark, root)
    if number is None:
        number = (existing[-1] + 1) if existing else 1
    previous = stored_versions(spark, root, number - 1) if number > 1 else None
    changed = new_versions(load, previous)
    if previous is None:
        merged = _status(changed)
    else:
        kept = previous.join(changed.select("dispensing_id"), "dispensing_id", "left_anti")
        merged = kept.unionByName(_status(changed))
    path = store.write_version(merged, root, number, partition_by=["status"])
    return spark.read.parquet(path).select(*VERSION_COLUMNS, "status")


def merge_registry(patients: DataFrame, updates: DataFrame, root: str, as_of=None) -> DataFrame:
    """Apply the change feed to the stored registry at ``root`` and return the new snapshot.

    The first load seeds the registry from ``patients``.  The table keeps the
    change that won for each person, deletes included, and a feed's changes
    compete with it: a rerun writes an equal snapshot, and an old change that
    arrives late neither undoes a newer one nor brings a deleted person back.
    """
    spark = patients.sparkSession
    if as_of is not None:
        updates = updates.where(F.col("updated_at") <= F.lit(as_of).cast("timestamp"))
    updates = updates.select(*rg.CHANGE_COLUMNS)
    base = store.read_versioned(spark, root)
    if base is None:
        base = patients
    else:
        updates = updates.unionByName(base.where(F.col("op").isNotNull()).select(*rg.CHANGE_COLUMNS))
    path = store.commit_version(rg.with_changes(base, updates).select(*rg.STORED_COLUMNS), root)
    return rg.remaining(spark.read.parquet(path))


EXTRACT_FILL_COLUMNS = ["file_name", "line_no", *ig.FIELDS]


def load_extract_lines(lines: DataFrame, root: str) -> DataFrame:
    """Parse extract lines once; quarantine malformed lines; add valid fills.

    The classified lines are written once (partitioned by outcome), and both
    the quarantine and the fills table are read from that single pass.  Both
    tables are keyed by ``file_name, line_no``: a reloaded line replaces its
    earlier row in whichever table held it, so a repaired line leaves the
    quarantine and a line that became malformed leaves the fills.  Returns the
    fills of this load.
    """
    spark = lines.sparkSession
    outcome = (F.when(F.col("kind") != "data", "skipped").when(F.col("reason").isNull(), "valid")
               .otherwise(QUARANTINE))
    classified = ig.classify_lines(ig.one_per_line(lines)).withColumn("outcome", outcome)
    staged = store.publish(classified, store_path(root, "parsed"), partition_by=["outcome"])
    key = ["file_name", "line_no"]
    bad = staged.where(F.col("outcome") == QUARANTINE).select("file_name", "line_no", "line", "reason")
    store.merge_into(bad, store_path(root, "quarantine"), key, replace_keys=staged)
    good = staged.where(F.col("outcome") == "valid").select(*EXTRACT_FILL_COLUMNS)
    store.merge_into(good, store_path(root, "fills"), key, replace_keys=staged)
    return good


def store_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


# -- incremental cohort ----------------------------------------------------

def completed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batches whose cohort snapshot is complete; the next batch is one past the last."""
    return store.version_numbers(spark, store_path(root, "cohort"))


def changed_fills(versions: DataFrame, previous: DataFrame | None) -> DataFrame:
    """What ``versions`` add to the current fills (``change`` 1) and take from them (-1), given the ``previous`` ones.

    Both hold one version per ``dispensing_id``, and the later of two counts.  Copies, stale
    versions and rows that were and stay invalid change nothing, nor does the arrival time alone.
    """
    def fill(version: str):
        reason = fl.fill_problem(*[f"{version}.{c}" for c in ("drug", "num_pack", "units_pack")])
        return F.when(F.col(version).isNotNull() & reason.isNull(), F.col(version).dropFields("recorded_at"))

    if previous is None:
        met = versions.select(fl.version_order().alias("new")).select(fill("new").alias("new"), F.lit(None).alias("old"))
        return met.where("new IS NOT NULL").select(F.lit(1).alias("change"), "new.*")
    met = (versions.select("dispensing_id", fl.version_order().alias("sent"))
           .join(previous.select("dispensing_id", fl.version_order().alias("old")), "dispensing_id", "left")
           .select(F.greatest("sent", "old").alias("new"), "old")
           .select(fill("new").alias("new"), fill("old").alias("old")).where(~F.col("new").eqNullSafe(F.col("old"))))
    sides = [F.struct(F.lit(n).alias("change"), F.col(side).alias("fill")) for n, side in ((1, "new"), (-1, "old"))]
    return met.select(F.inline(F.array(*sides))).where("fill IS NOT NULL").select("change", "fill.*")


def touched_persons(batch: DataFrame, previous: DataFrame | None, versions: DataFrame) -> DataFrame:
    """Persons whose current fills a batch changed, given the stored versions before and after it.

    A fill that moves to another person touches both.
    """
    ids = batch.select("dispensing_id").distinct()
    return changed_fills(versions.join(ids, "dispensing_id", "left_semi"), previous).select("person_id").distinct()


def _through(spark: SparkSession, root: str, last: int) -> DataFrame:
    """What batches 1 to ``last`` stored at ``root``."""
    return spark.read.parquet(*[f"{root}/v{n:06d}" for n in range(1, last + 1)])


def earlier_versions(arrived: DataFrame, root: str, batch_no: int) -> DataFrame | None:
    """The version that stood before a batch, for each of its dispensings that arrived before.

    These are few, so they are looked up by their ids first: whole records aren't shuffled again for every batch.
    """
    if batch_no == 1:
        return None
    spark = arrived.sparkSession
    stored = _through(spark, store_path(root, "versions"), batch_no - 1)
    again = stored.select("dispensing_id").join(arrived.select("dispensing_id"), "dispensing_id", "left_semi").distinct()
    again = store.publish(again, f"{store_path(root, 'again')}/v{batch_no:06d}")
    before = fl.dispensing_versions(stored.join(again, "dispensing_id", "left_semi").select(*fl.FILL_COLUMNS))
    return store.publish(before, f"{store_path(root, 'before')}/v{batch_no:06d}")


def daily_of_touched(touched: DataFrame, root: str, batch_no: int) -> DataFrame:
    """Daily totals of the touched persons after a batch, partitioned by person."""
    changes = _through(touched.sparkSession, store_path(root, "changes"), batch_no)
    if store.input_bytes(touched) <= FEW_PERSONS:
        changes = ep.by_person(changes.join(F.broadcast(touched), "person_id", "left_semi"))
    else:
        parts = ep.partitions_for(changes)
        changes = changes.repartition(parts, "person_id").join(touched.repartition(parts, "person_id"), "person_id", "left_semi")
    totals = changes.groupBy("person_id", "drug", "disp_date").agg(
        F.sum("total_tab").alias("total_tab"), F.sum("change").alias("fills"))
    return totals.where("fills > 0").drop("fills")


def refresh_cohort(batch: DataFrame, demographics: DataFrame, root: str, batch_no: int,
                   grace_days: int = 90, window_from=co.STUDY_START, study_end=co.STUDY_END,
                   units_per_day: float = 2) -> DataFrame:
    """Bring the stored cohort up to date with one batch of raw dispensing rows.

    Batches are numbered 1, 2, ... in arrival order.  Batch ``n`` stores the
    versions that it brought and what they changed among the current fills,
    each in a folder of its own, and writes snapshot ``n`` of the cohort from
    snapshot ``n - 1``; the batch counts as done once that is complete.
    Rerunning a batch after a stop overwrites its partial output from the
    same inputs, so nothing is lost or doubled.

    Only persons whose current fills changed are touched: their changes add up
    to daily totals, which are rebuilt into episodes; every other person keeps
    their cohort rows.  Each person's cohort depends on that person's fills
    alone, so the result equals a full rebuild.
    """
    spark = batch.sparkSession
    cohort_root, name = store_path(root, "cohort"), f"v{batch_no:06d}"
    if batch_no > 1 and not store.path_exists(spark, f"{cohort_root}/v{batch_no - 1:06d}/_SUCCESS"):
        raise RuntimeError(f"batch {batch_no - 1} is not complete; run it first")
    arrived = store.publish(_status(fl.dispensing_versions(batch)), f"{store_path(root, 'versions')}/{name}")
    changes = changed_fills(arrived, earlier_versions(arrived, root, batch_no)).select(
        "person_id", "drug", "disp_date", "change",
        (F.col("change") * F.col("units_pack").cast("long") * F.col("num_pack")).alias("total_tab"))
    changes = store.publish(changes, f"{store_path(root, 'changes')}/{name}")
    touched = store.publish(changes.select("person_id").distinct(), f"{store_path(root, 'touched')}/{name}")
    eps = ep.build_episodes(daily_of_touched(touched, root, batch_no), grace_days, units_per_day)
    merged = co.cohort_from_episodes(eps, demographics, window_from, None, study_end)
    if batch_no > 1:
        old = spark.read.parquet(f"{cohort_root}/v{batch_no - 1:06d}").select(*co.COHORT_COLUMNS)
        merged = old.join(touched, "person_id", "left_anti").unionByName(merged)
    path = store.write_version(merged.select(*co.COHORT_COLUMNS), cohort_root, batch_no)
    return spark.read.parquet(path).select(*co.COHORT_COLUMNS)
