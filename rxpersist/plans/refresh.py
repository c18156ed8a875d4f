"""The regular study run on stored tables, and the log of changes among the fills.

Tables are ledgers (see ``rxpersist.sources.ledger``): every load appends the rows it changed, so a
small load writes little and loading the same input again writes nothing.  A run that stops
half way leaves complete tables behind and can simply be started again.

==============  =========================  ==================================================
Table           Key                        Rows
==============  =========================  ==================================================
extract_lines   file_name, line_no         parsed lines; malformed ones with their reason
fills           dispensing_id              latest version; excluded ones with their reason
registry        person_id                  persons with the change that won, deletes included
cohort          person_id, drug            first treatment episodes
curves ...      grouping, strata, time     curves, risk tables and tests per grouping
==============  =========================  ==================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxpersist.functions.dates import utc_date
from rxpersist.operators import cohort as co
from rxpersist.operators import fills as fl
from rxpersist.operators import ingest as ig
from rxpersist.operators import registry as rg
from rxpersist.plans import analyses as an
from rxpersist.plans import jobs
from rxpersist.session import scratch_path
from rxpersist.sources import ledger, store
from rxpersist.sources.tables import read_table

LINE_KEY = ["file_name", "line_no"]
CURVE_COLUMNS = ["grouping", *jobs.CURVE_OUT]


def load_lines(lines: DataFrame, root: str) -> DataFrame:
    """Parse extract lines into the stored table; a line sent again replaces its earlier row."""
    ledger.upsert(ig.classify_lines(ig.one_per_line(lines)), f"{root}/extract_lines", LINE_KEY)
    return ledger.current(lines.sparkSession, f"{root}/extract_lines", LINE_KEY, distinct=True)


def load_fills(dispensings: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Load dispensing records and the parsed lines ``lines`` into one table of fills.

    Records compete with the stored versions of their id.  A line's fill counts if no record has its
    id; of several lines with one id the last by file and number does.  Excluded records stay in the
    table with their ``reason``, as quarantine.
    """
    spark, path = dispensings.sparkSession, f"{root}/fills"
    rows, stored = dispensings.select(*fl.FILL_COLUMNS), ledger.current(spark, path, ["dispensing_id"], distinct=True)
    if stored is not None:
        rows = rows.unionByName(stored.where("origin = 'record'").select(*fl.FILL_COLUMNS))
    records = fl.dispensing_versions(rows).withColumn("origin", F.lit("record"))
    valid = lines.where("kind = 'data' AND reason IS NULL").withColumn("recorded_at", F.lit(None).cast("timestamp"))
    values = [c for c in fl.FILL_COLUMNS if c != "dispensing_id"]
    last = valid.groupBy("dispensing_id").agg(F.max_by(F.struct(*values), F.struct(*LINE_KEY)).alias("fill"))
    extra = last.join(records, "dispensing_id", "left_anti").select(
        "dispensing_id", "fill.*", F.lit(None).cast("string").alias("reason"), F.lit("extract").alias("origin"))
    ledger.replace(records.unionByName(extra), path, ["dispensing_id"])
    return ledger.current(spark, path, ["dispensing_id"], distinct=True)


def load_registry(patients: DataFrame, updates: DataFrame, root: str) -> DataFrame:
    """Bring the stored registry up to date with a full snapshot and a change feed.

    Changes loaded before compete with the feed's, so a newer snapshot undoes none of them and deleted
    persons stay out.  Persons new in the snapshot come in, and someone known from the feed alone
    takes the snapshot's registration date.
    """
    spark, path = patients.sparkSession, f"{root}/registry"
    changes, stored = updates.select(*rg.CHANGE_COLUMNS), ledger.current(spark, path, ["person_id"])
    if stored is not None:
        changes = changes.unionByName(stored.where("op IS NOT NULL").select(*rg.CHANGE_COLUMNS))
    ledger.replace(rg.with_changes(patients, changes).select(*rg.STORED_COLUMNS), path, ["person_id"])
    return rg.remaining(ledger.current(spark, path, ["person_id"]))


def registry_at(spark: SparkSession, root: str, load: int) -> DataFrame:
    """The stored registry as it was after an earlier load."""
    return rg.remaining(ledger.current(spark, f"{root}/registry", ["person_id"], through=load))


def analyse(fills: DataFrame, registry: DataFrame, root: str, grace_days: int) -> DataFrame:
    """Store the cohort and, per grouping, its curves, risk tables and log-rank tests; returns the curves."""
    spark, key = fills.sparkSession, ["person_id", "drug"]
    cohort = an.cohort_by_grace(fills, fl.clean_demographics(registry), grace_days)
    ledger.replace(cohort, f"{root}/cohort", key)
    cohort = ledger.current(spark, f"{root}/cohort", key).select(*co.COHORT_COLUMNS)
    events = store.publish(an.cohort_event_tables(cohort), scratch_path(spark, "study-events"))
    analysis = an.Analysis(events)
    # One row per grouping, curve and time: small tables, written by one task each.
    for name, table, key in (("curves", analysis.curves(), ["grouping", "strata", "time"]),
                             ("risk_tables", analysis.risk_tables(), ["grouping", "strata", "time"]),
                             ("tests", analysis.tests(), ["grouping"])):
        ledger.replace(an.grouping_names(table).coalesce(1), f"{root}/{name}", key)
    return ledger.current(spark, f"{root}/curves", ["grouping", "strata", "time"]).select(*CURVE_COLUMNS)


def study_refresh(spark: SparkSession, data_dir: str, grace_days: int = 90, out_dir: str | None = None) -> DataFrame:
    """Load all fill and registry feeds into the stored tables, then compute every persistence curve from those."""
    root = out_dir.rstrip("/") if out_dir else scratch_path(spark, "study")
    lines = load_lines(read_table(spark, data_dir, "extract_lines"), root)
    fills = load_fills(read_table(spark, data_dir, "dispensings"), lines, root)
    registry = load_registry(read_table(spark, data_dir, "patients"), read_table(spark, data_dir, "patient_updates"), root)
    return analyse(fills.where("reason IS NULL").select(*fl.FILL_COLUMNS), registry, root, grace_days)


# -- log of changes ---------------------------------------------------------

LOG_COLUMNS = ["load_date", "dispensing_id", "change", *[c for c in fl.FILL_COLUMNS if c != "dispensing_id"]]


def log_fill_changes(dispensings: DataFrame, root: str) -> DataFrame:
    """Append what each arrival day changed among the current fills; returns the whole log.

    Any number of days are handled in one pass: later arrivals always win, so the latest version of each
    day is the record's state after it, and comparing it with the day before gives the change.
    Days up to the last one logged are skipped.
    """
    spark, values = dispensings.sparkSession, [c for c in fl.FILL_COLUMNS if c != "dispensing_id"]
    days = dispensings.withColumn("load_date", utc_date(F.col("recorded_at"))).where("load_date IS NOT NULL")
    logged = ledger.read(spark, root)
    done = logged.agg(F.max("load_date")).first()[0] if logged is not None else None
    if done is not None:
        days = days.where(F.col("load_date") > F.lit(done))
    fill = F.struct(*values)
    states = fl.dispensing_versions(days, ["load_date"]).select(
        "dispensing_id", "load_date", F.when(F.col("reason").isNull(), fill).alias("fill"))
    if logged is not None:
        before = logged.groupBy("dispensing_id").agg(
            F.max_by(F.struct("load_date", F.when(F.col("change") != "removed", fill).alias("fill")), "load_date").alias("last"))
        states = states.unionByName(before.select("dispensing_id", "last.load_date", "last.fill"))
    previous = F.lag("fill").over(Window.partitionBy("dispensing_id").orderBy("load_date"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("fill").isNull(), "removed").otherwise("changed")
    changed = states.withColumn("old", previous).where(~F.col("fill").eqNullSafe(F.col("old")))
    if done is not None:
        changed = changed.where(F.col("load_date") > F.lit(done))
    entries = changed.select("load_date", "dispensing_id", change.alias("change"), F.coalesce("fill", "old").alias("fill"))
    entries = entries.select("load_date", "dispensing_id", "change", "fill.*")
    # Readers of recent days skip the rest: a first load is large, so each of its files is ordered by day
    # where it is; later ones are gathered into few files of neighbouring days.
    order = entries.sortWithinPartitions if done is None else entries.repartitionByRange
    ledger.append(order("load_date", "dispensing_id"), root)
    return ledger.read(spark, root).select(*LOG_COLUMNS)


def fill_change_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each day's load added, changed or removed among the current fills."""
    root = out_dir.rstrip("/") if out_dir else scratch_path(spark, "fill-changes")
    return log_fill_changes(read_table(spark, data_dir, "dispensings"), root)
