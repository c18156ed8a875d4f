"""The study run on stored tables, the ledger under it, registry reloads and the log of changes."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import assert_same_rows, duckdb_rows, spark_rows
from rxpersist.plans import jobs, outcomes_sql, refresh
from rxpersist.sources import ledger, schemas
from rxpersist.sources.tables import read_table


def _files(root) -> dict[str, int]:
    return {os.path.join(folder, f): os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files}


def test_ledger_keeps_only_changes(spark, tmp_path):
    root, key = str(tmp_path / "t"), ["id"]
    table = lambda *rows: spark.createDataFrame(list(rows), "id int, x string, y double")
    assert ledger.current(spark, root, key) is None
    assert ledger.replace(table((1, "a", None), (2, None, 0.5), (3, "c", 1.0)), root, key) == 1
    assert ledger.replace(table((2, None, 0.5), (3, "c", 1.0), (1, "a", None)), root, key) == 0
    assert ledger.replace(table((1, "a", None), (3, "d", 1.0), (4, "e", 1.0)), root, key) == 2
    assert ledger.upsert(table((1, "a", None), (2, "back", 0.5)), root, key) == 3
    assert spark_rows(ledger.read(spark, root).groupBy("load").count().orderBy("load")) == [(1, 3), (2, 3), (3, 1)]
    assert_same_rows(spark_rows(ledger.current(spark, root, key)), [(1, "a", None, 1), (2, "back", 0.5, 3), (3, "d", 1.0, 2), (4, "e", 1.0, 2)])
    assert_same_rows(spark_rows(ledger.current(spark, root, key, through=1)), [(1, "a", None, 1), (2, None, 0.5, 1), (3, "c", 1.0, 1)])


def test_a_table_with_one_load_is_read_without_a_shuffle(spark, tmp_path):
    root, rows = str(tmp_path / "t"), spark.range(3).select(F.col("id"), F.lit("x").alias("x"))
    ledger.replace(rows, root, ["id"])
    table = ledger.current(spark, root, ["id"], distinct=True)
    assert table.count() == 3 and "Exchange" not in table._jdf.queryExecution().toString()
    ledger.replace(rows.where("id > 0"), root, ["id"])
    assert spark_rows(ledger.current(spark, root, ["id"], distinct=True).select("id").orderBy("id")) == [(1,), (2,)]
    assert ledger.current(spark, root, ["id"], through=1, distinct=True).count() == 3


def test_an_incomplete_load_is_ignored_and_kept_aside(spark, tmp_path):
    root, rows = str(tmp_path / "t"), spark.range(3).select(F.col("id"), F.lit("x").alias("x"))
    ledger.replace(rows, root, ["id"])
    os.makedirs(f"{root}/load=000002")
    (tmp_path / "t" / "load=000002" / "part-0.parquet").write_text("made up: what a stopped run left")
    assert ledger.current(spark, root, ["id"]).count() == 3
    assert ledger.replace(rows.where("id > 0"), root, ["id"]) == 2
    assert ledger.current(spark, root, ["id"]).count() == 2


def test_study_run_and_a_second_one(spark, small_dir, tmp_path):
    root = str(tmp_path / "study")
    first = spark_rows(refresh.study_refresh(spark, small_dir, out_dir=root))
    assert_same_rows(first, duckdb_rows(outcomes_sql.STUDY_REFRESH_SQL, small_dir, refresh.CURVE_COLUMNS))
    for name in ("extract_lines", "fills", "registry", "cohort", "curves", "risk_tables", "tests"):
        assert ledger.loads(spark, f"{root}/{name}") == [1]
    before = _files(root)
    assert_same_rows(spark_rows(refresh.study_refresh(spark, small_dir, out_dir=root)), first)
    assert _files(root) == before
    # One more fill: a later load writes that row, and not the table again.
    day = dt.datetime(2025, 3, 1, 12)
    one = spark.createDataFrame([(10**15, "P0000000001", dt.date(2024, 3, 1), " a", 1, 60, 15, 7, day, None)], schemas.DISPENSINGS)
    lines = ledger.current(spark, f"{root}/extract_lines", refresh.LINE_KEY)
    fills = refresh.load_fills(one, lines, root)
    assert fills.where("load = 2").count() == 1 and fills.count() == spark.read.parquet(f"{root}/fills/load=000001").count() + 1
    new = sum(size for f, size in _files(f"{root}/fills/load=000002").items() if f.endswith(".parquet"))
    assert new < sum(size for f, size in before.items() if "/fills/load=000001" in f) / 10


def test_without_lines_and_changes_the_study_equals_the_report(spark, small_dir, tmp_path):
    root = str(tmp_path)
    lines = refresh.load_lines(read_table(spark, small_dir, "extract_lines").limit(0), root)
    fills = refresh.load_fills(read_table(spark, small_dir, "dispensings"), lines, root)
    registry = refresh.load_registry(read_table(spark, small_dir, "patients"), read_table(spark, small_dir, "patient_updates").limit(0), root)
    curves = refresh.analyse(fills.where("reason IS NULL"), registry, root, 90)
    assert_same_rows(spark_rows(curves), spark_rows(jobs.persistence_report(spark, small_dir)))


def test_a_newer_snapshot_undoes_no_change(spark, tmp_path):
    day, at = dt.date, lambda n: dt.datetime(2025, 1, n, 12)
    person = lambda name, sex, since: (name, sex, "65+", 1950, "R01", since, dt.datetime(2024, 1, 1))
    change = lambda n, name, op, sex: (n, name, op, sex, "65+" if sex else None, None, None, at(n))
    first = spark.createDataFrame([person("P1", "Male", day(2020, 1, 1)), person("P2", "Male", day(2020, 1, 1))], schemas.PATIENTS)
    feed = spark.createDataFrame([change(1, "P1", " DELETE", None), change(2, "P2", "update", "Female"), change(3, "P3", "insert", "Male")],
                                 schemas.PATIENT_UPDATES)
    refresh.load_registry(first, feed, str(tmp_path))
    second = first.unionByName(spark.createDataFrame([person("P3", "Female", day(2021, 5, 5)), person("P4", "Male", day(2022, 1, 1))],
                                                     schemas.PATIENTS))
    now = refresh.load_registry(second, feed.limit(0), str(tmp_path)).collect()
    assert {(r.person_id, r.sex, str(r.registered_on)) for r in now} == {
        ("P2", "Female", "2020-01-01"), ("P3", "Male", "2021-05-05"), ("P4", "Male", "2022-01-01")}
    assert {r.person_id for r in refresh.registry_at(spark, str(tmp_path), 1).collect()} == {"P2", "P3"}


def test_change_log_day_by_day_equals_one_pass(spark, odd_dir, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "dispensings")
    whole = spark_rows(refresh.fill_change_log(spark, small_dir))
    assert_same_rows(whole, duckdb_rows(outcomes_sql.FILL_CHANGE_LOG_SQL, small_dir, refresh.LOG_COLUMNS))
    root = str(tmp_path / "log")
    for day in ("2021-03-01", "2021-03-02", "2023-01-01", "2023-01-01", "2030-01-01"):
        before = _files(root)
        log = refresh.log_fill_changes(raw.where(F.col("recorded_at") < day), root)
        assert before.items() <= _files(root).items()
    assert len(ledger.loads(spark, root)) in (3, 4)
    assert_same_rows(spark_rows(log), whole)
    odd = refresh.fill_change_log(spark, odd_dir)
    assert_same_rows(spark_rows(odd), duckdb_rows(outcomes_sql.FILL_CHANGE_LOG_SQL, odd_dir, refresh.LOG_COLUMNS))


def test_a_first_log_is_shuffled_once(spark, small_dir, tmp_path, monkeypatch):
    plans, append = [], ledger.append
    monkeypatch.setattr(ledger, "append", lambda rows, root: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or append(rows, root))
    raw, root = read_table(spark, small_dir, "dispensings"), str(tmp_path / "log")
    refresh.log_fill_changes(raw.where("recorded_at < '2023-01-01'"), root)
    refresh.log_fill_changes(raw, root)
    assert plans[0].count("Exchange") == 1
    assert "rangepartitioning" in plans[1]


def test_applying_the_log_gives_the_current_fills(spark, small_dir):
    last = refresh.fill_change_log(spark, small_dir).groupBy("dispensing_id").agg(
        F.max_by(F.struct("change", "person_id", "num_pack", "recorded_at"), "load_date").alias("r")).where("r.change <> 'removed'")
    fills = jobs.current_fills(spark, small_dir).select("dispensing_id", "person_id", "num_pack", "recorded_at")
    assert_same_rows(spark_rows(last.select("dispensing_id", "r.person_id", "r.num_pack", "r.recorded_at")), spark_rows(fills))
