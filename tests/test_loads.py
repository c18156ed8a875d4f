"""Stored loads: dispensing versions, registry merge, extract lines, incremental cohort."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rxpersist.operators import fills as fl
from rxpersist.plans import analyses as an
from rxpersist.plans import loads as ld
from rxpersist.sources import schemas, store
from rxpersist.sources.tables import read_table

T0 = dt.datetime(2021, 1, 5, 12, 0)


def _raw(spark, rows):
    full = [(i, p, dt.date.fromisoformat(d), drug, n, u, ddd, 7, rec, None)
            for i, p, d, drug, n, u, ddd, rec in rows]
    return spark.createDataFrame(full, schemas.DISPENSINGS)


def test_latest_version_wins(spark, tmp_path):
    # Made-up records: a copy, a correction, a tie on arrival time and invalid versions.
    raw = _raw(spark, [
        (1, "P1", "2021-01-05", "A", 1, 60, 15, T0),
        (1, "P1", "2021-01-05", "A", 1, 60, 15, T0),
        (2, "P1", "2021-01-05", " b\t", 1, 60, 15, T0),
        (2, "P1", "2021-01-05", " b\t", 3, 60, 15, T0 + dt.timedelta(days=2)),
        (3, "P2", "2021-02-01", "A", 2, 60, 15, T0),
        (3, "P2", "2021-02-01", "A", None, 60, 15, T0),
        (4, "P2", "2021-02-01", "A", -1, 60, 15, T0),
        (5, "P2", "2021-02-01", "C", 1, 60, 15, T0),
        (6, "P3", "2021-02-01", "A", 1, None, None, T0),
    ])
    versions = ld.merge_dispensings(raw, str(tmp_path / "versions"))
    fills = {r.dispensing_id: r for r in ld.stored_fills(versions).collect()}
    assert set(fills) == {1, 2, 3}
    assert fills[2].drug == "B" and fills[2].num_pack == 3
    assert fills[3].num_pack == 2
    reasons = {r.dispensing_id: r.reason for r in versions.where("status = 'quarantine'").collect()}
    assert reasons == {4: "nonpositive_num_pack", 5: "bad_drug", 6: "null_units_pack"}


def test_upsert_replaces_and_keeps(spark, tmp_path):
    root = str(tmp_path / "versions")
    ld.merge_dispensings(_raw(spark, [(1, "P1", "2021-01-05", "A", 1, 60, 15, T0),
                                      (2, "P1", "2021-01-06", "A", 1, 60, 15, T0)]), root)
    # A later load corrects id 2 to an invalid version and re-sends an old copy of id 1.
    later = _raw(spark, [(2, "P1", "2021-01-06", "A", 0, 60, 15, T0 + dt.timedelta(days=1)),
                         (1, "P1", "2021-01-05", "A", 1, 60, 15, T0 - dt.timedelta(days=1))])
    versions = ld.merge_dispensings(later, root)
    assert [r.dispensing_id for r in ld.stored_fills(versions).collect()] == [1]
    assert ld.stored_fills(versions).first().recorded_at == T0


def test_registry_merge_is_idempotent(spark, small_dir, tmp_path):
    patients = read_table(spark, small_dir, "patients")
    updates = read_table(spark, small_dir, "patient_updates")
    root = str(tmp_path / "registry")
    once = ld.merge_registry(patients, updates, root)
    twice = ld.merge_registry(patients, updates, root)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_snapshot_before_all_changes_is_unchanged(spark, small_dir):
    from rxpersist.operators import registry as rg
    patients = read_table(spark, small_dir, "patients")
    updates = read_table(spark, small_dir, "patient_updates")
    early = rg.apply_changes(patients, updates, as_of=dt.datetime(2000, 1, 1))
    assert early.exceptAll(patients).count() == 0 and patients.exceptAll(early).count() == 0


def test_old_registry_changes_lose_in_a_later_feed(spark, small_dir, tmp_path):
    patients = read_table(spark, small_dir, "patients")
    schema = read_table(spark, small_dir, "patient_updates").schema
    a, b = (r.person_id for r in patients.orderBy("person_id").limit(2).collect())

    def feed(*changes):
        rows = [{"update_id": i, "person_id": p, "op": op, "region_code": region, "updated_at": dt.datetime(2025, month, 1)}
                for i, p, op, region, month in changes]
        return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)

    root = str(tmp_path / "registry")
    ld.merge_registry(patients, feed((5, a, "update", "R05", 5), (6, b, "delete", None, 5)), root)
    late = ld.merge_registry(patients, feed((1, a, "update", "R01", 2), (2, b, "update", "R01", 2)), root)
    assert [r.region_code for r in late.where(F.col("person_id") == a).collect()] == ["R05"]
    assert late.where(F.col("person_id") == b).count() == 0
    back = ld.merge_registry(patients, feed((7, b, "insert", "R07", 6)), root)
    assert [r.region_code for r in back.where(F.col("person_id") == b).collect()] == ["R07"]


def test_only_changed_fills_touch_a_person(spark, tmp_path):
    day = dt.timedelta(days=1)
    rows = [(1, "P1", "2021-01-05", "A", 1, 60, 15, T0), (2, "P2", "2021-01-05", "A", 1, 60, 15, T0),
            (3, "P3", "2021-01-05", "A", 0, 60, 15, T0), (4, "P4", "2021-01-05", "A", 1, 60, 15, T0)]
    root = str(tmp_path / "versions")
    before = ld.merge_dispensings(_raw(spark, rows), root)
    batch = _raw(spark, [
        rows[0],                                                      # a copy
        (2, "P2", "2021-01-05", "A", 3, 60, 15, T0 - day),            # a stale version
        (3, "P3", "2021-01-05", "A", -1, 60, 15, T0 + day),           # still invalid
        (4, "P5", "2021-01-05", "A", 1, 60, 15, T0 + day),            # moves to another person
        (6, "P6", "2021-01-05", "A", 1, 60, 15, T0),                  # new
    ])
    touched = ld.touched_persons(batch, before, ld.merge_dispensings(batch, root))
    assert sorted(r.person_id for r in touched.collect()) == ["P4", "P5", "P6"]


def test_incremental_cohort_equals_full_rebuild(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "dispensings")
    demo = fl.clean_demographics(read_table(spark, odd_dir, "patients"))
    years = sorted(r[0] for r in raw.select(F.year("recorded_at")).distinct().collect())
    root = str(tmp_path / "refresh")
    result = None
    for n, y in enumerate(years, start=1):
        batch = raw.where(F.year("recorded_at") == y)
        if n == 2:
            # A stop half way through batch 2: its versions are written, its cohort is not.
            ld.merge_dispensings(batch, f"{root}/versions", 2)
            assert ld.completed_batches(spark, root) == [1]
        result = ld.refresh_cohort(batch, demo, root, n)
    full = an.cohort_by_grace(fl.current_fills(raw), demo, 90)
    assert result.count() == full.count()
    assert result.exceptAll(full).count() == 0 and full.exceptAll(result).count() == 0


def test_a_batch_stores_only_what_it_brings(spark, tmp_path):
    # Made-up records: three fills, then a correction of one of them and a copy of another.
    rows = [(i, f"P{i}", "2021-01-05", "A", 1, 60, 15, T0) for i in (1, 2, 3)]
    later = [(2, "P2", "2021-01-05", "A", 4, 60, 15, T0 + dt.timedelta(days=400)), rows[2]]
    demo = spark.createDataFrame([], "person_id string, sex string, age_group string")
    root = str(tmp_path / "refresh")
    ld.refresh_cohort(_raw(spark, rows), demo, root, 1)
    result = ld.refresh_cohort(_raw(spark, later), demo, root, 2)
    stored = spark.read.parquet(f"{root}/versions/v000002")
    assert sorted(r.dispensing_id for r in stored.collect()) == [2, 3]
    assert [r.person_id for r in spark.read.parquet(f"{root}/touched/v000002").collect()] == ["P2"]
    ends = {r.person_id: (r.end_date - r.start_date).days for r in result.collect()}
    assert ends == {"P1": 120, "P2": 210, "P3": 120}


def test_publish_keeps_partition_column_types(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 0.5), (2, "b", 1.5)], "scenario_id bigint, strata string, v double")
    back = store.publish(df, str(tmp_path / "t"), partition_by=["scenario_id"])
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
