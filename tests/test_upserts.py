"""Loads that correct stored rows, finer load keys, set targets and the clean-up of stored tables. All rows are made up."""

from __future__ import annotations

import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kinetiq.operators import quality
from kinetiq.operators.sleep import local_sleep_times
from kinetiq.plans import jobs, loads, maintenance, upserts
from kinetiq.plans.tables import Warehouse
from kinetiq.schemas import TRAINING_SHEET_ROWS, WAREHOUSE, WEIGH_SHEET_ROWS
from kinetiq.sources import TableSet
from tests.conftest import data_dir

DAY = date(2025, 3, 3)


@pytest.fixture
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="kinetiq-upsert-"))


def _rows(spark, table: str, *rows: dict):
    schema = WAREHOUSE[table][0]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def _weighed(spark, *rows):
    """Sheet rows of (file, hour of the file time, day of March, weight, waist)."""
    return spark.createDataFrame(
        [(f, "Week 9", 0, i, datetime(2025, 4, 1, hour), "Ana Ruiz", 170.0, date(2025, 3, day), kg, waist, None, 34.0, None)
         for i, (f, hour, day, kg, waist) in enumerate(rows, 1)],
        WEIGH_SHEET_ROWS,
    )


def test_newest_file_corrects_stored_weights(spark, wh):
    loads.weigh_workbook_load(wh, _weighed(spark, ("a", 1, 3, 70.0, 80.0), ("a", 1, 4, 71.0, 81.0)))
    ids = {r["Date"]: r["WeighInID"] for r in wh.table("weigh_ins").collect()}
    batch = _weighed(spark, ("b", 3, 3, 69.5, None), ("c", 2, 3, 60.0, 70.0), ("b", 3, 4, 71.0, 81.0), ("b", 3, 5, 72.0, None))
    done = upserts.weigh_workbook_upsert(wh, batch).orderBy("Date").select("weigh_action", "measure_action").collect()
    assert [tuple(r) for r in done] == [("updated", "unchanged"), ("unchanged", "unchanged"), ("inserted", "inserted")]
    stored = {r["Date"]: r for r in wh.table("weigh_ins").collect()}
    assert {d.day: r["WeighIn"] for d, r in stored.items()} == {3: Decimal("69.50"), 4: Decimal("71.00"), 5: Decimal("72.00")}
    assert all(stored[d]["WeighInID"] == i for d, i in ids.items())
    waists = {r["Date"].day: r["Waist"] for r in wh.table("body_measures").collect()}
    assert waists == {3: Decimal("80.00"), 4: Decimal("81.00"), 5: None}
    again = upserts.weigh_workbook_upsert(wh, batch).select("weigh_action", "measure_action").distinct().collect()
    assert [tuple(r) for r in again] == [("unchanged", "unchanged")]


def test_second_sleep_upsert_changes_nothing(spark):
    t = TableSet(spark, data_dir("sf0.001"))
    wh = jobs.scratch_warehouse(spark, t.folder, "sleep-upsert-test")
    key = loads.SLEEP_KEY
    first = upserts.sleep_export_upsert(wh, t.sleep_exports, t.profile_exports)
    assert first.count() == first.select(key).distinct().count()
    assert {r[0] for r in first.select("action").distinct().collect()} >= {"inserted", "updated"}
    again = upserts.sleep_export_upsert(wh, t.sleep_exports, t.profile_exports)
    assert {r[0] for r in again.select("action").distinct().collect()} == {"unchanged"}


def _trained(spark, *rows):
    """Sheet rows of (exercise, reps)."""
    return spark.createDataFrame(
        [("log", "Week 9", 0, i, None, "Ana Ruiz", "Base", DAY, "Push", exercise, 1, 50.0, reps) for i, (exercise, reps) in enumerate(rows, 1)],
        TRAINING_SHEET_ROWS,
    )


def test_finer_keys_let_later_sets_of_a_day_in(spark, wh):
    wh.append("members", _rows(spark, "members", {"UserID": 1, "FirstName": "Ana", "LastName": "Ruiz"}))
    assert loads.training_workbook_load(wh, _trained(spark, ("Dip", "8,8")))["workout_sets"] == 2
    more = _trained(spark, ("Dip", "9,8,7"), ("Row", "5"))
    assert loads.training_workbook_load(wh, more)["workout_sets"] == 0
    key = [*loads.SET_KEY, "Exercise", "Set"]
    appended, sets = loads.load_sets(wh, more, key=key)
    assert appended["workout_sets"] == 2
    assert sorted((r["Exercise"], r["Set"], r["Reps"]) for r in sets.collect()) == [("Dip", 3, 7), ("Row", 1, 5)]
    assert loads.load_sets(wh, more, key=key)[0]["workout_sets"] == 0


def test_set_targets_fill_and_quarantine_single_sets(spark, wh):
    wh.append("members", _rows(spark, "members", {"UserID": 1, "FirstName": "Ana", "LastName": "Ruiz"}))
    targets = spark.createDataFrame(
        [("log", 0, 1, 8, " 7, 8.0,7.5,11,", 90), ("log", 0, 2, 0, "7", None)],
        "_file string, _sheet_idx int, _row int, Rep_Target int, RPE string, Rest_Seconds int",
    )
    loads.load_sets(wh, _trained(spark, ("Dip", "5,5,5,5,5"), ("Row", "5"), ("Curl", "5")), targets=targets)
    got = wh.table("workout_sets").select("Exercise", "Set", "RepTarget", "RPE", "RestPeriodSeconds").collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == [
        ("Curl", 1, None, None, None), ("Dip", 1, 8, 7, 90), ("Dip", 2, 8, 8, 90), ("Dip", 3, 8, None, 90), ("Dip", 5, 8, None, 90)]
    refused = wh.quarantined("training_sets").select("Exercise", "Set", "reasons").collect()
    assert sorted(map(tuple, refused)) == [("Dip", 4, ["rpe"]), ("Row", 1, ["rep_target"])]


def test_enforced_rules_hold_afterwards(spark, wh):
    wh.append("members", _rows(spark, "members", {"UserID": 1}, {"UserID": 2}, {"UserID": 2}, {}))
    wh.append("weigh_ins", _rows(
        spark, "weigh_ins", {"WeighInID": 1, "UserID": 1, "Date": DAY, "Week": 9}, {"WeighInID": 2, "UserID": 2, "Date": DAY},
        {"WeighInID": 3, "UserID": 7, "Week": 0}))
    moved = sorted((r["table_name"], r["row_id"] or 0, r["reasons"]) for r in maintenance.enforce_rules(wh).collect())
    assert moved == [
        ("members", 0, ["primary key"]), ("members", 2, ["primary key"]), ("members", 2, ["primary key"]),
        ("weigh_ins", 2, ["UserID references members"]), ("weigh_ins", 3, ["Date", "UserID references members", "Week"])]
    assert quality.constraint_audit(wh.tables()).filter("violations > 0").count() == 0
    assert wh.table("weigh_ins").count() + wh.quarantined("weigh_ins").count() == 3
    assert maintenance.enforce_rules(wh).count() == 0


def test_required_column_refuses_later_rows_without_a_value(spark, wh):
    wh.append("programs", _rows(spark, "programs", {"TrainingProgramID": 1}))
    maintenance.add_column(wh, "programs", "place", "smallint", "1", refuse_missing=True)
    more = _rows(spark, "programs", {"TrainingProgramID": 2}, {"TrainingProgramID": 3})
    assert Warehouse(spark, wh.root).append("programs", more.withColumn("place", F.when(F.col("TrainingProgramID") == 2, 7))) == 1
    assert sorted(map(tuple, wh.table("programs").select("TrainingProgramID", "place").collect())) == [(1, 1), (2, 7)]
    assert [(r["TrainingProgramID"], r["reasons"]) for r in wh.quarantined("programs").collect()] == [(3, ["place"])]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_sleep_in_local_time(spark, session_zone):
    entries = spark.createDataFrame(
        [(i, 1, date(2025, 7, 2), datetime(2025, 7, 1, 22), datetime(2025, 7, 2, 3, 30)) for i in range(1, 6)],
        "export_id bigint, entry_pos int, CalendarDate date, SleepStartTimestampGMT timestamp_ntz, SleepEndTimestampGMT timestamp_ntz",
    )
    zones = spark.createDataFrame([(1, "Europe/Berlin"), (2, "-05:00"), (3, "europe/berlin"), (4, None)], "export_id bigint, time_zone string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        got = [tuple(r)[3:] for r in local_sleep_times(entries, zones).orderBy("export_id").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [
        (datetime(2025, 7, 2), datetime(2025, 7, 2, 5, 30), True),
        (datetime(2025, 7, 1, 17), datetime(2025, 7, 1, 22, 30), False), *[(None, None, None)] * 3]
