"""Catalog tables, added columns with defaults, deletes and retyping."""

from __future__ import annotations

import tempfile
import uuid
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from kinetiq.operators import quality
from kinetiq.plans import jobs, maintenance
from kinetiq.plans.tables import Warehouse
from kinetiq.schemas import WAREHOUSE


def test_create_tables_declares_the_schemas(spark):
    ns = f"fitness_{uuid.uuid4().hex[:6]}"
    names = maintenance.create_tables(spark, ns, tempfile.mkdtemp(prefix="kinetiq-tables-"))
    assert len(names) == 6
    for table, (schema, _) in WAREHOUSE.items():
        assert spark.table(f"{ns}.{table}").schema.simpleString() == schema.simpleString()


def _rows(spark, table: str, *rows: dict):
    """Rows of a warehouse table; columns not given are NULL."""
    schema = WAREHOUSE[table][0]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_added_column_reads_default_and_takes_new_values(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="kinetiq-alter-"))
    wh.append("programs", _rows(spark, "programs", {"TrainingProgramID": 1}, {"TrainingProgramID": 2}))
    maintenance.add_column(wh, "programs", "place", "smallint", "1")
    more = _rows(spark, "programs", {"TrainingProgramID": 3}, {"TrainingProgramID": 4})
    wh.append("programs", more.withColumn("place", F.when(F.col("TrainingProgramID") == 3, 7)))
    wh.append("programs", _rows(spark, "programs", {"TrainingProgramID": 5}))
    again = Warehouse(spark, wh.root)
    expected = [(1, 1), (2, 1), (3, 7), (4, None), (5, 1)]
    assert sorted(tuple(r) for r in again.table("programs").select("TrainingProgramID", "place").collect()) == expected
    again.compact("programs")
    assert sorted(tuple(r) for r in again.table("programs").select("TrainingProgramID", "place").collect()) == expected
    nulls = {(r[0], r[1]): r[2] for r in quality.not_null_violations(again.tables()).collect()}
    assert nulls["programs", "place"] == 1


def test_retyped_column_keeps_its_type_and_reports_lost_values(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="kinetiq-retype-"))
    wh.append("body_measures", _rows(
        spark, "body_measures", {"MeasurementID": 1, "Waist": Decimal("80.25")}, {"MeasurementID": 2, "Waist": Decimal("101.5")},
        {"MeasurementID": 3}))
    maintenance.retype_column(wh, "body_measures", "Waist", "decimal(5,3)")
    wh.append("body_measures", _rows(spark, "body_measures", {"MeasurementID": 4, "Waist": Decimal("70.5")}))
    waists = wh.table("body_measures").select("MeasurementID", "Waist")
    assert dict(waists.dtypes)["Waist"] == "decimal(5,3)"
    assert sorted(tuple(r) for r in waists.collect()) == [(1, Decimal("80.250")), (2, None), (3, None), (4, Decimal("70.500"))]
    audit = quality.constraint_audit(wh.tables()).filter("kind = 'retype'").collect()
    assert [tuple(r) for r in audit] == [("body_measures", "retype", "Waist", 1)]


def test_empty_append_writes_nothing(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="kinetiq-empty-"))
    assert wh.append("programs", _rows(spark, "programs")) == 0
    assert wh.table("programs").inputFiles() == []


def test_delete_leaves_files_of_other_weeks(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="kinetiq-delete-"))
    days = {1: date(2025, 3, 3), 2: date(2025, 3, 9), 3: date(2025, 3, 10), 4: date(2025, 3, 17), 5: None}
    wh.append("weigh_ins", _rows(spark, "weigh_ins", *({"WeighInID": i, "UserID": i % 3, "Date": day} for i, day in days.items())))
    before = set(wh.table("weigh_ins").inputFiles())
    doomed = spark.createDataFrame([(0,), (2,)], "UserID long")  # of ids 2, 3 and 5
    assert maintenance.delete_rows(wh, "weigh_ins", doomed, "UserID", "Date") == 3
    assert sorted(r[0] for r in wh.table("weigh_ins").select("WeighInID").collect()) == [1, 4]
    kept = before & set(wh.table("weigh_ins").inputFiles())
    assert [r[0] for r in spark.read.parquet(*kept).select("WeighInID").collect()] == [4]


def test_appends_take_ids_from_the_last_write(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="kinetiq-ids-"))
    wh.append("programs", _rows(spark, "programs", {"TrainingProgramID": 7}))
    wh._set("programs", max_id=20)  # a scan would find 7
    assert wh.max_id("programs") == 20
    wh.append("programs", _rows(spark, "programs", {"TrainingProgramID": 21}))
    assert wh.max_id("programs") == 21
    wh._set("programs", max_id="writing")  # as a write that broke off leaves it
    assert wh.max_id("programs") == 21


def test_coverage_finds_names_within_later_texts(spark):
    def done(program: int, week: int, exercise: str | None) -> dict:
        return {"TrainingProgramID": program, "Week": week, "Exercise": exercise}

    sets = _rows(
        spark, "workout_sets",
        done(1, 2, " Squat "), done(1, 3, "Row"), done(1, 4, "Up"), done(1, 5, "Curl"), done(1, 6, "rows"), done(1, 7, None),
        done(1, 21, "Front SQUAT"), done(1, 22, "Barbell row"), done(1, 30, "Pull-up"), done(1, 41, "Curl"),
        done(2, 1, "Curl"), done(3, 1, ""), done(3, 25, "Plank"), done(4, 1, None), done(5, 30, "Plank"),
    )
    programs = _rows(spark, "programs", *({"TrainingProgramID": i} for i in range(1, 6)))
    got = sorted(tuple(r) for r in quality.exercise_coverage(sets, programs).collect())
    assert got == [(1, False, ["curl", "rows"]), (2, False, ["curl"]), (3, True, []), (4, True, [])]


def test_cascade_delete_leaves_no_rows_of_deleted_members(spark, sf001):
    wh = jobs.scratch_warehouse(spark, sf001, "cascade-test")
    doomed = maintenance.inactive_members(wh.table("members"), wh.table("weigh_ins"), (30, 40)).collect()
    result = {t: (d, left) for t, d, left in maintenance.cascade_delete_members(
        wh, spark.createDataFrame(doomed, "UserID bigint"))}
    ids = [r["UserID"] for r in doomed]
    for table in maintenance.MEMBER_TABLES:
        assert wh.table(table).filter(F.col("UserID").isin(ids)).count() == 0
        assert result[table][1] == wh.table(table).count()
