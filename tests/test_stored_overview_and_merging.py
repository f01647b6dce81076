"""The stored overview, accounts of loads and merged spellings, on test tables and made-up rows."""

from __future__ import annotations

import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kinetiq.plans import jobs, loads, merging, overview
from kinetiq.plans.tables import DATES, Warehouse
from kinetiq.schemas import WAREHOUSE
from kinetiq.sources import TableSet
from tests.compare import assert_same_rows
from tests.conftest import data_dir

FEEDS = ("weigh_sheet_rows", "training_sheet_rows", "sleep_exports", "profile_exports")


def _rows(spark, table: str, *rows: dict):
    schema = WAREHOUSE[table][0]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


@pytest.fixture(params=["sf0.001", "odd"])
def filled(spark, request):
    t = TableSet(spark, data_dir(request.param))
    return jobs.scratch_warehouse(spark, t.folder, "overview-test"), [getattr(t, name) for name in FEEDS]


def test_refreshed_overview_equals_one_computed_anew(filled):
    wh, feeds = filled
    before = {(r["UserID"], r["Week"]): r for r in overview.store_overview(wh).collect()}
    changes = {(r["UserID"], r["Week"]): r["action"] for r in overview.upsert_and_refresh(wh, *feeds).collect()}
    stored = wh.stored(overview.OVERVIEW).select("UserID", "Week", "AverageWeight", "BMI", "total_evs", "sessions", "AvgSleepScore")
    fresh = {(r["UserID"], r["Week"]): r for r in overview.overview(wh).collect()}
    assert_same_rows([tuple(r) for r in stored.collect()], [tuple(r[c] for c in stored.columns) for r in fresh.values()])
    assert {k for k, action in changes.items() if action == "inserted"} == fresh.keys() - before.keys()
    assert {k for k, action in changes.items() if action == "deleted"} == before.keys() - fresh.keys()
    assert overview.upsert_and_refresh(wh, *feeds).count() == 0


def test_refresh_follows_a_corrected_week(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="kinetiq-overview-"))
    wh.append("members", _rows(spark, "members", {"UserID": 1, "FirstName": "Ana", "LastName": "Ruiz", "Height": Decimal(170)}))
    days = {1: date(2025, 3, 3), 2: date(2025, 3, 10), 3: date(2025, 3, 17)}
    wh.append("weigh_ins", _rows(spark, "weigh_ins", *(
        {"WeighInID": w, "UserID": 1, "Date": d, "WeighIn": Decimal(70), "Week": w} for w, d in days.items())))
    wh.append("body_measures", _rows(spark, "body_measures", *({"MeasurementID": w, "UserID": 1, "Date": d, "Week": w} for w, d in days.items())))
    overview.store_overview(wh)
    # week 1 becomes week 9, and so the last one
    moved = wh.table("weigh_ins").withColumn("Week", F.when(F.col("Week") == 1, 9).otherwise(F.col("Week")))
    wh.overwrite("weigh_ins", wh.parts_of("weigh_ins", moved), moved)
    moved = wh.table("body_measures").withColumn("Week", F.when(F.col("Week") == 1, 9).otherwise(F.col("Week")))
    wh.overwrite("body_measures", wh.parts_of("body_measures", moved), moved)
    users = spark.createDataFrame([(1,)], "UserID long")
    got = overview.refresh_overview(wh, users).select("Week", "action", "AverageWeight").collect()
    assert sorted(map(tuple, got)) == [(1, "deleted", None), (9, "inserted", 70.0)]
    assert sorted(r["Week"] for r in wh.stored(overview.OVERVIEW).collect()) == [2, 3, 9]
    assert overview.refresh_overview(wh).count() == 0


def test_merged_spellings_keep_all_facts(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="kinetiq-merge-"))
    names = [("Ana", "Ruiz"), (" ANA", "ruiz "), ("Bo", "Chen"), ("Bo", "Chen"), ("bo", "Chen"), ("Ana", None), ("ana", None)]
    wh.append("members", _rows(spark, "members", *({"UserID": i, "FirstName": f, "LastName": n} for i, (f, n) in enumerate(names, 1))))
    programs = ["Full  Body", "full body ", None, " ", "", "Power"]
    wh.append("programs", _rows(spark, "programs", *({"TrainingProgramID": i, "TrainingProgramName": n} for i, n in enumerate(programs, 1))))
    day = date(2025, 3, 3)
    wh.append("workout_sets", _rows(spark, "workout_sets", *(
        {"ExerciseID": i, "UserID": u, "TrainingProgramID": p, "Date": day} for i, (u, p) in enumerate([(1, 1), (2, 2), (2, 6), (5, 2)], 1))))
    wh.append("weigh_ins", _rows(spark, "weigh_ins", {"WeighInID": 1, "UserID": 2, "Date": None}, {"WeighInID": 2, "UserID": 4, "Date": day}))
    assert sorted(map(tuple, merging.merge_duplicates(wh).collect())) == [("member", 2, 1, 3), ("program", 2, 1, 2)]
    sets = wh.table("workout_sets").select("ExerciseID", "UserID", "TrainingProgramID").collect()
    assert sorted(map(tuple, sets)) == [(1, 1, 1), (2, 1, 1), (3, 1, 6), (4, 5, 1)]
    assert sorted(map(tuple, wh.table("weigh_ins").select("WeighInID", "UserID").collect())) == [(1, 1), (2, 4)]
    assert sorted(r[0] for r in wh.table("members").select("UserID").collect()) == [1, 3, 4, 5, 6, 7]
    assert merging.merge_duplicates(wh).count() == 0


def test_merging_test_tables_loses_no_fact(filled):
    wh, feeds = filled
    loads.weigh_workbook_load(wh, feeds[0])
    loads.training_workbook_load(wh, feeds[1])
    before = {table: wh.table(table).count() for table in DATES}
    removed = merging.merge_duplicates(wh).filter("dimension = 'member'").select("removed_id")
    assert {table: wh.table(table).count() for table in DATES} == before
    for table in DATES:
        assert wh.table(table).join(removed, F.col("UserID") == F.col("removed_id"), "left_semi").count() == 0
