"""Insert-only loads: reruns add nothing, interrupted loads resume, sequences match one-by-one loads."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from kinetiq.plans import jobs, loads
from kinetiq.sources import TableSet
from tests.conftest import data_dir

FACT_COLS = {
    "members": ["FirstName", "LastName", "Height"],
    "weigh_ins": ["UserID", "Date", "WeighIn", "Week"],
    "body_measures": ["UserID", "Date", "Waist", "Arm", "Neck", "Chest", "Week", "BFP"],
}


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def fresh(spark, seed):
    return jobs.scratch_warehouse(spark, seed, f"test-{uuid.uuid4().hex[:6]}")


def contents(wh, table):
    return sorted(tuple(r) for r in wh.table(table).select(*FACT_COLS[table]).collect())


def test_second_load_appends_nothing_and_keeps_ids(spark, small):
    t = TableSet(spark, small)
    wh = fresh(spark, small)
    before_max = {n: wh.max_id(n) for n in FACT_COLS}
    first = loads.weigh_workbook_load(wh, t.weigh_sheet_rows)
    assert first["weigh_ins"] > 0 and first["members"] > 0
    for name, (_, key) in ((n, ("", k)) for n, k in (("members", "UserID"), ("weigh_ins", "WeighInID"), ("body_measures", "MeasurementID"))):
        new = wh.appended(name)
        assert new.filter(F.col(key) <= before_max[name]).count() == 0
        assert new.select(key).distinct().count() == new.count()
    snapshot = {n: contents(wh, n) for n in FACT_COLS}
    second = loads.weigh_workbook_load(wh, t.weigh_sheet_rows)
    assert second == {"members": 0, "weigh_ins": 0, "body_measures": 0}
    assert {n: contents(wh, n) for n in FACT_COLS} == snapshot


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("stop_after", ["members", "weigh_ins"])
def test_interrupted_load_resumes_to_the_same_state(spark, small, stop_after):
    t = TableSet(spark, small)
    whole = fresh(spark, small)
    loads.weigh_workbook_load(whole, t.weigh_sheet_rows)

    wh = fresh(spark, small)

    def hook(table):
        if table == stop_after:
            raise Stop(table)

    with pytest.raises(Stop):
        loads.weigh_workbook_load(wh, t.weigh_sheet_rows, hook=hook)
    loads.weigh_workbook_load(wh, t.weigh_sheet_rows)
    for name in FACT_COLS:
        assert contents(wh, name) == contents(whole, name)


def test_sequence_equals_loading_files_one_by_one(spark, small):
    t = TableSet(spark, small)
    rows = jobs.workbook_sequence(t.weigh_sheet_rows)
    order = [r["_seq"] for r in rows.select("_seq").distinct().orderBy("_seq").collect()]
    wh = fresh(spark, small)
    expected = {}
    for seq in order:
        one = rows.filter(F.col("_seq") == F.struct(F.lit(seq["_arrived"]), F.lit(seq["_file"]))).drop("_seq")
        appended = loads.weigh_workbook_load(wh, one)
        expected[seq["_file"]] = (appended["members"], appended["weigh_ins"], appended["body_measures"])
    got = {r["_file"]: (r["members_appended"], r["weigh_ins_appended"], r["body_measures_appended"])
           for r in jobs.incremental_load_sequence(spark, small).collect()}
    assert got == expected


def test_full_reload_numbers_from_one(spark, small):
    stats = {r["table_name"]: r for r in jobs.full_reload(spark, small).collect()}
    for name, r in stats.items():
        if r["rows"]:
            assert r["min_id"] == 1
        if name in ("weigh_ins", "body_measures", "workout_sets", "sleep_records"):
            assert r["max_id"] == r["rows"]


def test_new_weigh_ins_brute_force(spark, small):
    t = TableSet(spark, small)
    stored = {(r["UserID"], r["Date"]) for r in t.weigh_ins.select("UserID", "Date").collect()}
    batch = jobs.split_body_facts(spark, small)
    rejected = {
        (r["_file"], r["_sheet_idx"], r["_row"])
        for r in jobs.validate_weigh_sheet_rows(spark, small).filter(F.size("reasons") > 0).collect()
    }
    expected = sorted(
        (r["_file"], r["_sheet_idx"], r["_row"], r["UserID"]) for r in batch.collect()
        if (r["UserID"], r["Date"]) not in stored and (r["_file"], r["_sheet_idx"], r["_row"]) not in rejected
    )
    got = sorted(tuple(r)[:3] + (r["UserID"],) for r in jobs.new_weigh_ins(spark, small).collect())
    assert got == expected


def test_training_and_sleep_reruns_append_nothing(spark, small):
    t = TableSet(spark, small)
    wh = fresh(spark, small)
    loads.weigh_workbook_load(wh, t.weigh_sheet_rows)
    first = loads.training_workbook_load(wh, t.training_sheet_rows)
    assert first["workout_sets"] > 0
    assert loads.training_workbook_load(wh, t.training_sheet_rows) == {"programs": 0, "workout_sets": 0}
    added = loads.sleep_export_load(wh, t.sleep_exports, t.profile_exports).count()
    assert added > 0
    assert loads.sleep_export_load(wh, t.sleep_exports, t.profile_exports).count() == 0
    ids = wh.table("workout_sets").select("ExerciseID")
    assert ids.distinct().count() == ids.count()


def test_compact_keeps_rows(spark, small):
    t = TableSet(spark, small)
    wh = fresh(spark, small)
    loads.weigh_workbook_load(wh, t.weigh_sheet_rows)
    before = contents(wh, "weigh_ins")
    wh.compact("weigh_ins", sort=["Date", "UserID"])
    assert contents(wh, "weigh_ins") == before
    files = wh.table("weigh_ins").inputFiles()
    assert len(files) == len({os.path.dirname(f) for f in files})
