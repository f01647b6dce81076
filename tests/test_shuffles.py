"""Loads and deletes shuffle sheet rows, not sets, and leave stored rows where they are read."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kinetiq.operators import keys, prepare
from kinetiq.plans import loads, maintenance, merging
from kinetiq.plans.tables import Warehouse
from kinetiq.schemas import TRAINING_SHEET_ROWS, WAREHOUSE
from tests.test_join_sides import plan_text

SHUFFLE = r"(?<!Broadcast)Exchange "


@pytest.fixture
def warehouse(spark, tmp_path):
    """A warehouse that starts with two spellings of a member and a programme, and their sets."""
    rows = {
        "members": [(1, "Ann", "Lee", None), (2, "ann", "lee", None), (3, "Bo", "Ray", None)],
        "programs": [(1, "Base"), (2, "base")],
        "workout_sets": [
            (i, 1 + i % 3, 1 + i % 2, None, "A", "Dip", i, None, 5, None, 1, None, None, None, None, 1) for i in range(1, 13)
        ],
    }
    for table, values in rows.items():
        spark.createDataFrame(values, WAREHOUSE[table][0]).write.parquet(str(tmp_path / "seed" / f"{table}.parquet"))
    return Warehouse(spark, str(tmp_path / "warehouse"), seed=str(tmp_path / "seed"))


@pytest.fixture
def written(monkeypatch):
    """The plans of all rows written to tables of the warehouse."""
    plans, insert = [], DataFrameWriter.insertInto

    def noted(self, table, overwrite=None):
        plans.append(plan_text(self._df))
        return insert(self, table, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", noted)
    return plans


def test_deleting_a_member_shuffles_no_stored_rows(spark, warehouse, written):
    doomed = spark.createDataFrame([(3,)], "UserID bigint")
    assert ("workout_sets", 4, 8) in maintenance.cascade_delete_members(warehouse, doomed)
    assert written and not any(re.search(SHUFFLE, plan) for plan in written)
    assert {r["UserID"] for r in warehouse.table("workout_sets").collect()} == {1, 2}


def test_merging_members_shuffles_no_stored_rows(warehouse, written):
    merged = {tuple(r) for r in merging.merge_duplicates(warehouse).collect()}
    assert merged == {("member", 2, 1, 4), ("program", 2, 1, 6)}
    assert written and not any(re.search(SHUFFLE, plan) for plan in written)
    assert {(r["UserID"], r["TrainingProgramID"]) for r in warehouse.table("workout_sets").collect()} == {(1, 1), (3, 1)}


@pytest.mark.parametrize("threshold", ["10485760", "-1"])
def test_new_sets_are_found_while_rows_list_them(spark, threshold):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    stored = spark.createDataFrame([(1, "Dip", 1), (1, "Dip", None), (1, None, 2)], "UserID bigint, Exercise string, Set int")
    rows = spark.createDataFrame([(1, "Dip", "5,6"), (1, None, "7,8,9"), (2, "Dip", "3"), (1, "Dip", "4")], "UserID bigint, Exercise string, Reps string")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        new = loads.new_listed_sets(prepare.list_sets(rows), stored, None, ["UserID", "Exercise", "Set"])
        assert "Generate" not in plan_text(new)
        found = {tuple(r) for r in prepare.explode_listed(new).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == {(1, "Dip", 2, 6), (1, None, 1, 7), (1, None, 3, 9), (2, "Dip", 1, 3)}


def test_sets_are_shuffled_as_plain_numbers(spark, warehouse, monkeypatch):
    day = dt.datetime(2026, 1, 1)
    sheet = [("f.xlsx", "Week 1", 0, 1, day, "Bo Ray", "Base", day.date(), "A", "Dip", 3, 5.0, "8, ,6.0")]  # made up for the test
    shuffled, gather = [], Warehouse.gather
    monkeypatch.setattr(Warehouse, "gather", lambda self, table, rows: shuffled.append(dict(rows.dtypes)) or gather(self, table, rows))
    _, sets = loads.load_sets(warehouse, spark.createDataFrame(sheet, TRAINING_SHEET_ROWS))
    assert [types.get("_numbers") for types in shuffled] == ["array<int>"] and "sets" not in shuffled[0]
    assert {(r["UserID"], r["Set"], r["Reps"]) for r in sets.collect()} == {(3, 1, 8), (3, 3, 6)}


def test_cleaning_shuffles_sheet_rows_once(spark, tmp_path):
    path, before = str(tmp_path / "rows"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.createDataFrame([], TRAINING_SHEET_ROWS).write.parquet(path)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = plan_text(prepare.clean_training_rows(spark.read.parquet(path)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_ids_in_place_go_on_from_the_start_without_gaps(spark):
    rows = spark.range(10, numPartitions=3).withColumn("sets", F.sequence(F.lit(1), F.col("id").cast("int") + 1))
    keys.ensure_checkpoint_dir(spark)
    sets = keys.ids_in_place(rows.checkpoint().select("id", F.explode("sets")), "key", 100)
    assert sorted(r["key"] for r in sets.collect()) == list(range(101, 156))
