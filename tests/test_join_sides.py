"""Joins look up the parsed rows of a feed in small tables, never the other way round."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from kinetiq.operators import keys, matching


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def small_file(spark):
    """Stores rows, which take little room on disk, and reads them back."""

    def store(df):
        path = tempfile.mkdtemp(prefix="kinetiq-rows-")
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return store


@pytest.fixture
def members(spark):
    people = spark.range(300).select(F.lit("Ann").alias("FirstName"), F.col("id").cast("string").alias("LastName"), F.lit(170).alias("Height"))
    return keys.dense_ids(people, "UserID", [F.col("LastName")], 5)


def test_sets_are_not_collected_to_find_their_members(spark, small_file, members):
    sets = small_file(spark.range(20_000).select(
        F.lit("Ann").alias("FirstName"), (F.col("id") % 400).cast("string").alias("LastName"), F.lit("Base").alias("Training_Program")))
    programs = keys.dense_ids(spark.createDataFrame([("Base",)], "TrainingProgramName string"), "TrainingProgramID", None, 0)
    found = matching.resolve_training_rows(sets, members, programs)
    assert "BuildRight" in plan_text(found) and "BuildLeft" not in plan_text(found)
    assert found.count() == 15_000


def test_ids_go_on_from_the_start_without_gaps(members):
    assert [r[0] for r in members.select("UserID").orderBy("LastName").collect()] == list(range(6, 306))


def test_many_stored_keys_are_not_collected(spark, small_file):
    stored = small_file(spark.range(300_000).select(F.col("id").alias("UserID")))
    batch = spark.range(1_000, 400_000).select(F.col("id").alias("UserID"))
    new = keys.not_stored(batch, stored, ["UserID"])
    assert "SortMergeJoin" in plan_text(new) and "BroadcastHashJoin" not in plan_text(new)
    assert new.count() == 100_000


def test_sheet_rows_and_nights_are_not_collected_to_find_their_members(spark, small_file, members):
    rows = spark.range(20_000).select(
        "id", F.lit("Ann").alias("FirstName"), (F.col("id") % 400).cast("string").alias("LastName"),
        *[F.lit(50.0).alias(c) for c in ("Weight", "Waist", "Arm", "Neck", "Chest", "Height")], F.lit(1).alias("Week"),
        F.current_date().alias("Date"), F.lit("f").alias("_file"), F.lit(0).alias("_sheet_idx"), F.lit(0).alias("_row"))
    many = members.unionByName(members.withColumn("LastName", F.lit(None).cast("string"))).crossJoin(spark.range(40)).drop("id")
    facts = matching.split_body_facts(small_file(rows), many)
    profiles = spark.range(400).select(F.col("id").alias("export_id"), F.lit("ann").alias("firstName"), F.col("id").cast("string").alias("lastName"))
    nights = matching.match_sleep_members(small_file(rows.select((F.col("id") % 400).alias("export_id"))), profiles, many)
    for found in (facts, nights):
        assert "BuildRight" in plan_text(found) and "BuildLeft" not in plan_text(found)
        assert found.count() == 15_000 * 40
