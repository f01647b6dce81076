"""Validation reasons, the split into valid and rejected rows, and rule counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kinetiq.operators import prepare, quality
from kinetiq.plans import jobs
from kinetiq.schemas import TRAINING_SHEET_ROWS, WAREHOUSE, WEIGH_SHEET_ROWS

T0 = dt.datetime(2026, 1, 1)
D = dt.date(2025, 9, 15)


def test_weigh_reasons(spark):
    # Made-up sheet rows, each breaking different rules.
    rows = [
        ("f", "Week 41", 0, 1, T0, "Ana Orv", 170.0, D, 70.0, 80.0, 30.0, 35.0, 90.0),
        ("f", "Week 41", 0, 2, T0, "Solo", 170.0, None, -1.0, 80.0, 30.0, 35.0, 90.0),
        ("f", "Week 41", 0, 3, T0, "Bo Lin", 170.0, D, 1000.0, -2.0, 30.0, 35.0, 90.0),
        ("f", "Week", 1, 1, T0, "Bo Lin", 170.0, D, 70.0, 30.0, None, 35.0, 90.0),
    ]
    clean = prepare.clean_weigh_rows(spark.createDataFrame(rows, WEIGH_SHEET_ROWS))
    got = {(r["_sheet_idx"], r["_row"]): r["reasons"] for r in quality.validate_weigh_rows(clean).collect()}
    assert got == {(0, 1): [], (0, 2): ["date", "name", "weight"], (0, 3): ["tape", "weight"], (1, 1): ["week"]}


def test_training_reasons(spark):
    rows = [
        ("f", "Week 41", 0, 1, T0, "Ana Orv", "P", D, "A", "Squat", 3, 60.0, "10,8"),
        ("f", "Week 41", 0, 2, T0, "Ana Orv", None, D, "A", "x" * 101, 3, -5.0, "max"),
        ("f", "Week 41", 0, 3, T0, "Ana Orv", "P", D, "A", None, 3, 60.0, "10,-8"),
    ]
    clean = prepare.clean_training_rows(spark.createDataFrame(rows, TRAINING_SHEET_ROWS))
    got = {r["_row"]: r["reasons"] for r in quality.validate_training_rows(clean).collect()}
    assert got == {1: [], 2: ["exercise", "program", "reps", "weight"], 3: ["exercise", "reps"]}


def test_valid_plus_rejected_is_the_input(spark, sf001):
    clean = jobs.clean_weigh_rows(spark, sf001)
    validated = quality.validate_weigh_rows(clean)
    assert quality.valid(validated).count() + quality.rejected(validated).count() == clean.count()


def test_audit_lists_every_rule(spark, odd):
    audit = jobs.constraint_audit(spark, odd)
    counts = {k: n for k, n in audit.groupBy("kind").count().collect()}
    assert counts == {"not_null": 12, "check": 24, "primary_key": 6, "foreign_key": 5}
    assert audit.filter(F.col("violations") < 0).count() == 0


def test_repeated_ids_are_counted_one_by_one_only_beside_others(spark):
    ids = [*range(-70, 200), 5, 5, -64, 2**62, 2**62 + 64, None, None]
    rows = spark.createDataFrame([(i,) for i in ids], "WeighInID bigint")
    found = quality.repeated_ids(rows, "WeighInID")
    assert {tuple(r) for r in found.collect()} == {(5, 3), (-64, 2), (None, 2)}
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()


def test_audit_counts_repeated_and_missing_ids(spark):
    tables = {name: spark.createDataFrame([], schema) for name, (schema, _) in WAREHOUSE.items()}
    weigh_ins = spark.range(0, 300).select((F.col("id") % 299).alias("WeighInID"), F.when(F.col("id") > 0, F.lit(1)).alias("UserID"))
    tables["weigh_ins"] = spark.createDataFrame([], WAREHOUSE["weigh_ins"][0]).unionByName(weigh_ins, allowMissingColumns=True)
    counts = {(r["table_name"], r["rule"]): r["violations"] for r in quality.constraint_audit(tables).collect()}
    assert counts["weigh_ins", "primary key"] == 2 and counts["members", "primary key"] == 0
    assert counts["weigh_ins", "UserID references members"] == 299


def test_rows_stay_where_they_are_when_rules_are_checked(spark):
    tables = {name: spark.createDataFrame([], schema) for name, (schema, _) in WAREHOUSE.items()}
    tables["members"] = spark.range(5000).select(F.col("id").alias("UserID"))
    tables["weigh_ins"] = spark.range(0, 6000, 1, 3).select(
        F.when(F.col("id") == 7, 8).otherwise(F.col("id")).alias("WeighInID"), (F.col("id") % 5001).alias("UserID"),
        F.lit(D).alias("Date"), F.lit(70).alias("WeighIn"), F.lit(1).alias("Week"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    try:
        judged = quality.broken_rules(tables, "weigh_ins").withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r["part"] for r in judged} == {0, 1, 2} and len(judged) == 6000
    assert sorted((r["WeighInID"], *r["reasons"]) for r in judged if r["reasons"]) == [
        (8, "primary key"), (8, "primary key"), (5000, "UserID references members")]
