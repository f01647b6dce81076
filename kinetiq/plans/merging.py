"""Merging members and programmes that are stored twice under different spellings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.functions import squeeze_ws
from kinetiq.operators.keys import ensure_checkpoint_dir, is_small, lookup, stored_member_names
from kinetiq.plans.maintenance import delete_rows
from kinetiq.plans.tables import DATES, Warehouse

DIMENSIONS = {"member": ("members", "UserID"), "program": ("programs", "TrainingProgramID")}


def same_members(members: DataFrame) -> DataFrame:
    """`removed_id` and `kept_id` of members whose names differ only in case.

    Two members of exactly the same name may be two people, so their group is left alone.
    """
    names = stored_member_names(members).select(F.col("UserID").alias("id"), "name", F.lower("name").alias("key"))
    return _doubles(names, F.count("*") == F.count_distinct("name"))


def same_programs(programs: DataFrame) -> DataFrame:
    """`removed_id` and `kept_id` of programmes whose names differ at most in case and white space."""
    key = F.lower(squeeze_ws(F.col("TrainingProgramName")))
    return _doubles(programs.select(F.col("TrainingProgramID").alias("id"), key.alias("key")).filter("key <> ''"), F.lit(True))


def _doubles(names: DataFrame, may_merge) -> DataFrame:
    groups = names.filter("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("kept_id"), may_merge.alias("_merge"), F.count("*").alias("_n"))
    found = names.join(groups.filter("_merge AND _n > 1"), "key").filter("id <> kept_id")
    return found.select(F.col("id").alias("removed_id"), "kept_id").distinct()


def merge_duplicates(wh: Warehouse) -> DataFrame:
    """Move the facts of doubled members and programmes to the smallest id, and remove the others.

    Returns `dimension`, `removed_id`, `kept_id` and `facts_moved` per removed id. Only weeks with
    such facts are written anew. The removed rows go last, so a merge that broke off can be repeated.
    """
    ensure_checkpoint_dir(wh.spark)
    doubles = {
        "member": same_members(wh.table("members")).checkpoint(eager=True),
        "program": same_programs(wh.table("programs")).checkpoint(eager=True),
    }
    in_place = all(is_small(ids) for ids in doubles.values())
    moved = []
    for table, date in DATES.items():
        parts: set = set()
        to_kept = {}
        for dimension, (_, key) in DIMENSIONS.items():
            facts = wh.table(table)
            if key not in facts.columns:
                continue
            ids = lookup(doubles[dimension].select(F.col("removed_id").alias(key), F.col("kept_id").alias(f"_{key}")))
            found = facts.join(ids, key, "left_semi")
            counts = found.groupBy(F.col(key).alias("removed_id")).count()
            moved.append(counts.select(F.lit(dimension).alias("dimension"), "removed_id", "count").checkpoint(eager=True))
            parts.update(wh.parts_of(table, found))
            to_kept[key] = ids
        rows = wh.table(table, list(parts))
        for key, ids in to_kept.items():
            rows = rows.join(ids, key, "left").withColumn(key, F.coalesce(f"_{key}", key)).drop(f"_{key}")
        # rows that stay where they were read are in order already
        wh.overwrite(table, list(parts), rows, sort=[] if in_place else [date], in_place=in_place)
    for dimension, (table, key) in DIMENSIONS.items():
        delete_rows(wh, table, doubles[dimension].select(F.col("removed_id").alias(key)), key, key)
    facts_moved = reduce(DataFrame.unionByName, moved).groupBy("dimension", "removed_id").agg(F.sum("count").alias("facts_moved"))
    removed = reduce(DataFrame.unionByName, [ids.select(F.lit(d).alias("dimension"), "*") for d, ids in doubles.items()])
    return removed.join(facts_moved, ["dimension", "removed_id"], "left").select(
        "dimension", "removed_id", "kept_id", F.coalesce("facts_moved", F.lit(0)).cast("long").alias("facts_moved")
    )
