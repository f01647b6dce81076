"""Loads that also correct what is stored, from the newest file that has it.

A batch holds one winner per key. Stored rows of that key take its values, a NULL never replaces
anything, and ids stay. Only the weeks in which a stored value changes are written anew; new rows are
appended, and a rerun writes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.operators import keys, matching, prepare, quality
from kinetiq.plans import loads
from kinetiq.plans.tables import Warehouse
from kinetiq.schemas import WAREHOUSE
from kinetiq.sources import exports


def latest(rows: DataFrame, key: list[str], order: list[str], values: list[str]) -> DataFrame:
    """The row of each key that comes last in `order`, NULL first; combined before the shuffle."""
    return rows.groupBy(*key).agg(F.max(F.struct(*order, *values)).alias("_last")).select(*key, "_last.*")


def upsert(wh: Warehouse, table: str, winners: DataFrame, key: list[str], sort: list[str]) -> DataFrame:
    """Insert or correct one row per `key` (NULL equal to NULL); returns the winners with `action`.

    Columns that both sides have are corrected. `action` is 'inserted', 'updated' if some stored
    value changed, else 'unchanged'.
    """
    keys.ensure_checkpoint_dir(wh.spark)
    stored = wh.table(table)
    values = [c for c in stored.columns if c in winners.columns and c not in key]
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in key])

    def given(rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(c).cast(stored.schema[c].dataType).alias(f"_new_{c}") for c in (*key, *values)])

    differs = [F.col(f"_new_{v}").isNotNull() & ~F.col(v).eqNullSafe(F.col(f"_new_{v}")) for v in values]
    met = stored.join(given(winners), same).groupBy(*[f"_new_{k}" for k in key])
    met = met.agg(F.bool_or(reduce(lambda a, b: a | b, differs)).alias("_differs"))
    action = F.when(F.col("_differs").isNull(), "inserted").when(F.col("_differs"), "updated").otherwise("unchanged")
    done = winners.join(met, same, "left").select(*winners.columns, action.alias("action")).checkpoint(eager=True)

    new = keys.dense_ids(done.filter("action = 'inserted'"), WAREHOUSE[table][1], None, wh.max_id(table))
    changed = given(done.filter("action = 'updated'"))
    parts = wh.parts_of(table, stored.join(changed, same, "left_semi"))
    corrected = wh.table(table, parts).join(changed, same, "left").withColumns({v: F.coalesce(f"_new_{v}", v) for v in values})
    wh.overwrite(table, parts, corrected, sort=sort)
    wh.append(table, new, sort=sort)
    return done


def weigh_workbook_upsert(wh: Warehouse, sheet_rows: DataFrame) -> DataFrame:
    """Insert new member days and correct stored ones from the newest workbook.

    Returns one row per member and day of the batch, with what became of its weigh-in and its
    measurements. New members are appended first.
    """
    clean = prepare.clean_weigh_rows(sheet_rows, keep=("_modified",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.append("members", keys.build_members(clean, wh.table("members")), sort=["UserID"])
        validated = quality.validate_weigh_rows(clean)
        loads.quarantine_weigh_rows(wh, validated)
        facts = matching.split_body_facts(quality.valid(validated), wh.table("members"), keep=("_modified",))
        tape = ["Waist", "Arm", "Neck", "Chest", "BFP"]
        winners = latest(facts, loads.WEIGH_KEY, ["_modified", *loads.LINEAGE], ["Week", "WeighIn", *tape])
        winners = winners.select(*loads.WEIGH_KEY, "Week", "WeighIn", *tape)
        weighed = upsert(wh, "weigh_ins", winners, loads.WEIGH_KEY, ["Date", "UserID"]).withColumnRenamed("action", "weigh_action")
        done = upsert(wh, "body_measures", weighed, loads.WEIGH_KEY, ["Date", "UserID"])
        return done.withColumnRenamed("action", "measure_action")
    finally:
        clean.unpersist()


def sleep_export_upsert(
    wh: Warehouse, sleep_exports: DataFrame, profile_exports: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Insert new nights and correct stored ones that a wearable sent again.

    Returns one row per night of the batch: the entry that won and what became of it.
    """
    members = members if members is not None else wh.table("members")
    # parsed once for both uses
    validated = loads.validated_sleep_entries(sleep_exports, seq="received_at").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loads.quarantine_sleep_entries(wh, validated)
        matched = matching.match_sleep_members(quality.valid(validated), exports.read_profiles(profile_exports), members)
        values = [c for c in WAREHOUSE["sleep_records"][0].fieldNames() if c not in ("SleepID", *loads.SLEEP_KEY)]
        winners = latest(matched, loads.SLEEP_KEY, ["received_at", "export_id", "entry_pos"], values)
        done = upsert(wh, "sleep_records", winners, loads.SLEEP_KEY, ["CalendarDate", "UserID"])
    finally:
        validated.unpersist()
    return done.select("export_id", "entry_pos", *loads.SLEEP_KEY, "action")
