"""Table maintenance: cascading and restricted deletes, enforced rules, added and retyped columns.

Deletes write only the weeks anew that hold rows to delete; a retyped column takes a new table,
which replaces the old one once it is written; an added column takes no rewrite at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetiq.operators import quality
from kinetiq.operators.keys import ensure_checkpoint_dir, is_small, lookup
from kinetiq.plans.tables import Warehouse, partition
from kinetiq.schemas import WAREHOUSE

# Facts first: as long as members remain, an interrupted delete can find its people again.
# Each with the column that its files are sorted by.
MEMBER_TABLES = {
    "weigh_ins": "Date", "body_measures": "Date", "workout_sets": "Date", "sleep_records": "CalendarDate",
    "members": "UserID",
}


def create_tables(spark: SparkSession, namespace: str, location: str | None = None) -> list[str]:
    """Create the namespace and the six warehouse tables as Parquet tables, if absent.

    With `location`, each table's files live in `<location>/<table>`.
    Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    names = []
    for table, (schema, _) in WAREHOUSE.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        where = f" LOCATION '{location.rstrip('/')}/{table}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{table} ({columns}) USING parquet{where}")
        names.append(f"{namespace}.{table}")
    return names


def inactive_members(members: DataFrame, weigh_ins: DataFrame, weeks: tuple[int, int]) -> DataFrame:
    """Members with no weigh-in whose Week lies in `weeks` (inclusive)."""
    active = weigh_ins.filter(F.col("Week").between(*weeks)).select("UserID").distinct()
    return members.join(active, "UserID", "left_anti").select("UserID")


def cascade_delete_members(wh: Warehouse, doomed: DataFrame) -> list[tuple[str, int, int]]:
    """Remove the members in `doomed` (a UserID column) and every fact row they own.

    Rows with a NULL UserID are never deleted. The doomed ids are fixed first, because the tables
    they derive from are about to change. A delete that was interrupted can be run again. Returns
    (table, rows deleted, rows left) per table.
    """
    ensure_checkpoint_dir(wh.spark)
    ids = doomed.select("UserID").filter(F.col("UserID").isNotNull()).distinct().checkpoint(eager=True)
    result = []
    for table, order in MEMBER_TABLES.items():
        total = wh.table(table).count()
        deleted = delete_rows(wh, table, ids, "UserID", order)
        result.append((table, deleted, total - deleted))
    return result


def delete_rows(wh: Warehouse, table: str, ids: DataFrame, key: str, order: str) -> int:
    """Delete the rows whose `key` is in `ids`; returns how many. Other weeks' files stay."""
    in_place, ids = is_small(ids), lookup(ids)
    found = wh.table(table).join(ids, key, "left_semi").groupBy(partition(table)[1].alias("part")).count().collect()
    parts = [row["part"] for row in found]
    rest = wh.table(table, parts).join(ids, key, "left_anti")
    # rows that stay where they were read are in order already
    wh.overwrite(table, parts, rest, sort=[] if in_place else [order], in_place=in_place)
    return sum(row["count"] for row in found)


def unused_programs(programs: DataFrame, workout_sets: DataFrame, weeks: tuple[int, int]) -> DataFrame:
    """Programmes with no set whose Week lies in `weeks` (inclusive)."""
    used = workout_sets.filter(F.col("Week").between(*weeks)).select("TrainingProgramID").distinct()
    return programs.join(used, "TrainingProgramID", "left_anti").select("TrainingProgramID")


def restrict_delete_programs(wh: Warehouse, candidates: DataFrame) -> DataFrame:
    """Delete candidate programmes that no set references; refuse the others.

    Returns one row per candidate with `deleted`. Sets are never touched.
    """
    ensure_checkpoint_dir(wh.spark)
    referenced = wh.table("workout_sets").select("TrainingProgramID").distinct()
    flagged = (
        candidates.select("TrainingProgramID").distinct()
        .join(referenced.withColumn("_ref", F.lit(True)), "TrainingProgramID", "left")
        .select("TrainingProgramID", F.col("_ref").isNull().alias("deleted"))
        .checkpoint(eager=True)
    )
    gone = flagged.filter("deleted").select("TrainingProgramID")
    delete_rows(wh, "programs", gone, "TrainingProgramID", "TrainingProgramID")
    return flagged


def enforce_rules(wh: Warehouse) -> DataFrame:
    """Move every row that breaks a declared rule into quarantine, parents before their children.

    Returns `table_name`, `row_id` and `reasons` of each row moved. Quarantined rows keep all their
    columns. Only weeks with such rows are written anew, after the rows have been quarantined. A run
    that broke off in between can be repeated and quarantines nothing twice.
    """
    ensure_checkpoint_dir(wh.spark)
    moved = []
    for table, (_, key) in WAREHOUSE.items():
        judged = quality.broken_rules(wh.tables(), table)
        broken = judged.filter(F.size("reasons") > 0).checkpoint(eager=True)
        parts = wh.parts_of(table, broken)
        if parts:
            kept = wh.quarantined(table)
            wh.quarantine(table, broken.exceptAll(kept.select(broken.columns)) if kept and set(broken.columns) <= set(kept.columns) else broken)
            order = [c for c in ("Date", "CalendarDate") if c in judged.columns] or [key]
            # judged against all tables, of which only these weeks are kept
            rest = judged.filter(F.size("reasons") == 0).filter(partition(table)[1].isin(parts))
            wh.overwrite(table, parts, rest.drop("reasons"), sort=order)
        moved.append(broken.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), "reasons"))
    return reduce(DataFrame.unionByName, moved)


def add_column(
    wh: Warehouse, table: str, column: str, sql_type: str, default: str, required: bool = True, refuse_missing: bool = False
) -> None:
    """Add a column with a default (a SQL literal) to a table, rewriting nothing.

    Rows stored so far read the default. Rows appended later carry their own value, or the
    default where the batch lacks the column. With `required`, the not-null audit counts
    missing values. With `refuse_missing`, every later append quarantines its rows without a value.
    """
    wh.add_column(table, column, sql_type, default)
    wh.set_rules(table, column, required=required or refuse_missing, refuse_missing=refuse_missing)


def retype_column(wh: Warehouse, table: str, column: str, sql_type: str) -> int:
    """Write a table anew with one column converted to another type, then put it in place of the old.

    Values keep their number. A value that does not fit the new type becomes NULL; the audit
    reports how many did. Returns that number.
    """
    current, converted = wh.table(table), F.col(column).try_cast(sql_type)
    lost = current.agg(F.count_if(F.col(column).isNotNull() & converted.isNull())).first()[0]
    wh.redefine(table, current.withColumn(column, converted))
    wh.set_rules(table, column, lost_values=lost)
    return lost
