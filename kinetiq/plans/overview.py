"""The stored table of weekly member overviews, kept up to date without computing all of it anew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from kinetiq.operators import reports
from kinetiq.operators.keys import ensure_checkpoint_dir
from kinetiq.plans import loads, upserts
from kinetiq.plans.tables import Warehouse
from kinetiq.plans.views import MetricViews

OVERVIEW = "member_week_overview"
KEY = ["UserID", "Week"]
TOLERANCE = 0.000001  # smaller differences of numbers are rounding


def overview(wh: Warehouse, users: DataFrame | None = None) -> DataFrame:
    """Weekly overviews computed from the tables; with `users` (a UserID column), only theirs."""
    tables = wh.tables()
    if users is not None:
        tables = {name: df.join(users, "UserID", "left_semi") if "UserID" in df.columns else df for name, df in tables.items()}
    views = MetricViews(tables)
    return reports.member_week_overview(views.body_metrics(), views.training_metrics(), views.weekly_sleep())


def store_overview(wh: Warehouse) -> DataFrame:
    """Compute the whole table and store it, partitioned by week."""
    return wh.store(OVERVIEW, overview(wh), by="Week")


def _differs(field: StructField) -> Column:
    old, new = F.col(f"old.{field.name}"), F.col(f"new.{field.name}")
    other = ~old.eqNullSafe(new)
    if isinstance(field.dataType, NumericType):
        other = other & F.coalesce(F.abs(new - old) > TOLERANCE, F.lit(True))
    return other


def refresh_overview(wh: Warehouse, users: DataFrame | None = None) -> DataFrame:
    """Bring the stored table up to date for some members, or for all if `users` is None.

    Every figure of a member week rests on that member's own rows, so only the overviews of `users`
    are computed. Only weeks in which a stored row differs are written anew. Returns the new
    rows with `action`: 'inserted', 'updated' or 'deleted'. After a run that broke off, call it for
    all members.
    """
    ensure_checkpoint_dir(wh.spark)
    stored = wh.stored(OVERVIEW)
    before = stored if users is None else stored.join(users, "UserID", "left_semi")
    values = [f for f in stored.schema.fields if f.name not in KEY]

    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(*KEY, F.struct(*[f.name for f in values]).alias(name))

    action = (
        F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
        .when(reduce(lambda a, b: a | b, [_differs(f) for f in values]), "updated")
    )
    both = packed(before, "old").join(packed(overview(wh, users), "new"), KEY, "full")
    changes = both.select(*KEY, action.alias("action"), "new.*").filter("action IS NOT NULL").checkpoint(eager=True)
    weeks = [row[0] for row in changes.select("Week").distinct().collect()]
    kept = stored.filter(F.col("Week").isin(weeks)).join(changes, KEY, "left_anti")
    wh.replace(OVERVIEW, "Week", weeks, kept.unionByName(changes.filter("action <> 'deleted'").drop("action")))
    return changes


def upsert_and_refresh(
    wh: Warehouse, weigh_rows: DataFrame, training_rows: DataFrame, sleep_exports: DataFrame, profile_exports: DataFrame
) -> DataFrame:
    """The weekly upserts, then the refresh for the members they touched; returns the changed weeks."""
    last_member, last_program = wh.max_id("members"), wh.max_id("programs")
    weighed = upserts.weigh_workbook_upsert(wh, weigh_rows)
    _, trained = loads.load_sets(wh, training_rows)
    slept = upserts.sleep_export_upsert(wh, sleep_exports, profile_exports)
    touched = [
        weighed.filter("weigh_action <> 'unchanged' OR measure_action <> 'unchanged'"),
        trained,
        slept.filter("action <> 'unchanged'"),
        # new ids may be those of facts that were stored without a member or programme
        wh.table("members").filter(F.col("UserID") > last_member),
        wh.table("workout_sets").filter(F.col("TrainingProgramID") > last_program),
    ]
    users = reduce(DataFrame.unionByName, [df.select("UserID") for df in touched]).distinct().checkpoint(eager=True)
    return refresh_overview(wh, users)
