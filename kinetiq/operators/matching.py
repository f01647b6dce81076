"""Attach member and programme ids to cleaned rows and sleep windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.functions import as_decimal, full_name, name_key
from kinetiq.operators.body import body_fat_expr
from kinetiq.operators.keys import lookup, stored_member_names

CONFIRMED = r"enhanced|auto"


def all_members(members: DataFrame, new_members: DataFrame) -> DataFrame:
    """Stored members plus the members a load is about to add."""
    return members.select("UserID", "FirstName", "LastName", "Height").unionByName(
        new_members.select("UserID", "FirstName", "LastName", "Height")
    )


def split_body_facts(clean: DataFrame, members: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One weigh-in and measurement fact per cleaned row and member of the same name.

    Namesakes give a row each; rows without a member vanish.
    """
    rows = clean.withColumn("name", full_name(F.col("FirstName"), F.col("LastName")))
    return rows.join(lookup(stored_member_names(members)), "name").select(
        "_file", "_sheet_idx", "_row", "UserID", "Date", "Week",
        as_decimal(F.col("Weight"), 5, 2).alias("WeighIn"),
        *[as_decimal(F.col(c), 5, 2).alias(c) for c in ("Waist", "Arm", "Neck", "Chest")],
        body_fat_expr(F.col("Waist"), F.col("Neck"), F.col("Height")).alias("BFP"),
        *keep,
    )


def resolve_training_rows(sets: DataFrame, members: DataFrame, programs: DataFrame) -> DataFrame:
    """Exploded sets (carrying FirstName/LastName) with every matching member and programme id."""
    rows = sets.withColumn("name", full_name(F.col("FirstName"), F.col("LastName")))
    progs = programs.select("TrainingProgramID", F.col("TrainingProgramName").alias("Training_Program"))
    return rows.join(lookup(stored_member_names(members)), "name").join(lookup(progs), "Training_Program")


def confirmed_sleep(entries: DataFrame) -> DataFrame:
    """Windows whose confirmation type contains 'enhanced' or 'auto', in any case."""
    return entries.filter(F.lower(F.col("sleepWindowConfirmationType")).rlike(CONFIRMED))


def match_sleep_members(entries: DataFrame, profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Each entry with every member whose name keys equal its export profile's keys."""
    prof = profiles.select(
        "export_id", name_key(F.col("firstName")).alias("_fk"), name_key(F.col("lastName")).alias("_lk")
    )
    keys = members.select(
        "UserID", name_key(F.col("FirstName")).alias("_fk"), name_key(F.col("LastName")).alias("_lk")
    ).filter(F.col("_fk").isNotNull() & F.col("_lk").isNotNull())
    return entries.join(lookup(prof), "export_id").join(lookup(keys), ["_fk", "_lk"]).drop("_fk", "_lk")
