"""Declared schemas of the six warehouse tables and the raw feeds."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType, ShortType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

_SIMPLE = {
    "bigint": LongType(), "int": IntegerType(), "smallint": ShortType(), "double": DoubleType(),
    "string": StringType(), "date": DateType(), "boolean": BooleanType(),
    "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType(),
}


def _schema(ddl: str) -> StructType:
    """A StructType from 'name type, ...' with the column types used here (no session needed)."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", ddl):
        name, kind = item.split()
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", kind)
        dtype = DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[kind]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


MEMBERS = _schema(
    "UserID bigint, FirstName string, LastName string, Height decimal(5,2)"
)
PROGRAMS = _schema("TrainingProgramID bigint, TrainingProgramName string")
WEIGH_INS = _schema(
    "WeighInID bigint, UserID bigint, Date date, WeighIn decimal(5,2), Week int"
)
BODY_MEASURES = _schema(
    "MeasurementID bigint, UserID bigint, Date date, Waist decimal(5,2), Arm decimal(5,2), "
    "Neck decimal(5,2), Chest decimal(5,2), Week int, BFP decimal(5,4)"
)
WORKOUT_SETS = _schema(
    "ExerciseID bigint, UserID bigint, TrainingProgramID bigint, Date date, "
    "TrainingSplit string, Exercise string, Set int, Weight decimal(6,2), Reps int, "
    "RepTarget int, Week int, ExerciseType string, RPE smallint, RestPeriodSeconds int, "
    "Comments string, exercise_order smallint"
)
SLEEP_RECORDS = _schema(
    "SleepID bigint, UserID bigint, CalendarDate date, "
    "SleepStartTimestampGMT timestamp_ntz, SleepEndTimestampGMT timestamp_ntz, "
    "AwakeSleepSeconds int, DeepSleepSeconds int, LightSleepSeconds int, "
    "RemSleepSeconds int, UnmeasurableSeconds int, AverageRespiration decimal(5,2), "
    "HighestRespiration decimal(5,2), LowestRespiration decimal(5,2), Retro boolean, "
    "SleepWindowConfirmationType string"
)

# Warehouse tables: schema and generated id column.
WAREHOUSE = {
    "members": (MEMBERS, "UserID"),
    "programs": (PROGRAMS, "TrainingProgramID"),
    "weigh_ins": (WEIGH_INS, "WeighInID"),
    "body_measures": (BODY_MEASURES, "MeasurementID"),
    "workout_sets": (WORKOUT_SETS, "ExerciseID"),
    "sleep_records": (SLEEP_RECORDS, "SleepID"),
}
FACT_TABLES = ("weigh_ins", "body_measures", "workout_sets", "sleep_records")

WEIGH_SHEET_ROWS = _schema(
    "_file string, _sheet string, _sheet_idx int, _row int, _modified timestamp, "
    "User_name string, Height double, Date date, Weight double, Waist double, "
    "Arm double, Neck double, Chest double"
)
TRAINING_SHEET_ROWS = _schema(
    "_file string, _sheet string, _sheet_idx int, _row int, _modified timestamp, "
    "User_name string, Training_Program string, Date date, Split string, Exercise string, "
    "Number_of_Sets int, Weight double, Reps string"
)
SLEEP_EXPORTS = _schema(
    "export_id bigint, path string, received_at timestamp, body string"
)
PROFILE_EXPORTS = _schema("export_id bigint, path string, body string")

RAW_FEEDS = {
    "weigh_sheet_rows": WEIGH_SHEET_ROWS,
    "training_sheet_rows": TRAINING_SHEET_ROWS,
    "sleep_exports": SLEEP_EXPORTS,
    "profile_exports": PROFILE_EXPORTS,
}
