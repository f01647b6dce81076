"""Weigh-in cells typed in other units than kilograms and centimetres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CM_PER_M = 100
CM_PER_INCH = 2.54
POUNDS_PER_KG = 2.20462
TALLEST_IN_M = 3
#: A weight this many times a person's usual one is taken to be in pounds.
POUNDS_FROM = 1.5


def convert_units(clean: DataFrame) -> DataFrame:
    """Cleaned weigh-in rows with heights in metres, waists in inches and weights in pounds converted.

    A height below 3 is in metres. A waist is in inches if only its conversion exceeds the neck. A
    weight is in pounds if it is over 1.5 times the median of all that the person's name has (the
    lower middle one of an even number). Each cell is judged by what was typed. `conversions` lists
    the changed cells of a row, with `column_name`, `old_value` and `new_value`.
    """
    height, waist, weight = F.col("Height"), F.col("Waist"), F.col("Weight")
    usual = clean.filter("User_name IS NOT NULL AND Weight > 0").groupBy("User_name").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY Weight)").alias("_usual")
    )
    in_other_units: dict[str, tuple[Column, Column]] = {
        "Height": ((height > 0) & (height < TALLEST_IN_M), height * CM_PER_M),
        "Waist": ((waist > 0) & (waist <= F.col("Neck")) & (waist * CM_PER_INCH > F.col("Neck")), waist * CM_PER_INCH),
        "Weight": (weight > POUNDS_FROM * F.col("_usual"), weight / POUNDS_PER_KG),
    }
    cells = [
        F.when(found, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("old_value"), value.alias("new_value")))
        for name, (found, value) in in_other_units.items()
    ]
    values = {name: F.when(found, value).otherwise(F.col(name)) for name, (found, value) in in_other_units.items()}
    return clean.join(usual, "User_name", "left").select(
        *[values.get(c, F.col(c)).alias(c) for c in clean.columns], F.array_compact(F.array(*cells)).alias("conversions")
    )
