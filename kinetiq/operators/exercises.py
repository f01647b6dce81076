"""The exercises that free-text names stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.functions import squeeze_ws
from kinetiq.operators.quality import EXERCISE_TYPES


def exercise_catalog(workout_sets: DataFrame) -> DataFrame:
    """One row per exercise with its usual spelling and type.

    Names are one exercise if they differ only in case and white space. The most frequent
    spelling and type win, ties go to the smallest text. Sets are counted per stored text and
    type first, so that a popular exercise is never gathered in one task.
    """
    kind = F.lower("ExerciseType")
    texts = workout_sets.groupBy("Exercise", F.when(kind.isin(*EXERCISE_TYPES), kind).alias("type")).count()
    texts = texts.withColumn("spelling", squeeze_ws(F.col("Exercise"))).withColumn("exercise_key", F.lower("spelling"))
    texts = texts.filter("exercise_key <> ''")

    def usual(column: str, name: str) -> DataFrame:
        counts = texts.filter(F.col(column).isNotNull()).groupBy("exercise_key", column).agg(F.sum("count").alias("n"))
        return counts.groupBy("exercise_key").agg(F.min_by(column, F.struct(-F.col("n"), column)).alias(name))

    totals = texts.groupBy("exercise_key").agg(F.sum("count").alias("sets"), F.count_distinct("Exercise").alias("spellings"))
    return (
        totals.join(usual("spelling", "Exercise"), "exercise_key")
        .join(usual("type", "ExerciseType"), "exercise_key", "left")
        .select("exercise_key", "Exercise", "ExerciseType", "sets", "spellings")
    )
