"""Dashboard data: metric cards, week and exercise options, and the weekly overview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.functions import display_value

BODY_CARD_METRICS = (
    "BMI", "FFMI", "LBM", "BFM", "W2HR", "AverageWeight", "AverageChest",
    "AverageWaist", "AverageNeck", "AverageArm", "AverageBFP",
)
TRAINING_CARD_METRICS = ("Weight", "Sets", "AverageReps", "P1RM", "EVS", "ATL", "WI")


def metric_cards(df: DataFrame, keys: list[str], metrics: tuple[str, ...]) -> DataFrame:
    """One (keys..., metric, value) row per metric, the value formatted for display."""
    wide = df.select(*keys, *[F.col(m).cast("double").alias(m) for m in metrics])
    long = wide.unpivot(keys, list(metrics), "metric", "value")
    return long.select(*keys, "metric", display_value(F.col("value")).alias("value"))


def body_cards(metrics: DataFrame) -> DataFrame:
    return metric_cards(metrics, ["UserID", "Week"], BODY_CARD_METRICS)


def first_training_rows(metrics: DataFrame) -> DataFrame:
    """The first training_metrics row of each (UserID, Week, Exercise).

    Order: Date, TrainingProgramName, TrainingSplit, Weight ascending, NULLs
    first, TrainingProgramID breaking ties. A min over a struct is an
    aggregate with map-side combining, so no group is ever sorted whole.
    """
    order = ["Date", "TrainingProgramName", "TrainingSplit", "Weight", "TrainingProgramID"]
    ranked = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    best = metrics.groupBy("UserID", "Week", "Exercise").agg(
        F.min(F.struct(*ranked, *TRAINING_CARD_METRICS)).alias("_first")
    )
    return best.select("UserID", "Week", "Exercise", *[F.col(f"_first.{m}").alias(m) for m in TRAINING_CARD_METRICS])


def training_cards(metrics: DataFrame) -> DataFrame:
    return metric_cards(first_training_rows(metrics), ["UserID", "Week", "Exercise"], TRAINING_CARD_METRICS)


def sleep_cards(weekly: DataFrame) -> DataFrame:
    return weekly.select(
        "UserID", "Week", display_value(F.col("AvgSleepScore")).alias("AvgSleepScore"),
        "SleepQualityRating",
    )


def week_options(body: DataFrame, training: DataFrame, sleep: DataFrame) -> DataFrame:
    """Distinct weeks offered on each page; a NULL week is an option like any other."""
    parts = [
        df.select(F.lit(page).alias("page"), "Week").distinct()
        for page, df in (("body", body), ("training", training), ("sleep", sleep))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def exercise_options(training: DataFrame) -> DataFrame:
    """Distinct (Week, Exercise) pairs of training metrics, text compared exactly."""
    return training.select("Week", "Exercise").distinct()


def member_week_overview(body: DataFrame, training: DataFrame, sleep: DataFrame) -> DataFrame:
    """One row per body_metrics week with training volume and sleep quality beside it."""
    volume = training.groupBy("UserID", "Week").agg(
        F.sum("EVS").alias("total_evs"), F.count_distinct("Date").alias("sessions")
    )
    rest = sleep.select("UserID", "Week", "AvgSleepScore", "SleepQualityRating")
    return (
        body.select("UserID", "Week", "AverageWeight", "BMI", "AverageBFP", "Average_Weight_Loss")
        .join(volume, ["UserID", "Week"], "left")
        .join(rest, ["UserID", "Week"], "left")
        .select(
            "UserID", "Week", "AverageWeight", "BMI", "AverageBFP", "Average_Weight_Loss",
            "total_evs", F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
            "AvgSleepScore", "SleepQualityRating",
        )
    )
