"""Strength training: sets with names, rep averages and intensity metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetiq.functions import full_name, mean_of, one_rm_share

GROUP_KEYS = ("UserID", "TrainingProgramID", "Date", "TrainingSplit", "Exercise", "Weight", "Week")


def one_rm_fraction(workout_sets: DataFrame) -> DataFrame:
    """One row per distinct Reps value with its share of the one-rep maximum."""
    return workout_sets.select("Reps").distinct().select(
        "Reps", one_rm_share(F.col("Reps")).alias("fraction")
    )


def _names(members: DataFrame, programs: DataFrame):
    users = members.select(
        "UserID", full_name(F.col("FirstName"), F.col("LastName")).alias("User_name")
    )
    progs = programs.select("TrainingProgramID", "TrainingProgramName")
    return users, progs


def training_sets(workout_sets: DataFrame, members: DataFrame, programs: DataFrame) -> DataFrame:
    """Every stored set whose member and programme exist, with both names."""
    users, progs = _names(members, programs)
    return (
        workout_sets.join(users, "UserID")
        .join(progs, "TrainingProgramID")
        .select(
            "ExerciseID", "UserID", "User_name", "TrainingProgramID", "TrainingProgramName",
            "Date", "TrainingSplit", "Exercise", "Set", "Weight", "Reps", "Week",
        )
    )


def rep_averages(workout_sets: DataFrame, members: DataFrame, programs: DataFrame) -> DataFrame:
    """Sets (highest set number) and mean reps per member, day, programme, split, exercise and load.

    Grouping runs on the ids before the names are joined: ids are unique in
    both dimensions, so this is equivalent and shuffles far fewer rows.
    """
    users, progs = _names(members, programs)
    agg = workout_sets.groupBy(*GROUP_KEYS).agg(
        F.max("Set").alias("Sets"), mean_of(F.col("Reps")).alias("AverageReps")
    )
    return agg.join(users, "UserID").join(progs, "TrainingProgramID").select(
        "UserID", "User_name", "TrainingProgramID", "TrainingProgramName", "Date",
        "TrainingSplit", "Exercise", "Weight", "Week", "Sets", "AverageReps",
    )


def mean_reps_share() -> Column:
    """Share of the one-rep maximum at AverageReps, also beyond 15 reps."""
    r = F.col("AverageReps")
    n = r.cast("long")
    return F.when(r > 15, 0.63 - 0.025 * (n - 15)).otherwise(one_rm_share(n).cast("double"))


def _load() -> Column:
    w = F.col("Weight").cast("double")
    return F.when(w == 0, F.lit(1.0)).otherwise(w)


def effective_volume(share: Column) -> Column:
    """Load * reps * sets * share of a rep_averages row, 0 without reps."""
    r = F.col("AverageReps")
    return F.when(r == 0, 0.0).otherwise(_load() * r * F.col("Sets").cast("double") * share)


def with_training_metrics(reps: DataFrame, weekly_body: DataFrame) -> DataFrame:
    """Join weekly body weight and add projected 1RM (P1RM), EVS, ATL and WI.

    p    = 0.63 - 0.025 * (n - 15) if r > 15, else share(n)   (n = r truncated)
    load = 1 if w = 0, else w
    P1RM = W / p - W if w = 0, else w / p;  EVS = load * r * s * p
    ATL  = load / r;  WI = EVS * ATL;  all four are 0 when r = 0.
    """
    wb = weekly_body.select("UserID", "Week", "AverageWeight")
    r = F.col("AverageReps")
    w = F.col("Weight").cast("double")
    W = F.col("AverageWeight")
    p = F.col("_p")
    zero = r == 0
    p1rm = F.when(w == 0, F.try_divide(W, p) - W).otherwise(F.try_divide(w, p))
    evs = effective_volume(p)
    atl = F.try_divide(_load(), r)
    return (
        reps.join(wb, ["UserID", "Week"])
        .withColumn("_p", mean_reps_share())
        .withColumns(
            {
                "P1RM": F.when(zero, 0.0).otherwise(p1rm),
                "EVS": evs,
                "ATL": F.when(zero, 0.0).otherwise(atl),
                "WI": F.when(zero, 0.0).otherwise(evs * atl),
            }
        )
        .select(
            "UserID", "User_name", "TrainingProgramID", "TrainingProgramName", "Date",
            "TrainingSplit", "Exercise", "Weight", "Week", "Sets", "AverageReps",
            "AverageWeight", "P1RM", "EVS", "ATL", "WI",
        )
    )


def training_week_slice(metrics: DataFrame, week: int, exercise: str) -> DataFrame:
    """Training metrics of one week and one exercise, compared exactly."""
    return metrics.filter((F.col("Week") == week) & (F.col("Exercise") == exercise))
