"""Trends for coaching: volume, records, regular sleep, and what programmes and nights bring about."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinetiq.functions import mean_of, name_key, one_rm_share
from kinetiq.operators.sleep import rating
from kinetiq.operators.training import effective_volume, mean_reps_share

RECORD_MARGIN = 0.001  # smaller gains are rounding, not records

def training_load_trend(training: DataFrame) -> DataFrame:
    """Per member and week: total effective volume, mean workout intensity, sets and
    sessions, and the change in volume from the member's previous training week
    (0 for the first). Weeks are those of training_metrics rows."""
    weekly = training.groupBy("UserID", "Week").agg(
        F.sum("EVS").alias("total_evs"),
        F.avg("WI").alias("mean_wi"),
        F.sum("Sets").cast("long").alias("sets"),
        F.count_distinct("Date").alias("sessions"),
    )
    prev = F.lag("total_evs").over(Window.partitionBy("UserID").orderBy("Week"))
    return weekly.withColumn("_prev", prev).select(
        "UserID", "Week", "total_evs", "mean_wi", "sets", "sessions",
        F.coalesce(F.col("total_evs") - F.col("_prev"), F.lit(0.0)).alias("evs_change"),
    )


def sleep_consistency(nights: DataFrame, weigh_ins: DataFrame) -> DataFrame:
    """Per member and programme week (from same-day weigh-ins, as in weekly_sleep):
    nights counted, mean and sample standard deviation of total hours, and the
    sample standard deviation of bedtime in minutes. One night gives NULL spreads.

    A night counts once, however often its day was weighed in. Bedtimes lie on a
    clock: their spread is taken around their circular mean, so that 11:50 and
    12:10 are 20 minutes apart in every time zone."""
    days = weigh_ins.select("UserID", F.col("Date").alias("CalendarDate"), "Week").distinct()
    ts = F.col("SleepStartTimestampGMT")
    joined = nights.join(days, ["UserID", "CalendarDate"]).withColumn("_m", F.hour(ts) * 60 + F.minute(ts))
    # ordered, so that sums of floats do not depend on how rows arrive
    week = Window.partitionBy("UserID", "Week").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    angle = F.col("_m") * math.pi / 720
    mean = F.round(F.atan2(F.avg(F.sin(angle)).over(week), F.avg(F.cos(angle)).over(week)) * 720 / math.pi)
    apart = F.pmod(F.col("_m") - mean + 720, F.lit(1440))
    return joined.withColumn("_apart", apart).groupBy("UserID", "Week").agg(
        F.count(F.lit(1)).alias("nights"),
        F.avg("total_sleep_time_hours").alias("mean_hours"),
        F.stddev_samp("total_sleep_time_hours").alias("sd_hours"),
        F.stddev_samp("_apart").alias("sd_bedtime_minutes"),
    )


def personal_records(reps: DataFrame) -> DataFrame:
    """Days on which a member beat their best projected one-rep maximum on an exercise.

    `reps` are rep_averages rows. Those with a load and 1 to 15 mean reps count, whatever the
    programme; exercise names are compared without regard to case and outer white space. The
    first day is always a record, with a NULL previous_best."""
    p1rm = F.col("Weight").cast("double") / one_rm_share(F.col("AverageReps").cast("long")).cast("double")
    days = (
        reps.filter("Date IS NOT NULL AND Exercise IS NOT NULL AND Weight > 0 AND AverageReps BETWEEN 1 AND 15")
        .groupBy("UserID", name_key(F.col("Exercise")).alias("Exercise"), "Date")
        .agg(F.max(p1rm).alias("P1RM"))
    )
    earlier = Window.partitionBy("UserID", "Exercise").orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    best = days.withColumn("previous_best", F.max("P1RM").over(earlier))
    return best.filter(F.col("previous_best").isNull() | (F.col("P1RM") > F.col("previous_best") + RECORD_MARGIN))


def program_outcomes(programs: DataFrame, workout_sets: DataFrame, body: DataFrame) -> DataFrame:
    """Mean change in weight, lean mass and body fat of the members who followed each programme.

    `body` are body_metrics rows. A member counts with two or more weeks that have both sets of
    the programme and body data; the change is that from the earliest such week to the latest."""
    measures = {"weight_change": "AverageWeight", "lbm_change": "LBM", "bfp_change": "AverageBFP"}
    trained = workout_sets.filter("Week IS NOT NULL").select("UserID", "TrainingProgramID", "Week").distinct()

    def change(value: str) -> Column:
        week = F.when(F.col(value).isNotNull(), F.col("Week"))
        known = F.count_distinct(week) > 1
        return F.when(known, (F.max_by(value, week) - F.min_by(value, week)).cast("double"))

    pairs = (
        trained.join(body.select("UserID", "Week", *measures.values()), ["UserID", "Week"])
        .groupBy("UserID", "TrainingProgramID")
        .agg(F.count_distinct("Week").alias("weeks"), *[change(v).alias(k) for k, v in measures.items()])
        .filter("weeks > 1")
    )
    outcomes = pairs.groupBy("TrainingProgramID").agg(
        F.count("*").alias("members"), F.avg("weeks").alias("mean_weeks"), *[F.avg(k).alias(k) for k in measures]
    )
    return programs.join(outcomes, "TrainingProgramID", "left").select(
        "TrainingProgramID", "TrainingProgramName", F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        "mean_weeks", *measures,
    )


def sleep_effect_on_training(reps: DataFrame, nights: DataFrame) -> DataFrame:
    """Training volume after nights of each quality, relative to the member's mean session.

    `reps` are rep_averages rows and `nights` sleep_metrics rows. A session is a member's day with
    effective volume and a night that ended on it; several such nights count with their mean."""
    sessions = (
        reps.filter("Date IS NOT NULL").withColumn("_evs", effective_volume(mean_reps_share()))
        .groupBy("UserID", "Date").agg(F.sum("_evs").alias("volume"))
    )
    scores = nights.groupBy("UserID", F.col("CalendarDate").alias("Date")).agg(mean_of(F.col("OverallSleepScore")).alias("score"))
    joined = sessions.join(scores, ["UserID", "Date"]).filter("volume IS NOT NULL AND score IS NOT NULL")
    usual = F.avg("volume").over(Window.partitionBy("UserID"))
    return (
        joined.withColumn("usual", usual).filter("usual > 0")
        .groupBy(rating(F.col("score")).alias("SleepQualityRating"))
        .agg(
            F.count("*").alias("sessions"), F.count_distinct("UserID").alias("members"),
            F.avg(F.col("volume") / F.col("usual")).alias("relative_volume"),
        )
    )


def daily_mean_weights(weigh_ins: DataFrame) -> DataFrame:
    """Mean weight per member and weigh-in day, of dated weights above 0."""
    dated = weigh_ins.filter("Date IS NOT NULL AND WeighIn > 0")
    return dated.groupBy("UserID", "Date").agg(mean_of(F.col("WeighIn")).alias("weight"))


def strength_ranking(records: DataFrame, weigh_ins: DataFrame) -> DataFrame:
    """Rank members on each exercise by their best lift relative to their body weight at the time.

    `records` are personal_records rows, of which a member's latest on an exercise is their best. The
    body weight is that of the latest weigh-in day up to then; bests without one are left out.
    Equal values (to 6 decimals) share a position. Positions come from the number of members at
    each value, so a popular exercise is never sorted member by member in one task."""
    best = records.groupBy("UserID", "Exercise").agg(F.max(F.struct("Date", "P1RM")).alias("_b")).select("UserID", "Exercise", "_b.*")
    weights = daily_mean_weights(weigh_ins).withColumnRenamed("weight", "_weighed")
    # days and lifts in one order of dates; a frame by range takes in the weigh-in of the same day
    known = F.last("_weighed", ignorenulls=True).over(Window.partitionBy("UserID").orderBy("Date"))
    lifts = (
        best.unionByName(weights, allowMissingColumns=True).withColumn("body_weight", known)
        .filter("Exercise IS NOT NULL AND body_weight IS NOT NULL")
        .withColumn("relative_strength", F.col("P1RM") / F.col("body_weight"))
        .withColumn("_level", F.round("relative_strength", 6))
    )
    on_exercise = Window.partitionBy("Exercise")
    stronger = on_exercise.orderBy(F.desc("_level")).rowsBetween(Window.unboundedPreceding, -1)
    levels = lifts.groupBy("Exercise", "_level").agg(F.count("*").alias("_n")).select(
        "Exercise", "_level", (F.coalesce(F.sum("_n").over(stronger), F.lit(0)) + 1).alias("position"),
        F.sum("_n").over(on_exercise).alias("ranked"),
    )
    return lifts.join(levels, ["Exercise", "_level"]).select(
        "UserID", "Exercise", "Date", "P1RM", "body_weight", "relative_strength", "position", "ranked"
    )


def daily_weight_curve(weigh_ins: DataFrame, members: DataFrame) -> DataFrame:
    """A member's weight on every day from the first weigh-in to the last, and its 7-day mean.

    Days without a weigh-in lie on the straight line between the measured days around them. The
    trend of the first six days is the mean of the days there are."""
    days = Window.partitionBy("UserID").orderBy("Date")
    measured = daily_mean_weights(weigh_ins).join(members.select("UserID"), "UserID", "left_semi").withColumns({
        "_until": F.coalesce(F.lead("Date").over(days), F.date_add("Date", 1)),
        "_next": F.coalesce(F.lead("weight").over(days), "weight"),
    })
    gap = F.datediff("_until", "Date")
    curve = measured.select("*", F.explode(F.sequence(F.lit(0), gap - 1)).alias("_day")).select(
        "UserID", F.date_add("Date", F.col("_day")).alias("Date"), (F.col("_day") == 0).alias("measured"),
        (F.col("weight") + (F.col("_next") - F.col("weight")) * F.col("_day") / gap).alias("weight"),
    )
    return curve.withColumn("trend", F.avg("weight").over(days.rowsBetween(-6, 0)))
