"""Sleep: nightly totals, stage shares, banded scores and weekly quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetiq.functions import above, at_least, at_most, band, below, between, full_name, mean_of

# Score bands, in the order they are tested; the first match wins.
TOTAL_SLEEP_BANDS = (below(5, 2), below(6, 4), below(7, 6), at_most(8.5, 10), at_most(9.5, 8))
TOTAL_SLEEP_DEFAULT = 6
REM_BANDS = (
    below(0.05, 2), below(0.10, 4), below(0.15, 6), below(0.20, 8),
    between(0.26, 0.30, 8), between(0.31, 0.35, 6), between(0.36, 0.40, 4), above(0.40, 2),
)
REM_DEFAULT = 10
DEEP_BANDS = (
    below(0.04, 2), between(0.04, 0.06, 4), between(0.07, 0.09, 6), between(0.10, 0.12, 8),
    between(0.24, 0.29, 8), between(0.30, 0.34, 6), between(0.35, 0.39, 4), above(0.40, 2),
)
DEEP_DEFAULT = 10
LIGHT_BANDS = (below(0.35, 5), above(0.65, 5))
LIGHT_DEFAULT = 10
AWAKE_BANDS = (
    at_most(0.10, 10), at_most(0.15, 9), at_most(0.20, 8), at_most(0.25, 7), at_most(0.30, 6),
    at_most(0.35, 5), at_most(0.40, 4), at_most(0.45, 3), at_most(0.50, 2),
)
AWAKE_DEFAULT = 1
RESPIRATION_BANDS = (at_most(4, 10), at_most(6, 8), at_most(8, 6))
RESPIRATION_DEFAULT = 3
RATING_BANDS = (at_least(85, "Excellent"), at_least(70, "Good"), at_least(55, "Decent"), at_least(40, "Poor"))
RATING_DEFAULT = "Very Poor"


def total_seconds(awake: Column, deep: Column, light: Column, rem: Column) -> Column:
    """Awake + deep + light + REM seconds (REM already defaulted), as a long."""
    return awake.cast("long") + deep.cast("long") + light.cast("long") + rem.cast("long")


def sleep_nights(sleep_records: DataFrame, members: DataFrame) -> DataFrame:
    """Nights of stored members, REM defaulted to 0 and total sleep time in hours."""
    users = members.select(
        "UserID", full_name(F.col("FirstName"), F.col("LastName")).alias("User_name")
    )
    rem = F.coalesce(F.col("RemSleepSeconds"), F.lit(0))
    return (
        sleep_records.join(users, "UserID")
        .withColumn("RemSleepSeconds", rem)
        .withColumn(
            "_S",
            total_seconds(
                F.col("AwakeSleepSeconds"), F.col("DeepSleepSeconds"),
                F.col("LightSleepSeconds"), F.col("RemSleepSeconds"),
            ),
        )
        .select(
            "SleepID", "UserID", "User_name", "CalendarDate", "SleepStartTimestampGMT",
            "SleepEndTimestampGMT", "LowestRespiration", "HighestRespiration",
            "AverageRespiration", "AwakeSleepSeconds", "DeepSleepSeconds",
            "LightSleepSeconds", "RemSleepSeconds",
            (F.col("_S").cast("double") / 3600.0).alias("total_sleep_time_hours"),
            "_S",
        )
    )


def _ratio(stage: str) -> Column:
    return F.try_divide(F.col(stage).cast("double"), F.col("_S").cast("double"))


def with_sleep_scores(nights: DataFrame) -> DataFrame:
    """Add stage ratios and the six banded scores to sleep_nights rows (which carry _S)."""
    spread = F.col("HighestRespiration") - F.col("LowestRespiration")
    return nights.withColumns(
        {
            "REM_ratio": _ratio("RemSleepSeconds"),
            "Deep_ratio": _ratio("DeepSleepSeconds"),
            "Light_ratio": _ratio("LightSleepSeconds"),
            "Awake_ratio": _ratio("AwakeSleepSeconds"),
        }
    ).withColumns(
        {
            "TotalSleepScore": band(F.col("total_sleep_time_hours"), TOTAL_SLEEP_BANDS, TOTAL_SLEEP_DEFAULT),
            "REMSleepScore": band(F.col("REM_ratio"), REM_BANDS, REM_DEFAULT),
            "DeepSleepScore": band(F.col("Deep_ratio"), DEEP_BANDS, DEEP_DEFAULT),
            "LightSleepScore": band(F.col("Light_ratio"), LIGHT_BANDS, LIGHT_DEFAULT),
            "AwakeSleepScore": band(F.col("Awake_ratio"), AWAKE_BANDS, AWAKE_DEFAULT),
            "RespirationScore": band(spread, RESPIRATION_BANDS, RESPIRATION_DEFAULT),
        }
    )


SCORE_COLUMNS = (
    "TotalSleepScore", "REMSleepScore", "DeepSleepScore", "LightSleepScore",
    "AwakeSleepScore", "RespirationScore",
)


def sleep_scores(nights: DataFrame) -> DataFrame:
    return with_sleep_scores(nights).select(
        "SleepID", "UserID", "CalendarDate", "REM_ratio", "Deep_ratio", "Light_ratio",
        "Awake_ratio", *[F.col(c).cast("int").alias(c) for c in SCORE_COLUMNS],
    )


def rating(score: Column) -> Column:
    """Quality rating of an overall (or mean) sleep score."""
    return band(score, RATING_BANDS, RATING_DEFAULT)


def with_sleep_metrics(scored: DataFrame) -> DataFrame:
    """Stage score (mean of four stage scores), overall 25-100 score and rating."""
    stage = (
        F.col("REMSleepScore") + F.col("DeepSleepScore")
        + F.col("LightSleepScore") + F.col("AwakeSleepScore")
    ).cast("double") / 4.0
    overall = 3 * F.col("TotalSleepScore") + 4 * F.col("StageScore") + 3 * F.col("RespirationScore")
    return (
        scored.withColumn("StageScore", stage)
        .withColumn("OverallSleepScore", overall.cast("double"))
        .withColumn("SleepQualityRating", rating(F.col("OverallSleepScore")))
    )


def sleep_metrics(nights: DataFrame) -> DataFrame:
    return with_sleep_metrics(with_sleep_scores(nights)).select(
        "SleepID", "UserID", "User_name", "CalendarDate", "StageScore",
        "OverallSleepScore", "SleepQualityRating",
    )


def weekly_sleep(metrics: DataFrame, weigh_ins: DataFrame) -> DataFrame:
    """Mean overall score per member and the programme week of same-day weigh-ins.

    Nights without a weigh-in that day drop out; two weigh-ins count a night twice.
    """
    days = weigh_ins.select("UserID", F.col("Date").alias("CalendarDate"), "Week")
    return (
        metrics.join(days, ["UserID", "CalendarDate"])
        .groupBy("UserID", "User_name", "Week")
        .agg(mean_of(F.col("OverallSleepScore")).alias("AvgSleepScore"))
        .withColumn("SleepQualityRating", rating(F.col("AvgSleepScore")))
        .select("UserID", "User_name", "Week", "AvgSleepScore", "SleepQualityRating")
    )


_OFFSET = r"^[+-](0[0-9]|1[0-7]):[0-5][0-9]$|^[+-]18:00$"


def local_sleep_times(entries: DataFrame, zones: DataFrame) -> DataFrame:
    """Start and end of each sleep window as the wearer's clock showed them.

    `zones` gives each export's time_zone, a region name or an offset such as '-05:00'; any other
    text counts as missing and gives NULL times. day_matches tells whether CalendarDate is the
    local day on which the window ended.
    """
    regions = sorted(entries.sparkSession.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    known = F.col("time_zone").isin(regions) | F.col("time_zone").rlike(_OFFSET)
    per_export = zones.groupBy("export_id").agg(F.min(F.when(known, F.col("time_zone"))).alias("_zone"))
    joined = entries.join(per_export, "export_id", "left")
    start, end = (
        F.convert_timezone(F.lit("UTC"), F.col("_zone"), F.col(f"Sleep{edge}TimestampGMT")) for edge in ("Start", "End")
    )
    return joined.select(
        "export_id", "entry_pos", "CalendarDate", start.alias("local_start"), end.alias("local_end"),
        (F.col("CalendarDate") == end.cast("date")).alias("day_matches"),
    )
