"""Body composition: body fat, weekly weight and tape means, and weekly body metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinetiq.functions import as_decimal, full_name, mean_of


def body_fat_expr(waist: Column, neck: Column, height: Column) -> Column:
    """US Navy body-fat fraction from waist, neck and height in cm, as decimal(5,4).

    density = 1.0324 - 0.19077 * log10(waist - neck) + 0.15456 * log10(height)
    BFP     = (495 / density - 450) / 100
    NULL when an input is NULL, waist <= neck, height <= 0, density is 0 or the
    value does not fit.
    """
    w, n, h = (x.cast("double") for x in (waist, neck, height))
    density = 1.0324 - 0.19077 * F.log10(w - n) + 0.15456 * F.log10(h)
    bfp = (F.try_divide(F.lit(495.0), density) - 450.0) / 100.0
    ok = (w > n) & (h > 0) & (density != 0)
    return as_decimal(F.when(ok, bfp), 5, 4)


def member_labels(members: DataFrame) -> DataFrame:
    """UserID, display name and height of each stored member."""
    return members.select(
        "UserID",
        full_name(F.col("FirstName"), F.col("LastName")).alias("User_name"),
        "Height",
    )


def weekly_weight(weigh_ins: DataFrame, members: DataFrame) -> DataFrame:
    """Mean weigh-in per member and programme week (NULL Week is its own group).

    Aggregating on UserID before joining the dimension keeps the join input at
    one row per member-week.
    """
    agg = weigh_ins.groupBy("UserID", "Week").agg(mean_of(F.col("WeighIn")).alias("AverageWeight"))
    return agg.join(member_labels(members), "UserID").select(
        "UserID", "User_name", "Week", "AverageWeight", "Height"
    )


MEASURES = ("Chest", "Waist", "Neck", "Arm", "BFP")


def weekly_measurements(body_measures: DataFrame, members: DataFrame) -> DataFrame:
    """Mean chest, waist, neck, arm and body-fat fraction per member and week."""
    agg = body_measures.groupBy("UserID", "Week").agg(
        *[mean_of(F.col(m)).alias(f"Average{m}") for m in MEASURES]
    )
    return agg.join(member_labels(members), "UserID").select(
        "UserID", "User_name", "Week", *[f"Average{m}" for m in MEASURES], "Height"
    )


def weekly_body(weigh_ins: DataFrame, body_measures: DataFrame, members: DataFrame) -> DataFrame:
    """Member weeks present in both weekly_weight and weekly_measurements."""
    w = weekly_weight(weigh_ins, members)
    # weekly_weight already keeps only stored members, so the measurement means
    # need no second join with members.
    m = body_measures.groupBy("UserID", "Week").agg(
        *[mean_of(F.col(x)).alias(f"Average{x}") for x in MEASURES]
    )
    return w.join(m, ["UserID", "Week"]).select(
        "UserID", "User_name", "Week", "AverageWeight", "Height",
        *[f"Average{x}" for x in MEASURES],
    )


def with_body_metrics(wb: DataFrame) -> DataFrame:
    """Add BMI, FFMI, LBM, BFM, W2HR and the change from the previous available week."""
    W = F.col("AverageWeight")
    B = F.col("AverageBFP")
    H = F.col("Height").cast("double")
    h2 = (H / 100.0) * (H / 100.0)
    prev = F.lag(W).over(Window.partitionBy("UserID").orderBy("Week"))
    delta = W - F.col("_prev")
    return (
        wb.withColumn("_prev", prev)
        .withColumns(
            {
                "BMI": F.try_divide(W, h2),
                "LBM": W * (1.0 - B),
                "BFM": W * B,
                "W2HR": F.try_divide(F.col("AverageWaist"), H),
                "Average_Weight_Loss": F.coalesce(delta, F.lit(0.0)),
                "Average_Weight_Loss_Pct": F.coalesce(F.try_divide(delta, W), F.lit(0.0)),
            }
        )
        .withColumn("FFMI", F.try_divide(F.col("LBM"), h2))
        .select(
            "UserID", "User_name", "Week", "AverageWeight", "Height",
            *[f"Average{x}" for x in MEASURES],
            "BMI", "FFMI", "LBM", "BFM", "W2HR",
            "Average_Weight_Loss", "Average_Weight_Loss_Pct",
        )
    )


def body_metrics(weigh_ins: DataFrame, body_measures: DataFrame, members: DataFrame) -> DataFrame:
    """Weekly body composition per member."""
    return with_body_metrics(weekly_body(weigh_ins, body_measures, members))


def body_week_slice(metrics: DataFrame, week: int) -> DataFrame:
    """Rows of body_metrics for one week; the filter stays above the lag window."""
    return metrics.filter(F.col("Week") == week).select(
        "UserID", "Week", "User_name", "AverageWeight", "Height",
        *[f"Average{x}" for x in MEASURES],
        "BMI", "FFMI", "LBM", "BFM", "W2HR", "Average_Weight_Loss", "Average_Weight_Loss_Pct",
    )
