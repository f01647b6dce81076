"""Column helpers: bands, the 1RM table, display text, names and body fat."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from kinetiq.functions import display_value, int_token, name_key, one_rm_share
from kinetiq.operators import sleep
from kinetiq.operators.body import body_fat_expr
from kinetiq.functions.text import first_token, rest_tokens, squeeze_ws


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_one_rm_share_covers_1_to_15_only(spark):
    df = one_col(spark, [None, -1, 0, 1, 8, 15, 16], "r int")
    got = dict(df.select("r", one_rm_share(F.col("r")).alias("s")).collect())
    assert got[1] == Decimal("1.0000") and got[8] == Decimal("0.8000") and got[15] == Decimal("0.6300")
    assert got[None] is None and got[-1] is None and got[0] is None and got[16] is None


def score(spark, bands, default, values):
    df = one_col(spark, [None if v is None else float(v) for v in values], "x double")
    return [r[0] for r in df.select(sleep.band(F.col("x"), bands, default)).collect()]


def test_rem_bands_edges_and_gaps(spark):
    values = [None, 0.0499, 0.05, 0.1999, 0.20, 0.26, 0.30, 0.305, 0.31, 0.355, 0.40, 0.4001]
    assert score(spark, sleep.REM_BANDS, sleep.REM_DEFAULT, values) == [10, 2, 4, 8, 10, 8, 8, 10, 6, 10, 4, 2]


def test_deep_bands_edges_and_gaps(spark):
    values = [0.0399, 0.04, 0.06, 0.065, 0.07, 0.095, 0.12, 0.2, 0.24, 0.295, 0.39, 0.40, 0.41]
    assert score(spark, sleep.DEEP_BANDS, sleep.DEEP_DEFAULT, values) == [2, 4, 4, 10, 6, 10, 8, 10, 8, 10, 4, 10, 2]


def test_total_awake_light_respiration_and_rating_bands(spark):
    assert score(spark, sleep.TOTAL_SLEEP_BANDS, 6, [4.99, 5, 6.5, 7, 8.5, 8.51, 9.5, 9.6, None]) == [2, 4, 6, 10, 10, 8, 8, 6, 6]
    assert score(spark, sleep.AWAKE_BANDS, 1, [0.1, 0.1001, 0.5, 0.51, None]) == [10, 9, 2, 1, 1]
    assert score(spark, sleep.LIGHT_BANDS, 10, [0.3499, 0.35, 0.65, 0.6501]) == [5, 10, 10, 5]
    assert score(spark, sleep.RESPIRATION_BANDS, 3, [4, 4.01, 6, 8, 8.01, None]) == [10, 8, 8, 6, 3, 3]
    ratings = score(spark, sleep.RATING_BANDS, sleep.RATING_DEFAULT, [85, 84.99, 70, 55, 40, 39.9, None])
    assert ratings == ["Excellent", "Good", "Good", "Decent", "Poor", "Very Poor", "Very Poor"]


def test_display_value_rounds_half_up_with_four_places(spark):
    df = one_col(spark, [24.13494, 0.0, -0.75, 0.00005, 1234567.5, None], "x double")
    got = [r[0] for r in df.select(display_value(F.col("x"))).collect()]
    assert got == ["24.1349", "0.0000", "-0.7500", "0.0001", "1234567.5000", None]


def test_names_and_tokens(spark):
    # Made-up names for the test.
    df = one_col(spark, ["  Ana\t van  Orv ", "Solo", "   ", None], "n string")
    rows = df.select(
        squeeze_ws(F.col("n")).alias("s"),
    ).select("s", first_token(F.col("s")), rest_tokens(F.col("s"))).collect()
    assert [tuple(r) for r in rows] == [
        ("Ana van Orv", "Ana", "van Orv"), ("Solo", "Solo", None), ("", None, None), (None, None, None)
    ]
    keys = one_col(spark, ["\tÉva \n", "éva"], "n string").select(name_key(F.col("n"))).collect()
    assert [r[0] for r in keys] == ["éva", "éva"]
    weeks = one_col(spark, ["Week 41", "Week  43", "Week", "Week x", None, " Week 7 "], "n string")
    assert [r[0] for r in weeks.select(int_token(F.col("n"), 1)).collect()] == [41, 43, None, None, None, 7]


def test_body_fat_guards(spark):
    df = spark.createDataFrame(
        [(90.0, 40.0, 180.0), (40.0, 40.0, 180.0), (35.0, 40.0, 180.0), (90.0, 40.0, 0.0), (None, 40.0, 180.0)],
        "w double, n double, h double",
    )
    got = [r[0] for r in df.select(body_fat_expr(F.col("w"), F.col("n"), F.col("h"))).collect()]
    assert got[1:] == [None, None, None, None]
    assert got[0] == Decimal("0.1837")


def test_sql_one_rm_function(spark):
    from kinetiq.plans.views import register_one_rm_function

    register_one_rm_function(spark)
    got = [r[0] for r in spark.sql("SELECT one_rm_fraction(r) FROM VALUES (0), (1), (10), (15), (16), (NULL) AS t(r)").collect()]
    assert got == [None, Decimal("1.0000"), Decimal("0.7500"), Decimal("0.6300"), None, None]
