"""Metrics of a few made-up people, worked out by hand."""

from __future__ import annotations

import json
import tempfile
from datetime import date, timedelta

import pytest

from kinetiq.plans import loads
from kinetiq.plans.views import MetricViews
from kinetiq.plans.tables import Warehouse
from kinetiq.schemas import TRAINING_SHEET_ROWS, WEIGH_SHEET_ROWS

ANA, BO = "Ana Ruiz", "Bo Chen"
# week, name, height, date, weight, waist, arm, neck, chest
WEIGH_INS = [
    (1, ANA, 170.0, "2025-01-06", 70.0, 80.0, 30.0, 34.0, 92.0),
    (1, ANA, 170.0, "2025-01-07", 69.5, None, None, None, None),
    (1, ANA, 170.0, "2025-01-08", None, 79.0, 30.0, 34.0, 92.0),
    (1, BO, 180.0, "2025-01-07", 90.0, 95.0, 36.0, 40.0, 105.0),
    (2, ANA, 170.0, "2025-01-13", 69.0, 79.0, 30.0, 34.0, 92.0),
    (3, ANA, 170.0, "2025-01-20", None, None, None, None, None),
    (3, ANA, 170.0, "2025-01-21", 68.5, 79.0, 30.0, 34.0, 92.0),
    (4, ANA, 170.0, "2025-01-27", 68.0, 78.0, 30.5, 34.0, 91.0),
]
# week, name, programme, date, split, exercise, sets, weight, reps
TRAINING = [
    (1, ANA, "Base", "2025-01-06", "Push", "Bench", 3, 50.0, "10,8,8"),
    (1, ANA, "Base", "2025-01-06", "Pull", "Pull-up", 2, 0.0, "6,5"),
    (1, BO, "Power", "2025-01-07", "Legs", "Squat", 2, 60.0, "20,18"),
    (1, BO, "Power", "2025-01-07", "Push", "Push-up", 3, 0.0, "25"),
    (2, ANA, "Base", "2025-01-13", "Push", "Dip", 1, 80.0, "0"),
    (2, ANA, "Base", "2025-01-13", "Push", "Press", 2, 45.0, "1,0"),
    (3, ANA, "Base", "2025-01-20", "Pull", "Row", 1, 50.0, "10"),
]
# date, confirmation, seconds awake, deep, light and REM, highest and lowest breathing rate
NIGHTS = [
    ("2025-01-06", "ENHANCED_CONFIRMED", 1350, 5400, 14310, 5940, 16, 12),
    ("2025-01-07", "AUTO_CONFIRMED", 3240, 1755, 13770, 8235, 19, 12),
    ("2025-01-08", "auto_confirmed", 900, 1800, 15300, None, 22, 11),
    ("2025-01-13", "ENHANCED_TENTATIVE", None, None, None, None, None, None),
    ("2025-01-14", "OFF_WRIST", None, None, None, None, None, None),
]
NIGHT_KEYS = (
    "calendarDate", "sleepWindowConfirmationType", "awakeSleepSeconds", "deepSleepSeconds", "lightSleepSeconds",
    "remSleepSeconds", "highestRespiration", "lowestRespiration",
)


def _sheets(spark, rows, schema, date_at):
    cells = [
        ("log.xlsx", f"Week {week}", week, i, None, *row[:date_at], date.fromisoformat(row[date_at]), *row[date_at + 1:])
        for i, (week, *row) in enumerate(rows, 2)
    ]
    return spark.createDataFrame(cells, schema)


def _night(row) -> dict:
    before = date.fromisoformat(row[0]) - timedelta(days=1)
    times = {"sleepStartTimestampGMT": f"{before}T22:00:00", "sleepEndTimestampGMT": f"{row[0]}T06:00:00"}
    return times | {key: value for key, value in zip(NIGHT_KEYS, row, strict=True) if value is not None}


@pytest.fixture(scope="module")
def loaded(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="kinetiq-worked-"))
    exports = spark.createDataFrame([(1, json.dumps([_night(n) for n in NIGHTS]))], "export_id long, body string")
    profiles = spark.createDataFrame([(1, '{"firstName": " ANA ", "lastName": "ruiz"}')], "export_id long, body string")
    added = loads.load_all(
        wh, _sheets(spark, WEIGH_INS, WEIGH_SHEET_ROWS, 2), _sheets(spark, TRAINING, TRAINING_SHEET_ROWS, 2), exports, profiles
    )
    return added, MetricViews(wh.tables())


def _check(df, key: list[str], columns: list[str], expected: dict) -> None:
    found = {tuple(r[k] for k in key): [r[c] for c in columns] for r in df.collect()}
    assert found.keys() == expected.keys()
    for k, values in expected.items():
        for column, got, wanted in zip(columns, found[k], values, strict=True):
            if wanted is None or isinstance(wanted, str):
                assert got == wanted, (k, column)
            else:
                assert float(got) == pytest.approx(wanted, abs=1e-6), (k, column)


def test_rows_loaded(loaded):
    assert loaded[0] == {
        "members": 2, "weigh_ins": 5, "body_measures": 5, "programs": 2, "workout_sets": 12, "sleep_records": 4,
    }


def test_body_metrics(loaded):
    columns = [
        "AverageWeight", "AverageBFP", "BMI", "FFMI", "LBM", "BFM", "W2HR", "Average_Weight_Loss", "Average_Weight_Loss_Pct",
    ]
    _check(loaded[1].body_metrics(), ["UserID", "Week"], columns, {
        (1, 1): [69.75, 0.1701, 24.134948, 20.029593, 57.885525, 11.864475, 0.470588, 0, 0],
        (1, 2): [69, 0.1621, 23.875433, 20.005225, 57.8151, 11.1849, 0.464706, -0.75, -0.010870],
        (1, 4): [68, 0.1539, 23.529412, 19.908235, 57.5348, 10.4652, 0.458824, -1, -0.014706],
        (2, 1): [90, 0.2189, 27.777778, 21.697222, 70.299, 19.701, 0.527778, 0, 0],
    })


def test_training_metrics(loaded):
    assert loaded[1].rep_averages().count() == 7
    _check(loaded[1].training_metrics(), ["Exercise"], ["Sets", "AverageReps", "P1RM", "EVS", "ATL", "WI"], {
        ("Bench",): [3, 8.666667, 62.5, 1040, 5.769231, 6000],
        ("Pull-up",): [2, 5.5, 10.422414, 9.57, 0.181818, 1.74],
        ("Squat",): [2, 19, 113.207547, 1208.4, 3.157895, 3816],
        ("Push-up",): [1, 25, 146.842105, 9.5, 0.04, 0.38],
        ("Dip",): [1, 0, 0, 0, 0, 0],
        ("Press",): [2, 0.5, None, None, 90, None],
    })


def test_sleep_metrics(loaded):
    scores = [f"{part}Score" for part in ("TotalSleep", "REMSleep", "DeepSleep", "LightSleep", "AwakeSleep", "Respiration")]
    _check(loaded[1].sleep_scores(), ["CalendarDate"], scores, {
        (date(2025, 1, 6),): [10, 10, 10, 10, 10, 10],
        (date(2025, 1, 7),): [10, 10, 10, 10, 9, 6],
        (date(2025, 1, 8),): [4, 2, 8, 5, 10, 3],
        (date(2025, 1, 13),): [6, 10, 10, 10, 1, 3],
    })
    _check(loaded[1].sleep_metrics(), ["CalendarDate"], ["OverallSleepScore", "SleepQualityRating"], {
        (date(2025, 1, 6),): [100, "Excellent"],
        (date(2025, 1, 7),): [87, "Excellent"],
        (date(2025, 1, 8),): [46, "Poor"],
        (date(2025, 1, 13),): [58, "Decent"],
    })
    _check(loaded[1].weekly_sleep(), ["UserID", "Week"], ["AvgSleepScore", "SleepQualityRating"], {
        (1, 1): [93.5, "Excellent"], (1, 2): [58, "Decent"],
    })
