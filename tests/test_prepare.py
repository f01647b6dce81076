"""Sheet gating, cleaning and set explosion on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from kinetiq.operators import prepare
from kinetiq.schemas import TRAINING_SHEET_ROWS, WEIGH_SHEET_ROWS

T0 = dt.datetime(2026, 1, 1)
D = dt.date(2025, 9, 15)


def training_rows(spark, rows):
    full = [("f.xlsx", sheet, idx, r, T0, name, "Prog", date, "A", "Squat", 3, 60.0, reps)
            for sheet, idx, r, name, date, reps in rows]
    return spark.createDataFrame(full, TRAINING_SHEET_ROWS)


def test_explode_sets_positions_and_unreadable_rows(spark):
    # Made-up people and rep lists, including the odd forms sheets contain.
    rows = [
        ("Week 41", 0, 1, "Ana Orv", D, "10, 8,"),
        ("Week 41", 0, 2, "Ana Orv", D, "8.0,,6"),
        ("Week 41", 0, 3, "Ana Orv", D, "max"),
        ("Week 41", 0, 4, "Ana Orv", D, "8-10"),
        ("Week 41", 0, 5, "Ana Orv", D, ""),
        ("Week 41", 0, 6, "Ana Orv", D, None),
        ("Week 41", 0, 7, "Ana Orv", D, "5x5"),
        ("Week 41", 0, 8, "Ana Orv", D, " 12 "),
    ]
    clean = prepare.clean_training_rows(training_rows(spark, rows))
    got = sorted((r["_row"], r["Set"], r["Reps"]) for r in prepare.explode_sets(clean).collect())
    assert got == [(1, 1, 10), (1, 2, 8), (2, 1, 8), (2, 3, 6), (8, 1, 12)]


def test_rep_cells_are_read_as_a_whole(spark):
    # Made-up cells: odd blanks, signs, empty entries, and numbers at the limit of a column of reps.
    cells = {
        "\t8\u00a0,+9.00,\n": [8, 9, None], "": [None], "-1": [-1], "2147483647,00000000000012": [2147483647, 12],
        "5,2147483648": None, "1 2": None, "8.5": None, "8 .0": None, None: None,
    }
    rows = spark.createDataFrame([(c,) for c in cells], "Reps string")
    assert {r["Reps"]: r["_numbers"] for r in prepare.with_rep_numbers(rows).collect()} == cells


def test_unstarted_sheet_is_dropped_whole(spark):
    rows = [
        ("Week 41", 0, 1, "Ana Orv", None, "10"),
        ("Week 41", 0, 2, "Ana Orv", D, "10"),
        ("Week  42", 1, 1, "Bo Lin", D, "10"),
        ("Week 42", 1, 2, "Bo Lin", None, "10"),
    ]
    clean = prepare.clean_training_rows(training_rows(spark, rows)).collect()
    assert [(r["_sheet_idx"], r["_row"], r["Week"]) for r in clean] == [(1, 1, 42)]


def test_clean_weigh_rows_nan_names_and_week(spark):
    nan = float("nan")
    rows = [
        ("f.xlsx", "Week 53", 0, 1, T0, "  ana  van orv ", 170.0, D, 70.0, nan, None, 30.0, 90.0),
        ("f.xlsx", "Week 53", 0, 2, T0, "Solo", 170.0, D, nan, 80.0, None, 30.0, 90.0),
        ("f.xlsx", "Template", 1, 1, T0, "Bo Lin", 180.0, None, 80.0, None, None, None, None),
    ]
    clean = prepare.clean_weigh_rows(spark.createDataFrame(rows, WEIGH_SHEET_ROWS)).collect()
    assert len(clean) == 2
    first = [r for r in clean if r["_sheet_idx"] == 0][0]
    assert (first["User_name"], first["FirstName"], first["LastName"], first["Week"]) == ("ana van orv", "ana", "van orv", 53)
    assert first["Waist"] is None
    other = [r for r in clean if r["_sheet_idx"] == 1][0]
    assert other["Week"] is None and other["Date"] is None


def test_hot_sheet_is_cleaned_whole(spark):
    # Made-up rows: one sheet holds most of the input.
    rows = [("Week 41", 0, r, "Ana Orv", D, "10") for r in range(1, 3001)]
    rows += [("Week 42", 1, 1, "Bo Lin", None, "10"), ("Week 42", 1, 2, "Bo Lin", D, "10")]
    clean = prepare.clean_training_rows(training_rows(spark, rows))
    assert clean.count() == 3000
    assert prepare.explode_sets(clean).count() == 3000
