"""Exports whose entries have differing keys, and rep counts of any size. All input is made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kinetiq.operators import prepare, quality

BODIES = [
    (1, '[{"score": 1, "Score": "high", "a.b": null, "on": true}, {"score": 2.5, "score": "last", "inner": {"deep": 1}}, 7]'),
    (2, '[{"only once": [1, 2]}]'),
    (3, '{"not": "an array"}'),
    (4, None),
]


@pytest.mark.parametrize(("reps", "wrong"), [("99999999999", True), ("8, 2147483648", True), ("8.0,,7", False), ("-1", True), ("-99999999999", True), (None, False)])
def test_reps_that_fit_no_column_are_rejected(spark, reps, wrong):
    row = spark.createDataFrame([(reps,)], "Reps string")
    columns = {c: F.lit("x") for c in ("FirstName", "LastName", "Training_Program", "Exercise", "Split")}
    row = row.withColumns(columns | {"Week": F.lit(1), "Weight": F.lit(1.0)})
    assert quality.validate_training_rows(row).first()["reasons"] == (["reps"] if wrong else [])
    if wrong and not reps.startswith("-1"):
        assert prepare.explode_reps(row).count() == 0
