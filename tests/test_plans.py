"""Physical plans: no Python in the metric queries, partitioned windows, pruned scans."""

from __future__ import annotations

import re

import pytest

from kinetiq.plans import jobs

METRIC_JOBS = (
    "weekly_weight", "weekly_measurements", "weekly_body", "body_metrics", "body_week_slice",
    "training_sets", "rep_averages", "training_metrics", "training_week_slice", "sleep_nights",
    "sleep_scores", "sleep_metrics", "weekly_sleep", "member_week_overview", "body_cards",
    "training_cards", "sleep_cards", "week_options", "exercise_options", "training_load_trend",
    "sleep_consistency", "duplicate_keys", "orphan_rows", "repeated_fact_rows", "exercise_coverage",
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", METRIC_JOBS)
def test_plan_stays_in_the_jvm_and_partitions_windows(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    for window in re.findall(r"Window \[.*", plan):
        assert re.search(r"\], \[[^\]]+\], \[", window), f"unpartitioned window: {window[:200]}"


def test_training_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(jobs.training_metrics(spark, sf001))
    scans = [line for line in plan.splitlines() if "workout_sets" in line and "FileScan" in line]
    assert scans and all("Comments" not in s and "RestPeriodSeconds" not in s for s in scans)


def test_week_filter_reaches_the_sets_scan(spark, sf001):
    plan = plan_text(jobs.training_week_slice(spark, sf001))
    scans = [line for line in plan.splitlines() if "workout_sets" in line and "FileScan" in line]
    assert any("EqualTo(Week,30)" in s for s in scans)
