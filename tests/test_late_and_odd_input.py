"""Input that must not be lost or misread: odd exports, old files, folder names, nights around noon."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from kinetiq.operators.keys import _broadcast_rows
from kinetiq.operators.trends import sleep_consistency
from kinetiq.plans import maintenance


def test_nights_count_once_and_noon_is_no_gap(spark):
    nights = spark.createDataFrame(
        [(1, date(2025, 1, 7), datetime(2025, 1, 6, 11, 50), 8.0), (1, date(2025, 1, 8), datetime(2025, 1, 7, 12, 10), 6.0)],
        "UserID long, CalendarDate date, SleepStartTimestampGMT timestamp_ntz, total_sleep_time_hours double",
    )
    days = spark.createDataFrame([(1, date(2025, 1, 7), 1), (1, date(2025, 1, 7), 1), (1, date(2025, 1, 8), 1)], "UserID long, Date date, Week int")
    row = sleep_consistency(nights, days).first()
    assert (row.nights, row.mean_hours) == (2, 7.0)
    assert row.sd_bedtime_minutes == pytest.approx(20 / 2**0.5)


def test_broadcast_threshold_units(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for value, rows in (("1MB", 2**20 // 32), ("64k", 2**16 // 32), ("320", 10), ("-1", 0), ("320b", 10)):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", value)
            assert _broadcast_rows(spark, 1) == rows
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_members_are_deleted_after_their_facts():
    assert list(maintenance.MEMBER_TABLES)[-1] == "members"
