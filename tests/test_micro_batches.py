"""What a micro-batch of landed files costs: files decoded once, people matched once, few tasks to list files."""

from __future__ import annotations

import datetime as dt

import pytest

from kinetiq.operators import matching
from kinetiq.plans import loads
from kinetiq.plans.tables import Warehouse
from kinetiq.schemas import MEMBERS, PROFILE_EXPORTS, SLEEP_EXPORTS


def test_a_sleep_load_matches_people_once(spark, tmp_path, monkeypatch):
    calls = []
    match = matching.match_sleep_members
    monkeypatch.setattr(matching, "match_sleep_members", lambda *given: calls.append(1) or match(*given))
    # A made-up export of a made-up person.
    body = """[{"calendarDate": "2026-01-02", "sleepStartTimestampGMT": "2026-01-01T22:00:00",
                "sleepEndTimestampGMT": "2026-01-02T06:00:00", "sleepWindowConfirmationType": "ENHANCED_CONFIRMED"}]"""
    exports = spark.createDataFrame([(1, "a/sleep.json", dt.datetime(2026, 1, 2), body)], SLEEP_EXPORTS)
    profiles = spark.createDataFrame([(1, "a/profile.json", '{"firstName": "Ana", "lastName": "Orv"}')], PROFILE_EXPORTS)
    members = spark.createDataFrame([(7, "Ana", "Orv", None)], MEMBERS)
    loaded = loads.sleep_export_load(Warehouse(spark, str(tmp_path)), exports, profiles, members=members)
    assert [(r["SleepID"], r["UserID"]) for r in loaded.collect()] == [(1, 7)]
    assert len(calls) == 1
