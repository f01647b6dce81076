"""Sleep loads on hand-made exports: retro re-sends, repeats inside an export, unmatched people."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from kinetiq.plans.jobs import scratch_warehouse
from kinetiq.plans import loads
from kinetiq.schemas import MEMBERS, PROFILE_EXPORTS, SLEEP_EXPORTS, SLEEP_RECORDS

T0 = dt.datetime(2026, 1, 1)


def window(date, start, deep, kind="ENHANCED_CONFIRMED"):
    end = (dt.datetime.fromisoformat(start) + dt.timedelta(hours=8)).isoformat()
    return {
        "calendarDate": date, "sleepStartTimestampGMT": start, "sleepEndTimestampGMT": end,
        "awakeSleepSeconds": 600, "deepSleepSeconds": deep, "lightSleepSeconds": 15000,
        "remSleepSeconds": 5000, "unmeasurableSeconds": 0, "averageRespiration": 14.0,
        "highestRespiration": 17.0, "lowestRespiration": 12.0, "retro": False,
        "sleepWindowConfirmationType": kind,
    }


def test_retro_resend_is_not_new_and_repeats_stay(spark):
    seed = tempfile.mkdtemp(prefix="kinetiq-sleep-")
    # Made-up people and nights.
    spark.createDataFrame([(1, "Ana", "Orv", None), (2, "Bo", "Lin", None)], MEMBERS).write.parquet(
        os.path.join(seed, "members.parquet"))
    stored = [(10, 1, dt.date(2025, 9, 15), dt.datetime(2025, 9, 14, 22), dt.datetime(2025, 9, 15, 6),
               600, 3000, 15000, 5000, 0, None, None, None, False, "ENHANCED_CONFIRMED")]
    spark.createDataFrame(stored, SLEEP_RECORDS).write.parquet(os.path.join(seed, "sleep_records.parquet"))
    body = json.dumps([
        window("2025-09-15", "2025-09-14T22:00:00", 9999),   # re-send of the stored night, changed values
        window("2025-09-16", "2025-09-15T22:00:00", 3000),   # a new night ...
        window("2025-09-16", "2025-09-15T22:00:00", 3000),   # ... repeated in the same export
        window("2025-09-17", "2025-09-16T22:00:00", 3000, kind="OFF_WRIST"),
    ])
    exports = spark.createDataFrame([(1, "a/sleep.json", T0, body), (2, "b/sleep.json", T0, body)], SLEEP_EXPORTS)
    profiles = spark.createDataFrame(
        [(1, "a/profile.json", json.dumps({"firstName": " ana", "lastName": "ORV\t"})),
         (2, "b/profile.json", json.dumps({"firstName": "Nobody", "lastName": "Known"}))],
        PROFILE_EXPORTS,
    )
    wh = scratch_warehouse(spark, seed, "sleep-test")
    added = loads.sleep_export_load(wh, exports, profiles).collect()
    assert sorted((r["UserID"], r["CalendarDate"]) for r in added) == [(1, dt.date(2025, 9, 16))] * 2
    assert all(r["SleepID"] > 10 for r in added) and len({r["SleepID"] for r in added}) == 2
    assert loads.sleep_export_load(wh, exports, profiles).count() == 0
