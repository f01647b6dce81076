"""Results do not depend on how the data is partitioned."""

from __future__ import annotations

import pytest

from kinetiq.plans import jobs
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["body_metrics", "training_cards", "weekly_sleep", "build_members", "explode_sets"])
def test_same_rows_for_any_partitioning(spark, sf001, name):
    results = []
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        for parts, adaptive in (("1", "false"), ("13", "true"), ("64", "false")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            results.append([tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()])
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    for other in results[1:]:
        assert_same_rows(other, results[0])
