"""The eleven metric views, as DataFrames or registered for SQL, over the six warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kinetiq.functions.numeric import ONE_RM_SHARES
from kinetiq.operators import body, sleep, training
from kinetiq.operators.reference_sql import reference_sql
from kinetiq.schemas import WAREHOUSE

# View names in dependency order, with the name of the query each one shows.
VIEW_QUERIES = {
    "VW_Base": "weekly_weight",
    "VM_Base": "weekly_measurements",
    "VWM_Base": "weekly_body",
    "VWM_BodyMetrics": "body_metrics",
    "VTP_Base": "training_sets",
    "VTP_RepAverage": "rep_averages",
    "VTP_TrainingMetrics": "training_metrics",
    "VS_Base": "sleep_nights",
    "VS_Scores": "sleep_scores",
    "VS_Metrics": "sleep_metrics",
    "VS_Metrics_Weekly": "weekly_sleep",
}


class MetricViews:
    """Builds every metric view from a mapping of warehouse table name to DataFrame."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.t = tables

    def weekly_weight(self):
        return body.weekly_weight(self.t["weigh_ins"], self.t["members"])

    def weekly_measurements(self):
        return body.weekly_measurements(self.t["body_measures"], self.t["members"])

    def weekly_body(self):
        return body.weekly_body(self.t["weigh_ins"], self.t["body_measures"], self.t["members"])

    def body_metrics(self):
        return body.with_body_metrics(self.weekly_body())

    def training_sets(self):
        return training.training_sets(self.t["workout_sets"], self.t["members"], self.t["programs"])

    def rep_averages(self):
        return training.rep_averages(self.t["workout_sets"], self.t["members"], self.t["programs"])

    def training_metrics(self):
        return training.with_training_metrics(self.rep_averages(), self.weekly_body())

    def _nights(self):
        return sleep.sleep_nights(self.t["sleep_records"], self.t["members"])

    def sleep_nights(self):
        return self._nights().drop("_S")

    def sleep_scores(self):
        return sleep.sleep_scores(self._nights())

    def sleep_metrics(self):
        return sleep.sleep_metrics(self._nights())

    def weekly_sleep(self):
        return sleep.weekly_sleep(self.sleep_metrics(), self.t["weigh_ins"])


def register_one_rm_function(spark: SparkSession) -> None:
    """SQL function one_rm_fraction(reps): share of the one-rep maximum, NULL outside 1..15."""
    shares = ", ".join(f"CAST({s} AS DECIMAL(5,4))" for s in ONE_RM_SHARES)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION one_rm_fraction(reps INT) RETURNS DECIMAL(5,4) "
        f"RETURN CASE WHEN reps BETWEEN 1 AND {len(ONE_RM_SHARES)} THEN element_at(array({shares}), reps) END"
    )


def register_metric_views(spark: SparkSession, relations: Mapping[str, str]) -> list[str]:
    """Create or replace the eleven temporary views and the 1RM function; returns the view names.

    `relations` maps each warehouse table to what SQL reads it from: a table's name, or
    parquet.`<path>`. The views are stored as SQL text, so each query sees the rows there are then.
    """
    register_one_rm_function(spark)
    tables = []
    for name, relation in relations.items():
        columns = ", ".join(f"`{c}`" for c in WAREHOUSE[name][0].fieldNames())
        tables.append(f"{name} AS (SELECT {columns} FROM {relation})")
    for view, query in VIEW_QUERIES.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS WITH {', '.join(tables)} SELECT * FROM ({reference_sql(query)})")
    return list(VIEW_QUERIES)
