"""kinetiq: body composition, strength training and sleep analytics on Apache Spark.

The package reads weekly workbooks and wearable JSON exports, cleans and
validates them, loads them insert-only into a six-table star schema and
computes body, training and sleep metrics for any number of people, all as
DataFrame operators that Catalyst plans end to end.

Layout:
    functions   Column-level helpers (names, rounding, bands, the 1RM table).
    sources     Readers for tables, JSON exports and .xlsx workbooks.
    operators   DataFrame -> DataFrame transformations and metric views.
    plans       The warehouse, the load jobs, table maintenance, SQL views and
                the (spark, folder) jobs that run on a folder of tables.
    streaming   Structured Streaming ingestion of arriving files.
"""

__version__ = "0.1.0"
