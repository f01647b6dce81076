"""Reading a folder of Parquet tables named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinetiq import schemas


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan one Parquet table; with a schema, columns are read by name and typed as declared."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition `df` on `cols` over at least as many partitions as the cluster has cores.

    Raw feeds often arrive as a few large files that scan as a few tasks,
    while parsing them is CPU-bound; spreading them first lets every core
    work. Later aggregates on the same columns reuse the partitioning.
    """
    spark = df.sparkSession
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(spark.sparkContext.defaultParallelism, shuffles), *cols)


class TableSet:
    """The warehouse tables and raw feeds stored in one folder as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in schemas.WAREHOUSE:
            return read_table(self.spark, self.path(name), schemas.WAREHOUSE[name][0])
        if name in schemas.RAW_FEEDS:
            return read_table(self.spark, self.path(name), schemas.RAW_FEEDS[name])
        return read_table(self.spark, self.path(name))
