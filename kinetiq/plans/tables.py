"""The warehouse: Spark catalog tables, in partitions that loads and corrections touch one by one.

Facts are partitioned by the week of their date, members and programmes by blocks of ids. Appends
add files to the weeks they have rows of. Corrections and deletes replace whole weeks by dynamic
partition overwrite, which stages the new files first, and leave all other weeks as they are.

The largest id that a write has observed is kept as a property of the table, so that the next
append need not scan the ids that are stored. So are a column's rules, where it was added or
retyped. The session's catalog holds all this; one that outlives the session (a metastore) keeps
it for later ones.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kinetiq.operators.keys import NO_WEEK
from kinetiq.schemas import WAREHOUSE

DATES = {"weigh_ins": "Date", "body_measures": "Date", "workout_sets": "Date", "sleep_records": "CalendarDate"}
IDS_PER_BLOCK = 1_000_000
#: The partition of rows without an id.
NO_BLOCK = -1
#: Partitions for which a task keeps a file open. Only if it meets more does it sort its rows first.
OPEN_FILES = 200


def partition(table: str) -> tuple[str, Column]:
    """A table's partition column, and its value for a row."""
    if table in DATES:
        return "week_start", F.coalesce(F.date_trunc("week", DATES[table]).cast("date"), F.lit(NO_WEEK).cast("date"))
    return "id_block", F.coalesce(F.floor(F.col(WAREHOUSE[table][1]) / IDS_PER_BLOCK), F.lit(NO_BLOCK)).cast("long")


class Warehouse:
    """The six warehouse tables, and those of rejected rows, in a database of their own at `root`.

    A table that doesn't exist yet is created when it is first used: with the rows of
    `<seed>/<table>.parquet` if there are any, else empty.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None
        self.database = f"kinetiq_{sha256(self.root.encode()).hexdigest()[:16]}"
        self._found: set[str] = set()
        location = self.root.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{location}'")

    # -- definitions -----------------------------------------------------------
    def name(self, table: str) -> str:
        """The qualified name of a table, for SQL."""
        full = f"{self.database}.{table}"
        if table in WAREHOUSE and table not in self._found:
            if not self.spark.catalog.tableExists(full):
                self._create(table)
            self._found.add(table)
        return full

    def _create(self, table: str) -> None:
        rows = None
        if self.seed:
            try:
                rows = self.spark.read.parquet(f"{self.seed}/{table}.parquet")
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        self._define(table, rows.schema if rows else WAREHOUSE[table][0])
        if rows:
            self._insert(table, rows, in_place=True)
            self._set(table, seeded_max_id=self.max_id(table))

    def _define(self, table: str, schema: StructType, suffix: str = "") -> None:
        column, value = partition(table)
        kind = self.spark.createDataFrame([], schema).select(value.alias(column)).schema[0].dataType
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*schema.fields, StructField(column, kind)])
        self.spark.sql(
            f"CREATE TABLE {self.database}.{table}{suffix} ({columns}) USING parquet PARTITIONED BY ({column}) TBLPROPERTIES ('max_id' = '0')"
        )

    def properties(self, table: str) -> dict[str, str]:
        return {row["key"]: row["value"] for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()}

    def _set(self, table: str, **properties: object) -> None:
        given = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
        self.spark.sql(f"ALTER TABLE {self.database}.{table} SET TBLPROPERTIES ({given})")

    def schema(self, table: str) -> StructType:
        """The columns of a table, with the rules that `set_rules` gave them as metadata."""
        stored, rules = self.spark.table(self.name(table)).schema, self.properties(table)
        return StructType([
            StructField(f.name, f.dataType, True, f.metadata | json.loads(rules.get(f"column.{f.name}", "{}")))
            for f in stored.fields if f.name != partition(table)[0]
        ])

    def set_rules(self, table: str, column: str, **rules: bool | int) -> None:
        """Keep `required`, `refuse_missing` or `lost_values` of a column with its table."""
        self._set(table, **{f"column.{column}": json.dumps(rules)})

    def add_column(self, table: str, column: str, sql_type: str, default: str) -> None:
        """Add a column that stored rows read as `default`, rewriting nothing."""
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS (`{column}` {sql_type} DEFAULT {default})")

    def redefine(self, table: str, rows: DataFrame) -> None:
        """Replace a table by one with the columns and the rows of `rows`, once those are written."""
        properties = {key: value for key, value in self.properties(table).items() if key.startswith("column.") or key.endswith("max_id")}
        self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{table}_new")
        self._define(table, rows.schema, "_new")
        column, value = partition(table)
        rows.withColumn(column, value).hint("rebalance", column).write.insertInto(f"{self.database}.{table}_new")
        self.spark.sql(f"DROP TABLE {self.name(table)}")
        self.spark.sql(f"ALTER TABLE {self.database}.{table}_new RENAME TO {self.database}.{table}")
        self._set(table, **properties)

    # -- reads -------------------------------------------------------------------
    def table(self, table: str, parts: Sequence | None = None) -> DataFrame:
        """The rows of a table, or only those in some of its partitions."""
        rows, column = self.spark.table(self.name(table)), partition(table)[0]
        if parts is not None:
            rows = rows.where(F.col(column).isin(list(parts)))
        return rows.select(*[F.col(f.name).alias(f.name, metadata=f.metadata) for f in self.schema(table).fields])

    def keys(self, table: str, columns: Sequence[str]) -> DataFrame:
        """Some columns of a table and the one it is partitioned by, for filters to skip partitions."""
        return self.spark.table(self.name(table)).select(*columns, partition(table)[0])

    def appended(self, table: str) -> DataFrame:
        """Rows with larger ids than those the table was created with."""
        first = int(self.properties(table).get("seeded_max_id", 0))
        return self.table(table).where(F.col(WAREHOUSE[table][1]) > first)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE}

    def max_id(self, table: str) -> int:
        """The largest id so far, as the last write left it; ids are scanned if that write broke off."""
        kept = self.properties(table).get("max_id", "")
        if kept.isdigit():
            return int(kept)
        largest = self.spark.table(self.name(table)).agg(F.max(WAREHOUSE[table][1])).first()[0] or 0
        self._set(table, max_id=largest)
        return largest

    def stats(self, names: Sequence[str]) -> list[tuple[str, int, int | None, int | None]]:
        """(table, rows, smallest id, largest id) of each named table."""
        out = []
        for name in names:
            key = WAREHOUSE[name][1]
            r = self.table(name).agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
            out.append((name, int(r[0]), r[1], r[2]))
        return out

    # -- writes --------------------------------------------------------------------
    def _insert(self, table: str, rows: DataFrame, sort: Sequence[str] = (), overwrite: bool = False, in_place: bool = False) -> dict:
        """Write rows to their partitions; returns how many, and which partitions they were.

        With `in_place`, rows are written by the tasks that have them, which shuffles nothing. That suits
        rows that lie by week or block of ids already, or come from a few large files.
        """
        (column, value), key, before = partition(table), WAREHOUSE[table][1], self.max_id(table)
        seen = Observation()
        rows = rows.withColumn(column, value)
        if not in_place:
            # few files for each partition, but no single task for one that takes most of the rows
            rows = rows.hint("rebalance", column)
        if sort or not in_place:
            rows = rows.sortWithinPartitions(column, *sort)
        rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.max(key).alias("max_id"), F.collect_set(column).alias("parts"))
        self._set(table, max_id="writing")
        with _setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
            rows.write.insertInto(self.name(table), overwrite=overwrite)
        found = seen.get
        self._set(table, max_id=max(before, found.get("max_id") or 0))
        return found

    def append(self, table: str, df: DataFrame, sort: Sequence[str] = (), in_place: bool = False) -> int:
        """Append rows; returns how many. `in_place` says that they lie by partition already (see `gather`).

        Columns that `df` lacks take their default. Rows without a value in a column declared to
        refuse that go to quarantine instead.
        """
        schema = self.schema(table)
        strict = [f.name for f in schema.fields if f.metadata.get("refuse_missing") and f.name in df.columns]
        if strict:
            missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in strict]))
            self.quarantine(table, df.withColumn("reasons", missing).filter(F.size("reasons") > 0))
            df = df.dropna(subset=strict)
        given = set(df.columns)
        rows = df.select(*[
            (F.col(f.name) if f.name in given else F.expr(f.metadata.get("CURRENT_DEFAULT", "NULL"))).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ])
        return int(self._insert(table, rows, sort, in_place=in_place).get("rows") or 0)

    def gather(self, table: str, rows: DataFrame) -> DataFrame:
        """`rows` with those of a partition of `table` brought together, for an append in place."""
        column, value = partition(table)
        return rows.withColumn(column, value).hint("rebalance", column).drop(column)

    def parts_of(self, table: str, rows: DataFrame) -> list:
        """The partitions that `rows` of a table lie in: one value per week or block of ids."""
        return [row[0] for row in rows.select(partition(table)[1].alias("part")).distinct().collect()]

    def overwrite(self, table: str, parts: Sequence, rows: DataFrame, sort: Sequence[str] = (), in_place: bool = False) -> None:
        """Make `rows` all that some partitions hold; other partitions stay as they are.

        `rows` may read the table itself, and if they still lie as they were read, they can be written
        `in_place`. Partitions left without rows are dropped.
        """
        if not parts:
            return
        with _setting(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            found = self._insert(table, rows.select(self.schema(table).fieldNames()), sort, overwrite=True, in_place=in_place)
        column, quote = partition(table)[0], "DATE" if table in DATES else ""
        for part in set(parts).difference(found.get("parts") or ()):
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({column} = {quote}'{part}')")

    def clear(self, table: str) -> None:
        """Delete all rows; ids start at 1 again."""
        self.spark.sql(f"TRUNCATE TABLE {self.name(table)}")
        self._set(table, max_id=0, seeded_max_id=0)

    def compact(self, table: str, sort: Sequence[str] = ()) -> None:
        """Write partitions of several files anew, as after many small appends."""
        column = partition(table)[0]
        files = self.spark.table(self.name(table)).groupBy(column).agg(F.count_distinct("_metadata.file_path").alias("files"))
        parts = [row[0] for row in files.where("files > 1").collect()]
        self.overwrite(table, parts, self.table(table, parts), sort)

    # -- other tables ----------------------------------------------------------------
    def store(self, name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Write a table that is derived from others, in place of the one it had before.

        `by` is a column of few values to partition the table by, for `replace` to use.
        """
        if by:
            df = df.hint("rebalance", by)
        df.write.mode("overwrite").saveAsTable(f"{self.database}.{name}", partitionBy=by)
        return self.spark.table(f"{self.database}.{name}")

    def replace(self, name: str, by: str, parts: Sequence, rows: DataFrame) -> None:
        """Make `rows` all that some partitions of a derived table hold; others stay as they are.

        `rows` may read the table itself. Partitions left without rows are dropped.
        """
        if not parts:
            return
        full, seen = f"{self.database}.{name}", Observation()
        rows = rows.select(self.spark.table(full).columns).hint("rebalance", by).observe(seen, F.collect_set(by).alias("parts"))
        with _setting(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            rows.write.insertInto(full, overwrite=True)
        for part in set(parts).difference(seen.get.get("parts") or ()):
            self.spark.sql(f"ALTER TABLE {full} DROP IF EXISTS PARTITION ({by} = '{part}')")

    def stored(self, name: str) -> DataFrame | None:
        """A table that is not one of the six, if it exists."""
        full = f"{self.database}.{name}"
        if not self.spark.catalog.tableExists(full):
            return None
        self.spark.catalog.refreshTable(full)  # streams write in a session of their own
        return self.spark.table(full)

    def add_to(self, name: str, df: DataFrame) -> int:
        """Append to a table that is not one of the six; new columns are added to it."""
        before = self.stored(name)
        for f in df.schema.fields if before else ():
            if f.name not in before.columns:
                self.spark.sql(f"ALTER TABLE {self.database}.{name} ADD COLUMNS (`{f.name}` {f.dataType.simpleString()})")
        for f in before.schema.fields if before else ():
            if f.name not in df.columns:
                df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").saveAsTable(f"{self.database}.{name}")
        return int(seen.get.get("rows") or 0)

    def quarantine(self, name: str, df: DataFrame) -> int:
        """Keep rejected rows, with their reasons, in `quarantine_<name>` for review."""
        return self.add_to(f"quarantine_{name}", df)

    def quarantined(self, name: str) -> DataFrame | None:
        return self.stored(f"quarantine_{name}")


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
