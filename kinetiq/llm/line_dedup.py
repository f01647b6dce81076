"""Drop lines that many documents share, with counts kept in sorted runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetiq.llm.storage import shared_folder, stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANKS = " \t\n\x0b\x0c\r"
_RUN = "h1 long, h2 long, n long"


def line_keys(text: str | Column = "text") -> Column:
    """For each line of a text, two independent 64-bit hashes of its key.

    A key is the line without ASCII white space at its ends and with A-Z in lower case. Lines
    with an empty key have null in place of hashes. A null text is one empty line.
    """
    lines = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), "\n", -1)
    keys = F.transform(lines, lambda x: F.btrim(x, F.lit(_BLANKS)))
    return F.transform(keys, lambda k: F.when(k != "", F.struct(F.xxhash64(k).alias("h1"), F.xxhash64(F.lit(1), k).alias("h2"))))


class LineRuns:
    """Document counts of line keys, as sorted runs on several levels.

    A new batch of documents is compared with the runs. Keys that none of them has make a run of
    their own, so that each key is in one run only; of known keys just the counts are kept, as runs
    of updates. When a level has ``fanout`` runs, they are merged into one of the next level, and a key
    is rewritten only once per level. Runs are tables in the shared folder; they stay until that
    folder is cleared.
    """

    def __init__(self, spark: SparkSession, *, fanout: int = 4) -> None:
        self.spark = spark
        self.fanout = fanout
        self.levels: list[list[str]] = [[]]
        self.updates: list[list[str]] = [[]]

    def add(self, docs: DataFrame) -> None:
        """Count in how many of ``docs`` each key occurs; new keys become a run, known ones update theirs."""
        keys = docs.select(F.explode(F.array_distinct(line_keys())).alias("k")).where("k is not null")
        counted = keys.groupBy("k.h1", "k.h2").agg(F.count("*").alias("n"))
        if not any(self.levels):
            self._write(counted, self.levels)
            return
        counted, known = stored(counted, "lines-of-batch"), self._read(self.levels)
        again = counted.join(known, ["h1", "h2"], "left_semi")
        self._write(again, self.updates)
        self._write(counted.join(known, ["h1", "h2"], "left_anti"), self.levels)

    def counts(self) -> DataFrame:
        """All keys with the number of documents that have them, over all runs."""
        return self._read(self.levels).unionByName(self._read(self.updates)).groupBy("h1", "h2").agg(F.sum("n").alias("n"))

    def unseen_lines(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``line`` (from 0) and hashes of the lines of ``docs`` that no run has yet."""
        lines = docs.select("doc_id", F.posexplode(line_keys()).alias("line", "k")).where("k is not null").select("doc_id", "line", "k.*")
        return lines.join(self._read(self.levels), ["h1", "h2"], "left_anti")

    def _read(self, levels: list[list[str]]) -> DataFrame:
        paths = [path for level in levels for path in level]
        return self.spark.read.schema(_RUN).parquet(*paths) if paths else self.spark.createDataFrame([], _RUN)

    def _write(self, rows: DataFrame, levels: list[list[str]], level: int = 0) -> None:
        path = shared_folder(self.spark, f"lines-{level}")
        rows.sortWithinPartitions("h1", "h2").write.parquet(path)
        if level == len(levels):
            levels.append([])
        levels[level].append(path)
        if len(levels[level]) >= self.fanout:
            full, levels[level] = levels[level], []
            merged = self.spark.read.schema(_RUN).parquet(*full).groupBy("h1", "h2").agg(F.sum("n").alias("n"))
            self._write(merged, levels, level + 1)


def without_common_lines(docs: DataFrame, runs: LineRuns, *, min_docs: int = 10) -> DataFrame:
    """``docs`` with every line gone that ``min_docs`` documents or more have, as counted in ``runs``.

    ``text`` keeps its other lines in order, joined by line breaks, and becomes empty if none is
    left; a null text becomes an empty one. Two columns are added, ``n_lines`` before dropping and
    ``n_dropped``. Empty lines always stay. All other columns and all rows stay, repeated ones too.

    Which lines to drop is found per distinct text, and only hashes are shuffled for it.
    """
    common = runs.counts().where(F.col("n") >= min_docs).select("h1", "h2")
    text_id = [F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2")]
    lines = docs.select(*text_id, F.explode(F.array_distinct(line_keys())).alias("k")).where("k is not null").select("t1", "t2", "k.*")
    drop = lines.join(common, ["h1", "h2"], "left_semi").groupBy("t1", "t2").agg(F.collect_set(F.struct("h1", "h2")).alias("_drop"))
    marked = docs.select("*", *(c.alias(f"_{n}") for c, n in zip(text_id, ("t1", "t2"), strict=True)))
    marked = marked.join(drop.withColumnsRenamed({"t1": "_t1", "t2": "_t2"}), ["_t1", "_t2"], "left")
    text = F.coalesce("text", F.lit(""))
    parts = F.split(text, "\n", -1)
    kept = F.filter(
        F.arrays_zip(parts.alias("line"), line_keys().alias("key")),
        lambda x: x["key"].isNull() | ~F.array_contains("_drop", x["key"]),
    )
    kept = F.when(F.col("_drop").isNull(), parts).otherwise(F.transform(kept, lambda x: x["line"]))
    found = marked.withColumn("_kept", kept).withColumns(
        {"n_lines": F.size(parts).cast("long"), "n_dropped": (F.size(parts) - F.size("_kept")).cast("long"), "text": F.array_join("_kept", "\n")}
    )
    return found.select(*docs.columns, "n_lines", "n_dropped")


def common_lines_digest(batches: list[DataFrame]) -> DataFrame:
    """Lines dropped from each document and the SHA-256 of what is left, after counting all batches."""
    runs = LineRuns(batches[0].sparkSession)
    for batch in batches:
        runs.add(batch)
    cleaned = without_common_lines(reduce(DataFrame.unionByName, batches).select("doc_id", "text"), runs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
