"""Keys: new members and programmes, stable dense ids and first-arrival selection."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetiq.functions import as_decimal, full_name, strip_ws

#: The `week_start` of stored rows without a date.
NO_WEEK = "1900-01-01"
ROW_ORDER = ("_file", "_sheet_idx", "_row")
_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, from spark.checkpoint.dir.

    When the session names none, a folder under spark.sql.warehouse.dir is
    used, which on a cluster is shared storage as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def max_id(df: DataFrame, col: str) -> int:
    """Largest id of a table, 0 when it is empty."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def dense_ids(df: DataFrame, id_col: str, order: list | None, start: int) -> DataFrame:
    """Number rows start+1 .. start+n, in the order of `order` (which must be unique).

    With an order, the rows are range-partitioned and sorted first. With
    order=None the ids follow no order, which is all fact tables need, and
    the rows are numbered where they are, with no shuffle. Either way the
    rows are checkpointed so that partition contents cannot change on
    recomputation, and each row's id is its partition's offset plus its
    position. Only one count per partition reaches the driver, and no window
    runs over all rows in one task. The offsets are part of the expression, not
    a table to join, so that Spark still knows how small the result is.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if order:
        n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
        df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return _numbered(df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True), id_col, start)


def ids_in_place(df: DataFrame, id_col: str, start: int) -> DataFrame:
    """Number rows start+1 .. start+n where they are.

    `df` must follow from a checkpoint row by row, without a shuffle, so that it is the same every time.
    """
    return _numbered(df.withColumn("_mid", F.monotonically_increasing_id()), id_col, start)


def _numbered(ranged: DataFrame, id_col: str, start: int) -> DataFrame:
    part = F.shiftright(F.col("_mid"), _POS_BITS)
    counts = {int(row["_p"]): int(row["count"]) for row in ranged.groupBy(part.alias("_p")).count().collect()}
    offsets = list(accumulate((counts.get(p, 0) for p in range(max(counts, default=0))), initial=start))
    first = F.get(F.expr(f"array({', '.join(f'{n}L' for n in offsets)})"), part.cast("int"))
    pos = F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1)
    return ranged.withColumn(id_col, first + pos + 1).drop("_mid")


def first_non_null(c: Column, order: Column) -> Column:
    """Aggregate: the first non-NULL value of `c` in `order`."""
    return F.min_by(c, F.when(c.isNotNull(), order))


def stored_member_names(members: DataFrame) -> DataFrame:
    """UserID and comparison name (trimmed first + ' ' + trimmed last) of stored members."""
    return members.select(
        "UserID", full_name(strip_ws(F.col("FirstName")), strip_ws(F.col("LastName"))).alias("name")
    )


def _first_in_sequence(
    rows: DataFrame, key: str, firsts: dict[str, Column], aggs: dict[str, Column], seq: str | None
) -> DataFrame:
    """Per key: the first non-NULL value (in row order) of each `firsts` column and the
    `aggs` aggregates, over the rows of the key's first batch in `seq` order (all rows
    when seq is None). Two map-side combined aggregates; no group is sorted whole."""
    order = F.struct(*ROW_ORDER)
    exprs = [first_non_null(v, order).alias(k) for k, v in firsts.items()]
    exprs += [v.alias(k) for k, v in aggs.items()]
    names = list(firsts) + list(aggs)
    if seq is None:
        return rows.groupBy(key).agg(*exprs).withColumn("_seq", F.lit(None).cast("int"))
    per_batch = rows.groupBy(key, seq).agg(*exprs)
    packed = F.struct(*[F.col(k) for k in names])
    return per_batch.groupBy(key).agg(
        F.min(seq).alias("_seq"), F.min_by(packed, F.col(seq)).alias("_v")
    ).select(key, "_seq", *[F.col(f"_v.{k}").alias(k) for k in names])


def build_members(clean: DataFrame, members: DataFrame, seq: str | None = None) -> DataFrame:
    """People named in cleaned weigh-in rows who are not stored, with new stable ids.

    Names compare exactly. Height and first date are the first non-NULL values in
    row order. Ids continue after the largest stored id, ranked by (first date,
    NULLs last, name). With `seq`, each name belongs to its first batch in `seq`
    order and batches are numbered one after another, as loading them one at a
    time would.
    """
    rows = clean.withColumn("name", full_name(F.col("FirstName"), F.col("LastName"))).filter(
        F.col("name").isNotNull()
    )
    per_name = _first_in_sequence(
        rows,
        "name",
        {"Height": F.col("Height"), "first_date": F.col("Date")},
        {"FirstName": F.min("FirstName"), "LastName": F.min("LastName")},
        seq,
    )
    new = per_name.join(stored_member_names(members).select("name"), "name", "left_anti")
    ranked = dense_ids(
        new, "UserID", [F.col("_seq").asc(), F.col("first_date").asc_nulls_last(), F.col("name").asc()],
        max_id(members, "UserID"),
    )
    return ranked.select(
        "UserID", "FirstName", "LastName", as_decimal(F.col("Height"), 5, 2).alias("Height"),
        *([F.col("_seq").alias(seq)] if seq else []),
    )


def build_programs(clean: DataFrame, programs: DataFrame, seq: str | None = None) -> DataFrame:
    """Programme names in cleaned training rows that are not stored, one new id per name."""
    rows = clean.filter(F.col("Training_Program").isNotNull()).withColumnRenamed(
        "Training_Program", "TrainingProgramName"
    )
    per_name = _first_in_sequence(rows, "TrainingProgramName", {"first_date": F.col("Date")}, {}, seq)
    new = per_name.join(programs.select("TrainingProgramName"), "TrainingProgramName", "left_anti")
    ranked = dense_ids(
        new, "TrainingProgramID",
        [F.col("_seq").asc(), F.col("first_date").asc_nulls_last(), F.col("TrainingProgramName").asc()],
        max_id(programs, "TrainingProgramID"),
    )
    return ranked.select("TrainingProgramID", "TrainingProgramName")


# Bytes a broadcast key row takes, per key column, as a conservative bound.
_KEY_ROW_BYTES = 32


def _broadcast_rows(spark: SparkSession, n_keys: int) -> int:
    """How many key rows fit under the session's broadcast threshold (0 if disabled)."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").strip().lower()
    number = threshold.rstrip("bkmgtp")
    size = int(number) << 10 * " kmgtp".index((threshold[len(number) :] or " ")[0].replace("b", " "))
    return max(0, size) // (_KEY_ROW_BYTES * n_keys)


def lookup(df: DataFrame) -> DataFrame:
    """`df` as the side of a join that others are looked up in: broadcast if it is small, else merged.

    Spark judges a table by its compressed files, so that it may take millions of parsed rows for the
    smaller side, and collect those in the driver. The rows of `df` are counted instead.
    """
    return F.broadcast(df) if is_small(df) else df.hint("merge")


def is_small(df: DataFrame) -> bool:
    """Whether `lookup` broadcasts `df`, so that a join with it leaves the other side's rows where they are."""
    return df.count() <= _broadcast_rows(df.sparkSession, len(df.columns))


def not_stored(batch: DataFrame, stored: DataFrame, keys: list[str], range_key: str | None = None) -> DataFrame:
    """Batch rows whose key has no stored row, NULL equal to NULL (a left anti join).

    One pass over the batch gives the approximate number of its keys and, for
    `range_key` (a date column of the key), their smallest and largest value.
    The stored scan is then limited to that range and to NULLs, which skips
    all other partitions where `stored` has its `week_start`, and row groups by
    their statistics. When the keys are few enough to broadcast (checked against the
    session's broadcast threshold), the stored keys are also cut down to them
    map-side and broadcast, so a small load shuffles neither the history nor itself.
    Otherwise the stored keys are de-duplicated map-side and merged with the batch,
    as their compressed files say little about how many they are.
    """
    existing, few = _stored_near(batch, stored, keys, range_key)
    existing = existing.distinct()
    return batch.join(F.broadcast(existing) if few else existing.hint("merge"), _equals_stored(keys), "left_anti")


def items_not_stored(
    batch: DataFrame, stored: DataFrame, keys: list[str], items: str, fields: list[str], range_key: str | None = None
) -> DataFrame:
    """Batch rows with only those structs in the array `items` that are not stored.

    An item is stored if some stored row has the row's `keys`, NULL equal to NULL, and the item's
    `fields`, which are never NULL in an item. Rows without any item left are dropped. Batch rows meet
    the stored ones whole, not once for each item; otherwise this works as `not_stored`.
    """
    existing, few = _stored_near(batch, stored, keys, range_key, fields)
    if not few:
        existing = existing.repartition(*[f"_s_{k}" for k in keys])
    existing = existing.groupBy(*[f"_s_{k}" for k in keys]).agg(F.collect_set(F.struct(*fields)).alias("_stored"))
    met = batch.join(F.broadcast(existing) if few else existing.hint("merge"), _equals_stored(keys), "left")
    new = F.filter(items, lambda i: ~F.coalesce(F.array_contains("_stored", F.struct(*[i[f].alias(f) for f in fields])), F.lit(False)))
    return met.withColumn(items, new).select(*batch.columns).filter(F.size(items) > 0)


def _equals_stored(keys: list[str]) -> list[Column]:
    return [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys]


def _stored_near(
    batch: DataFrame, stored: DataFrame, keys: list[str], range_key: str | None, fields: Sequence[str] = ()
) -> tuple[DataFrame, bool]:
    """Stored keys (as `_s_<key>`, with `fields`) that the batch may have, and whether they are few."""
    spark = batch.sparkSession
    stats = [F.approx_count_distinct(F.xxhash64(*keys)).alias("n")]
    if range_key:
        stats += [F.min(range_key).alias("lo"), F.max(range_key).alias("hi")]
    info = batch.agg(*stats).first()
    if range_key and info["lo"] is not None and "week_start" in stored.columns:
        week = F.col("week_start")
        stored = stored.filter(week.between(F.date_trunc("week", F.lit(info["lo"])).cast("date"), info["hi"]) | (week == NO_WEEK))
    existing = stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys], *fields)
    if range_key and info["lo"] is not None:
        c = F.col(f"_s_{range_key}")
        existing = existing.filter(c.between(info["lo"], info["hi"]) | c.isNull())
    few = info["n"] <= _broadcast_rows(spark, len(keys))
    if few:
        wanted = batch.select(*keys).distinct()
        existing = existing.join(F.broadcast(wanted), _equals_stored(keys), "left_semi")
    return existing, few


def first_arrivals(batch: DataFrame, keys: list[str], seq: str | None) -> DataFrame:
    """Rows of the earliest batch in `seq` order for their key; repeats within it stay.

    With seq=None every row is kept. The earliest batch per key comes from an
    aggregate joined back on the key, NULL equal to NULL.
    """
    if seq is None:
        return batch
    firsts = batch.groupBy(*keys).agg(F.min(seq).alias("_first"))
    firsts = firsts.select(*[F.col(k).alias(f"_f_{k}") for k in keys], "_first")
    cond = [F.col(k).eqNullSafe(F.col(f"_f_{k}")) for k in keys] + [F.col(seq) == F.col("_first")]
    return batch.join(firsts, cond, "left_semi")
