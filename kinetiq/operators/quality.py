"""Data quality: row validation with reasons, and the warehouse's declared rules as counts.

Parquet tables enforce no constraint, so every NOT NULL, CHECK, primary-key
and foreign-key rule of the warehouse is evaluated here as a Spark job. A
NULL value passes a CHECK rule, as in SQL.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetiq.functions import as_decimal, strip_ws
from kinetiq.operators.body import body_fat_expr
from kinetiq.operators.keys import lookup
from kinetiq.operators.prepare import with_rep_numbers
from kinetiq.schemas import WAREHOUSE

NAME_LIMIT = 100
TYPE_LIMIT = 50
EXERCISE_TYPES = ("compound", "isolation", "cardio", "accessory", "mobility", "warmup")


def reasons(rules: Mapping[str, Column]) -> Column:
    """Sorted names of the failed rules; empty when the row passes every rule."""
    flagged = [F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in rules.items()]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def _too_long(c: Column, limit: int) -> Column:
    return F.length(c) > limit


def _not_fitting(c: Column, precision: int, scale: int) -> Column:
    return c.isNotNull() & as_decimal(c, precision, scale).isNull()


def _any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])


def weigh_row_rules(clean: DataFrame) -> dict[str, Column]:
    f = F.col
    tape = [(f(c) < 0) | _not_fitting(f(c), 5, 2) for c in ("Waist", "Arm", "Neck", "Chest")]
    bfp = body_fat_expr(f("Waist"), f("Neck"), f("Height"))
    return {
        "name": f("LastName").isNull() | _too_long(f("FirstName"), NAME_LIMIT) | _too_long(f("LastName"), NAME_LIMIT),
        "date": f("Date").isNull(),
        "week": f("Week").isNull() | (f("Week") < 1),
        "weight": (f("Weight") < 0) | _not_fitting(f("Weight"), 5, 2),
        "tape": _any_of(tape),
        "bfp": (bfp < 0) | (bfp > 100),
    }


def validate_weigh_rows(clean: DataFrame) -> DataFrame:
    """Every cleaned weigh-in row with the sorted list of rules it breaks."""
    return clean.withColumn("reasons", reasons(weigh_row_rules(clean)))


def training_row_rules(clean: DataFrame) -> dict[str, Column]:
    f = F.col
    wrong = f("Reps").isNotNull() & (f("_numbers").isNull() | (F.array_min("_numbers") < 0))
    return {
        "name": f("LastName").isNull() | _too_long(f("FirstName"), NAME_LIMIT) | _too_long(f("LastName"), NAME_LIMIT),
        "week": f("Week").isNull() | (f("Week") < 1),
        "program": f("Training_Program").isNull(),
        "exercise": f("Exercise").isNull() | _too_long(f("Exercise"), NAME_LIMIT),
        "split": _too_long(f("Split"), NAME_LIMIT),
        "reps": wrong,
        "weight": (f("Weight") < 0) | _not_fitting(f("Weight"), 6, 2),
    }


def validate_training_rows(clean: DataFrame) -> DataFrame:
    """Every cleaned training row with the sorted list of rules it breaks."""
    rows = with_rep_numbers(clean)
    return rows.withColumn("reasons", reasons(training_row_rules(rows))).select(*clean.columns, "reasons")


def validate_set_targets(sets: DataFrame) -> DataFrame:
    """Every set with the sorted list of rules that its target and effort rating break."""
    rules = {"rep_target": F.col("RepTarget") < 1, "rpe": ~F.col("RPE").between(1, 10)}
    return sets.withColumn("reasons", reasons(rules))


def sleep_entry_rules(parsed: DataFrame) -> dict[str, Column]:
    f = F.col
    durations = [
        "AwakeSleepSeconds", "DeepSleepSeconds", "LightSleepSeconds", "RemSleepSeconds",
        "UnmeasurableSeconds",
    ]
    resp = [
        (f(raw) < 0) | _not_fitting(f(raw), 5, 2) for raw in ("_avg_resp", "_high_resp", "_low_resp")
    ]
    return {
        "calendar_date": f("CalendarDate").isNull(),
        "order": f("SleepEndTimestampGMT") <= f("SleepStartTimestampGMT"),
        "durations": _any_of([f(c) < 0 for c in durations]),
        "respiration": _any_of(resp),
        "type": _too_long(f("SleepWindowConfirmationType"), TYPE_LIMIT),
    }


def validate_sleep_entries(parsed: DataFrame) -> DataFrame:
    """Every parsed sleep entry with the sorted list of rules it breaks."""
    return parsed.withColumn("reasons", reasons(sleep_entry_rules(parsed)))


def valid(validated: DataFrame) -> DataFrame:
    return validated.filter(F.size("reasons") == 0)


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(F.size("reasons") > 0)


# Required columns of each table.
NOT_NULL = (
    ("body_measures", "UserID"), ("body_measures", "Date"),
    ("weigh_ins", "UserID"), ("weigh_ins", "Date"),
    ("programs", "TrainingProgramName"),
    ("workout_sets", "UserID"), ("workout_sets", "TrainingProgramID"), ("workout_sets", "Date"),
    ("workout_sets", "Exercise"), ("workout_sets", "Set"),
    ("sleep_records", "UserID"), ("sleep_records", "CalendarDate"),
)


def check_rules() -> list[tuple[str, str, Column]]:
    """(table, column, passing condition) of every CHECK rule."""
    f = F.col
    rules = [("body_measures", c, f(c) >= 0) for c in ("Waist", "Arm", "Neck", "Chest")]
    rules += [
        ("body_measures", "Week", f("Week") >= 1),
        ("body_measures", "BFP", f("BFP").between(0, 100)),
        ("weigh_ins", "WeighIn", f("WeighIn") >= 0),
        ("weigh_ins", "Week", f("Week") >= 1),
        ("workout_sets", "Set", f("Set") > 0),
        ("workout_sets", "Reps", f("Reps") >= 0),
        ("workout_sets", "RepTarget", f("RepTarget") > 0),
        ("workout_sets", "Weight", f("Weight") >= 0),
        ("workout_sets", "Week", f("Week") >= 1),
        ("workout_sets", "RPE", f("RPE").between(1, 10)),
        ("workout_sets", "ExerciseType", f("ExerciseType").isin(*EXERCISE_TYPES)),
    ]
    rules += [
        ("sleep_records", c, f(c) >= 0)
        for c in (
            "AwakeSleepSeconds", "DeepSleepSeconds", "LightSleepSeconds", "RemSleepSeconds",
            "UnmeasurableSeconds", "AverageRespiration", "HighestRespiration", "LowestRespiration",
        )
    ]
    rules.append(
        ("sleep_records", "SleepEndTimestampGMT", f("SleepEndTimestampGMT") > f("SleepStartTimestampGMT"))
    )
    return rules


def _count_rules(tables: Mapping[str, DataFrame], items) -> list[tuple[str, str, str, int]]:
    """(table, kind, column, violating rows) of every (table, kind, column, violated) item,
    with one aggregate pass per table however many rules it has."""
    out = []
    for table in dict.fromkeys(t for t, _, _, _ in items):
        mine = [(kind, col, bad) for t, kind, col, bad in items if t == table]
        agg = tables[table].agg(*[F.count_if(bad).alias(f"_{i}") for i, (_, _, bad) in enumerate(mine)]).first()
        out += [(table, kind, col, int(agg[i])) for i, (kind, col, _) in enumerate(mine)]
    return out


def _not_null_items(tables: Mapping[str, DataFrame]):
    """The required columns, and those that were added to a table as required."""
    added = [(t, f.name) for t, df in tables.items() for f in df.schema.fields if f.metadata.get("required")]
    return [(t, "not_null", c, F.col(c).isNull()) for t, c in dict.fromkeys([*NOT_NULL, *added])]


def _lost_values(tables: Mapping[str, DataFrame]) -> list[tuple[str, str, str, int]]:
    """Values that became NULL when their column was retyped."""
    return [
        (t, "retype", f.name, f.metadata["lost_values"])
        for t, df in tables.items() for f in df.schema.fields if "lost_values" in f.metadata
    ]


def _check_items():
    return [(t, "check", c, ~F.coalesce(ok, F.lit(True))) for t, c, ok in check_rules()]


def _counts_frame(tables: Mapping[str, DataFrame], items, value: str) -> DataFrame:
    rows = [(t, c, n) for t, _, c, n in _count_rules(tables, items)]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, f"table_name string, column_name string, {value} bigint")


def not_null_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _counts_frame(tables, _not_null_items(tables), "null_rows")


def check_rule_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _counts_frame(tables, _check_items(), "violations")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_ids(rows: DataFrame, key: str) -> DataFrame:
    """`key_value` and `occurrences` of ids that are NULL or occur more than once.

    Ids are first counted in blocks of 64 neighbours, with a bit for each id that occurs: none
    repeats if a block has as many rows as bits. As ids lie close together, this takes a fraction
    of the memory of a count for each. Only ids of the other blocks are then counted one by one.
    """
    ids = rows.select(F.col(key).alias("key_value"), F.shiftright(key, 6).alias("_block"))
    bit = F.expr("shiftleft(1L, cast(key_value & 63 AS int))")
    blocks = ids.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"), F.bit_or(bit).alias("_bits"))
    unsure = blocks.filter(F.col("_block").isNull() | (F.col("_n") > F.bit_count("_bits"))).select(F.col("_block").alias("_unsure"))
    counted = ids.join(lookup(unsure), F.col("_block").eqNullSafe(F.col("_unsure")), "left_semi")
    counts = counted.groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter((F.col("occurrences") > 1) | F.col("key_value").isNull())


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary key values that are NULL or occur more than once, per table."""
    return _union([
        repeated_ids(tables[table], key).select(F.lit(table).alias("table_name"), "key_value", "occurrences")
        for table, (_, key) in WAREHOUSE.items()
    ])


def _row_hash(cols: list[str]) -> Column:
    """64-bit hash of the columns; NULLs are marked so that (NULL, x) and (x, NULL) differ."""
    return F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])


def repeated_fact_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Groups of fact rows equal in every column but the id: smallest id and number of copies.

    Rows are first counted by a hash of all their columns, which shuffles a
    few bytes per row instead of whole rows (comments can be kilobytes).
    Only rows whose hash repeats are then grouped on the columns themselves,
    so a hash collision can never merge different rows.
    """
    frames = []
    for table in ("weigh_ins", "body_measures", "workout_sets", "sleep_records"):
        schema, key = WAREHOUSE[table]
        rest = [c for c in schema.fieldNames() if c != key]
        hashed = tables[table].withColumn("_h", _row_hash(rest))
        repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c")).filter("_c > 1").select("_h")
        groups = (
            hashed.join(repeated, "_h", "left_semi")
            .groupBy("_h", *rest)
            .agg(F.min(key).alias("kept_id"), F.count(F.lit(1)).alias("_n"))
        )
        frames.append(
            groups.filter(F.col("_n") > 1).select(
                F.lit(table).alias("table_name"), "kept_id", (F.col("_n") - 1).alias("copies")
            )
        )
    return _union(frames)


FOREIGN_KEYS = (
    ("weigh_ins", "UserID", "members"),
    ("body_measures", "UserID", "members"),
    ("workout_sets", "UserID", "members"),
    ("workout_sets", "TrainingProgramID", "programs"),
    ("sleep_records", "UserID", "members"),
)


def orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL foreign key values without a parent row, with the number of child rows.

    Child keys are counted first (map-side combined), so only one row per
    distinct value meets the parent in the anti join.
    """
    frames = []
    for child, col, parent in FOREIGN_KEYS:
        pkey = WAREHOUSE[parent][1]
        counts = (
            tables[child].filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        )
        parents = tables[parent].select(F.col(pkey).alias("key_value"))
        frames.append(
            counts.join(parents, "key_value", "left_anti").select(
                F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "key_value", "rows"
            )
        )
    return _union(frames)


def broken_rules(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Every row of a table with `reasons`, the sorted names of the declared rules it breaks.

    Covers the rules of constraint_audit: required columns, ranges and lists, the primary key
    (NULL or repeated) and references to parents in `tables`. Rows are looked up in the repeated ids
    and the missing parents, which are few, so that the table itself is not shuffled.
    """
    key = WAREHOUSE[table][1]
    rows = tables[table]
    repeated = repeated_ids(rows, key).filter("key_value IS NOT NULL").select(F.col("key_value").alias("_repeated"))
    rows = rows.join(lookup(repeated), F.col(key) == F.col("_repeated"), "left")
    broken = {"primary key": [F.col(key).isNull() | F.col("_repeated").isNotNull()]}
    for i, (_, col, parent) in enumerate(fk for fk in FOREIGN_KEYS if fk[0] == table):
        parents = tables[parent].select(F.col(WAREHOUSE[parent][1]).alias(f"_missing{i}"))
        named = tables[table].select(F.col(col).alias(f"_missing{i}")).dropna().distinct()
        missing = lookup(named.join(parents, f"_missing{i}", "left_anti"))
        rows = rows.join(missing, F.col(col) == F.col(f"_missing{i}"), "left")
        broken[f"{col} references {parent}"] = [F.col(f"_missing{i}").isNotNull()]
    for owner, _, name, bad in _not_null_items(tables) + _check_items():
        if owner == table:
            broken.setdefault(name, []).append(bad)
    return rows.select(*tables[table].columns, reasons({name: _any_of(bad) for name, bad in broken.items()}).alias("reasons"))


def constraint_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every declared rule with its kind and number of violating rows, zeros included."""
    spark = next(iter(tables.values())).sparkSession
    # NOT NULL and CHECK rules of a table are counted in the same pass.
    rules = spark.createDataFrame(
        _count_rules(tables, _not_null_items(tables) + _check_items()) + _lost_values(tables),
        "table_name string, kind string, rule string, violations bigint",
    )
    dup = duplicate_keys(tables).groupBy("table_name").agg(F.sum("occurrences").alias("_v"))
    pk_tables = tables[next(iter(tables))].sparkSession.createDataFrame(
        [(t,) for t in WAREHOUSE], "table_name string"
    )
    pk = pk_tables.join(dup, "table_name", "left").select(
        "table_name", F.lit("primary_key").alias("kind"), F.lit("primary key").alias("rule"),
        F.coalesce(F.col("_v"), F.lit(0)).cast("long").alias("violations"),
    )
    orphans = orphan_rows(tables).groupBy("table_name", "column_name").agg(F.sum("rows").alias("_v"))
    fk_rules = tables[next(iter(tables))].sparkSession.createDataFrame(
        [(c, col, f"{col} references {p}") for c, col, p in FOREIGN_KEYS],
        "table_name string, column_name string, rule string",
    )
    fk = fk_rules.join(orphans, ["table_name", "column_name"], "left").select(
        "table_name", F.lit("foreign_key").alias("kind"), "rule",
        F.coalesce(F.col("_v"), F.lit(0)).cast("long").alias("violations"),
    )
    return _union([rules, pk, fk])


def exercise_coverage(
    workout_sets: DataFrame, programs: DataFrame, early: tuple[int, int] = (1, 20),
    late: tuple[int, int] = (21, 40),
) -> DataFrame:
    """Per programme: is every early-week exercise still offered, ignoring case, later on?

    Tokens are the distinct trimmed, lower-cased early exercise names; a token is
    covered when some later exercise text contains it. Most are found as they are, by
    an equi-join. The others meet only later texts that hold their first three
    characters. Both are anti joins: no pairs are emitted and no texts gathered.
    """
    sets = workout_sets.join(programs.select("TrainingProgramID"), "TrainingProgramID", "left_semi")
    early_rows = sets.filter(F.col("Week").between(*early))
    base = early_rows.select("TrainingProgramID").distinct()
    tokens = (
        early_rows.filter(F.col("Exercise").isNotNull())
        .select("TrainingProgramID", F.lower(strip_ws(F.col("Exercise"))).alias("token"))
        .distinct()
    )
    offered = (
        sets.filter(F.col("Week").between(*late) & F.col("Exercise").isNotNull())
        .select("TrainingProgramID", F.lower(F.col("Exercise")).alias("text"))
        .distinct()
    )
    unlike = tokens.join(offered.withColumnRenamed("text", "token"), ["TrainingProgramID", "token"], "left_anti")
    places = F.sequence(F.lit(1), F.length("text") + 1)
    starts = F.flatten(F.transform(places, lambda i: F.transform(
        F.array(*map(F.lit, range(4))), lambda n: F.substring(F.col("text"), i, n))))
    offered = offered.select(
        F.col("TrainingProgramID").alias("_program"), "text", F.explode(F.array_distinct(starts)).alias("_start")
    )
    found = (
        (F.col("TrainingProgramID") == F.col("_program")) & (F.substring("token", 1, 3) == F.col("_start"))
        & F.col("text").contains(F.col("token"))
    )
    missing = unlike.join(offered, found, "left_anti").groupBy("TrainingProgramID").agg(
        F.array_sort(F.collect_list("token")).alias("missing")
    )
    return base.join(missing, "TrainingProgramID", "left").select(
        "TrainingProgramID",
        F.coalesce(F.size("missing") == 0, F.lit(True)).alias("covered"),
        F.coalesce(F.col("missing"), F.array().cast("array<string>")).alias("missing"),
    )
