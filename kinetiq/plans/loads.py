"""Insert-only loads of workbooks and sleep exports into the warehouse.

Every load follows the same shape: clean and key the batch, quarantine the
rows validation rejects, keep the rows whose load key is not yet stored, give
them ids above the table's largest id and append them, dimensions before facts. A rerun on the same input appends nothing,
and a rerun after a stop part way finishes the rest, because every step
compares against what is committed.

With `seq` (the name of a sortable column), the batch is treated as a
sequence of loads in `seq` order, one per distinct value, each against the
tables grown by the loads before it. This is computed in one pass: a name or
key belongs to the first load that contains it. It gives one result however
the sequence is cut into batches, which is what the streaming ingestion
relies on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.operators import keys, matching, prepare, quality
from kinetiq.plans.tables import Warehouse
from kinetiq.sources import exports

LINEAGE = ["_file", "_sheet_idx", "_row"]
WEIGH_KEY = ["UserID", "Date"]
SET_KEY = ["UserID", "TrainingProgramID", "Date"]
SLEEP_KEY = ["UserID", "CalendarDate", "SleepStartTimestampGMT"]
SET_FIELDS = ["Set", "Reps"]
SET_SORT = ["Date", "TrainingSplit", "Exercise", "Set"]

Hook = Callable[[str], None] | None


def _done(hook: Hook, table: str) -> None:
    if hook is not None:
        hook(table)


def _seq_cols(seq: str | None) -> tuple[str, ...]:
    return (seq,) if seq else ()


def _count_batches(per_batch, table: str, rows: DataFrame, seq: str | None) -> None:
    """Rows appended per batch, computed now from rows whose ids are already fixed."""
    if per_batch is not None and seq:
        per_batch[table] = rows.groupBy(seq).count().checkpoint(eager=True)


# -- weigh-in workbooks ------------------------------------------------------
def weigh_batch(sheet_rows: DataFrame, members: DataFrame, seq: str | None = None):
    """Cleaned rows, validation and the facts of each valid row with every matching member."""
    clean = prepare.clean_weigh_rows(sheet_rows, keep=_seq_cols(seq))
    validated = quality.validate_weigh_rows(clean)
    ok = matching.split_body_facts(quality.valid(validated), members, keep=_seq_cols(seq))
    return clean, validated, ok


def quarantine_weigh_rows(wh: Warehouse, validated: DataFrame) -> None:
    rejected = quality.rejected(validated).select(*LINEAGE, "User_name", "Date", "Week", "reasons")
    wh.quarantine("weigh_sheet_rows", rejected)


def new_weigh_facts(ok: DataFrame, stored: DataFrame, seq: str | None = None) -> DataFrame:
    """Valid facts whose (UserID, Date) is not stored, NULL equal to NULL; batch repeats stay."""
    return keys.first_arrivals(keys.not_stored(ok, stored, WEIGH_KEY, range_key="Date"), WEIGH_KEY, seq)


def weigh_workbook_load(
    wh: Warehouse, sheet_rows: DataFrame, seq: str | None = None, hook: Hook = None,
    per_batch: dict[str, DataFrame] | None = None, new_facts: list[DataFrame] | None = None,
) -> dict[str, int]:
    """Load weigh-in sheet rows into members, weigh_ins and body_measures.

    Returns rows appended per table. With `seq` and a `per_batch` dict, it also
    fills per_batch[table] with the rows appended by each batch (`seq`, count). The appended facts,
    which name their sheet rows, are added to `new_facts`.
    """
    clean = prepare.clean_weigh_rows(sheet_rows, keep=_seq_cols(seq)).persist(StorageLevel.MEMORY_AND_DISK)
    cached = [clean]
    try:
        appended = {}
        new_members = keys.build_members(clean, wh.table("members"), seq)
        appended["members"] = wh.append("members", new_members, sort=["UserID"])
        _count_batches(per_batch, "members", new_members, seq)
        _done(hook, "members")

        validated = quality.validate_weigh_rows(clean)
        quarantine_weigh_rows(wh, validated)
        # Validation rules look at one row at a time, so valid rows are
        # filtered before the facts are built; no join back is needed.
        ok = matching.split_body_facts(quality.valid(validated), wh.table("members"), keep=_seq_cols(seq))
        # Read by two key checks (weigh_ins and body_measures), each of which
        # also takes the batch's own keys: keep it instead of rebuilding it.
        ok = ok.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(ok)

        weigh = new_weigh_facts(ok, wh.keys("weigh_ins", WEIGH_KEY), seq)
        weigh = keys.dense_ids(weigh, "WeighInID", None, wh.max_id("weigh_ins"))
        appended["weigh_ins"] = wh.append("weigh_ins", weigh, sort=["Date", "UserID"])
        _count_batches(per_batch, "weigh_ins", weigh, seq)
        _done(hook, "weigh_ins")

        measures = new_weigh_facts(ok, wh.keys("body_measures", WEIGH_KEY), seq)
        measures = keys.dense_ids(measures, "MeasurementID", None, wh.max_id("body_measures"))
        appended["body_measures"] = wh.append("body_measures", measures, sort=["Date", "UserID"])
        _count_batches(per_batch, "body_measures", measures, seq)
        _done(hook, "body_measures")
        if new_facts is not None:
            new_facts += [weigh, measures]
        return appended
    finally:
        for df in cached:
            df.unpersist()


# -- training workbooks ------------------------------------------------------
def training_batch(sheet_rows: DataFrame, members: DataFrame, programs: DataFrame, seq: str | None = None):
    """Cleaned rows, validation and resolved sets of valid rows."""
    clean = prepare.clean_training_rows(sheet_rows, keep=_seq_cols(seq))
    validated = quality.validate_training_rows(clean)
    sets = prepare.explode_reps(quality.valid(validated).drop("reasons"))
    ok = matching.resolve_training_rows(sets, members, programs)
    return clean, validated, ok


def new_set_rows(
    ok: DataFrame, stored: DataFrame, seq: str | None = None, key: Sequence[str] = SET_KEY
) -> DataFrame:
    """Sets that no stored row equals in the columns `key`, NULL equal to NULL; batch repeats stay."""
    days = "Date" if "Date" in key else None
    return keys.first_arrivals(keys.not_stored(ok, stored, list(key), range_key=days), list(key), seq)


def new_listed_sets(rows: DataFrame, stored: DataFrame, seq: str | None, key: Sequence[str]) -> DataFrame:
    """As `new_set_rows`, for rows that still list their sets."""
    of_row, of_set = [c for c in key if c not in SET_FIELDS], [c for c in key if c in SET_FIELDS]
    if not of_set:
        return new_set_rows(rows, stored, seq, key)
    if seq or not of_row:
        sets = new_set_rows(prepare.explode_listed(rows), stored, seq, key)
        return sets.withColumn("sets", F.array(F.struct(*SET_FIELDS))).drop(*SET_FIELDS)
    return keys.items_not_stored(rows, stored, of_row, "sets", of_set, range_key="Date" if "Date" in of_row else None)


def training_workbook_load(
    wh: Warehouse, sheet_rows: DataFrame, members: DataFrame | None = None,
    seq: str | None = None, hook: Hook = None,
) -> dict[str, int]:
    """Load training sheet rows into programs and workout_sets; rows appended per table."""
    return load_sets(wh, sheet_rows, members, seq, hook)[0]


def load_sets(
    wh: Warehouse, sheet_rows: DataFrame, members: DataFrame | None = None, seq: str | None = None,
    hook: Hook = None, *, key: Sequence[str] = SET_KEY, targets: DataFrame | None = None,
) -> tuple[dict[str, int], DataFrame]:
    """Load training sheet rows; returns rows appended per table and the appended sets.

    `members` defaults to the stored members; pass stored plus about-to-be-added
    members to resolve names without loading the weigh-in workbooks first.

    `key` names the workout_sets columns that tell whether a set is stored. By default one stored
    set keeps its whole day from loading again; finer keys let sets added to that day in.
    `targets` fills RepTarget, RPE and RestPeriodSeconds; sets with values out of range there are
    quarantined, one by one.
    """
    clean = prepare.with_rep_numbers(prepare.clean_training_rows(sheet_rows, keep=_seq_cols(seq)))
    # Judged once: read for new programmes, for the quarantine and for the sets.
    validated = quality.validate_training_rows(clean).persist(StorageLevel.MEMORY_AND_DISK)
    cached = [validated]
    try:
        appended = {}
        new_programs = keys.build_programs(validated, wh.table("programs"), seq)
        appended["programs"] = wh.append("programs", new_programs, sort=["TrainingProgramID"])
        _done(hook, "programs")

        wh.quarantine(
            "training_sheet_rows",
            quality.rejected(validated).select(*LINEAGE, "User_name", "Date", "Reps", "Week", "reasons"),
        )
        members = members if members is not None else wh.table("members")
        performed = quality.valid(validated).filter(F.array_max("_numbers").isNotNull())
        ok = matching.resolve_training_rows(performed, members, wh.table("programs"))
        # Named and typed as stored, so that any column can be part of the key.
        ok = ok.select(
            *LINEAGE, "UserID", "TrainingProgramID", "Date", F.col("Split").alias("TrainingSplit"), "Exercise",
            F.col("Weight").try_cast("decimal(6,2)").alias("Weight"), "Week", "_numbers", *_seq_cols(seq),
        )
        # The key check reads the batch twice (its keys, then its rows).
        ok = ok.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(ok)
        # Plain numbers take less room in a shuffle than sets, which only a finer key needs here.
        listed = prepare.list_sets(ok) if set(key).intersection(SET_FIELDS) else ok
        new = new_listed_sets(listed, wh.keys("workout_sets", key), seq, key)
        if targets is not None:
            new = prepare.with_row_targets(new, targets)
        # Brought together by week while there is one row for all sets of an exercise.
        keys.ensure_checkpoint_dir(wh.spark)
        new = wh.gather("workout_sets", new).checkpoint(eager=True)
        new = prepare.explode_listed(new if "sets" in new.columns else prepare.list_sets(new))
        if targets is not None:
            judged = quality.validate_set_targets(prepare.with_set_targets(new))
            wh.quarantine("training_sets", quality.rejected(judged))
            new = quality.valid(judged).withColumn("RPE", F.col("RPE").cast("smallint")).drop("reasons")
        new = keys.ids_in_place(new, "ExerciseID", wh.max_id("workout_sets"))
        rows = new.withColumn("exercise_order", F.lit(1).cast("smallint"))
        appended["workout_sets"] = wh.append("workout_sets", rows, sort=SET_SORT, in_place=True)
        _done(hook, "workout_sets")
        return appended, new
    finally:
        for df in cached:
            df.unpersist()


# -- sleep exports -------------------------------------------------------------
def validated_sleep_entries(sleep_exports: DataFrame, seq: str | None = None) -> DataFrame:
    """Parsed confirmed entries with the rules they break."""
    keep = _seq_cols(seq)
    entries = matching.confirmed_sleep(exports.read_sleep_exports(sleep_exports, keep=keep))
    return quality.validate_sleep_entries(exports.parse_sleep_fields(entries, keep=keep))


def sleep_batch(
    sleep_exports: DataFrame, profile_exports: DataFrame, members: DataFrame, seq: str | None = None
):
    """Parsed confirmed entries, their validation and the valid ones matched to members."""
    validated = validated_sleep_entries(sleep_exports, seq)
    matched = matching.match_sleep_members(
        quality.valid(validated), exports.read_profiles(profile_exports), members
    )
    return validated, matched


def quarantine_sleep_entries(wh: Warehouse, validated: DataFrame) -> None:
    rejected = quality.rejected(validated).select("export_id", "entry_pos", "CalendarDate", "reasons")
    wh.quarantine("sleep_entries", rejected)


def new_sleep_rows(matched: DataFrame, stored: DataFrame, seq: str | None = None) -> DataFrame:
    return keys.first_arrivals(keys.not_stored(matched, stored, SLEEP_KEY, range_key="CalendarDate"), SLEEP_KEY, seq)


def sleep_export_load(
    wh: Warehouse, sleep_exports: DataFrame, profile_exports: DataFrame,
    members: DataFrame | None = None, seq: str | None = None, hook: Hook = None,
    new_facts: list[DataFrame] | None = None,
) -> DataFrame:
    """Append new sleep windows of matched members; returns the appended rows.

    With their export and position in it, these rows are added to `new_facts` as well.
    """
    members = members if members is not None else wh.table("members")
    # Parsed once: read by the quarantine write and twice by the key check.
    validated = validated_sleep_entries(sleep_exports, seq).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        matched = matching.match_sleep_members(
            quality.valid(validated), exports.read_profiles(profile_exports), members
        )
        quarantine_sleep_entries(wh, validated)
        new = new_sleep_rows(matched, wh.keys("sleep_records", SLEEP_KEY), seq)
        before = wh.max_id("sleep_records")
        new = keys.dense_ids(new, "SleepID", None, before)
        rows = wh.append("sleep_records", new, sort=["CalendarDate", "UserID"])
        _done(hook, "sleep_records")
        if new_facts is not None:
            new_facts.append(new)
    finally:
        validated.unpersist()
    return wh.table("sleep_records").where(F.col("SleepID").between(before + 1, before + rows))


# -- whole-warehouse runs --------------------------------------------------------
def load_all(
    wh: Warehouse, weigh_rows: DataFrame, training_rows: DataFrame,
    sleep_exports: DataFrame, profile_exports: DataFrame,
) -> dict[str, int]:
    """Weigh-in load, then training load, then sleep load, each on the grown tables."""
    appended = weigh_workbook_load(wh, weigh_rows)
    appended.update(training_workbook_load(wh, training_rows))
    before = wh.table("sleep_records").count()
    sleep_export_load(wh, sleep_exports, profile_exports)
    appended["sleep_records"] = wh.table("sleep_records").count() - before
    return appended
