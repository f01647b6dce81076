"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

`folder` holds the warehouse tables and raw feeds as `<name>.parquet`. Jobs
that only read return a lazy DataFrame. Jobs that load or rewrite tables work
on a new warehouse under the session's checkpoint folder, run eagerly and
return their report, which is small and already computed. Tables are imported
from `folder` when a job first uses them; `folder` is never written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetiq.operators import body as body_ops
from kinetiq.operators import exercises, keys, matching, prepare, quality, reports, trends, units
from kinetiq.operators import sleep as sleep_ops
from kinetiq.plans import loads, maintenance, merging, overview, reconciliation, upserts
from kinetiq.plans.views import MetricViews, register_metric_views as _register
from kinetiq.plans.tables import Warehouse
from kinetiq.schemas import WAREHOUSE, WEIGH_SHEET_ROWS
from kinetiq.sources import TableSet, exports

BODY_SLICE_WEEK = 30
TRAINING_SLICE_WEEK = 30
TRAINING_SLICE_EXERCISE = "Back Squat"
INACTIVE_WEEKS = (30, 40)


def _t(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(spark, folder)


def _views(spark: SparkSession, folder: str) -> MetricViews:
    t = _t(spark, folder)
    return MetricViews({name: getattr(t, name) for name in WAREHOUSE})


def scratch_warehouse(spark: SparkSession, folder: str | None, label: str) -> Warehouse:
    """A new warehouse under the checkpoint folder, seeded from `folder` when given."""
    root = f"{keys.ensure_checkpoint_dir(spark)}/kinetiq-{label}-{uuid.uuid4().hex[:12]}"
    return Warehouse(spark, root, seed=folder)


# -- metric views ----------------------------------------------------------------
def weekly_weight(spark, folder):
    """Mean weigh-in per member and programme week, with name and height."""
    return _views(spark, folder).weekly_weight()


def weekly_measurements(spark, folder):
    """Mean chest, waist, neck, arm and body-fat fraction per member and week."""
    return _views(spark, folder).weekly_measurements()


def weekly_body(spark, folder):
    """Member weeks with both weigh-in and tape means, side by side."""
    return _views(spark, folder).weekly_body()


def body_metrics(spark, folder):
    """Weekly BMI, FFMI, lean and fat mass, waist-to-height and weight change per member."""
    return _views(spark, folder).body_metrics()


def body_week_slice(spark, folder):
    """Body metrics of one week; changes still compare with each member's previous week."""
    return body_ops.body_week_slice(_views(spark, folder).body_metrics(), BODY_SLICE_WEEK)


def one_rm_fraction(spark, folder):
    """Share of the one-rep maximum for every distinct rep count stored."""
    from kinetiq.operators.training import one_rm_fraction as op

    return op(_t(spark, folder).workout_sets)


def training_sets(spark, folder):
    """Every stored set of a known member and programme, with both names."""
    return _views(spark, folder).training_sets()


def rep_averages(spark, folder):
    """Highest set number and mean reps per member, day, programme, split, exercise and load."""
    return _views(spark, folder).rep_averages()


def training_metrics(spark, folder):
    """Projected 1RM, effective volume, load per rep and intensity per exercise and load."""
    return _views(spark, folder).training_metrics()


def training_week_slice(spark, folder):
    """Training metrics of one week for one exercise name, compared exactly."""
    from kinetiq.operators.training import training_week_slice as op

    return op(_views(spark, folder).training_metrics(), TRAINING_SLICE_WEEK, TRAINING_SLICE_EXERCISE)


def sleep_nights(spark, folder):
    """Nights of known members with REM defaulted to 0 and total hours."""
    return _views(spark, folder).sleep_nights()


def sleep_scores(spark, folder):
    """Stage shares and the six banded scores of every night."""
    return _views(spark, folder).sleep_scores()


def sleep_metrics(spark, folder):
    """Stage score, overall 25-100 score and rating of every night."""
    return _views(spark, folder).sleep_metrics()


def weekly_sleep(spark, folder):
    """Mean overall sleep score and rating per member and programme week."""
    return _views(spark, folder).weekly_sleep()


def member_week_overview(spark, folder):
    """One weekly coaching row per member: body, training volume and sleep."""
    v = _views(spark, folder)
    return reports.member_week_overview(v.body_metrics(), v.training_metrics(), v.weekly_sleep())


def training_load_trend(spark, folder):
    """Weekly training volume and intensity per member and the change in volume."""
    return trends.training_load_trend(_views(spark, folder).training_metrics())


def sleep_consistency(spark, folder):
    """Per member-week: nights, mean and spread of hours, spread of bedtime."""
    return trends.sleep_consistency(_views(spark, folder).sleep_nights(), _t(spark, folder).weigh_ins)


def body_cards(spark, folder):
    """Display cards (metric, text value) of body metrics for every member and week."""
    return reports.body_cards(_views(spark, folder).body_metrics())


def training_cards(spark, folder):
    """Display cards of the first training row per member, week and exercise."""
    return reports.training_cards(_views(spark, folder).training_metrics())


def sleep_cards(spark, folder):
    """Display card of weekly sleep score and rating per member and week."""
    return reports.sleep_cards(_views(spark, folder).weekly_sleep())


def week_options(spark, folder):
    """Weeks a user can pick on the body, training and sleep pages."""
    v = _views(spark, folder)
    return reports.week_options(v.body_metrics(), v.training_metrics(), v.weekly_sleep())


def exercise_options(spark, folder):
    """Exercises a user can pick within each training week."""
    return reports.exercise_options(_views(spark, folder).training_metrics())


# -- preparing raw feeds -----------------------------------------------------------
def clean_weigh_rows(spark, folder):
    """Weigh-in sheet rows of started sheets with a weight, week and split names."""
    return prepare.clean_weigh_rows(_t(spark, folder).weigh_sheet_rows)


def clean_training_rows(spark, folder):
    """Training sheet rows of started sheets with a date, week and split names."""
    return prepare.clean_training_rows(_t(spark, folder).training_sheet_rows)


def correct_units(spark, folder):
    """Convert weigh-in cells typed in pounds, metres or inches; the converted cells.

    The converted rows are stored in the layout of the sheets, for the weigh-in load to read.
    """
    clean = prepare.clean_weigh_rows(_t(spark, folder).weigh_sheet_rows, keep=("_sheet", "_modified"))
    wh = scratch_warehouse(spark, None, "units")
    rows = units.convert_units(clean).select(*WEIGH_SHEET_ROWS.fieldNames(), "conversions")
    return wh.store("weigh_sheet_rows", rows).select("_file", "_sheet_idx", "_row", F.inline("conversions"))


def build_members(spark, folder):
    """People in the weigh-in sheets not yet stored, with new stable ids."""
    t = _t(spark, folder)
    return keys.build_members(prepare.clean_weigh_rows(t.weigh_sheet_rows), t.members)


def build_programs(spark, folder):
    """Programme names in the training sheets not yet stored, with new ids."""
    t = _t(spark, folder)
    return keys.build_programs(prepare.clean_training_rows(t.training_sheet_rows), t.programs)


def body_fat(spark, folder):
    """Body-fat fraction of every cleaned weigh-in row."""
    clean = prepare.clean_weigh_rows(_t(spark, folder).weigh_sheet_rows)
    return clean.select(
        "_file", "_sheet_idx", "_row",
        body_ops.body_fat_expr(F.col("Waist"), F.col("Neck"), F.col("Height")).alias("BFP"),
    )


def members_with_new(t: TableSet) -> DataFrame:
    """Stored members plus those the weigh-in sheets would add."""
    return matching.all_members(t.members, keys.build_members(prepare.clean_weigh_rows(t.weigh_sheet_rows), t.members))


def programs_with_new(t: TableSet) -> DataFrame:
    new = keys.build_programs(prepare.clean_training_rows(t.training_sheet_rows), t.programs)
    return t.programs.unionByName(new)


def split_body_facts(spark, folder):
    """Weigh-in and measurement facts of every cleaned row and matching member."""
    t = _t(spark, folder)
    return matching.split_body_facts(prepare.clean_weigh_rows(t.weigh_sheet_rows), members_with_new(t))


def explode_sets(spark, folder):
    """One row per performed set from the comma-separated reps of each sheet row."""
    return prepare.explode_sets(prepare.clean_training_rows(_t(spark, folder).training_sheet_rows))


def resolve_training_rows(spark, folder):
    """Member and programme ids of every exploded set."""
    t = _t(spark, folder)
    sets = prepare.explode_reps(prepare.clean_training_rows(t.training_sheet_rows))
    return matching.resolve_training_rows(sets, members_with_new(t), programs_with_new(t)).select(
        "_file", "_sheet_idx", "_row", "Set", "UserID", "TrainingProgramID"
    )


# -- wearable exports --------------------------------------------------------------
def read_sleep_exports(spark, folder):
    """One typed row per sleep window of every wearable export."""
    return exports.read_sleep_exports(_t(spark, folder).sleep_exports)


def read_ragged_json(spark, folder):
    """Every key of every export's entries, none named beforehand: a table with a column per key, unpivoted."""
    wh = scratch_warehouse(spark, None, "ragged")
    return exports.unpivot_ragged(wh.store("sleep_entries", exports.read_ragged_json(_t(spark, folder).sleep_exports)))


def read_profiles(spark, folder):
    """First and last name of every export's profile, text as written."""
    return exports.read_profiles(_t(spark, folder).profile_exports)


def confirmed_sleep_entries(spark, folder):
    """Sleep windows confirmed as enhanced or automatic."""
    entries = exports.read_sleep_exports(_t(spark, folder).sleep_exports)
    return matching.confirmed_sleep(entries).select("export_id", "entry_pos")


def match_sleep_members(spark, folder):
    """Members matched to each confirmed window through its profile name."""
    t = _t(spark, folder)
    entries = matching.confirmed_sleep(exports.read_sleep_exports(t.sleep_exports))
    return matching.match_sleep_members(
        entries, exports.read_profiles(t.profile_exports), members_with_new(t)
    ).select("export_id", "entry_pos", "UserID")


# -- validation and rules ------------------------------------------------------------
def _quarantined(spark, folder, name, validated, cols):
    wh = scratch_warehouse(spark, None, "quarantine")
    wh.quarantine(name, quality.rejected(validated).select(*cols, "reasons"))
    return validated.select(*cols, "reasons")


def validate_weigh_sheet_rows(spark, folder):
    """Reasons each cleaned weigh-in row is rejected; rejects are quarantined."""
    validated = quality.validate_weigh_rows(prepare.clean_weigh_rows(_t(spark, folder).weigh_sheet_rows))
    return _quarantined(spark, folder, "weigh_sheet_rows", validated, ["_file", "_sheet_idx", "_row"])


def validate_training_sheet_rows(spark, folder):
    """Reasons each cleaned training row is rejected; rejects are quarantined."""
    validated = quality.validate_training_rows(
        prepare.clean_training_rows(_t(spark, folder).training_sheet_rows)
    )
    return _quarantined(spark, folder, "training_sheet_rows", validated, ["_file", "_sheet_idx", "_row"])


def validate_sleep_entries(spark, folder):
    """Reasons each confirmed sleep window is rejected; rejects are quarantined."""
    entries = matching.confirmed_sleep(exports.read_sleep_exports(_t(spark, folder).sleep_exports))
    validated = quality.validate_sleep_entries(exports.parse_sleep_fields(entries))
    return _quarantined(spark, folder, "sleep_entries", validated, ["export_id", "entry_pos"])


def _warehouse_tables(spark, folder):
    t = _t(spark, folder)
    return {name: getattr(t, name) for name in WAREHOUSE}


def not_null_violations(spark, folder):
    """NULL count of every required column."""
    return quality.not_null_violations(_warehouse_tables(spark, folder))


def check_rule_violations(spark, folder):
    """Rows breaking each range or list rule."""
    return quality.check_rule_violations(_warehouse_tables(spark, folder))


def duplicate_keys(spark, folder):
    """Primary key values that are NULL or repeated."""
    return quality.duplicate_keys(_warehouse_tables(spark, folder))


def repeated_fact_rows(spark, folder):
    """Fact rows stored more than once apart from their id."""
    return quality.repeated_fact_rows(_warehouse_tables(spark, folder))


def orphan_rows(spark, folder):
    """Fact rows whose member or programme id has no parent."""
    return quality.orphan_rows(_warehouse_tables(spark, folder))


def constraint_audit(spark, folder):
    """Every declared rule with its kind and number of violations."""
    return quality.constraint_audit(_warehouse_tables(spark, folder))


def exercise_coverage(spark, folder):
    """Per programme, early-week exercises no longer found in later weeks."""
    t = _t(spark, folder)
    return quality.exercise_coverage(t.workout_sets, t.programs)


def exercise_catalog(spark, folder):
    """Build the exercises table: usual spelling and type of every exercise in the sets."""
    wh = scratch_warehouse(spark, folder, "exercises")
    catalog = exercises.exercise_catalog(wh.table("workout_sets"))
    return wh.store("exercises", catalog)


def personal_records(spark, folder):
    """Days on which members beat their best projected one-rep maximum on an exercise."""
    return trends.personal_records(_views(spark, folder).rep_averages())


def strength_ranking(spark, folder):
    """Members ranked on each exercise by their best lift relative to their body weight at the time."""
    return trends.strength_ranking(personal_records(spark, folder), _t(spark, folder).weigh_ins)


def daily_weight_curve(spark, folder):
    """Every member's weight on each day from the first weigh-in to the last, with its 7-day mean."""
    t = _t(spark, folder)
    return trends.daily_weight_curve(t.weigh_ins, t.members)


def program_outcomes(spark, folder):
    """Mean change in weight, lean mass and body fat of each programme's members."""
    t = _t(spark, folder)
    return trends.program_outcomes(t.programs, t.workout_sets, _views(spark, folder).body_metrics())


def sleep_effect_on_training(spark, folder):
    """Training volume after good and bad nights, relative to each member's mean session."""
    views = _views(spark, folder)
    return trends.sleep_effect_on_training(views.rep_averages(), views.sleep_metrics())


def local_sleep_times(spark, folder):
    """Confirmed sleep windows in the wearer's local time, checked against the calendar date."""
    t = _t(spark, folder)
    entries = exports.parse_sleep_fields(matching.confirmed_sleep(exports.read_sleep_exports(t.sleep_exports)))
    return sleep_ops.local_sleep_times(entries, t.export_zones)


# -- new rows of a batch ---------------------------------------------------------------
def new_weigh_ins(spark, folder):
    """Valid weigh-in facts of the sheets whose member and date are not stored."""
    t = _t(spark, folder)
    _, _, ok = loads.weigh_batch(t.weigh_sheet_rows, members_with_new(t))
    return loads.new_weigh_facts(ok, t.weigh_ins).select(
        "_file", "_sheet_idx", "_row", "UserID", "Date", "WeighIn", "Week"
    )


def new_sets(spark, folder):
    """Valid sets of the sheets whose member, programme and day are not stored."""
    t = _t(spark, folder)
    _, _, ok = loads.training_batch(t.training_sheet_rows, members_with_new(t), programs_with_new(t))
    return loads.new_set_rows(ok, t.workout_sets).select(
        "_file", "_sheet_idx", "_row", "Set", "UserID", "TrainingProgramID"
    )


def new_sleep_nights(spark, folder):
    """Valid matched windows whose member, date and start are not stored."""
    t = _t(spark, folder)
    _, matched = loads.sleep_batch(t.sleep_exports, t.profile_exports, members_with_new(t))
    return loads.new_sleep_rows(matched, t.sleep_records).select("export_id", "entry_pos", "UserID")


# -- loads ---------------------------------------------------------------------------
def _report(spark, appended: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(appended.items()), "table_name string, rows_appended bigint")


def _stats(spark, wh: Warehouse, names) -> DataFrame:
    return spark.createDataFrame(wh.stats(names), "table_name string, rows bigint, min_id bigint, max_id bigint")


def weigh_workbook_load(spark, folder):
    """Load the weigh-in sheets into members, weigh_ins and body_measures; rows appended."""
    t = _t(spark, folder)
    wh = scratch_warehouse(spark, folder, "weigh-load")
    return _report(spark, loads.weigh_workbook_load(wh, t.weigh_sheet_rows))


def training_workbook_load(spark, folder):
    """Load the training sheets into programs and workout_sets; rows appended."""
    t = _t(spark, folder)
    wh = scratch_warehouse(spark, folder, "training-load")
    appended = loads.training_workbook_load(wh, t.training_sheet_rows, members=members_with_new(t))
    return _report(spark, appended)


def sleep_export_load(spark, folder):
    """Load the sleep exports into sleep_records; the appended rows."""
    t = _t(spark, folder)
    wh = scratch_warehouse(spark, folder, "sleep-load")
    return loads.sleep_export_load(wh, t.sleep_exports, t.profile_exports, members=members_with_new(t))


def late_set_load(spark, folder):
    """Load training sets added to loaded days, told apart by exercise and set; the appended sets."""
    t = _t(spark, folder)
    wh = scratch_warehouse(spark, folder, "late-sets")
    _, sets = loads.load_sets(wh, t.training_sheet_rows, members_with_new(t), key=[*loads.SET_KEY, "Exercise", "Set"])
    return sets.select(*loads.LINEAGE, "Set", "UserID", "TrainingProgramID")


def training_detail_load(spark, folder):
    """Load the training sheets with rep targets, effort ratings and rest; the appended sets."""
    t = _t(spark, folder)
    wh = scratch_warehouse(spark, folder, "training-details")
    _, sets = loads.load_sets(wh, t.training_sheet_rows, members_with_new(t), targets=t.training_sheet_targets)
    return sets.select(
        *loads.LINEAGE, "Set", "UserID", "TrainingProgramID", "RepTarget", "RPE", "RestPeriodSeconds"
    )


def weigh_workbook_upsert(spark, folder):
    """Insert new member days and correct stored weights and tape values from the newest file."""
    wh = scratch_warehouse(spark, folder, "weigh-upsert")
    done = upserts.weigh_workbook_upsert(wh, _t(spark, folder).weigh_sheet_rows)
    return done.select(
        "UserID", "Date", "Week", "WeighIn", "Waist", "Arm", "Neck", "Chest", "BFP", "weigh_action", "measure_action"
    )


def sleep_export_upsert(spark, folder):
    """Insert new nights and correct stored ones that a wearable sent again; one row per night."""
    t = _t(spark, folder)
    wh = scratch_warehouse(spark, folder, "sleep-upsert")
    return upserts.sleep_export_upsert(wh, t.sleep_exports, t.profile_exports, members=members_with_new(t))


def load_reconciliation(spark, folder):
    """Load all three feeds and account for every raw row: loaded, stored before, or lost, and where."""
    t = _t(spark, folder)
    wh = scratch_warehouse(spark, folder, "reconciliation")
    return reconciliation.load_with_account(wh, t.weigh_sheet_rows, t.training_sheet_rows, t.sleep_exports, t.profile_exports)


def overview_refresh(spark, folder):
    """Upsert the feeds and bring the stored weekly overviews up to date; the member weeks that changed."""
    t = _t(spark, folder)
    wh = scratch_warehouse(spark, folder, "overview")
    overview.store_overview(wh)
    changes = overview.upsert_and_refresh(wh, t.weigh_sheet_rows, t.training_sheet_rows, t.sleep_exports, t.profile_exports)
    return changes.select(
        "UserID", "Week", "action", "AverageWeight", "Average_Weight_Loss", "total_evs", "sessions", "AvgSleepScore"
    )


def full_reload(spark, folder):
    """Rebuild all six tables from the raw feeds alone, ids from 1; final counts and ids."""
    t = _t(spark, folder)
    wh = scratch_warehouse(spark, None, "full-reload")
    for name in WAREHOUSE:
        wh.clear(name)
    loads.load_all(wh, t.weigh_sheet_rows, t.training_sheet_rows, t.sleep_exports, t.profile_exports)
    return _stats(spark, wh, WAREHOUSE)


def reload_body_facts(spark, folder):
    """Empty and reload weigh_ins and body_measures, ids from 1; final counts and ids."""
    t = _t(spark, folder)
    wh = scratch_warehouse(spark, folder, "reload-body")
    for name in ("weigh_ins", "body_measures"):
        wh.clear(name)
    loads.weigh_workbook_load(wh, t.weigh_sheet_rows)
    return _stats(spark, wh, ("weigh_ins", "body_measures"))


def weekly_refresh(spark, folder):
    """The weekly run: all three loads, then the metric views; appended and final rows."""
    t = _t(spark, folder)
    wh = scratch_warehouse(spark, folder, "weekly-refresh")
    before = {name: wh.table(name).count() for name in WAREHOUSE}
    appended = loads.load_all(wh, t.weigh_sheet_rows, t.training_sheet_rows, t.sleep_exports, t.profile_exports)
    register_warehouse_views(spark, wh)
    rows = [(n, int(appended.get(n, 0)), before[n] + int(appended.get(n, 0))) for n in WAREHOUSE]
    return spark.createDataFrame(rows, "table_name string, rows_appended bigint, rows_after bigint")


def workbook_sequence(rows: DataFrame) -> DataFrame:
    """Tag sheet rows with `_seq`: their workbook's arrival (first _modified, then _file)."""
    arrival = rows.groupBy("_file").agg(F.min("_modified").alias("_arrived"))
    return rows.join(arrival, "_file").withColumn("_seq", F.struct("_arrived", "_file")).drop("_arrived")


def incremental_load_sequence(spark, folder):
    """Weigh-in workbooks loaded one by one in upload order; rows appended per file."""
    t = _t(spark, folder)
    wh = scratch_warehouse(spark, folder, "sequence")
    rows = workbook_sequence(t.weigh_sheet_rows)
    per: dict[str, DataFrame] = {}
    loads.weigh_workbook_load(wh, rows, seq="_seq", per_batch=per)
    out = rows.select("_file").distinct()
    for table in ("members", "weigh_ins", "body_measures"):
        counts = per[table].select(F.col("_seq._file").alias("_file"), F.col("count").alias(f"{table}_appended"))
        out = out.join(counts, "_file", "left")
    return out.select(
        "_file", *[F.coalesce(F.col(f"{t}_appended"), F.lit(0)).cast("long").alias(f"{t}_appended")
                   for t in ("members", "weigh_ins", "body_measures")]
    )


class LoadInterrupted(RuntimeError):
    """Raised to stop a load between two table appends."""


def resume_interrupted_load(spark, folder):
    """A weigh-in load stopped after its weigh_ins append, then run again to completion."""
    t = _t(spark, folder)
    wh = scratch_warehouse(spark, folder, "resume")

    def stop_after_weigh_ins(table: str) -> None:
        if table == "weigh_ins":
            raise LoadInterrupted(table)

    try:
        loads.weigh_workbook_load(wh, t.weigh_sheet_rows, hook=stop_after_weigh_ins)
    except LoadInterrupted:
        pass
    loads.weigh_workbook_load(wh, t.weigh_sheet_rows)
    rows = [(name, wh.table(name).count()) for name in ("members", "weigh_ins", "body_measures")]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# -- table maintenance ------------------------------------------------------------------
def cascade_delete_member(spark, folder):
    """Delete members without weigh-ins in weeks 30-40 and all their facts."""
    wh = scratch_warehouse(spark, folder, "cascade")
    doomed = maintenance.inactive_members(wh.table("members"), wh.table("weigh_ins"), INACTIVE_WEEKS)
    result = maintenance.cascade_delete_members(wh, doomed)
    return spark.createDataFrame(result, "table_name string, rows_deleted bigint, rows_left bigint")


def enforce_warehouse_rules(spark, folder):
    """Move every stored row that breaks a declared rule into quarantine; the rows moved."""
    return maintenance.enforce_rules(scratch_warehouse(spark, folder, "enforce"))


def merge_duplicates(spark, folder):
    """Load the workbooks, then merge members and programmes stored under several spellings; the ids removed."""
    t = _t(spark, folder)
    wh = scratch_warehouse(spark, folder, "merge")
    loads.weigh_workbook_load(wh, t.weigh_sheet_rows)
    loads.training_workbook_load(wh, t.training_sheet_rows)
    return merging.merge_duplicates(wh)


def restrict_delete_program(spark, folder):
    """Delete programmes unused in weeks 30-40 unless any set still uses them."""
    wh = scratch_warehouse(spark, folder, "restrict")
    candidates = maintenance.unused_programs(wh.table("programs"), wh.table("workout_sets"), INACTIVE_WEEKS)
    return maintenance.restrict_delete_programs(wh, candidates)


def register_warehouse_views(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Register the metric views over a warehouse; they show every change at once."""
    return _register(spark, {name: wh.name(name) for name in WAREHOUSE})


def register_metric_views(spark, folder):
    """Register the eleven metric views for SQL; each view's row count."""
    names = _register(spark, {name: f"parquet.`{folder.replace('`', '``')}/{name}.parquet`" for name in WAREHOUSE})
    counts = [(n, spark.table(n).count()) for n in names]
    return spark.createDataFrame(counts, "view_name string, rows bigint")

