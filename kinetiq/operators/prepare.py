"""Gate, tag and clean decoded sheet rows, and explode comma-separated reps into sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetiq.sources.tables import spread
from kinetiq.functions import WS, first_token, int_token, nan_to_null, rest_tokens, squeeze_ws, strip_ws

SHEET = ("_file", "_sheet_idx")
LINEAGE = ("_file", "_sheet_idx", "_row")
WEIGH_NUMBERS = ("Height", "Weight", "Waist", "Arm", "Neck", "Chest")

# A rep entry that reads as a whole number: an integer, or a decimal with a zero fraction ("8.0").
_WHOLE = r"[+-]?[0-9]+(?:\.0+)?"
REP_PIECE = rf"^{_WHOLE}$"
# Such entries or empty ones, with commas between them.
REPS_CELL = rf"^{WS}*+(?:{_WHOLE}{WS}*+)?+(?:,{WS}*+(?:{_WHOLE}{WS}*+)?+)*+$"


def keep_started_sheets(rows: DataFrame, col: str) -> DataFrame:
    """Drop every row of a sheet whose first row (smallest _row) has a NULL `col`.

    The first row of each sheet is found with an aggregate, then semi-joined back, so
    a huge sheet is never sorted inside one task.
    """
    started = rows.groupBy(*SHEET).agg(
        F.min_by(F.col(col).isNotNull(), F.col("_row")).alias("_started")
    )
    return rows.join(started.filter("_started"), list(SHEET), "left_semi")


def _names(df: DataFrame) -> DataFrame:
    name = squeeze_ws(F.col("User_name"))
    return df.withColumn("User_name", name).withColumns(
        {"FirstName": first_token(F.col("User_name")), "LastName": rest_tokens(F.col("User_name"))}
    )


def clean_weigh_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Weigh-in sheet rows of started sheets with a weight, Week and split names.

    Rows are spread by sheet, of which there are many. The search for each sheet's
    first row and the join with it then find them in place and shuffle nothing more.
    NaN counts as NULL in every number column. `keep` carries extra input
    columns (such as _modified) through to the output.
    """
    r = spread(rows, *SHEET).withColumns({c: nan_to_null(F.col(c)) for c in WEIGH_NUMBERS})
    r = keep_started_sheets(r, "Weight").filter(F.col("Weight").isNotNull())
    r = _names(r).withColumn("Week", int_token(F.col("_sheet"), 1))
    return r.select(
        *LINEAGE, "User_name", "Height", "Date", "Weight", "Waist", "Arm", "Neck", "Chest",
        "FirstName", "LastName", "Week", *keep,
    )


def clean_training_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Training sheet rows of started sheets with a date, Week and split names."""
    r = spread(rows, *SHEET).withColumn("Weight", nan_to_null(F.col("Weight")))
    r = keep_started_sheets(r, "Date").filter(F.col("Date").isNotNull())
    r = _names(r).withColumn("Week", int_token(F.col("_sheet"), 1))
    return r.select(
        *LINEAGE, "User_name", "Training_Program", "Date", "Split", "Exercise",
        "Number_of_Sets", "Weight", "Reps", "FirstName", "LastName", "Week", *keep,
    )


def rep_pieces(reps: Column) -> Column:
    """The comma-separated entries of a reps cell, each stripped of white space."""
    return F.transform(F.split(reps, ","), lambda p: strip_ws(p))


def rep_numbers(reps: Column) -> Column:
    """The entries of a reps cell as whole numbers, NULL where an entry is empty.

    NULL for a cell with any other entry that isn't a whole number, or is too large for a column of
    reps. A cell is checked and tidied as a whole, which is much faster than entry by entry.
    """
    entries = F.split(F.regexp_replace(reps, rf"{WS}+|\.0+", ""), ",")
    fits = F.forall(entries, lambda e: (e == "") | e.try_cast("int").isNotNull())
    return F.when(reps.rlike(REPS_CELL) & (~reps.rlike("[0-9]{10}") | fits), entries.try_cast("array<int>"))


def with_rep_numbers(clean: DataFrame) -> DataFrame:
    """Training rows with `_numbers`, the `rep_numbers` of their Reps, which several steps read."""
    return clean if "_numbers" in clean.columns else clean.withColumn("_numbers", rep_numbers(F.col("Reps")))


def explode_reps(clean: DataFrame) -> DataFrame:
    """One row per performed set, keeping every input column; Reps becomes an int.

    Set is the entry's 1-based position counting empty entries, which give no
    set. A row with any unreadable entry, or NULL reps, gives no sets.
    Number_of_Sets is ignored.
    """
    return explode_listed(list_sets(clean))


def list_sets(clean: DataFrame) -> DataFrame:
    """Rows with at least one set, and `sets`, their (Set, Reps) in a list, in place of Reps.

    Rows are matched and shuffled in this form, as there are several times more sets than rows.
    """
    entry = F.transform("_numbers", lambda n, i: F.struct((i + 1).cast("int").alias("Set"), n.alias("Reps")))
    listed = with_rep_numbers(clean).withColumn("sets", F.filter(entry, lambda s: s["Reps"].isNotNull()))
    return listed.drop("Reps", "_numbers").filter(F.size("sets") > 0)


def explode_listed(rows: DataFrame) -> DataFrame:
    """One row per set of rows that list theirs."""
    return rows.select(*[c for c in rows.columns if c != "sets"], F.inline("sets"))


def with_row_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Sheet rows with `_cells`, their Rep_Target, RPE and Rest_Seconds in `targets`, or NULL."""
    cells = targets.groupBy(*LINEAGE).agg(F.min(F.struct("Rep_Target", "RPE", "Rest_Seconds")).alias("_cells"))
    return rows.join(cells, list(LINEAGE), "left")


def with_set_targets(sets: DataFrame) -> DataFrame:
    """Exploded sets with RepTarget, RPE and RestPeriodSeconds from the `_cells` of their sheet row.

    RPE lists one entry per set, of which only whole numbers count. It is returned as a double, so
    that a number of any size can still be validated.
    """
    piece = F.get(rep_pieces(F.col("_cells.RPE")), F.col("Set") - 1)
    return sets.withColumns({
        "RepTarget": F.col("_cells.Rep_Target"),
        "RPE": F.when(piece.rlike(REP_PIECE), piece.try_cast("double")),
        "RestPeriodSeconds": F.col("_cells.Rest_Seconds"),
    }).drop("_cells")


def explode_sets(clean: DataFrame) -> DataFrame:
    return explode_reps(clean).select(
        *LINEAGE, "Set", "Reps", "User_name", "Training_Program", "Date", "Split",
        "Exercise", "Weight", "Week",
    )
