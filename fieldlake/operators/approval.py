"""Filter submissions by supervisor approval status and propagate approval to repeat rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from fieldlake.model import Sheet
from fieldlake.operators.columns import require_columns
from fieldlake.operators.hierarchy import ROOT_JOIN_KEYS, HOUSEHOLD_JOIN_KEYS
from fieldlake.operators.joins import join_on, shuffled

# Validation status values written by the form server.
APPROVED = "validation_status_approved"
REJECTED = "validation_status_not_approved"
ON_HOLD = "validation_status_on_hold"


def is_approved(sheet: Sheet, blank_passes: Column | bool = False) -> Column:
    """Return whether a cleaned row's own status is approved; never null. Rejected and on-hold rows never pass."""
    return coalesce(col(sheet.status) == APPROVED, lit(blank_passes))


def filter_approved(
    df: DataFrame,
    sheet: Sheet,
    blank_passes: Column | bool = False,
    *,
    status_optional: bool = False,
) -> DataFrame:
    """Keep rows whose own status is approved. With no status column, keep all rows if `status_optional`, else raise."""
    if status_optional and sheet.status not in df.columns:
        return df
    require_columns(df, [sheet.status], "status column")
    return df.where(is_approved(sheet, blank_passes))


def filter_by_approved_roots(df: DataFrame, approved_main: DataFrame) -> DataFrame:
    """Keep rows whose root uuid matches an approved submission, regardless of their own status."""
    return join_on(
        df,
        shuffled(approved_main.select(*ROOT_JOIN_KEYS).distinct()),
        ROOT_JOIN_KEYS,
        "left_semi",
    )


def cascade_approval(
    repeat_df: DataFrame, sheet: Sheet, approved_main: DataFrame
) -> DataFrame:
    """Keep repeat rows that are themselves approved and belong to an approved household submission."""
    household_keys = approved_main.select(*HOUSEHOLD_JOIN_KEYS.values()).distinct()
    return join_on(
        filter_approved(repeat_df, sheet),
        shuffled(household_keys),
        HOUSEHOLD_JOIN_KEYS,
        "left_semi",
    )
