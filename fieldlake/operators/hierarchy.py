"""Joins between submissions and their repeat rows. Rows match only within an export, and null keys never match."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from fieldlake.functions.keys import open_ended_id, root_id, format_key_part
from fieldlake.model import Sheet
from fieldlake.operators.joins import (
    JoinKeys,
    first_in_file,
    join_on,
    last_in_file,
    join_aggregates,
    shuffled,
    union_all,
)
from fieldlake.operators.ranking import aggregate_with_examples
from fieldlake.operators.reuse import shared

# Join keys from a repeat row to the household it was submitted with, and to all rows of the same submission.
HOUSEHOLD_JOIN_KEYS = {"export_id": "export_id", "_submission__uuid": "_uuid"}
ROOT_JOIN_KEYS = ("export_id", "root_uuid")

# Operators that correct a column in place preserve the raw exported value under this prefix.
RAW_VALUE_PREFIX = "_as_sent_"

_SUBMISSION_ROOT_COLUMN = "_submission_meta_rootuuid"


def with_root(main: DataFrame) -> DataFrame:
    """Add `root_uuid`, the submission ID that is stable across edits, to a main sheet."""
    return main.withColumn("root_uuid", root_id("meta_rootuuid", "_uuid"))


def with_household_root(
    repeat: DataFrame, main: DataFrame, *, trust_own: bool = True
) -> DataFrame:
    """Add the last matching household's `root_uuid` to repeat rows. With `trust_own`, prefer a row's own value."""
    linked_df = join_aggregates(
        repeat, shuffled(main), HOUSEHOLD_JOIN_KEYS, root_uuid=last_in_file("root_uuid")
    )
    return prefer_own_root(linked_df) if trust_own else linked_df


def prefer_own_root(linked_df: DataFrame) -> DataFrame:
    """Override the household's `root_uuid` with the repeat row's own root UUID, where present."""
    if _SUBMISSION_ROOT_COLUMN in linked_df.columns:
        return linked_df.withColumn(
            "root_uuid", coalesce(_SUBMISSION_ROOT_COLUMN, "root_uuid")
        )
    return linked_df


def repair_parent_code(df: DataFrame, parents: DataFrame, sheet: Sheet) -> DataFrame:
    """Replace a manually entered parent code with the code of the parent the row is nested under in the form.

    Rows without such a parent keep the entered code. Adds `_structural_code`, which is null for those rows.
    """
    entered = sheet.parent_code
    code = sheet.parent.code
    join_keys = {"export_id": "export_id", "_parent_index": "_index"}
    parents_with_code = shuffled(parents.where(isnotnull(code)))
    linked_df = join_aggregates(
        df, parents_with_code, join_keys, _structural_code=last_in_file(code)
    )
    return linked_df.withColumns(
        {
            RAW_VALUE_PREFIX + entered: col(entered),
            entered: coalesce("_structural_code", entered),
        }
    )


def summarize_repairs(
    repaired_df: DataFrame, sheet: Sheet, max_examples: int = 5
) -> DataFrame:
    """Return `row_count`, counts of blank, different and unlinked parent codes, and example repairs per export."""
    entered = col(RAW_VALUE_PREFIX + sheet.parent_code)
    structural = col("_structural_code")
    message = concat(
        format_key_part("root_uuid"),
        lit(" | "),
        format_key_part(entered),
        lit(" -> "),
        structural,
    )
    counts = {
        "row_count": F.count("*"),
        "blank_count": count_if(entered.isNull() & structural.isNotNull()),
        "different_count": count_if(entered != structural),
        "unlinked_count": count_if(structural.isNull()),
    }
    per_repair = repaired_df.groupBy(
        "export_id", when(~entered.eqNullSafe(structural), message).alias("repair")
    ).agg(*(count.alias(name) for name, count in counts.items()))
    totals = [F.sum(name).alias(name) for name in counts]
    return aggregate_with_examples(
        per_repair,
        ["export_id"],
        totals,
        value="repair",
        limit=max_examples,
        separator="; ",
    )


def has_root_column(repeat: DataFrame, sheet: Sheet) -> bool:
    """Return whether the sheet allows repeat rows to supply their own root UUID and that column exists."""
    return sheet.own_root and _SUBMISSION_ROOT_COLUMN in repeat.columns


def build_main_lookup(
    main: DataFrame, with_roots: bool, **aggregates: Column
) -> DataFrame:
    """Build the lookup for `link_to_main`, keyed by export and `_name`: every UUID and, optionally, every root UUID."""
    approved = F.max("_approved")
    last_root = last_in_file("root_uuid")
    aggregates = [
        value.alias(name)
        for name, value in {"_approved": approved, **aggregates}.items()
    ]
    roots = shared(
        main.where("root_uuid IS NOT NULL").groupBy(*ROOT_JOIN_KEYS).agg(*aggregates)
    )
    uuids = main.groupBy("export_id", "_uuid").agg(
        last_root.alias("root_uuid"), approved.alias("_matched")
    )
    joined_df = join_on(uuids, shuffled(roots), ROOT_JOIN_KEYS)
    lookup_df = joined_df.withColumn("_name", concat(lit("uuid "), "_uuid")).drop(
        "_uuid"
    )
    if with_roots:
        return lookup_df.unionByName(
            roots.selectExpr(
                "*", "_approved AS _matched", "concat('root ', root_uuid) AS _name"
            )
        )
    return lookup_df


def link_to_main(
    repeat: DataFrame, sheet: Sheet, parents: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Add `root_uuid` to cleaned repeat rows and repair their parent code if the sheet requires it.

    Also adds the aggregates of the main rows with that root, `_approved` (any of them is approved) and `_matched`
    (a directly referenced main row is approved). The join key is the row's root UUID, falling back to its UUID.
    `build_main_lookup` resolves both key types on the narrow main rows, once for all repeats, so the wide repeat
    rows are joined only once.
    """
    if sheet.repairs_parent_code:
        repeat = repair_parent_code(repeat, parents, sheet)
    key = concat(lit("uuid "), sheet.uuid)
    own_root = lit(None)
    if has_root_column(repeat, sheet):
        key = coalesce(concat(lit("root "), _SUBMISSION_ROOT_COLUMN), key)
        own_root = col(_SUBMISSION_ROOT_COLUMN)
    linked_df = join_on(
        repeat.withColumn("_name", key),
        shuffled(lookup_df),
        ["export_id", "_name"],
        "left",
    )
    return linked_df.withColumn("root_uuid", coalesce(own_root, "root_uuid")).drop(
        "_name"
    )


def _select_keys(
    sheet: Sheet, df: DataFrame, root_columns: Sequence[str] = ("root_uuid",)
) -> DataFrame:
    return df.select(
        lit(sheet.name).alias("sheet"),
        "export_id",
        *root_columns,
        (col(sheet.code) if sheet.code else lit("")).alias("code"),
        (col(sheet.parent_code) if sheet.parent_code else lit("")).alias("parent_code"),
    )


def union_sheet_keys(linked_sheets: Mapping[Sheet, DataFrame]) -> DataFrame:
    """Union `sheet`, `export_id`, `root_uuid`, `code` and `parent_code` across sheets. Undeclared codes are `''`."""
    return union_all(_select_keys(sheet, df) for sheet, df in linked_sheets.items())


def resolve_sheet_keys(sheets: Mapping[Sheet, DataFrame]) -> DataFrame:
    """Like `union_sheet_keys`, for cleaned sheets not yet linked. All repeats of a main sheet share one lookup."""
    mains = {
        sheet: with_root(df) for sheet, df in sheets.items() if sheet.parent is None
    }
    repeats = defaultdict(list)
    for sheet, df in sheets.items():
        if sheet.repairs_parent_code:
            df = repair_parent_code(df, sheets[sheet.parent], sheet)
        if sheet.parent:
            repeats[sheet.main].append(_select_keys(sheet, df, sheet.root_columns))
    main_keys = union_sheet_keys(mains)
    repeat_keys = [
        with_household_root(union_all(keys), mains[main]).select(*main_keys.columns)
        for main, keys in repeats.items()
    ]
    return union_all([main_keys, *repeat_keys])


def inherit(
    df: DataFrame, parents: DataFrame, on: JoinKeys, columns: Sequence[str]
) -> DataFrame:
    """Copy `columns` from the first matching parent, overwriting existing values. Unmatched rows get nulls."""
    joined_df = join_aggregates(
        df, shuffled(parents), on, _parent=first_in_file(struct(*columns))
    )
    return joined_df.withColumns({name: col("_parent")[name] for name in columns}).drop(
        "_parent"
    )


def with_household_keys(
    repeat: DataFrame, main: DataFrame, code_column: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add submission keys to repeat rows, along with any of the household `columns` they are missing.

    Adds `row_key` (code + UUID), `raw_parent_key` (parent index + UUID) and `concatenated_id`, which
    identifies the first matching household. For unmatched rows the ID ends in an underscore, so it fails
    any downstream parent check.
    """
    uuid = "_submission__uuid"
    missing = [name for name in columns if name not in repeat.columns]
    indexed_df = main.withColumn("concatenated_id", col("_index"))
    return inherit(
        repeat, indexed_df, HOUSEHOLD_JOIN_KEYS, ["concatenated_id", *missing]
    ).withColumns(
        {
            "row_key": concat(code_column, uuid),
            "raw_parent_key": concat("_parent_index", uuid),
            "concatenated_id": open_ended_id(uuid, "concatenated_id"),
        }
    )


def flatten_repeat(repeat: DataFrame, main: DataFrame) -> DataFrame:
    """Join each repeat row to every matching household. Conflicting household columns get a `_main` suffix."""
    conflicts = (
        set(repeat.columns)
        .intersection(main.columns)
        .difference(HOUSEHOLD_JOIN_KEYS.values())
    )
    renamed_df = main.toDF(
        *(f"{name}_main" if name in conflicts else name for name in main.columns)
    )
    return join_on(repeat, shuffled(renamed_df), HOUSEHOLD_JOIN_KEYS)
