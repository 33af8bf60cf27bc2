"""Table-level data quality checks: keys, referential integrity, types, lengths and identity conflicts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    nullif,
    struct,
    when,
)

from fieldlake.functions.casts import cast_to_type
from fieldlake.functions.keys import format_key_part
from fieldlake.functions.recodes import lookup_value
from fieldlake.model import Sheet
from fieldlake.operators.issues import MASK
from fieldlake.operators.joins import (
    JoinKeys,
    first_in_file,
    join_on,
    last_in_file,
    join_aggregates,
    shuffled,
    union_sheets,
)
from fieldlake.operators.reuse import compute_once


def find_key_violations(
    keys: DataFrame, sheets: Sequence[Sheet], *, blanks_match: bool = False
) -> DataFrame:
    """Find blank keys, duplicate keys and orphaned foreign keys in the output of `union_sheet_keys`.

    Returns `export_id`, `sheet`, `check_type` (`blank_key`, `duplicate_key` or `no_parent`), `root_uuid`,
    `row_key` and `row_count`. With `blanks_match`, parent matching is null-safe, so the same blank key
    is not reported on both the parent and the child sheet.

    All three checks run on all sheets in a single aggregation that counts the rows that have each key
    and the rows that reference it. No join is needed, and hot keys are partially aggregated before the shuffle.
    """
    parents = {sheet.name: sheet.parent.name for sheet in sheets if sheet.parent}
    key_occurrences = keys.withColumn(
        "parent", lookup_value(col("sheet"), parents).cast("string")
    ).selectExpr(
        "export_id",
        "root_uuid",
        "stack(2, sheet, code, NULL, parent, parent_code, sheet) AS (owner, code, named_by)",
    )
    key_counts = (
        key_occurrences.where("owner IS NOT NULL")
        .groupBy("export_id", "owner", "root_uuid", "code")
        .agg(
            count_if(isnull("named_by")).alias("held"),
            *(
                count_if(col("named_by") == name).alias(f"from_{name}")
                for name in parents
            ),
        )
    )
    rows_per_key = col("held")
    is_complete = isnotnull("root_uuid") & isnotnull("code")
    parent_exists = (
        rows_per_key > 0 if blanks_match else (rows_per_key > 0) & is_complete
    )

    def build_violation(
        sheet: Column, check_type: str, condition: Column, row_count: Column
    ) -> Column:
        count = when(condition, row_count)
        return struct(
            sheet.alias("sheet"),
            lit(check_type).alias("check_type"),
            count.alias("row_count"),
        )

    violations = array(
        build_violation(col("owner"), "blank_key", ~is_complete, rows_per_key),
        build_violation(
            col("owner"),
            "duplicate_key",
            is_complete & (rows_per_key > 1),
            rows_per_key,
        ),
        *(
            build_violation(lit(name), "no_parent", ~parent_exists, col(f"from_{name}"))
            for name in parents
        ),
    )
    row_key = concat_ws(
        " | ", format_key_part("root_uuid"), nullif(format_key_part("code"), lit(""))
    )
    return (
        key_counts.where(~is_complete | (rows_per_key != 1))
        .select("export_id", "root_uuid", row_key.alias("row_key"), inline(violations))
        .where("row_count > 0")
    )


def find_exports_with_key_violations(
    keys: DataFrame, sheets: Sequence[Sheet]
) -> DataFrame:
    """Return the `export_id` of each export with a key violation. All other exports pass, including empty ones."""
    return find_key_violations(keys, sheets).select("export_id").distinct()


def find_empty_sheets(
    sheets: Mapping[Sheet, DataFrame], exports: DataFrame
) -> DataFrame:
    """Return the (`export_id`, `sheet`) pairs that have no rows."""
    expected = exports.select(
        "export_id", explode(lit([sheet.name for sheet in sheets])).alias("sheet")
    )
    actual = union_sheets(
        {sheet.name: df.select("export_id") for sheet, df in sheets.items()}
    )
    return expected.join(actual.distinct(), ["export_id", "sheet"], "left_anti")


def find_unmatched_keys(
    df: DataFrame,
    parents: DataFrame,
    on: Mapping[str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct foreign keys with no parent, including blank ones, and their `row_count` per `group_by`."""
    foreign_keys = df.groupBy(*group_by, *on).agg(F.count("*").alias("row_count"))
    parent_keys = parents.select(
        *(col(parent_col).alias(child_col) for child_col, parent_col in on.items())
    ).distinct()
    return foreign_keys.join(shuffled(parent_keys), list(on), "left_anti")


def summarize_cast_failures(
    cells: DataFrame,
    group_by: Sequence[str],
    types: Iterable[str],
    *,
    truncate: bool = False,
) -> DataFrame:
    """Aggregate cast failures per `group_by` into `failure_count`, `first_row_id`, `first_value` and `value_masked`.

    `cells` has one row per value, with `row_id`, `cell_value`, `data_type` (one of `types`) and `is_identifier`,
    which masks the value. If it also has `root_uuid`, the first failure's root uuid is returned as `first_root`.
    """
    root_aggs = (
        [first_in_file("root_uuid").alias("first_root")]
        if "root_uuid" in cells.columns
        else []
    )
    cast_failed = when(isnull("cell_value"), False)
    for data_type in sorted(types):
        cast_value = cast_to_type("cell_value", data_type, truncate=truncate)
        cast_failed = cast_failed.when(
            col("data_type") == data_type, isnull(cast_value)
        )
    reported_value = when(col("is_identifier"), MASK).otherwise(col("cell_value"))
    return (
        compute_once(cells, cell_value=col("cell_value"))
        .where(cast_failed)
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("failure_count"),
            F.min("row_id").alias("first_row_id"),
            first_in_file(reported_value).alias("first_value"),
            F.max("is_identifier").alias("value_masked"),
            *root_aggs,
        )
    )


def find_overlong_values(cells: DataFrame) -> DataFrame:
    """Return the cells that exceed `max_length`, with their `full_length` and truncated `stored_value`.

    `cells` has one row per value, with `cell_value`, `max_length` and `is_identifier`, which masks the value.
    """
    stored_value = when(col("is_identifier"), MASK).otherwise(
        left("cell_value", "max_length")
    )
    return (
        cells.where("length(cell_value) > max_length")
        .withColumns(
            {"full_length": length("cell_value"), "stored_value": stored_value}
        )
        .drop("cell_value")
    )


def classify_identities(
    incoming: DataFrame, existing: DataFrame, on: JoinKeys
) -> DataFrame:
    """Add `identity`: `new` if the uuid is not in `existing`, `update` if its `_index` is unchanged, else `conflict`.

    Deleting a submission renumbers later ones, so an index-based key would reinsert them as duplicates.
    """
    joined = join_aggregates(
        incoming, existing, on, _stored=last_in_file(struct("_index"))
    )
    identity = (
        when(isnull("_stored"), "new")
        .when(col("_stored._index").eqNullSafe(col("_index")), "update")
        .otherwise("conflict")
    )
    return joined.withColumn("identity", identity).drop("_stored")


def flag_duplicates(df: DataFrame, key: Sequence[str], flag_col: str) -> DataFrame:
    """Add a boolean `flag_col` that marks rows with a duplicate key. Key comparison is null-safe."""
    duplicate_keys = (
        df.groupBy(*key).agg((F.count("*") > 1).alias(flag_col)).where(flag_col)
    )
    return join_on(df, duplicate_keys, key, "left", blanks_match=True).fillna(
        {flag_col: False}
    )
