"""Table-driven skip-logic validation, evaluated by joining a table of checks to a sheet's rows.

`rules.evaluate_rules` builds an expression per rule, which suits a few dozen rules and needs no shuffle. Here the plan
is independent of the number of rules, and no rules are collected to the driver. The *checks* table has these columns:

    rule_id, target, problem   the rule, the header to check, and the name of a `rules.Problem` its cell must not have
    causes                     an array of conditions (`header`, `test`, `operand`), at least one of which must hold for
                               the check to apply. The tests are `has` and `lacks` (a choice), `above` and `equals`
                               (a number), and `answered`. A check with no conditions always applies.

Checks with the same rule, target and problem produce a single finding. If a header has a `not_yes_no` check, all
checks read its 1 and 0 values as yes and no.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    bool_and,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    format_string,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    printf,
    replace,
    split,
    struct,
    when,
)

from fieldlake.functions.casts import to_number
from fieldlake.functions.names import as_column, header_column, get_sheet_headers
from fieldlake.functions.recodes import make_flag_recode, lookup_value
from fieldlake.functions.text import holds, is_answered, join_sorted
from fieldlake.operators.columns import get_string_columns
from fieldlake.operators.joins import join_on, shuffled
from fieldlake.operators.rules import ANSWERED, BLANK, DIGITS, NOT_YES_NO

# Broadcast threshold, counting each check once per export. Larger check tables use a shuffle join.
MAX_BROADCAST_CHECKS = 100_000

_PROBLEMS = (BLANK, DIGITS, ANSWERED, NOT_YES_NO)
_CHECK_KEY = ("export_id", "rule_id", "target", "target_source", "problem")
_CONDITION_TEMPLATES = {
    "has": "%s has %s",
    "lacks": "not (%s has %s)",
    "above": "%s is above %s",
    "equals": "%s is %s",
    "answered": "%s is answered",
}


def get_checked_columns(checks: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of `columns` referenced by any check, so the rest can be pruned from the scan."""
    headers = explode(concat(array("target"), coalesce("causes.header", array())))
    referenced = checks.select(headers.alias("header")).select(
        header_column("header").alias("name")
    )
    return sorted(
        name
        for (name,) in referenced.where(col("name").isin(list(columns)))
        .distinct()
        .collect()
    )


def _resolve_checks_by_export(
    checks: DataFrame, exports: DataFrame, sheet: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per export and check, skipping checks whose target header is missing from the export.

    The target and each condition get a `source` struct with the cell's index in `columns`. There is no valid
    index for a header with no matching column, or for a condition whose header is missing from the export.
    """
    header = explode(array_distinct(get_sheet_headers("sheets", lit(sheet))))
    col_index = (
        array_position(
            lit(list(columns)).cast("array<string>"), header_column("header")
        ).cast("int")
        - 1
    )
    flag_headers = checks.where(col("problem") == NOT_YES_NO.name).selectExpr(
        "target AS header", "true AS is_flag"
    )
    export_headers = (
        exports.select("export_id", header.alias("header"))
        .join(flag_headers.distinct(), "header", "left")
        .select(
            "export_id",
            "header",
            struct(col_index.alias("place"), "is_flag").alias("source"),
        )
    )
    export_checks = checks.join(
        export_headers.toDF("export_id", "target", "target_source"), "target"
    )
    conditions = export_checks.select(*_CHECK_KEY, inline_outer("causes")).join(
        export_headers, ["export_id", "header"], "left"
    )
    descriptions = collect_set(
        printf(
            lookup_value(col("test"), _CONDITION_TEMPLATES),
            header_column("header"),
            "operand",
        )
    )
    is_conditional = bool_and(isnotnull("test"))
    return conditions.groupBy(*_CHECK_KEY).agg(
        when(is_conditional, collect_set(struct("test", "operand", "source"))).alias(
            "causes"
        ),
        when(is_conditional, join_sorted(descriptions, " or ")).alias("why"),
    )


def _get_cell_value(source: Column) -> Column:
    cell = get("cells", source["place"])
    return when(source["is_flag"], make_flag_recode("yes", "no")(cell)).otherwise(cell)


def _chosen(name: Column, predicates: Mapping[str, Column]) -> Column:
    return holds(
        coalesce(
            *(when(name == key, predicate) for key, predicate in predicates.items())
        )
    )


def _evaluate_condition(condition: Column) -> Column:
    cell = _get_cell_value(condition["source"])
    number = condition["operand"].try_cast("double")
    choices = split(btrim(lower(cell), lit('"')), r"(?U)\s+")
    has_choice = holds(array_contains(choices, lower(condition["operand"])))
    predicates = {
        "has": has_choice,
        "lacks": ~has_choice,
        "above": to_number(cell) > number,
        "equals": to_number(cell) == number,
    }
    return _chosen(condition["test"], predicates | {"answered": is_answered(cell)})


def evaluate_checks(
    df: DataFrame,
    checks: DataFrame,
    exports: DataFrame,
    sheet: str,
    keep_cols: Sequence[str] = ("row_id", "export_id"),
) -> DataFrame:
    """Return one finding per cleaned row, rule, failing target and problem, in the schema of `rules.evaluate_rules`.

    Each row is packed into an array of cells and joined to its export's checks, with check failure as the join
    condition. The sheet is scanned once, and is shuffled only if there are too many checks to broadcast.
    `exports` provides the headers present in each export.
    """
    columns = [name for name in get_string_columns(df) if name not in keep_cols]
    cells = array(*map(as_column, columns)).cast("array<string>")
    packed = df.select(
        struct(*map(as_column, keep_cols)).alias("kept"),
        "export_id",
        cells.alias("cells"),
    )
    resolved = _resolve_checks_by_export(checks, exports, sheet, columns)
    # Without a join hint, Spark estimates the packed rows to be the smaller side and broadcasts the sheet.
    joined = join_on(
        packed,
        (
            broadcast(resolved)
            if resolved.count() <= MAX_BROADCAST_CHECKS
            else shuffled(resolved)
        ),
        ["export_id"],
    )
    target_value = _get_cell_value(col("target_source"))
    has_problem = _chosen(
        col("problem"), {p.name: p.found_in(target_value) for p in _PROBLEMS}
    )
    is_applicable = isnull("causes") | exists("causes", _evaluate_condition)
    failures = joined.where(has_problem & is_applicable).withColumn(
        "cell_value", target_value
    )
    problem = col("problem")
    column_name = header_column("target")
    template = lookup_value(problem, {p.name: p.message for p in _PROBLEMS})
    message = replace(template, lit("{}"), coalesce("cell_value", lit("")))
    return failures.select(
        "kept.*",
        "rule_id",
        lookup_value(problem, {p.name: p.check_type for p in _PROBLEMS}).alias(
            "check_type"
        ),
        column_name.alias("column_name"),
        "problem",
        concat_ws(
            " when ", format_string("[%s] %s", column_name, message), "why"
        ).alias("issue"),
        "cell_value",
    )
