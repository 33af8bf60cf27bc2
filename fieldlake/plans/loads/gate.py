"""Data quality gate for the layered tables.

Key and referential integrity violations block their export, even in a rejected submission. Everything else
is a warning. Exports are validated independently, so an invalid one never blocks the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    format_string,
    lit,
    transform,
    when,
)

from fieldlake.functions.names import header_column, get_sheet_headers
from fieldlake.functions.recodes import lookup_value
from fieldlake.functions.text import is_digits, join_sorted
from fieldlake.model import Sheet, Survey, source_columns
from fieldlake.operators.checks import (
    summarize_cast_failures,
    find_empty_sheets,
    find_key_violations,
)
from fieldlake.operators.columns import (
    unpivot_fields,
    long_cells,
    map_fields,
    get_string_columns,
)
from fieldlake.operators.hierarchy import (
    ROOT_JOIN_KEYS,
    union_sheet_keys,
    summarize_repairs,
)
from fieldlake.operators.issues import to_findings
from fieldlake.operators.joins import (
    inline_literal_rows,
    create_literal_table,
    join_aggregates,
    shuffled,
    union_sheets,
    union_all,
)
from fieldlake.operators.profile import count_values
from fieldlake.operators.ranking import replicate_rows
from fieldlake.plans.loads.layers import (
    EXPORT_CONTEXT_COLUMNS,
    EXPORT_LABEL_COLUMNS,
    prepare_answers,
)

_KEY_ISSUES = {
    "blank_key": "The row's root or code is blank",
    "duplicate_key": "Several rows have this key",
    "no_parent": "The sheet above has no row with this key",
}


def key_findings(
    keys: DataFrame, approved_main: DataFrame, survey: Survey
) -> DataFrame:
    """Report blank keys, duplicate keys and orphans for silver, and also for gold if the submission is approved."""
    violations = find_key_violations(keys, survey.sheets, blanks_match=True)
    layer = expr("explode(if(approvals > 0, array('silver', 'gold'), array('silver')))")
    by_layer = join_aggregates(
        violations, shuffled(approved_main), ROOT_JOIN_KEYS, approvals=count("*")
    ).withColumn("layer", layer)
    report_per_row = col("check_type").isin(
        ["blank_key", "no_parent"] if survey.orphans_per_row else ["blank_key"]
    )
    return to_findings(
        replicate_rows(by_layer, when(report_per_row, col("row_count")).otherwise(1)),
        blocking=True,
        row_count=when(report_per_row, 1).otherwise(col("row_count")),
        issue=lookup_value(col("check_type"), _KEY_ISSUES),
    )


def _empty_gold_findings(
    linked: Mapping[Sheet, DataFrame], exports: DataFrame
) -> DataFrame:
    empty_sheets = find_empty_sheets(
        {sheet: df.where("_approved") for sheet, df in linked.items()}, exports
    )
    return to_findings(
        empty_sheets,
        layer="gold",
        check_type="empty_gold",
        blocking=True,
        issue="No row is approved",
    )


def _missing_column_findings(exports: DataFrame, survey: Survey) -> DataFrame:
    """Report fields whose source columns are all missing, per export and sheet."""
    metadata_columns = set(EXPORT_CONTEXT_COLUMNS + EXPORT_LABEL_COLUMNS)
    expected_fields = [
        {"sheet": sheet.name, "name": field.name, "sources": source_columns([field])}
        for sheet, fields in survey.fields.items()
        for field in fields
        if field.columns and metadata_columns.isdisjoint(field.columns)
    ]
    schema = "sheet STRING, name STRING, sources ARRAY<STRING>"
    sheet_names = explode(lit([sheet.name for sheet in survey.sheets]))
    actual_columns = transform(get_sheet_headers("sheets", col("sheet")), header_column)
    missing = (
        exports.withColumn("sheet", sheet_names)
        .select("export_id", "sheet", actual_columns.alias("delivered"))
        .join(
            create_literal_table(exports.sparkSession, expected_fields, schema), "sheet"
        )
        .where(~arrays_overlap("sources", "delivered"))
        .groupBy("export_id", "sheet")
        .agg(join_sorted(collect_list("name"), ", ").alias("names"))
    )
    issue = concat(lit("Not in the export, so loaded as null: "), "names")
    return to_findings(
        missing, layer="silver", check_type="mapped_column_missing", issue=issue
    )


def _unverified_findings(exports: DataFrame, mappings: Sequence[Mapping]) -> DataFrame:
    sheet_names = explode(lit(sorted({mapping["sheet"] for mapping in mappings})))
    used_mappings = (
        exports.withColumn("sheet", sheet_names)
        .join(
            create_literal_table(
                exports.sparkSession,
                mappings,
                "sheet STRING, name STRING, header STRING",
            ),
            "sheet",
        )
        .where(array_contains(get_sheet_headers("sheets", col("sheet")), col("header")))
        .groupBy("export_id", "sheet")
        .agg(join_sorted(collect_set("name"), ", ").alias("names"))
    )
    issue = concat(lit("Mapped by rows that are still under review: "), "names")
    return to_findings(
        used_mappings, layer="silver", check_type="unverified_mapping", issue=issue
    )


def mapping_findings(exports: DataFrame, survey: Survey) -> DataFrame:
    """Report fields with no available source column or an unverified mapping, per export and sheet."""
    unverified = [
        {"sheet": sheet.name, "name": field.name, "header": choice.headers[0]}
        for sheet, fields in survey.fields.items()
        for field in fields
        for choice in field.choices
        if choice.unverified
    ]
    missing = _missing_column_findings(exports, survey)
    return (
        missing.unionByName(_unverified_findings(exports, unverified))
        if unverified
        else missing
    )


def _unstandardized_findings(exports: DataFrame, survey: Survey) -> DataFrame:
    headers = [
        {"sheet": sheet.name, "column_name": name}
        for sheet, names in survey.standardized.items()
        for name in names
    ]
    expected = exports.select(
        "export_id",
        "sheets",
        inline_literal_rows(headers, "sheet STRING, column_name STRING"),
    )
    missing = expected.where(
        ~array_contains(get_sheet_headers("sheets", col("sheet")), col("column_name"))
    )
    issue = "A rule standardises this header, but the export lacks it"
    return to_findings(
        missing, layer="silver", check_type="standardized_header_missing", issue=issue
    )


def _type_findings(linked: Mapping[Sheet, DataFrame], survey: Survey) -> DataFrame:
    cells_by_sheet, data_types = {}, set()
    for sheet, df in linked.items():
        typed_fields = [
            field for field in survey.fields[sheet] if field.type != "string"
        ]
        data_types.update(field.type for field in typed_fields)
        mapped = map_fields(
            prepare_answers(df.where("_approved"), sheet, survey),
            typed_fields,
            [*ROOT_JOIN_KEYS, "row_id"],
        )
        cells_by_sheet[sheet.name] = unpivot_fields(mapped, typed_fields, ["root_uuid"])
    group_keys = ["export_id", "sheet", "column_name", "data_type"]
    return to_findings(
        summarize_cast_failures(
            union_sheets(cells_by_sheet),
            group_keys,
            data_types,
            truncate=survey.truncates_numbers,
        ),
        layer="gold",
        check_type="type",
        row_id=col("first_row_id"),
        row_key=col("first_root"),
        row_count=col("failure_count"),
        cell_value=col("first_value"),
        issue=concat(lit("Loaded as null, because the type is "), "data_type"),
    )


def unknown_code_findings(
    decoded: DataFrame, sheet: Sheet, columns: Sequence[str]
) -> DataFrame:
    """Report place codes that are still numeric after decoding, which suggests a stale or swapped code list."""
    code_columns = [name for name in columns if name in get_string_columns(decoded)]
    cells = long_cells(decoded, code_columns, ["export_id"]).where(
        is_digits("cell_value")
    )
    return to_findings(
        count_values(cells, ["export_id"]),
        layer="silver",
        sheet=sheet.name,
        check_type="unknown_place_code",
        row_count=col("value_count"),
        issue="The round's code list has no label for this code",
    )


def _repair_findings(linked: DataFrame, sheet: Sheet) -> DataFrame:
    repairs = summarize_repairs(linked, sheet).where("examples IS NOT NULL")
    issue_template = (
        "Replaced %d blank and %d different codes by the parent's, for example: %s"
    )
    return to_findings(
        repairs,
        layer="silver",
        sheet=sheet.name,
        check_type="parent_code_repaired",
        column_name=sheet.parent_code,
        row_count=col("blank_count") + col("different_count"),
        issue=format_string(
            issue_template, "blank_count", "different_count", "examples"
        ),
    )


def blocking_findings(
    linked: Mapping[Sheet, DataFrame], exports: DataFrame, survey: Survey
) -> DataFrame:
    """Return all findings that block an export from loading. Only keys and approvals are read."""
    keys = key_findings(
        union_sheet_keys(linked), linked[survey.main].where("_approved"), survey
    )
    return (
        keys.unionByName(_empty_gold_findings(linked, exports))
        if survey.needs_every_sheet
        else keys
    )


def warning_findings(
    linked: Mapping[Sheet, DataFrame], exports: DataFrame, survey: Survey
) -> DataFrame:
    """Return the non-blocking findings for all exports, including blocked ones."""
    findings = [mapping_findings(exports, survey), _type_findings(linked, survey)]
    findings += [
        _repair_findings(linked[sheet], sheet)
        for sheet in survey.sheets
        if sheet.repairs_parent_code
    ]
    if survey.standardized:
        findings.append(_unstandardized_findings(exports, survey))
    if survey.place_codes:
        findings.append(
            unknown_code_findings(linked[survey.main], survey.main, survey.place_codes)
        )
    return union_all(findings)
