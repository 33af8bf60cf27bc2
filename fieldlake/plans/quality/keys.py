"""Key and referential integrity checks that determine whether an export can be loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from fieldlake.operators.checks import (
    classify_identities,
    find_key_violations,
    find_unmatched_keys,
)
from fieldlake.operators.hierarchy import HOUSEHOLD_JOIN_KEYS
from fieldlake.operators.joins import union_sheets
from fieldlake.operators.profile import count_cleaned_values, summarize_duplicate_values
from fieldlake.operators.ranking import aggregate_with_examples
from fieldlake.sources.landing import Landing
from fieldlake.surveys.sheets import (
    ALL_SHEETS,
    CHILDREN,
    HOUSEHOLDS,
    MOTHERS,
    PHARMACIES,
    PREGNANCIES,
    REPEAT_SHEETS,
)

# Codes assigned by field teams, which should be unique within an export.
FIELD_CODES = {
    HOUSEHOLDS: ("unique_code",),
    PHARMACIES: ("unique_code",),
    MOTHERS: ("mother_id",),
    CHILDREN: ("child_id", "sample_barcode_no"),
    PREGNANCIES: ("preg_id",),
}


def _count_rows_where(condition: str) -> Column:
    return expr(f"sum(if({condition}, row_count, 0))")


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's quality gate result, with counts of blank keys, duplicate keys and orphan rows."""
    landing = Landing.at(spark, data_dir)
    counts = {
        "blank_key_rows": _count_rows_where("check_type = 'blank_key'"),
        "duplicate_keys": expr("count_if(check_type = 'duplicate_key')"),
        "duplicate_rows": _count_rows_where("check_type = 'duplicate_key'"),
        "orphan_rows": _count_rows_where("check_type = 'no_parent'"),
    }
    violations = find_key_violations(landing.keys(ALL_SHEETS), ALL_SHEETS)
    violation_counts = violations.groupBy("export_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        landing.exports.select("export_id", "survey")
        .join(violation_counts, "export_id", "left")
        .withColumn("passed", isnull("orphan_rows"))
        .fillna(0, list(counts))
    )


def missing_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submission UUIDs with no matching household per export and repeat sheet, and list the ten smallest."""
    landing = Landing.at(spark, data_dir)
    group_columns = ["export_id", "sheet"]
    uuid_column = MOTHERS.uuid
    repeats_df = union_sheets(
        {sheet.name: landing.cells(sheet, uuid_column) for sheet in REPEAT_SHEETS}
    )
    unmatched_df = find_unmatched_keys(
        repeats_df,
        landing.cells(HOUSEHOLDS, HOUSEHOLDS.uuid),
        HOUSEHOLD_JOIN_KEYS,
        ["sheet"],
    )
    aggregates = [
        F.count(uuid_column).alias("missing_keys"),
        _count_rows_where(f"{uuid_column} IS NOT NULL").alias("missing_rows"),
        _count_rows_where(f"{uuid_column} IS NULL").alias("blank_rows"),
    ]
    return aggregate_with_examples(
        unmatched_df,
        group_columns,
        aggregates,
        value=uuid_column,
        limit=10,
        separator=",",
    )


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's new, existing and renumbered households relative to the previous export of its round."""
    households = Landing.at(spark, data_dir).rows(
        HOUSEHOLDS, *HOUSEHOLDS.id_parts, context=["previous_export_id"]
    )
    keyed_df = households.where("_uuid IS NOT NULL")
    classified_df = classify_identities(
        keyed_df, keyed_df, {"previous_export_id": "export_id", "_uuid": "_uuid"}
    )
    conflicting_uuid = when(col("identity") == "conflict", col("_uuid")).alias(
        "conflicting"
    )
    identity_counts = classified_df.groupBy(
        "export_id", "identity", conflicting_uuid
    ).agg(F.count("*").alias("row_count"))
    aggregates = [
        _count_rows_where(f"identity = '{kind}'").alias(f"{kind}_rows")
        for kind in ("new", "update", "conflict")
    ]
    aggregates.append((F.count("conflicting") > 0).alias("blocked"))
    return aggregate_with_examples(
        identity_counts,
        ["export_id"],
        aggregates,
        value="conflicting",
        limit=5,
        separator=",",
    )


def duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export, sheet and code column, the codes that are used more than once, with the 25 smallest."""
    landing = Landing.at(spark, data_dir)
    group_columns = ["export_id", "sheet"]
    cells = {
        sheet.name: landing.long_cells(sheet, code_columns)
        for sheet, code_columns in FIELD_CODES.items()
    }
    return summarize_duplicate_values(
        count_cleaned_values(union_sheets(cells), group_columns), group_columns
    )
