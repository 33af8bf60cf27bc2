"""Join repeat rows to their parent submissions to derive keys and approval status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, when

from fieldlake.operators.approval import is_approved
from fieldlake.operators.hierarchy import (
    ROOT_JOIN_KEYS,
    HOUSEHOLD_JOIN_KEYS,
    repair_parent_code,
    summarize_repairs,
    with_household_keys,
    with_household_root,
    with_root,
)
from fieldlake.operators.joins import (
    last_in_file,
    join_aggregates,
    union_sheets,
    union_all,
)
from fieldlake.sources.landing import Landing
from fieldlake.surveys.sheets import (
    HOUSEHOLDS,
    MAIN_SHEETS,
    MOTHERS,
    PREGNANCIES,
    REPEAT_SHEETS,
    SURVEY_SHEETS,
)


def propagate_root_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row's stable submission ID and its source: `own`, `derived`, `household` or `none`."""
    landing = Landing.at(spark, data_dir)
    main_dfs = {
        sheet.name: with_root(landing.cells(sheet, *sheet.root_columns))
        for sheet in MAIN_SHEETS
    }
    repeats = union_sheets(
        {
            sheet.name: landing.cells(sheet, *sheet.root_columns)
            for sheet in REPEAT_SHEETS
        }
    )

    def with_root_source(
        df: DataFrame, root_column: str, fallback_source: str
    ) -> DataFrame:
        source = (
            when(isnotnull(root_column), "own")
            .when(isnotnull("root_uuid"), fallback_source)
            .otherwise("none")
        )
        return df.select(
            "sheet", "row_id", "export_id", "root_uuid", source.alias("root_source")
        )

    return union_all(
        [
            with_root_source(union_sheets(main_dfs), HOUSEHOLDS.root, "derived"),
            with_root_source(
                with_household_root(repeats, main_dfs[HOUSEHOLDS.name]),
                MOTHERS.root,
                "household",
            ),
        ]
    )


def approval_policy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each approval propagation policy would retain, per export and repeat sheet."""
    landing = Landing.at(spark, data_dir)
    households = with_root(
        landing.cells(HOUSEHOLDS, *HOUSEHOLDS.root_columns, HOUSEHOLDS.status)
    )
    repeats = union_sheets(
        {
            sheet.name: landing.cells(sheet, *sheet.root_columns, sheet.status)
            for sheet in REPEAT_SHEETS
        }
    )
    strict_approval = F.max(is_approved(HOUSEHOLDS))
    lenient_approval = F.max(is_approved(HOUSEHOLDS, blank_passes=True))
    joined_by_uuid = join_aggregates(
        repeats,
        households,
        HOUSEHOLD_JOIN_KEYS,
        root_uuid=last_in_file("root_uuid"),
        uuid_approved=strict_approval,
    )
    repeats_with_root = joined_by_uuid.withColumn(
        "root_uuid", coalesce(MOTHERS.root, "root_uuid")
    )
    is_row_approved = is_approved(MOTHERS)
    return (
        join_aggregates(
            repeats_with_root,
            households,
            ROOT_JOIN_KEYS,
            root_approved=strict_approval,
            root_lenient=lenient_approval,
        )
        .groupBy("export_id", "sheet")
        .agg(
            count("*").alias("row_count"),
            count_if(is_row_approved).alias("own_approved"),
            count_if("root_approved").alias("root_approved"),
            count_if("root_lenient").alias("root_lenient"),
            count_if(is_row_approved & col("uuid_approved")).alias("cascade_approved"),
        )
    )


def coverage_repeat_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary and foreign keys for roster, net and treatment rows, enriched with household columns."""
    landing = Landing.at(spark, data_dir)
    column_mapping = {
        "unique_code": "household_code",
        "household_no": "household_no",
        "wards": "ward_code",
    }
    households = landing.cells(
        HOUSEHOLDS, *HOUSEHOLDS.id_parts, *column_mapping
    ).withColumnsRenamed(column_mapping)
    repeat_dfs = {
        sheet.name: landing.cells(sheet, *sheet.id_parts, sheet.code).withColumnRenamed(
            sheet.code, "code"
        )
        for sheet in SURVEY_SHEETS["coverage"]
        if sheet.parent
    }
    repeats_with_keys = with_household_keys(
        union_sheets(repeat_dfs), households, "code", list(column_mapping.values())
    )
    key_columns = ["row_key", "raw_parent_key", "concatenated_id"]
    return repeats_with_keys.select(
        "sheet", "row_id", "export_id", *key_columns, *column_mapping.values()
    )


def mother_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the mother codes the load corrects on pregnancy rows, per export, with examples for the field team."""
    landing = Landing.at(spark, data_dir)
    key_dfs = {
        sheet: landing.cells(sheet, *sheet.key_columns)
        for sheet in (HOUSEHOLDS, MOTHERS, PREGNANCIES)
    }
    repaired = repair_parent_code(key_dfs[PREGNANCIES], key_dfs[MOTHERS], PREGNANCIES)
    repaired_with_root = with_household_root(repaired, with_root(key_dfs[HOUSEHOLDS]))
    return summarize_repairs(repaired_with_root, PREGNANCIES).withColumnRenamed(
        "row_count", "pregnancy_count"
    )
