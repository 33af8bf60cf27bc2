"""Build partner extracts from the column mappings the data team maintains in the `partner_maps` table.

Source columns are resolved per export by joining the mappings to that export's headers. Each extract row
is an array of values in the export's column order, so the query plan is the same for any mappings and forms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    isnotnull,
    lit,
    max_by,
    posexplode,
    regexp_substr,
    sort_array,
    struct,
    transform,
    when,
)

from fieldlake.folders import materialize, new_scratch_path, scratch_folder
from fieldlake.functions.names import as_column, header_column, get_sheet_headers
from fieldlake.functions.text import age_part, clean, join_sorted, name_part
from fieldlake.model import Sheet
from fieldlake.operators.approval import filter_approved
from fieldlake.operators.columns import get_string_columns
from fieldlake.operators.hierarchy import HOUSEHOLD_JOIN_KEYS
from fieldlake.operators.issues import to_findings
from fieldlake.operators.joins import join_on, shuffled
from fieldlake.operators.places import decode_places
from fieldlake.plans.coverage.extracts import STATE_CYCLE_PARTITIONS
from fieldlake.plans.loads.layers import get_export_labels
from fieldlake.session import run_concurrently
from fieldlake.sinks.flat_files import read_flat_files, write_flat_files
from fieldlake.sinks.review_files import write_review_files
from fieldlake.sources.landing import Landing
from fieldlake.surveys.coverage import COVERAGE
from fieldlake.surveys.sheets import HOUSEHOLDS, NETS, TREATMENTS

# The child sheet stores `name-age` in one column. Extracts keep the name there and split the age into its own column.
CHILD_LABEL = "child_names11"
CHILD_AGE = "agee_eligible"

_ROW_ID_COLUMNS = ("child_row_id", "household_row_id")


def resolve_partner_maps(
    exports: DataFrame, mappings: DataFrame, sheet: Sheet
) -> DataFrame:
    """Return one row per export and column mapping for a sheet, with the resolved `source` or null.

    Sources have the form `<sheet>.<column>`. Repeat sheet headers take precedence over household headers.
    When both sheets have a header H, `H_main` refers to the household column.
    """
    cleaned_mappings = mappings.select(
        "line_id", "sheet", clean("source_header"), clean("partner_name")
    ).dropna()
    export_headers = exports.withColumn("sheet", explode(lit([sheet.name]))).select(
        "export_id",
        "sheet",
        get_sheet_headers("sheets", col("sheet")).alias("own"),
        get_sheet_headers("sheets", lit(HOUSEHOLDS.name)).alias("main"),
    )
    header = col("source_header")
    base_header = regexp_substr("source_header", lit(r"(?s)\A.*(?=_main\z)"))
    is_age = lit(sheet == TREATMENTS) & (header == CHILD_AGE)

    def qualify_column(source_sheet: Sheet, name: Column) -> Column:
        return concat(lit(f"{source_sheet.name}."), header_column(name))

    resolved_source = (
        when(
            array_contains("own", when(is_age, CHILD_LABEL).otherwise(header)),
            qualify_column(sheet, header),
        )
        .when(array_contains("main", header), qualify_column(HOUSEHOLDS, header))
        .when(
            array_contains("own", base_header) & array_contains("main", base_header),
            qualify_column(HOUSEHOLDS, base_header),
        )
    )
    return (
        export_headers.join(cleaned_mappings, "sheet")
        .withColumn("source", resolved_source)
        .drop("own", "main")
    )


def missing_source_findings(resolved_mappings: DataFrame) -> DataFrame:
    """Return a warning for each export that is missing mapped source headers."""
    issue = concat(
        lit("Not in the export: "), join_sorted(collect_set("source_header"), ", ")
    )
    missing_sources = (
        resolved_mappings.where("source IS NULL")
        .groupBy("export_id", "sheet")
        .agg(issue.alias("issue"))
    )
    return to_findings(
        missing_sources, layer="extract", check_type="partner_source_missing"
    )


def build_partner_layouts(resolved_mappings: DataFrame) -> DataFrame:
    """Return each export's resolved `names` in first-declared order, with the last resolved source of each in `sources`."""
    partner_columns = resolved_mappings.groupBy("export_id", "partner_name").agg(
        F.min("line_id").alias("declared_at"),
        max_by("source", when(isnotnull("source"), col("line_id"))).alias("source"),
    )
    sorted_columns = sort_array(
        collect_list(struct("declared_at", "partner_name", "source"))
    )
    layouts = (
        partner_columns.where("source IS NOT NULL")
        .groupBy("export_id")
        .agg(sorted_columns.alias("columns"))
    )
    return layouts.selectExpr(
        "export_id", "columns.partner_name AS names", "columns.source AS sources"
    )


def to_extract_lines(extract: DataFrame) -> DataFrame:
    """Convert a fixed-schema extract to the mapped extract format: row IDs, `export_id`, `names` and `cells`."""
    names = [
        name for name in extract.columns if name not in (*_ROW_ID_COLUMNS, "export_id")
    ]
    array_columns = {"names": lit(names), "cells": array(*map(as_column, names))}
    return extract.select(
        *_ROW_ID_COLUMNS,
        "export_id",
        *(
            column.cast("array<string>").alias(name)
            for name, column in array_columns.items()
        ),
    )


@dataclass(frozen=True)
class PartnerColumns:
    """An extract's materialized `layouts` and their distinct `sources`, bounded by the forms' column count."""

    sheet: Sheet
    layouts: DataFrame
    sources: list[str]

    @classmethod
    def of(
        cls, resolved_mappings: DataFrame, sheet: Sheet, scratch_dir: str
    ) -> PartnerColumns:
        """Build layouts from the output of `resolve_partner_maps` and materialize them under `scratch_dir`."""
        layouts = materialize(build_partner_layouts(resolved_mappings), scratch_dir)
        return cls(
            sheet,
            layouts,
            sorted(
                row[0]
                for row in layouts.select(explode("sources")).distinct().collect()
            ),
        )

    def columns_of(self, sheet: Sheet) -> list[str]:
        """Return the source columns the extract reads from a sheet."""
        return [
            source.partition(".")[2]
            for source in self.sources
            if source.startswith(f"{sheet.name}.")
        ]

    def extract(self, repeat_df: DataFrame, households: DataFrame) -> DataFrame:
        """Join approved repeat rows to approved households and return row IDs, `export_id`, `names` and `cells`.

        Rows from exports with no resolved partner columns are retained with null `names` and `cells`.
        """
        children = filter_approved(repeat_df, self.sheet).withColumnRenamed(
            "row_id", "child_row_id"
        )
        if self.sheet == TREATMENTS and CHILD_LABEL in repeat_df.columns:
            children = children.withColumns(
                {CHILD_LABEL: name_part(CHILD_LABEL), CHILD_AGE: age_part(CHILD_LABEL)}
            )
        parents = shuffled(
            filter_approved(households, HOUSEHOLDS).withColumnRenamed(
                "row_id", "household_row_id"
            )
        )
        joined = join_on(
            children.select(
                "child_row_id",
                *HOUSEHOLD_JOIN_KEYS,
                self._cells(children, self.sheet).alias("own"),
            ),
            parents.select(
                "household_row_id",
                *HOUSEHOLD_JOIN_KEYS.values(),
                self._cells(parents, HOUSEHOLDS).alias("main"),
            ),
            HOUSEHOLD_JOIN_KEYS,
        )
        source_names = [
            f"{sheet.name}.{name}"
            for sheet in (self.sheet, HOUSEHOLDS)
            for name in self.columns_of(sheet)
        ]
        source_array = lit(source_names).cast("array<string>")
        source_indexes = transform(
            "sources", lambda source: array_position(source_array, source) - 1
        )
        layouts = self.layouts.select(
            "export_id", "names", source_indexes.cast("array<int>").alias("places")
        )
        cells_expr = "transform(places, at -> if(at < size(own), own[at], main[at - size(own)])) AS cells"
        return join_on(joined, layouts, ["export_id"], "left").selectExpr(
            *_ROW_ID_COLUMNS, "export_id", "names", cells_expr
        )

    def _cells(self, df: DataFrame, sheet: Sheet) -> Column:
        string_columns = set(get_string_columns(df))
        cells = (
            as_column(name) if name in string_columns else lit(None)
            for name in self.columns_of(sheet)
        )
        return array(*cells).cast("array<string>")


def write_extract(extract: DataFrame, labels: DataFrame, output_dir: str) -> None:
    """Write a materialized extract as one flat table per export, partitioned by the state and cycle in `labels`."""
    write_flat_files(
        extract.where("names IS NOT NULL"),
        labels,
        output_dir,
        _ROW_ID_COLUMNS,
        STATE_CYCLE_PARTITIONS,
    )


def publish_mapped_extract(
    landing: Landing, mappings: DataFrame, sheet: Sheet, output_dir: str
) -> DataFrame:
    """Write one repeat sheet's extract to a new directory, with warnings in `<output_dir>/findings`.

    Returns the rows read back from the output: `export_id`, `child_row_id`, `household_row_id`, `names` and `cells`.
    """
    spark, landing = landing.spark, landing.of(COVERAGE)
    resolved_mappings = resolve_partner_maps(landing.exports, mappings, sheet)
    with scratch_folder(spark) as scratch_dir:
        partner_columns, labels, _ = run_concurrently(
            spark,
            lambda: PartnerColumns.of(resolved_mappings, sheet, scratch_dir),
            lambda: materialize(get_export_labels(landing, HOUSEHOLDS), scratch_dir),
            lambda: write_review_files(
                missing_source_findings(resolved_mappings), f"{output_dir}/findings"
            ),
        )

        def read_sheet(source_sheet: Sheet, *context: str) -> DataFrame:
            questions = landing.questions(
                source_sheet,
                among=[*partner_columns.columns_of(source_sheet), CHILD_LABEL],
            )
            return landing.rows(
                source_sheet,
                source_sheet.uuid,
                source_sheet.status,
                *questions,
                context=context,
            )

        households = decode_places(
            read_sheet(HOUSEHOLDS, "round_name"),
            landing.locations,
            COVERAGE.place_codes,
        )
        write_extract(
            materialize(
                partner_columns.extract(read_sheet(sheet), households), scratch_dir
            ),
            labels,
            output_dir,
        )
    return read_flat_files(spark, output_dir)


def _extract_cells(spark: SparkSession, data_dir: str, sheet: Sheet) -> DataFrame:
    landing = Landing.at(spark, data_dir)
    extract = publish_mapped_extract(
        landing,
        landing.table("partner_maps"),
        sheet,
        new_scratch_path(spark, "partners"),
    )
    cells = extract.select(
        *_ROW_ID_COLUMNS,
        "export_id",
        posexplode(arrays_zip("names", "cells")).alias("place", "cell"),
    )
    return cells.selectExpr(
        *_ROW_ID_COLUMNS,
        "cell.names AS partner_name",
        "export_id",
        "place + 1 AS column_position",
        "cell.cells AS cell_value",
    )


def coverage_net_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the net extract with the columns defined in `partner_maps` and return one row per written cell."""
    return _extract_cells(spark, data_dir, NETS).withColumnRenamed(
        "child_row_id", "net_row_id"
    )


def coverage_child_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the child extract with the columns defined in `partner_maps` and return one row per written cell."""
    return _extract_cells(spark, data_dir, TREATMENTS)
