"""Validate export headers against the column maps and stored table schemas, without reading any data rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    isnotnull,
    lit,
    lower,
    max_by,
    nullif,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fieldlake.functions.names import (
    header_column,
    is_artefact_header,
    get_sheet_headers,
)
from fieldlake.functions.text import join_sorted
from fieldlake.model import Run
from fieldlake.operators.joins import create_literal_table
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.field_maps import is_in_force, map_action
from fieldlake.sources.landing import Landing


def sanitize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the bronze and silver column names for every header, and flag artefacts and name collisions.

    Bronze rejects colliding names, so they are flagged. Silver adds a numeric suffix: `index`, `index_1`.
    """
    exports = Landing.at(spark, data_dir).exports
    sheets = exports.select(
        "export_id", posexplode("sheets").alias("sheet_no", "entry")
    )
    headers = sheets.select(
        "export_id",
        "sheet_no",
        posexplode("entry.headers").alias("header_no", "header"),
    )
    valid_header = when(~is_artefact_header("header"), col("header"))
    bronze_name = header_column(valid_header)
    silver_base_name = translate(valid_header, ".", "_")
    bronze_name_count = count(bronze_name).over(
        Window.partitionBy("export_id", "sheet_no", bronze_name)
    )
    silver_name_window = Window.partitionBy(
        "export_id", "sheet_no", lower(silver_base_name)
    ).orderBy("header_no")
    suffix = row_number().over(silver_name_window) - 1
    return (
        headers.where("header IS NOT NULL")
        .repartition("export_id", "sheet_no")
        .select(
            "export_id",
            (col("sheet_no") + 1).alias("sheet_no"),
            (col("header_no") + 1).alias("header_no"),
            "header",
            is_artefact_header("header").alias("dropped"),
            bronze_name.alias("bronze_name"),
            (bronze_name_count > 1).alias("collides"),
            when(suffix > 0, concat(silver_base_name, lit("_"), suffix))
            .otherwise(silver_base_name)
            .alias("silver_name"),
        )
    )


def _with_headers(exports: DataFrame, sheet_metadata: DataFrame) -> DataFrame:
    """Join rows keyed by `survey` and `sheet` to each export of that survey, adding its `headers` for the sheet."""
    joined = exports.select("export_id", "survey", "sheets").join(
        sheet_metadata, "survey"
    )
    return joined.withColumn("headers", get_sheet_headers("sheets", col("sheet"))).drop(
        "sheets"
    )


def resolve_column_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the source header and ordinal position of each published column, per export.

    A conforming table fills a column that has no source with nulls. A strict table omits it.
    """
    landing = Landing.at(spark, data_dir)
    field_maps = _with_headers(
        landing.exports, landing.table("field_maps").where(is_in_force())
    )
    matched_map_id = when(
        array_contains("headers", col("source_header")), col("map_id")
    )
    resolved = field_maps.groupBy("export_id", "sheet", "db_name").agg(
        max_by("source_header", matched_map_id).alias("source_header"),
        F.min("map_id").alias("declared_at"),
    )
    position_window = Window.partitionBy("export_id", "sheet").orderBy("declared_at")
    strict_position = when(
        isnotnull("source_header"), count("source_header").over(position_window)
    ).cast("int")
    positions = {
        "conform_position": row_number().over(position_window),
        "strict_position": strict_position,
    }
    return resolved.withColumns(positions).drop("declared_at")


def mapping_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between a form and its map: columns without a source, unverified mappings and unmapped headers."""
    landing = Landing.at(spark, data_dir)
    mapping = struct(
        "source_header", "db_name", (map_action() == "review").alias("unverified")
    )
    sheet_maps = (
        landing.table("field_maps")
        .groupBy("survey", "sheet")
        .agg(
            collect_list(when(is_in_force(), mapping)).alias("feeds"),
            collect_set("source_header").alias("known"),
        )
    )
    drift_checks = {
        "mapped_column_missing": array_except("feeds.db_name", "fed.db_name"),
        "unverified_mapping": array_distinct(
            F.filter("fed", lambda row: row["unverified"])["db_name"]
        ),
        "unmapped_header": F.filter(
            array_except("headers", "known"), lambda header: ~is_artefact_header(header)
        ),
    }
    return (
        _with_headers(landing.exports, sheet_maps)
        .withColumn(
            "fed",
            F.filter(
                "feeds", lambda row: array_contains("headers", row["source_header"])
            ),
        )
        .withColumns(drift_checks)
        .unpivot(["export_id", "sheet"], list(drift_checks), "check_type", "names")
        .where("size(names) > 0")
        .withColumns(
            {"name_count": size("names"), "name_list": join_sorted("names", ", ")}
        )
        .drop("names")
    )


def create_raw_tables(
    field_maps: DataFrame, warehouse: Warehouse, run: Run
) -> dict[tuple[str, str], str]:
    """Create an all-string table for each mapped survey and sheet if it does not exist, and return the table names."""
    column_name = header_column(nullif("source_header", lit("")))
    sheet_columns = field_maps.groupBy("survey", "sheet").agg(collect_set(column_name))
    columns_by_sheet = {
        (survey, sheet): columns for survey, sheet, columns in sheet_columns.collect()
    }
    table_names = {
        (survey, sheet): f"landed/{survey}/{sheet}"
        for survey, sheet in columns_by_sheet
    }
    with warehouse.publish(run.run_id) as publication:
        for key, columns in columns_by_sheet.items():
            publication.create(
                table_names[key],
                StructType(
                    [StructField(name, StringType()) for name in sorted(columns)]
                ),
            )
    return table_names


def detect_schema_drift(
    exports: DataFrame, warehouse: Warehouse, table_names: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Compare each export sheet with its table schema, returning `new_columns` and `absent_count` (missing columns).

    An export is `accepted` only if none of its sheets adds a new column.
    """
    stored_tables = warehouse.tables()
    schema_rows = [
        {"survey": survey, "sheet": sheet, "stored": stored_tables[name].schema.names}
        for (survey, sheet), name in table_names.items()
    ]
    schemas = create_literal_table(
        warehouse.spark,
        schema_rows,
        "survey STRING, sheet STRING, stored ARRAY<STRING>",
    )
    incoming_columns = transform(
        F.filter("headers", lambda header: ~is_artefact_header(header)), header_column
    )
    schema_diff = _with_headers(exports, schemas).select(
        "export_id",
        "sheet",
        join_sorted(array_except(incoming_columns, "stored"), ",").alias("new_columns"),
        size(array_except("stored", incoming_columns)).alias("absent_count"),
    )
    return schema_diff.withColumn(
        "accepted", count("new_columns").over(Window.partitionBy("export_id")) == 0
    )


def guard_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables declared in the field maps and report which exports would be rejected for adding columns."""
    landing = Landing.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    table_names = create_raw_tables(landing.table("field_maps"), warehouse, Run())
    return detect_schema_drift(landing.exports, warehouse, table_names)
