"""Write a batch of exports that passed the quality gate to the layered tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, desc, row_number, xxhash64

from fieldlake.folders import materialize_all, scratch_folder
from fieldlake.functions.names import OTHER_CELLS, to_folder_name
from fieldlake.model import Run, Sheet, Survey
from fieldlake.operators.encryption import get_encrypted_columns
from fieldlake.operators.joins import union_sheets
from fieldlake.operators.ranking import last_per_key
from fieldlake.plans.loads.layers import (
    TYPED_LAYER,
    align_bronze_schema,
    to_gold,
    to_typed,
)
from fieldlake.session import run_concurrently
from fieldlake.sinks.buckets import BUCKET_COLUMN, gather
from fieldlake.sinks.warehouse import Publication, SchemaMismatchError, Warehouse
from fieldlake.sources.landing import EXPORT_ORDER, Landing

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold", "restricted")

# A re-export repeats the submissions of a single round, so its upsert rewrites only one partition.
ROUND_PARTITION_COLUMN = "round_name"

# The output of `layers.to_layers` per sheet. If a `TYPED_LAYER` entry exists, gold is built from it instead of silver.
Batch = Mapping[Sheet, Mapping[str, DataFrame]]

# Approximate key count per sheet and partition.
Sizes = Mapping[Sheet, Mapping[str, int]]

log_written = partial(log.info, "Wrote %s")


def filter_batch_by_exports(landing: Landing, batch: Batch) -> Batch:
    """Filter a batch to the exports selected in `landing`."""
    return {
        sheet: {layer: landing.keep(df, sheet) for layer, df in layers.items()}
        for sheet, layers in batch.items()
    }


def round_sizes(sheet_dfs: Mapping[Sheet, DataFrame]) -> dict[Sheet, dict[str, int]]:
    """Estimate row counts per sheet and partition from the largest export, as each is a full snapshot of its round."""
    if not sheet_dfs:
        return {}
    round_dfs = {
        sheet.name: df.select("export_id", ROUND_PARTITION_COLUMN)
        for sheet, df in sheet_dfs.items()
    }
    export_counts = (
        union_sheets(round_dfs)
        .groupBy("sheet", "export_id", ROUND_PARTITION_COLUMN)
        .count()
    )
    max_counts = (
        export_counts.groupBy("sheet", to_folder_name(ROUND_PARTITION_COLUMN))
        .max("count")
        .collect()
    )
    return {
        sheet: {
            partition: count
            for name, partition, count in max_counts
            if name == sheet.name
        }
        for sheet in sheet_dfs
    }


def _get_layer_sheets(batch: Batch, layer: str) -> dict[Sheet, DataFrame]:
    return {sheet: layers[layer] for sheet, layers in batch.items() if layer in layers}


def _newest(
    silver_df: DataFrame, key: Sequence[str], sizes: Mapping[str, int]
) -> DataFrame:
    """Keep and flag each key's latest row (`_newest`) and latest approved row (`_newest_approved`) in one shuffle.

    Assumes at most one row per key and export.
    """
    window = Window.partitionBy(xxhash64(*key), BUCKET_COLUMN, *key).orderBy(
        *map(desc, EXPORT_ORDER)
    )
    approved_count = count_if("_approved").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    flags = {
        "_newest": row_number().over(window) == 1,
        "_newest_approved": col("_approved") & (approved_count == 1),
    }
    flagged_df = gather(silver_df, key[0], sum(sizes.values())).withColumns(flags)
    return flagged_df.where("_newest OR _newest_approved").drop(BUCKET_COLUMN)


def _get_latest_records(
    df: DataFrame, key: Sequence[str], sizes: Mapping[str, int]
) -> DataFrame:
    """Return the record from the latest export for each key, using a single shuffle."""
    return last_per_key(
        gather(df, key[0], sum(sizes.values())), [BUCKET_COLUMN, *key], EXPORT_ORDER
    ).drop(BUCKET_COLUMN)


def _deduplicate_batch(
    batch: Batch, survey: Survey, sizes: Sizes
) -> dict[tuple[Sheet, str], DataFrame]:
    """Return the `_newest` silver rows and latest `TYPED_LAYER` rows per sheet and layer, partitioned by bucket."""
    silver_dfs = _get_layer_sheets(batch, "silver")
    deduplicated = {
        (sheet, "silver"): _newest(df, survey.key(sheet), sizes[sheet])
        for sheet, df in silver_dfs.items()
    }
    for sheet, df in _get_layer_sheets(batch, TYPED_LAYER).items():
        deduplicated[sheet, TYPED_LAYER] = _get_latest_records(
            df, survey.key(sheet), sizes[sheet]
        )
    return deduplicated


def _split_into_layers(
    deduplicated: Mapping[tuple[Sheet, str], DataFrame], sheet: Sheet, survey: Survey
) -> dict[str, DataFrame]:
    """Split a sheet's `_deduplicate_batch` output into silver, gold and restricted DataFrames."""
    flags = ("_newest", "_newest_approved")
    silver_df, approved_df = (
        deduplicated[sheet, "silver"].where(flag).drop(*flags) for flag in flags
    )
    typed_df = (
        deduplicated[sheet, TYPED_LAYER]
        if (sheet, TYPED_LAYER) in deduplicated
        else to_typed(approved_df, sheet, survey)
    )
    return {"silver": silver_df.drop("_approved"), **to_gold(typed_df, sheet, survey)}


def inherit_stored_encryption(survey: Survey, publication: Publication) -> Survey:
    """Return a copy of the survey that also encrypts the columns already encrypted in its bronze tables.

    Raises `SchemaMismatchError` if there are such columns and the survey has no cipher.
    """
    private_columns = dict(survey.private_columns)
    for sheet in survey.sheets:
        table = survey.table("bronze", sheet)
        if table in publication.before and (
            encrypted_columns := get_encrypted_columns(publication.before[table].schema)
        ):
            if not survey.cipher:
                raise SchemaMismatchError(
                    f"Table {table!r} holds {encrypted_columns} encrypted, so a load needs its secret"
                )
            private_columns[sheet] = [
                *private_columns.get(sheet, ()),
                *encrypted_columns,
            ]
    return replace(survey, private_columns=private_columns)


def align_to_table_schemas(
    batch: Batch, survey: Survey, publication: Publication
) -> Batch:
    """Align a batch with its target table schemas. Raises `SchemaMismatchError` if they are incompatible."""
    aligned_batch = {}
    for sheet, layers in batch.items():
        table_names = {layer: survey.table(layer, sheet) for layer in LAYERS}
        bronze_df = layers["bronze"]
        existing_table = publication.before.get(table_names["bronze"])
        if existing_table and survey.accepts_new_headers:
            bronze_df = align_bronze_schema(
                bronze_df, existing_table.schema, sheet, survey
            )
        elif existing_table and OTHER_CELLS not in existing_table.schema.names:
            bronze_df = bronze_df.drop(OTHER_CELLS)
        aligned_batch[sheet] = {**layers, "bronze": bronze_df}
        if publication.before.keys().isdisjoint(table_names.values()):
            for name in table_names.values():
                publication.warehouse.check_new_table(name)
            continue
        typed_df = (
            layers[TYPED_LAYER]
            if TYPED_LAYER in layers
            else to_typed(layers["silver"], sheet, survey)
        )
        incoming_dfs = {
            "bronze": bronze_df,
            "silver": layers["silver"].drop("_approved"),
            **to_gold(typed_df, sheet, survey),
        }
        for layer, df in incoming_dfs.items():
            publication.check_schema(table_names[layer], df)
    return aligned_batch


def write_aligned_layers(
    batch: Batch,
    survey: Survey,
    publication: Publication,
    sizes: Sizes,
    keep_newer: bool,
    on_written: Callable[[str], None],
) -> None:
    """Write a batch like `write_layers`, using precomputed results of `align_to_table_schemas` and `round_sizes`."""
    spark = publication.warehouse.spark
    version_columns = EXPORT_ORDER if keep_newer else ()

    def write_parents_first(
        layer: str,
        sheet_dfs: Mapping[Sheet, DataFrame],
        write: Callable[[str, Sheet], object],
    ) -> None:
        def write_subtree(sheet: Sheet) -> None:
            if sheet in sheet_dfs:
                write(survey.table(layer, sheet), sheet)
                on_written(survey.table(layer, sheet))
            run_concurrently(
                spark,
                *(
                    partial(write_subtree, child)
                    for child in survey.sheets
                    if child.parent == sheet
                ),
            )

        write_subtree(survey.main)

    def upsert(layer: str, sheet_dfs: Mapping[Sheet, DataFrame]) -> None:
        def write(table: str, sheet: Sheet) -> None:
            df = sheet_dfs[sheet]
            key = survey.key(sheet)
            is_materialized = layer != "bronze"
            if not is_materialized:
                key = [*filter(None, (sheet.root, sheet.code))]
                df = _get_latest_records(df, key, sizes[sheet])
            layout = {
                "partition": ROUND_PARTITION_COLUMN,
                "sizes": sizes[sheet],
                "gathered": True,
            }
            publication.upsert(
                table, df, key, version_columns, from_files=is_materialized, **layout
            )

        write_parents_first(layer, sheet_dfs, write)

    def append(layer: str, sheet_dfs: Mapping[Sheet, DataFrame]) -> None:
        with publication.warehouse.publish(publication.run_id) as append_publication:
            write_parents_first(
                layer,
                sheet_dfs,
                lambda table, sheet: append_publication.append(
                    table, sheet_dfs[sheet], ROUND_PARTITION_COLUMN
                ),
            )

    def write_derived_layers() -> None:
        with scratch_folder(spark) as scratch:
            deduplicated = materialize_all(
                spark, _deduplicate_batch(batch, survey, sizes), scratch
            )
            layers_by_sheet = dict(
                zip(
                    batch,
                    run_concurrently(
                        spark,
                        *(
                            partial(_split_into_layers, deduplicated, sheet, survey)
                            for sheet in batch
                        ),
                    ),
                )
            )
            run_concurrently(
                spark,
                *(
                    partial(upsert, layer, _get_layer_sheets(layers_by_sheet, layer))
                    for layer in LAYERS[1:]
                ),
            )

    write_bronze = partial(
        upsert if survey.upserts_bronze else append,
        "bronze",
        _get_layer_sheets(batch, "bronze"),
    )
    run_concurrently(spark, write_derived_layers, write_bronze)


def write_layers(
    batch: Batch,
    survey: Survey,
    publication: Publication,
    *,
    keep_newer: bool = True,
    on_written: Callable[[str], None] = log_written,
) -> None:
    """Validate a batch against the table schemas and write it to a publication.

    Layers are written concurrently, with parent tables first within each layer. An append-only bronze
    layer is committed separately and is not rolled back on failure, because it records attempted loads.

    Args:
        keep_newer: whether to keep an existing row that came from a newer export than the incoming row.
        on_written: called with each table's name once its rows are written.
    """
    aligned_batch = align_to_table_schemas(batch, survey, publication)
    write_aligned_layers(
        aligned_batch,
        survey,
        publication,
        round_sizes(_get_layer_sheets(batch, "silver")),
        keep_newer,
        on_written,
    )


def publish_layers(
    batch: Batch, survey: Survey, warehouse: Warehouse, run: Run, **options: object
) -> None:
    """Run `write_layers` in a new publication, committing the upserted tables atomically."""
    with warehouse.publish(run.run_id) as publication:
        write_layers(batch, survey, publication, **options)
