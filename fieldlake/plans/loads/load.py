"""Load the layered tables: link the sheets, validate them, then publish the exports that passed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from fieldlake.folders import materialize, scratch_folder, write_and_reload
from fieldlake.model import Run, Sheet, Survey
from fieldlake.operators.hierarchy import ROOT_JOIN_KEYS
from fieldlake.operators.issues import get_blocked_exports, add_run_metadata
from fieldlake.operators.joins import join_on, shuffled
from fieldlake.plans.loads.changes import compare_with_silver, count_deliveries
from fieldlake.plans.loads.counts import (
    COUNT_KEY,
    FIT_FOR_GOLD,
    ObservedStore,
    compute_step_counts,
)
from fieldlake.plans.loads.gate import blocking_findings, warning_findings
from fieldlake.plans.loads.layers import link_survey, create_scratch_store, to_layers
from fieldlake.plans.loads.writing import (
    LAYERS,
    Batch,
    inherit_stored_encryption,
    filter_batch_by_exports,
    align_to_table_schemas,
    log_written,
    round_sizes,
    write_aligned_layers,
)
from fieldlake.session import run_concurrently
from fieldlake.sinks.review_files import write_review_files
from fieldlake.sinks.warehouse import Publication, Warehouse
from fieldlake.sources.landing import Landing


@dataclass(frozen=True)
class LoadReport:
    """The findings and metrics of a load.

    Attributes:
        findings: blocking findings and warnings, in the schema of `operators.issues`.
        row_counts: `row_count` per `export_id`, `sheet` and `layer`, with the export's `would_load` flag.
        folder: the run's report folder, which includes the findings as CSV.
        counts: row counts per step and export, from `counts.compute_step_counts`.
        totals: returns the same counts across all exports, as observed while linking the sheets.
        rows_written: returns the number of rows written to new files per merged table, which measures merge cost.
        deliveries: with `only_changed`, `roots_delivered` and `roots_skipped` for each export that passed.
    """

    findings: DataFrame
    row_counts: DataFrame
    folder: str
    counts: DataFrame
    totals: Callable[[], Mapping[tuple[str, str, str], tuple[int, int]]]
    rows_written: Callable[[], Mapping[str, int]]
    deliveries: DataFrame | None


def load_survey(
    landing: Landing,
    survey: Survey,
    warehouse: Warehouse,
    run: Run,
    *,
    rounds: Sequence[str] | None = None,
    dry_run: bool = False,
    only_changed: bool = False,
    keep_newer: bool = True,
    on_written: Callable[[str], None] = log_written,
    earlier_findings: DataFrame | None = None,
    publication: Publication | None = None,
) -> LoadReport:
    """Load a survey's exports into its layered tables, for all rounds or only the given ones.

    All exports are processed in one pass, with the same result as loading them sequentially, oldest first:
    each key gets its row from the latest export that passed the quality gate. Findings are logged
    for blocked exports too. The upserted tables are committed last, so any failure leaves them
    unchanged. A dry run performs the same checks and writes only to the run's folder. Submissions previously
    erased from this warehouse are skipped.

    Args:
        survey: the column mappings and policies. `sources.field_maps.with_maps` reads the mappings from a table.
        only_changed: merge only submissions that are missing from silver or have a different uuid or status. Full
            exports are still validated and stored in bronze, and all other stored rows keep their run ID.
        keep_newer, on_written: see `writing.write_layers`.
        earlier_findings: findings from the caller's own checks. They are logged and can block exports like any other.
        publication: a publication that the caller will commit, so that several loads become visible together.
    """
    spark = landing.spark
    selected = landing.of(survey, rounds)
    folder = warehouse.run_folder(run.run_id)
    publication_context = (
        nullcontext(publication) if publication else warehouse.publish(run.run_id)
    )
    with scratch_folder(spark) as scratch, publication_context as active_publication:
        survey = inherit_stored_encryption(survey, active_publication)
        observed_store = ObservedStore(create_scratch_store(scratch), survey)
        linked = exclude_erased_submissions(
            link_survey(selected, survey, observed_store, for_checks=dry_run),
            survey,
            warehouse,
        )
        to_write = {} if dry_run else linked

        def run_blocking_checks() -> DataFrame:
            findings_df = blocking_findings(linked, selected.exports, survey)
            return materialize(
                (
                    findings_df
                    if earlier_findings is None
                    else findings_df.unionByName(earlier_findings)
                ),
                scratch,
            )

        def build_batch() -> Batch:
            layers_by_sheet = {
                sheet: to_layers(df, sheet, survey, run)
                for sheet, df in to_write.items()
            }
            return align_to_table_schemas(layers_by_sheet, survey, active_publication)

        # The layers and warnings are lazy: they are planned here and executed after the quality gate.
        build_warnings = partial(warning_findings, linked, selected.exports, survey)
        gate_findings, sizes, batch, warnings = run_concurrently(
            spark,
            run_blocking_checks,
            partial(round_sizes, to_write),
            build_batch,
            build_warnings,
        )

        def log_findings() -> DataFrame:
            findings_df = add_run_metadata(gate_findings.unionByName(warnings), run)
            stored = (
                materialize(findings_df, folder)
                if dry_run
                else warehouse.append(survey.issue_table, findings_df, run.run_id)
            )
            write_review_files(stored, f"{folder}/findings")
            return stored

        def write_counts() -> DataFrame:
            step_counts = compute_step_counts(
                linked, selected.exports, survey, get_blocked_exports(gate_findings)
            )
            stored = write_and_reload(
                add_run_metadata(step_counts, run), f"{folder}/counts"
            )
            if not dry_run:
                active_publication.upsert(
                    survey.log_table("counts"),
                    stored,
                    ["_run_id", *COUNT_KEY],
                    from_files=True,
                    sizes={},
                )
            return stored

        def write_batch() -> DataFrame | None:
            passed = selected.without(get_blocked_exports(gate_findings))
            deliveries = None
            valid_batch = filter_batch_by_exports(passed, batch)
            if only_changed and valid_batch:
                compared = compare_with_silver(
                    valid_batch[survey.main]["silver"], survey, warehouse, keep_newer
                )
                change_status = materialize(compared, scratch)
                deliveries = write_and_reload(
                    count_deliveries(change_status, passed.exports),
                    f"{folder}/deliveries",
                )
                valid_batch = _filter_delivered_submissions(
                    valid_batch, change_status.where("delivered")
                )
            write_aligned_layers(
                valid_batch, survey, active_publication, sizes, keep_newer, on_written
            )
            return deliveries

        findings, counts, deliveries = run_concurrently(
            spark, log_findings, write_counts, write_batch
        )
    get_rows_written = partial(
        active_publication.rows_written,
        {survey.table(layer, sheet) for layer in LAYERS for sheet in survey.sheets},
    )
    row_counts = _row_counts(counts, get_blocked_exports(findings), survey)
    return LoadReport(
        findings,
        row_counts,
        folder,
        counts,
        observed_store.totals,
        get_rows_written,
        deliveries,
    )


def exclude_erased_submissions(
    linked: Mapping[Sheet, DataFrame], survey: Survey, warehouse: Warehouse
) -> dict[Sheet, DataFrame]:
    """Filter the linked sheets to exclude submissions that have an erasure receipt in the warehouse."""
    if (receipts := warehouse.find(survey.receipt_table)) is None:
        return dict(linked)
    erased_roots = receipts.select("root_uuid").distinct()
    return {
        sheet: join_on(df, erased_roots, ["root_uuid"], "left_anti")
        for sheet, df in linked.items()
    }


def _row_counts(
    counts: DataFrame, blocked_exports: DataFrame, survey: Survey
) -> DataFrame:
    layer = col("layer")
    restricted_sheets = [
        sheet.name for sheet in survey.sheets if survey.identifiers(sheet)
    ]
    return (
        counts.where(col("measure") == FIT_FOR_GOLD)
        .join(blocked_exports.withColumn("blocked", lit(True)), "export_id", "left")
        .withColumn("layer", explode(lit(list(LAYERS))))
        .where((layer != "restricted") | col("sheet").isin(restricted_sheets))
        .selectExpr(
            "export_id",
            "sheet",
            "layer",
            "if(layer IN ('bronze', 'silver'), rows_in, rows_hit) AS row_count",
            "blocked IS NULL AS would_load",
        )
    )


def _filter_delivered_submissions(batch: Batch, roots: DataFrame) -> Batch:
    """Filter every layer of the batch except bronze to the submissions in `roots`."""

    def filter_layer(layer: str, df: DataFrame) -> DataFrame:
        return (
            df
            if layer == "bronze"
            else join_on(df, shuffled(roots), ROOT_JOIN_KEYS, "left_semi")
        )

    return {
        sheet: {layer: filter_layer(layer, df) for layer, df in layers.items()}
        for sheet, layers in batch.items()
    }
