"""Find exports that cannot be loaded into tables keyed by UUID and row index.

These keys are stable only while a submission keeps its index in the export. Deleting a submission shifts
all later indexes, so loading an export that has renumbered a stored submission would create a duplicate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from fieldlake.folders import materialize
from fieldlake.model import Sheet
from fieldlake.operators.bloom import bloom_prefilter
from fieldlake.operators.checks import find_empty_sheets, find_unmatched_keys
from fieldlake.operators.hierarchy import HOUSEHOLD_JOIN_KEYS
from fieldlake.operators.issues import to_findings
from fieldlake.operators.joins import join_aggregates, shuffled, union_sheets, union_all
from fieldlake.sources.landing import EXPORT_ORDER
from fieldlake.surveys.sheets import HOUSEHOLDS


def _build_rejection_findings(df: DataFrame, check_type: str, issue: str) -> DataFrame:
    return to_findings(
        df, layer="raw", check_type=check_type, blocking=True, issue=issue
    )


def _find_per_export_rejections(
    keys: Mapping[Sheet, DataFrame],
    exports: DataFrame,
    stored_households: DataFrame | None,
) -> DataFrame:
    """Return the rejection findings that do not depend on other exports in the batch."""
    households = keys[HOUSEHOLDS]
    row_count = count("*").alias("row_count")
    repeats = union_sheets(
        {sheet.name: df for sheet, df in keys.items() if sheet.parent}
    )
    orphans = find_unmatched_keys(
        repeats,
        households,
        {**HOUSEHOLD_JOIN_KEYS, "_parent_index": "_index"},
        ["sheet"],
    )
    orphans = orphans.groupBy("export_id", "sheet").agg(
        F.sum("row_count").alias("row_count")
    )
    null_key_counts = (
        households.where("_uuid IS NULL OR _index IS NULL")
        .groupBy("export_id")
        .agg(row_count)
    )
    finding_dfs = [
        _build_rejection_findings(
            find_empty_sheets(keys, exports), "empty_sheet", "The sheet has no rows"
        ),
        _build_rejection_findings(
            null_key_counts, "blank_key", "Households lack a uuid or an index"
        ),
        _build_rejection_findings(
            orphans, "no_parent", "Rows match no household's uuid and index"
        ),
    ]
    if stored_households is not None:
        # Skip stored exports: they have already passed this check and must not be compared with themselves.
        incoming = households.join(
            stored_households.select("export_id").distinct(), "export_id", "left_anti"
        )
        candidates = bloom_prefilter(stored_households, households, ["_uuid"])
        joined = join_aggregates(
            incoming,
            shuffled(candidates),
            ["_uuid"],
            lowest=F.min("_index"),
            highest=F.max("_index"),
        )
        conflict_counts = (
            joined.where("_index != lowest OR _index != highest")
            .groupBy("export_id")
            .agg(row_count)
        )
        finding_dfs.append(
            _build_rejection_findings(
                conflict_counts,
                "identity_conflict",
                "Submissions are stored under another index",
            )
        )
    return union_all(finding_dfs)


def _find_conflicting_exports(
    index_ranges: DataFrame, is_baseline: Column
) -> DataFrame:
    """Return exports whose index for a UUID differs from that in any older export matching `is_baseline`."""
    prior_window = (
        Window.partitionBy("_uuid")
        .orderBy(*EXPORT_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    min_index = col("lowest")
    max_index = col("highest")
    prior_min = F.min(when(is_baseline, min_index))
    prior_max = F.max(when(is_baseline, max_index))
    has_conflict = (prior_min.over(prior_window) != max_index) | (
        prior_max.over(prior_window) != min_index
    )
    return (
        index_ranges.withColumn("differs", has_conflict)
        .where("differs")
        .select("export_id")
        .distinct()
    )


def _find_renumbered_exports(households: DataFrame, scratch_dir: str) -> DataFrame:
    """Return exports that conflict with an older accepted export, ignoring conflicts with rejected ones.

    An export that conflicts with no older export is always accepted, so each iteration rejects those that
    conflict with such an export and repeats without them. One iteration is almost always enough. Rows are
    first aggregated to one per export and UUID, so each window partition is bounded by the number of exports.
    """
    index_aggs = [F.min("_index").alias("lowest"), F.max("_index").alias("highest")]
    uuid_window = Window.partitionBy("_uuid")
    has_multiple_indexes = F.min("lowest").over(uuid_window) != F.max("highest").over(
        uuid_window
    )
    index_ranges = (
        households.groupBy("_uuid", *EXPORT_ORDER)
        .agg(*index_aggs)
        .withColumn("contested", has_multiple_indexes)
    )
    index_ranges = materialize(index_ranges.where("contested"), scratch_dir)
    rejected_dfs = [index_ranges.select("export_id").limit(0)]
    while not (
        conflicting_exports := materialize(
            _find_conflicting_exports(index_ranges, lit(True)), scratch_dir
        )
    ).isEmpty():
        flagged = index_ranges.join(
            conflicting_exports.withColumn("doubtful", lit(True)), "export_id", "left"
        )
        rejected_dfs.append(
            materialize(
                _find_conflicting_exports(flagged, isnull("doubtful")), scratch_dir
            )
        )
        index_ranges = index_ranges.join(rejected_dfs[-1], "export_id", "left_anti")
    return union_all(rejected_dfs)


def find_rejections(
    sheets: Mapping[Sheet, DataFrame],
    exports: DataFrame,
    stored_households: DataFrame | None,
    scratch_dir: str,
) -> DataFrame:
    """Return one blocking finding per reason to reject an export, as if the exports were synced oldest first.

    Args:
        sheets: the cleaned rows of the `exports`, with `exported_at`.
        stored_households: the raw households stored by earlier runs, if any.
        scratch_dir: a scratch directory, which must outlive the result.
    """
    keys = {
        sheet: df.select(*EXPORT_ORDER, *sheet.id_parts) for sheet, df in sheets.items()
    }
    per_export_findings = materialize(
        _find_per_export_rejections(keys, exports, stored_households), scratch_dir
    )
    renumbered = _find_renumbered_exports(
        keys[HOUSEHOLDS].join(per_export_findings, "export_id", "left_anti"),
        scratch_dir,
    )
    conflict_findings = _build_rejection_findings(
        renumbered,
        "identity_conflict",
        "An older export gave submissions another index",
    )
    return materialize(per_export_findings.unionByName(conflict_findings), scratch_dir)
