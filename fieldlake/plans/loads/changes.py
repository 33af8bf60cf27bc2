"""Change detection: compare full exports with the silver layer to find new, edited or re-reviewed submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, expr, lag, lit, struct, when

from fieldlake.model import Survey
from fieldlake.operators.hierarchy import ROOT_JOIN_KEYS
from fieldlake.operators.joins import join_aggregates, shuffled
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.landing import EXPORT_ORDER


def compare_with_silver(
    incoming: DataFrame, survey: Survey, warehouse: Warehouse, keep_newer: bool = True
) -> DataFrame:
    """Return `export_id`, `root_uuid` and a `delivered` flag for the silver main-sheet rows of validated exports.

    Exports are applied oldest first. A root is delivered if, at that point, it is missing from silver or its uuid or
    status differs. Only unchanged roots are skipped, so the stored state always equals the previous occurrence,
    and all exports can be evaluated in one pass. A root occurs at most once per export.

    Args:
        keep_newer: whether to also skip late-arriving roots, whose stored row came from a newer export.
    """
    main_sheet = survey.main
    state = struct(
        *(
            survey.plain_name(main_sheet, name)
            for name in (main_sheet.uuid, main_sheet.status)
        )
    )
    export_order = struct(*EXPORT_ORDER)
    stored = warehouse.find_keys(
        survey.table("silver", main_sheet), incoming.select("root_uuid")
    )
    stored_state = (incoming.limit(0) if stored is None else stored).select(
        "root_uuid", state.alias("held"), export_order.alias("since")
    )
    joined = incoming.select(
        *ROOT_JOIN_KEYS, state.alias("state"), export_order.alias("age")
    ).join(shuffled(stored_state), "root_uuid", "left")
    is_late = expr("coalesce(age < since, false)") if keep_newer else lit(False)
    previous_state = lag(when(~is_late, col("state"))).over(
        Window.partitionBy("root_uuid").orderBy("age")
    )
    is_unchanged = col("state").eqNullSafe(coalesce(previous_state, "held"))
    return joined.select(*ROOT_JOIN_KEYS, (~is_late & ~is_unchanged).alias("delivered"))


def count_deliveries(delivery_flags: DataFrame, exports: DataFrame) -> DataFrame:
    """Return `roots_delivered` and `roots_skipped` for each `export_id`, including zero counts."""
    count_exprs = {
        "roots_delivered": count_if("delivered"),
        "roots_skipped": count_if(~col("delivered")),
    }
    return join_aggregates(
        exports.select("export_id"), delivery_flags, ["export_id"], **count_exprs
    ).fillna(0)
