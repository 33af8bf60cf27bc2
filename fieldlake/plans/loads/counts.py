"""Load audit metrics: places decoded, rows approved and matched, values standardized, and rows loaded.

Linking records each step's outcome on the rows, so counting never rescans the sheets. Totals are observed
while the linked rows are written. Per-export counts come from the same pass that computes the layer sizes.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array_contains, col, expr, lit

from fieldlake.functions.names import column_of, quoted, get_sheet_headers
from fieldlake.functions.recodes import SELECTED_VALUES, UNSELECTED_VALUES
from fieldlake.model import ApprovalPolicy, Sheet, Survey
from fieldlake.operators.approval import APPROVED
from fieldlake.operators.columns import get_string_columns
from fieldlake.operators.hierarchy import RAW_VALUE_PREFIX, ROOT_JOIN_KEYS
from fieldlake.operators.joins import inline_literal_rows, union_sheets
from fieldlake.plans.loads.layers import Store

COUNT_KEY = ("export_id", "sheet", "measure", "header")

# The measure that counts a sheet's rows eligible for gold, whether or not their export passes validation.
FIT_FOR_GOLD = "fit_for_gold"


class Measure(NamedTuple):
    """A step metric on a linked sheet, as SQL predicates: `examined` selects input rows, `hit` the matching subset."""

    name: str
    header: str
    examined: str
    hit: str


def measures_of(linked_df: DataFrame, sheet: Sheet, survey: Survey) -> list[Measure]:
    """Return a sheet's measures. `loaded` counts retained rows and applies only if their export passes validation."""
    string_columns = set(get_string_columns(linked_df))
    measures = []
    approved_sql = (
        f"{sheet.status} = '{APPROVED}'" if sheet.status in string_columns else "false"
    )
    cascade_sql = f"{approved_sql} AND _matched" if sheet.parent else approved_sql
    retained_sql = (
        cascade_sql if survey.approval is ApprovalPolicy.CASCADE else "_approved"
    )
    for name in () if sheet.parent else survey.place_codes:
        changed_sql = (
            f"{name} IS DISTINCT FROM {RAW_VALUE_PREFIX}{name}"
            if name in string_columns
            else "false"
        )
        measures.append(Measure("decoded", name, "true", changed_sql))
    measures.append(Measure("approved", "", "true", approved_sql))
    if sheet.parent:
        measures.append(Measure("matched", "", approved_sql, "_matched"))
    for header in survey.standardized.get(sheet, ()):
        is_flag_sql = (
            f"{quoted(column_of(header))} IN {SELECTED_VALUES + UNSELECTED_VALUES}"
            if column_of(header) in string_columns
            else "false"
        )
        measures.append(Measure("standardized", header, retained_sql, is_flag_sql))
    return [*measures, Measure("loaded", "", retained_sql, "true")]


def _build_count_exprs(measures: list[Measure]) -> dict[str, Column]:
    count_exprs = {}
    for i, measure in enumerate(measures):
        count_exprs[f"in_{i}"] = expr(f"count_if({measure.examined}) AS in_{i}")
        count_exprs[f"hit_{i}"] = expr(
            f"count_if({measure.examined} AND {measure.hit}) AS hit_{i}"
        )
    return count_exprs


class ObservedStore:
    """A `Store` that collects each linked sheet's measures in the same job that writes it.

    Spark accumulates metrics from a job's final stage once per task, so task retries do not inflate the counts.
    """

    def __init__(self, store: Store, survey: Survey) -> None:
        self._store, self._survey = store, survey
        self._observed: dict[str, tuple[list[Measure], Observation]] = {}

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        for sheet in (sheet for sheet in self._survey.sheets if sheet.name == name):
            measures, observation = self._observed[name] = (
                measures_of(df, sheet, self._survey),
                Observation(),
            )
            df = df.observe(observation, *_build_count_exprs(measures).values())
        return self._store(name, df)

    def totals(self) -> dict[tuple[str, str, str], tuple[int, int]]:
        """Return examined and hit row counts by sheet, measure and header, across all exports before validation."""
        totals = {}
        for sheet, (measures, observation) in self._observed.items():
            metrics = observation.get
            for i, measure in enumerate(measures):
                name = "kept" if measure.name == "loaded" else measure.name
                totals[sheet, name, measure.header] = (
                    metrics[f"in_{i}"],
                    metrics[f"hit_{i}"],
                )
        return totals


def _count_sheet_measures(
    linked_df: DataFrame, sheet: Sheet, measures: list[Measure]
) -> DataFrame:
    """Return `rows_in` and `rows_hit` per export and measure index (`place`), with `FIT_FOR_GOLD` at the last index."""
    count_exprs, df, gold_index = (
        _build_count_exprs([*measures, Measure(FIT_FOR_GOLD, "", "true", "_approved")]),
        linked_df,
        len(measures),
    )
    if not sheet.parent:
        # If any submission of a root is approved, all main-sheet rows with that root are eligible for gold.
        count_exprs[f"hit_{gold_index}"] = expr(
            f"if(max(_approved), count(*), 0) AS hit_{gold_index}"
        )
        df = linked_df.groupBy(*ROOT_JOIN_KEYS).agg(*count_exprs.values())
        count_exprs = {name: expr(f"sum({name}) AS {name}") for name in count_exprs}
    structs_sql = ", ".join(
        f"({i} AS place, in_{i} AS rows_in, hit_{i} AS rows_hit)"
        for i in range(gold_index + 1)
    )
    return (
        df.groupBy("export_id")
        .agg(*count_exprs.values())
        .selectExpr("export_id", f"inline(array({structs_sql}))")
    )


def compute_step_counts(
    linked_dfs: Mapping[Sheet, DataFrame],
    exports: DataFrame,
    survey: Survey,
    blocked_exports: DataFrame,
) -> DataFrame:
    """Return `rows_in` and `rows_hit` per `COUNT_KEY`, including zeros. Headers absent from an export are skipped."""
    measures_by_sheet = {
        sheet: measures_of(df, sheet, survey) for sheet, df in linked_dfs.items()
    }
    counts = union_sheets(
        {
            sheet.name: _count_sheet_measures(linked_dfs[sheet], sheet, measures)
            for sheet, measures in measures_by_sheet.items()
        }
    )
    measure_rows = [
        {"sheet": sheet.name, "place": i, "measure": name, "header": header}
        for sheet, measures in measures_by_sheet.items()
        for i, (name, header, *_) in enumerate([*measures, (FIT_FOR_GOLD, "")])
    ]
    expected_measures = (
        exports.join(
            blocked_exports.withColumn("blocked", lit(True)), "export_id", "left"
        )
        .select(
            "*",
            inline_literal_rows(
                measure_rows, "sheet STRING, place INT, measure STRING, header STRING"
            ),
        )
        .where(
            (col("header") == "")
            | array_contains(get_sheet_headers("sheets", col("sheet")), col("header"))
        )
    )
    return expected_measures.join(
        counts, ["export_id", "sheet", "place"], "left"
    ).selectExpr(
        *COUNT_KEY,
        "coalesce(rows_in, 0) AS rows_in",
        "if(blocked AND measure = 'loaded', 0, coalesce(rows_hit, 0)) AS rows_hit",
    )
