"""Readers for the landing zone: raw sheet tables across exports, and their metadata tables.

A round is one survey in one state and cycle. It is exported several times, and every export is a full
snapshot of the submissions so far. Each sheet is one table with `export_id`, a `row_id` that preserves
the file order, and a string column per question.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct

from fieldlake.functions.casts import to_integer
from fieldlake.functions.names import ARTEFACT_PREFIX, header_column, get_sheet_headers
from fieldlake.functions.text import strip
from fieldlake.model import Sheet, Survey
from fieldlake.operators.columns import (
    drop_matching_columns,
    long_cells,
    normalize_blanks,
    sanitize_column_names,
    get_string_columns,
)
from fieldlake.operators.hierarchy import resolve_sheet_keys
from fieldlake.sources.spread import select_with_repartition
from fieldlake.surveys.sheets import SURVEY_SHEETS

# Sort keys from oldest to newest. Rows sort by export first, then by file order.
EXPORT_ORDER = ("exported_at", "export_id")
ROW_ORDER = (*EXPORT_ORDER, "row_id")

# Sheet schemas vary by form. The other tables have fixed schemas.
SCHEMAS = {
    "exports": """
        export_id BIGINT, survey STRING, round_name STRING, exported_at TIMESTAMP, form_code STRING,
        default_state STRING, default_cycle STRING, blank_is_approved BOOLEAN,
        sheets ARRAY<STRUCT<sheet: STRING, headers: ARRAY<STRING>>>""",
    "locations": """
        line_id BIGINT, round_name STRING, state_code STRING, state_label STRING, lga_code STRING,
        lga_label STRING, ward_code STRING, ward_label STRING, settlement_code STRING,
        settlement_label STRING, sample_count STRING""",
    "field_maps": """
        map_id BIGINT, survey STRING, sheet STRING, source_header STRING, db_name STRING, map_action STRING,
        recode STRING, code_labels ARRAY<STRUCT<code: STRING, label: STRING>>, db_type STRING,
        max_length INT, is_identifier BOOLEAN""",
    "workbooks": "workbook_id BIGINT, survey STRING, file_name STRING, landed_at TIMESTAMP, file_bytes BINARY",
    "rule_sentences": "rule_id BIGINT, sheet STRING, check_type STRING, sentence STRING",
    "partner_maps": "line_id BIGINT, sheet STRING, source_header STRING, partner_name STRING",
    "other_answers": "answer_id BIGINT, question STRING, answer STRING",
}

# Maximum export IDs pushed down to sheet scans as an IN list. Larger selections use a range filter and a semi join.
MAX_PUSHED_EXPORTS = 1_000

Transform = Callable[[DataFrame], DataFrame]

_ROUND_WINDOW = "OVER (PARTITION BY round_name ORDER BY exported_at, export_id)"


@dataclass(frozen=True)
class RoundSettings:
    """Round-level settings for exports that are loaded without an `exports` table."""

    round_name: str = ""
    default_state: str = ""
    default_cycle: str = ""
    blank_is_approved: bool = False

    def columns(self) -> dict[str, Column]:
        """Return the settings as literal columns for the `exports` table."""
        return {name: lit(value) for name, value in asdict(self).items()}


@dataclass(frozen=True)
class Landing:
    """A filtered view of a landing zone. All exports are selected by default.

    Attributes:
        table: loads a raw table by name.
        layout: the sheets of each survey.
        choice: filters the full `exports` table to the selected exports.
    """

    spark: SparkSession
    table: Callable[[str], DataFrame]
    layout: Mapping[str, Sequence[Sheet]] = field(default_factory=lambda: SURVEY_SHEETS)
    choice: Callable[[DataFrame], DataFrame] = field(default=lambda exports: exports)

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Landing:
        """Open a landing zone backed by the Parquet files or folders `<folder>/<name>.parquet`."""

        @cache
        def read_table(name: str) -> DataFrame:
            reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
            return reader.parquet(f"{folder}/{name}.parquet")

        return cls(spark, read_table)

    @classmethod
    def of_one_export(
        cls,
        survey: Survey,
        sheets: Mapping[Sheet, DataFrame],
        exported_at: datetime,
        settings: RoundSettings | None = None,
        locations: DataFrame | None = None,
    ) -> Landing:
        """Build a single-export landing zone from string DataFrames with the form's original headers.

        The export ID is `exported_at` in epoch seconds, and rows are ordered by `_index`.
        """
        spark = sheets[survey.main].sparkSession
        export_id = lit(int(exported_at.timestamp())).cast("bigint")
        sheet_headers = [
            struct(lit(sheet.name), lit(df.columns)) for sheet, df in sheets.items()
        ]
        export_columns = {
            "export_id": export_id,
            "survey": lit(survey.name),
            "exported_at": lit(exported_at),
            "form_code": lit(survey.name),
            "sheets": array(*sheet_headers).cast(
                "array<struct<sheet: string, headers: array<string>>>"
            ),
            **(settings or RoundSettings()).columns(),
        }
        tables = {
            "exports": spark.range(1).withColumns(export_columns).drop("id"),
            "locations": locations,
        }
        for sheet, df in sheets.items():
            sanitized_df = sanitize_column_names(
                drop_matching_columns(df, ARTEFACT_PREFIX + "*")
            )
            row_id = coalesce(to_integer(strip("_index"), "bigint"), lit(0))
            tables[sheet.name] = sanitized_df.withColumns(
                {"row_id": row_id, "export_id": export_id}
            )
        return cls.of_tables(spark, tables)

    @classmethod
    def of_tables(
        cls, spark: SparkSession, tables: Mapping[str, DataFrame | None]
    ) -> Landing:
        """Build a landing zone from DataFrames keyed by table name."""

        def get_table(name: str) -> DataFrame:
            if tables.get(name) is None:
                raise LookupError(f"This job needs the table {name!r}")
            return tables[name]

        return cls(spark, get_table)

    def narrowed(self, export_filter: Callable[[DataFrame], DataFrame]) -> Landing:
        """Return a copy that also applies `export_filter` to the `exports` table."""
        return replace(self, choice=lambda exports: export_filter(self.choice(exports)))

    def where(self, condition: Column | str) -> Landing:
        """Filter the exports by a condition on the columns of `exports`."""
        return self.narrowed(lambda exports: exports.where(condition))

    def without(self, excluded_df: DataFrame) -> Landing:
        """Exclude the exports whose `export_id` appears in `excluded_df`."""
        return self.narrowed(
            lambda exports: exports.join(
                excluded_df.select("export_id"), "export_id", "left_anti"
            )
        )

    def latest(self) -> Landing:
        """Keep only exports that are the latest in their round."""
        return self.where("next_export_id IS NULL")

    def of(self, survey: Survey, rounds: Sequence[str] | None = None) -> Landing:
        """Filter to one survey and, optionally, to `rounds`. Raise ValueError if a requested round has no exports."""
        filtered = replace(self, layout={survey.name: survey.sheets}).where(
            col("survey") == survey.name
        )
        if rounds is None:
            return filtered
        filtered = filtered.where(col("round_name").isin(list(rounds)))
        found_rounds = {
            name
            for (name,) in filtered.exports.select("round_name")
            .distinct()
            .take(len(rounds))
        }
        if missing_rounds := sorted(set(rounds) - found_rounds):
            raise ValueError(
                f"Survey {survey.name!r} has no exports in the rounds {missing_rounds}"
            )
        return filtered

    @cached_property
    def exports(self) -> DataFrame:
        """The selected exports, each with its position among all exports of its round.

        The position columns are `export_no` (1-based), `previous_export_id`, `next_export_id` and `next_exported_at`.
        """
        return self.choice(self._all_exports)

    @property
    def locations(self) -> DataFrame:
        """The per-round location lookup table, with cleaned codes, labels and counts."""
        locations_df = self.table("locations")
        return normalize_blanks(
            locations_df, set(locations_df.columns) - {"round_name"}
        )

    def exports_with(self, sheet: Sheet) -> DataFrame:
        """Return the selected exports whose survey includes the sheet."""
        return self.exports.where(col("survey").isin(self.surveys_with(sheet)))

    def delivered_columns(self, sheet: Sheet) -> DataFrame:
        """Return `export_id` and `column_name` for every header on the sheet in each export's form."""
        headers = explode(get_sheet_headers("sheets", lit(sheet.name))).alias("header")
        headers_df = self.exports_with(sheet).select("export_id", headers)
        return headers_df.select(
            "export_id", header_column("header").alias("column_name")
        )

    def questions(self, sheet: Sheet, among: Container[str] | None = None) -> list[str]:
        """Return the sheet's string column names, optionally restricted to those in `among`."""
        return [
            name
            for name in get_string_columns(self.table(sheet.name))
            if among is None or name in among
        ]

    def raw_cells(
        self, sheet: Sheet, *columns: str, at_scan: Transform | None = None
    ) -> DataFrame:
        """Return `row_id`, `export_id` and the raw `columns` of every row, without filtering by export.

        `at_scan` is a transform applied directly after the scan, before any shuffle.
        """
        df = at_scan(self.table(sheet.name)) if at_scan else self.table(sheet.name)
        return select_with_repartition(
            df, ["row_id", "export_id", *dict.fromkeys(columns)], by="row_id"
        )

    def cells(self, sheet: Sheet, *columns: str) -> DataFrame:
        """Return `raw_cells` with blanks normalized."""
        return normalize_blanks(self.raw_cells(sheet, *columns))

    def long_cells(self, sheet: Sheet, columns: Sequence[str]) -> DataFrame:
        """Unpivot `raw_cells` to one row per cell: `export_id`, `column_name` and `cell_value`."""
        return long_cells(self.raw_cells(sheet, *columns), columns, ["export_id"])

    def rows(
        self,
        sheet: Sheet,
        *columns: str,
        context: Sequence[Column | str] = (),
        raw: bool = False,
        at_scan: Transform | None = None,
    ) -> DataFrame:
        """Return the `cells` that belong to `exports_with(sheet)`, joined with the `context` columns of `exports`."""
        df = self.keep(self.raw_cells(sheet, *columns, at_scan=at_scan), sheet)
        if context:
            df = df.join(self._all_exports.select("export_id", *context), "export_id")
        return df if raw else normalize_blanks(df, columns)

    def keep(self, df: DataFrame, sheet: Sheet) -> DataFrame:
        """Filter `df` to the rows that belong to `exports_with(sheet)`."""
        if self._chosen is None:
            in_range_df = df.where(col("export_id").between(*self._chosen_range))
            return in_range_df.join(self.exports_with(sheet), "export_id", "left_semi")
        surveys = self.surveys_with(sheet)
        export_ids = ", ".join(
            str(export_id)
            for export_id, survey in self._chosen.items()
            if survey in surveys
        )
        return df.where(f"export_id IN ({export_ids or 'NULL'})")

    def keys(self, sheets: Sequence[Sheet]) -> DataFrame:
        """Return the `union_sheet_keys` result for `sheets`, which must include every repeat sheet's ancestors."""
        return resolve_sheet_keys(
            {sheet: self.rows(sheet, *sheet.key_columns) for sheet in sheets}
        )

    def surveys_with(self, sheet: Sheet) -> list[str]:
        """Return the names of the surveys that include the sheet."""
        return [survey for survey, sheets in self.layout.items() if sheet in sheets]

    @cached_property
    def _all_exports(self) -> DataFrame:
        return normalize_blanks(
            self.table("exports"), ["default_state", "default_cycle"]
        ).selectExpr(
            "*",
            f"row_number() {_ROUND_WINDOW} AS export_no",
            f"lag(export_id) {_ROUND_WINDOW} AS previous_export_id",
            f"lead(export_id) {_ROUND_WINDOW} AS next_export_id",
            f"lead(exported_at) {_ROUND_WINDOW} AS next_exported_at",
        )

    @cached_property
    def _chosen(self) -> dict[int, str] | None:
        """A map of selected export ID to survey name, or None if there are more than `MAX_PUSHED_EXPORTS`."""
        export_rows = self.exports.select("export_id", "survey").take(
            MAX_PUSHED_EXPORTS + 1
        )
        return (
            dict(sorted(map(tuple, export_rows)))
            if len(export_rows) <= MAX_PUSHED_EXPORTS
            else None
        )

    @cached_property
    def _chosen_range(self) -> tuple[int, int]:
        return tuple(self.exports.agg(F.min("export_id"), F.max("export_id")).first())
