"""Six-step coverage pipeline. Each step persists its output, so a run can stop after any step and resume later."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Flag, auto
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from fieldlake.folders import materialize, scratch_folder
from fieldlake.model import Field, Run, Sheet, Survey
from fieldlake.operators.checks import find_empty_sheets
from fieldlake.operators.columns import get_string_columns
from fieldlake.operators.issues import (
    to_findings,
    get_blocked_exports,
    add_run_metadata,
)
from fieldlake.operators.joins import join_on, join_aggregates, shuffled, union_all
from fieldlake.operators.rule_table import get_checked_columns, evaluate_checks
from fieldlake.operators.rules import Rule, evaluate_rules
from fieldlake.plans.coverage.extracts import (
    STATE_CYCLE_PARTITIONS,
    build_partner_extract,
    rule_findings,
)
from fieldlake.plans.coverage.partner_maps import (
    PartnerColumns,
    to_extract_lines,
    missing_source_findings,
    resolve_partner_maps,
    write_extract,
)
from fieldlake.plans.coverage.saved_steps import STEP_DEPENDENCIES, StepOutputStore
from fieldlake.plans.coverage.sync import sync_sheets
from fieldlake.plans.loads.gate import blocking_findings, warning_findings
from fieldlake.plans.loads.layers import (
    TYPED_LAYER,
    link_survey,
    create_scratch_store,
    to_bronze,
    to_silver,
    to_typed,
)
from fieldlake.plans.loads.load import exclude_erased_submissions
from fieldlake.plans.loads.writing import filter_batch_by_exports, write_layers
from fieldlake.session import run_concurrently
from fieldlake.sinks.warehouse import Publication, Warehouse
from fieldlake.sources.landing import Landing
from fieldlake.sources.rule_sheet import parse_rule_checks, unreadable_clauses
from fieldlake.surveys.coverage import (
    COVERAGE,
    DRUG_RULES,
    PARTNER_COLUMNS,
    PARTNER_RULES,
)
from fieldlake.surveys.sheets import HOUSEHOLDS, TREATMENTS

ALL_STEPS = tuple(STEP_DEPENDENCIES)

# Columns retained for a row that fails a rule. `row_count` is the number of extract lines the row appears in.
_FAILED_ROW_COLUMNS = ("row_id", "export_id", "row_count")


class Target(Flag):
    """Target tables for the load in step 6."""

    LAYERED = auto()
    RAW_AND_CLEAN = auto()
    BOTH = LAYERED | RAW_AND_CLEAN


@dataclass(frozen=True)
class CoverageRun:
    """A pipeline run over the selected coverage exports in a landing zone.

        1 decode and key ─┬─ 2 rename ── 5 approve and type ─┐
                          └─ 3 extract ─ 4 validate ─────────┴─ 6 check keys and load

    Each step reads the latest saved output of its upstream steps and raises `MissingStepError` if that output is
    missing or stale for any export. An export therefore reaches a target only if its current version passed step 4.

    Attributes:
        partner_maps: optional `partner_maps` table. If set, step 3 takes the extract columns from it instead of
            from `partner_columns`, and also writes the partner files to the run folder.
        rule_sheet: optional `rule_sentences` table. If set, step 4 evaluates its rules instead of `rules`.
    """

    landing: Landing
    warehouse: Warehouse
    run: Run
    survey: Survey = COVERAGE
    partner_columns: Mapping[Sheet, Sequence[Field]] = field(
        default_factory=lambda: PARTNER_COLUMNS
    )
    rules: Mapping[Sheet, Sequence[Rule]] = field(default_factory=lambda: PARTNER_RULES)
    partner_maps: DataFrame | None = None
    rule_sheet: DataFrame | None = None
    target: Target = Target.LAYERED

    def execute(
        self, steps: Iterable[int] = ALL_STEPS, *, dry_run: bool = False
    ) -> None:
        """Run the given steps in order. A dry run saves step outputs but does not write to target or issue tables."""
        step_handlers = {
            1: self._decode,
            2: self._rename,
            3: (
                self._extract
                if self.partner_maps is None
                else partial(self._extract_by_maps, dry_run)
            ),
            4: partial(self._validate, dry_run),
            5: self._approve,
            6: partial(self._load, dry_run),
        }
        requested_steps = sorted(set(steps))
        if unknown_steps := [
            step for step in requested_steps if step not in step_handlers
        ]:
            raise ValueError(f"There are no steps {unknown_steps}")
        for step in requested_steps:
            with self.saved.saving(step, self.run.run_id) as publication:
                step_handlers[step](publication)

    def outcomes(self) -> DataFrame:
        """Summarize the result of each export after step 6.

        Returns `extract_rows` (rows in the child extract), rule `findings`, `failed_lines` (findings weighted by the
        number of extract lines for the failing row), `approved_households`, and `outcome`: the first match among
        `empty_sheet`, `rule_findings`, `sync_refused`, `bad_keys`, `empty_gold` and `loaded`.
        """
        store = self.saved
        store.require(*ALL_STEPS)
        blocking_df = union_all(
            [store.read(4, "findings"), store.read(6, "findings")]
        ).where("blocking")
        failure_reason = (
            when(col("layer") == "raw", "sync_refused")
            .when(
                col("check_type").isin("empty_sheet", "empty_gold"), col("check_type")
            )
            .when(isnotnull("rule_id"), "rule_findings")
            .otherwise("bad_keys")
        )
        facts = union_all(
            [
                store.exports.select("export_id"),
                store.read(3, TREATMENTS.name).select(
                    "export_id", lit("extracted").alias("fact")
                ),
                store.read(5, HOUSEHOLDS.name).select(
                    "export_id", lit("approved").alias("fact")
                ),
                blocking_df.select(
                    "export_id", failure_reason.alias("fact"), "row_count"
                ),
            ]
        )

        def count_fact(fact: str) -> Column:
            return count_if(col("fact") == fact)

        reasons = (
            "empty_sheet",
            "rule_findings",
            "sync_refused",
            "bad_keys",
            "empty_gold",
        )
        return facts.groupBy("export_id").agg(
            count_fact("extracted").alias("extract_rows"),
            count_fact("rule_findings").alias("findings"),
            expr("sum(if(fact = 'rule_findings', row_count, 0))").alias("failed_lines"),
            count_fact("approved").alias("approved_households"),
            coalesce(
                *(when(count_fact(reason) > 0, reason) for reason in reasons),
                lit("loaded"),
            ).alias("outcome"),
        )

    @cached_property
    def saved(self) -> StepOutputStore:
        """The step output store for this run's exports."""
        return StepOutputStore(self.warehouse, self.survey, self._chosen.exports)

    @cached_property
    def _chosen(self) -> Landing:
        return self.landing.of(self.survey)

    def _decode(self, publication: Publication) -> None:
        write_output = partial(self.saved.write, publication, 1)

        def link_sheets() -> None:
            if self.survey.receipt_table not in publication.before:
                link_survey(self._chosen, self.survey, write_output)
                return
            # Link first: repeat rows need their household's root id before they can be excluded along with it.
            with scratch_folder(self.warehouse.spark) as scratch_dir:
                linked_dfs = link_survey(
                    self._chosen, self.survey, create_scratch_store(scratch_dir)
                )
                self._save(
                    publication,
                    1,
                    exclude_erased_submissions(linked_dfs, self.survey, self.warehouse),
                )

        run_concurrently(
            self.warehouse.spark,
            link_sheets,
            partial(write_output, "exports", self._chosen.exports),
        )

    def _rename(self, publication: Publication) -> None:
        silver_dfs = {
            sheet: to_silver(df, sheet, self.survey, self.run)
            for sheet, df in self.saved.sheets(1).items()
        }
        self._save(publication, 2, silver_dfs)

    def _extract(self, publication: Publication) -> None:
        decoded_dfs = self.saved.sheets(1)
        extracts = {
            sheet: to_extract_lines(
                build_partner_extract(
                    decoded_dfs[sheet], sheet, decoded_dfs[HOUSEHOLDS], columns
                )
            )
            for sheet, columns in self.partner_columns.items()
        }
        self._save(publication, 3, extracts)

    def _extract_by_maps(self, dry_run: bool, publication: Publication) -> None:
        spark = self.warehouse.spark
        run_dir = self.warehouse.run_folder(self.run.run_id)
        decoded_dfs = self.saved.sheets(1)
        exports = self.saved.read(1, "exports")
        partition_values = (
            decoded_dfs[HOUSEHOLDS]
            .select("export_id", *STATE_CYCLE_PARTITIONS.values())
            .distinct()
        )

        def publish_extract(sheet: Sheet) -> DataFrame:
            resolved_maps = resolve_partner_maps(exports, self.partner_maps, sheet)
            with scratch_folder(spark) as scratch_dir:
                columns = PartnerColumns.of(resolved_maps, sheet, scratch_dir)
                extract_df = columns.extract(
                    decoded_dfs[sheet], decoded_dfs[HOUSEHOLDS]
                )
                saved_df = self.saved.write(publication, 3, sheet.name, extract_df)
                write_extract(
                    saved_df,
                    materialize(partition_values, scratch_dir),
                    f"{run_dir}/partners/{sheet.name}",
                )
            return missing_source_findings(resolved_maps)

        warnings = run_concurrently(
            spark, *(partial(publish_extract, sheet) for sheet in self.partner_columns)
        )
        self._log(publication, 3, union_all(warnings), dry_run)

    def _extracted_rows(self, decoded_df: DataFrame, sheet: Sheet) -> DataFrame:
        """Return the full source rows of an extract, since the extract itself lacks columns that rules depend on."""
        counts = (
            self.saved.read(3, sheet.name)
            .groupBy("export_id", "child_row_id")
            .agg(count("*").alias("row_count"))
        )
        return join_on(
            decoded_df,
            shuffled(counts),
            {"export_id": "export_id", "row_id": "child_row_id"},
        )

    def _failures(
        self,
        decoded_dfs: Mapping[Sheet, DataFrame],
        exports: DataFrame,
        scratch_dir: str,
    ) -> Iterator[tuple[Sheet, DataFrame]]:
        """Yield the rule failures for each extract, using `rule_sheet` if set and `rules` otherwise."""
        if self.rule_sheet is None:
            for sheet, rules in self.rules.items():
                yield sheet, evaluate_rules(
                    self._extracted_rows(decoded_dfs[sheet], sheet),
                    rules,
                    _FAILED_ROW_COLUMNS,
                )
            return
        checks = materialize(parse_rule_checks(self.rule_sheet), scratch_dir)
        for sheet in self.partner_columns:
            sheet_checks = checks.where(col("sheet") == sheet.name)
            df = self._extracted_rows(decoded_dfs[sheet], sheet)
            projected_df = df.select(
                *_FAILED_ROW_COLUMNS,
                *get_checked_columns(sheet_checks, get_string_columns(df)),
            )
            yield sheet, evaluate_checks(
                projected_df, sheet_checks, exports, sheet.name, _FAILED_ROW_COLUMNS
            )

    def _validate(self, dry_run: bool, publication: Publication) -> None:
        decoded_dfs = self.saved.sheets(1)
        exports = self.saved.read(1, "exports")
        required = (
            self.survey.sheets
            if Target.RAW_AND_CLEAN in self.target
            else (HOUSEHOLDS, *self.partner_columns)
        )
        empty_sheets = find_empty_sheets(
            {sheet: decoded_dfs[sheet] for sheet in required}, exports
        )
        findings = [
            to_findings(
                empty_sheets,
                layer="extract",
                check_type="empty_sheet",
                blocking=True,
                issue="No rows",
            )
        ]
        if self.rule_sheet is not None and not dry_run:
            rule_sentences = self.rule_sheet.where(
                col("sheet").isin([sheet.name for sheet in self.partner_columns])
            )
            publication.append(
                self.survey.issue_table,
                add_run_metadata(unreadable_clauses(rule_sentences), self.run),
            )
        with scratch_folder(self.warehouse.spark) as scratch_dir:
            findings += [
                rule_findings(df, sheet)
                for sheet, df in self._failures(decoded_dfs, exports, scratch_dir)
            ]
            logged_df = self._log(publication, 4, union_all(findings), dry_run)
        results = join_aggregates(
            exports.select("export_id"),
            logged_df,
            ["export_id"],
            stopped=F.max("blocking"),
        )
        self.saved.write(publication, 4, "verdicts", results.fillna({"stopped": False}))

    def _approve(self, publication: Publication) -> None:
        typed_dfs = {
            sheet: to_typed(df, sheet, self.survey)
            for sheet, df in self.saved.sheets(2).items()
        }
        self._save(publication, 5, typed_dfs)

    def _load(self, dry_run: bool, publication: Publication) -> None:
        """Load the targets. Raw and clean tables are committed first, so they persist if the layered load fails."""
        survey = self.survey
        decoded_dfs = self.saved.sheets(1)
        exports = self.saved.read(1, "exports")
        valid_exports = self.saved.read(4, "verdicts").where("NOT stopped")
        valid_landing = self._chosen.narrowed(
            lambda df: df.join(valid_exports, "export_id", "left_semi")
        )
        findings = []
        if Target.RAW_AND_CLEAN in self.target:
            findings.append(
                sync_sheets(
                    valid_landing,
                    decoded_dfs,
                    self.warehouse,
                    self.run,
                    survey,
                    dry_run=dry_run,
                )
            )
        if Target.LAYERED in self.target:
            checks = (blocking_findings, warning_findings)
            issues = add_run_metadata(
                union_all(check(decoded_dfs, exports, survey) for check in checks),
                self.run,
            )
            findings.append(
                issues
                if dry_run
                else self.warehouse.append(survey.issue_table, issues, self.run.run_id)
            )
        blocked_exports = get_blocked_exports(
            self.saved.write(publication, 6, "findings", union_all(findings))
        )
        if dry_run or Target.LAYERED not in self.target:
            return
        silver_dfs = self.saved.sheets(2)
        typed_dfs = self.saved.sheets(5)
        batch = {
            sheet: {
                "bronze": to_bronze(decoded_dfs[sheet], sheet, self.run, as_sent=False),
                "silver": silver_dfs[sheet],
                TYPED_LAYER: typed_dfs[sheet],
            }
            for sheet in survey.sheets
        }
        write_layers(
            filter_batch_by_exports(valid_landing.without(blocked_exports), batch),
            survey,
            publication,
        )

    def _log(
        self, publication: Publication, step: int, findings: DataFrame, dry_run: bool
    ) -> DataFrame:
        saved_df = self.saved.write(
            publication, step, "findings", add_run_metadata(findings, self.run)
        )
        if not dry_run:
            publication.append(self.survey.issue_table, saved_df)
        return saved_df

    def _save(
        self, publication: Publication, step: int, sheet_dfs: Mapping[Sheet, DataFrame]
    ) -> None:
        write_tasks = [
            partial(self.saved.write, publication, step, sheet.name, df)
            for sheet, df in sheet_dfs.items()
        ]
        run_concurrently(self.warehouse.spark, *write_tasks)


def coverage_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run steps 1 to 3, resume steps 4 to 6 from the saved outputs in a separate run, and summarize each export.

    Only the answers used to compute coverage are validated.
    """
    landing = Landing.at(spark, data_dir)
    warehouse_root = Warehouse.fresh(spark).root
    rules = {TREATMENTS: DRUG_RULES}
    CoverageRun(landing, Warehouse(spark, warehouse_root), Run(), rules=rules).execute(
        [1, 2, 3]
    )
    resumed_run = CoverageRun(
        landing, Warehouse(spark, warehouse_root), Run(), rules=rules
    )
    resumed_run.execute([4, 5, 6])
    return resumed_run.outcomes().selectExpr(
        "export_id",
        "extract_rows",
        "failed_lines AS findings",
        "outcome",
        "if(outcome = 'loaded', approved_households, 0) AS gold_households",
    )


def count_households_by_target(
    warehouse: Warehouse, survey: Survey = COVERAGE
) -> DataFrame:
    """Count the stored `clean_households` and `gold_households` by the export that last wrote them.

    `clean_only` counts clean households whose uuid is missing from gold and that would be lost in a cutover.
    """

    def read_layer(layer: str) -> DataFrame:
        households = warehouse.read(survey.table(layer, HOUSEHOLDS))
        return households.select(
            "export_id", "submission_uuid", lit(layer).alias("layer")
        )

    clean_df = join_aggregates(
        read_layer("clean"),
        shuffled(read_layer("gold")),
        ["submission_uuid"],
        in_gold=count("*"),
    )
    return (
        union_all([clean_df, read_layer("gold")])
        .groupBy("export_id")
        .agg(
            expr("count_if(layer = 'clean') AS clean_households"),
            expr("count_if(layer = 'gold') AS gold_households"),
            expr("count_if(layer = 'clean' AND in_gold IS NULL) AS clean_only"),
        )
    )


def coverage_dual_target_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both targets in one run using the editable partner maps and rules, and summarize what each export loaded."""
    landing = Landing.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    maps_df = landing.table("partner_maps")
    rules_df = landing.table("rule_sentences")
    run = CoverageRun(
        landing,
        warehouse,
        Run(),
        partner_maps=maps_df,
        rule_sheet=rules_df,
        target=Target.BOTH,
    )
    run.execute()
    outcomes = run.outcomes().select("export_id", "findings", "outcome")
    recoded_df = outcomes.replace(
        {"loaded": "both", "bad_keys": "sync_only", "empty_gold": "sync_only"},
        subset="outcome",
    )
    return recoded_df.join(
        count_households_by_target(warehouse), "export_id", "left"
    ).fillna(0)
