"""Run jobs from the command line. Cluster settings come from the Spark configuration."""

from __future__ import annotations

import argparse
import importlib
import inspect
import os
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fieldlake import plans, streaming
from fieldlake.model import Run
from fieldlake.operators.encryption import Cipher
from fieldlake.operators.issues import summarize_findings
from fieldlake.plans.coverage.steps import ALL_STEPS, CoverageRun, Target
from fieldlake.plans.intake.files import build_sheet_inventory
from fieldlake.plans.loads.encrypted import unlock_warehouse
from fieldlake.plans.loads.erasure import erase_roots
from fieldlake.plans.loads.export_folder import load_export_folder
from fieldlake.plans.loads.load import LoadReport, load_survey
from fieldlake.plans.loads.workbooks import load_landed_files
from fieldlake.plans.quality.skip_logic import VALIDATED_SHEETS
from fieldlake.plans.staging.append import append_staged
from fieldlake.plans.staging.stage import (
    AMR_STAGING,
    MORTALITY_STAGING,
    PHARMACY_STAGING,
    stage_exports,
)
from fieldlake.session import build_session
from fieldlake.sinks.catalog import NamedWarehouse
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.field_maps import with_maps
from fieldlake.sources.landing import Landing
from fieldlake.sources.rule_sheet import read_rule_file, with_standardization
from fieldlake.sources.workbooks import read_rounds_file
from fieldlake.surveys.amr import AMR
from fieldlake.surveys.coverage import COVERAGE
from fieldlake.surveys.mortality import MORTALITY
from fieldlake.surveys.pharmacy import PHARMACY
from fieldlake.surveys.short_forms import SHORT_FORMS

SURVEYS = {survey.name: survey for survey in (AMR, MORTALITY, PHARMACY, COVERAGE)}
FORMS_BY_NAME = SURVEYS | {form.table_prefix: form for form in SHORT_FORMS}
STAGING_CONFIGS = {
    staging.survey.name: staging
    for staging in (AMR_STAGING, MORTALITY_STAGING, PHARMACY_STAGING)
}
TARGETS = {
    "layered": Target.LAYERED,
    "raw-and-clean": Target.RAW_AND_CLEAN,
    "both": Target.BOTH,
}

# Exit code when validation blocked at least one export. The remaining exports were loaded.
EXIT_EXPORTS_BLOCKED = 3

# Exit code when an erasure leaves directories from earlier runs that still need to be deleted or reviewed.
EXIT_CLEANUP_PENDING = 4


def get_folder_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all public jobs with the signature `(spark, data_dir)`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and inspect.getfullargspec(
                    function
                ).args == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.catalog_prefix:
        return NamedWarehouse(spark, options.warehouse, options.catalog_prefix)
    return Warehouse(spark, options.warehouse)


def _get_cipher(warehouse: Warehouse, options: argparse.Namespace) -> Cipher | None:
    return (
        unlock_warehouse(warehouse, os.environ[options.encrypt_with])
        if options.encrypt_with
        else None
    )


def _show_findings(report: LoadReport) -> int:
    summarize_findings(report.findings).orderBy(
        "blocking", "sheet", "check_type", "layer"
    ).show(100, truncate=False)
    if report.deliveries is not None:
        report.deliveries.orderBy("export_id").show(100)
    for (sheet, metric, header), (
        input_count,
        affected_count,
    ) in report.totals().items():
        print(f"{sheet}: {metric} {affected_count} of {input_count} rows", header)
    print(f"All findings: {report.folder}/findings")
    return 0 if report.findings.where("blocking").isEmpty() else EXIT_EXPORTS_BLOCKED


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a survey into its bronze, silver, gold and restricted tables."""
    landing = Landing.at(spark, options.data)
    warehouse = _get_warehouse(spark, options)
    survey = SURVEYS[options.survey]
    if options.maps_from_table:
        survey = with_maps(survey, landing.table("field_maps"))
    if options.standardize:
        survey = with_standardization(
            survey, landing.table("rule_sentences"), VALIDATED_SHEETS
        )
    survey = replace(survey, cipher=_get_cipher(warehouse, options))
    source = landing.latest() if options.latest else landing
    run = Run(options.run_id)
    load_kwargs = {
        "rounds": options.rounds,
        "dry_run": options.dry_run,
        "only_changed": options.only_changed,
    }
    return _show_findings(load_survey(source, survey, warehouse, run, **load_kwargs))


def _folder(spark: SparkSession, options: argparse.Namespace) -> int:
    """Archive and load a folder of full-width spreadsheet exports using the landing zone's field maps and code lists."""
    landing = Landing.at(spark, options.data)
    rounds = read_rounds_file(spark, options.rounds_file)
    warehouse = _get_warehouse(spark, options)
    run = Run(options.run_id)
    field_maps_df = landing.table("field_maps")
    locations_df = landing.table("locations")
    load_kwargs = {
        "locations": locations_df,
        "cipher": _get_cipher(warehouse, options),
        "dry_run": options.dry_run,
    }
    reports = load_export_folder(
        options.folder, field_maps_df, rounds, warehouse, run, **load_kwargs
    )
    return max(map(_show_findings, reports), default=0)


def _inventory(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show the size of each sheet in a folder of spreadsheet files, and flag corrupt files."""
    inventory_df = build_sheet_inventory(spark, options.folder, options.sheets)
    inventory_df.orderBy("file_name", "sheet_name").show(1_000, truncate=False)
    return 0


def _files(spark: SparkSession, options: argparse.Namespace) -> int:
    """Archive the landing zone's spreadsheet files for all surveys, and load those that pass validation."""
    workbooks_df = Landing.at(spark, options.data).table("workbooks")
    warehouse = _get_warehouse(spark, options)
    load_kwargs = {
        "cipher": _get_cipher(warehouse, options),
        "dry_run": options.dry_run,
    }
    reports = load_landed_files(
        workbooks_df, SHORT_FORMS, warehouse, Run(options.run_id), **load_kwargs
    )
    return max(map(_show_findings, reports))


def _steps(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run some or all of the six coverage steps."""
    landing = Landing.at(spark, options.data)
    warehouse = _get_warehouse(spark, options)
    source = landing.of(COVERAGE, options.rounds)
    run = CoverageRun(
        source, warehouse, Run(options.run_id), target=TARGETS[options.target]
    )
    if options.maps_from_table:
        run = replace(
            run,
            partner_maps=landing.table("partner_maps"),
            rule_sheet=landing.table("rule_sentences"),
        )
    if options.rule_file:
        run = replace(run, rule_sheet=read_rule_file(spark, options.rule_file))
    run.execute(options.steps, dry_run=options.dry_run)
    if ALL_STEPS[-1] not in options.steps:
        return 0
    run.outcomes().groupBy("outcome").count().show()
    return (
        0
        if run.outcomes().where("outcome != 'loaded'").isEmpty()
        else EXIT_EXPORTS_BLOCKED
    )


def _stage(spark: SparkSession, options: argparse.Namespace) -> int:
    """Stage a survey's exports as CSV files for review, with an audit report."""
    landing = Landing.at(spark, options.data)
    staging = STAGING_CONFIGS[options.survey]
    if options.maps_from_table:
        staging = replace(
            staging, survey=with_maps(staging.survey, landing.table("field_maps"))
        )
    stage_exports(landing, staging, options.folder, options.rounds)
    return 0


def _append(spark: SparkSession, options: argparse.Namespace) -> int:
    """Append new rows from reviewed CSV files to their target tables."""
    landing = Landing.at(spark, options.data)
    survey = SURVEYS[options.survey]
    if options.maps_from_table:
        survey = with_maps(survey, landing.table("field_maps"))
    append_staged(
        options.folder,
        landing.exports,
        survey,
        _get_warehouse(spark, options),
        Run(options.run_id),
    )
    return 0


def _erase(spark: SparkSession, options: argparse.Namespace) -> int:
    """Erase submissions from all tables of a survey, and list the superseded folders pending deletion."""
    roots_df = spark.read.csv(options.roots, header=True)
    warehouse = _get_warehouse(spark, options)
    erasure = erase_roots(
        warehouse,
        FORMS_BY_NAME[options.survey],
        roots_df,
        Run(options.run_id),
        dry_run=options.dry_run,
    )
    erasure.receipt.groupBy("layer", "sheet").sum("rows_erased").show(100)
    print(*erasure.left_to_remove, sep="\n")
    if erasure.may_still_hold:
        print(
            "These are in use, and may still hold erased answers:",
            *erasure.may_still_hold,
            sep="\n",
        )
    return (
        EXIT_CLEANUP_PENDING if erasure.left_to_remove or erasure.may_still_hold else 0
    )


def _maintain(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compact fragmented partitions in all tables, and list the superseded folders that can be deleted."""
    warehouse = _get_warehouse(spark, options)
    for table_name in warehouse.tables():
        warehouse.compact(table_name)
    if isinstance(warehouse, NamedWarehouse):
        warehouse.forget_versions()
    print(*warehouse.superseded(), sep="\n")
    return 0


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a single job, and write its result as Parquet or show its first rows."""
    result_df = get_folder_jobs()[options.job](spark, options.data)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("fieldlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(action=handler)
        return command_parser

    load = add_command("load", _load)
    files = add_command("files", _files)
    steps = add_command("steps", _steps)
    stage = add_command("stage", _stage)
    append = add_command("append", _append)
    erase = add_command("erase", _erase)
    maintain = add_command("maintain", _maintain)
    folder = add_command("folder", _folder)
    inventory = add_command("inventory", _inventory)
    report = add_command("report", _report)
    for subparser in (folder, inventory):
        subparser.add_argument("folder", help="folder of .xlsx files")
    load.add_argument("survey", choices=SURVEYS)
    erase.add_argument("survey", choices=FORMS_BY_NAME)
    for subparser in (stage, append):
        subparser.add_argument("survey", choices=STAGING_CONFIGS)
        subparser.add_argument(
            "--folder", required=True, help="folder of the staged files"
        )
    for subparser in (load, files, folder, steps, stage, append, report):
        subparser.add_argument(
            "--data", required=True, help="folder of the landing zone"
        )
    for subparser in (load, files, folder, steps, append, erase, maintain):
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the stored tables"
        )
        subparser.add_argument(
            "--catalog-prefix",
            help="also name the tables in the catalog, as PREFIX_gold.amr_children",
        )
    for subparser in (load, files, folder, steps, append, erase):
        subparser.add_argument(
            "--run-id",
            default=Run().run_id,
            help="stamped on every row; random by default",
        )
    for subparser in (load, steps, stage, append):
        subparser.add_argument(
            "--maps-from-table",
            action="store_true",
            help="use the landing zone's maps and rules",
        )
    for subparser in (load, steps, stage):
        subparser.add_argument("--rounds", nargs="+", help="only these rounds")
    for subparser in (load, files, folder, steps, erase):
        subparser.add_argument(
            "--dry-run", action="store_true", help="check, but change no table"
        )
    for subparser in (load, files, folder):
        subparser.add_argument(
            "--encrypt-with",
            metavar="VARIABLE",
            help="environment variable that holds the secret",
        )
    load.add_argument(
        "--latest", action="store_true", help="only the newest export of each round"
    )
    load.add_argument(
        "--only-changed",
        action="store_true",
        help="merge only new, edited and re-reviewed submissions",
    )
    load.add_argument(
        "--standardize",
        action="store_true",
        help="publish 1 and 0 as yes and no where the rules say so",
    )
    folder.add_argument(
        "--rounds-file",
        required=True,
        help="CSV file that gives each subfolder its survey and round",
    )
    inventory.add_argument(
        "--sheets", nargs="+", default=(), help="only the sheets of these names"
    )
    steps.add_argument("steps", type=int, nargs="*", default=ALL_STEPS)
    steps.add_argument(
        "--target",
        choices=TARGETS,
        default="layered",
        help="the tables that step 6 loads",
    )
    steps.add_argument("--rule-file", help="CSV file of rule sentences for step 4")
    erase.add_argument(
        "--roots", required=True, help="CSV file with the columns root_uuid and reason"
    )
    report.add_argument(
        "job",
        choices=sorted(get_folder_jobs()),
        metavar="job",
        help="one of: %(choices)s",
    )
    report.add_argument("--out", help="new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    return options.action(spark or build_session(), options)
