"""Erase submissions from a loaded warehouse. This is the only way rows are deleted from its layered tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, when

from fieldlake.folders import HadoopFiles, materialize, scratch_folder
from fieldlake.functions.text import has_choice
from fieldlake.model import Run, Survey
from fieldlake.operators.issues import FINDING_DEFAULTS, add_run_metadata
from fieldlake.operators.joins import (
    create_literal_table,
    join_on,
    join_aggregates,
    union_all,
)
from fieldlake.operators.ranking import last_per_key
from fieldlake.plans.loads.load import load_survey
from fieldlake.session import run_concurrently
from fieldlake.sinks.archive import FILES
from fieldlake.sinks.review_files import CSV_DIALECT, string_schema
from fieldlake.sinks.warehouse import TableNotFoundError, Publication, Warehouse
from fieldlake.sources.landing import EXPORT_ORDER, ROW_ORDER, Landing
from fieldlake.surveys.amr import AMR
from fieldlake.surveys.sheets import HOUSEHOLDS


@dataclass(frozen=True)
class ErasureResult:
    """The result of an erasure, or the expected result for a dry run.

    Attributes:
        receipt: `root_uuid`, `layer`, `sheet`, `reason`, `rows_erased` and `table_rows_left`. Contains no answers.
        left_to_remove: unreferenced folders from earlier runs that may still contain erased rows. The
            library never deletes another run's files, so the erasure is complete only once the storage
            administrator has removed these.
        may_still_hold: folders that need manual review: the survey's archived files and partner extracts,
            which cannot be searched by root, and earlier run reports that reference an erased row. Every
            later erasure lists them again for as long as they exist.
    """

    receipt: DataFrame
    left_to_remove: list[str]
    may_still_hold: list[str]


class _RootKeyedTable(NamedTuple):
    layer: str
    sheet: str
    root_column: str
    sheet_in_findings: str


def _table_prefix_pattern(survey: Survey) -> str:
    """Return a regex matching the table name prefix of any form of a survey, such as `amr` and `amr_short`."""
    return rf"(?:{re.escape(survey.table_prefix or survey.name)}|{re.escape(survey.name)}(?:_\w+)?)"


def _list_root_keyed_tables(
    warehouse: Warehouse, survey: Survey
) -> dict[str, _RootKeyedTable]:
    """Return the tables with a root column across all forms of the survey, including saved step outputs."""
    tables = {}
    for name, table in warehouse.tables().items():
        layer, _, base_name = name.rpartition("/")
        for sheet in survey.sheets:
            root_columns = [
                column
                for column in ("root_uuid", sheet.root)
                if column in table.schema.names
            ]
            if (
                re.fullmatch(
                    f"{_table_prefix_pattern(survey)}_{re.escape(sheet.name)}",
                    base_name,
                )
                and root_columns
            ):
                tables[name] = _RootKeyedTable(
                    layer,
                    base_name.removeprefix(f"{survey.name}_"),
                    root_columns[0],
                    sheet.name,
                )
    if not tables:
        raise TableNotFoundError(
            f"{warehouse.root} has no tables of the survey {survey.name!r}"
        )
    return tables


def _list_finding_tables(warehouse: Warehouse, survey: Survey) -> list[str]:
    pattern = rf"issues/{_table_prefix_pattern(survey)}|steps/\d/{_table_prefix_pattern(survey)}_findings"
    return [name for name in warehouse.tables() if re.fullmatch(pattern, name)]


def _read_roots(
    publication: Publication, tables: Mapping[str, _RootKeyedTable]
) -> DataFrame:
    """Return `root_uuid`, `layer` and `sheet` for every row in the given tables."""
    return union_all(
        publication.read(name)
        .select(root_column, lit(layer), lit(sheet))
        .toDF("root_uuid", "layer", "sheet")
        for name, (layer, sheet, root_column, _) in tables.items()
    )


def _get_finding_keys(
    warehouse: Warehouse, tables: Mapping[str, _RootKeyedTable], roots: DataFrame
) -> list[DataFrame]:
    """Return the join keys that match findings to the roots, either by `row_key` or by export, sheet and row ID."""
    keys = [roots.selectExpr("root_uuid AS row_key")]
    row_ref_dfs = []
    for name, table in tables.items():
        if "row_id" in (df := warehouse.read(name)).columns:
            row_refs = df.select(
                "export_id", "row_id", lit(table.sheet_in_findings), table.root_column
            )
            row_ref_dfs.append(
                row_refs.toDF("export_id", "row_id", "sheet", "root_uuid")
            )
    if row_ref_dfs:
        keys.append(
            join_on(union_all(row_ref_dfs), roots, ["root_uuid"], "left_semi").drop(
                "root_uuid"
            )
        )
    return keys


def _find_affected_reports(
    warehouse: Warehouse, finding_keys: Sequence[DataFrame]
) -> list[str]:
    """Return the run folders whose findings match any of the keys, including dry runs and failed runs."""
    spark = warehouse.spark
    report_glob = "runs/*/*/findings"
    if not HadoopFiles(spark, warehouse.root).paths_in(warehouse.root, report_glob):
        return []
    reader = spark.read.options(**CSV_DIALECT, multiLine=True)
    findings = reader.csv(
        f"{warehouse.root}/{report_glob}",
        string_schema(["_run_id", "logged_at", *FINDING_DEFAULTS]),
    )
    with_attempt = findings.withColumn(
        "attempt", expr("split_part(_metadata.file_path, '/', -3)")
    )
    with_attempt = with_attempt.withColumns(
        {name: col(name).try_cast("bigint") for name in ("export_id", "row_id")}
    )
    matched = union_all(
        with_attempt.join(keys, keys.columns, "left_semi").select("attempt")
        for keys in finding_keys
    )
    attempts = {attempt for (attempt,) in matched.distinct().collect()}
    folders = HadoopFiles(spark, warehouse.root).paths_in(warehouse.root, "runs/*/*")
    return [folder for folder in folders if folder.rpartition("/")[2] in attempts]


def _list_archive_and_extract_folders(
    warehouse: Warehouse, survey: Survey
) -> list[str]:
    """List the folders containing the survey's archived files and partner extracts."""
    archive = warehouse.tables().get(FILES)
    files = HadoopFiles(warehouse.spark, warehouse.root)
    archived = [
        f"{FILES}/{folder}"
        for folder in (archive.folders if archive else ())
        if f"={survey.name}-" in folder
    ]
    patterns = (f"runs/*/*/partners/{sheet.name}" for sheet in survey.sheets)
    return [
        *archived,
        *(
            path
            for pattern in patterns
            for path in files.paths_in(warehouse.root, pattern)
        ),
    ]


def erase_roots(
    warehouse: Warehouse,
    survey: Survey,
    roots: DataFrame,
    run: Run,
    *,
    dry_run: bool = False,
) -> ErasureResult:
    """Delete the given submissions' rows and related findings from every table across all forms of a survey.

    `roots` contains `root_uuid` and `reason`. Only folders with matching rows are rewritten. The tables and
    the receipt, which is appended to `receipts/<survey>`, are published together, and then the superseded
    folders are expired. An interrupted erasure can always be completed by rerunning it. A dry run changes nothing.
    Later loads skip roots that have a receipt, so reloading an old export does not restore them.

    Staged files are outside the warehouse, and neither they nor the tables appended from them have a root key.
    They are left unchanged.
    """
    spark = warehouse.spark
    tables = _list_root_keyed_tables(warehouse, survey)
    with scratch_folder(spark) as scratch, warehouse.publish(run.run_id) as publication:
        roots = materialize(
            roots.groupBy("root_uuid").agg(F.min("reason").alias("reason")), scratch
        )
        roots_before = _read_roots(publication, tables)
        if dry_run:
            roots_after = join_on(roots_before, roots, ["root_uuid"], "left_anti")
        else:
            keys = {
                name: roots.select("root_uuid").toDF(table.root_column)
                for name, table in tables.items()
            }
            run_concurrently(
                spark,
                *(partial(publication.delete, name, keys[name]) for name in tables),
            )
            roots_after = _read_roots(publication, tables)
        erased = join_on(roots_before, roots, ["root_uuid"])
        erased_counts = erased.groupBy(*erased.columns).agg(
            count("*").alias("rows_erased")
        )
        receipt = join_aggregates(
            erased_counts, roots_after, ["layer", "sheet"], table_rows_left=count("*")
        ).fillna(0)
        if dry_run:
            return ErasureResult(
                materialize(receipt, warehouse.run_folder(run.run_id)), [], []
            )
        stored_receipt = publication.append(
            survey.receipt_table, add_run_metadata(receipt, run)
        )
        finding_keys = [
            materialize(keys, scratch)
            for keys in _get_finding_keys(warehouse, tables, roots)
        ]
        for name, keys in product(
            _list_finding_tables(warehouse, survey), finding_keys
        ):
            publication.delete(name, keys)
        copy_paths = [
            *_list_archive_and_extract_folders(warehouse, survey),
            *_find_affected_reports(warehouse, finding_keys),
        ]
        copies_df = create_literal_table(
            spark,
            [{"path": f"{warehouse.root}/{path}"} for path in copy_paths],
            "path STRING",
        )
        publication.upsert(
            f"{survey.receipt_table}_copies",
            copies_df,
            ["path"],
            from_files=True,
            sizes={},
        )
    paths = sorted(
        path for (path,) in warehouse.read(f"{survey.receipt_table}_copies").collect()
    )
    remaining_paths = list(
        filter(
            HadoopFiles(spark, warehouse.root).exists, warehouse.discard_reports(paths)
        )
    )
    superseded = warehouse.expire([*tables, *_list_finding_tables(warehouse, survey)])
    return ErasureResult(
        stored_receipt.select(*receipt.columns), superseded, remaining_paths
    )


def find_roots_to_erase(bronze: DataFrame) -> DataFrame:
    """Return `root_uuid` and `reason` for each submission to erase, given a main sheet's appended bronze history.

    The reason is `deleted` if the submission is missing from the latest export of its round, or `no_consent` if
    that export contains it without consent. An empty export adds no history, so it causes no deletions.
    """
    newest_first = Window.partitionBy("round_name").orderBy(*map(desc, EXPORT_ORDER))
    exports = bronze.select("round_name", *EXPORT_ORDER).distinct()
    export_status = exports.select(
        "export_id", (row_number().over(newest_first) > 1).alias("superseded")
    )
    versions = bronze.select(
        col(HOUSEHOLDS.root).alias("root_uuid"), *ROW_ORDER, "signed_consent"
    )
    latest_versions = join_on(
        last_per_key(versions, ["root_uuid"], ROW_ORDER), export_status, ["export_id"]
    )
    reason = when(col("superseded"), "deleted").when(
        has_choice("signed_consent", "no"), "no_consent"
    )
    return latest_versions.select("root_uuid", reason.alias("reason")).dropna()


def erase_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid antibiotic-use exports, erase deleted or non-consenting submissions, and return the receipt."""
    landing = Landing.at(spark, data_dir).of(AMR)
    warehouse = Warehouse.fresh(spark)
    run = Run()
    load_survey(landing, AMR, warehouse, run)
    return erase_roots(
        warehouse,
        AMR,
        find_roots_to_erase(warehouse.read(AMR.table("bronze", HOUSEHOLDS))),
        run,
    ).receipt
