"""Transform raw sheets into the rows of each layer.

    bronze      every exported column as a string, with lineage
    silver      every row, as mapped and recoded strings
    gold        approved rows, typed, without identifiers
    restricted  the identifiers of the gold rows, under the same key

All joins happen during linking. Every layer is then a plain projection of the linked sheets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fieldlake.folders import materialize, scratch_folder
from fieldlake.functions.names import (
    ABSENT_HEADERS,
    OTHER_CELLS,
    absent_headers,
    as_column,
    column_of,
)
from fieldlake.functions.recodes import make_flag_recode
from fieldlake.functions.text import holds
from fieldlake.model import (
    ApprovalPolicy,
    Field,
    MultiSelectOptions,
    Run,
    Sheet,
    Survey,
    source_columns,
    source_headers,
)
from fieldlake.operators.approval import is_approved
from fieldlake.operators.columns import (
    cast_fields,
    drop_matching_columns,
    map_sheet,
    get_matching_columns,
    normalize_blanks,
    require_columns,
    separate_identifiers,
    add_lineage_columns,
    get_string_columns,
)
from fieldlake.operators.encryption import get_encrypted_columns
from fieldlake.operators.hierarchy import (
    RAW_VALUE_PREFIX,
    ROOT_JOIN_KEYS,
    link_to_main,
    build_main_lookup,
    has_root_column,
    with_root,
)
from fieldlake.operators.joins import first_in_file
from fieldlake.operators.places import (
    LISTED_FLAG_PREFIX,
    decode_places,
    derive_export_labels,
)
from fieldlake.session import run_concurrently
from fieldlake.sources.landing import EXPORT_ORDER, Landing

# Export-level settings that fields may use as source columns in addition to the form's questions.
EXPORT_CONTEXT_COLUMNS = (
    "exported_at",
    "form_code",
    "round_name",
    "default_state",
    "default_cycle",
    "blank_is_approved",
)
EXPORT_LABEL_COLUMNS = ("state_label", "cycle_label", "export_cycle")

# Every layer records each row's source export and round. The tables are partitioned by round.
ORIGIN_COLUMNS = (*EXPORT_ORDER, "round_name")

# The approved, typed rows of a sheet, before they are split into gold and restricted.
TYPED_LAYER = "typed"

# Columns that identify a stored row across all surveys.
ROW_IDENTITY_COLUMNS = ("survey", "sheet", "root_uuid", "row_code")

_LINK_COLUMNS = (
    "root_uuid",
    "_approved",
    "_matched",
    "_household",
    "_structural_code",
    ABSENT_HEADERS,
)

# Glob patterns for the permanent and temporary columns that a load adds to a sheet.
_RESERVED_COLUMN_PATTERNS = (
    *(
        "row_id",
        "export_id",
        OTHER_CELLS,
        *EXPORT_CONTEXT_COLUMNS,
        *EXPORT_LABEL_COLUMNS,
        *_LINK_COLUMNS,
        RAW_VALUE_PREFIX + "*",
        LISTED_FLAG_PREFIX + "*",
    ),
    *"_run_id _ingested_at _source_* _pipeline_version _part _bucket _version _folder _metadata".split(),
    *"_book_* _cleaned _key _key_hash _labels _name _newest* _offered _place _right_* _row _stored".split(),
)

Store = Callable[[str, DataFrame], DataFrame]


def is_reserved(column: str) -> bool:
    """Return whether the column name is reserved by the load and cannot be used for a question."""
    return any(fnmatchcase(column, pattern) for pattern in _RESERVED_COLUMN_PATTERNS)


def row_identity(survey: Survey, sheet: Sheet, *, bronze: bool = False) -> list[Column]:
    """Return the `ROW_IDENTITY_COLUMNS` expressions for a sheet's stored rows. `row_code` is empty on a main sheet."""
    root_column, code_column = (
        (sheet.root, sheet.code) if bronze else ("root_uuid", survey.key(sheet)[-1])
    )
    values = (
        lit(survey.name),
        lit(sheet.name),
        as_column(root_column),
        as_column(code_column) if sheet.code else lit(""),
    )
    return [value.alias(name) for name, value in zip(ROW_IDENTITY_COLUMNS, values)]


def prepare_answers(linked: DataFrame, sheet: Sheet, survey: Survey) -> DataFrame:
    """Prepare a linked sheet for field mapping: decrypt it and recode 1/0 to `yes`/`no` in standardised columns."""
    df = survey.cipher.decrypt(linked) if survey.cipher else linked
    to_yes_no = make_flag_recode("yes", "no")
    flag_columns = set(map(column_of, survey.standardized.get(sheet, ()))).difference(
        sheet.link_columns
    )
    if not flag_columns:
        return df
    return df.withColumns(
        {
            name: to_yes_no(as_column(name))
            for name in get_string_columns(df)
            if name in flag_columns
        }
    )


def _map_published_fields(
    linked: DataFrame,
    sheet: Sheet,
    survey: Survey,
    fields: Sequence[Field],
    options: Sequence[MultiSelectOptions],
    passthrough_columns: Sequence[Column | str],
) -> DataFrame:
    """Apply `map_sheet` in a single projection. Encrypted identifiers are decrypted for mapping, then re-encrypted."""
    mapped = map_sheet(
        prepare_answers(linked, sheet, survey), fields, options, passthrough_columns
    )
    identifiers = [field.name for field in fields if field.identifier]
    return survey.cipher.encrypt(mapped, identifiers) if survey.cipher else mapped


def get_export_labels(landing: Landing, main_sheet: Sheet) -> DataFrame:
    """Derive labels for the selected exports. Materialize them before a join so the optimizer knows their size."""
    df = landing.rows(main_sheet, "states", "unique_code", context=["round_name"])
    return derive_export_labels(decode_places(df, landing.locations, ["states"]))


def sheet_context(sheet: Sheet, survey: Survey) -> list[Column | str]:
    """Return the export metadata a sheet's fields may need: `EXPORT_CONTEXT_COLUMNS` and the missing headers."""
    headers = source_headers(field for field in survey.fields[sheet] if field.by_header)
    return [
        *EXPORT_CONTEXT_COLUMNS,
        *([absent_headers(sheet.name, headers)] if headers else []),
    ]


def create_scratch_store(folder: str) -> Store:
    """Create a `Store` that materializes its tables in a scratch folder."""
    return lambda name, df: materialize(df, f"{folder}/{name}")


def link_survey(
    landing: Landing, survey: Survey, store: Store, *, for_checks: bool = False
) -> dict[Sheet, DataFrame]:
    """Clean and decode a survey's sheets, link every row to its submission, and return the materialized sheets.

    Each row gets `root_uuid` and `_approved`. Repeat rows also get `_household`, with their inherited fields,
    and `_matched`, which indicates whether they were submitted with an approved household.

    Args:
        store: writes a table under a name and reads it back. The main sheet is stored first, so the
            repeat sheets can join to it without cleaning it again.
        for_checks: read only the columns that the quality gate needs.
    """
    read_cleaned = partial(_read_cleaned_sheet, landing, survey, for_checks=for_checks)

    def link_main() -> DataFrame:
        return store(
            survey.main.name,
            _link_main_sheet(read_cleaned(survey.main), landing, survey, store),
        )

    main_df, *repeat_dfs = run_concurrently(
        landing.spark,
        link_main,
        *(partial(read_cleaned, sheet) for sheet in survey.repeats),
    )
    sheets = dict(zip(survey.sheets, [main_df, *repeat_dfs]))
    if not repeat_dfs:
        return sheets
    inherited = [] if for_checks else survey.pick(survey.main, *survey.inherited)
    households = _map_published_fields(
        main_df,
        survey.main,
        survey,
        inherited,
        (),
        [*ROOT_JOIN_KEYS, "row_id", "_uuid", "_approved"],
    )
    aggregates = (
        {"_household": first_in_file(struct(*survey.inherited))} if inherited else {}
    )

    def link_repeat(sheet: Sheet) -> DataFrame:
        df = link_to_main(sheets[sheet], sheet, sheets[sheet.parent], main_lookup)
        approved = holds(col("_approved"))
        if survey.approval is ApprovalPolicy.CASCADE:
            approved &= is_approved(sheet)
        return store(sheet.name, df.withColumn("_approved", approved))

    with_roots = any(has_root_column(sheets[sheet], sheet) for sheet in survey.repeats)
    with scratch_folder(landing.spark) as scratch:
        main_lookup = materialize(
            build_main_lookup(households, with_roots, **aggregates), scratch
        )
        repeat_dfs = run_concurrently(
            landing.spark, *(partial(link_repeat, sheet) for sheet in survey.repeats)
        )
    return dict(zip(survey.sheets, [main_df, *repeat_dfs]))


def _read_cleaned_sheet(
    landing: Landing, survey: Survey, sheet: Sheet, for_checks: bool
) -> DataFrame:
    optional_columns = [] if sheet == survey.main else [sheet.root]
    if sheet.parent and survey.approval is not ApprovalPolicy.CASCADE:
        optional_columns.append(sheet.status)
    required_columns = [
        name for name in sheet.link_columns if name not in optional_columns
    ]
    require_columns(
        landing.table(sheet.name),
        required_columns,
        f"key or status columns of {sheet.name}",
    )
    typed_columns = source_columns(
        field for field in survey.fields[sheet] if field.type != "string"
    )
    checked_columns = {
        *sheet.link_columns,
        *survey.place_codes,
        *typed_columns,
        *map(column_of, survey.standardized.get(sheet, ())),
    }
    columns = landing.questions(sheet, among=checked_columns if for_checks else None)
    if OTHER_CELLS in landing.table(sheet.name).columns and not for_checks:
        columns.append(OTHER_CELLS)

    def encrypt(df: DataFrame) -> DataFrame:
        pii_columns = survey.identifying_columns(sheet)
        return survey.cipher.encrypt(
            normalize_blanks(df, pii_columns), [*pii_columns, OTHER_CELLS]
        )

    return landing.rows(
        sheet,
        *columns,
        context=sheet_context(sheet, survey),
        at_scan=survey.cipher and encrypt,
    )


def _link_main_sheet(
    df: DataFrame, landing: Landing, survey: Survey, store: Store
) -> DataFrame:
    # Decode string columns only, since encrypted codes cannot be looked up.
    if code_columns := [
        name for name in survey.place_codes if name in get_string_columns(df)
    ]:
        df = decode_places(df, landing.locations, code_columns)
    if survey.labels_exports:
        df = df.join(
            store("labels", get_export_labels(landing, survey.main)),
            "export_id",
            "left",
        )
    blank_is_approved = (
        col("blank_is_approved") if survey.approval is ApprovalPolicy.LENIENT else False
    )
    return with_root(df).withColumn(
        "_approved",
        is_approved(survey.main, blank_is_approved) & isnotnull("root_uuid"),
    )


def to_bronze(
    linked: DataFrame, sheet: Sheet, run: Run, *, as_sent: bool = True
) -> DataFrame:
    """Return the sheet's source columns with the resolved root and lineage. `as_sent` reverts decoding and repairs."""
    raw_values = {
        name.removeprefix(RAW_VALUE_PREFIX): col(name)
        for name in get_matching_columns(linked, RAW_VALUE_PREFIX + "*")
        if as_sent
    }
    with_lineage = add_lineage_columns(linked, run, col("form_code")).withColumns(
        {sheet.root: col("root_uuid"), **raw_values}
    )
    if OTHER_CELLS not in linked.columns:
        with_lineage = with_lineage.withColumn(
            OTHER_CELLS, lit(None).cast("map<string, string>")
        )
    helper_columns = set(
        EXPORT_CONTEXT_COLUMNS + EXPORT_LABEL_COLUMNS + _LINK_COLUMNS
    ).difference(ORIGIN_COLUMNS)
    return drop_matching_columns(
        with_lineage, *helper_columns, RAW_VALUE_PREFIX + "*", LISTED_FLAG_PREFIX + "*"
    )


def align_bronze_schema(
    bronze: DataFrame, target_schema: StructType, sheet: Sheet, survey: Survey
) -> DataFrame:
    """Drop question columns that are not in `target_schema`, moving their non-null values into `OTHER_CELLS`."""
    questions = (*get_string_columns(bronze), *get_encrypted_columns(bronze.schema))
    if not (
        new_columns := [name for name in questions if name not in target_schema.names]
    ):
        return bronze
    if survey.cipher:
        bronze = survey.cipher.encrypt(bronze, new_columns)
    headers = {
        column_of(header): header for header in source_headers(survey.fields[sheet])
    }
    cells = map_from_arrays(
        lit([headers.get(name, name) for name in new_columns]),
        array(*map(as_column, new_columns)),
    )
    non_null_cells = map_filter(cells, lambda _, cell: cell.isNotNull())
    merged_cells = coalesce(
        map_concat(OTHER_CELLS, non_null_cells),
        when(size(non_null_cells) > 0, non_null_cells),
    )
    return bronze.withColumn(OTHER_CELLS, merged_cells).drop(*new_columns)


def to_silver(linked: DataFrame, sheet: Sheet, survey: Survey, run: Run) -> DataFrame:
    """Return the published columns as strings. `_approved` is passed through for `to_typed` and is not stored."""
    inherited = survey.inherited if sheet.parent else ()
    sheet_fields = [
        field for field in survey.fields[sheet] if field.name not in inherited
    ]
    lineage = [
        "root_uuid",
        *ORIGIN_COLUMNS,
        lit(run.run_id).alias("_run_id"),
        "_approved",
    ]
    household_columns = [col("_household")[name].alias(name) for name in inherited]
    return _map_published_fields(
        linked,
        sheet,
        survey,
        sheet_fields,
        survey.options.get(sheet, ()),
        [*lineage, *household_columns],
    )


def to_typed(silver: DataFrame, sheet: Sheet, survey: Survey) -> DataFrame:
    """Cast approved silver rows to their declared types, keeping identifiers. Encrypted identifiers are not cast."""
    approved = silver.where("_approved").drop("_approved")
    fields = [
        field
        for field in survey.published(sheet)
        if not (field.identifier and survey.cipher)
    ]
    return cast_fields(approved, fields, truncate=survey.truncates_numbers)


def to_gold(typed: DataFrame, sheet: Sheet, survey: Survey) -> dict[str, DataFrame]:
    """Split typed rows into the `gold` layer and, if the sheet has identifiers, the `restricted` layer."""
    shared_columns = [*survey.key(sheet), *ORIGIN_COLUMNS, "_run_id"]
    gold, restricted = separate_identifiers(
        typed, shared_columns, survey.identifiers(sheet)
    )
    return (
        {"gold": gold}
        if restricted is None
        else {"gold": gold, "restricted": restricted}
    )


def to_layers(
    linked: DataFrame, sheet: Sheet, survey: Survey, run: Run
) -> dict[str, DataFrame]:
    """Build a linked sheet's bronze and silver rows. Gold and restricted are derived from the latest silver rows."""
    bronze = to_bronze(linked, sheet, run, as_sent=not survey.upserts_bronze)
    if survey.cipher:
        bronze = survey.cipher.encrypt(bronze, [OTHER_CELLS])
    return {"bronze": bronze, "silver": to_silver(linked, sheet, survey, run)}
