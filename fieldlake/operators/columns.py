"""Row-level sheet transformations. Each operator is a single projection, regardless of the column count."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, expr, get, lit, substring, when

from fieldlake.functions.casts import cast_to_type
from fieldlake.functions.names import ABSENT_HEADERS, as_column, column_of, quoted
from fieldlake.functions.recodes import Recode, lookup_value
from fieldlake.functions.text import (
    CELL,
    BlankPolicy,
    clean_cell_sql,
    trim_sql,
    null_if_blank_sql,
)
from fieldlake.model import (
    Field,
    MultiSelectOptions,
    Run,
    find_duplicate_names,
    source_columns,
)
from fieldlake.operators.reuse import compute_once

# Above this column count, planning and compiling one expression per column costs more than it saves.
WIDE_SHEET_THRESHOLD = 32


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise `ValueError` if any of the named columns is missing."""
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"Missing {description}: {missing}")


def add_missing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add a null string column for each name missing from `df`."""
    existing_columns = set(df.columns)
    missing = {
        name: lit(None).cast("string") for name in names if name not in existing_columns
    }
    return df.withColumns(missing) if missing else df


def normalize_blanks(
    df: DataFrame, columns: Iterable[str] | None = None, policy: BlankPolicy = CELL
) -> DataFrame:
    """Trim all string columns, or only those in `columns`, and convert blanks to null.

    Above `WIDE_SHEET_THRESHOLD` columns, the values are cleaned together as an array. This keeps the query
    plan small at any width but prevents pruning of those columns, so select the ones you need first.
    """
    requested = set(df.columns if columns is None else columns)
    names = [name for name in get_string_columns(df) if name in requested]
    if len(names) <= WIDE_SHEET_THRESHOLD:
        source, cleaned = df, {
            name: clean_cell_sql(quoted(name), policy) for name in names
        }
    else:
        trimmed = f"transform(array({', '.join(map(quoted, names))}), cell -> {trim_sql('cell', policy)})"
        source = df.selectExpr(
            "*",
            f"transform({trimmed}, cell -> {null_if_blank_sql('cell', policy)}) AS _cleaned",
        )
        source = compute_once(source, _cleaned=col("_cleaned"))
        cleaned = {name: f"_cleaned[{i}]" for i, name in enumerate(names)}
    return source.selectExpr(
        *(f"{cleaned.get(name, quoted(name))} AS {quoted(name)}" for name in df.columns)
    )


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename export headers to safe column names. Raise `ValueError` if two headers map to the same name."""
    names = [column_of(header) for header in df.columns]
    if duplicates := find_duplicate_names(names):
        raise ValueError(f"Several headers give the column names {duplicates}")
    return df.toDF(*names)


def deduplicate_column_names(df: DataFrame) -> DataFrame:
    """Replace dots with underscores and suffix duplicate names, ignoring case: `index`, `Index_1`, `index_2`."""
    seen: Counter[str] = Counter()
    names = []
    for name in (header.replace(".", "_") for header in df.columns):
        names.append(f"{name}_{seen[name.lower()]}" if seen[name.lower()] else name)
        seen[name.lower()] += 1
    return df.toDF(*names)


def get_matching_columns(
    df: DataFrame, *patterns: str, unless: Sequence[str] = ()
) -> list[str]:
    """Return the column names that match any glob in `patterns` and none in `unless`."""

    def matches_any(name: str, globs: Sequence[str]) -> bool:
        return any(fnmatchcase(name, pattern) for pattern in globs)

    return [
        name
        for name in df.columns
        if matches_any(name, patterns) and not matches_any(name, unless)
    ]


def drop_matching_columns(df: DataFrame, *patterns: str) -> DataFrame:
    """Drop the columns that match any of the glob patterns."""
    return df.drop(*get_matching_columns(df, *patterns))


def recode_matching_columns(
    df: DataFrame, recode: Recode, *patterns: str, unless: Sequence[str] = ()
) -> DataFrame:
    """Apply `recode` to every matching column, such as the `stock_*` options of one question."""
    return df.withColumns(
        {
            name: recode(as_column(name))
            for name in get_matching_columns(df, *patterns, unless=unless)
        }
    )


def build_field_expr(field: Field, existing_columns: Iterable[str]) -> Column:
    """Build a field's output string expression, aliased to its name. Missing source columns are treated as null."""
    null_value = expr("CAST(NULL AS STRING)")
    sources = [
        as_column(name) if name in existing_columns else null_value
        for name in field.columns
    ]
    value = field.combine(*sources) if sources else null_value
    value = field.recode(value) if field.recode else value
    if field.by_header:
        fallback = (
            build_field_expr(field.fallback, existing_columns)
            if field.fallback
            else null_value
        )
        value = when(
            array_contains(ABSENT_HEADERS, field.headers[0]), fallback
        ).otherwise(value)
    return value.alias(field.name)


def map_fields(
    df: DataFrame,
    fields: Iterable[Field],
    passthrough: Sequence[Column | str] = (),
    *,
    strict: bool = False,
) -> DataFrame:
    """Select the `passthrough` columns, followed by the declared fields in order, renamed and recoded.

    A field with no source column in `df` becomes a null column, or is omitted if `strict` is set.
    """
    existing_columns = set(df.columns)
    selected_fields = [
        field
        for field in fields
        if not strict or existing_columns.intersection(field.columns)
    ]
    return df.select(
        *passthrough,
        *(build_field_expr(field, existing_columns) for field in selected_fields),
    )


def map_sheet(
    df: DataFrame,
    fields: Sequence[Field],
    options: Iterable[MultiSelectOptions],
    passthrough: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply `map_fields`, also recoding and including any multi-select option columns that no field covers."""
    reserved = [*source_columns(fields), *(field.name for field in fields)]
    option_columns = []
    for question in options:
        names = get_matching_columns(
            df, question.pattern, unless=[*question.unless, *reserved, *option_columns]
        )
        df = recode_matching_columns(df, question.recode, *names)
        option_columns = option_columns + names
    return map_fields(df, [*fields, *map(Field, option_columns)], passthrough)


def cast_fields(
    df: DataFrame, fields: Iterable[Field], *, truncate: bool = False
) -> DataFrame:
    """Cast mapped string columns to their declared types. Invalid values become null."""
    return df.withColumns(
        {
            field.name: cast_to_type(field.name, field.type, truncate=truncate)
            for field in fields
            if field.type != "string"
        }
    )


def truncate_to_max_length(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Truncate mapped string columns to their declared maximum length, in code points."""
    return df.withColumns(
        {
            field.name: substring(as_column(field.name), 1, field.max_length)
            for field in fields
            if field.max_length
        }
    )


def separate_identifiers(
    df: DataFrame, key_columns: Sequence[str], identifiers: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return `df` without its identifiers, and the identifiers with `key_columns` (`None` if there are none)."""
    require_columns(df, identifiers, "identifier columns")
    identifiers_df = (
        df.select(*map(quoted, (*key_columns, *identifiers))) if identifiers else None
    )
    return df.drop(*identifiers), identifiers_df


def add_lineage_columns(df: DataFrame, run: Run, source_asset: Column) -> DataFrame:
    """Add the run ID, ingestion time, source system, source form and pipeline version."""
    return df.withColumns(
        {
            "_run_id": lit(run.run_id),
            "_ingested_at": lit(run.started_at),
            "_source_system": lit(run.source_system),
            "_source_asset": source_asset,
            "_pipeline_version": lit(run.code_version),
        }
    )


def long_cells(
    df: DataFrame, columns: Iterable[str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns to one row per cell, with the `passthrough` columns, `column_name` and `cell_value`."""
    names = list(columns)
    # `unpivot` generates code per column, which on a wide sheet grows too large for the JVM to compile.
    cells = f"posexplode(CAST(array({', '.join(map(quoted, names))}) AS ARRAY<STRING>)) AS (_place, cell_value)"
    name = get(lit(names).cast("array<string>"), "_place").alias("column_name")
    return df.selectExpr(*map(quoted, passthrough), cells).select(
        *map(quoted, passthrough), name, "cell_value"
    )


def unpivot_fields(
    mapped_df: DataFrame, fields: Sequence[Field], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Unpivot mapped rows with `long_cells`, adding each field's `data_type`, `max_length` and `is_identifier`."""
    column = col("column_name")
    return long_cells(
        mapped_df,
        [field.name for field in fields],
        ["export_id", "row_id", *passthrough],
    ).withColumns(
        {
            "data_type": lookup_value(
                column, {field.name: field.type for field in fields}
            ),
            "max_length": lookup_value(
                column,
                {field.name: field.max_length for field in fields if field.max_length},
            ),
            "is_identifier": column.isin(
                [field.name for field in fields if field.identifier]
            ),
        }
    )
