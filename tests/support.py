"""Helpers for building test inputs and inspecting results. All test names, phone numbers and places are fictitious."""

from __future__ import annotations

import io
import os
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlake.operators.approval import APPROVED
from fieldlake.sources.landing import SCHEMAS
from fieldlake.surveys.sheets import ALL_SHEETS, SURVEY_SHEETS

TABLES = (*SCHEMAS, *(sheet.name for sheet in ALL_SHEETS))


def sample_dir(scale: str = "sf0.001") -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def read_sample_schema(table: str) -> pa.Schema:
    return pq.ParquetDataset(sample_dir() / f"{table}.parquet").schema.remove_metadata()


def day(offset: int) -> datetime:
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=offset)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_cleaned_sheet(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a cleaned sheet from dictionaries. By default, `row_id` is sequential and `export_id` is 1."""
    records = [
        {"row_id": row_id, "export_id": 1, **row} for row_id, row in enumerate(rows, 1)
    ]
    columns = dict.fromkeys(name for row in records for name in row)
    schema = pa.schema(
        {
            name: pa.int64() if name in ("row_id", "export_id") else pa.string()
            for name in columns
        }
    )
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, or as sorted scalars if only one column is given."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(
        key=lambda row: [
            (value is None, value if value is not None else 0) for value in row
        ]
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def to_row_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset, with floats rounded and timezone-aware timestamps converted to epoch seconds."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return (
            value.timestamp() if isinstance(value, datetime) and value.tzinfo else value
        )

    return Counter(
        zip(
            *(
                [normalize(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def file_content(path: Path) -> str:
    """Return a file's contents as a searchable string. Parquet files are decoded first."""
    return str(
        pq.ParquetFile(path).read().to_pylist()
        if path.suffix == ".parquet"
        else path.read_bytes()
    )


def query_duckdb(folder: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that records the physical plan of every DataFrame written or collected after this call."""
    plans, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    collect = df_class.collect

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(df_class, "write", property(lambda df: write(record_plan(df))))
    monkeypatch.setattr(df_class, "collect", lambda df: collect(record_plan(df)))
    return plans


def make_export(
    export_id: int, survey: str, round_name: str = "first", **overrides: object
) -> dict:
    """Build an export whose form includes every column of its sheets. Higher IDs get later timestamps."""
    sheets = [
        {"sheet": sheet.name, "headers": read_sample_schema(sheet.name).names[2:]}
        for sheet in SURVEY_SHEETS[survey]
    ]
    row = {
        "export_id": export_id,
        "survey": survey,
        "round_name": round_name,
        "exported_at": day(export_id),
    }
    return {
        **row,
        "form_code": "form",
        "blank_is_approved": False,
        "sheets": sheets,
        **overrides,
    }


def make_submission(
    uuid: str, index: int = 1, status: str = APPROVED, **cells: object
) -> dict:
    return {"_uuid": uuid, "_index": str(index), "_validation_status": status, **cells}


def entry(
    uuid: str,
    parent_index: int = 1,
    index: int = 1,
    status: str = APPROVED,
    **cells: object,
) -> dict:
    join_keys = {
        "_submission__uuid": uuid,
        "_parent_index": str(parent_index),
        "_index": str(index),
    }
    return {**join_keys, "_submission__validation_status": status, **cells}


def make_field_map(source: str, name: str, **overrides: object) -> dict:
    """Build a `field_maps` row for the pharmacies sheet."""
    row = {
        "survey": "pharmacy",
        "sheet": "pharmacies",
        "map_action": " Keep",
        "is_identifier": False,
    }
    return {**row, "source_header": source, "db_name": name, **overrides}


def make_landing_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a landing table. The first column defaults to the row number, and omitted sheet cells to empty strings."""
    schema = read_sample_schema(table)
    defaults = (
        {} if table in SCHEMAS else {**dict.fromkeys(schema.names, ""), "export_id": 1}
    )
    return pa.Table.from_pylist(
        [{**defaults, schema.names[0]: i, **row} for i, row in enumerate(rows, 1)],
        schema,
    )


def write_landing(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a landing zone with the given rows and return its path. All other tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_landing_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


class RawXmlCell(str):
    """Raw XML for the attributes and content of a workbook cell, e.g. `RawXmlCell('s="1"><v>45000</v>')`."""


def xlsx(sheets: Mapping[str, Iterable[Iterable]], *, shared: bool = True) -> bytes:
    """Build an XLSX workbook from rows of strings, numbers, `RawXmlCell` and None. Cell style 1 is a date format."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings: list[str] = []

    def render_cell(value: object, column: int, row: int) -> str:
        address = (
            (chr(ord("A") + column // 26 - 1) if column >= 26 else "")
            + chr(ord("A") + column % 26)
            + str(row)
        )
        if isinstance(value, RawXmlCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(cells: Iterable, row: int) -> str:
        cell_elements = (
            render_cell(value, column, row)
            for column, value in enumerate(cells)
            if value is not None
        )
        return f'<row r="{row}">{"".join(cell_elements)}</row>'

    parts, sheets_xml = {}, ""
    for i, (name, rows) in enumerate(sheets.items()):
        body = "".join(render_row(cells, row) for row, cells in enumerate(rows, 1))
        parts[f"page{i}", "worksheet"] = (
            f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{i + 1}" r:id="page{i}"/>'
        )
    parts["words", "sharedStrings"] = (
        f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
    )
    parts["looks", "styles"] = (
        f'<styleSheet {main_xmlns}><cellXfs><xf/><xf numFmtId="22"/></cellXfs></styleSheet>'
    )
    rels_xml = "".join(
        f'<Relationship Id="{name}" Type="{rels_ns}/{kind}" Target="{name}.xml"/>'
        for name, kind in parts
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        for (name, _), xml in parts.items():
            archive.writestr(f"xl/{name}.xml", xml)
    return buffer.getvalue()


def make_workbook(
    workbook_id: int, content: bytes, survey: str = "amr", **overrides: object
) -> dict:
    row = {
        "workbook_id": workbook_id,
        "survey": survey,
        "file_name": f"{workbook_id}.xlsx",
    }
    return {**row, "landed_at": day(workbook_id), "file_bytes": content, **overrides}
