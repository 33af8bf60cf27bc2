"""A Spark data source for XLSX files, parallelized by sheet.

    register_xlsx_format(spark)
    cells = spark.read.format("xlsx").option("sheetName", "nets").load("/data/exports")

With `sheetName`, no other sheet is decoded. The `pushDown` option prunes the same way using filters on `file_name`
and `sheet_name`. Enable it only for a DataFrame that is used once: Spark 4.1 retains the filters pushed down to a
Python data source, so a filter in one query would also apply to every other query on that DataFrame.

Use this for a folder of large files; `workbooks.read_blocks` is cheaper for many small ones. Files are opened with
pyarrow, so they must be on a filesystem it can access. This module is pickled by value for the executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import islice
from urllib.parse import quote
from zipfile import ZipFile

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fieldlake.sources import xlsx
from fieldlake.sources.xlsx import DAMAGE, Workbook, describe

# One row per non-empty cell below the header row. A corrupt file or sheet yields a row with `error` and no cell data.
CELL_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "column_no": pa.int32(),
        "header": pa.string(),
        "cell_value": pa.string(),
        "error": pa.string(),
    }
)

# Sheets are packed into one partition up to this many bytes of XML. Override with the `bytesPerTask` option.
BYTES_PER_TASK = 2**22

_CELLS_PER_BATCH = 2**16


@dataclass(frozen=True)
class SheetPart:
    """One sheet of a file and its XML size. A file that cannot be opened has a single part with no `sheet_name`."""

    file_name: str
    sheet_name: str | None = None
    size: int = 0


class XlsxReader(DataSourceReader):
    """Reads all `.xlsx` files in a folder recursively. `file_name` is relative to that folder."""

    def __init__(self, options: Mapping[str, str]) -> None:
        # Spark treats paths literally, whereas pyarrow percent-decodes any path that has a URI scheme.
        folder = options["path"].rstrip("/")
        self._system, self._folder = FileSystem.from_uri(
            quote(folder, safe=":/@") if "://" in folder else folder
        )
        self._bytes_per_task = int(options.get("bytesPerTask", BYTES_PER_TASK))
        self._pushes_down = options.get("pushDown", "").lower() == "true"
        self._wanted = (
            {"sheet_name": {options["sheetName"]}} if "sheetName" in options else {}
        )

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Record file and sheet name filters for pruning. Spark still evaluates every filter after the scan."""
        for predicate in filters if self._pushes_down else ():
            if isinstance(predicate, (EqualTo, In)) and predicate.attribute in [
                ("file_name",),
                ("sheet_name",),
            ]:
                names = (
                    set(predicate.value)
                    if isinstance(predicate, In)
                    else {predicate.value}
                )
                self._wanted[predicate.attribute[0]] = (
                    self._wanted.get(predicate.attribute[0], names) & names
                )
        return filters

    def partitions(self) -> list[InputPartition]:
        """Pack the selected sheets into input partitions by size, reading only each workbook's metadata."""
        file_infos = self._system.get_file_info(
            FileSelector(self._folder, recursive=True)
        )
        file_names = sorted(
            file.path.removeprefix(self._folder + "/")
            for file in file_infos
            if file.is_file
        )
        selected_files = [
            name
            for name in file_names
            if name.endswith(".xlsx") and self._is_wanted("file_name", name)
        ]
        partitions, partition_bytes = [[]], 0
        with ThreadPoolExecutor() as pool:
            for part in (
                part
                for parts in pool.map(self._parts_of, selected_files)
                for part in parts
            ):
                if (
                    partitions[-1]
                    and partition_bytes + part.size > self._bytes_per_task
                ):
                    partitions.append([])
                    partition_bytes = 0
                partitions[-1].append(part)
                partition_bytes += part.size
        return list(map(InputPartition, partitions))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Stream a partition's cells as Arrow batches. Only a file's shared strings must fit in memory."""
        cells = (cell for part in partition.value for cell in self._cells_of(part))
        while batch := list(islice(cells, _CELLS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch))), CELL_SCHEMA)

    def _is_wanted(self, column: str, name: str) -> bool:
        return column not in self._wanted or name in self._wanted[column]

    def _open(self, file_name: str) -> pa.NativeFile:
        return self._system.open_input_file(f"{self._folder}/{file_name}")

    def _parts_of(self, file_name: str) -> list[SheetPart]:
        try:
            with self._open(file_name) as file, ZipFile(file) as archive:
                sizes = Workbook(archive).sheet_sizes()
        except DAMAGE:
            return [SheetPart(file_name)]
        return [
            SheetPart(file_name, *sheet)
            for sheet in sizes.items()
            if self._is_wanted("sheet_name", sheet[0])
        ]

    def _cells_of(self, part: SheetPart) -> Iterator[tuple]:
        sheet_key, headers = (part.file_name, part.sheet_name), {}
        try:
            with self._open(part.file_name) as file, ZipFile(file) as archive:
                for row_no, cells in Workbook(archive).rows(part.sheet_name):
                    non_empty = {
                        column_no: cell
                        for column_no, cell in enumerate(cells, 1)
                        if cell
                    }
                    if row_no == 1:
                        headers = non_empty
                    else:
                        yield from (
                            (
                                *sheet_key,
                                row_no,
                                column_no,
                                headers.get(column_no),
                                cell,
                                None,
                            )
                            for column_no, cell in non_empty.items()
                        )
        except DAMAGE as error:
            yield *sheet_key, None, None, None, None, describe(error)


class XlsxFormat(DataSource):
    """The `xlsx` data source, which returns rows with `CELL_SCHEMA`."""

    @classmethod
    def name(cls) -> str:
        return "xlsx"

    def schema(self) -> StructType:
        return from_arrow_schema(CELL_SCHEMA)

    def reader(self, schema: StructType) -> XlsxReader:
        return XlsxReader(self.options)


def register_xlsx_format(spark: SparkSession) -> None:
    """Register the `xlsx` format with the session and enable filter pushdown for Python data sources."""
    for module in (xlsx, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(XlsxFormat)
