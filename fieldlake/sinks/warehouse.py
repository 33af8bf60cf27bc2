"""Parquet tables with atomic multi-table commits.

Spark writes every batch to a new folder, with a subfolder per partition, and a run commits by adding one
small manifest that lists the folders of each table. Readers use the latest manifest, so they never see a
partial run and their existing DataFrames stay valid. Each table supports one writer at a time.

Tables that are upserted by key have their partitions split into hash buckets (see `buckets`). An upsert reads
only the buckets that its keys hash to, and rewrites only those that contain a matching key.
"""

from __future__ import annotations

import json
import posixpath
import threading
from collections import Counter
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, substring_index
from pyspark.sql.types import StructType

from fieldlake.folders import (
    HadoopFiles,
    ScratchFolders,
    materialize,
    new_scratch_path,
    scratch_folder,
)
from fieldlake.functions.names import as_column, to_folder_name
from fieldlake.operators.joins import shuffled
from fieldlake.operators.merge import upsert
from fieldlake.session import run_concurrently
from fieldlake.sinks.buckets import (
    BUCKET_COLUMN,
    bucket_name,
    parse_bucket,
    buckets_for,
    folders_for_keys,
    gather,
)

# A partition filter: either rows that belong to the partitions, or their `partition_names`.
Partitions = DataFrame | frozenset[str]

_PARTITION_COLUMN = "_part"
_BATCH_GLOB = "[0-9a-f]" * 32


class TableNotFoundError(LookupError):
    """No run has published the table."""


class SchemaMismatchError(ValueError):
    """A batch column is missing from the target table or has a different type."""


class ConcurrentWriteError(RuntimeError):
    """Another run published a table while this one was changing it."""


def partition_names(df: DataFrame, partition: str) -> frozenset[str]:
    """Return the distinct partition names in `df`. Only the columns used by `partition` are required."""
    return frozenset(
        name for (name,) in df.select(to_folder_name(partition)).distinct().collect()
    )


def _parse_batch_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_name(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in the manifest.

    Attributes:
        folders: the data folders; each is a batch, or one partition or bucket of a batch.
        run_id: the run that last modified the table.
        partition: the SQL partition expression, if the table is partitioned.
        batch_sizes: the number of folders originally written for each batch.
        bucket_by: the column hashed to assign buckets: the first column of the merge key.
    """

    columns: dict
    folders: list[str]
    run_id: str
    partition: str | None = None
    batch_sizes: dict[str, int] = field(default_factory=dict)
    bucket_by: str | None = None

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType.fromJson(self.columns)

    @property
    def partition_name(self) -> Column:
        """Each row's partition name, or an empty string if the table is unpartitioned."""
        return to_folder_name(self.partition) if self.partition else lit("")

    def sizes(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of `df` per table partition."""
        return dict(map(tuple, df.groupBy(self.partition_name).count().collect()))

    def folders_for_keys(self, keys: DataFrame) -> list[str]:
        """Return the folders whose buckets match `keys`, or all folders if `keys` lacks the bucketing column."""
        if self.bucket_by not in keys.columns:
            return self.folders
        typed_keys = keys.select(
            as_column(self.bucket_by)
            .try_cast(self.schema[self.bucket_by].dataType)
            .alias("key")
        )
        return folders_for_keys(self.folders, typed_keys, "key")

    def folders_for(self, partitions: Partitions) -> list[str]:
        """Return the folders of the given partitions, or all folders if the table is unpartitioned."""
        if not (self.partition and self.folders):
            return self.folders
        selected_names = (
            partitions
            if isinstance(partitions, frozenset)
            else partition_names(partitions, self.partition)
        )
        return [
            folder
            for folder in self.folders
            if _parse_partition_name(folder) in selected_names
        ]


class Warehouse:
    """The tables under one root folder, named like `gold/amr_children`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFiles(spark, self.root)
        self._published: list[ScratchFolders] = []
        self._reports = ScratchFolders(spark, self.root)
        self._manifest_seen = 0
        self._committing = threading.Lock()

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """An empty warehouse in a new folder under `spark.checkpoint.dir`."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def tables(self) -> dict[str, StoredTable]:
        """Return the currently published tables by name."""
        return self._newest_manifest()[1]

    def find(self, name: str, partitions: Partitions | None = None) -> DataFrame | None:
        """Read a table's current snapshot, or return None if it does not exist. Any other error propagates.

        If `partitions` is given, only those partitions are listed and read.
        """
        if (table := self.tables().get(name)) is None:
            return None
        return self.scan(
            name,
            table,
            table.folders if partitions is None else table.folders_for(partitions),
        )

    def find_keys(self, name: str, keys: DataFrame) -> DataFrame | None:
        """Like `find`, but list and read only the buckets needed for a join with `keys`."""
        table = self.tables().get(name)
        return (
            None
            if table is None
            else self.scan(name, table, table.folders_for_keys(keys))
        )

    def read(self, name: str, partitions: Partitions | None = None) -> DataFrame:
        """Like `find`, but raise `TableNotFoundError` if the table does not exist."""
        df = self.find(name, partitions)
        if df is None:
            raise TableNotFoundError(f"{self.root} has no table {name!r}")
        return df

    def scan(self, name: str, table: StoredTable, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a table. A fully selected batch is listed as a single path."""
        folder_counts = Counter(map(_parse_batch_id, folders))
        full_batches = {
            batch_id
            for batch_id, count in folder_counts.items()
            if count == table.batch_sizes.get(batch_id)
        }
        paths = dict.fromkeys(
            (
                _parse_batch_id(folder)
                if _parse_batch_id(folder) in full_batches
                else folder
            )
            for folder in folders
        )
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.root}/{name}/{path}" for path in paths))

    def run_folder(self, run_id: str) -> str:
        """Return a new report folder for one run attempt."""
        return self._reports.new(f"{self.root}/runs/{run_id}/")

    def discard_reports(self, paths: Sequence[str]) -> list[str]:
        """Delete the given paths that came from this instance's `run_folder`, and return the rest."""
        return self._reports.discard_among(paths)

    def create(
        self, name: str, schema: StructType, partition: str | None = None
    ) -> None:
        """Publish an empty table if it does not exist, so that it can be read before the first load."""
        with self.publish("create") as publication:
            publication.create(name, schema, partition)

    def append(
        self, name: str, df: DataFrame, run_id: str, partition: str | None = None
    ) -> DataFrame:
        """Append rows to one table and commit immediately. Returns the appended rows as stored."""
        with self.publish(run_id) as publication:
            return publication.append(name, df, partition)

    def compact(self, name: str) -> None:
        """Compact partitions that are fragmented across several batches, without changing any rows."""
        with self.publish(self.tables()[name].run_id) as publication:
            publication.compact(name)

    def superseded(self, names: Iterable[str] | None = None) -> list[str]:
        """List the unreferenced folders of the given tables (default: all), including orphans from crashed runs.

        Call this only when no write is in progress, as uncommitted folders also appear unreferenced.
        """
        tables, paths = self.tables(), []
        for name in tables if names is None else names:
            live_folders, root = set(tables[name].folders), f"{self.root}/{name}"
            live_counts = Counter(map(_parse_batch_id, live_folders))
            patterns = (
                [f"{_PARTITION_COLUMN}=*", f"{BUCKET_COLUMN}=*/{_PARTITION_COLUMN}=*"]
                if tables[name].partition
                else [f"{BUCKET_COLUMN}=*"]
            )
            for batch_id in self._files.names(f"{root}/{_BATCH_GLOB}"):
                if not live_counts[batch_id]:
                    paths.append(f"{root}/{batch_id}")
                elif live_counts[batch_id] < tables[name].batch_sizes.get(batch_id, 1):
                    folders = (
                        path
                        for pattern in patterns
                        for path in self._files.paths_in(root, f"{batch_id}/{pattern}")
                    )
                    paths += [
                        f"{root}/{folder}"
                        for folder in folders
                        if folder not in live_folders
                    ]
        return paths

    def expire(self, names: Iterable[str] | None = None) -> list[str]:
        """Delete the `superseded` folders written by this instance, and return the paths of the rest.

        Folders from earlier runs are left to the storage lifecycle policy or an administrator. DataFrames
        created before their table last changed become invalid.
        """
        paths = self.superseded(names)
        for written_folders in self._published:
            paths = written_folders.discard_among(paths)
        return paths

    def check_new_table(self, name: str) -> None:
        """Hook for rejecting a new table name with `SchemaMismatchError`. The default allows any name."""

    @contextmanager
    def publish(self, run_id: str) -> Iterator[Publication]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        publication = Publication(self, run_id)
        try:
            yield publication
        except BaseException:
            publication.written.discard()
            raise
        if publication.changed:
            self._commit(publication)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"

    def _newest_manifest(self) -> tuple[int, dict[str, StoredTable]]:
        """Load the latest manifest. Versions are consecutive, so only the first lookup needs a directory listing."""
        version = self._manifest_seen
        if not version and (
            latest_file := self._files.last_name(f"{self.root}/manifests/*.json")
        ):
            version = int(latest_file.removesuffix(".json"))
        while self._files.exists(self._manifest_path(version + 1)):
            version += 1
        self._manifest_seen = version
        manifest = (
            json.loads(self._files.read_text(self._manifest_path(version)))
            if version
            else {}
        )
        return version, {name: StoredTable(**table) for name, table in manifest.items()}

    def _commit(self, publication: Publication) -> None:
        with self._committing:
            self._published.append(publication.written)
            version, tables = self._newest_manifest()
            if conflicts := [
                name
                for name in publication.changed
                if tables.get(name) != publication.before.get(name)
            ]:
                raise ConcurrentWriteError(
                    f"{conflicts} changed during run {publication.run_id}; nothing was published"
                )
            manifest = {
                name: asdict(table)
                for name, table in (tables | publication.changed).items()
            }
            self._files.create_text(
                self._manifest_path(version + 1), json.dumps(manifest)
            )


class Publication:
    """The writes of one `Warehouse.publish` transaction. Different tables may be written from different threads.

    A `partition` argument is a SQL expression over the table's columns. It applies only when the table is created.
    """

    def __init__(self, warehouse: Warehouse, run_id: str) -> None:
        self.warehouse = warehouse
        self.run_id = run_id
        self.before = warehouse.tables()
        self.changed: dict[str, StoredTable] = {}
        self.written = ScratchFolders(warehouse.spark, warehouse.root)
        self._observed: list[tuple[str, Observation]] = []

    def rows_written(self, tables: Container[str]) -> dict[str, int]:
        """Return the number of rows written to each of the given tables, including rows rewritten by a merge."""
        row_counts: Counter[str] = Counter()
        for name, observation in self._observed:
            if name in tables:
                row_counts[name] += observation.get["rows"]
        return dict(row_counts)

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted changes."""
        table = self._table(name)
        return self.warehouse.scan(name, table, table.folders)

    def create(
        self, name: str, schema: StructType, partition: str | None = None
    ) -> StoredTable:
        """Create an empty table if it does not exist. An existing table is returned unchanged."""
        if self._table(name) is None:
            self.warehouse.check_new_table(name)
            self.changed[name] = StoredTable(
                schema.toNullable().jsonValue(), [], self.run_id, partition
            )
        return self._table(name)

    def check_schema(self, name: str, df: DataFrame) -> None:
        """Validate a batch against the table's schema, if the table exists. It may omit columns but not add any."""
        if (table := self._table(name)) is None:
            self.warehouse.check_new_table(name)
            return
        stored_types = {
            column.name: column.dataType.simpleString() for column in table.schema
        }
        if mismatches := [
            f"{column} {dtype}"
            for column, dtype in df.dtypes
            if stored_types.get(column) != dtype
        ]:
            raise SchemaMismatchError(
                f"Table {name!r} has no columns {mismatches}, and stored tables are never altered"
            )

    def append(
        self, name: str, df: DataFrame, partition: str | None = None
    ) -> DataFrame:
        """Append rows without modifying existing data. Returns the appended rows as stored."""
        return self._write(name, df, self._target(name, df, partition), instead_of=[])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with `df`. Returns the new rows as stored."""
        return self._write(
            name,
            df,
            StoredTable(df.schema.toNullable().jsonValue(), [], self.run_id),
            [],
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partition: str, old: Partitions
    ) -> DataFrame:
        """Replace the `old` partitions with `df`. Returns the new rows as stored."""
        table = self._target(name, df, partition)
        return self._write(name, df, table, instead_of=table.folders_for(old))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        version: Sequence[str] = (),
        *,
        partition: str | None = None,
        action: str | None = None,
        from_files: bool = False,
        sizes: Mapping[str, int] | None = None,
        gathered: bool = False,
    ) -> None:
        """Upsert rows by key, with the semantics of `operators.merge.upsert`.

        A key may move between partitions, so its bucket is scanned in all of them, reading only the key columns.
        Only folders that contain a matching key are rewritten. The merge reads the batch several times, so the
        batch is materialized first, unless `from_files` says it is already read directly from files.

        Args:
            sizes: estimated row counts by partition name. Computed from the batch by default.
            gathered: whether the rows, or their source files, are already partitioned by `buckets.gather`.
        """
        table = self._target(name, df, partition)
        table = replace(table, bucket_by=table.bucket_by or key[0])
        with scratch_folder(self.warehouse.spark) as scratch:
            if (table.folders or action or sizes is None) and not from_files:
                df = materialize(df, scratch)
            sizes, matched_folders = run_concurrently(
                self.warehouse.spark,
                lambda: table.sizes(df) if sizes is None else sizes,
                lambda: self._folders_holding(name, table, df, key),
            )
            if matched_folders or action:
                existing_df = self.warehouse.scan(name, table, list(matched_folders))
                existing_count = sum(matched_folders.values())
                repartition_fn = (
                    partial(
                        gather,
                        key=key[0],
                        keys=max(existing_count, sum(sizes.values())),
                    )
                    if gathered
                    else None
                )
                df = upsert(
                    existing_df,
                    df,
                    key,
                    version=version,
                    action=action,
                    deal=repartition_fn,
                )
            self._write(
                name,
                df,
                table,
                instead_of=list(matched_folders),
                sizes=sizes,
                gathered=gathered,
            )

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete rows that match a row of `keys` on all its columns, rewriting only the affected folders."""
        table = self._table(name)
        if matched_folders := list(
            self._folders_holding(name, table, keys, keys.columns)
        ):
            remaining_df = self.warehouse.scan(name, table, matched_folders).join(
                keys, keys.columns, "left_anti"
            )
            self._write(name, remaining_df, table, instead_of=matched_folders)

    def compact(self, name: str, max_folders: int = 1) -> None:
        """Compact each partition in which a key lookup reads more than `max_folders` folders on average."""
        table = self._table(name)
        folders_per_key = Counter()
        for folder in table.folders:
            folders_per_key[_parse_partition_name(folder)] += (
                1 / parse_bucket(folder)[1]
            )
        if fragmented_folders := [
            folder
            for folder in table.folders
            if folders_per_key[_parse_partition_name(folder)] > max_folders
        ]:
            df = self.warehouse.scan(name, table, fragmented_folders)
            self._write(
                name,
                df,
                table,
                instead_of=fragmented_folders,
                sizes=table.sizes(df) if table.bucket_by else None,
            )

    def _table(self, name: str) -> StoredTable | None:
        return self.changed.get(name) or self.before.get(name)

    def _target(self, name: str, df: DataFrame, partition: str | None) -> StoredTable:
        self.check_schema(name, df)
        return self.create(name, df.schema, partition)

    def _folders_holding(
        self, name: str, table: StoredTable, df: DataFrame, key: Sequence[str]
    ) -> dict[str, int]:
        """Return approximate row counts of folders with a matching key. The result is no larger than the manifest."""
        source_keys = df.select(*map(as_column, key), lit(True).alias("_offered"))
        if not (candidate_folders := table.folders_for_keys(source_keys)):
            return {}
        path = substring_index("_metadata.file_path", "/", -4).alias("_folder")
        existing_keys = self.warehouse.scan(name, table, candidate_folders).select(
            *map(as_column, key), path
        )
        joined_df = existing_keys.join(shuffled(source_keys), list(key), "left")
        file_stats = joined_df.groupBy("_folder").agg(
            F.count("*").alias("rows"), F.max("_offered").alias("holds")
        )
        folder = regexp_extract("_folder", r"([0-9a-f]{32}(?:/_\w+=[^/]*)*)/[^/]*$", 1)
        folder_stats = file_stats.groupBy(folder).agg(
            F.sum("rows"), F.max("holds").alias("holds")
        )
        return dict(map(tuple, folder_stats.where("holds").drop("holds").collect()))

    @staticmethod
    def _levels(table: StoredTable, sizes: Mapping[str, int]) -> dict[str, Column]:
        """Return the `partitionBy` columns, outermost first. A partition's bucket count never decreases."""
        partition_cols = (
            {_PARTITION_COLUMN: table.partition_name} if table.partition else {}
        )
        bucket_counts = Counter(
            {
                partition: buckets_for(row_count)
                for partition, row_count in sizes.items()
            }
        )
        for folder in table.folders:
            bucket_counts[_parse_partition_name(folder)] = max(
                bucket_counts[_parse_partition_name(folder)], parse_bucket(folder)[1]
            )
        if max(bucket_counts.values(), default=1) == 1:
            return partition_cols
        return {
            BUCKET_COLUMN: bucket_name(
                table.bucket_by, table.partition_name, bucket_counts
            ),
            **partition_cols,
        }

    def _write(
        self,
        name: str,
        df: DataFrame,
        table: StoredTable,
        instead_of: Sequence[str],
        sizes: Mapping[str, int] | None = None,
        gathered: bool = False,
    ) -> DataFrame:
        path = self.written.new(f"{self.warehouse.root}/{name}/")
        partition_cols = self._levels(table, sizes or {})
        (root, batch_id), observation = posixpath.split(path), Observation()
        output_df = df.withColumns(partition_cols)
        if table.bucket_by and not gathered:
            # Send each bucket to one task, or a few if it is large, to avoid a small file from every task.
            output_df = output_df.hint("rebalance", *partition_cols)
        output_df.observe(observation, F.count("*").alias("rows")).write.partitionBy(
            *partition_cols
        ).parquet(path)
        self._observed.append((name, observation))
        added_folders = self.written.paths_in(
            root, "/".join([batch_id, *(f"{column}=*" for column in partition_cols)])
        )
        replaced_folders = set(instead_of)
        folders = [
            *(folder for folder in table.folders if folder not in replaced_folders),
            *added_folders,
        ]
        sizes = table.batch_sizes | {batch_id: len(added_folders)}
        batch_sizes = {
            live_batch_id: sizes.get(live_batch_id, 1)
            for live_batch_id in map(_parse_batch_id, folders)
        }
        self.changed[name] = replace(
            table, folders=folders, run_id=self.run_id, batch_sizes=batch_sizes
        )
        return self.warehouse.scan(name, self.changed[name], added_folders)
