"""Co-bucketed tables for linked sheets, so that joins between a submission and its repeat rows need no shuffle.

All sheets are stored as catalog tables, bucketed and sorted by export and root. Each bucket is read by one task, so
a root with very many rows would cause skew. Its repeat rows are therefore salted across buckets, and its submission
is replicated once per salt value. Repeat rows first look up their root in a `RootIndex`, which is bucketed and
salted in the same way by uuid.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, expr

from fieldlake.folders import materialize, scratch_folder
from fieldlake.model import Sheet
from fieldlake.operators.hierarchy import (
    ROOT_JOIN_KEYS,
    HOUSEHOLD_JOIN_KEYS,
    prefer_own_root,
)
from fieldlake.operators.joins import join_on, last_in_file, join_aggregates, union_all
from fieldlake.operators.ranking import first_per_key
from fieldlake.session import shuffle_partitions, run_concurrently

FAMILY_KEY = (*ROOT_JOIN_KEYS, "_share")

# Target number of repeat rows per salt value for a single root.
ROWS_PER_SALT = 100_000

_HOUSEHOLD_JOIN_KEY = tuple(HOUSEHOLD_JOIN_KEYS)
_EVERY_SHARE = "explode(sequence(0L, _shares - 1))"
_ONE_SHARE = "pmod(xxhash64(row_id), _shares)"

# The index uses a single key column, because Spark folds a constant export id out of a join and then ignores bucketing.
_INDEX_KEY = "concat_ws(' ', coalesce(string(export_id), '-'), _share, _submission__uuid) AS _key"


def _crowded(
    dfs: Iterable[DataFrame], key: Sequence[str], rows_per_share: int
) -> DataFrame:
    """Return the skewed keys, with the number of salt values each needs in `_shares`."""
    grouped = union_all(df.select(*key) for df in dfs).groupBy(*key)
    return grouped.agg(ceil(count("*") / rows_per_share).alias("_shares")).where(
        "_shares > 1"
    )


def _salt_skewed_keys(
    df: DataFrame, skewed_keys: DataFrame, key: Sequence[str], salt_expr: str
) -> DataFrame:
    with_salt_counts = join_on(df, skewed_keys, key, "left", blanks_match=True).fillna(
        {"_shares": 1}
    )
    return with_salt_counts.withColumn("_share", expr(salt_expr)).drop("_shares")


def _write_bucketed_table(
    df: DataFrame, key: Sequence[str], num_buckets: int, table: str, path: str
) -> None:
    writer = df.repartition(num_buckets, *key).write.format("parquet")
    writer.bucketBy(num_buckets, *key).sortBy(*key).saveAsTable(table, path=path)


@dataclass(frozen=True)
class RootIndex:
    """A uuid-to-root lookup table, bucketed so that any number of repeats can join it without reshuffling it.

    Attributes:
        table: the catalog table name.
        crowded: the skewed uuids, which are replicated across several salt values.
    """

    table: str
    crowded: DataFrame

    @classmethod
    def write(
        cls,
        main_df: DataFrame,
        repeat_dfs: Iterable[DataFrame],
        table: str,
        folder: str,
        num_buckets: int,
        rows_per_share: int = ROWS_PER_SALT,
    ) -> RootIndex:
        """Index a main sheet that has `root_uuid` in a new folder, using `repeat_dfs` to detect skewed uuids."""
        keyed_df = main_df.select(
            "row_id",
            "root_uuid",
            *(
                col(main_col).alias(repeat_col)
                for repeat_col, main_col in HOUSEHOLD_JOIN_KEYS.items()
            ),
        )
        skewed_keys = materialize(
            _crowded([keyed_df, *repeat_dfs], _HOUSEHOLD_JOIN_KEY, rows_per_share),
            folder,
        )
        roots_df = (
            keyed_df.dropna(subset=_HOUSEHOLD_JOIN_KEY)
            .groupBy(*_HOUSEHOLD_JOIN_KEY)
            .agg(last_in_file("root_uuid").alias("root_uuid"))
        )
        salted_df = _salt_skewed_keys(
            roots_df, skewed_keys, _HOUSEHOLD_JOIN_KEY, _EVERY_SHARE
        ).selectExpr(_INDEX_KEY, "root_uuid")
        _write_bucketed_table(
            salted_df, ["_key"], num_buckets, table, f"{folder}/roots"
        )
        return cls(table, skewed_keys)

    def with_root(self, repeat_df: DataFrame, *, trust_own: bool = True) -> DataFrame:
        """Add each repeat row's root. Equivalent to calling `with_household_root` with the indexed sheet."""
        salted_df = _salt_skewed_keys(
            repeat_df, self.crowded, _HOUSEHOLD_JOIN_KEY, _ONE_SHARE
        ).selectExpr("*", _INDEX_KEY)
        linked_df = salted_df.join(
            repeat_df.sparkSession.table(self.table), "_key", "left"
        ).drop("_key", "_share")
        return prefer_own_root(linked_df) if trust_own else linked_df


@dataclass(frozen=True)
class FamilyTables:
    """The `<prefix>_<sheet>` catalog tables of one survey. The `main` table has one row per root and salt value."""

    spark: SparkSession
    prefix: str
    main: Sheet

    def table_of(self, sheet: Sheet) -> str:
        """Return the catalog table name for a sheet."""
        return f"{self.prefix}_{sheet.name}"

    def write(
        self,
        linked_dfs: Mapping[Sheet, DataFrame],
        folder: str,
        num_buckets: int,
        rows_per_share: int = ROWS_PER_SALT,
    ) -> None:
        """Write sheets with `root_uuid` to a new folder, one file per bucket. The main sheet also needs `_approved`.

        Main rows are deduplicated by root: the first is kept, and is approved if any is. Null roots are dropped.
        """

        def write_sheet(sheet: Sheet, df: DataFrame, salt_expr: str) -> None:
            salted_df = _salt_skewed_keys(df, skewed_keys, ROOT_JOIN_KEYS, salt_expr)
            _write_bucketed_table(
                salted_df,
                FAMILY_KEY,
                num_buckets,
                self.table_of(sheet),
                f"{folder}/{sheet.name}",
            )

        main_df = linked_dfs[self.main].where("root_uuid IS NOT NULL")
        repeat_sheets = [sheet for sheet in linked_dfs if sheet.parent]
        deduplicated_df = join_aggregates(
            first_per_key(main_df, ROOT_JOIN_KEYS).drop("_approved"),
            main_df,
            ROOT_JOIN_KEYS,
            _approved=F.max("_approved"),
        )
        with scratch_folder(self.spark) as scratch:
            skewed_keys = materialize(
                _crowded(linked_dfs.values(), ROOT_JOIN_KEYS, rows_per_share), scratch
            )
            run_concurrently(
                self.spark,
                partial(write_sheet, self.main, deduplicated_df, _EVERY_SHARE),
                *(
                    partial(write_sheet, sheet, linked_dfs[sheet], _ONE_SHARE)
                    for sheet in repeat_sheets
                ),
            )

    def rows(self, sheet: Sheet) -> DataFrame:
        """Read a sheet's table, including its `FAMILY_KEY` columns."""
        return self.spark.table(self.table_of(sheet))

    def approved(self, sheet: Sheet) -> DataFrame:
        """Return the repeat rows whose root belongs to an approved submission."""
        return self.rows(sheet).join(
            self.rows(self.main).where("_approved"), list(FAMILY_KEY), "left_semi"
        )

    def inherit(self, sheet: Sheet, columns: Sequence[str]) -> DataFrame:
        """Return a repeat with `columns` replaced by its submission's values, or null if no submission matches."""
        submissions_df = self.rows(self.main).select(*FAMILY_KEY, *columns)
        return (
            self.rows(sheet)
            .drop(*columns)
            .join(submissions_df, list(FAMILY_KEY), "left")
        )

    def with_counts(self, **count_specs: tuple[Sheet, Column]) -> DataFrame:
        """Return the main rows with a column per spec, counting the matching repeat rows per root and salt value."""
        df = self.rows(self.main)
        for sheet in dict.fromkeys(sheet for sheet, _ in count_specs.values()):
            counts = [
                count_if(condition).alias(name)
                for name, (source_sheet, condition) in count_specs.items()
                if source_sheet == sheet
            ]
            df = df.join(
                self.rows(sheet).groupBy(*FAMILY_KEY).agg(*counts),
                list(FAMILY_KEY),
                "left",
            )
        return df.fillna(0, list(count_specs))


@contextmanager
def temporary_root_index(
    main_df: DataFrame,
    repeat_dfs: Iterable[DataFrame],
    rows_per_share: int = ROWS_PER_SALT,
) -> Iterator[RootIndex]:
    """Yield a `RootIndex` with one bucket per shuffle partition, and drop it on exit."""
    spark = main_df.sparkSession
    table = f"roots_{uuid.uuid4().hex}"
    with scratch_folder(spark) as folder:
        try:
            yield RootIndex.write(
                main_df,
                repeat_dfs,
                table,
                folder,
                shuffle_partitions(spark),
                rows_per_share,
            )
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table}")


@contextmanager
def temporary_families(
    linked_dfs: Mapping[Sheet, DataFrame], rows_per_share: int = ROWS_PER_SALT
) -> Iterator[FamilyTables]:
    """Yield `FamilyTables` for the given sheets with one bucket per shuffle partition, and drop them on exit."""
    main_sheet = next(iter(linked_dfs)).main
    spark = linked_dfs[main_sheet].sparkSession
    family_tables = FamilyTables(spark, f"families_{uuid.uuid4().hex}", main_sheet)
    with scratch_folder(spark) as folder:
        try:
            family_tables.write(
                linked_dfs, folder, shuffle_partitions(spark), rows_per_share
            )
            yield family_tables
        finally:
            for sheet in linked_dfs:
                spark.sql(f"DROP TABLE IF EXISTS {family_tables.table_of(sheet)}")
