"""Tests for joins between sheets stored as bucketed tables."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from fieldlake.operators.approval import REJECTED, filter_by_approved_roots
from fieldlake.operators.hierarchy import ROOT_JOIN_KEYS, inherit, with_household_root
from fieldlake.plans.indicators.households import household_campaign_reach
from fieldlake.sinks.families import temporary_families, temporary_root_index
from fieldlake.surveys.sheets import HOUSEHOLDS, NETS
from tests.support import (
    entry,
    make_export,
    final_plan,
    settings,
    make_submission,
    values,
    write_landing,
)


@pytest.fixture(scope="module")
def linked(spark):
    """Build skewed sheets: a third of nets have root 0, some an unmatched or null root. Roots 0-9 are duplicated."""
    id_exprs = ["id AS row_id", "1L AS export_id"]
    household_exprs = [
        "string(id % 1000) AS root_uuid",
        "id AS ward",
        "id % 3 > 0 AS _approved",
    ]
    households_df = spark.range(1_010).selectExpr(*id_exprs, *household_exprs)
    nets_df = spark.range(9_000).selectExpr(
        *id_exprs, "string(if(id % 3 = 0, 0, nullif(1 + id % 1100, 7))) AS root_uuid"
    )
    return {HOUSEHOLDS: households_df, NETS: nets_df}


@pytest.fixture(scope="module")
def families(spark, linked):
    with temporary_families(linked, rows_per_share=100) as bucketed_tables:
        yield bucketed_tables
    assert not spark.catalog.tableExists(bucketed_tables.table_of(NETS))


def test_bucketed_approval_and_inheritance_match_shuffle_joins_without_exchange(
    spark, linked, families
):
    households_df, nets_df = linked.values()
    joins = {
        families.approved(NETS): filter_by_approved_roots(
            nets_df, households_df.where("_approved")
        ),
        families.inherit(NETS, ["ward"]): inherit(
            nets_df, households_df, ROOT_JOIN_KEYS, ["ward"]
        ),
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for actual_df, expected_df in joins.items():
            assert values(actual_df, *expected_df.columns) == values(expected_df)
        for actual_df in (*joins, families.with_counts(nets=(NETS, lit(True)))):
            assert "SortMergeJoin" in final_plan(
                actual_df
            ) and "Exchange" not in final_plan(actual_df)


def test_skewed_root_key_is_distributed_across_partitions(spark, families):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_ids_df = families.inherit(NETS, ["ward"]).select(
            spark_partition_id().alias("task"), "root_uuid"
        )
        hot_key_counts = values(
            partition_ids_df.groupBy("task").agg(
                expr("count_if(root_uuid = '0') AS hot")
            ),
            "hot",
        )
    assert sum(hot_key_counts) == 3_000 and max(hot_key_counts) < 1_000


def test_root_lookup_avoids_index_shuffle_and_distributes_skewed_uuid(spark, linked):
    main_df = linked[HOUSEHOLDS].selectExpr(
        "row_id", "export_id", "root_uuid AS _uuid", "'root ' || row_id AS root_uuid"
    )
    existing_root_col = when(col("row_id") == 1, "own").alias(
        "_submission_meta_rootuuid"
    )
    nets_df = (
        linked[NETS]
        .withColumnRenamed("root_uuid", "_submission__uuid")
        .select("*", existing_root_col)
    )
    broadcast_disabled = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with temporary_root_index(
        main_df, [nets_df], rows_per_share=100
    ) as index, broadcast_disabled:
        actual_df = index.with_root(nets_df)
        expected_df = with_household_root(nets_df, main_df)
        assert values(actual_df, *expected_df.columns) == values(expected_df)
        assert values(actual_df.where("row_id < 3"), "root_uuid") == [
            "own",
            "root 1000",
            "root 1003",
        ]
        # The index is the right side of the topmost join, so its plan subtree is the last one at that depth.
        join_plan = final_plan(actual_df).split("Join [", 1)[1]
        indent = join_plan.splitlines()[1].partition(":-")[0]
        index_plan = join_plan.split(f"\n{indent}+-")[1]
        assert "Bucketed: true" in index_plan and "Exchange" not in index_plan
        partition_counts_df = actual_df.groupBy(spark_partition_id()).agg(
            expr("count_if(root_uuid = 'root 1000') AS hot")
        )
        hot_key_counts = values(partition_counts_df, "hot")
    assert sum(hot_key_counts) == 3_000 and max(hot_key_counts) < 1_000
    assert not spark.catalog.tableExists(index.table)


def test_campaign_reach_is_aggregated_per_approved_household(spark, tmp_path):
    landing_dir = write_landing(
        tmp_path,
        exports=[make_export(1, "coverage")],
        households=[
            make_submission("a", unique_code="H1"),
            make_submission("b", unique_code="H2"),
            make_submission("c", 3, REJECTED),
        ],
        rosters=[entry("a", is_eligible=flag) for flag in ("1", "1.0", "0")],
        treatments=[
            entry("a", drug_offer="Yes", swallow="yes"),
            entry("a", drug_offer="yes", swallow="no"),
        ],
        nets=[
            entry("b", under_mosquito_net="yes"),
            entry("b"),
            entry("c"),
            entry("lost"),
        ],
    )
    assert values(household_campaign_reach(spark, landing_dir)) == [
        (1, "uuid:a", "H1", 2, 2, 1, 0, 0),
        (1, "uuid:b", "H2", 0, 0, 0, 2, 1),
    ]
