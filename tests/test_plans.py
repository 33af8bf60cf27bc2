"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fieldlake.operators.hierarchy import with_household_root
from fieldlake.operators.merge import select_new_records
from fieldlake.operators.ranking import last_per_key
from fieldlake.plans.audit.frequencies import gold_disclosure_risk, top_values
from fieldlake.plans.cleaning.places import decode_locations
from fieldlake.plans.quality.skip_logic import yes_no_domain
from fieldlake.sources import landing
from fieldlake.sources.spread import select_with_repartition
from fieldlake.surveys.sheets import MOTHERS
from tests.support import final_plan, sample_dir, settings, values

# Make Spark treat a few thousand rows as a large table, keeping its default of not forcing skew join optimization.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def a_third_on_one_key(spark):
    uuid_expr = "string(if(id % 3 = 0, 0, id)) AS _submission__uuid"
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id AS row_id", "1L AS export_id", uuid_expr, "md5(string(id)) AS note"
    )


def test_lookup_uses_skew_join_even_before_aggregation_on_join_key(
    spark, a_third_on_one_key
):
    households_df = spark.range(60_000).selectExpr(
        "id AS row_id", "1L AS export_id", "string(id) AS _uuid", "'r' AS root_uuid"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = with_household_root(a_third_on_one_key, households_df)
        assert "skew=true" in final_plan(
            joined_df.groupBy("export_id", "_submission__uuid").agg(
                F.max("note"), F.max("root_uuid")
            )
        )


def test_select_new_records_uses_skew_join(spark, a_third_on_one_key):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" in final_plan(
            select_new_records(a_third_on_one_key, "_submission__uuid", ["export_id"])
        )


def test_deduplication_applies_partial_window_group_limit_before_shuffle(
    a_third_on_one_key,
):
    plan = final_plan(last_per_key(a_third_on_one_key, ["_submission__uuid"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_pushes_down_export_filter_and_prunes_columns(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = final_plan(gold_disclosure_risk(spark, str(sample_dir())))
    (scan,) = [line for line in plan.splitlines() if "households.parquet" in line]
    assert re.search(r"PushedFilters: \[.*In\(export_id", scan)
    assert scan.split("ReadSchema")[1].count(":string") == 4


def test_export_filter_falls_back_to_equivalent_join_above_pushdown_limit(
    spark, monkeypatch
):
    def read_mothers():
        return (
            landing.Landing.at(spark, str(sample_dir()))
            .latest()
            .rows(MOTHERS, "mother_id", context=["round_name"])
        )

    expected = values(read_mothers())
    monkeypatch.setattr(landing, "MAX_PUSHED_EXPORTS", 2)
    assert values(read_mothers()) == expected != []
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        assert re.search(
            r"mothers.parquet.*PushedFilters: \[.*LessThanOrEqual\(export_id",
            final_plan(read_mothers()),
        )


@pytest.mark.parametrize(
    ("job", "table"), [(decode_locations, "locations"), (top_values, "pregnancies")]
)
def test_reused_result_is_computed_once(spark, job, table):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        assert final_plan(job(spark, str(sample_dir()))).count(f"{table}.parquet") == 1


@pytest.mark.parametrize(("files", "shuffled"), [(1, True), (8, False)])
def test_repartitions_only_when_table_has_too_few_files(
    spark, tmp_path, monkeypatch, files, shuffled
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    df = spark.range(50_000, numPartitions=files).selectExpr(
        "id", "md5(string(id)) AS note"
    )
    df.write.parquet(f"{tmp_path}/table")
    selected_df = select_with_repartition(
        spark.read.parquet(f"{tmp_path}/table"), ["id", "note"], by="id"
    )
    assert ("Exchange" in final_plan(selected_df)) is shuffled


def test_rule_evaluation_does_not_shuffle(spark):
    assert "Exchange" not in final_plan(yes_no_domain(spark, str(sample_dir())))
