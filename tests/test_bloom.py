from __future__ import annotations

import re

import pytest

from fieldlake.operators import bloom
from fieldlake.plans.staging.append import latest_exports_append, get_new_rows
from tests.support import (
    day,
    make_export,
    final_plan,
    make_df,
    settings,
    make_submission,
    values,
    write_landing,
)

KEY = ["concatenated_id"]


@pytest.fixture(scope="module")
def stored(spark):
    return spark.range(200_000).selectExpr("concat('id_', id) AS concatenated_id")


@pytest.fixture(scope="module")
def batch(spark):
    """Return a batch with 1,000 IDs that already exist in `stored` and 500 new IDs."""
    ids_df = spark.range(0, 300_000, 200)
    return ids_df.selectExpr(
        "id AS row_id", "1L AS export_id", "concat('id_', id) AS concatenated_id"
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(stored, batch):
    candidates_df = bloom.bloom_prefilter(stored, batch, KEY)
    assert candidates_df.join(batch, KEY).count() == 1_000
    assert candidates_df.count() < 1_000 + 0.01 * 200_000
    assert bloom.bloom_prefilter(stored, batch.limit(0), KEY).isEmpty()


def test_prefilter_runs_before_shuffle_without_changing_results(
    spark, stored, batch, monkeypatch
):
    exports_df = make_df(
        spark, "export_id BIGINT, exported_at TIMESTAMP", [(1, day(1))]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = get_new_rows(batch, exports_df, stored)
        pre_shuffle_join_pattern = r"BroadcastHashJoin.*LeftSemi.*\n(?:(?!.*Exchange).*\n)*?.*Range \(0, 200000"
        assert re.search(pre_shuffle_join_pattern, final_plan(filtered_df))
        monkeypatch.setattr(bloom, "MAX_KEYS", 100)
        unfiltered_df = get_new_rows(batch, exports_df, stored)
        assert "Broadcast" not in final_plan(unfiltered_df)
    assert (
        values(filtered_df, "row_id")
        == values(unfiltered_df, "row_id")
        == list(range(200_000, 300_000, 200))
    )


def test_prefilter_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        bloom.bloom_prefilter(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_appends_only_rows_missing_from_earlier_exports(spark, tmp_path):
    households = [
        make_submission("a"),
        make_submission("a", export_id=2),
        make_submission("b", 2, export_id=2),
    ]
    folder = write_landing(
        tmp_path,
        exports=[make_export(1, "mortality"), make_export(2, "mortality")],
        households=households,
    )
    assert values(latest_exports_append(spark, folder)) == [("households", 3, 2, "b_2")]
