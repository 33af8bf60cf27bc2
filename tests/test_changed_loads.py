"""Test incremental loads that upsert only changed submissions, using synthetic households."""

from __future__ import annotations

import pytest

from fieldlake.model import Field, Run, Survey
from fieldlake.operators.approval import APPROVED, REJECTED
from fieldlake.plans.loads.changes import compare_with_silver
from fieldlake.plans.loads.load import load_survey
from fieldlake.sources.landing import Landing
from fieldlake.surveys.sheets import HOUSEHOLDS, MOTHERS
from tests.support import (
    day,
    entry,
    make_export,
    make_df,
    make_landing_table,
    make_submission,
    values,
    write_landing,
)

TRACKED_FIELDS = [
    Field("uuid", "_uuid"),
    Field("status", "_validation_status"),
    Field("age", "age_hhead"),
]
SURVEY = Survey("amr", {HOUSEHOLDS: TRACKED_FIELDS, MOTHERS: [Field("mother_id")]})


def test_upserts_new_edited_and_reviewed_submissions_and_preserves_other_run_ids(
    spark, warehouse, tmp_path
):
    first_batch = [
        make_submission(uuid, age_hhead="1") for uuid in ("same", "edited", "withdrawn")
    ]
    first_batch.append(make_submission("open", status="", age_hhead="1"))
    second_batch = [
        make_submission("same"),
        make_submission("edited again", meta_rootuuid="uuid:edited"),
        make_submission("withdrawn", status=REJECTED),
        make_submission("open", status="nan"),
        make_submission("new"),
    ]
    folder = write_landing(
        tmp_path / "landing",
        exports=[make_export(1, "amr"), make_export(2, "amr"), make_export(3, "amr")],
        households=[
            *first_batch,
            *({**row, "export_id": 2, "age_hhead": "2"} for row in second_batch),
        ],
        mothers=[
            entry(uuid, mother_id="M1", export_id=2)
            for uuid in ("same", "edited again")
        ],
    )
    for run_id, export_filter in {
        "one": "export_id = 1",
        "two": "export_id > 1",
    }.items():
        landing = Landing.at(spark, folder).where(export_filter)
        report = load_survey(landing, SURVEY, warehouse, Run(run_id), only_changed=True)
    assert values(report.deliveries) == [(2, 3, 2), (3, 0, 0)]
    assert values(
        warehouse.read("silver/amr_households"), "uuid", "age", "_run_id"
    ) == [
        ("edited again", "2", "two"),
        ("new", "2", "two"),
        ("open", "1", "one"),
        ("same", "1", "one"),
        ("withdrawn", "2", "two"),
    ]
    assert values(
        warehouse.read("gold/amr_households").where("_run_id = 'one'"), "uuid"
    ) == ["same", "withdrawn"]
    assert values(warehouse.read("gold/amr_mothers"), "root_uuid") == ["uuid:edited"]
    assert [
        warehouse.read(f"bronze/amr_{sheet}").count()
        for sheet in ("households", "mothers")
    ] == [9, 2]


def test_full_export_with_one_edit_rewrites_one_bucket_and_rerun_writes_nothing(
    spark, warehouse
):
    survey = Survey("amr", {HOUSEHOLDS: TRACKED_FIELDS})
    exports = make_landing_table(
        "exports", [make_export(1, "amr"), make_export(2, "amr")]
    )
    households_df = spark.range(40_000).selectExpr(
        "id AS row_id",
        "1 + id % 2 AS export_id",
        "string(id div 2) AS meta_rootuuid",
        "if(id = 777, 'edited', string(id div 2)) AS _uuid",
        f"'{APPROVED}' AS _validation_status",
        "'' AS _index",
    )
    landing = Landing.of_tables(
        spark, {"exports": spark.createDataFrame(exports), "households": households_df}
    )
    initial_counts, edit_counts, rerun_counts = (
        load_survey(
            landing.where(f"export_id = {export_id}"),
            survey,
            warehouse,
            Run(),
            only_changed=True,
        ).rows_written()
        for export_id in (1, 2, 2)
    )
    for table in ("silver/amr_households", "gold/amr_households"):
        assert (initial_counts[table], edit_counts[table], rerun_counts[table]) == (
            20_000,
            pytest.approx(20_000 / 32, rel=0.2),
            0,
        )


@pytest.mark.parametrize(
    ("keep_newer", "delivering"), [(True, [5, 7]), (False, [1, 4, 5, 7])]
)
def test_compare_with_silver_applies_exports_sequentially(
    spark, warehouse, keep_newer, delivering
):
    def make_versions_df(uuids):
        schema = "export_id BIGINT, exported_at TIMESTAMP, root_uuid STRING, uuid STRING, status STRING"
        return make_df(
            spark,
            schema,
            [
                (export_id, day(export_id), "root", uuid, None)
                for export_id, uuid in uuids.items()
            ],
        )

    warehouse.append("silver/amr_households", make_versions_df({3: "held"}), "run")
    batch_df = make_versions_df(
        {1: "late", 4: "held", 5: "edited", 6: "edited", 7: "held"}
    )
    comparison_df = compare_with_silver(batch_df, SURVEY, warehouse, keep_newer)
    assert values(comparison_df.where("delivered"), "export_id") == delivering
