from __future__ import annotations
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from fieldlake import folders
from fieldlake.operators.places import decode_places
from fieldlake.sinks.review_files import read_review_files, write_review_files
from fieldlake.sinks.stages import StageFolder
from fieldlake.sinks.warehouse import (
    ConcurrentWriteError,
    TableNotFoundError,
    SchemaMismatchError,
    Warehouse,
)
from fieldlake.sources.code_lists import read_csv_lists, read_location_lists
from tests.rough_data import EDGE_CASE_CELLS
from tests.support import final_plan, make_df, settings, values


def upsert(warehouse, schema, rows, version=()):
    with warehouse.publish("run") as publication:
        publication.upsert(
            "t", make_df(warehouse.spark, schema, rows), ["key"], version
        )


def test_upsert_overwrites_supplied_columns_including_nulls_without_deleting(warehouse):
    upsert(
        warehouse,
        "key INT, age STRING, water STRING",
        [(1, "30", "well"), (2, "40", "tap")],
    )
    for _ in range(2):
        upsert(warehouse, "key INT, age STRING", [(1, None), (3, "50")])
        assert values(warehouse.read("t")) == [
            (1, None, "well"),
            (2, "40", "tap"),
            (3, "50", None),
        ]


def test_upsert_ignores_older_versions(warehouse):
    schema = "key INT, version INT, note STRING"
    upsert(warehouse, schema, [(1, 5, "stored"), (2, 5, "stored"), (3, 5, "stored")])
    upsert(
        warehouse,
        schema,
        [(1, 4, "late"), (2, 5, "replayed"), (3, 6, "newer")],
        ["version"],
    )
    assert values(warehouse.read("t"), "note") == ["newer", "replayed", "stored"]


def test_upsert_rewrites_only_folders_with_matching_keys(warehouse):
    upsert(warehouse, "key INT, note STRING", [(1, "first round")])
    upsert(
        warehouse, "key INT, note STRING", [(2, "second round"), (3, "second round")]
    )
    untouched, replaced = warehouse.tables()["t"].folders
    upsert(warehouse, "key INT, note STRING", [(2, "edited")])
    current_folders = warehouse.tables()["t"].folders
    assert untouched in current_folders and replaced not in current_folders
    assert values(warehouse.read("t")) == [
        (1, "first round"),
        (2, "edited"),
        (3, "second round"),
    ]


def test_expire_removes_only_superseded_folders_written_by_same_instance(
    spark, warehouse
):
    def upsert_rows(target, *rows):
        with target.publish("run") as publication:
            publication.upsert(
                "t",
                make_df(spark, "key INT, round STRING", rows),
                ["key"],
                partition="round",
            )

    upsert_rows(warehouse, (1, "a"), (2, "b"), (3, None), (4, ""))
    second_warehouse = Warehouse(spark, warehouse.root)
    upsert_rows(second_warehouse, (1, "a"))
    upsert_rows(second_warehouse, (1, "moved"))
    assert len(second_warehouse.superseded()) == 2
    (remaining_folder,) = second_warehouse.expire()
    assert second_warehouse.superseded() == [
        remaining_folder
    ] and remaining_folder.endswith("=a")
    assert warehouse.expire() == warehouse.superseded() == []
    assert values(warehouse.read("t")) == [(1, "moved"), (2, "b"), (3, None), (4, "")]


def test_failed_run_rolls_back_and_leaves_no_files(spark, warehouse):
    warehouse.append("parents", spark.range(1), "first")
    with pytest.raises(PySparkException), warehouse.publish("second") as publication:
        publication.append("parents", spark.range(5))
        assert warehouse.read("parents").count() == 1
        publication.append(
            "children", spark.range(1).where(raise_error("disk on fire").isNull())
        )
    assert warehouse.read("parents").count() == 1
    assert len(list(Path(warehouse.root, "parents").iterdir())) == 1
    with pytest.raises(TableNotFoundError):
        warehouse.read("children")


@pytest.mark.parametrize("schema", ["key INT, added STRING", "key STRING"])
def test_existing_table_schema_is_enforced(spark, warehouse, schema):
    warehouse.create("t", make_df(spark, "key INT, note STRING", []).schema)
    assert warehouse.read("t").count() == 0
    with pytest.raises(SchemaMismatchError):
        upsert(warehouse, schema, [])
    warehouse.append("t", make_df(spark, "key INT", [(1,)]), "run")
    assert values(warehouse.read("t")) == [(1, None)]


def test_compaction_preserves_rows_and_last_run_id(spark, warehouse):
    for batch in range(3):
        warehouse.append("t", spark.range(batch), f"batch-{batch}")
    warehouse.compact("t")
    table = warehouse.tables()["t"]
    assert (len(table.folders), table.run_id, values(warehouse.read("t"), "id")) == (
        1,
        "batch-2",
        [0, 0, 1],
    )


def test_concurrent_write_to_same_table_raises(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.publish("slow") as publication:
        publication.append("t", spark.range(5))
        Warehouse(spark, warehouse.root).append("t", spark.range(1), "quick")
    assert warehouse.read("t").count() == 1


def test_scratch_folder_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "someone else's").touch()
    core_conf_override = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, core_conf_override), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        with folders.scratch_folder(spark) as scratch:
            assert folders.materialize(spark.range(3), scratch).count() == 3
            assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "someone else's"
    ]


def test_review_files_round_trip_edge_case_text_and_labels(spark, tmp_path):
    cells = [
        cell
        for cell in (*EDGE_CASE_CELLS, "lone\rreturn", '"', "x" * 50_000)
        if cell != ""
    ]
    df = make_df(
        spark,
        "note STRING, label STRING",
        [(cell, label) for cell in cells for label in ("a/É\n" * 99, "..")],
    )
    assert values(
        write_review_files(df, f"{tmp_path}/out", {"for_label": "label"})
    ) == values(df)
    assert values(read_review_files(spark, f"{tmp_path}/out")) == values(df)


def test_distinct_labels_get_distinct_partition_folders(spark, tmp_path):
    labels = [
        "ỌYỌ",
        "ÒYÓ",
        "_Y_",
        "a b",
        "a+b",
        "a~20b",
        "*",
        "",
        None,
        "~null",
        "x" * 300 + "1",
        "x" * 300 + "2",
    ]
    write_review_files(
        make_df(spark, "n INT, label STRING", enumerate(labels)),
        f"{tmp_path}/out",
        {"for": "label"},
    )
    names = [path.name for path in (tmp_path / "out").glob("for=*")]
    assert len(names) == len(labels) and all(
        name.isascii() and len(name) <= 104 for name in names
    )


def test_review_file_with_swapped_columns_raises(spark, tmp_path):
    write_review_files(make_df(spark, "age STRING, code STRING", []), f"{tmp_path}/out")
    (tmp_path / "out" / "edited.csv").write_text("code,age\nC1,40\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_review_files(spark, f"{tmp_path}/out").collect()


def test_each_code_list_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "one [old].csv").write_bytes(
        '﻿"code", label\r\n01,"Mill, ""Upper""\r\nEnd"\r\n 12.0 ,NA\r\n'.encode()
    )
    (tmp_path / "two 100%.csv").write_bytes(
        "label,code,extra\nÉ,7,None\nÉ,7,None\n\t,8,\n".encode()
    )
    (tmp_path / "notes.txt").write_text("not a list")
    assert values(read_csv_lists(spark, str(tmp_path)), "code", "label", "extra") == [
        ("01", 'Mill, "Upper"\nEnd', None),
        ("12.0", "NA", None),
        ("7", "É", "None"),
        ("7", "É", "None"),
        ("8", None, None),
    ]


def test_duplicate_code_list_column_gets_numeric_suffix(spark, tmp_path):
    (tmp_path / "list.csv").write_text("code,Code,lga.name\n1,2,Mill\n")
    assert read_csv_lists(spark, str(tmp_path)).first().asDict() == {
        "code": "1",
        "Code_1": "2",
        "lga_name": "Mill",
    }


def test_code_lists_with_different_schemas_are_parsed_in_one_scan(spark, tmp_path):
    code_lists = {
        "a": "CODE,label\n1,Mill,stray\n",
        "b": "note,Label,code\nx,Ford,2\ny\n",
        "bare": "code\n",
        "empty": "",
    }
    for name, content in code_lists.items():
        (tmp_path / f"{name}.csv").write_text(content)
    combined_df = read_csv_lists(spark, str(tmp_path))
    assert combined_df.columns == ["CODE", "label", "note"]
    assert values(combined_df) == [
        ("1", "Mill", None),
        ("2", "Ford", "x"),
        (None, None, "y"),
    ]
    assert final_plan(combined_df).count("FileScan csv") == 1


def test_round_name_preserves_special_characters_from_file_name(spark, tmp_path):
    (tmp_path / "west c1+2 100%.csv").write_text("lga_code\n01\n")
    assert values(read_location_lists(spark, str(tmp_path)), "round_name") == [
        "west c1+2 100%"
    ]


def test_location_list_infers_round_from_file_name_and_preserves_line_order(
    spark, tmp_path
):
    (tmp_path / "north c2.csv").write_text(
        "lga_label,lga_code\n" + "".join(f"name {n},01\n" for n in range(12))
    )
    (tmp_path / "others.csv").write_text(
        "round_name,lga_code,lga_label\nsouth,01,Ford\n"
    )
    df = make_df(
        spark, "round_name STRING, lgas STRING", [("north c2", "01"), ("south", "01")]
    )
    decoded_df = decode_places(df, read_location_lists(spark, str(tmp_path)), ["lgas"])
    assert values(decoded_df, "round_name", "lgas") == [
        ("north c2", "name 11"),
        ("south", "Ford"),
    ]


def test_stage_folder_returns_last_written_output_per_round(spark, tmp_path):
    stage = StageFolder(spark, str(tmp_path))
    schema = "round_name STRING, export_id BIGINT, cell STRING"
    with pytest.raises(TableNotFoundError):
        stage.latest()
    stage.save(
        make_df(
            spark,
            schema,
            [("01", 8, "x"), ("01", 9, "x"), ("b", 1, "old"), ("b", 2, " NA ")],
        ),
        "one",
    )
    stage.save(make_df(spark, schema, [("01", 8, ""), ("01", 8, "")]), "two")
    assert values(stage.latest()) == [("01", 8, ""), ("01", 8, ""), ("b", 2, " NA ")]
    assert values(stage.latest(["b"]), "cell") == [" NA "]
    assert {Path(file).parent.name for file in stage.latest().inputFiles()} == {
        "_part=2-8-01",
        "_part=1-2-b",
    }
    with pytest.raises(TableNotFoundError, match="unsaved"):
        stage.latest(["b", "unsaved"])
