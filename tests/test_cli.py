from __future__ import annotations

import uuid

import pytest

from fieldlake.cli import EXIT_EXPORTS_BLOCKED, EXIT_CLEANUP_PENDING, main
from tests.support import (
    make_export,
    make_field_map,
    make_submission,
    values,
    write_landing,
    xlsx,
)


@pytest.fixture
def data(tmp_path):
    pharmacies = [make_submission("a"), *[make_submission("b", export_id=2)] * 2]
    exports = [
        make_export(1, "pharmacy", "sound"),
        make_export(2, "pharmacy", "broken"),
    ]
    field_maps = [make_field_map("age", "age", db_type="INT")]
    return [
        "--data",
        write_landing(
            tmp_path / "landing",
            exports=exports,
            pharmacies=pharmacies,
            field_maps=field_maps,
        ),
    ]


def test_load_exit_code_indicates_blocked_exports(spark, warehouse, data):
    command = ["load", "pharmacy", *data, "--warehouse", warehouse.root]
    assert main([*command, "--dry-run"], spark) == EXIT_EXPORTS_BLOCKED
    assert (
        main([*command, "--rounds", "sound", "--latest", "--run-id", "nightly"], spark)
        == 0
    )
    assert values(
        warehouse.read("gold/pharmacy_pharmacies"), "root_uuid", "_run_id"
    ) == [("uuid:a", "nightly")]


def test_stage_then_append(spark, warehouse, data, tmp_path):
    common_args = ["pharmacy", *data, "--folder", str(tmp_path / "staged")]
    assert main(["stage", *common_args], spark) == 0
    assert main(["append", *common_args, "--warehouse", warehouse.root], spark) == 0
    assert values(
        warehouse.read("reviewed/pharmacy_pharmacies"), "concatenated_id"
    ) == ["a_1", "b_1", "b_1"]


def test_report_writes_job_output_as_parquet(spark, data, tmp_path):
    assert (
        main(["report", "status_counts", *data, "--out", str(tmp_path / "out")], spark)
        == 0
    )
    assert values(
        spark.read.parquet(str(tmp_path / "out")), "export_id", "row_count"
    ) == [(1, 1), (2, 2)]


def test_erase_then_maintain_lists_superseded_folders(
    spark, warehouse, data, tmp_path, capsys
):
    roots_file = tmp_path / "roots.csv"
    warehouse_args = ["--warehouse", warehouse.root]
    roots_file.write_text("root_uuid,reason\nuuid:a,asked\n")
    main(["load", "pharmacy", *data, *warehouse_args], spark)
    assert (
        main(["erase", "pharmacy", "--roots", str(roots_file), *warehouse_args], spark)
        == EXIT_CLEANUP_PENDING
    )
    assert warehouse.read("gold/pharmacy_pharmacies").count() == 0
    capsys.readouterr()
    assert main(["maintain", *warehouse_args], spark) == 0
    assert capsys.readouterr().out.split() == warehouse.superseded() != []


def test_load_combines_catalog_encryption_and_incremental_options(
    spark, warehouse, data, monkeypatch, capsys
):
    # Dummy secret for testing only.
    monkeypatch.setenv("FIELD_SECRET", "open sesame")
    prefix = f"test_{uuid.uuid4().hex}"
    options = [
        "--catalog-prefix",
        prefix,
        "--encrypt-with",
        "FIELD_SECRET",
        "--only-changed",
        "--standardize",
    ]
    assert (
        main(
            [
                "load",
                "pharmacy",
                *data,
                "--warehouse",
                warehouse.root,
                "--rounds",
                "sound",
                *options,
            ],
            spark,
        )
        == 0
    )
    restricted_df = spark.table(f"{prefix}_restricted.pharmacy_pharmacies")
    assert (
        values(restricted_df, "root_uuid"),
        dict(restricted_df.dtypes)["latitude"],
    ) == (["uuid:a"], "binary")
    assert "pharmacies: approved 1 of 1 rows" in capsys.readouterr().out


def test_lists_and_loads_export_folder(spark, warehouse, data, tmp_path, capsys):
    folder = tmp_path / "exports"
    rounds_file = tmp_path / "rounds.csv"
    (folder / "north").mkdir(parents=True)
    (folder / "north" / "june.xlsx").write_bytes(
        xlsx({"shops": [["_uuid", "age"], ["a", 30]]})
    )
    rounds_file.write_text("survey,entry,blank_is_approved\npharmacy,north,true\n")
    assert main(["inventory", str(folder)], spark) == 0
    assert "north/june.xlsx" in capsys.readouterr().out
    assert (
        main(
            [
                "folder",
                str(folder),
                "--rounds-file",
                str(rounds_file),
                *data,
                "--warehouse",
                warehouse.root,
            ],
            spark,
        )
        == 0
    )
    assert values(warehouse.read("gold/pharmacy_pharmacies"), "root_uuid", "age") == [
        ("uuid:a", 30)
    ]
