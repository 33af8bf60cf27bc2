"""Tests for encrypted loads. The secrets, names, phone number and coordinates are synthetic."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fieldlake import folders
from fieldlake.functions.recodes import capitalize_first
from fieldlake.functions.text import age_part, name_part
from fieldlake.model import Field, Run, Survey
from fieldlake.operators.encryption import Cipher
from fieldlake.plans.loads.encrypted import (
    InvalidSecretError,
    enable_encryption,
    read_restricted,
)
from fieldlake.plans.loads.load import load_survey
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.landing import Landing
from fieldlake.surveys.sheets import HOUSEHOLDS, MOTHERS
from tests.support import (
    entry,
    make_export,
    file_content,
    final_plan,
    make_df,
    make_submission,
    values,
    write_landing,
)

SECRET = "a made-up secret"
SENSITIVE_VALUES = (
    "dalaide",
    "08001234567",
    "11.7654",
    "8.5432N",
    "Bolanle",
    "ring Chidi",
    SECRET,
)

SURVEY = Survey(
    "amr",
    {
        HOUSEHOLDS: [
            Field("head", "household_headname", capitalize_first, identifier=True),
            Field("phone", "phone_no", identifier=True),
            Field("latitude", type="double", identifier=True),
            Field("longitude", type="double", identifier=True),
            Field("rooms", "bedroom", type="int"),
        ],
        MOTHERS: [
            Field("mother_id"),
            Field("name", "mother_name", name_part, identifier=True),
            Field("age", "mother_name", age_part, "int"),
        ],
    },
    inherited=("head",),
    private_columns={HOUSEHOLDS: ["comment_end"]},
)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    household_answers = {
        "household_headname": " adalaide ",
        "phone_no": "08001234567",
        "comment_end": "ring Chidi",
        "bedroom": "2",
    }
    landing_dir = write_landing(
        tmp_path_factory.mktemp("landing"),
        exports=[make_export(1, "amr")],
        households=[
            make_submission(
                "a", latitude="11.7654", longitude="8.5432N", **household_answers
            ),
            make_submission("b", phone_no="nan"),
        ],
        mothers=[entry("a", mother_id="M1", mother_name="Bolanle-31")],
    )
    return Landing.at(spark, landing_dir)


@pytest.fixture(scope="module")
def locked(spark, landing, tmp_path_factory):
    """Return an encrypted warehouse loaded twice, retaining all intermediate tables in its parent directory."""
    root_dir = tmp_path_factory.mktemp("locked")
    warehouse = Warehouse(spark, f"{root_dir}/warehouse")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "shared_root", lambda _: str(root_dir))
        patch.setattr(folders.ScratchFolders, "discard", lambda _: None)
        for _ in range(2):
            load_survey(
                landing,
                enable_encryption(SURVEY, warehouse, SECRET),
                warehouse,
                Run("run"),
            )
    return warehouse


def test_files_contain_no_plaintext_identifiers_or_secret(locked):
    files = [path for path in Path(locked.root).parent.rglob("*") if path.is_file()]
    content = "".join(map(file_content, files))
    assert "uuid:a" in content and any("scratch-" in str(path) for path in files)
    assert [text for text in SENSITIVE_VALUES if text in content] == []


def test_gold_and_decrypted_restricted_tables_match_unencrypted_load(
    landing, locked, warehouse
):
    load_survey(landing, SURVEY, warehouse, Run("run"))
    for sheet in SURVEY.sheets:
        gold_table, restricted_table = (
            SURVEY.table(layer, sheet) for layer in ("gold", "restricted")
        )
        assert values(locked.read(gold_table)) == values(warehouse.read(gold_table))
        assert values(read_restricted(locked, SURVEY, sheet, SECRET)) == values(
            warehouse.read(restricted_table)
        )
    assert values(
        read_restricted(locked, SURVEY, HOUSEHOLDS, SECRET),
        "head",
        "phone",
        "latitude",
        "longitude",
    ) == [("Adalaide", "08001234567", 11.7654, None), (None, None, None, None)]
    assert values(read_restricted(locked, SURVEY, MOTHERS, SECRET), "head", "name") == [
        ("Adalaide", "Bolanle")
    ]
    assert values(locked.read("gold/amr_mothers"), "age") == [31]
    assert (
        values(locked.read("issues/amr"), "column_name", "cell_value")
        == [("longitude", "***")] * 2
    )


def test_decryption_fails_with_wrong_secret_or_key(spark, locked):
    with pytest.raises(InvalidSecretError):
        read_restricted(locked, SURVEY, HOUSEHOLDS, "another secret")
    with pytest.raises((PySparkException, Py4JJavaError), match="AES_CRYPTO_ERROR"):
        Cipher(spark, bytes(32)).decrypt(
            locked.read("restricted/amr_households")
        ).collect()


def test_encryption_is_nondeterministic_and_query_plans_do_not_leak_key(spark):
    key = b"a made-up key of thirty-two byte"
    encrypted_df = Cipher(spark, key).encrypt(
        make_df(spark, "name STRING", [("Émile",), ("Émile",)]), ["name"]
    )
    assert len(set(values(encrypted_df, "name"))) == 2
    plans = (
        final_plan(encrypted_df) + encrypted_df._jdf.queryExecution().toString()
    ).lower()
    assert key.hex() not in plans and key.decode() not in plans
