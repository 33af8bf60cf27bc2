"""Tests for encrypted workbook loads. The secret, names and corrupt workbook are synthetic."""

from __future__ import annotations

import pytest

from fieldlake import folders
from fieldlake.model import Field, Survey
from fieldlake.operators.approval import APPROVED
from fieldlake.plans.loads.encrypted import encrypted_workbook_load
from fieldlake.surveys.sheets import PHARMACIES
from tests.support import (
    RawXmlCell,
    make_landing_table,
    values,
    make_workbook,
    write_landing,
    xlsx,
)

SECRET = "a made-up secret"
SHOP_HEADERS = ["_uuid", "_validation_status", "age"]

# Deputy and Nephew are unmapped. The later form renames the owner column, and the corrupt cell contains a name.
FIRST_WORKBOOK = xlsx(
    {
        "shops": [
            [*SHOP_HEADERS, "owner", "Deputy"],
            ["a", APPROVED, 30, ' Adaeze "Ada" ', "Bolanle"],
        ]
    }
)
LATER_WORKBOOK = xlsx(
    {
        "shops": [
            [*SHOP_HEADERS, "Owner name", "Nephew", None],
            ["b", APPROVED, 40, "Chidi", "Danjuma", "Efosa"],
        ]
    }
)
CORRUPT_WORKBOOK = xlsx({"shops": [SHOP_HEADERS, [RawXmlCell('t="s"><v>Folake</v>')]]})


def make_survey(owner_header):
    return Survey(
        "pharmacy",
        {
            PHARMACIES: [
                Field("age", type="int"),
                Field("owner", owner_header, identifier=True),
            ]
        },
    )


def make_workbooks_df(spark, contents):
    return spark.createDataFrame(
        make_landing_table(
            "workbooks", [make_workbook(*file, "pharmacy") for file in contents.items()]
        )
    )


def test_encrypted_workbook_load_returns_identifiers_of_approved_rows(spark, tmp_path):
    rows = [
        [*SHOP_HEADERS, "comment_end"],
        ["a", APPROVED, 30, "ring Émile"],
        ["b", None, 31, "ring Chidi"],
        ["c", APPROVED],
    ]
    landing_dir = write_landing(
        tmp_path, workbooks=[make_workbook(1, xlsx({"shops": rows}), "pharmacy")]
    )
    assert values(encrypted_workbook_load(spark, landing_dir)) == [
        ("pharmacy", "pharmacies", "uuid:a", "", 1, "remarks", "ring Émile")
    ]
