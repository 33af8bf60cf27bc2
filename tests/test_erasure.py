"""Tests for submission erasure, using a small synthetic dataset."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from fieldlake.operators.approval import REJECTED
from fieldlake.plans.loads.erasure import erase_submissions
from fieldlake.sources.landing import Landing
from tests.support import entry, make_export, make_submission, values, write_landing


def test_erasure_report_lists_deleted_and_unconsented_submissions(spark, tmp_path):
    first_export_rows = [
        make_submission("kept"),
        make_submission("gone"),
        make_submission("refused", status=REJECTED, signed_consent="yes"),
    ]
    second_export_rows = [
        make_submission("kept", export_id=2),
        make_submission("refused", status=REJECTED, signed_consent="No", export_id=2),
    ]
    landing_dir = write_landing(
        tmp_path,
        exports=[make_export(export_id, "amr") for export_id in (1, 2, 3, 4)],
        households=[
            *first_export_rows,
            *second_export_rows,
            *[make_submission("in a broken export", export_id=4)] * 2,
        ],
        mothers=[
            entry("gone", mother_id="M1"),
            entry("gone", mother_id="M2"),
            entry("kept", mother_id="M1"),
        ],
    )
    assert values(erase_submissions(spark, landing_dir)) == [
        ("uuid:gone", "bronze", "households", "deleted", 1, 2),
        ("uuid:gone", "bronze", "mothers", "deleted", 2, 1),
        ("uuid:gone", "gold", "households", "deleted", 1, 1),
        ("uuid:gone", "gold", "mothers", "deleted", 2, 1),
        ("uuid:gone", "restricted", "households", "deleted", 1, 1),
        ("uuid:gone", "restricted", "mothers", "deleted", 2, 1),
        ("uuid:gone", "silver", "households", "deleted", 1, 1),
        ("uuid:gone", "silver", "mothers", "deleted", 2, 1),
        ("uuid:refused", "bronze", "households", "no_consent", 2, 2),
        ("uuid:refused", "silver", "households", "no_consent", 1, 1),
    ]


def find_files_containing_ada(warehouse):
    return [
        path
        for path in Path(warehouse.root).rglob("*.parquet")
        if "'Ada'" in str(pq.ParquetFile(path).read().to_pylist())
    ]
