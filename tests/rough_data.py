"""Build a copy of the sample tables with edge cases injected. All injected values are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fieldlake.surveys.sheets import ALL_SHEETS
from tests.support import TABLES, read_sample_schema

EDGE_CASE_CELLS = (
    *(
        None,
        "",
        " ",
        "\t\n",
        "\N{EM SPACE}",
        "nan",
        " NaN",
        "None",
        "none",
        "NA",
        "null",
    ),
    *(
        "0",
        "1",
        "1.0",
        "1.00",
        "007",
        "99.0",
        "-3.7",
        "+7",
        ".5",
        "5.",
        "1e3",
        "1e999",
        "12f",
        "inf",
        "1,200",
    ),
    *(
        "32768",
        "2147483648",
        "9007199254740993",
        "9223372036854775808",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ),
    *(
        "2025-02-30",
        "2025-3-7",
        "2019",
        "2025-03-09",
        "2025-03-09T02:30:00.500+01:00",
        "2025-03-09 02:30:01.5Z",
    ),
    *(
        "2025-11-02T01:30:00.123456-0300",
        "2025-03-09T24:00:00",
        "1500-01-01 00:00:00",
        "10:57:00.000Z",
        "25:00:00",
    ),
    *(
        "YES",
        "No",
        '"yes"',
        "yes no",
        "no\N{NO-BREAK SPACE}other",
        "other_room",
        "alive",
    ),
    *("x1099", "x300", "[name] it's", "a-b-12", "-5 x"),
    *(
        'say "hi", twice',
        "two\nlines",
        "two\r\nlines",
        "back\\slash\\",
        "#1",
        "Émile 🙂",
        "a/b=c%",
        "long " * 300,
    ),
)

_KEY_COLUMNS = {
    name for sheet in ALL_SHEETS for name in (*sheet.link_columns, sheet.root)
}


def _perturb_exports(exports: list[dict], rng: random.Random) -> dict[int, int]:
    """Duplicate and corrupt some exports in place, and return a mapping from original to duplicate export ID."""
    duplicate_ids = {}
    for original in rng.sample(exports, 12):
        duplicate_ids[original["export_id"]] = 1000 + original["export_id"]
        other = rng.choice(exports)
        exports.append(
            {
                **original,
                "export_id": duplicate_ids[original["export_id"]],
                "exported_at": other["exported_at"],
            }
        )
        exports[-1]["round_name"] = rng.choice(
            [original["round_name"], other["round_name"], "01", " odd/round"]
        )
    for export in rng.sample(exports, 8):
        first_sheet = (
            export["sheets"][0]
            if export["sheets"]
            else {"sheet": "households", "headers": []}
        )
        extra_headers = [None, "", "Unnamed: 9", "A.b", "a_B", "🙂"]
        corrupt_sheet = {
            **first_sheet,
            "headers": rng.choice([None, first_sheet["headers"][::2] + extra_headers]),
        }
        export["sheets"] = [
            None,
            {"sheet": None, "headers": extra_headers},
            corrupt_sheet,
            *export["sheets"],
        ]
        export["default_state"], export["default_cycle"] = rng.sample(
            EDGE_CASE_CELLS, 2
        )
    rng.choice(exports)["survey"] = "unheard of"
    return duplicate_ids


def _perturb_sheet(
    rows: list[dict],
    duplicate_ids: dict[int, int],
    corrupt_ids: list[int],
    rng: random.Random,
) -> None:
    """Duplicate and corrupt rows in place. Keys are corrupted only in `corrupt_ids`, so other exports still load."""
    rows += [
        {**row, "export_id": duplicate_ids[row["export_id"]]}
        for row in rows
        if row["export_id"] in duplicate_ids
    ]
    rows += [
        dict(row)
        for row in rows
        if row["export_id"] in corrupt_ids and rng.random() < 0.1
    ]
    rows += [
        {**row, "export_id": rng.choice([-1, *corrupt_ids])}
        for row in rng.sample(rows, 10)
    ]
    for row, row_id in zip(rows, rng.sample(range(-5, 2 * len(rows)), len(rows))):
        row["row_id"] = row_id
        for name in list(row)[2:]:
            if rng.random() < 0.06 and (
                name not in _KEY_COLUMNS or row["export_id"] in corrupt_ids
            ):
                row[name] = (
                    rng.choice(EDGE_CASE_CELLS)
                    if rng.random() < 0.6
                    else rng.choice(rows)[name]
                )


def _perturb_lookup(rows: list[dict], columns: list[str], rng: random.Random) -> None:
    for row in rows:
        for name in columns:
            if rng.random() < 0.08:
                row[name] = rng.choice(
                    [None, rng.choice(rows)[name], rng.choice(rows)[name]]
                )


def _write_shuffled_files(table: pa.Table, folder: Path) -> None:
    """Write a shuffled table as two files, so that exports span files and jobs cannot rely on read order."""
    folder.mkdir()
    pq.write_table(table[: len(table) // 2], folder / "one.parquet")
    pq.write_table(table[len(table) // 2 :], folder / "two.parquet")


def write_dirty_copy(source: Path, target: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(source / f"{name}.parquet").to_pylist() for name in TABLES
    }
    duplicate_ids = _perturb_exports(tables["exports"], rng)
    corrupt_ids = [export["export_id"] for export in rng.sample(tables["exports"], 14)]
    for sheet in ALL_SHEETS:
        _perturb_sheet(tables[sheet.name], duplicate_ids, corrupt_ids, rng)
    _perturb_lookup(tables["locations"], read_sample_schema("locations").names[2:], rng)
    _perturb_lookup(
        tables["field_maps"], read_sample_schema("field_maps").names[3:-1], rng
    )
    _perturb_lookup(tables["partner_maps"], ["source_header", "partner_name"], rng)
    for name, rows in tables.items():
        _write_shuffled_files(
            pa.Table.from_pylist(rng.sample(rows, len(rows)), read_sample_schema(name)),
            target / f"{name}.parquet",
        )
    return str(target)
