from __future__ import annotations

import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from fieldlake.functions import casts, keys, recodes, text
from fieldlake.functions.names import column_of, header_column
from tests.support import make_df, settings


def assert_maps(spark, transform, expected: dict) -> None:
    df = make_df(spark, "cell STRING", [(cell,) for cell in expected]).repartition(1)
    assert dict(df.select("cell", transform(F.col("cell"))).collect()) == expected


@pytest.mark.parametrize(
    ("policy", "kept"),
    [
        (text.RAW, ["", " \t", "nan", "NaN", "None", "none", "NA", " x\n"]),
        (text.AUDIT, ["nan", "NaN", "None", "none", "NA", "x"]),
        (text.CELL, ["NaN", "none", "NA", "x"]),
        (text.RECODE, ["None", "none", "NA", "x"]),
        (text.RULE, ["x"]),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_each_blank_policy_nullifies_only_its_null_tokens(spark, policy, kept):
    raw_values = [None, "", " \t", "nan", "NaN", "None", "none", "NA", " x\n"]
    cleaned_df = make_df(
        spark, "`odd. name` STRING", [(cell,) for cell in raw_values]
    ).select(text.clean("odd. name", policy))
    assert [cell for (cell,) in cleaned_df.collect() if cell is not None] == kept


def test_strip_matches_python_on_random_text(spark):
    rng = random.Random(1)
    # In UTF-8, the accented letters share trailing bytes with some whitespace characters.
    alphabet = text.WHITE_SPACE + "a~!\x00\x7fàÅ€🙂\N{ZERO WIDTH SPACE}"
    cells = {"".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(5000)}
    assert_maps(
        spark,
        lambda _: text.strip("cell"),
        {cell: cell.strip(text.WHITE_SPACE) for cell in cells},
    )


def test_to_number_parses_only_decimal_strings(spark):
    valid_numbers = {
        "+7": 7.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e3": 1000.0,
        "-3.7": -3.7,
        "019": 19.0,
    }
    invalid_numbers = [
        "12f",
        "1d",
        "0x10",
        "inf",
        "NaN",
        "1e999",
        "1,200",
        "6_01_1_1",
        ".",
        "e3",
        "7\n",
        "\N{DEVANAGARI DIGIT ONE}",
    ]
    assert_maps(
        spark, casts.to_number, valid_numbers | dict.fromkeys([*invalid_numbers, None])
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integers_are_exact_or_truncated_and_never_overflow(spark, ansi):
    common_cases = {
        "39.0": 39,
        "019": 19,
        "1e3": 1000,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "3e10": None,
        "x": None,
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, casts.to_integer, common_cases | {"3.7": None, "-3.7": None})
        assert_maps(
            spark,
            lambda col: casts.to_integer(col, truncate=True),
            common_cases | {"3.7": 3, "-3.7": -3},
        )


def test_bigint_cast_preserves_precision(spark):
    expected = {
        "9007199254740993": 2**53 + 1,
        "9223372036854775808": None,
        "9223372036854775808.0": None,
    }
    assert_maps(spark, lambda col: casts.to_integer(col, "bigint"), expected)


def test_to_date_requires_complete_valid_date(spark):
    valid_dates = {
        "2025-3-7": date(2025, 3, 7),
        "2024-02-29T23:59:00-11:00": date(2024, 2, 29),
    }
    invalid_dates = ["2026-02-30", "2019", "15/03/2025", "2025-3-7 10:00", "0000-01-01"]
    assert_maps(spark, casts.to_date, valid_dates | dict.fromkeys(invalid_dates))
    assert_maps(
        spark,
        lambda col: casts.to_date(col, ["dd/MM/yyyy"]),
        {"15/03/2025": date(2025, 3, 15), "x": None},
    )


def test_timestamp_parsing_drops_offset_and_preserves_local_time(spark):
    timestamps = [
        f"2026-03-01T00:15:00.000{offset}"
        for offset in ("", "Z", "+01", "+0100", "-03:00")
    ]
    expected = dict.fromkeys(timestamps, datetime(2026, 3, 1, 0, 15)) | {
        "2026-03-15": datetime(2026, 3, 15),
        "2025-03-09 02:30:00.123999": datetime(2025, 3, 9, 2, 30, 0, 123000),
    }
    invalid_timestamps = [
        "2026-02-30T10:00:00",
        "2026-03-01T24:00:00",
        "2026-03-01T10:00",
        "2026-03-01Z",
        "2019",
        "2025-3-7",
    ]
    assert_maps(spark, casts.to_clock, expected | dict.fromkeys(invalid_timestamps))


def test_timestamp_formatting_rounds_seconds_half_to_even(spark):
    expected = {
        "2025-03-09T02:30:00.500": "2025-03-09 02:30:00+00",
        "2025-03-09T02:30:01.500": "2025-03-09 02:30:02+00",
        "1969-12-31T23:59:59.501": "1970-01-01 00:00:00+00",
        "soon": None,
    }
    assert_maps(
        spark, lambda col: casts.format_rounded_timestamp(casts.to_clock(col)), expected
    )


def test_format_utc_timestamp_ignores_session_timezone(spark):
    timestamps = [
        (datetime(2025, 11, 2, hour, 30, 0, 900000, timezone.utc),) for hour in (5, 6)
    ]
    formatted_rows = (
        make_df(spark, "at TIMESTAMP", timestamps)
        .select(casts.format_utc_timestamp("at"))
        .collect()
    )
    assert [timestamp for (timestamp,) in formatted_rows] == [
        "20251102T053000Z",
        "20251102T063000Z",
    ]


RECODE_CASES = {
    "integer_text": {
        "39.0": "39",
        "019": "19",
        "-3.7": "-3",
        "08039999999": "8039999999",
        "1e30": "1e30",
        "x": "x",
    },
    "sentinel_label": {
        "99": "Don't know",
        "99.0": "Don't know",
        "199": "199",
        "07": "7",
    },
    "flag_to_yes_no": {
        "1": "Yes",
        "1.0": "Yes",
        "0": "No",
        "0.0": "No",
        "1.00": "1.00",
    },
    "yes_no_case": {"YES": "Yes", "no": "No", "maybe": "maybe"},
    "capitalize_first": {"upper mill": "Upper mill", "éA": "ÉA", "🙂a": "🙂a"},
    "underscores_to_spaces": {"North__Gate_": "North  Gate "},
    "date_text": {
        "2025-3-7": "2025-03-07",
        "2025-06-02T23:15:00.000-05:00": "2025-06-02",
        "last week": None,
    },
    "wall_clock_text": {
        "2025-13-45T99:15:00.250+01:00\nx": "2025-13-45 99:15:00",
        "2025-03-01": "2025-03-01",
    },
    "time_of_day_text": {
        "10:57:00.000+01:30": "10:57:00+01",
        "10:57:00Z": "10:57:00+00",
        "25:00:00.0": "25:00:00.0",
    },
    "range_label": {
        "1100": "001 - 100",
        "101200": "101 - 200",
        "9011000": "9011000",
        "99": "99",
        "n/a": "n/a",
    },
}


@pytest.mark.parametrize("name", recodes.NAMED_RECODES)
def test_named_recodes(spark, name):
    assert_maps(spark, recodes.NAMED_RECODES[name], RECODE_CASES[name] | {None: None})


def test_label_lookup_prefers_lowercase_match(spark):
    recode = recodes.labels({"well": "Well", "WELL": "Shouted", "TAP": "Tap"})
    assert_maps(spark, recode, {"WELL": "Well", "TAP": "Tap", "tap": "tap", None: None})
    assert_maps(spark, recodes.labels({}), {"x": "x"})


def test_recode_by_name_selects_recode_per_row(spark):
    code_labels = [
        {"code": "A", "label": "exact"},
        None,
        {"code": "a", "label": "first"},
        {"code": "a", "label": "later"},
    ]
    rows = [
        ("A", "labels", code_labels),
        ("b", "labels", code_labels),
        ("b", "labels", None),
        ("1", "flag_to_yes_no", None),
    ]
    rows += [("x_y", "unknown", None), ("x_y", None, None)]
    df = make_df(
        spark,
        "cell STRING, name STRING, listed ARRAY<STRUCT<code: STRING, label: STRING>>",
        rows,
    )
    recoded_rows = df.select(
        recodes.recode_by_name(df.cell, df.name, df.listed)
    ).collect()
    assert [cell for (cell,) in recoded_rows] == [
        "first",
        "b",
        "b",
        "Yes",
        "x_y",
        "x_y",
    ]


def test_has_choice_matches_whole_tokens_only(spark):
    matches = dict.fromkeys(
        ["other", "torn OTHER", '"other torn"', "a\N{NO-BREAK SPACE}other\tb"], True
    )
    non_matches = dict.fromkeys(["other_room", "another", 'a "other" b', None], False)
    assert_maps(spark, lambda col: text.has_choice(col, "other"), matches | non_matches)
    assert_maps(
        spark,
        lambda col: text.has_choice(col, "a.c", "x"),
        {"abc": False, "A.C": True, "x": True},
    )


def test_name_and_age_are_split_on_first_hyphen(spark):
    assert_maps(
        spark,
        text.name_part,
        {"Ada - 14 months": "Ada", "Mary-Jo - 7": "Mary", "Ada": "Ada", "- 5": None},
    )
    assert_maps(
        spark,
        text.age_part,
        {"Ada 2 - 14 or 15": "14", "Mary-Jo - 07": "07", "Ada 3": None, "Ada -": None},
    )


def test_composite_ids_differ_in_null_handling(spark):
    parts_df = make_df(
        spark, "uuid STRING, place STRING", [("u", "1"), ("u", None), (None, "1")]
    )
    ids_df = parts_df.select(
        *(
            build_id("uuid", "place")
            for build_id in (keys.strict_id, keys.open_ended_id, keys.lenient_id)
        )
    )
    assert list(map(tuple, ids_df.collect())) == [
        ("u_1", "u_1", "u_1"),
        (None, "u_", "u_"),
        (None, None, "_1"),
    ]


def test_code_prefixes(spark):
    assert_maps(
        spark,
        keys.code_prefix,
        {"c2-140": "C2", "B-1": "B", "mop12x3": "MOP12", "2c": None, "éa": None},
    )


def test_header_sanitization_matches_in_python_and_spark(spark):
    expected = {
        "meta/rootUuid": "meta_rootuuid",
        "Q10. Visit": "q10__visit",
        "won’t🙂": "won_t_",
    }
    assert {header: column_of(header) for header in expected} == expected
    assert_maps(spark, header_column, expected)
