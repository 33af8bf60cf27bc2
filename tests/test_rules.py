from __future__ import annotations

import pytest

from fieldlake.operators import rules
from fieldlake.operators.rules import InvalidRule, evaluate_rules
from fieldlake.plans.quality.skip_logic import (
    rule_sheet_review,
    sentence_rule_validation,
)
from fieldlake.sources.rule_sheet import SheetRules
from tests.support import make_export, make_cleaned_sheet, values, write_landing

CONDITION_VALUES = ("yes", "no other", "0.0", "1", "2", "1 3", "NA", None)
ANSWERS = ("text", "007", "na", None)
UNANSWERED = {"na", None}
ANSWERED = {"text", "007"}


def parse_sentence(sentence):
    sheet_rules = SheetRules("sheet")
    sheet_rules.add("r", "completeness", sentence)
    return sheet_rules


@pytest.fixture(scope="module")
def every_combination(spark):
    return make_cleaned_sheet(
        spark,
        *(
            {"x": condition_value, "y": answer}
            for condition_value in CONDITION_VALUES
            for answer in ANSWERS
        ),
    )


@pytest.mark.parametrize(
    ("sentence", "rule", "causes", "answers"),
    [
        ("y must not be blank", rules.required("r", "y"), CONDITION_VALUES, UNANSWERED),
        (
            "y must not be blank and must not have integer entries",
            rules.required_text("r", "y"),
            CONDITION_VALUES,
            {"007", *UNANSWERED},
        ),
        (
            "If x = 'yes' then y must not be blank.",
            rules.required("r", "y", when=rules.has("x", "yes")),
            ["yes"],
            UNANSWERED,
        ),
        (
            "if x=other then y should be blank",
            rules.forbidden("r", "y", when=rules.has("x", "other")),
            ["no other"],
            ANSWERED,
        ),
        (
            "y must be blank if x = yes",
            rules.forbidden("r", "y", when=rules.has("x", "YES")),
            ["yes"],
            ANSWERED,
        ),
        (
            "y must not be blank if x = yes or x = no",
            rules.required("r", "y", when=rules.has("x", "yes", "no")),
            ["yes", "no other"],
            UNANSWERED,
        ),
        (
            "y MUST not be blank if x = yes and x = other",
            rules.required(
                "r",
                "y",
                when=rules.has("x", "yes")
                | (rules.has("x", "no") & rules.has("x", "other")),
            ),
            ["yes", "no other"],
            UNANSWERED,
        ),
        (
            "If x = 1 then y must not be blank",
            rules.required("r", "y", when=rules.has("x", "1")),
            ["1", "1 3"],
            UNANSWERED,
        ),
        (
            "If x = no then y, y must not be blank.\nIf x = other then y must not be blank",
            rules.required("r", "y", when=rules.has("x", "no", "other")),
            ["no other"],
            UNANSWERED,
        ),
        (
            "x > 0 then y must not be blank",
            rules.required("r", "y", when=rules.above("x", 0)),
            ["1", "2"],
            UNANSWERED,
        ),
        (
            "x = 0 then y must not be blank",
            rules.required("r", "y", when=rules.equals("x", 0)),
            ["0.0"],
            UNANSWERED,
        ),
        (
            "y must be blank except if x = yes",
            rules.forbidden("r", "y", when=~rules.has("x", "yes")),
            CONDITION_VALUES[1:],
            ANSWERED,
        ),
        (
            "y must not be blank if x has a response",
            rules.required("r", "y", when=rules.answered("x")),
            CONDITION_VALUES[:6],
            UNANSWERED,
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_declared_and_parsed_rules_fail_on_same_rows(
    every_combination, sentence, rule, causes, answers
):
    expected = {
        (condition_value, answer) for condition_value in causes for answer in answers
    }
    for rule_set in ([rule], parse_sentence(sentence).rules):
        failures = values(
            evaluate_rules(every_combination, rule_set, ["x", "y"]), "x", "y"
        )
        assert (set(failures), len(failures)) == (expected, len(expected))


def test_compound_sentence_clauses_are_parsed_independently():
    sheet_rules = parse_sentence(
        "If a = x then b, c/d must not be blank else ask again. If a = y then b must be blank"
    )
    assert [(*rule.targets, rule.problems[0].name) for rule in sheet_rules.rules] == [
        ("b", "blank"),
        ("c_d", "blank"),
        ("b", "answered"),
    ]
    assert sheet_rules.unreadable == [("r", "ask again")]


@pytest.mark.parametrize(
    "sentence",
    ["y ought to be there", "y must not be blank if x < 3", "y must be blank"],
)
def test_unparseable_sentence_yields_no_rules_and_is_reported(sentence):
    assert (parse_sentence(sentence).rules, parse_sentence(sentence).unreadable) == (
        [],
        [("r", sentence)],
    )


def test_yes_no_rule_flags_unexpected_values(spark):
    df = make_cleaned_sheet(
        spark,
        *({"y": cell} for cell in ("YES", "0.0", "NaN", None, "na", "1.00", "true")),
    )
    assert values(evaluate_rules(df, [rules.yes_no("r", "y")]), "issue") == [
        "[y] unexpected value '1.00'",
        "[y] unexpected value 'na'",
        "[y] unexpected value 'true'",
    ]


def test_missing_target_column_is_skipped_and_missing_condition_column_is_blank(spark):
    df = make_cleaned_sheet(spark, {"y": "text"})
    rule_set = [
        rules.required("a", "gone"),
        rules.forbidden("b", "y", when=~rules.has("gone", "yes")),
    ]
    assert values(evaluate_rules(df, rule_set), "rule_id") == ["b"]
    assert evaluate_rules(df, rule_set[:1]).count() == 0
    assert values(rules.summarize_rule_results(df, rule_set)) == [
        (1, "a", 1, 0, None),
        (1, "b", 1, 1, 1),
    ]


@pytest.mark.parametrize(
    "declare",
    [
        lambda: rules.required("r"),
        lambda: rules.required("", "y"),
        lambda: rules.required("r", "y", when="x = yes"),
        lambda: rules.has("x"),
        lambda: rules.get_rule_columns(["y must not be blank"]),
        lambda: rules.get_rule_columns(
            [rules.required("r", "y"), rules.forbidden("r", "y")]
        ),
        lambda: rules.get_rule_columns([rules.required("r", "y", "y")]),
    ],
)
def test_invalid_rule_raises(declare):
    with pytest.raises(InvalidRule):
        declare()


@pytest.fixture(scope="module")
def ruled(tmp_path_factory):
    """Write landing data with rules and four treatments. Export 2's form lacks `swallow` and `card_avail`."""
    older_export = make_export(2, "coverage")
    older_export["sheets"][3]["headers"] = ["drug_offer", "card_image"]
    treatments = [
        {"drug_offer": "yes", "swallow": "yes", "not_offered_away": "1.0"},
        {"drug_offer": "yes", "swallow": " ", "not_offered_away": "2"},
        {"card_avail": "no", "card_image": "ada.jpg"},
        {
            "export_id": 2,
            "drug_offer": "yes",
            "card_avail": "yes",
            "card_image": "bo.jpg",
        },
    ]
    sentences = [
        (
            "completeness",
            "If drug_offer = yes then swallow must not be blank else phone the team",
        ),
        ("completeness", " card_image must be blank except if card_avail = yes. "),
        ("completeness", "If Drug_Offer = yes then swallow must not be blank"),
        ("completeness", "not_offered must not be blank if not_offered_away = yes"),
        ("standardization", "not_offered_away"),
        ("completeness", None),
    ]
    return write_landing(
        tmp_path_factory.mktemp("rules"),
        exports=[make_export(1, "coverage"), older_export],
        treatments=treatments,
        rule_sentences=[
            {"sheet": "treatments", "check_type": check_type, "sentence": text}
            for check_type, text in sentences
        ],
    )


def test_rule_validation_uses_each_forms_headers_and_masks_identifiers(spark, ruled):
    assert values(
        sentence_rule_validation(spark, ruled),
        "row_id",
        "rule_id",
        "column_name",
        "problem",
        "cell_value",
    ) == [
        (1, "4", "not_offered", "blank", None),
        (2, "1", "swallow", "blank", None),
        (2, "5", "not_offered_away", "not_yes_no", "2"),
        (3, "2", "card_image", "answered", "***"),
        (4, "2", "card_image", "answered", "***"),
    ]


def test_loads_rules_from_file(spark, ruled, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_text(
        'sheet,rule_id,check_type,sentence\ntreatments,t1,completeness,"drug_offer,\nx must not be blank"\n'
    )
    assert values(
        sentence_rule_validation(spark, ruled, rule_file=str(path)), "row_id", "rule_id"
    ) == [(3, "t1")]


def test_review_reports_failure_counts_and_unparsed_clauses(spark, ruled):
    assert values(
        rule_sheet_review(spark, ruled),
        "rule_id",
        "failure_count",
        "export_count",
        "unreadable_clauses",
    ) == [
        (1, 1, 1, "phone the team"),
        (2, 2, 2, None),
        (3, 0, 0, None),
        (4, 1, 1, None),
        (5, 1, 1, None),
        (6, 0, 0, None),
    ]
