"""Tests comparing table-driven rule evaluation with expression-based and pure Python evaluation."""

from __future__ import annotations

import random

import pytest

from fieldlake.operators import rule_table
from fieldlake.operators.rule_table import evaluate_checks
from fieldlake.plans.quality.skip_logic import VALIDATED_SHEETS
from fieldlake.sources.landing import SCHEMAS, Landing
from fieldlake.sources.rule_sheet import rules_by_sheet, parse_rule_checks
from tests.rough_data import write_dirty_copy
from tests.support import final_plan, make_df, sample_dir, make_cleaned_sheet, values

FORMS_SCHEMA = (
    "export_id BIGINT, sheets ARRAY<STRUCT<sheet: STRING, headers: ARRAY<STRING>>>"
)
FINDING_COLUMNS = (
    "row_id",
    "rule_id",
    "check_type",
    "column_name",
    "problem",
    "cell_value",
)

# Maps each rule template to a predicate that is truthy when target value `t` fails, given condition value `x`.
RULE_TEMPLATES = {
    "{t} must not be blank.": lambda x, t: not t,
    "If {x} = 'Yes' then {t} must not be blank": lambda x, t: x in ("yes", "no yes")
    and not t,
    "{x}>0 then {t} MUST not be blank": lambda x, t: x == "2" and not t,
    "{x} = 0 then {t} must not be blank": lambda x, t: x == "0.0" and not t,
    "{t} must not be blank if {x} = 2 or {x} = no": lambda x, t: x in ("2", "no yes")
    and not t,
    "{t} must not be blank if {x} has a response": lambda x, t: x and not t,
    "{t} should be blank if {x} = no": lambda x, t: x == "no yes" and t,
    "{t}  must be blank\nexcept if {x} = yes": lambda x, t: x not in ("yes", "no yes")
    and t,
    "{t} deserves a second look": lambda x, t: False,
}


def make_checks_df(spark, sentences):
    rows = [
        (rule_id, "nets", "completeness", sentence)
        for rule_id, sentence in enumerate(sentences)
    ]
    return parse_rule_checks(make_df(spark, SCHEMAS["rule_sentences"], rows))


def test_plan_size_is_independent_of_rule_count_on_wide_sheet(spark):
    rng = random.Random(1)
    columns = [f"q{i}" for i in range(316)]
    rows = [
        dict(zip(columns, rng.choices([None, "yes", "no yes", "0.0", "2"], k=316)))
        for _ in range(12)
    ]
    rules = [
        (rng.choice(list(RULE_TEMPLATES)), *rng.sample(columns, 2))
        for _ in range(2_000)
    ]
    sheet_df = make_cleaned_sheet(spark, *rows)
    exports_df = make_df(spark, FORMS_SCHEMA, [(1, [("nets", columns)])])
    sentences = [template.format(x=x, t=t) for template, x, t in rules]
    few_rules_df, many_rules_df = (
        evaluate_checks(
            sheet_df, make_checks_df(spark, sentences[:count]), exports_df, "nets"
        )
        for count in (10, 2_000)
    )
    assert values(many_rules_df, "row_id", "rule_id", "column_name") == sorted(
        (row_id, str(rule_id), t)
        for row_id, row in enumerate(rows, 1)
        for rule_id, (template, x, t) in enumerate(rules)
        if RULE_TEMPLATES[template](row[x], row[t])
    )
    few_rules_plan_size, many_rules_plan_size = (
        df._jdf.queryExecution().optimizedPlan().toString().count("#")
        for df in (few_rules_df, many_rules_df)
    )
    assert few_rules_plan_size == many_rules_plan_size


def test_clauses_with_same_constraint_produce_one_finding_with_combined_conditions(
    spark,
):
    sentence = "If a = x then b, no/column must not be blank else ask. If c = y then b must not be blank"
    exports_df = make_df(
        spark,
        FORMS_SCHEMA,
        [(1, [("nets", ["a", "b", "b", "c", "no/column"])]), (2, [("nets", ["b"])])],
    )
    sheet_df = make_cleaned_sheet(
        spark, {"a": "x", "b": None, "c": "y"}, {"export_id": 2, "a": "x"}
    )
    assert values(
        evaluate_checks(
            sheet_df, make_checks_df(spark, [sentence]), exports_df, "nets"
        ),
        "row_id",
        "issue",
    ) == [
        (1, "[b] must not be blank when a has x or c has y"),
        (1, "[no_column] must not be blank when a has x"),
    ]


def test_broadcasts_checks_within_threshold_and_never_broadcasts_sheet(
    spark, tmp_path, monkeypatch
):
    make_cleaned_sheet(spark, {"a": "x"}, {"a": None}).write.parquet(f"{tmp_path}/nets")
    sheet_df = spark.read.parquet(f"{tmp_path}/nets")
    exports_df = make_df(spark, FORMS_SCHEMA, [(1, [("nets", ["a"])])])

    def evaluate_and_get_join_node():
        findings_df = evaluate_checks(
            sheet_df, make_checks_df(spark, ["a must not be blank"]), exports_df, "nets"
        )
        assert values(findings_df, "row_id") == [2]
        return next(
            line for line in final_plan(findings_df).splitlines() if "Join" in line
        )

    assert "BuildRight" in evaluate_and_get_join_node()
    monkeypatch.setattr(rule_table, "MAX_BROADCAST_CHECKS", 0)
    assert "Broadcast" not in evaluate_and_get_join_node()


@pytest.fixture(scope="module")
def rough(spark, tmp_path_factory):
    return Landing.at(
        spark, write_dirty_copy(sample_dir(), tmp_path_factory.mktemp("rough"))
    )


@pytest.mark.parametrize("name", VALIDATED_SHEETS)
def test_sample_rule_findings_match_expression_based_evaluation(rough, name):
    sheet = VALIDATED_SHEETS[name]
    sentences_df = rough.table("rule_sentences")
    rule_set = rules_by_sheet(sentences_df, [name])[name]
    sheet_df = rough.rows(sheet, *rough.questions(sheet, among=rule_set.columns))
    findings_df = evaluate_checks(
        sheet_df,
        parse_rule_checks(sentences_df).where(f"sheet = '{name}'"),
        rough.exports,
        name,
    )
    assert (
        values(findings_df, *FINDING_COLUMNS)
        == values(rule_set.evaluate(sheet_df, rough.exports), *FINDING_COLUMNS)
        != []
    )
