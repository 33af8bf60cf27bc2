"""Skip-logic rules: which answers a row must or must not have, given its other answers.

    rules = [
        required("r1", "swallow", when=has("drug_offer", "yes")),
        forbidden("r2", "card_image", when=~has("card_avail", "yes")),
    ]
    findings = evaluate_rules(treatments, rules)

Rules expect cleaned values. Any number of rules is evaluated in a single scan with no shuffle, and
streaming DataFrames are supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    get,
    inline,
    lit,
    lower,
    replace,
    struct,
)

from fieldlake.functions.casts import equals_number, exceeds
from fieldlake.functions.names import as_column
from fieldlake.functions.recodes import SELECTED_VALUES, UNSELECTED_VALUES
from fieldlake.functions.text import has_choice, holds, is_answered, is_digits
from fieldlake.operators.columns import add_missing_columns

# Allowed non-blank values for a yes/no or option column (case-insensitive).
YES_NO_SPELLINGS = ("yes", "no", *SELECTED_VALUES, *UNSELECTED_VALUES, "nan", "none")


class InvalidRule(ValueError):
    """Raised when a rule cannot be evaluated, since silently skipping it would look like a pass."""


@dataclass(frozen=True)
class Condition:
    """A row-level predicate that never evaluates to null. Combine conditions with `|`, `&` and `~`."""

    columns: tuple[str, ...]
    wording: str
    test: Callable[[], Column]

    def __or__(self, other: Condition) -> Condition:
        description = f"{self.wording} or {other.wording}"
        return Condition(
            self.columns + other.columns,
            description,
            lambda: self.test() | other.test(),
        )

    def __and__(self, other: Condition) -> Condition:
        description = f"({self.wording}) and ({other.wording})"
        return Condition(
            self.columns + other.columns,
            description,
            lambda: self.test() & other.test(),
        )

    def __invert__(self) -> Condition:
        return Condition(self.columns, f"not ({self.wording})", lambda: ~self.test())


def has(column: str, *choices: str) -> Condition:
    """Build a condition that is true when the answer includes any of `choices`."""
    if not choices or not all(choices):
        raise InvalidRule(
            f"A condition on {column!r} needs at least one choice, and no empty one"
        )
    return Condition(
        (column,),
        f"{column} has {' or '.join(choices)}",
        lambda: has_choice(column, *choices),
    )


def above(column: str, threshold: float) -> Condition:
    """Build a condition that is true when the answer is a number greater than `threshold`."""
    return Condition(
        (column,),
        f"{column} is above {threshold:g}",
        lambda: exceeds(column, threshold),
    )


def equals(column: str, number: float) -> Condition:
    """Build a condition that is true when the answer equals `number`."""
    return Condition(
        (column,), f"{column} is {number:g}", lambda: equals_number(column, number)
    )


def answered(column: str) -> Condition:
    """Build a condition that is true when the question was answered."""
    return Condition((column,), f"{column} is answered", lambda: is_answered(column))


@dataclass(frozen=True)
class Problem:
    """A type of validation failure. `{}` in the message is a placeholder for the cell value."""

    name: str
    check_type: str
    message: str
    found_in: Callable[[Column], Column]


def _unexpected_value_problem(
    name: str, predicate: Callable[[Column], Column]
) -> Problem:
    return Problem(name, "standardization", "unexpected value '{}'", predicate)


BLANK = Problem(
    "blank", "completeness", "must not be blank", lambda cell: ~is_answered(cell)
)
DIGITS = Problem(
    "digits", "completeness", "must be text, not integer (got: '{}')", is_digits
)
ANSWERED = Problem("answered", "completeness", "must be blank", is_answered)
NOT_YES_NO = _unexpected_value_problem(
    "not_yes_no", lambda cell: holds(~lower(cell).isin(*YES_NO_SPELLINGS))
)


@dataclass(frozen=True)
class Rule:
    """A validation rule: on rows matching `when`, the `targets` columns must have none of the `problems`."""

    rule_id: str
    targets: tuple[str, ...]
    problems: tuple[Problem, ...]
    when: Condition | None = None

    def __post_init__(self) -> None:
        if not (self.rule_id and self.problems and self.targets and all(self.targets)):
            raise InvalidRule(
                f"Rule {self.rule_id!r} needs an id, a target and something to check"
            )
        if not (self.when is None or isinstance(self.when, Condition)):
            raise InvalidRule(
                f"Rule {self.rule_id!r} has {self.when!r} where a condition belongs"
            )

    def is_due(self) -> Column:
        """Return a boolean column indicating whether the rule applies to each row."""
        return self.when.test() if self.when else lit(True)


def required(rule_id: str, *targets: str, when: Condition | None = None) -> Rule:
    """Build a rule requiring the targets to be answered."""
    return Rule(rule_id, targets, (BLANK,), when)


def required_text(rule_id: str, *targets: str, when: Condition | None = None) -> Rule:
    """Build a rule requiring the targets to be answered with something other than digits alone."""
    return Rule(rule_id, targets, (BLANK, DIGITS), when)


def forbidden(rule_id: str, *targets: str, when: Condition | None = None) -> Rule:
    """Build a rule requiring the targets to be unanswered."""
    return Rule(rule_id, targets, (ANSWERED,), when)


def yes_no(rule_id: str, *targets: str) -> Rule:
    """Build a rule requiring the targets to be blank or one of `YES_NO_SPELLINGS`."""
    return Rule(rule_id, targets, (NOT_YES_NO,))


def one_of(rule_id: str, *targets: str, choices: Sequence[str]) -> Rule:
    """Build a rule requiring each answered target to be one of `choices` (case-insensitive)."""
    allowed = [choice.lower() for choice in choices]
    problem = _unexpected_value_problem(
        "unexpected", lambda cell: is_answered(cell) & ~lower(cell).isin(allowed)
    )
    return Rule(rule_id, targets, (problem,))


def get_rule_targets(rules: Iterable[Rule]) -> list[str]:
    """Return the distinct target columns. Raise `InvalidRule` for non-rules and duplicate or conflicting checks."""
    checks: dict[tuple[str, str, str], str | None] = {}
    for rule in rules:
        if not isinstance(rule, Rule):
            raise InvalidRule(f"{rule!r} is not a rule")
        for check in product(
            [rule.rule_id], rule.targets, [problem.name for problem in rule.problems]
        ):
            if check in checks:
                raise InvalidRule(
                    f"The same rule id checks the same column twice: {check}"
                )
            checks[check] = rule.when and rule.when.wording
    for (rule_id, target, problem), when in checks.items():
        if (
            problem == BLANK.name
            and checks.get((rule_id, target, ANSWERED.name), False) == when
        ):
            raise InvalidRule(f"Rule {rule_id!r} both requires and forbids {target!r}")
    return list(dict.fromkeys(target for _, target, _ in checks))


def get_rule_columns(rules: Sequence[Rule]) -> list[str]:
    """Return the distinct columns referenced by the rules' targets and conditions."""
    targets = get_rule_targets(rules)
    return list(
        dict.fromkeys(
            [
                *targets,
                *(name for rule in rules if rule.when for name in rule.when.columns),
            ]
        )
    )


_FAILURE_FIELDS = (
    "rule_id",
    "check_type",
    "column_name",
    "problem",
    "issue",
    "cell_value",
)


def evaluate_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    keep_cols: Sequence[Column | str] = ("row_id", "export_id"),
) -> DataFrame:
    """Evaluate the rules and return one finding per row, rule and failing target.

    The output has `keep_cols`, then `rule_id`, `check_type`, `column_name`, `problem`, `issue` and `cell_value`.
    Targets missing from `df` are skipped; missing condition columns are treated as blank.
    """
    padded = add_missing_columns(df, get_rule_columns(rules))
    input_cols = set(df.columns)
    failure_exprs = []
    for rule in rules:
        is_applicable = rule.is_due()
        suffix = f" when {rule.when.wording}" if rule.when else ""
        for target in (name for name in rule.targets if name in input_cols):
            cell = as_column(target)
            for problem in rule.problems:
                metadata = (
                    rule.rule_id,
                    problem.check_type,
                    target,
                    problem.name,
                    f"[{target}] {problem.message}{suffix}",
                )
                failure_exprs.append(
                    F.when(
                        is_applicable & problem.found_in(cell),
                        array(*map(lit, metadata), cell),
                    )
                )
    exploded = padded.select(
        *keep_cols,
        explode(array(*failure_exprs).cast("array<array<string>>")).alias("_failure"),
    )
    fields = {
        name: get("_failure", index) for index, name in enumerate(_FAILURE_FIELDS)
    }
    fields["issue"] = replace(
        fields["issue"], lit("{}"), coalesce(fields["cell_value"], lit(""))
    )
    return exploded.where("_failure IS NOT NULL").withColumns(fields).drop("_failure")


def summarize_rule_results(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `due_rows`, `failed_rows` and `first_failed_row_id` per export and rule ID, including zero counts."""
    padded = add_missing_columns(df, get_rule_columns(rules))
    input_cols = set(df.columns)
    applicable = {rule.rule_id: lit(False) for rule in rules}
    failed = dict(applicable)
    for rule in rules:
        applicable[rule.rule_id] |= rule.is_due()
        for target in (name for name in rule.targets if name in input_cols):
            for problem in rule.problems:
                failed[rule.rule_id] |= rule.is_due() & problem.found_in(
                    as_column(target)
                )
    outcomes = [
        struct(
            lit(rule_id).alias("rule_id"),
            applicable[rule_id].alias("due"),
            failed[rule_id].alias("failed"),
        )
        for rule_id in applicable
    ]
    return (
        padded.select("export_id", "row_id", inline(array(*outcomes)))
        .groupBy("export_id", "rule_id")
        .agg(
            count_if("due").alias("due_rows"),
            count_if("failed").alias("failed_rows"),
            F.min(F.when(col("failed"), col("row_id"))).alias("first_failed_row_id"),
        )
    )
