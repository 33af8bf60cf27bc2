"""Parser for skip-logic rules that the data team maintains as sentences, in the `rule_sentences` table or a CSV file.

A `standardization` sentence is the header of a yes/no question. A `completeness` sentence consists of clauses
separated by `else` or by a full stop before `If`. X is a header, T one or more target headers, and V a choice:

    T must not be blank [and must not have integer entries]
    X > 0 then T must not be blank                  also X = 0 and X = 1, compared numerically
    [If] X = V then T must not be blank
    T must not be blank if X = V [or X = V ...]     `and` is treated as `or`
    T must not be blank if X is not blank           also `has a response` and `has an entry`
    If X = V then T must be blank                   also `T must be blank if X = V`; both accept `should`
    T must be blank except if X = V

Headers must match the export headers exactly; all other words are case-insensitive. A clause with any
other syntax is not evaluated, and is reported as `unreadable` so it is not mistaken for a passing check.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    translate,
    when,
    zip_with,
)

from fieldlake.functions.names import (
    ABSENT_HEADERS,
    absent_headers,
    as_column,
    column_of,
)
from fieldlake.functions.recodes import make_flag_recode, lookup_value
from fieldlake.functions.text import WHITE_SPACE, clean, matches_pattern
from fieldlake.model import Survey
from fieldlake.operators.columns import get_string_columns
from fieldlake.operators.issues import to_findings
from fieldlake.operators.reuse import compute_once
from fieldlake.operators.rules import (
    ANSWERED,
    BLANK,
    DIGITS,
    NOT_YES_NO,
    Condition,
    Problem,
    Rule,
    above,
    answered,
    equals,
    evaluate_rules,
    has,
    yes_no,
)
from fieldlake.sinks.review_files import CSV_DIALECT

_HEADER_PATTERN = r"[\w/]+"
_TARGETS_PATTERN = rf"(?P<targets>{_HEADER_PATTERN}(?: ?, ?{_HEADER_PATTERN})*)"
_EQUALS_PATTERN = rf"""({_HEADER_PATTERN}) ?= ?(\w+|'\w+'|"\w+")"""
_NOT_BLANK_PATTERN = (
    rf"(?P<filled>{_HEADER_PATTERN}) (?:is not blank|has a response|has an entry)"
)

# Maps each clause pattern to the problems it checks for. The first matching pattern is used.
_CLAUSE_PATTERNS = {
    rf"{_TARGETS_PATTERN} must not be blank": (BLANK,),
    rf"{_TARGETS_PATTERN} must not be blank and must not have integer entries": (
        BLANK,
        DIGITS,
    ),
    rf"(?P<above>{_HEADER_PATTERN}) ?> ?0 then {_TARGETS_PATTERN} must not be blank": (
        BLANK,
    ),
    rf"(?P<equals>{_HEADER_PATTERN}) ?= ?(?P<number>[01]) then {_TARGETS_PATTERN} must not be blank": (
        BLANK,
    ),
    rf"(?:if )?(?P<has>{_EQUALS_PATTERN}) then {_TARGETS_PATTERN} must not be blank": (
        BLANK,
    ),
    rf"{_TARGETS_PATTERN} must not be blank if (?P<has>{_EQUALS_PATTERN}(?: (?:or|and) {_EQUALS_PATTERN})*)": (
        BLANK,
    ),
    rf"{_TARGETS_PATTERN} must not be blank if {_NOT_BLANK_PATTERN}": (BLANK,),
    rf"if (?P<has>{_EQUALS_PATTERN}) then {_TARGETS_PATTERN} (?:must|should) be blank": (
        ANSWERED,
    ),
    rf"{_TARGETS_PATTERN} (?:must|should) be blank if (?P<has>{_EQUALS_PATTERN})": (
        ANSWERED,
    ),
    rf"{_TARGETS_PATTERN} must be blank (?P<unless>except) if (?P<has>{_EQUALS_PATTERN})": (
        ANSWERED,
    ),
}
_CLAUSE_SEPARATOR = r" else |\. (?=if )"
_REGEX_FLAGS = re.IGNORECASE | re.ASCII


def _build_condition(
    groups: dict[str, str], get_alias: Callable[[str], str]
) -> Condition | None:
    if "has" in groups:
        pairs = re.findall(_EQUALS_PATTERN, groups["has"], _REGEX_FLAGS)
        any_choice = reduce(
            or_,
            (
                has(get_alias(header), choice.strip("'\"").lower())
                for header, choice in pairs
            ),
        )
        return ~any_choice if "unless" in groups else any_choice
    if "above" in groups:
        return above(get_alias(groups["above"]), 0)
    if "equals" in groups:
        return equals(get_alias(groups["equals"]), int(groups["number"]))
    return answered(get_alias(groups["filled"])) if "filled" in groups else None


@dataclass
class SheetRules:
    """The parsed validation rules for one sheet.

    Attributes:
        names: maps each header to its alias in `rules`: its column name, with a numeric suffix on collision.
        standardized: the headers whose 1 and 0 values are treated as yes and no in all rules.
        unreadable: the rule ID and text of each clause that could not be parsed.
    """

    sheet: str
    rules: list[Rule] = field(default_factory=list)
    names: dict[str, str] = field(default_factory=dict)
    standardized: set[str] = field(default_factory=set)
    unreadable: list[tuple[str, str]] = field(default_factory=list)

    @property
    def columns(self) -> set[str]:
        """The sheet columns that the rules read."""
        return set(map(column_of, self.names))

    def add(self, rule_id: str, check_type: str, sentence: str) -> None:
        """Parse one row of the rule sheet and add its rules."""
        if check_type == "standardization":
            self.standardized.add(sentence)
            self.rules.append(yes_no(rule_id, self._name_of(sentence)))
        elif check_type == "completeness":
            normalized = re.sub(f"[{WHITE_SPACE}]+", " ", sentence)
            self._add_clauses(
                rule_id, re.split(_CLAUSE_SEPARATOR, normalized, flags=_REGEX_FLAGS)
            )
        else:
            self.unreadable.append((rule_id, sentence))

    def evaluate(
        self,
        df: DataFrame,
        exports: DataFrame,
        keep_columns: Iterable[str] = ("row_id", "export_id"),
    ) -> DataFrame:
        """Run `evaluate_rules` on cleaned rows.

        A header missing from a row's export is skipped as a target and treated as blank in conditions.
        """
        keep_columns = [*keep_columns, ABSENT_HEADERS]
        string_columns = set(get_string_columns(df))

        def get_cell_value(header: str) -> Column:
            value = (
                as_column(column_of(header))
                if column_of(header) in string_columns
                else lit(None).cast("string")
            )
            value = (
                make_flag_recode("yes", "no")(value)
                if header in self.standardized
                else value
            )
            return when(~array_contains(ABSENT_HEADERS, header), value)

        absent_headers_df = exports.select(
            "export_id", absent_headers(self.sheet, self.names)
        )
        joined_df = df.drop(ABSENT_HEADERS).join(absent_headers_df, "export_id")
        aliased_df = joined_df.select(
            *keep_columns,
            *(
                get_cell_value(header).alias(name)
                for header, name in self.names.items()
            ),
        )
        target_header = lookup_value(
            col("column_name"), {name: header for header, name in self.names.items()}
        ).cast("string")
        failures_df = evaluate_rules(aliased_df, self.rules, keep_columns)
        return failures_df.where(~array_contains(ABSENT_HEADERS, target_header)).drop(
            ABSENT_HEADERS
        )

    def _name_of(self, header: str) -> str:
        name = column_of(header)
        has_collision = name in self.names.values() or name in (
            "row_id",
            "export_id",
            "row_count",
        )
        return self.names.setdefault(
            header, f"{name}__{len(self.names)}" if has_collision else name
        )

    def _add_clauses(self, rule_id: str, clauses: Iterable[str]) -> None:
        conditions_by_check: dict[tuple[str, Problem], list[Condition | None]] = (
            defaultdict(list)
        )
        for clause in clauses:
            matches = (
                re.fullmatch(pattern, clause.removesuffix("."), _REGEX_FLAGS)
                for pattern in _CLAUSE_PATTERNS
            )
            if not (match := next(filter(None, matches), None)):
                self.unreadable.append((rule_id, clause))
                continue
            condition = _build_condition(match.groupdict(), self._name_of)
            for target in re.findall(_HEADER_PATTERN, match["targets"]):
                for problem in _CLAUSE_PATTERNS[match.re.pattern]:
                    conditions_by_check[self._name_of(target), problem].append(
                        condition
                    )
        # Merge clauses with the same target and problem into one rule to avoid duplicate failures for a row.
        for (target, problem), conditions in conditions_by_check.items():
            condition = None if None in conditions else reduce(or_, conditions)
            self.rules.append(Rule(rule_id, (target,), (problem,), condition))


def _parse_clause(clause_pattern: str) -> Column:
    """Parse the `words` column into a struct of `targets`, `problems` and `causes`, or null if it does not match."""
    java_pattern = "(?i)" + clause_pattern.replace("(?P<", "(?<")
    groups = re.compile(clause_pattern).groupindex

    def extract_group(name: str) -> Column:
        return regexp_extract("words", rf"\A(?:{java_pattern})\z", groups[name])

    def build_predicate(header: Column, operator: str, operand: Column) -> Column:
        return struct(
            header.alias("header"),
            lit(operator).alias("test"),
            operand.alias("operand"),
        )

    def build_choice_predicate(header: Column, value: Column) -> Column:
        return build_predicate(
            header,
            "lacks" if "unless" in groups else "has",
            lower(translate(value, "'\"", "")),
        )

    if "has" in groups:
        predicates = zip_with(
            *(
                regexp_extract_all(extract_group("has"), lit(_EQUALS_PATTERN), idx)
                for idx in (1, 2)
            ),
            build_choice_predicate,
        )
    else:
        operand = extract_group("number") if "number" in groups else lit("0")
        operators = {"filled": "answered"}
        group_names = [name for name in ("above", "equals", "filled") if name in groups]
        predicates = array(
            *(
                build_predicate(extract_group(name), operators.get(name, name), operand)
                for name in group_names
            )
        )
    targets = regexp_extract_all(extract_group("targets"), lit(_HEADER_PATTERN), 0)
    problems = [problem.name for problem in _CLAUSE_PATTERNS[clause_pattern]]
    parsed_clause = struct(
        targets.alias("targets"),
        lit(problems).alias("problems"),
        predicates.alias("causes"),
    )
    return when(matches_pattern("words", java_pattern), parsed_clause)


def _parse_sentences(sentences: DataFrame) -> DataFrame:
    """Explode sentences to one row per `clause`, with the parse result in `reading` (null if no pattern matches)."""
    cleaned_df = sentences.select(
        "sheet", col("rule_id").cast("string"), "check_type", clean("sentence")
    ).dropna()
    is_completeness = col("check_type") == "completeness"
    clauses = split(
        regexp_replace("sentence", f"[{WHITE_SPACE}]+", " "), "(?i)" + _CLAUSE_SEPARATOR
    )
    clauses_df = cleaned_df.withColumn(
        "clause", explode(when(is_completeness, clauses).otherwise(array("sentence")))
    )
    clauses_df = compute_once(clauses_df, words=regexp_replace("clause", r"\.\z", ""))
    return compute_once(
        clauses_df,
        reading=when(is_completeness, coalesce(*map(_parse_clause, _CLAUSE_PATTERNS))),
    )


def parse_rule_checks(sentences: DataFrame) -> DataFrame:
    """Parse `rule_sentences` into `operators.rule_table` checks tagged by `sheet`, without collecting to the driver."""
    is_standardization = col("check_type") == "standardization"
    targets = when(is_standardization, array("clause")).otherwise(
        col("reading.targets")
    )
    problems = when(is_standardization, lit([NOT_YES_NO.name])).otherwise(
        col("reading.problems")
    )
    checks_df = _parse_sentences(sentences).withColumn("target", explode(targets))
    return checks_df.select(
        "sheet",
        "rule_id",
        "target",
        explode(problems).alias("problem"),
        "reading.causes",
    )


def unreadable_clauses(sentences: DataFrame) -> DataFrame:
    """Return a warning for each unparseable clause, with its text as `cell_value`."""
    unparsed_df = _parse_sentences(sentences).where(
        "check_type != 'standardization' AND reading IS NULL"
    )
    issue = "This wording checks nothing"
    return to_findings(
        unparsed_df,
        layer="rules",
        check_type="unreadable_rule",
        cell_value=col("clause"),
        issue=issue,
    )


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a rules CSV file with the columns `rule_id`, `sheet`, `check_type` and `sentence`, in any order."""
    return spark.read.options(**CSV_DIALECT, multiLine=True).csv(path)


def rules_by_sheet(
    sentences: DataFrame, sheets: Iterable[str]
) -> dict[str, SheetRules]:
    """Compile each sheet's rules to expressions, as streaming requires. Collects their sentences to the driver."""
    sheet_rules = {sheet: SheetRules(sheet) for sheet in sheets}
    cleaned_df = sentences.select(
        "rule_id", "sheet", "check_type", clean("sentence")
    ).dropna()
    for rule_id, sheet, check_type, sentence in sorted(
        cleaned_df.where(col("sheet").isin(*sheet_rules)).collect()
    ):
        sheet_rules[sheet].add(str(rule_id), check_type, sentence)
    return sheet_rules


def with_standardization(
    survey: Survey, sentences: DataFrame, sheets: Iterable[str]
) -> Survey:
    """Return a copy of the survey that publishes `yes` and `no` for headers with a standardization rule on `sheets`."""
    rules_df = sentences.where(
        (col("check_type") == "standardization") & col("sheet").isin(list(sheets))
    )
    rule_rows = sorted(
        rules_df.select("sheet", clean("sentence")).dropna().distinct().collect()
    )
    headers = {
        sheet: [header for name, header in rule_rows if name == sheet.name]
        for sheet in survey.sheets
    }
    return replace(survey, standardized=headers)
