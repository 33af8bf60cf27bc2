"""Tests for free-text answer categorization. All answers are synthetic and the typos are intentional."""

from __future__ import annotations

from fieldlake.plans.audit.other_answers import (
    categorize,
    code_gathered_answers,
    code_other_answers,
)
from tests.support import make_df, make_submission, values, write_landing

LONG_NAME = "tetrahydroxanthophyllopyranocyclamycin"

# Maps each category to its canonical answer (submitted six times), followed by variants (submitted once each).
CATEGORIES = {
    "rain water": [
        "rain water",
        "RAIN-WATER!",
        "rain awter",
        "rainwater",
        "water from the rain",
    ],
    "sachet water": ["sachet water", "sachet watr"],
    "water vendor": ["water vendor"],
    "child sick": ["child sick", "the child was sick", "child very sick", "chil dsick"],
    "child not sick": ["child not sick", "child iot sick"],
    "child travelled": ["child travelled", "chlid traveled"],
    "neighbours well": ["neighbour's well", "ne\N{COMBINING ACUTE ACCENT}ighbors well"],
    "ro": ["RO", "ro."],
    "b6": ["B6"],
    "syrup 250": ["syrup 250", "syrpu 250"],
    "井水": ["井水"],
    "???": ["???"],
    LONG_NAME: [LONG_NAME, LONG_NAME.replace("phyll", "phyl")],
}
UNMATCHED_ANSWERS = [
    "b8",
    "syrup 25",
    "child never travelled",
    "sick goat stood by gate while child slept",
    "word " * 3000 + "ro",
]


def test_fuzzy_matching_tolerates_typos_but_distinguishes_numbers_and_negations(
    spark, tmp_path
):
    answers = [
        answer
        for canonical, *variants in CATEGORIES.values()
        for answer in [canonical] * 6 + variants
    ]
    rows = [
        {"question": "other_stock", "answer": answer}
        for answer in [*answers, *UNMATCHED_ANSWERS, "NA", " ", None]
    ]
    coded_df = code_gathered_answers(spark, write_landing(tmp_path, other_answers=rows))
    assert dict(values(coded_df, "answer", "category")) == {
        **{
            answer: category
            for category, group in CATEGORIES.items()
            for answer in group
        },
        **{answer: answer for answer in UNMATCHED_ANSWERS},
    }
    assert set(
        values(
            coded_df.where("is_candidate"), "suggested_label", "category_submissions"
        )
    ) == {
        (canonical[0].upper() + canonical[1:], 6 + len(variants))
        for canonical, *variants in CATEGORIES.values()
    }


def test_counts_distinct_submissions_per_question_across_exports(spark, tmp_path):
    households = [
        make_submission(f"u{i}", other_water_source=answer)
        for i, answer in enumerate(["cart", "Cart.", "card"])
    ]
    nets = [{"_submission__uuid": f"u{i}", "other_net": "cart"} for i in range(3)]
    landing_dir = write_landing(
        tmp_path,
        households=[{**row, "export_id": n} for n in (1, 2) for row in households],
        nets=nets,
    )
    coded_df = code_other_answers(spark, landing_dir)
    assert values(
        coded_df,
        "column_name",
        "answer",
        "row_count",
        "category",
        "category_submissions",
        "is_candidate",
    ) == [
        ("other_net", "cart", 3, "cart", 3, True),
        ("other_water_source", "Cart.", 2, "cart", 2, False),
        ("other_water_source", "card", 2, "card", 1, False),
        ("other_water_source", "cart", 2, "cart", 2, False),
    ]


def test_merges_rare_typos_of_short_words_but_not_distinct_words_or_single_letters(
    spark,
):
    counts = {
        "sold": 60,
        "cold": 15,
        "old": 12,
        "well": 90,
        "wall": 20,
        "tap": 30,
        "井水": 30,
        "河水": 1,
    }
    counts |= {
        "vitamin a": 40,
        "vitamin c": 9,
        "vitamin d": 1,
        "vitamin a syrup": 3,
        "not home": 9,
        "too hot": 1,
    }
    variants = {
        "tapp": "tap",
        "a well": "well",
        "from a wel": "well",
        "vitamn a": "vitamin a",
    }
    rows = [
        ("q", answer, count)
        for answer, count in (counts | dict.fromkeys(variants, 1)).items()
    ]
    coded_df = categorize(
        make_df(spark, "question STRING, answer STRING, submission_count BIGINT", rows),
        ["question"],
    )
    assert (
        dict(values(coded_df, "answer", "category"))
        == {answer: answer for answer in counts} | variants
    )
