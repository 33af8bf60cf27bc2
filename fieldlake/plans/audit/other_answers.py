"""Suggest categories for free-text "other, please specify" answers.

Answers are grouped as whole phrases, so `child sick`, `child not sick` and `child travelled` remain distinct:

1. Lowercase the text and strip combining accents and punctuation. Digits, short words and all scripts are preserved.
2. Correct rare words, then rare phrases, to a much more frequent spelling that is one edit away.
   Corrections never change a number or a single-letter token, so `vitamin a` and `vitamin c` remain distinct.
3. Remove stop words. The remaining text is the category name.
4. Merge a rare category into a candidate if it contains all the candidate's words and they make up at least half
   of its weight. Words are IDF-weighted across categories. Numbers, single-letter tokens and negations must match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    encode,
    explode,
    lit,
    log1p,
    lower,
    map_from_entries,
    md5,
    min_by,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    xxhash64,
)

from fieldlake.folders import materialize, scratch_folder
from fieldlake.functions.recodes import capitalize_first
from fieldlake.functions.text import clean, is_answered
from fieldlake.operators.columns import long_cells
from fieldlake.operators.joins import join_on, join_aggregates, union_sheets
from fieldlake.operators.reuse import compute_once
from fieldlake.sources.landing import Landing
from fieldlake.surveys.sheets import HOUSEHOLDS, NETS, PHARMACIES, TREATMENTS

OTHER_QUESTIONS = {
    HOUSEHOLDS: ("other_water_source",),
    NETS: ("other_where_net", "other_net"),
    TREATMENTS: ("other_not_offered",),
    PHARMACIES: ("other_stock",),
}

# English stop words, which add no meaning to an answer, and negations, which reverse it.
STOP_WORDS = """an and are at because been did for from had has have her his in is it its of on she that the
                  their there they this to was were with""".split()
NEGATIONS = "cannot cant didnt doesnt dont isnt never no non none not wasnt without wont".split()

# Minimum number of submissions for a category to be a candidate for its own label.
MIN_CANDIDATE_SUBMISSIONS = 3

# A term is a typo only if its correction is at least `SLIP_RATIO` times as frequent. Identical typos are rare,
# so each additional occurrence requires `USES_PER_REPEATED_SLIP` more occurrences of the correct spelling.
SLIP_RATIO, USES_PER_REPEATED_SLIP = 3, 20

# Treat `a` as an article when it starts the text or follows a stop word, and precedes another word.
_ARTICLE_PATTERN = rf"(^|\b(?:{'|'.join(STOP_WORDS)}) )a (?=\p{{L}}{{2}})"

# Key on the digest to avoid shuffling a copy of a long text for each of its words or characters.
_DIGEST_KEY = ["question", "digest"]


def _tokenize(text: Column | str) -> Column:
    return split(text, " ")


def _normalize_answer(answer: str) -> Column:
    """Normalize an answer to lowercase alphanumeric words. Answers with none, such as `???`, are only lowercased."""
    stripped = regexp_replace(lower(answer), r"[\p{InCombiningDiacriticalMarks}'’]", "")
    words = trim(regexp_replace(stripped, r"[^\p{L}\p{M}\p{N}]+", " "))
    return coalesce(nullif(words, lit("")), lower(answer))


def _remove_articles(text: Column | str) -> Column:
    return regexp_replace(text, _ARTICLE_PATTERN, "$1")


def _extract_distinguishing_tokens(text: str) -> Column:
    """Extract numbers and single-letter tokens, which distinguish otherwise similar answers."""
    return regexp_extract_all(
        _remove_articles(text), lit(r"\p{N}+|(?<!\S)\p{L}(?!\S)"), 0
    )


def _extract_negations(text: str) -> Column:
    return array_intersect(lit(NEGATIONS), _tokenize(text))


def _weighted_mode(value_col: str, weight_col: str) -> Column:
    """Build an aggregate that returns the value with the highest weight, breaking ties by smallest value."""
    return min_by(value_col, struct(-col(weight_col), value_col))


def _find_typos(occurrences: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each rare, misspelled `term` of a `question` to its correct `spelling`, based on the counts in `uses`.

    Uses symmetric delete matching: terms one edit apart become equal after deleting a character from one or both.
    Aggregating on the hashes of these deletion variants avoids pairwise comparison. A variant must retain more
    than half of its term, or unrelated short words would match.
    """
    term_counts = occurrences.groupBy("question", "term").agg(
        F.sum("uses").alias("uses")
    )
    terms = materialize(term_counts.withColumn("digest", md5("term")), scratch_dir)
    # With two bytes per character, a character can be deleted by offset without scanning the string.
    encoded = compute_once(
        terms,
        letters=encode("term", "UTF-16BE"),
        seed=xxhash64("question", _extract_distinguishing_tokens("term")),
    )
    offsets_sql = "sequence(if(2 * (length(term) - 1) > length(term), 1, length(letters) + 1), length(letters) + 1, 2)"
    variants_sql = (
        f"transform({offsets_sql}, at -> xxhash64(seed, overlay(letters, x'', at, 2)))"
    )
    is_frequent_sql = f"uses >= {SLIP_RATIO} AS is_model"
    variants = materialize(
        encoded.selectExpr(
            *_DIGEST_KEY, "uses", is_frequent_sql, f"{variants_sql} AS forms"
        ),
        scratch_dir,
    )
    variants = variants.withColumn("form", explode("forms")).drop("forms")
    matches = join_aggregates(
        variants,
        variants.where("is_model"),
        ["form"],
        model=_weighted_mode("digest", "uses"),
        model_uses=F.max("uses"),
    )
    typos = matches.where(
        f"model_uses >= {SLIP_RATIO} + {USES_PER_REPEATED_SLIP} * (uses - 1)"
    )
    best_matches = join_aggregates(
        terms, typos, _DIGEST_KEY, model=_weighted_mode("model", "model_uses")
    )
    corrections = join_on(
        best_matches,
        terms.selectExpr("question", "digest AS model", "term AS spelling"),
        ["question", "model"],
    )
    preserves_negations = (
        size(array_except(_extract_negations("term"), _extract_negations("spelling")))
        == 0
    )
    return corrections.where(preserves_negations).select("question", "term", "spelling")


def _correct_spelling(phrases: DataFrame, scratch_dir: str) -> DataFrame:
    hashed = phrases.withColumn("digest", md5("phrase"))
    tokens = hashed.select(
        *_DIGEST_KEY, "uses", explode(array_distinct(_tokenize("phrase"))).alias("term")
    )
    # Correcting a word to a negation (`hot` to `not`) is only safe with the whole phrase as context.
    safe_corrections = _find_typos(tokens, scratch_dir).where(
        ~col("term").isin(STOP_WORDS) & ~col("spelling").isin(NEGATIONS)
    )
    typos = join_on(
        tokens.drop("uses").distinct(), safe_corrections, ["question", "term"]
    )
    spelling_map = map_from_entries(collect_list(struct("term", "spelling")))
    corrected_tokens = transform(
        _tokenize("phrase"),
        lambda word: coalesce(try_element_at("spellings", word), word),
    )
    with_corrections = join_aggregates(
        hashed, typos, _DIGEST_KEY, spellings=spelling_map
    )
    return materialize(
        with_corrections.withColumn("phrase", array_join(corrected_tokens, " ")).select(
            *phrases.columns
        ),
        scratch_dir,
    )


def _assign_categories(phrases: DataFrame, scratch_dir: str) -> DataFrame:
    typos = _find_typos(phrases.withColumnRenamed("phrase", "term"), scratch_dir)
    phrase = coalesce("spelling", "phrase")
    content_words = array_join(
        F.filter(
            _tokenize(_remove_articles(phrase)), lambda word: ~word.isin(STOP_WORDS)
        ),
        " ",
    )
    with_corrections = join_on(
        phrases, typos, {"question": "question", "phrase": "term"}, "left"
    )
    categorized = with_corrections.withColumn(
        "category", coalesce(nullif(content_words, lit("")), phrase)
    )
    return materialize(
        categorized.drop("phrase", "spelling").withColumn("digest", md5("category")),
        scratch_dir,
    )


def _compute_category_weights(categories: DataFrame) -> DataFrame:
    """Add each category's hashed `words`, its `rarest` word and `information`, the sum of scaled, rounded IDF weights."""
    tokens = categories.select(
        *_DIGEST_KEY, explode(array_distinct(_tokenize("category"))).alias("word")
    )
    token_counts = join_aggregates(
        tokens, tokens, ["question", "word"], users=count("*")
    )
    return join_aggregates(
        categories,
        join_aggregates(token_counts, categories, ["question"], categories=count("*")),
        _DIGEST_KEY,
        words=collect_list(xxhash64("word")),
        rarest=xxhash64(min_by("word", struct("users", "word"))),
        information=F.sum(F.round(1000 * log1p(col("categories") / col("users")))),
    )


def _find_broader_categories(categorized: DataFrame, scratch_dir: str) -> DataFrame:
    """Map the `digest` of each mergeable rare category to its `broader` candidate category.

    Each candidate's rarest word is used as the blocking key, so common words do not cause join fan-out.
    """
    is_candidate = (F.sum("uses") >= MIN_CANDIDATE_SUBMISSIONS).alias("is_candidate")
    categories = materialize(
        categorized.groupBy(*_DIGEST_KEY, "category").agg(is_candidate), scratch_dir
    )
    exact_match_hash = xxhash64(
        _extract_distinguishing_tokens("category"), _extract_negations("category")
    )
    weighted = materialize(
        _compute_category_weights(categories).withColumn("marks", exact_match_hash),
        scratch_dir,
    )
    candidates = weighted.where("is_candidate").selectExpr(
        "question",
        "marks",
        "rarest AS word",
        "category AS broader",
        "words AS needed",
        "information AS shared",
    )
    rare_categories = weighted.where("NOT is_candidate")
    probes = rare_categories.select(
        *_DIGEST_KEY, "marks", explode("words").alias("word")
    )
    pairs = join_on(
        join_on(probes, candidates, ["question", "marks", "word"]).drop("marks"),
        rare_categories,
        _DIGEST_KEY,
    )
    matches = pairs.where(
        "size(array_except(needed, words)) = 0 AND 2 * shared >= information"
    )
    return matches.groupBy(*_DIGEST_KEY).agg(
        _weighted_mode("broader", "shared").alias("broader")
    )


def categorize(answers: DataFrame, question_cols: Sequence[str]) -> DataFrame:
    """Assign a category to each distinct `answer` to a question, weighting answers by `submission_count`.

    Adds `category`, `suggested_label` (the category's most frequent answer), `category_submissions` and `is_candidate`.

    Args:
        question_cols: the columns that identify the question.
    """
    phrases = answers.select(
        struct("*").alias("given"),
        concat_ws("/", *question_cols).alias("question"),
        col("submission_count").alias("uses"),
        _normalize_answer("answer").alias("phrase"),
    )
    with scratch_folder(answers.sparkSession) as scratch_dir:
        categorized = _assign_categories(
            _correct_spelling(materialize(phrases, scratch_dir), scratch_dir),
            scratch_dir,
        )
        with_broader = join_on(
            categorized,
            _find_broader_categories(categorized, scratch_dir),
            _DIGEST_KEY,
            "left",
        )
        merged = materialize(
            with_broader.select(
                "given.*", coalesce("broader", "category").alias("category")
            ),
            scratch_dir,
        )
        label = capitalize_first(_weighted_mode("answer", "submission_count"))
        total = F.sum("submission_count")
        labeled = join_aggregates(
            merged,
            merged,
            [*question_cols, "category"],
            suggested_label=label,
            category_submissions=total,
        )
        return materialize(
            labeled.withColumn(
                "is_candidate", col("category_submissions") >= MIN_CANDIDATE_SUBMISSIONS
            )
        )


def code_other_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each distinct "other" answer. Re-exported submissions count once in the weighting."""
    landing = Landing.at(spark, data_dir)
    cells_by_sheet = {}
    for sheet, questions in OTHER_QUESTIONS.items():
        df = landing.table(sheet.name).withColumnRenamed(sheet.uuid, "uuid")
        cells_by_sheet[sheet.name] = long_cells(df, questions, ["uuid"]).where(
            "cell_value != ''"
        )
    answers = (
        compute_once(
            union_sheets(cells_by_sheet),
            answer=clean("cell_value"),
            uuid=coalesce(clean("uuid"), lit("")),
        )
        .where(is_answered("answer"))
        .groupBy("sheet", "column_name", "answer")
        .agg(
            count("*").alias("row_count"),
            count_distinct("uuid").alias("submission_count"),
        )
    )
    return categorize(answers, ["sheet", "column_name"])


def code_gathered_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each distinct answer in the `other_answers` table, collected in earlier fieldwork."""
    cleaned = compute_once(
        Landing.at(spark, data_dir).table("other_answers"), answer=clean("answer")
    )
    grouped = cleaned.where(is_answered("answer")).groupBy("question", "answer")
    return categorize(grouped.agg(count("*").alias("submission_count")), ["question"])
