"""DuckDB reference queries that tests compare selected corpus jobs against. Written for clarity, not speed."""

_LOWER_CASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LANGUAGE_MODEL_SCORES_SQL = rf"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents)
), grams AS (
    SELECT doc_id, place, unnest([0, 1, 2, 3]) AS n, unnest(['', word, pair, triple]) AS gram
    FROM (SELECT *, lag(word) OVER so_far || ' ' || word AS pair, lag(word, 2) OVER so_far || ' ' || pair AS triple
          FROM words WINDOW so_far AS (PARTITION BY doc_id ORDER BY place))
), elsewhere AS (
    SELECT *, count(*) OVER (PARTITION BY gram) - count(*) OVER (PARTITION BY gram, doc_id) AS seen
    FROM grams WHERE gram IS NOT NULL
), counts AS (
    SELECT *, lag(c1) OVER so_far AS context1, lag(c2) OVER so_far AS context2
    FROM (SELECT doc_id, place, max(seen) FILTER (n = 0) AS c0, max(seen) FILTER (n = 1) AS c1,
                 max(seen) FILTER (n = 2) AS c2, max(seen) FILTER (n = 3) AS c3
          FROM elsewhere GROUP BY doc_id, place)
    WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)
), scored AS (
    SELECT *, CASE WHEN c1 > 0 THEN c1 / c0 ELSE 0.4 / (c0 + 1) END AS s1,
           CASE WHEN c2 > 0 THEN c2 / context1 WHEN c2 = 0 THEN 0.4 * s1 ELSE s1 END AS s2,
           CASE WHEN c3 > 0 THEN c3 / context2 WHEN c3 = 0 THEN 0.4 * s2 ELSE s2 END AS s3
    FROM counts
)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (least(c1, c2, c3) = 0) AS n_backed_off,
       count(*) FILTER (c1 = 0) AS n_unknown, coalesce(sum(log10(s3)), 0) AS log10_score,
       pow(10, -avg(log10(s3))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + 2], ' ') FOR place IN range(1, greatest(len(words) - 2, 1) + 1)
    ]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)
    WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS MATERIALIZED (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 2 * length(whole), 'C', ''),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
), fates AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') != failed AS gone
    FROM judged, steps
)
SELECT part, filter_order, step, count(*) FILTER (NOT fails AND NOT gone) AS kept,
       count(*) FILTER (fails AND NOT gone) AS removed, count(*) FILTER (fails AND gone) AS redundant,
       count(*) FILTER (failed = filter_order[step]) AS unique_fails,
       count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
       count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step
"""
