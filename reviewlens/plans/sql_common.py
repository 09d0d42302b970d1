"""Shared pieces of the reference SQL that states what each query returns.

The reference SQL is written for DuckDB over the same tables registered as
views (reviews, businesses, sentiment_lexicon, lemma_dictionary).  It is an
independent statement of each result, used by the tests to check the Spark
plans; it is not used to compute anything.
"""

from reviewlens.functions.text import CONTRACTION_RULES, ENGLISH_STOP_WORDS


def _lit(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def expanded(text: str = "text") -> str:
    out = f"lower({text})"
    for pattern, replacement in CONTRACTION_RULES:
        out = f"replace({out}, {_lit(pattern)}, {_lit(replacement)})"
    return out


def cleaned(text: str = "text") -> str:
    return f"regexp_replace({expanded(text)}, '[^A-Za-z]+', ' ', 'g')"


def tokens(text: str = "text") -> str:
    return f"list_filter(string_split({cleaned(text)}, ' '), lambda x: x <> '')"


STOP_WORDS_LIST = "[" + ", ".join(_lit(w) for w in ENGLISH_STOP_WORDS) + "]"


def filtered(text: str = "text") -> str:
    return f"list_filter({tokens(text)}, lambda x: NOT list_contains({STOP_WORDS_LIST}, x))"


def keyed_u(purpose: str, key: str = "review_id") -> str:
    return f"(('0x' || substr(md5('42:{purpose}:' || {key}), 1, 8))::BIGINT / 4294967296.0)"


COMPLETE_REVIEWS = """
SELECT * FROM reviews
WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
  AND stars IS NOT NULL AND NOT isnan(stars) AND useful IS NOT NULL AND funny IS NOT NULL
  AND cool IS NOT NULL AND text IS NOT NULL AND date IS NOT NULL
"""

# Review columns as stored, with the event time as a UTC timestamp without zone.
REVIEW_COLUMNS = (
    "review_id, user_id, business_id, stars, useful, funny, cool, text, "
    "CAST(date AT TIME ZONE 'UTC' AS TIMESTAMP) AS date"
)

BINARY_LABEL = "CAST(CASE WHEN stars IN (1, 1.5, 2, 2.5, 3) THEN 0 ELSE 1 END AS INTEGER)"
TERNARY_LABEL = (
    "CAST(CASE WHEN stars IN (1, 1.5, 2) THEN 0 WHEN stars IN (2.5, 3, 3.5) THEN 1 ELSE 2 END AS INTEGER)"
)

SCORED = f"""
SELECT r.review_id, r.user_id, r.business_id, r.stars, r.date,
       CAST(len(list_filter(regexp_extract_all(lower(r.text), '[a-z]+'),
            lambda t: list_contains(lx.pos, t))) AS BIGINT) AS positive_hits,
       CAST(len(list_filter(regexp_extract_all(lower(r.text), '[a-z]+'),
            lambda t: list_contains(lx.neg, t))) AS BIGINT) AS negative_hits
FROM reviews r,
     (SELECT coalesce(list(term) FILTER (WHERE polarity = 1), []) AS pos,
             coalesce(list(term) FILTER (WHERE polarity = -1), []) AS neg
      FROM sentiment_lexicon) lx
WHERE r.text IS NOT NULL
"""

SCORED_LABELLED = f"""
SELECT *, 1.0 / (1.0 + exp(-(positive_hits - negative_hits))) AS p_positive,
       CASE WHEN 1.0 / (1.0 + exp(-(positive_hits - negative_hits))) >= 0.7 THEN 'positive'
            WHEN 1.0 - 1.0 / (1.0 + exp(-(positive_hits - negative_hits))) >= 0.7 THEN 'negative'
            ELSE 'neutral' END AS sentiment
FROM ({SCORED}) s
"""

SPLIT_ROWS = f"""
SELECT review_id, {BINARY_LABEL} AS label, {filtered()} AS filtered,
       CASE WHEN {keyed_u('split')} < 0.64 THEN 'train'
            WHEN {keyed_u('split')} < 0.8 THEN 'validation' ELSE 'test' END AS split
FROM ({COMPLETE_REVIEWS}) c
"""


def weighted_f1(counts: str, classes: list[int], group: str | None = None) -> str:
    """F1 from a (group, label, prediction, count) relation."""
    terms = []
    for c in classes:
        s = f"sum(CASE WHEN label = {c} THEN count ELSE 0 END)"
        p = f"sum(CASE WHEN prediction = {c} THEN count ELSE 0 END)"
        t = f"sum(CASE WHEN label = {c} AND prediction = {c} THEN count ELSE 0 END)"
        terms.append(f"CASE WHEN {s} > 0 THEN ({s} / sum(count)) * 2.0 * {t} / ({s} + {p}) ELSE 0.0 END")
    select_group = f"{group}, " if group else ""
    group_by = f" GROUP BY {group}" if group else ""
    return (
        f"SELECT {select_group}CAST(sum(count) AS BIGINT) AS rows, CAST({' + '.join(terms)} AS DOUBLE) AS f1 "
        f"FROM ({counts}) cc{group_by}"
    )
