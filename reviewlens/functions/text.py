"""Text cleaning and tokenisation of review text, as native Column expressions.

The cleaning the classifiers read is, in order:

1. lower-case the text (Unicode rules);
2. expand English contractions by fixed, ordered, literal replacements with no
   word-boundary check, so ``won't`` becomes ``won not`` and ``o'donnell``
   becomes ``o wouldonnell``; only the ASCII apostrophe matches;
3. replace every run of characters outside ``A-Za-z`` with one space, so
   accented letters, digits, emoji and all white space become separators.

Nothing is trimmed.  Tokens are the non-empty pieces between single spaces.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contraction rules, applied in this order: (pattern, replacement).
CONTRACTION_RULES = [
    ("'d", " would"),
    ("'t", " not"),
    ("'re", " are"),
    ("'s", " is"),
    ("'ll", " will"),
    ("'ve", " have"),
    ("'m", " am"),
]

NON_ALPHA_RUN = "[^A-Za-z]+"
LETTER_RUN = "[a-z]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expand_contractions(
    text: str | Column, rules: list[tuple[str, str]] | None = None
) -> Column:
    """Lower-case, then apply the literal replacement rules in order."""
    out = F.lower(_col(text))
    for pattern, replacement in rules or CONTRACTION_RULES:
        out = F.replace(out, F.lit(pattern), F.lit(replacement))
    return out


def strip_non_alpha(text: str | Column) -> Column:
    """Replace each run of characters outside A-Za-z with one space; NULL stays NULL."""
    return F.regexp_replace(_col(text), NON_ALPHA_RUN, " ")


def clean_text(text: str | Column, rules: list[tuple[str, str]] | None = None) -> Column:
    """The cleaned text the classifiers read (lower case, expanded, letters and single spaces)."""
    return strip_non_alpha(expand_contractions(text, rules))


def clean_text_sql(text_column: str, rules: list[tuple[str, str]] | None = None) -> str:
    """The same cleaning as a SQL expression, for a persistable ``SQLTransformer``."""
    expr = f"lower(`{text_column}`)"
    for pattern, replacement in rules or CONTRACTION_RULES:
        expr = f"replace({expr}, {_sql_literal(pattern)}, {_sql_literal(replacement)})"
    return f"regexp_replace({expr}, '{NON_ALPHA_RUN}', ' ')"


def _sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tokenize(clean: str | Column) -> Column:
    """Split cleaned text into its maximal letter runs, dropping empty pieces.

    Cleaned text holds only a-z and single spaces, so splitting at each space
    (a literal split, no regex) and dropping the empty pieces at the ends gives
    exactly its letter runs.
    """
    return F.array_remove(F.split(_col(clean), " "), "")


def letter_terms(text: str | Column) -> Column:
    """Maximal runs of a-z in the lower-cased raw text (no contraction expansion)."""
    return F.filter(F.split(F.lower(_col(text)), "[^a-z]+"), lambda t: t != "")


# The English stop-word list bundled with Spark's StopWordsRemover (181 words, in its order).
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by", "for",
    "with", "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under",
    "again", "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don",
    "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd",
    "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't", "weren't",
    "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's", "let's",
    "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
)


@lru_cache(maxsize=None)
def english_stop_words() -> tuple[str, ...]:
    """The English stop-word list of Spark's text features (the same words as above)."""
    return ENGLISH_STOP_WORDS


def remove_stop_words(tokens: str | Column, stop_words: list[str] | None = None) -> Column:
    """Drop tokens found, case-insensitively, in the stop-word list; keep order and repeats."""
    words = sorted({w.lower() for w in (stop_words or english_stop_words())})
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))
