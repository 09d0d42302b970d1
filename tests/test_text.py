import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlens.functions import text


def _clean(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    return [r[0] for r in df.select(text.clean_text("text")).collect()]


CASES = [
    ("I won't go, it's BAD!!", "i won not go it is bad "),
    ("Joe's café: 5/5", "joe is caf "),
    ("I can’t", "i can t"),
    ("O'Donnell 'tasty'", "o wouldonnell notasty "),
    ("not good", "not good"),
    ("  123  ", " "),
    ("", ""),
    ("tab\there\nnew line", "tab here new line"),
]


def test_clean_text_examples(spark):
    assert _clean(spark, [c for c, _ in CASES]) == [want for _, want in CASES]


def test_clean_keeps_null(spark):
    assert _clean(spark, [None]) == [None]


def test_expand_contractions_only_ascii_apostrophe(spark):
    df = spark.createDataFrame([("I won't",), ("O'Donnell",), ("don’t",)], "text string")
    got = [r[0] for r in df.select(text.expand_contractions("text")).collect()]
    assert got == ["i won not", "o wouldonnell", "don’t"]


def test_tokens_and_stop_words(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "text string")
    out = df.select(text.remove_stop_words(text.tokenize(text.clean_text("text"))).alias("f")).collect()
    assert [r.f for r in out] == [
        ["won", "go", "bad"],
        ["joe", "caf"],
        [],
        ["o", "wouldonnell", "notasty"],
        ["good"],
        [],
        [],
        ["tab", "new", "line"],
    ]


def test_stop_words_match_engine_list(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert list(text.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(text.ENGLISH_STOP_WORDS) == 181


def test_clean_sql_matches_column_expression(spark):
    values = [c for c, _ in CASES] + ["Y'all'd've", "it''s", "ÉCOLE d'été", "🙂 emoji 'm"]
    df = spark.createDataFrame([(v,) for v in values], "text string")
    by_sql = df.select(F.expr(text.clean_text_sql("text"))).collect()
    by_col = df.select(text.clean_text("text")).collect()
    assert [r[0] for r in by_sql] == [r[0] for r in by_col]


def _python_clean(s: str) -> str:
    s = s.lower()
    for pattern, replacement in text.CONTRACTION_RULES:
        s = s.replace(pattern, replacement)
    return re.sub("[^A-Za-z]+", " ", s)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aAzZ' \t\n1!éß’-dtsmlrv")), max_size=30), min_size=50, max_size=50))
def test_clean_matches_python_re(spark, values):
    assert _clean(spark, values) == [_python_clean(v) for v in values]


def test_clean_laws(spark):
    values = [c for c, _ in CASES]
    cleaned = _clean(spark, values)
    for c in cleaned:
        assert re.fullmatch("[a-z ]*", c)
        assert "  " not in c
    assert _clean(spark, cleaned) == cleaned


def test_cleaning_plan_has_no_python(spark):
    df = spark.createDataFrame([("a",)], "text string")
    plan = df.select(text.remove_stop_words(text.tokenize(text.clean_text("text"))))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("extra", [0, 150_000])
def test_lemmatize_with_dictionaries_of_any_length(spark, extra):
    from reviewlens.operators.lemmas import lemmatize

    entries = [("running", "run"), ("ran", "run"), ("Running", "RUN")] + [(f"w{i}", f"l{i}") for i in range(extra)]
    dictionary = spark.createDataFrame(entries, "word string, lemma string")
    rows = [(0, ["Running", "ran", "x"]), (1, []), (2, None)] + [(i, [f"w{i}", "ran"]) for i in range(3, 200)]
    df = spark.createDataFrame(rows, "id int, filtered array<string>").repartition(5)
    got = {r.id: r.lemmas for r in lemmatize(df, dictionary).collect()}
    known = dict(entries)
    assert got == {i: tokens and [known.get(t, t) for t in tokens] for i, tokens in rows}
