"""Operators built from DataFrame functions, against plain Python on small rows."""

import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from reviewlens.llm import quality_divergence, term_fingerprints

SPACE = r"[^\x20\x09-\x0D]+"
TEXTS = [
    None, "", " \t\n", "one", "a b c a b c", "a a a a a", "x\ny\nx\n\n \n", "  lead and trail \r\n", "#|<tag>| 100% $5 & more*",
    "ÄÖ ß stays joined \x1c kept", "the of and " * 80, "der die und " * 3, "word " * 3000,
]


def expected(text):
    text = text or ""
    words = re.findall(SPACE, text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(SPACE, line)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_text_statistics_match_plain_python(spark):
    rows = [(i, text, "en" if i % 2 else None, "clash") for i, text in enumerate(TEXTS)] + [(None, "a b", "xx", None), (1, "", "en", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, words string")
    judged = quality_divergence.judge_documents(df)
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged.collect())
    assert got == Counter((i, *expected(text)) for i, text, *_ in rows)
    assert judged.where("base_failed AND kept").isEmpty()
    assert quality_divergence.judge_documents(df.limit(0)).isEmpty()


def test_strange_texts_are_rejected_and_ordinary_ones_kept(spark):
    # Made-up sentences for the test.
    random = Random(1)
    common = ["the", "of", "and", "to", "in", "a"]
    good = [" ".join(random.choice(common) if random.random() < 0.4 else f"word{random.randrange(300)}" for _ in range(250)) + "." for _ in range(12)]
    bad = good[0].upper(), " | ".join(f"c{k}#{k}" for k in range(200))
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*good, *bad])], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality_divergence.judge_documents(df).where("kept").collect()} == set(range(12))


def test_fingerprints_tell_edited_texts_from_others(spark):
    texts = [" ".join(f"term{(i * 37 + k * k) % 400}" for k in range(120)) for i in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100, texts[0]), (101, None), (102, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = term_fingerprints.fit_lexicon(df)
    assert lexicon and term_fingerprints.fit_lexicon(df.limit(0)) == []
    mark = term_fingerprints.fingerprint
    cut = F.concat(F.expr("substring(text, 1, length(text) - 100)"), F.lit(" something else entirely"))
    near = df.select("doc_id", mark(F.col("text"), lexicon).alias("a"), mark(cut, lexicon).alias("b"), mark(F.lit("other words here"), lexicon).alias("c"))
    got = {r.doc_id: r for r in near.select("*", term_fingerprints.likeness(F.col("a"), F.col("b")).alias("ab"), term_fingerprints.likeness(F.col("a"), F.col("c")).alias("ac")).collect()}
    assert got[0].a == got[100].a and got[101].a == got[102].a
    assert all(0.3 < got[i].ab <= 1 and got[i].ac < 0.1 for i in range(40))


def test_next_rows_follow_the_ids(spark):
    for ids in ([5], [9, 1], list(range(0, 3000, 7)) + [10**12, -4], []):
        df = spark.createDataFrame([(i, f"v{i}") for i in ids], "doc_id long, value string")
        got = {r.doc_id: r.next_value for r in term_fingerprints.with_next(df, "doc_id", ["value"], rows_per_range=50).collect()}
        ordered = sorted(ids, reverse=True)
        assert got == {a: f"v{b}" for a, b in zip(ordered, ordered[1:] + ordered[:1], strict=True)}
