import math

import pytest

from reviewlens.functions.labels import binary_label, encode_sentiment, sentiment_from_probability, ternary_label
from reviewlens.operators import scoring


def test_labels(spark):
    stars = [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0, None, 0.0, 2.2, 6.0, -1.0]
    df = spark.createDataFrame([(s,) for s in stars], "stars double")
    rows = df.select(
        binary_label("stars").alias("b"),
        ternary_label("stars").alias("t"),
        binary_label("stars", strict=True).alias("bs"),
        ternary_label("stars", strict=True).alias("ts"),
    ).collect()
    assert [r.b for r in rows] == [0, 0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 1, 1, 1]
    assert [r.t for r in rows] == [0, 0, 0, 1, 1, 1, 2, 2, 2, 2, 2, 2, 2, 2]
    assert [r.bs for r in rows][9:] == [None] * 5
    assert [r.ts for r in rows][9:] == [None] * 5


def test_threshold_and_encoding(spark):
    df = spark.createDataFrame([(0.9,), (0.7,), (0.5,), (0.1,), (0.3,)], "p double")
    rows = df.select(sentiment_from_probability("p").alias("s")).collect()
    assert [r.s for r in rows] == ["positive", "positive", "neutral", "negative", "negative"]
    codes = spark.createDataFrame([("negative",), ("neutral",), ("positive",), (None,)], "s string")
    assert [r[0] for r in codes.select(encode_sentiment("s")).collect()] == [0, 1, 2, 2]


@pytest.fixture
def lexicon(spark):
    return spark.createDataFrame(
        [("great", 1), ("loved", 1), ("rude", -1), ("awful", -1)], "term string, polarity int"
    )


def _reviews(spark, texts):
    return spark.createDataFrame(
        [(f"r{i}", "b", 4.0, t) for i, t in enumerate(texts)],
        "review_id string, business_id string, stars double, text string",
    )


TEXTS = ["GREAT food, not great!", "rude and AWFUL", "", "don't", None, "great rude", "loved"]


def test_lexicon_hits(spark, lexicon):
    out = scoring.score_sentiment_lexicon(_reviews(spark, TEXTS), lexicon).orderBy("review_id").collect()
    assert [(r.positive_hits, r.negative_hits) for r in out] == [(2, 0), (0, 2), (0, 0), (0, 0), (1, 1), (1, 0)]
    assert out[0].p_positive == pytest.approx(1 / (1 + math.exp(-2)))
    assert out[4].p_positive == 0.5


def test_long_lexicon_scores_every_review_by_its_own_words(spark):
    size = 150_000

    def word(i):
        return "w" + "".join(chr(97 + i // 26**k % 26) for k in range(4))

    terms = spark.range(size).collect()
    lexicon = spark.createDataFrame([(word(t.id), 1 if t.id % 3 else -1) for t in terms], "term string, polarity int")
    texts = [" ".join(word(i * 7919 % 200_000 + k) for k in range(i % 5)) for i in range(300)]
    scored = scoring.score_sentiment_lexicon(_reviews(spark, texts).repartition(7), lexicon).repartition(5)
    for row in scored.collect():
        numbers = [int(row.review_id[1:]) * 7919 % 200_000 + k for k in range(int(row.review_id[1:]) % 5)]
        known = [n for n in numbers if n < size]
        assert (row.positive_hits, row.negative_hits) == (sum(n % 3 > 0 for n in known), sum(n % 3 == 0 for n in known))


def test_supplied_encoder_runs_on_batches(spark):
    def make_encoder():
        import numpy as np

        return lambda texts: np.array([[len(t), t.count("e")] for t in texts], np.float32)

    out = scoring.embed_documents(_reviews(spark, ["tee", "no"]), dimension=2, make_encoder=make_encoder)
    assert sorted(r.embedding for r in out.collect()) == [[2.0, 0.0], [3.0, 2.0]]


def test_score_reviews_drops_null_text_and_labels(spark, lexicon):
    scored = scoring.score_reviews(_reviews(spark, TEXTS), scoring.lexicon_scorer(lexicon))
    got = {r.review_id: r.sentiment for r in scored.collect()}
    assert got == {"r0": "positive", "r1": "negative", "r2": "neutral", "r3": "neutral", "r5": "neutral", "r6": "positive"}


def test_scoring_plan_is_native(spark, lexicon):
    scored = scoring.score_reviews(_reviews(spark, TEXTS), scoring.lexicon_scorer(lexicon))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_assemble_documents(spark):
    docs = scoring.assemble_documents(_reviews(spark, ["abc", "", None, "héllo 🙂"])).orderBy("review_id").collect()
    assert [(d.document, d.begin, d.end) for d in docs] == [("abc", 0, 2), ("", 0, -1), ("héllo 🙂", 0, 6)]


def test_embedding_is_normalised(spark):
    emb = scoring.embed_documents(_reviews(spark, ["great food great", ""]), dimension=16).orderBy("review_id").collect()
    assert len(emb[0].embedding) == 16
    assert sum(x * x for x in emb[0].embedding) == pytest.approx(1.0, rel=1e-5)
    assert sum(abs(x) for x in emb[1].embedding) == 0.0


def test_batch_model_scorer_runs_a_numpy_model(spark):
    import numpy as np

    def make_predict_fn():
        def predict(batch):
            x = np.asarray(batch, dtype=np.float64)
            return 1.0 / (1.0 + np.exp(-x.sum(axis=1)))

        return predict

    scorer = scoring.batch_model_scorer(make_predict_fn, dimension=8)
    out = scoring.score_reviews(_reviews(spark, ["great food", ""]), scorer).orderBy("review_id").collect()
    assert out[0].p_positive > 0.5 and out[1].p_positive == pytest.approx(0.5)
    assert out[1].sentiment == "neutral"
