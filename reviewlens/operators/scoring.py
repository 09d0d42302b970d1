"""Sentiment scoring of review text.

A *scorer* is a function from a DataFrame with a ``text`` column to the same
DataFrame with a ``p_positive`` column in [0, 1].  The batch job takes any
scorer; three are provided:

* :func:`lexicon_scorer`, the default: counts positive and negative lexicon
  words in the text, entirely as native expressions;
* :func:`svm_scorer`, a fitted MLlib pipeline whose margin is squashed to a
  probability;
* :func:`batch_model_scorer`, any externally supplied model called on Arrow
  batches through ``predict_batch_udf``.

:func:`score_reviews` applies a scorer and the confidence threshold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from reviewlens.functions.labels import sentiment_from_probability
from reviewlens.functions.lookup import word_lookup
from reviewlens.functions.text import clean_text, letter_terms, remove_stop_words, tokenize

Scorer = Callable[[DataFrame], DataFrame]

def _sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def lexicon_hits(df: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``positive_hits`` and ``negative_hits``: lexicon word occurrences in the text.

    Terms are the maximal runs of a-z in the lower-cased text, repeats counted.
    The lexicon is part of the scorer and is looked up inside one projection,
    whatever its length, so scoring needs no shuffle and works on streams.
    """
    polarity = {r.term: str(r.polarity) for r in lexicon.select("term", "polarity").dropna().collect()}
    found = F.transform(letter_terms(text_col), word_lookup(polarity))

    def count(value: str) -> Column:
        return F.size(F.filter("_polarities", lambda p: p == value)).cast("bigint")

    return (
        df.withColumn("_polarities", found)
        .withColumns({"positive_hits": count("1"), "negative_hits": count("-1")})
        .drop("_polarities")
    )


def score_sentiment_lexicon(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Reviews with non-NULL text plus hit counts and ``p_positive = sigmoid(pos - neg)``."""
    scored = lexicon_hits(reviews.where(F.col("text").isNotNull()), lexicon, "text")
    return scored.withColumn(
        "p_positive", _sigmoid(F.col("positive_hits") - F.col("negative_hits"))
    )


def lexicon_scorer(lexicon: DataFrame) -> Scorer:
    """The default scorer: the lexicon hit difference through a logistic curve."""

    def scorer(df: DataFrame) -> DataFrame:
        return score_sentiment_lexicon(df, lexicon).drop("positive_hits", "negative_hits")

    return scorer


def svm_scorer(model, text_col: str = "text") -> Scorer:
    """Score with a fitted text-to-prediction pipeline whose last stage is a linear SVM.

    ``p_positive`` is the logistic of the SVM margin, so a margin above 0 (the
    SVM's own positive prediction) is a probability above one half.
    """

    def scorer(df: DataFrame) -> DataFrame:
        out = model.transform(df)
        margin = F.get(_vector_values(F.col("rawPrediction")), 1)
        extra = [c for c in out.columns if c not in df.columns]
        return out.withColumn("p_positive", _sigmoid(margin)).drop(*extra)

    return scorer


def _vector_values(vector: Column) -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(vector)


def batch_model_scorer(
    make_predict_fn,
    input_col: str = "embedding",
    embed: Callable[[DataFrame], DataFrame] | None = None,
    batch_size: int = 1024,
    dimension: int = 512,
) -> Scorer:
    """Score with an external model on Arrow batches (``predict_batch_udf``).

    ``make_predict_fn`` is called once per Python worker and returns a function
    from a NumPy batch of ``input_col`` values to a batch of probabilities.
    ``embed`` adds ``input_col`` first (by default :func:`embed_documents`), a
    float array of length ``dimension``.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import DoubleType

    predict = predict_batch_udf(
        make_predict_fn,
        return_type=DoubleType(),
        batch_size=batch_size,
        input_tensor_shapes=[[dimension]],
    )
    embed = embed or (lambda d: embed_documents(d, output_col=input_col, dimension=dimension))

    def scorer(df: DataFrame) -> DataFrame:
        embedded = embed(df)
        return embedded.withColumn("p_positive", predict(F.col(input_col))).drop(input_col)

    return scorer


def score_reviews(
    reviews: DataFrame,
    scorer: Scorer,
    threshold: float = 0.7,
    columns: list[str] | None = None,
) -> DataFrame:
    """Label every review with non-NULL text positive, neutral or negative.

    NULL text is dropped before scoring, so no scorer ever sees it.  The output
    carries ``columns`` (default review_id, business_id, stars), ``p_positive``
    and ``sentiment``.
    """
    keep = columns or ["review_id", "business_id", "stars"]
    needed = list(dict.fromkeys([*keep, "text"]))
    scored = scorer(reviews.where(F.col("text").isNotNull()).select(*needed))
    return scored.select(
        *keep, "p_positive", sentiment_from_probability("p_positive", threshold).alias("sentiment")
    )


def assemble_documents(reviews: DataFrame, text_col: str = "text") -> DataFrame:
    """Wrap each non-NULL raw text as one document span ``[0, length - 1]``."""
    text = F.col(text_col)
    return reviews.where(text.isNotNull()).select(
        "review_id",
        text.alias("document"),
        F.lit(0).alias("begin"),
        (F.char_length(text) - 1).cast("int").alias("end"),
    )


def embed_documents(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "embedding",
    dimension: int = 512,
    make_encoder: Callable[[], Callable] | None = None,
) -> DataFrame:
    """Embed each text as a fixed-length float vector.

    ``make_encoder`` supplies a sentence encoder: called once per worker, it
    returns a function from a NumPy array of texts to a matrix with
    ``dimension`` columns, which then runs on batches of texts.

    Without one, the offline encoder gives L2-normalised vectors: the cleaned, stop-word-filtered tokens are
    hashed into ``dimension`` buckets and the count vector is normalised, all
    in the JVM.  Rows whose text has no tokens get the zero vector.
    """
    if make_encoder is not None:
        from pyspark.ml.functions import predict_batch_udf

        encode = predict_batch_udf(make_encoder, return_type=ArrayType(FloatType()), batch_size=256)
        return df.withColumn(output_col, encode(F.col(text_col)))

    from pyspark.ml.feature import HashingTF, Normalizer
    from pyspark.ml.functions import vector_to_array

    tokens = df.withColumn("_emb_tokens", remove_stop_words(tokenize(clean_text(text_col))))
    tf = HashingTF(inputCol="_emb_tokens", outputCol="_emb_tf", numFeatures=dimension)
    norm = Normalizer(inputCol="_emb_tf", outputCol="_emb_norm", p=2.0)
    out = norm.transform(tf.transform(tokens))
    return out.withColumn(
        output_col, vector_to_array("_emb_norm", "float32").cast(ArrayType(FloatType()))
    ).drop("_emb_tokens", "_emb_tf", "_emb_norm")
