"""What reviews say about single aspects of a business, sentence by sentence."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import SENTIMENTS
from reviewlens.functions.lookup import word_lookup
from reviewlens.functions.text import letter_terms
from reviewlens.operators.arrays import explode_array
from reviewlens.operators.scoring import Scorer, score_reviews

DEFAULT_ASPECTS = ("food", "service", "staff", "price", "wait", "room", "parking", "location")
#: A sentence ends at a line feed, and after a full stop, exclamation or question mark before white space.
SENTENCE_END = r"\n|(?<=[.!?])(?=[ \t\r])"


def mentioned_aspects(text: str | Column, aspects: list[str], lemmas: DataFrame) -> Column:
    """The aspects that a text names, each once, by the word itself or by a form of it in ``lemmas``."""
    named = defaultdict(set, {aspect: {aspect} for aspect in aspects})
    for row in lemmas.where(F.col("lemma").isin(list(aspects))).select("word", "lemma").collect():
        named[row.word].add(row.lemma)
    aspects_of = word_lookup({word: " ".join(sorted(found)) for word, found in named.items()})
    words = F.filter(letter_terms(text), lambda term: term.isin(sorted(named)))
    return F.array_distinct(F.flatten(F.transform(words, lambda word: F.split(aspects_of(word), " "))))


def aspect_sentiment(reviews: DataFrame, businesses: DataFrame, lemmas: DataFrame, scorer: Scorer, aspects: list[str] | None = None, threshold: float = 0.7) -> DataFrame:
    """Per known business and aspect: the sentences that mention it and how many are positive, neutral and negative.

    A sentence counts once for each aspect it mentions and is scored as if it
    were a whole review.  Only sentences with an aspect are scored, and only
    counts are shuffled.
    """
    sentences = explode_array(reviews.where(F.col("business_id").isNotNull()), F.split("text", SENTENCE_END, -1), "text", ["business_id"])
    mentions = explode_array(sentences, mentioned_aspects("text", list(aspects or DEFAULT_ASPECTS), lemmas), "aspect", ["business_id", "text"])
    scored = score_reviews(mentions, scorer, threshold, ["business_id", "aspect"])
    counted = scored.groupBy("business_id", "aspect").agg(F.count("*").alias("mentions"), *[F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS])
    names = businesses.select("business_id", "name").dropDuplicates(["business_id"])
    return counted.join(names, "business_id").select("business_id", "name", "aspect", "mentions", "positive", "neutral", "negative")
