"""Dictionary lemmatisation of token arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.lookup import word_lookup


def lemmatize(df: DataFrame, dictionary: DataFrame, tokens_col: str = "filtered", output_col: str = "lemmas") -> DataFrame:
    """Replace each token found in ``dictionary`` (word -> lemma) by its lemma.

    Order and length are kept and unknown tokens pass through unchanged.  The
    dictionary is looked up inside one projection, whatever its length.
    """
    lemma_of = word_lookup({r.word: r.lemma for r in dictionary.select("word", "lemma").dropna().collect()})
    return df.withColumn(output_col, F.transform(tokens_col, lambda token: F.coalesce(lemma_of(token), token)))
