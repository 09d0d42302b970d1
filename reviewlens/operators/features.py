"""Term features: vocabulary, count vectors, hashed term frequencies and IDF.

Vectors are MLlib sparse vectors, produced by MLlib's own transformers so that
training and the long-form views agree bucket for bucket.  The long-form views
(``review_id, index, value`` rows) unpack a sparse vector's stored entries in
the JVM and never materialise the dense vector.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import CountVectorizerModel, HashingTF, IDF
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.arrays import explode_array

NUM_HASH_FEATURES = 10_000
DEFAULT_VOCABULARY_SIZE = 10_000

def term_counts(tokens: DataFrame, tokens_col: str = "filtered") -> DataFrame:
    """Total occurrences of each term across all rows (partial aggregation per task)."""
    return explode_array(tokens, tokens_col, "term").groupBy("term").count()


def fit_vocabulary(
    tokens: DataFrame, size: int = DEFAULT_VOCABULARY_SIZE, tokens_col: str = "filtered"
) -> DataFrame:
    """The ``size`` most frequent terms, ties by term, numbered from 0.

    Counting is a partially aggregated shuffle of (term, count) pairs; the top
    ``size`` is a per-task top-k merged into at most ``size`` rows, and only
    those are numbered.
    """
    top = term_counts(tokens, tokens_col).orderBy(F.desc("count"), F.asc("term")).limit(size)
    index = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("term"))) - 1
    return top.select(index.cast("int").alias("index"), "term", F.col("count").cast("bigint"))


class _VocabularyParams(HasInputCol, HasOutputCol):
    vocabSize = Param(
        Params._dummy(), "vocabSize", "number of most frequent terms kept", TypeConverters.toInt
    )


class TopTermsVectorizer(Estimator, _VocabularyParams):
    """Estimator version of :func:`fit_vocabulary`, usable inside a cross-validated pipeline.

    Fitting learns the vocabulary on the rows it is given (so each fold learns
    its own), and returns MLlib's ``CountVectorizerModel`` over that vocabulary.
    """

    def __init__(self, inputCol: str = "filtered", outputCol: str = "features", vocabSize: int = DEFAULT_VOCABULARY_SIZE):
        super().__init__()
        self._setDefault(vocabSize=DEFAULT_VOCABULARY_SIZE)
        self._set(inputCol=inputCol, outputCol=outputCol, vocabSize=vocabSize)

    def _fit(self, dataset: DataFrame) -> Model:
        size = self.getOrDefault(self.vocabSize)
        vocab = fit_vocabulary(dataset, size, self.getInputCol()).orderBy("index").collect()
        terms = [r.term for r in vocab] or [""]
        return CountVectorizerModel.from_vocabulary(
            terms, inputCol=self.getInputCol(), outputCol=self.getOutputCol()
        )


def count_vectorizer_model(vocabulary: DataFrame, input_col: str = "filtered", output_col: str = "features") -> CountVectorizerModel:
    """A count-vector model over a fitted vocabulary table (bounded by its size parameter)."""
    terms = [r.term for r in vocabulary.orderBy("index").collect()]
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col)


def hashing_tf(input_col: str = "filtered", output_col: str = "tf", num_features: int = NUM_HASH_FEATURES) -> HashingTF:
    """Term counts hashed into ``num_features`` buckets (MurmurHash3 x86 32, seed 42)."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def idf(input_col: str = "tf", output_col: str = "features") -> IDF:
    """Inverse document frequency ``ln((N + 1) / (df + 1))``, unnormalised."""
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=0)


def vector_entries(df: DataFrame, vector_col: str, index_name: str, value_name: str, keep: list[str]) -> DataFrame:
    """Long form of a vector column: one row per stored entry (explicit zeros kept).

    Sparse vectors give their stored entries; dense vectors give every entry.
    """
    parsed = F.unwrap_udt(vector_col)
    indices = F.coalesce(parsed["indices"], F.sequence(F.lit(0), parsed["size"] - 1))
    entries = F.arrays_zip(indices.alias("i"), parsed["values"].alias("x"))
    return explode_array(df, entries, "_e", keep).select(
        *keep,
        F.col("_e.i").cast("int").alias(index_name),
        F.col("_e.x").cast("double").alias(value_name),
    )


def idf_table(spark: SparkSession, model) -> DataFrame:
    """One row per bucket of a fitted IDF model: bucket, doc_freq and idf.

    The model already lives on the driver and has one weight per bucket, so
    this table is bounded by the number of buckets, not by the data.
    """
    weights = model.idf.toArray().tolist()
    doc_freq = list(model.docFreq)
    rows = [(i, int(doc_freq[i]), float(weights[i])) for i in range(len(weights))]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")
