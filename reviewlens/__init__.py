"""reviewlens: sentiment analytics over customer reviews, built on Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``reviewlens.sources``   declared schemas, readers and single-file sinks
* ``reviewlens.functions`` Column expressions: labels, text cleaning, keyed draws,
  the lexicon scorer
* ``reviewlens.operators`` table operators: cleaning, sampling, features,
  reports, evaluation, training and approximate statistics
* ``reviewlens.plans``     end-to-end jobs and the runnable reports that read a
  folder of tables
* ``reviewlens.streaming`` Structured Streaming versions of the scoring reports
"""

__version__ = "0.1.0"
