"""Column expressions: labels, text cleaning, keyed draws and the lexicon scorer.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation with no Python worker.
"""
