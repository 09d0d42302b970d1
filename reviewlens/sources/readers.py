"""Readers for the review tables, always with a declared schema.

Parquet is the default format; JSON Lines, the review site's export format, is
accepted too.  The format comes from the ``fmt`` argument or the
path's extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlens.sources.schemas import (
    BUSINESS_SCHEMA,
    LEMMA_SCHEMA,
    LEXICON_SCHEMA,
    REVIEW_SCHEMA,
)

_EXTENSIONS = {
    ".parquet": "parquet",
    ".json": "json",
    ".jsonl": "json",
    ".ndjson": "json",
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder that holds one Parquet file or folder per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lowered = path.lower().rstrip("/")
    for ext, name in _EXTENSIONS.items():
        if lowered.endswith(ext):
            return name
    return "parquet"


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str | None = None) -> DataFrame:
    """Read ``path`` with ``schema``; nothing is inferred, filtered or de-duplicated."""
    fmt = _format_of(path, fmt)
    reader = spark.read.schema(schema)
    if fmt == "json":
        # The export writes one record per line; keep malformed lines as NULLs
        # rather than failing the whole scan.
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(path)


def read_reviews(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw review records, every delivered row once per occurrence."""
    return read_table(spark, path, REVIEW_SCHEMA, fmt)


def read_businesses(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw business records, every delivered row once per occurrence."""
    return read_table(spark, path, BUSINESS_SCHEMA, fmt)


def read_lexicon(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The sentiment word list: ``term`` and ``polarity`` (1 positive, -1 negative)."""
    return read_table(spark, path, LEXICON_SCHEMA, fmt)


def read_lemmas(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The lemma dictionary: inflected ``word`` and its base form ``lemma``."""
    return read_table(spark, path, LEMMA_SCHEMA, fmt)
