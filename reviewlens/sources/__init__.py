"""Declared schemas, readers and sinks for the review tables."""

from reviewlens.sources.readers import (
    read_businesses,
    read_lemmas,
    read_lexicon,
    read_reviews,
    read_table,
    table_path,
)
from reviewlens.sources.schemas import (
    BUSINESS_SCHEMA,
    LEMMA_SCHEMA,
    LEXICON_SCHEMA,
    METRICS_SCHEMA,
    REVIEW_SCHEMA,
)
from reviewlens.sources.sinks import read_metrics_csv, write_single_csv, write_table

__all__ = [
    "BUSINESS_SCHEMA",
    "LEMMA_SCHEMA",
    "LEXICON_SCHEMA",
    "METRICS_SCHEMA",
    "REVIEW_SCHEMA",
    "read_businesses",
    "read_lemmas",
    "read_lexicon",
    "read_metrics_csv",
    "read_reviews",
    "read_table",
    "table_path",
    "write_single_csv",
    "write_table",
]
