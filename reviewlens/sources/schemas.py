"""Declared schemas of the input and output tables.

Every reader passes one of these, so a scan never infers types and a file
with a missing or extra column fails or pads the same way every time.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", StringType()),
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("stars", DoubleType()),
        StructField("useful", LongType()),
        StructField("funny", LongType()),
        StructField("cool", LongType()),
        StructField("text", StringType()),
        StructField("date", TimestampType()),
    ]
)

ATTRIBUTES_TYPE = StructType(
    [
        StructField("price_range", StringType()),
        StructField("wifi", StringType()),
        StructField("outdoor_seating", StringType()),
        StructField("accepts_credit_cards", StringType()),
    ]
)

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

HOURS_TYPE = StructType([StructField(day, StringType()) for day in WEEKDAYS])

BUSINESS_SCHEMA = StructType(
    [
        StructField("business_id", StringType()),
        StructField("name", StringType()),
        StructField("address", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("postal_code", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("stars", DoubleType()),
        StructField("review_count", LongType()),
        StructField("is_open", LongType()),
        StructField("attributes", ATTRIBUTES_TYPE),
        StructField("categories", StringType()),
        StructField("hours", HOURS_TYPE),
    ]
)

LEXICON_SCHEMA = StructType(
    [StructField("term", StringType()), StructField("polarity", IntegerType())]
)

LEMMA_SCHEMA = StructType([StructField("word", StringType()), StructField("lemma", StringType())])

METRICS_SCHEMA = StructType([StructField("metric", StringType()), StructField("value", DoubleType())])
