"""The store of reviews under repeated, reordered and split deliveries."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle import compare, duckdb_rows
from reviewlens.operators import cleaning, membership
from reviewlens.plans import ingestion, jobs, tables


@pytest.fixture(params=[500_000, 5], ids=["short lists", "filtered lists"])
def list_limit(request, monkeypatch):
    monkeypatch.setattr(membership, "MAX_BROADCAST_KEYS", request.param)


def contents(spark, store):
    accepted = Counter(map(tuple, ingestion.accepted_reviews(spark, store).collect()))
    return accepted, Counter(map(tuple, ingestion.quarantined_reviews(spark, store).collect()))


def test_deliveries_in_any_parts_and_order_leave_the_same_store(spark, sf0001, tmp_path, list_limit):
    reviews, businesses = tables.raw_reviews(spark, sf0001), tables.businesses(spark, sf0001)
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    ingestion.ingest(reviews, businesses, whole)
    accepted, held = contents(spark, whole)
    assert compare(ingestion.accepted_reviews(spark, whole), sf0001, ingestion.ACCEPTED_REVIEWS_SQL)[0]
    assert held == Counter(set(duckdb_rows(sf0001, jobs.VALIDATION_QUARANTINE_SQL)[1]))

    ingestion.ingest(reviews, businesses, whole)
    assert contents(spark, whole) == (accepted, held)
    third = F.pmod(F.xxhash64("text"), F.lit(3))
    for part in (2, 0, 0, 1):
        ingestion.ingest(reviews.where(third == part), businesses, parts)
    assert contents(spark, parts) == (accepted, held)


def test_a_quarantined_review_is_released_once_its_business_is_known(spark, sf0001, tmp_path):
    reviews, businesses, store = tables.raw_reviews(spark, sf0001), tables.businesses(spark, sf0001), str(tmp_path / "store")
    first = businesses.where("business_id < 'M'")
    ingestion.ingest(reviews, first, store)
    before, held_before = contents(spark, store)
    ingestion.ingest(reviews, businesses, store)
    after, held = contents(spark, store)
    assert before < after and held < held_before
    ingestion.ingest(reviews, first, store)  # a review once accepted stays
    assert contents(spark, store) == (after, held)
    ids = [row[0] for row in [*after.elements(), *held.elements()]]
    assert sorted(ids) == sorted({r.review_id for r in reviews.select("review_id").collect()})


def test_rows_are_split_exactly_whatever_the_filter_lets_pass(spark, monkeypatch):
    rows = [(k % 700 if k % 9 else None, f"row {k}") for k in range(2000)]
    df = spark.createDataFrame(rows, "id long, words string").repartition(5)
    keys = spark.createDataFrame([(k,) for k in [*range(0, 900, 7), 7, None]], "id long")
    expected = Counter(r for r in rows if r[0] is None or r[0] % 7), Counter(r for r in rows if r[0] is not None and r[0] % 7 == 0)
    for limit, words in ((500_000, 1024), (5, 1024), (5, 1)):  # a filter of a single word lets nearly everything pass
        monkeypatch.setattr(membership, "MAX_BROADCAST_KEYS", limit)
        monkeypatch.setattr(membership, "BLOCK_WORDS", words)
        monkeypatch.setattr(membership, "MAX_BLOCKS", words)
        got = tuple(Counter(map(tuple, part.collect())) for part in membership.split_by_keys(df, keys, "id"))
        assert got == expected


def test_long_lists_of_unknown_businesses_give_the_same_quarantine(spark, sf0001, monkeypatch):
    reviews, some = tables.raw_reviews(spark, sf0001), tables.businesses(spark, sf0001).where("business_id < 'M'")
    found = []
    for limit in (500_000, 5):
        monkeypatch.setattr(membership, "MAX_BROADCAST_KEYS", limit)
        passing, quarantine = cleaning.validate_reviews(reviews, some)
        found.append([Counter(r.review_id for r in passing.select("review_id").collect()), Counter(map(tuple, quarantine.select("review_id", "reason").collect()))])
    assert found[0] == found[1]
    assert len({r.business_id for r in quarantine.where("reason = 'unknown_business'").collect()}) > 5
