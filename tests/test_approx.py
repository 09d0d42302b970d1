from oracle import duckdb_rows
from reviewlens.plans import jobs, text_prep
from reviewlens.plans.sql_common import COMPLETE_REVIEWS, filtered


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {r.metric: r.value for r in text_prep.approx_distinct_businesses(spark, sf001).collect()}
    _, exact_rows = duckdb_rows(sf001, jobs.PROFILE_METRICS_SQL)
    exact = dict(exact_rows)
    for metric in ("distinct_business_ids_in_reviews", "distinct_business_ids_in_businesses"):
        assert abs(approx[metric] - exact[metric]) <= 0.05 * exact[metric]


def test_approx_top_terms_bounds(spark, sf001):
    got = {r.term: r["count"] for r in text_prep.approx_top_terms(spark, sf001).collect()}
    assert len(got) <= 100
    _, exact_rows = duckdb_rows(
        sf001,
        f"SELECT term, count(*) AS n FROM (SELECT unnest({filtered()}) AS term FROM ({COMPLETE_REVIEWS}) c) t "
        "GROUP BY term ORDER BY n DESC, term",
    )
    exact = dict(exact_rows)
    for term, _ in exact_rows[:20]:
        assert term in got
    for term, count in got.items():
        assert abs(count - exact[term]) <= 0.01 * exact[term]


def test_frequent_terms_of_a_large_vocabulary_stay_within_the_error(spark, monkeypatch):
    from reviewlens.operators import approx

    monkeypatch.setattr(approx, "TRACKED_TERMS", 3_000)
    monkeypatch.setattr(approx, "SKETCH_ERROR", 3.5 / 4096)
    # Thirty frequent terms among 200,000 that occur once.
    rows = spark.range(200_000, numPartitions=8).selectExpr("array(concat('rare', id), concat('often', cast(sqrt(id % 900) as int))) AS filtered")
    exact = {f"often{k}": 0 for k in range(30)}
    for k in range(200_000):
        exact[f"often{int((k % 900) ** 0.5)}"] += 1
    found = {r.term: r["count"] for r in approx.frequent_terms(rows, k=50, max_error=0.1).collect()}
    assert found and all(abs(count - exact[term]) <= 0.1 * exact[term] for term, count in found.items())
    assert {term for term, n in exact.items() if n > 5_000} <= set(found)
    assert approx.frequent_terms(rows.limit(0)).isEmpty()
