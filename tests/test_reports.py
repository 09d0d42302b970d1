import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import cleaning, ratings, reports
from reviewlens.sources.schemas import BUSINESS_SCHEMA, REVIEW_SCHEMA


def _businesses(spark, rows):
    full = [
        (bid, name, None, "City", state, None, 0.0, 0.0, 4.0, 1, 1, None, cats, None)
        for bid, name, state, cats in rows
    ]
    return spark.createDataFrame(full, BUSINESS_SCHEMA)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "review_id string, business_id string, sentiment string")


def test_explode_categories_edge_cases(spark):
    biz = _businesses(
        spark,
        [("a", "A", "PA", "Bars, Food"), ("b", "B", "PA", "Bars,Food"), ("c", "C", "PA", ""),
         ("d", "D", "PA", None), ("e", "E", "PA", "A, B, ")],
    )
    got = sorted((r.business_id, r.category) for r in reports.explode_categories(biz).collect())
    assert got == [("a", "Bars"), ("a", "Food"), ("b", "Bars,Food"), ("c", ""), ("e", ""), ("e", "A"), ("e", "B")]


def test_states_kept_as_stored(spark):
    biz = _businesses(spark, [("a", "A", "PA", None), ("b", "B", "pa", None), ("c", "C", "PA ", None), ("d", "D", None, None), ("e", "E", "PA", None)])
    got = [(r.state, r["count"]) for r in reports.businesses_by_state(biz).collect()]
    assert got == [("PA", 2), (None, 1), ("PA ", 1), ("pa", 1)]


def test_pivot_fills_zero_and_sums(spark):
    biz = _businesses(spark, [("a", "A", "PA", None), ("b", "B", "NY", None)])
    scored = _scored(spark, [("r1", "a", "positive"), ("r2", "a", "positive"), ("r3", "b", "negative"), ("r4", None, "neutral"), ("r5", "zz", "neutral")])
    pivot = reports.state_sentiment_pivot(reports.state_sentiment_counts(scored, biz))
    got = {r.state: (r.negative, r.neutral, r.positive) for r in pivot.collect()}
    assert got == {"PA": (0, 0, 2), "NY": (1, 0, 0)}
    direct = reports.state_sentiment_table(scored, biz)
    assert {r.state: (r.negative, r.neutral, r.positive) for r in direct.collect()} == got
    assert sorted(map(tuple, reports.state_sentiment_counts(scored, biz).collect())) == [("NY", "negative", 1), ("PA", "positive", 2)]


def test_duplicated_business_rows_repeat_matches(spark):
    biz = _businesses(spark, [("a", "A", "PA", "X, X"), ("a", "A", "PA", "X, X")])
    scored = _scored(spark, [("r1", "a", "positive")])
    assert reports.join_reviews_businesses(scored, biz).count() == 2
    assert reports.state_sentiment_counts(scored, biz).first()["count"] == 2
    assert reports.top_positive_businesses(scored, biz).count() == 2
    summary = reports.business_sentiment_summary(scored, biz).collect()
    assert [(s.reviews, s.positive, s.positive_share) for s in summary] == [(1, 1, 1.0)]
    cats = reports.category_sentiment_counts(scored, biz).collect()
    assert [(c.category, c["count"]) for c in cats] == [("X", 1)]


def test_top_k_chooses_before_join_with_null_first_ties(spark):
    biz = _businesses(spark, [(f"b{i}", f"N{i}", "PA", None) for i in range(12)])
    rows = [(f"r{i}", None, "positive") for i in range(5)]
    rows += [(f"s{i}", f"b{i % 12}", "positive") for i in range(24)]
    top = reports.top_positive_businesses(_scored(spark, rows), biz).collect()
    assert [t.business_id for t in top][0] == "b0"
    assert len(top) == 9
    assert [t["count"] for t in top] == [2] * 9
    assert [t.business_id for t in top] == sorted(t.business_id for t in top)


def test_top_k_keeps_the_business_scan_parallel(spark):
    biz = _businesses(spark, [("a", "A", "PA", None)]).repartition(6)
    top = reports.top_positive_businesses(_scored(spark, [("r1", "a", "positive")]), biz)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "Coalesce 1" not in plan
    # Read from the top: the sort stands above an exchange, and the join below it.
    assert plan.index("Sort [") < plan.index("Exchange SinglePartition") < plan.index("BroadcastHashJoin")


def test_unknown_businesses_partition_reviews(spark):
    biz = _businesses(spark, [("a", "A", "PA", None)])
    reviews = spark.createDataFrame(
        [("r1", "u", "a", 4.0, 0, 0, 0, "t", None), ("r2", "u", "x", 4.0, 0, 0, 0, "t", None), ("r3", "u", None, 4.0, 0, 0, 0, "t", None)],
        REVIEW_SCHEMA,
    )
    assert [r.review_id for r in reports.reviews_of_unknown_businesses(reviews, biz).collect()] == ["r2"]


def test_validation_reasons_in_order(spark):
    biz = _businesses(spark, [("a", "A", "PA", None), ("a", "A", "PA", None)])
    rows = [
        ("r1", None, None, None),
        ("r2", " \t\n", 4.0, "a"),
        ("r3", "ok", None, "a"),
        ("r4", "ok", 2.2, "a"),
        ("r5", "ok", 4.0, None),
        ("r6", "ok", 4.0, "zz"),
        ("r7", "ok", 4.0, "a"),
        ("r7", "ok", 4.0, "a"),
    ]
    reviews = spark.createDataFrame(
        [(rid, "u", bid, stars, 0, 0, 0, text, None) for rid, text, stars, bid in rows], REVIEW_SCHEMA
    )
    passing, quarantine = cleaning.validate_reviews(reviews, biz)
    got = sorted((r.review_id, r.reason) for r in quarantine.collect())
    assert got == [("r1", "null_text"), ("r2", "blank_text"), ("r3", "null_stars"), ("r4", "off_grid_stars"), ("r5", "null_business"), ("r6", "unknown_business")]
    assert [r.review_id for r in passing.collect()] == ["r7", "r7"]
    assert passing.columns == reviews.columns


def test_drop_incomplete_checks_every_column(spark):
    reviews = spark.createDataFrame(
        [("r1", "u", "a", 4.0, 0, 0, None, "t", None), ("r2", "u", "a", float("nan"), 0, 0, 0, "t", None)], REVIEW_SCHEMA
    ).withColumn("date", F.current_timestamp())
    assert cleaning.drop_incomplete(reviews).count() == 0


def test_preview_ranks(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("c",)], "review_id string")
    got = [(r["rank"], r.review_id) for r in reports.preview(df, 3).collect()]
    assert got == [(1, "a"), (2, "a"), (3, "b")]


@pytest.mark.parametrize("k", [3, 2000])
def test_top_k_per_group_both_strategies(spark, k):
    from reviewlens.operators.ranking import top_k_per_group

    rows = [(g, f"t{i:04d}", (i * 7919) % 101) for g in (0, 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, term string, count int")
    got = top_k_per_group(df, ["g"], [F.desc("count"), F.asc("term")], k, "term").collect()
    for g in (0, 1):
        want = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:k]
        mine = sorted([r for r in got if r.g == g], key=lambda r: r["rank"])
        assert [(r.term, r["count"]) for r in mine] == [(t, c) for _, t, c in want]
        assert [r["rank"] for r in mine] == list(range(1, k + 1))


def test_reports_aggregate_reviews_before_the_business_join(spark):
    biz = _businesses(spark, [("a", "A", "PA", "X"), ("b", "B", "NY", "Y")])
    scored = _scored(spark, [("r1", "a", "positive"), ("r2", "a", "negative"), ("r3", "b", "neutral")])
    for df in (reports.state_sentiment_table(scored, biz), reports.category_sentiment_counts(scored, biz)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        join_at = min(i for i in (plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin")) if i >= 0)
        assert "partial_count" in plan[join_at:]


def test_adjusted_ratings_solve_the_least_squares_problem(spark):
    random = np.random.default_rng(3)
    rows = [(f"b{b}", f"u{u}", float(s)) for b, u, s in zip(random.integers(0, 12, 300) ** 2 % 13, random.integers(0, 20, 300), random.choice([1, 2.5, 4, 5], 300), strict=True)]
    noise = [("b0", "u1", 2.2), ("b0", "u1", None), ("unknown", "u1", 5.0), (None, "u1", 5.0)]
    reviews = spark.createDataFrame(rows + noise, "business_id string, user_id string, stars double")
    ids, users = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    biz = _businesses(spark, [(i, i.upper(), "PA", None) for i in [*ids, ids[0], "b99"]])
    # One equation per rating and one per damped offset, solved at once.
    mean = np.mean([r[2] for r in rows])
    seen = np.zeros((len(rows), len(ids) + len(users)))
    for k, (b, u, _) in enumerate(rows):
        seen[k, ids.index(b)] = seen[k, len(ids) + users.index(u)] = 1
    wanted = np.linalg.solve(seen.T @ seen + 2.0 * np.eye(seen.shape[1]), seen.T @ np.array([r[2] - mean for r in rows]))
    got = {r.business_id: r for r in ratings.adjusted_business_ratings(reviews, biz, 2.0).collect()}
    assert {b: r.adjusted_stars for b, r in got.items()} == pytest.approx({b: mean + wanted[k] for k, b in enumerate(ids)}, abs=1e-9)
    assert all(r.name == b.upper() and r.ratings == sum(x[0] == b for x in rows) for b, r in got.items())
    equal = ratings.adjusted_business_ratings(reviews.where("stars = 2.5"), biz)
    assert {(r.mean_stars, r.adjusted_stars) for r in equal.collect()} == {(2.5, 2.5)}
    assert ratings.adjusted_business_ratings(reviews.limit(0), biz).isEmpty()


def test_complaint_terms_are_counted_per_category_at_once(spark, capsys):
    rows = [("b1", 0, ["cold", "food", "cold"]), ("b1", 1, ["food"]), ("b2", 0, ["cold", "rude"]), ("b2", 1, ["nice"]), ("b3", 0, ["lost"])]
    reviews = spark.createDataFrame(rows, "business_id string, label int, filtered array<string>")
    businesses = spark.createDataFrame([("b1", "Food, Bars, Food"), ("b2", "Food"), ("b3", None)], "business_id string, categories string")
    found = reports.category_complaint_terms(reviews, businesses)
    assert sorted(map(tuple, found.collect())) == [("Bars", 1, "cold", 1.0, 0.0), ("Food", 1, "cold", 1.0, 0.0), ("Food", 2, "rude", 0.5, 0.0)]
    capsys.readouterr()
    found.explain()
    # Counts per business and term would fill a task's memory as reviews grow.
    assert not re.search(r"keys=\[business_id#\d+, term#\d+\]", capsys.readouterr().out)
