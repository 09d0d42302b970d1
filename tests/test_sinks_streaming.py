import os
import shutil

import pyarrow.parquet as pq
import pytest

from reviewlens.operators import reports, scoring
from reviewlens.sources import read_metrics_csv, read_reviews, table_path, write_single_csv
from reviewlens.sources.sinks import data_files
from reviewlens.streaming import queries


def test_single_csv_round_trip_and_refusal(spark, tmp_path):
    metrics = spark.createDataFrame([("f1_score", 0.5), ("other", 1.25)], "metric string, value double")
    path = str(tmp_path / "metrics")
    write_single_csv(metrics.repartition(3), path)
    assert len(data_files(spark, path)) == 1
    with open(os.path.join(path, data_files(spark, path)[0])) as f:
        assert f.readline().strip() == "metric,value"
    assert sorted(read_metrics_csv(spark, path).collect()) == sorted(metrics.collect())
    with pytest.raises(Exception):
        write_single_csv(metrics, path)
    assert len(data_files(spark, path)) == 1


def test_reader_reads_json_lines(spark, tmp_path):
    path = tmp_path / "reviews.json"
    path.write_text('{"review_id": "r1", "stars": 4, "text": "ok", "extra": 1}\n{"review_id": "r2"}\n')
    df = read_reviews(spark, str(path))
    assert df.count() == 2
    assert df.schema["stars"].dataType.simpleString() == "double"


@pytest.fixture
def arriving(spark, sf0001, tmp_path):
    """The smallest reviews table cut into four files that arrive one after another."""
    table = pq.read_table(table_path(sf0001, "reviews"))
    n = table.num_rows
    parts = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    staging = tmp_path / "staging"
    staging.mkdir()
    for i, part in enumerate(parts):
        pq.write_table(part, staging / f"part-{i}.parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def deliver(i):
        shutil.copy(staging / f"part-{i}.parquet", inbox / f"part-{i}.parquet")

    return str(inbox), deliver


def test_stream_scoring_exactly_once_across_restart(spark, sf0001, arriving, tmp_path):
    inbox, deliver = arriving
    lexicon = spark.read.parquet(table_path(sf0001, "sentiment_lexicon"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    deliver(0)
    deliver(1)
    queries.start_scoring(queries.review_stream(spark, inbox, 1), lexicon, out, ck).awaitTermination()
    deliver(2)
    deliver(3)
    queries.start_scoring(queries.review_stream(spark, inbox, 1), lexicon, out, ck).awaitTermination()
    queries.start_scoring(queries.review_stream(spark, inbox, 1), lexicon, out, ck).awaitTermination()
    batch = scoring.score_reviews(
        read_reviews(spark, table_path(sf0001, "reviews")), scoring.lexicon_scorer(lexicon)
    )
    assert sorted(spark.read.parquet(out).collect()) == sorted(batch.collect())


def test_stream_state_counts_survive_restart(spark, sf0001, arriving, tmp_path):
    inbox, deliver = arriving
    lexicon = spark.read.parquet(table_path(sf0001, "sentiment_lexicon"))
    businesses = spark.read.parquet(table_path(sf0001, "businesses"))
    out, ck = str(tmp_path / "counts"), str(tmp_path / "ck2")
    deliver(0)
    queries.start_state_counts(queries.review_stream(spark, inbox, 1), lexicon, businesses, out, ck).awaitTermination()
    for i in (1, 2, 3):
        deliver(i)
    queries.start_state_counts(queries.review_stream(spark, inbox, 1), lexicon, businesses, out, ck).awaitTermination()
    batch = reports.state_sentiment_counts(
        scoring.score_reviews(read_reviews(spark, table_path(sf0001, "reviews")), scoring.lexicon_scorer(lexicon)),
        businesses,
    )
    got = queries.latest_state_counts(spark, out).select("state", "sentiment", "count")
    assert sorted(map(str, got.collect())) == sorted(map(str, batch.collect()))


def test_monthly_watermark_emits_closed_months_once(spark, sf0001, arriving, tmp_path):
    inbox, deliver = arriving
    lexicon = spark.read.parquet(table_path(sf0001, "sentiment_lexicon"))
    out, ck = str(tmp_path / "monthly"), str(tmp_path / "ck3")
    for i in range(4):
        deliver(i)
    queries.start_monthly_counts(queries.review_stream(spark, inbox, 1), lexicon, out, ck).awaitTermination()
    got = spark.read.parquet(out)
    keys = got.groupBy("month", "sentiment").count().where("count > 1").count()
    assert keys == 0
    batch = reports.monthly_sentiment_counts(
        scoring.score_reviews(read_reviews(spark, table_path(sf0001, "reviews")), scoring.lexicon_scorer(lexicon), columns=["review_id", "date"])
    )
    emitted = {(r.month, r.sentiment): r["count"] for r in got.collect()}
    full = {(r.month, r.sentiment): r["count"] for r in batch.collect()}
    assert emitted and all(emitted[k] <= full[k] for k in emitted)
    assert max(m for m, _ in emitted) < max(m for m, _ in full)


def test_monthly_watermark_drops_reviews_for_closed_months(spark, tmp_path):
    import datetime as dt

    from reviewlens.sources.schemas import REVIEW_SCHEMA

    lexicon = spark.createDataFrame([("great", 1)], "term string, polarity int")
    inbox = tmp_path / "monthly_inbox"
    inbox.mkdir()

    def deliver(name, rows):
        # Made-up reviews for the test: (id, written at, text).
        data = [(rid, "u", "b", 5.0, 0, 0, 0, text, when) for rid, when, text in rows]
        spark.createDataFrame(data, REVIEW_SCHEMA).coalesce(1).write.parquet(str(tmp_path / name))
        part = next(p for p in (tmp_path / name).iterdir() if p.name.endswith(".parquet"))
        part.rename(inbox / f"{name}.parquet")

    jan, mar, apr, jun = (dt.datetime(2020, m, d) for m, d in ((1, 15), (3, 10), (4, 2), (6, 5)))
    deliver("a", [("r1", jan, "great"), ("r2", jan, "great")])
    deliver("b", [("r3", mar, "great")])
    deliver("c", [("r4", apr, "great")])  # January closes in this micro-batch
    deliver("d", [("r5", jan, "great")])  # written in January, arrives after January closed
    deliver("e", [("r6", jun, "great")])
    out, ck = str(tmp_path / "monthly_out"), str(tmp_path / "monthly_ck")
    queries.start_monthly_counts(queries.review_stream(spark, str(inbox), 1), lexicon, out, ck).awaitTermination()
    got = {(r.month, r.sentiment): r["count"] for r in spark.read.parquet(out).collect()}
    assert got[("2020-01", "positive")] == 2
    assert got[("2020-03", "positive")] == 1
    assert ("2020-06", "positive") not in got


def test_counts_still_being_written_are_passed_over(spark, tmp_path):
    counts = spark.createDataFrame([("CA", "positive", 1), ("CA", "negative", 2), (None, "neutral", 3)], "state string, sentiment string, count bigint")
    counts.write.parquet(f"{tmp_path}/batch_id=1")
    (tmp_path / "batch_id=2" / "_temporary").mkdir(parents=True)
    assert queries.latest_state_counts(spark, str(tmp_path)).count() == 3


def test_batches_publish_only_what_they_change_and_old_folders_go(spark, tmp_path, monkeypatch):
    from reviewlens.sources.schemas import REVIEW_SCHEMA

    monkeypatch.setattr(queries, "BATCHES_PER_SNAPSHOT", 3)
    lexicon = spark.createDataFrame([("great", 1)], "term string, polarity int")
    businesses = spark.createDataFrame([("b1", "CA"), ("b2", "NV"), ("b3", None)], "business_id string, state string")
    inbox, out, ck = tmp_path / "inbox", str(tmp_path / "counts"), str(tmp_path / "ck")
    inbox.mkdir()

    def deliver(n, business):
        # Made-up reviews for the test: two for one business, one for none.
        rows = [(f"r{n}-{k}", "u", b, 5.0, 0, 0, 0, "great", None) for k, b in enumerate([business, business, "unknown"])]
        spark.createDataFrame(rows, REVIEW_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"d{n}"))
        next((tmp_path / f"d{n}").glob("*.parquet")).rename(inbox / f"{n}.parquet")

    def run():
        queries.start_state_counts(queries.review_stream(spark, str(inbox), 1), lexicon, businesses, out, ck).awaitTermination()
        return {r.state: r["count"] for r in queries.latest_state_counts(spark, out).collect()}

    for n, business in enumerate(["b1", "b2", "b3", "b1", "b1"]):
        deliver(n, business)
        # Files arrive in order of their modification time.
        os.utime(inbox / f"{n}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))
    assert run() == {"CA": 6, "NV": 2, None: 2}
    assert sorted(p.name for p in (tmp_path / "counts").iterdir()) == ["batch_id=3", "batch_id=4", "snapshot_id=2"]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/batch_id=4").collect()] == [("CA", "positive", 6)]

    # A run that ended before its last batch was recorded does that batch again.
    (tmp_path / "ck" / "commits" / "4").unlink()
    (tmp_path / "ck" / "commits" / ".4.crc").unlink(missing_ok=True)
    assert run() == {"CA": 6, "NV": 2, None: 2}
    deliver(5, "b2")
    assert run() == {"CA": 6, "NV": 4, None: 2}


def test_business_records_are_held_once_or_merged(spark, monkeypatch, capsys):
    scored = spark.createDataFrame([(f"r{i}", f"b{i % 4}") for i in range(40)], "review_id string, business_id string")
    businesses = spark.createDataFrame([("b0", "CA"), ("b1", "NV"), ("b2", None)], "business_id string, state string")

    def joined():
        rows = queries.with_states(scored, businesses)
        rows.explain()
        return sorted(map(str, rows.select("review_id", "state").collect())), capsys.readouterr().out

    held, plan = joined()
    assert len(held) == 30 and "BroadcastHashJoin" in plan and "Generate" not in plan
    monkeypatch.setattr(queries, "HELD_BUSINESSES", 2)
    merged, plan = joined()
    assert merged == held and "SortMergeJoin" in plan
