"""Streaming scoring, per-state counts and watermarked monthly counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators import scoring
from reviewlens.sources.schemas import REVIEW_SCHEMA
from reviewlens.sources.sinks import child_names, is_file, path_exists, remove_folder

THRESHOLD = 0.7
#: Business records up to which each task holds all of them.
HELD_BUSINESSES = 500_000
#: Parts in which the reviews of one business meet its record where there are more.
JOIN_PARTS = 16
#: Micro-batches after which all running counts are written together.
BATCHES_PER_SNAPSHOT = 20
COUNTS_SCHEMA = "state string, sentiment string, count bigint"


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Review records arriving as Parquet files, read with the declared schema.

    ``source`` is a folder that receives files, or one file, which is then
    watched through its folder with a name filter.
    """
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source.rstrip("/")
    if is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_scoring(
    stream: DataFrame,
    lexicon: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Score arriving reviews and append them to a Parquet table, exactly once.

    The file sink commits each micro-batch in its own log, so a retried batch
    never writes its rows twice and readers of ``output_path`` see only
    committed files.
    """
    scored = scoring.score_reviews(stream, scoring.lexicon_scorer(lexicon), THRESHOLD)
    writer = (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, available_now, processing_time).start(output_path)


def with_states(scored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews of known businesses with their ``state``.

    Up to :data:`HELD_BUSINESSES` records go to every task.  More are sorted and
    merged with the reviews, in several parts, since one business may have a
    large share of the reviews; these copies are never held in memory together.
    """
    records = businesses.select("business_id", "state")
    if records.limit(HELD_BUSINESSES + 1).count() <= HELD_BUSINESSES:
        return scored.join(F.broadcast(records), "business_id")
    part = F.pmod(F.xxhash64("review_id"), F.lit(JOIN_PARTS)).cast("int")
    copies = records.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))))
    return scored.withColumn("part", part).join(copies.hint("merge"), ["business_id", "part"]).drop("part")


def start_state_counts(
    stream: DataFrame,
    lexicon: DataFrame,
    businesses: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep running per-(state, sentiment) counts and publish those that each micro-batch changes.

    The state holds one count per (state, sentiment).  Each batch writes the new
    totals of the counts it changed to ``output_path/batch_id=<n>``; running a
    batch again writes the same totals to the same folder, so a restart never
    counts twice.  Every :data:`BATCHES_PER_SNAPSHOT` batches, all counts are
    written together, and earlier folders written by this run are removed once
    the next batch starts, when no restart can need them.
    """
    spark = stream.sparkSession
    scored = scoring.score_reviews(stream, scoring.lexicon_scorer(lexicon), THRESHOLD)
    counts = with_states(scored, businesses).groupBy("state", "sentiment").count()
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshots = [name for name in written if name.startswith("snapshot_id=")]
        for name in written[: written.index(snapshots[-1])] if snapshots else []:
            remove_folder(spark, f"{output_path}/{name}")
            written.remove(name)
        batch.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")
        written.append(f"batch_id={batch_id}")
        name = f"snapshot_id={batch_id}"
        if batch_id % BATCHES_PER_SNAPSHOT == BATCHES_PER_SNAPSHOT - 1 and not _complete(spark, f"{output_path}/{name}"):
            latest_state_counts(spark, output_path).coalesce(1).write.mode("overwrite").parquet(f"{output_path}/{name}")
            written.append(name)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now, processing_time).start()


def _complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, folder) and "_SUCCESS" in child_names(spark, folder)


def latest_state_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The published per-state counts: the newest snapshot with the totals changed since.

    Folders older than the snapshot are not read, and one still being written is
    passed over.
    """
    found: dict[str, list[int]] = {"snapshot": [], "batch": []}
    for name in child_names(spark, output_path):
        kind, _, number = name.partition("_id=")
        if kind in found and number.isdigit() and _complete(spark, f"{output_path}/{name}"):
            found[kind].append(int(number))
    newest = max(found["snapshot"], default=-1)
    folders = [(n, f"{output_path}/batch_id={n}") for n in found["batch"] if n > newest]
    folders += [(newest, f"{output_path}/snapshot_id={newest}")] if newest >= 0 else []
    if not folders:
        raise FileNotFoundError(f"no published counts under {output_path}")
    tables = [spark.read.schema(COUNTS_SCHEMA).parquet(path).withColumn("version", F.lit(n)) for n, path in folders]
    newest_total = F.max_by("count", "version").alias("count")
    return reduce(DataFrame.union, tables).groupBy("state", "sentiment").agg(newest_total)


def start_monthly_counts(
    stream: DataFrame,
    lexicon: DataFrame,
    output_path: str,
    checkpoint_path: str,
    allowed_lateness: str = "31 days",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Count sentiment per UTC month of writing, emitting each month once it closes.

    Each row's event time is the end of its month; the watermark trails the
    latest month end seen by ``allowed_lateness``.  A month is final, written
    once in append mode and dropped from state when the watermark passes its
    end; reviews for a month that closed in an earlier micro-batch are too
    late and are not counted (Spark judges lateness against the previous
    micro-batch's watermark, so a review arriving in the very batch that
    closes its month still counts).
    """
    tz = stream.sparkSession.conf.get("spark.sql.session.timeZone")
    scored = scoring.score_reviews(
        stream, scoring.lexicon_scorer(lexicon), THRESHOLD, ["review_id", "date"]
    )
    month_start = F.date_trunc("month", F.to_utc_timestamp(F.col("date"), tz))
    counts = (
        scored.withColumn("month_end", F.add_months(month_start, 1).cast("timestamp"))
        .withWatermark("month_end", allowed_lateness)
        .groupBy("month_end", "sentiment")
        .count()
        .select(
            F.date_format(F.add_months("month_end", -1), "yyyy-MM").alias("month"),
            "sentiment",
            "count",
        )
    )
    writer = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, available_now, processing_time).start(output_path)
