"""Each operator applied to its whole table in a folder, with its results condensed to digests and counts."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import content_archive, hard_negatives, hash_manifest, host_trust, packing, page_wrappers, piece_codec, quality_divergence, quality_ranking, secret_scan, shingle_join, term_fingerprints, token_counts
from reviewlens.session import new_output_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of 90% similarity over three-word shingles."""
    return shingle_join.link_documents(_table(spark, data_dir, "documents"), width=3, percent=90)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by pattern, a digest of the pattern spans, and all spans."""
    documents = _table(spark, data_dir, "documents")
    found = secret_scan.find_secrets(documents, secret_scan.false_discovery_limits(documents))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    fixed = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), count("random").alias("n_random"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a ranker that never saw the labels of a fifth of the ids."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    ranker = quality_ranking.learn_ranker(documents, labels.where(~held_out))
    scored = quality_ranking.score_documents(documents.select("doc_id", "text"), ranker)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality_divergence.judge_documents(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")


def fingerprints_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far fingerprints survive an edit: each document against itself with its last third replaced, and against the next document.

    The last third is replaced by as many first characters of the document with
    the next smaller id.
    """
    documents = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = term_fingerprints.fit_lexicon(documents)
    marked = documents.withColumn("n_chars", F.length("text").cast("long")).withColumn("fingerprint", term_fingerprints.fingerprint(F.col("text"), lexicon))
    paired = term_fingerprints.with_next(marked, "doc_id", ["text", "fingerprint"])
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substr("next_text", F.lit(1), third))
    changed = paired.select("doc_id", "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited"))
    digested = changed.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                              term_fingerprints.fingerprint(F.col("edited"), lexicon).alias("edited_fingerprint"), "next_fingerprint")
    return digested.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                           term_fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                           term_fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded into subword ids and decoded again: number and checksum of its ids, digest of the decoded text."""
    model = _tokenizer("piece_bpe_32k.model")
    decoded = piece_codec.decode_ids(piece_codec.encode_texts(_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", "n_ids", "ids_crc32", F.length("text").cast("long").alias("n_chars"), F.sha2("text", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_wrappers.extract_text(_table(spark, data_dir, "pages"))


def archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written into a content-addressed archive and described from what the archive holds."""
    folder = new_output_dir(spark, "archive")
    content_archive.write_archive(_table(spark, data_dir, "pages"), folder)
    return content_archive.record_index(spark, folder)


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, after moving every seventh to the next of the ten labels."""
    vectors = _table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


#: URL rules: a host with its subdomains, and the start of the path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's neighbourhood."""
    return host_trust.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether its proof still holds after a fifth of the texts were put in lower case."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    documents = _table(spark, data_dir, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, hash_manifest.row_digest(*columns[:-1], lowered))
    folder = new_output_dir(spark, "manifest")
    hash_manifest.write_manifest(documents.withColumn("changed_leaf", changed), folder, columns, keep=["changed_leaf"])
    proofs = hash_manifest.read_proofs(spark, folder)
    folded = hash_manifest.fold(F.coalesce("changed_leaf", "leaf"), F.col("proof"))
    checked = proofs.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", hash_manifest.proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
