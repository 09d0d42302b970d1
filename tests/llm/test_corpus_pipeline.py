"""Stages of the corpus pipeline on repeated rows, shared ids, rows without an id and columns of any name."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from pyspark.sql import functions as F
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(4)
    common = ["the", "of", "and", "to", "in", "a", "is", "that"]
    return [" ".join(random.choice(common) if n % 2 else f"word{random.integers(0, 10_000)}" for n in range(80)) for _ in range(4)]


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")


def kept(stage, spark, rows):
    return sorted(((r.doc_id, r.text) for r in stage(spark, table(spark, rows), "").collect()), key=str)


def test_rules_judge_each_text_of_an_id(spark, texts):
    rows = [(1, texts[0]), (1, "too short"), (2, texts[1]), (2, texts[1]), (None, texts[2]), (None, "short, too")]
    assert kept(corpus_pipeline.drop_rule_breakers, spark, rows) == sorted([rows[0], rows[2], rows[3], rows[4]], key=str)


def test_one_row_of_near_copies_stays(spark, texts):
    near = texts[0] + " end"
    rows = [(1, texts[0]), (1, texts[0]), (2, near), (3, texts[1]), (3, near), (None, near), (None, texts[2]), (None, texts[2]), (4, texts[3]), (5, ""), (5, "")]
    assert kept(corpus_pipeline.keep_one_of_near_copies, spark, rows) == sorted([rows[0], rows[3], rows[6], rows[8], rows[9]], key=str)


def test_other_columns_pass_whatever_their_names(spark, sf0001, texts):
    rows = table(spark, [(1, texts[0]), (2, texts[1]), (2, texts[1])]).selectExpr("*", "doc_id * 10 AS key", "0.5D AS quality_score")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, rows, sf0001)
        assert out.columns == rows.columns, name
        assert all((r.key, r.quality_score) == (10 * r.doc_id, 0.5) for r in out.collect()), name
        assert stage(spark, rows.limit(0), sf0001).isEmpty(), name


def test_packed_sequences_hold_all_tokens(spark, texts):
    # Made-up credentials for the test.
    rows = [(1, texts[0]), (1, texts[1]), (2, " ".join(texts) * 12), (None, 'password = "hunter2x"'), (3, None), (4, "")]
    masked = corpus_pipeline.mask_secrets(spark, table(spark, [r for r in rows if r[1] is not None]).unionByName(table(spark, [(3, "")]).withColumn("text", F.lit(None).cast("string"))), "")
    known = [(r.doc_id, r.text) for r in masked.collect()]
    assert len(known) == len(rows) and not any("hunter2x" in (text or "") for _, text in known)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = sorted((str(i), [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]) for i, text in known)
    pieces = corpus_pipeline.pack_sequences(spark, masked, "").collect()
    sequences = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        assert p.offset == len(sequences[p.sequence_id])
        sequences[p.sequence_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert max(map(len, sequences.values())) <= 2048
    assert sorted(x for s in sequences.values() for x in s) == sorted(x for _, ids in expected for x in ids)
    whole = sorted((str(p.doc_id), np.frombuffer(p.ids, "<u4").tolist()) for p in pieces if p.start == 0)
    assert whole == [(i, ids[:2048]) for i, ids in expected]
    assert corpus_pipeline.pack_sequences(spark, masked.limit(0), "").isEmpty()
