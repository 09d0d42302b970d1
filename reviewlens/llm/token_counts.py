"""Token counts without token ids: each distinct word is tokenised once and its count reused.

White space never joins tokens in the supported word-level vocabulary, so a
text's count is the sum of the counts of its words.  Each task reduces its
texts to distinct words, counts the pieces of each word once, and joins those
counts back to the word occurrences of every text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.text_arrays import distinct_words, split_words, text_slices

#: Words whose result a worker remembers once they came again, and words that came only once so far.
REMEMBERED_WORDS = 400_000
RECENT_WORDS = 200_000
#: Punctuation that often follows a word.
CLOSING_MARKS = ".,;:!?"
#: Words that are tokenised in one call.
WORDS_PER_CALL = 5_000


def load_tokenizer(path: str):
    """The tokenizer in ``path`` without truncation or padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordMemory:
    """Results per word, computed in bulk for the words not seen lately.

    Most distinct words are rare, so those that come again are kept apart and
    outlive the others.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = REMEMBERED_WORDS, recent_limit: int = RECENT_WORDS):
        self.compute, self.limit, self.recent_limit = compute, limit, recent_limit
        self.known, self.recent = {}, {}

    def __call__(self, words: list[str]) -> list:
        """Results for distinct words."""
        if len(self.known) > self.limit:
            self.known = {}
        if len(self.recent) > self.recent_limit:
            self.recent = {}
        known, recent = self.known, self.recent
        others = [word for word in words if word not in known]
        again = [word for word in others if word in recent]
        known.update((word, recent.pop(word)) for word in again)
        new = [word for word in others if word not in known] if again else others
        for start in range(0, len(new), WORDS_PER_CALL):
            some = new[start : start + WORDS_PER_CALL]
            recent.update(zip(some, self.compute(some), strict=True))
        return [known[word] if word in known else recent[word] for word in words]


def _cuts_before_marks(tokenizer) -> bool:
    """Whether closing punctuation after a letter or digit always starts a token of its own."""
    if tokenizer.pre_tokenizer is None:
        return False
    return all([piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(f"a{mark}")] == ["a", mark] for mark in [*CLOSING_MARKS, CLOSING_MARKS])


def _remembered(tokenizer_path: str, convert: Callable[[object], object]) -> WordMemory:
    """``convert`` of each word's encoding; a word and the same word before a comma are tokenised once."""
    tokenizer = load_tokenizer(tokenizer_path)
    plain = WordMemory(lambda words: [convert(e) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])
    if not _cuts_before_marks(tokenizer):
        return plain

    def compute(words: list[str]) -> list:
        stems = [word.rstrip(CLOSING_MARKS) for word in words]
        stems = [stem if stem and stem[-1].isalnum() else word for stem, word in zip(stems, words, strict=True)]
        marks = [word[len(stem) :] for stem, word in zip(stems, words, strict=True)]
        distinct = list({*stems, *marks} - {""})
        found = dict(zip(distinct, plain(distinct), strict=True))
        return [found[stem] + found[mark] if mark else found[stem] for stem, mark in zip(stems, marks, strict=True)]

    return WordMemory(compute)


@cache
def word_ids(tokenizer_path: str) -> WordMemory:
    """The ids of words as little-endian unsigned 32-bit integers, remembered by a worker for all tasks that it runs."""
    return _remembered(tokenizer_path, lambda encoding: np.array(encoding.ids, "<u4").tobytes())


@cache
def word_lengths(tokenizer_path: str) -> WordMemory:
    """The numbers of tokens of words, remembered likewise."""
    return _remembered(tokenizer_path, len)


def count_tokens(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for every row.

    A NULL text counts as empty: 0 bytes and 0 tokens.  Rows are independent,
    so repeated rows and NULL ids pass through with their own counts.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = word_lengths(tokenizer_path)
        for batch in text_slices(batches):
            offsets, words = split_words(batch.column("text"))
            codes, vocabulary = distinct_words(words)
            per_word = np.array(lengths(vocabulary), np.int64)[codes] if len(codes) else np.zeros(0, np.int64)
            totals = np.concatenate([[0], np.cumsum(per_word)])[offsets]
            n_bytes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_bytes, pa.array(np.diff(totals))], names=["doc_id", "n_bytes", "n_tokens"])

    rows = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
