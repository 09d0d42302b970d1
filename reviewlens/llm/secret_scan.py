"""Credentials in free text: fixed patterns, and strings that look randomly generated.

Three patterns catch assigned, cloud and hexadecimal secrets.  Other long
strings pass through a battery of randomness tests for the encoding that their
characters suggest: a chi-squared test of how evenly they use the alphabet, a
runs test of how often they change between character classes, and a test of
correlation between neighbouring characters.  The p-values say how likely
ordinary text is to look that random.  Because short strings pass by chance
more often, the share of false discoveries is controlled for each range of
lengths, over all texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.text_arrays import text_slices

#: Span kinds, in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
#: True for every text with a match of one of the above; Arrow evaluates it without making Python strings.
ANY_HINT = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[A-Za-z0-9+/_-]{20}"

#: For each encoding: its alphabet's size, how unevenly ordinary text uses it (the
#: alphabet's size times the sum of squared character shares, less 1), and how often
#: neighbours in ordinary text belong to different character classes.
ENCODINGS = {"hex": (16, 0.9, 0.2), "base32": (32, 1.2, 0.1), "base64": (64, 2.5, 0.15),
             # Ordinary strings without digits are often paths or names in code, with a sign or a capital for each word.
             "one case": (26, 0.7, 0.25), "letters": (52, 1.84, 0.25), "letters and signs": (64, 2.5, 0.25)}
#: Lower ends of the length ranges within which false discoveries are controlled.
LENGTH_RANGES = (20, 26, 34, 50, 82)
#: p-values are counted in steps of a quarter of a power of ten.
STEPS = 80


def infer_encoding(value: str) -> str | None:
    """The narrowest encoding whose alphabet covers ``value``; None if it lacks letters."""
    if not re.search(r"[A-Za-z]", value):
        return None
    if not re.search(r"[0-9]", value):
        return "letters and signs" if not value.isalpha() else "one case" if value.islower() or value.isupper() else "letters"
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value):
        return "hex"
    return "base32" if re.fullmatch(r"[A-Z2-7]+", value) else "base64"


def randomness_p_value(value: str) -> float:
    """How likely ordinary text is to look as random as ``value``; 1 if it does not look random at all."""
    value = value.rstrip("=")
    encoding = infer_encoding(value)
    if not encoding:
        return 1.0
    size, unevenness, change = ENCODINGS[encoding]
    n = len(value)
    chi = sum(c * c for c in Counter(value).values()) * size / n - n
    shift = (n - 1) * unevenness
    uniform = 0.5 * math.erfc((size - 1 + shift - chi) / math.sqrt(4 * (size - 1 + 2 * shift)))

    kinds = ["d" if c.isdigit() else "l" if c.islower() else "u" if c.isupper() else "o" for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    runs = sum(math.comb(n - 1, k) * change**k * (1 - change) ** (n - 1 - k) for k in range(changes, n)) if n <= 400 else (
        0.5 * math.erfc((changes - (n - 1) * change) / math.sqrt(2 * (n - 1) * change * (1 - change))))

    codes = np.frombuffer(value.encode(), np.uint8).astype(float)
    # Classes lie apart in the character table, so codes are ranked first.
    codes = np.searchsorted(np.unique(codes), codes).astype(float)
    left, right = codes[:-1] - codes[:-1].mean(), codes[1:] - codes[1:].mean()
    spread = math.sqrt(float((left**2).sum() * (right**2).sum()))
    if not spread or abs(float((left * right).sum())) / spread * math.sqrt(n) > 3.3:
        return 1.0  # neighbours depend on each other: a sequence or a repeated pattern
    joint = -math.log(max(uniform, 1e-300)) - math.log(max(runs, 1e-300))
    return min(1.0, math.exp(-joint) * (1 + joint))  # Fisher's method for two tests


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches of the fixed patterns as ``(start, kind number, end)``."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def random_candidates(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, float]]:
    """Long strings outside the given spans as ``(start, end, p-value)``."""
    at = 0
    reach = 0
    for m in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            reach = max(reach, spans[at][2])
            at += 1
        if reach <= m.start():
            yield m.start(), m.end(), randomness_p_value(m[0])


def _length_range(length: int) -> int:
    return int(np.searchsorted(LENGTH_RANGES, length, side="right")) - 1


def false_discovery_limits(df: DataFrame, rate: float = 0.001, text_col: str = "text") -> list[float]:
    """The largest accepted p-value for each length range.

    Follows Benjamini and Hochberg on a histogram of the p-values of all long
    strings in all texts.  Tasks send back their histograms, whose size is fixed.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(LENGTH_RANGES), STEPS + 1), np.int64)
        for batch in text_slices(batches):
            texts = batch.column("text")
            for text in texts.filter(pc.match_substring_regex(texts, CANDIDATE.pattern.rpartition(")")[2])).to_pylist():
                for start, end, p in random_candidates(text, pattern_spans(text)):
                    counts[_length_range(end - start), min(STEPS, int(-4 * math.log10(max(p, 1e-300))))] += 1
        found = np.argwhere(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(counts[counts > 0])], names=["length", "step", "n"])

    histogram = np.zeros((len(LENGTH_RANGES), STEPS + 1))
    rows = df.select(F.col(text_col).alias("text")).mapInArrow(count, "length long, step long, n long").groupBy("length", "step").agg(F.sum("n"))
    for length, step, n in rows.collect():
        histogram[length, step] = n
    as_random = histogram[:, ::-1].cumsum(axis=1)[:, ::-1]
    limits = []
    for total, reached in zip(histogram.sum(axis=1), as_random, strict=True):
        accepted = [step for step in range(STEPS + 1) if reached[step] and total * 10 ** (-step / 4) <= rate * reached[step]]
        limits.append(10 ** (-accepted[0] / 4) if accepted else 0.0)
    return limits


def text_secrets(text: str, limits: list[float]) -> list[tuple[int, int, int]]:
    """All secrets of one text as ``(start, kind number, end)``, in order."""
    spans = pattern_spans(text)
    return sorted(spans + [(start, 3, end) for start, end, p in random_candidates(text, spans) if p <= limits[_length_range(end - start)]])


def find_secrets(df: DataFrame, limits: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id, spans`` for every row, NULL and empty texts with no spans.

    ``spans`` lists ``kind, start, end`` in code points, end exclusive, ordered
    by start and then kind.  Rows are independent of each other.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in text_slices(batches):
            texts = batch.column("text")
            hinted = pc.match_substring_regex(texts, ANY_HINT).to_pylist()
            found = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in text_secrets(texts[row].as_py(), limits)] if hint else [] for row, hint in enumerate(hinted)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, span)], names=["doc_id", "spans"])

    rows = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")


def redact_secrets(df: DataFrame, limits: list[float], mark: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """Replace every secret in ``text_col`` by ``mark``; other columns and NULL texts stay as they are."""

    def clean(text: str) -> str:
        parts, at = [], 0
        for start, _, end in text_secrets(text, limits):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join(parts) + text[at:]

    def redact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            texts = batch.column(text_col)
            hinted = pc.match_substring_regex(texts, ANY_HINT).to_pylist()
            if any(hinted):
                cleaned = pa.array([clean(text) if hint else text for text, hint in zip(texts.to_pylist(), hinted, strict=True)], texts.type)
                batch = batch.set_column(batch.schema.get_field_index(text_col), text_col, cleaned)
            yield batch

    return df.mapInArrow(redact, df.schema)
