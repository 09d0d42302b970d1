"""Words of whole texts as Arrow and NumPy arrays, for operators that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
#: Bytes of the longest word that is hashed together with others.
LONG_WORD = 64


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, whole rows only.

    A single longer text makes a slice of its own, so memory per step follows
    the longest text and never the number of rows in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return ``(offsets, words)``: the runs of characters other than ASCII white space.

    Row ``i`` owns ``words[offsets[i]:offsets[i + 1]]``; NULL texts own none.
    """
    pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))]).astype(np.int64)
    words = pieces.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return kept[ends], words.filter(real)


def distinct_words(words: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Return ``(codes, vocabulary)``: each word as an index into the list of distinct words."""
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary.to_pylist()


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of words, the same on every machine.

    All words are hashed together, eight bytes a step; the rare long ones singly.
    """
    _, ends, data = words.buffers()
    bounds = np.frombuffer(ends, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    starts, lengths = bounds[:-1], np.diff(bounds)
    content = np.concatenate([np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))  # the eight bytes from each place on
    hashes = mix(lengths.astype(np.uint64) + np.uint64(1))
    left = np.flatnonzero((lengths > 0) & (lengths <= LONG_WORD))
    for read in range(0, LONG_WORD, 8):
        unused = np.maximum(8 - (lengths[left] - read), 0).astype(np.uint64) * np.uint64(8)
        hashes[left] = mix(hashes[left] * np.uint64(3) + (eight_from[starts[left] + read] << unused))
        left = left[lengths[left] > read + 8]
        if not len(left):
            break
    for k in np.flatnonzero(lengths > LONG_WORD):
        hashes[k] = xxhash.xxh3_64_intdigest(content[bounds[k] : bounds[k + 1]])
    return hashes


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_positions(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and position within its row, for every word."""
    lengths = np.diff(offsets)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
