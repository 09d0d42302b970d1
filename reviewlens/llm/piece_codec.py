"""Encoding texts into subword ids and back, with bounded memory for texts of any length.

The segmentation is found by a streaming Viterbi search: paths are kept only for
the positions that the longest piece can still reach, and ids are committed as
soon as the paths to all of those positions run through one common boundary.
No piece continues past a blank, so the paths always meet there, and the ids of
a word can be reused wherever it occurs again.

A unigram model prefers the path with the highest sum of piece scores.  A model
that merges pieces by rank (byte-pair encoding) leaves one path to each
position: a piece may follow another only if merging the text of the two would
leave exactly these two.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.text_arrays import text_slices

#: The character that stands for a blank inside pieces.
BLANK = "▁"
#: Words whose ids a worker remembers once they came again, and words that came only once so far.
REMEMBERED_WORDS = 400_000
RECENT_WORDS = 200_000
#: Pairs of neighbouring pieces that a worker remembers to fit or not.
REMEMBERED_PAIRS = 300_000
#: The score of what no path reaches.
NEVER = float("-inf")


class PieceCodec:
    """A vocabulary of scored pieces with single bytes to fall back on."""

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int], merges: bool = False):
        """``pieces[i]`` is the text and score of id ``i`` (empty text: never chosen); ``byte_ids[b]`` is the id of byte ``b``.

        With ``merges``, scores are the order in which neighbours merge into pieces.
        """
        self.merges = merges
        #: For each id (-1: none), the ids that may follow it or not.
        self.followers: dict[int, dict[int, bool]] = {}
        self.pairs = 0
        self.ids = {text: (score, number) for number, (text, score) in enumerate(pieces) if text}
        #: Pieces as a tree by character; a node holds its children, and the score and id of the piece that ends there.
        self.tree: dict[str, list] = {}
        for text, (score, number) in self.ids.items():
            children = self.tree
            for character in text:
                node = children.setdefault(character, [{}, NEVER, -1])
                children = node[0]
            node[1:] = score, number
        self.longest = max(map(len, self.ids), default=1)
        self.byte_ids = byte_ids
        #: A character outside the vocabulary costs more than any piece.
        self.unknown = min((score for score, _ in self.ids.values() if score > -1e8), default=0.0) - 10
        self.joins_words = any(BLANK in text.lstrip(BLANK) for text in self.ids)
        decoded = [text.replace(BLANK, " ").encode() for text, _ in pieces]
        for byte, number in enumerate(byte_ids):
            decoded[number] = bytes([byte])
        self.decoded = pa.array(decoded, pa.binary())
        self.words: dict[str, bytes] = {}
        self.recent: dict[str, bytes] = {}

    @classmethod
    def load(cls, model_path: str) -> PieceCodec:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        trained = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto()).trainer_spec
        numbers = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in numbers]
        pieces = [("" if special[i] else model.id_to_piece(i), model.get_score(i)) for i in numbers]
        return cls(pieces, [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], trained.model_type == trained.BPE)

    def _merged(self, text: str) -> list[str]:
        """A short text after all merges: the neighbours with the best score first, the leftmost of equals."""
        parts = list(text)
        while True:
            joined = [(-self.ids[both][0], k) for k, both in enumerate(a + b for a, b in pairwise(parts)) if both in self.ids]
            if not joined:
                return parts
            k = min(joined)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _may_follow(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` after ``before``, which is empty at the start and after single bytes."""
        self.pairs += 1
        return self._merged(before + piece) == [part for part in (before, piece) if part]

    def segment(self, text: str) -> Iterator[int]:
        """Ids of the segmentation, each yielded as soon as no later character can change it."""
        tree, longest, unknown, length, merges = self.tree, self.longest, self.unknown, len(text), self.merges
        if self.pairs >= REMEMBERED_PAIRS:
            self.followers, self.pairs = {}, 0
        # The window starts at the last committed boundary.  For each position from there: the best
        # score of a path to it, and the length and id (-1: single bytes) of that path's last piece.
        scores, lengths, numbers = [0.0], [0], [-1]
        committed = position = checked = 0

        def path(to: int) -> Iterator[int]:
            ends = []
            while to:
                ends.append(to)
                to -= lengths[to]
            for end in reversed(ends):
                if numbers[end] >= 0:
                    yield numbers[end]
                else:
                    yield from [self.byte_ids[byte] for byte in text[committed + end - 1].encode()]

        while committed + position < length:
            if len(scores) <= position + longest:
                scores += [NEVER] * 2 * longest
                lengths += [0] * 2 * longest
                numbers += [-1] * 2 * longest
            score = scores[position]
            if score > NEVER:
                start, end, children = committed + position, position, tree
                known = self.followers.setdefault(numbers[position], {})
                for character in text[start : start + longest]:
                    node = children.get(character)
                    if node is None:
                        break
                    end += 1
                    children, value, number = node
                    if merges:
                        if number < 0 or scores[end] > NEVER:  # only one path leads to each position
                            continue
                        fits = known.get(number)
                        if fits is None:
                            before = text[start - lengths[position] : start] if numbers[position] >= 0 else ""
                            fits = known[number] = self._may_follow(before, text[start : committed + end])
                        if fits:
                            scores[end], lengths[end], numbers[end] = 0.0, end - position, number
                    elif score + value > scores[end]:
                        scores[end], lengths[end], numbers[end] = score + value, end - position, number
                if score + unknown > scores[position + 1] and text[start] not in self.ids:
                    scores[position + 1], lengths[position + 1], numbers[position + 1] = score + unknown, 1, -1
            position += 1
            if position - checked >= 2 * longest:
                live = {end for end in range(position, min(position + longest, len(scores))) if scores[end] > NEVER}
                while len(live) > 1:  # step back from the farthest position until one boundary is left
                    farthest = max(live)
                    live.remove(farthest)
                    live.add(farthest - lengths[farthest])
                boundary = live.pop()
                yield from path(boundary)
                del scores[:boundary], lengths[:boundary], numbers[:boundary]
                committed, position = committed + boundary, position - boundary
                checked = position
        yield from path(position)

    def _word_ids(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = self.recent.pop(word, None)
            known, most = (self.recent, RECENT_WORDS) if ids is None else (self.words, REMEMBERED_WORDS)
            if ids is None:
                ids = array("I", self.segment(word.replace(" ", BLANK))).tobytes()
            if len(word) < 64:
                if len(known) >= most:
                    known.clear()
                known[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text as little-endian unsigned 32-bit integers; none for NULL and empty texts."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), BLANK, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        bounds, content = _content(texts)
        blank = np.frombuffer(content, np.uint8)[: bounds[-1]] == ord(" ")
        begins = np.zeros(len(blank), bool) if self.joins_words else blank & ~np.r_[False, blank[:-1]]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(begins)
        starts = starts[starts >= bounds[0]]
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.r_[starts, bounds[-1]].astype(np.int32)), content).dictionary_encode()
        ids = pa.array(map(self._word_ids, words.dictionary.to_pylist()), pa.binary()).take(words.indices)
        ends, content = _content(ids)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends[np.searchsorted(starts, bounds)].astype(np.int32)), content])

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each row's ids; bytes that are not UTF-8 become replacement characters."""
        bounds, content = _content(pc.fill_null(ids, b""))
        ends, content = _content(self.decoded.take(pa.array(np.frombuffer(content, "<u4", (bounds[-1] - bounds[0]) // 4, bounds[0]))))
        places = ends[(bounds - bounds[0]) // 4].tolist()
        content = memoryview(content)
        return pa.array([str(content[start + 1 : end], errors="replace") if end > start else "" for start, end in pairwise(places)], pa.string())


@cache
def _codec(model_path: str) -> PieceCodec:
    """The codec of a worker, with the words it remembers, for all tasks that the worker runs."""
    return PieceCodec.load(model_path)


def _content(rows: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Return ``(bounds, bytes)`` of a string or binary array: row ``i`` is ``bytes[bounds[i]:bounds[i + 1]]``."""
    _, bounds, content = rows.buffers()
    return np.frombuffer(bounds, np.int32)[rows.offset : rows.offset + len(rows) + 1], content or pa.py_buffer(b"")


def encode_texts(df: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id, n_ids, ids_crc32, ids`` for every row; NULL and empty texts have no ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_path)
        for batch in text_slices(batches, size=2 << 20):
            ids = codec.encode(batch.column("text"))
            numbers = pc.divide(pc.binary_length(ids), 4).cast(pa.int64())
            columns = [batch.column("doc_id"), numbers, pa.array([zlib.crc32(row.as_buffer()) for row in ids], pa.int64()), ids]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_ids", "ids_crc32", "ids"])

    rows = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, n_ids long, ids_crc32 long, ids binary")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``text`` to encoded rows in place of ``ids``.

    A text comes back exactly, except that the blank's stand-in character,
    U+2581, comes back as a blank.  NULL ids give an empty text.
    """
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_path)
        for batch in text_slices(batches, "ids"):
            at = batch.schema.get_field_index("ids")
            yield batch.set_column(at, "text", codec.decode(batch.column("ids")))

    schema = ", ".join("text string" if f.name == "ids" else f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, schema)
