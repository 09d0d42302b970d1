"""Packing tokenised documents into fixed-length training sequences.

Only documents longer than a sequence are cut.  The pieces are packed best-fit
first; a local search then exchanges pieces between underfull sequences, one
for one, two for one or one for none, always making the fuller one fuller, so
that the emptiest sequences run empty and vanish.  Only piece lengths take
part, in blocks of bounded size that tasks pack side by side.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.text_arrays import distinct_words, split_words, text_slices
from reviewlens.llm.token_counts import word_ids
from reviewlens.session import new_output_dir

#: Pieces that one task packs together.
BLOCK_PIECES = 20_000


def token_pieces(df: DataFrame, tokenizer_path: str, capacity: int = 2048, separator: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise every text, end it with ``separator`` and cut it into pieces of at most ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked, the ids
    themselves as little-endian unsigned 32-bit integers in ``ids``.  A NULL
    text is empty and makes one piece holding only the separator.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer_path)
        end = np.array([separator], "<u4").tobytes()
        for batch in text_slices(batches):
            offsets, words = split_words(batch.column("text"))
            codes, vocabulary = distinct_words(words)
            ids = np.array([*encode(vocabulary), b""], dtype=object)
            rows = defaultdict(list)
            for row in range(batch.num_rows):
                whole = b"".join(ids[codes[offsets[row]:offsets[row + 1]]]) + end
                for piece, at in enumerate(range(0, len(whole), 4 * capacity)):
                    part = whole[at:at + 4 * capacity]
                    rows["row"].append(row)
                    rows["piece"].append(piece)
                    rows["start"].append(at // 4)
                    rows["length"].append(len(part) // 4)
                    rows["ids_crc32"].append(zlib.crc32(part))
                    if with_ids:
                        rows["ids"].append(part)
            columns = {"doc_id": batch.column("doc_id").take(pa.array(rows.pop("row")))}
            columns |= {name: pa.array(values, {"piece": pa.int32(), "ids": pa.binary()}.get(name, pa.int64())) for name, values in rows.items()}
            yield pa.RecordBatch.from_pydict(columns)

    texts = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Place items, longest first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while some bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(bins)
            bins.append([])
        bins[target].append(item)
        if room > length:
            by_room[room - length].append(target)
            rooms |= 1 << (room - length)
    return bins


def empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Exchange items between underfull bins until no exchange empties another bin.

    Starting with the emptiest bin, one or two of its items trade places with
    one smaller item, or with none, of another bin that has the room.  The
    exchange that fills the other bin most is made, as long as it raises the sum
    of squared fills.  The search goes over the bins again while exchanges are
    made, and ends at the lower bound.
    """
    fill = [int(lengths[b].sum()) for b in bins]
    fewest = -(-int(lengths.sum()) // capacity)
    left = len(bins)
    open_bins = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=fill.__getitem__)
    # One row per item of an underfull bin, and one of length 0 per bin for moves without return.
    owner = np.array([b for b in open_bins for _ in range(len(bins[b]) + 1)], np.int64)
    items = np.array([i for b in open_bins for i in [*bins[b], -1]], np.int64)
    sizes = np.where(items >= 0, lengths[items] if len(lengths) else 0, 0)
    room = np.array([capacity - f for f in fill], np.int64)
    changed = True
    while changed and left > fewest:
        changed = False
        for source in sorted(set(owner[(items >= 0) & (room[owner] > 0)].tolist()), key=lambda b: (-room[b], b)):
            if left <= fewest:
                break
            while True:
                mine = np.flatnonzero((owner == source) & (items >= 0))
                if not len(mine):
                    left -= 1
                    room[source] = 0
                    break
                # One offer for each total size of one or two items.
                by_size = mine[np.argsort(sizes[mine], kind="stable")]
                rank = np.arange(len(by_size)) - np.searchsorted(sizes[by_size], sizes[by_size])
                one = by_size[rank < 2]  # a third item of a size adds no offer
                first, second = np.triu_indices(len(one), 1)
                offered, which = np.unique(np.concatenate([sizes[one], sizes[one[first]] + sizes[one[second]]]), return_index=True)
                # Each item of another bin would be traded for the largest offer that the bin then has room for.
                others = np.flatnonzero((owner != source) & (room[owner] <= room[source]) & (room[owner] > 0))
                fitting = np.searchsorted(offered, room[owner[others]] + sizes[others], side="right") - 1
                gains = np.where(fitting >= 0, offered[fitting] - sizes[others], 0)
                if not len(gains) or gains.max() <= 0:
                    break
                best = int(gains.argmax())
                gain, at, offer = int(gains[best]), others[best], int(which[fitting[best]])
                given = [one[offer]] if offer < len(one) else [one[first[offer - len(one)]], one[second[offer - len(one)]]]
                changed = True
                target = owner[at]
                owner[given] = target
                if items[at] >= 0:
                    owner[at] = source
                room[target] -= gain
                room[source] += gain
    packed = defaultdict(list)
    for b, i in zip(owner.tolist(), items.tolist(), strict=True):
        if i >= 0:
            packed[b].append(i)
    return [b for k, b in enumerate(bins) if fill[k] >= capacity] + list(packed.values())


def pack(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack items of the given lengths into bins; returns the item numbers of each bin."""
    return empty_bins(best_fit(lengths, capacity), lengths, capacity)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``pieces`` must be a written table: it is read for its count and again to
    be packed.  Blocks are cut by a hash of document and piece, so a hot source
    spreads over all of them; each costs at most about one underfull sequence.
    """
    blocks = max(1, round(pieces.count() / block_pieces))

    def place(block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = block["length"].to_numpy()
        first = block["block"][0].as_py() << 32
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(pack(lengths, capacity)):
            sequence[items] = first + number
            offset[items] = np.cumsum(lengths[items]) - lengths[items]
        return block.drop_columns("block").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
        .groupBy("block")
        .applyInArrow(place, f"{schema}, sequence_id long, offset long")
    )


def pack_documents(df: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack whole documents into sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset`` and, if asked, ``ids`` as in :func:`token_pieces`.  A
    sequence is the ids of its pieces in order of ``offset``.  Rows with a NULL or
    repeated id are packed as documents of their own; an empty table gives an
    empty result.
    """
    folder = new_output_dir(df.sparkSession, "token-pieces")
    pieces = token_pieces(df, tokenizer_path, capacity, id_col=id_col, text_col=text_col, with_ids=with_ids)
    if not with_ids:
        pieces.write.parquet(folder)
        return pack_pieces(df.sparkSession.read.parquet(folder), capacity)
    # Ids stay out of the packing; each piece gets them back by its number.
    pieces.withColumn("number", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    written = df.sparkSession.read.parquet(folder)
    return pack_pieces(written.drop("ids"), capacity).join(written.select("number", "ids"), "number").drop("number")
