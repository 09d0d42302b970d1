"""Linking documents whose word shingles overlap, found through an R-tree of count vectors.

Every document is a set of hashed word shingles.  Hashing the shingles into a
few groups gives a point whose coordinates are the group counts.  Two sets
share at most the sum of the smaller coordinates of their points, and no set in
a box of points can share more than the box's upper corner allows.  So a tree
of boxes rules out most pairs without looking at a shingle; the shingles of the
remaining pairs are then compared.

One tree over all documents would end up in one task.  The tree is therefore
split at its root: documents meet only in branches for shingles that any linked
pair must share.  For a pair with similarity ``t`` those are among the rarest
``1 - t`` of either set, in one order for all documents.

Groups of near copies would survive in all pairs.  A first pass links each
document to near neighbours only, and a second one links each group found so to
its closest partners outside.  Pairs that are connected already are skipped, and
a last pass compares what is left of branches with more partners, so none is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.text_arrays import mix, split_words, text_slices, word_hashes, word_positions
from reviewlens.session import new_output_dir

#: Coordinates of a point, finer groups whose counts are kept as odd or even, and points in a leaf of the tree.
COORDINATES, PARITIES, LEAF = 64, 512, 32
#: A count that may stand for a larger one.
FULL = 255
#: Partners outside that a group of linked documents takes from a branch before the others are looked at.
PARTNERS = 4
#: Groups by whose numbers of occurrences shingles are ordered from rare to frequent.
RARITY_GROUPS = 1 << 15
#: Documents of a branch that one task compares at once; larger branches are compared block by block.
BLOCK = 3_000


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(offsets, hashes, shingles)``: the texts' word hashes in a row, and the hash of ``width`` words from each word on."""
    offsets, words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = word_hashes(words)
    shingles = mix(hashes[: max(0, len(hashes) - width + 1)] + np.uint64(width))
    for k in range(1, width):
        shingles = mix(shingles * np.uint64(3) + hashes[k : len(hashes) - width + 1 + k])
    return offsets, hashes, shingles


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles, with A-Z in lower case.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    offsets, hashes, shingles = _shingles(texts, width)
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        if end - start >= width:
            sets.append(np.unique(shingles[start : end - width + 1]))
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())] if end > start else [], np.uint64))
    return sets


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1


def shingle_rarity(rows: DataFrame, width: int) -> np.ndarray:
    """Rank of every shingle group by how often shingles of it occur in all texts, rarest first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_GROUPS, np.int64)
        for batch in text_slices(batches):
            offsets, _, shingles = _shingles(batch.column("text"), width)
            rows, _ = word_positions(offsets)
            whole = rows[: len(shingles)] == rows[len(rows) - len(shingles) :]  # the others reach into the next text
            counts += np.bincount((shingles[whole] % np.uint64(RARITY_GROUPS)).astype(np.int64), minlength=RARITY_GROUPS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["group", "n"])

    counts = np.zeros(RARITY_GROUPS, np.int64)
    found = rows.select("text").mapInArrow(count, "group long, n long").groupBy("group").agg(F.sum("n").alias("n")).toArrow()
    counts[found["group"].to_numpy()] = found["n"].to_numpy()
    return np.argsort(np.argsort(counts, kind="stable"), kind="stable").astype(np.uint64)


def index_documents(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``doc_id, text_key, n_shingles, set_id, point, branches`` for every row.

    ``branches`` are the shingles that a partner with at least ``percent``
    per cent similarity cannot all lack, rarest first.
    """
    rank = shingle_rarity(rows, width)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, points, branches, sizes = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                n = len(shingles)
                groups = np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=PARITIES)
                counts = np.minimum(groups.reshape(COORDINATES, -1).sum(axis=1), FULL).astype(np.uint8)
                reach = min(n, n - -(-percent * n // 100) + 1)
                ordered = (rank[(shingles % np.uint64(RARITY_GROUPS)).astype(np.int64)] << np.uint64(48)) | (shingles >> np.uint64(16))
                sizes.append(n)
                ids.append(_set_id(shingles))
                points.append(counts.tobytes() + np.packbits(groups % 2).tobytes())
                branches.append((np.unique(np.partition(ordered, reach - 1)[:reach]) if n else ordered).view(np.int64))
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(b) for b in branches])]).astype(np.int32), pa.array(np.concatenate(branches)))
            columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(points, pa.binary()), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_shingles", "set_id", "point", "branches"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(index, f"doc_id {kind}, text_key long, n_shingles long, set_id long, point binary, branches array<long>")


def spare_overlap(sizes_a: np.ndarray, a: np.ndarray, sizes_b: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """By how much the overlap that points allow exceeds what the similarity needs; negative where it can't be reached.

    Similarity ``p`` per cent needs an overlap of ``p / (100 + p)`` of both
    sizes together.  Sets share at most the sum of the smaller coordinates.
    Each group with an odd count in one set and an even one in the other holds a
    shingle that they don't share.  Boxes have coordinates only.
    """
    smaller = np.minimum(a[..., :COORDINATES], b[..., :COORDINATES])
    both = sizes_a + sizes_b
    shared = np.where((smaller == FULL).any(axis=-1), both // 2, smaller.sum(axis=-1, dtype=np.int64))
    if a.shape[-1] > COORDINATES:
        unlike = np.bitwise_count(a[..., COORDINATES:] ^ b[..., COORDINATES:]).sum(axis=-1, dtype=np.int64)
        shared = np.minimum(shared, (both - unlike) // 2)
    return (100 + percent) * shared - percent * both


Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def neighbour_pairs(sizes: np.ndarray, points: np.ndarray, nodes: np.ndarray, percent: int) -> Iterator[Pairs]:
    """Pair each point with the closest of some points before it, by size and in a random order; with their spare overlap."""
    for order in (np.lexsort((nodes, sizes)), np.argsort(mix(nodes.astype(np.uint64)), kind="stable")):
        s, p = sizes[order], points[order]
        for start in range(0, len(order), LEAF):
            before = max(0, start - LEAF // 2)
            rows, columns = np.arange(start, min(start + LEAF, len(order))), np.arange(before, min(start + LEAF, len(order)))
            spare = spare_overlap(s[rows, None], p[rows, None], s[None, columns], p[None, columns], percent)
            spare[columns[None, :] >= rows[:, None]] = -1
            closest, most = spare.argmax(axis=1), spare.max(axis=1)
            found = most >= 0
            yield order[rows[found]], order[columns[closest[found]]], most[found]


def tree_pairs(sizes: np.ndarray, points: np.ndarray, percent: int) -> Iterator[Pairs]:
    """All possible pairs of points with their spare overlap: boxes of leaves are joined first, then the points of leaves that remain."""
    order = np.lexsort((points[:, :COORDINATES].argmax(axis=1), sizes))
    leaves = [order[k : k + LEAF] for k in range(0, len(order), LEAF)]
    corners = np.stack([points[leaf, :COORDINATES].max(axis=0) for leaf in leaves])
    smallest = np.array([sizes[leaf].min() for leaf in leaves])
    largest = np.array([sizes[leaf].max() for leaf in leaves])
    for k, leaf in enumerate(leaves):
        near = np.flatnonzero(100 * largest[k] >= percent * smallest[k:]) + k
        # A full corner says nothing about the overlap, whatever the smallest sizes are.
        full = (np.minimum(corners[k], corners[near]) == FULL).any(axis=1)
        near = near[full | (spare_overlap(smallest[k], corners[k], smallest[near], corners[near], percent) >= 0)]
        for other in near:
            spare = spare_overlap(sizes[leaf, None], points[leaf, None], sizes[None, leaves[other]], points[None, leaves[other]], percent)
            a, b = np.nonzero(spare >= 0)
            keep = a < b if other == k else slice(None)
            a, b = a[keep], b[keep]
            yield leaf[a], leaves[other][b], spare[a, b]


def closest_partners(cells: np.ndarray, component: np.ndarray, pairs: Pairs) -> tuple[np.ndarray, np.ndarray]:
    """Choose each component's closest pairs in its cell; return which pairs are chosen and which others are left out.

    A pair counts for the component with fewer rows in the cell, so that a large one isn't compared row by row.
    """
    a, b, spare = pairs
    _, code, rows = np.unique(np.stack([cells, component]), axis=1, return_inverse=True, return_counts=True)
    owner = np.where(rows[code[a]] < rows[code[b]], code[a], code[b])
    order = np.lexsort((-spare, owner))
    starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < PARTNERS], order[rank >= PARTNERS]


def _branch_pairs(members: DataFrame, percent: int, extent: str) -> DataFrame:
    """Distinct pairs ``a < b`` of sets that meet in a branch and may be similar.

    ``extent`` says which: ``neighbours`` of each set, ``closest`` partners of
    each component, or ``all``.  ``unfinished`` names, on one of
    its pairs, a branch where closest partners left others out, and is NULL elsewhere.

    ``members`` holds ``branch, cell, set_id, n_shingles, place, point,
    component, block``; rows of a branch and cell are compared in one task.  A
    pair is taken up in the first branch that it shares, after whose ``place``
    enough shingles must be left on both sides.
    """
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(rows: pa.Table) -> pa.Table:
            branch, cell, nodes, sizes, places, component, block = (
                rows[c].to_numpy() for c in ("branch", "cell", "set_id", "n_shingles", "place", "component", "block"))
            points = np.frombuffer(b"".join(rows["point"].to_pylist()), np.uint8).reshape(-1, COORDINATES + PARITIES // 8)
            starts = np.flatnonzero(np.r_[True, (branch[1:] != branch[:-1]) | (cell[1:] != cell[:-1])])
            ends = np.r_[starts[1:], len(branch)]
            crossing = np.repeat(np.minimum.reduceat(block, starts) != np.maximum.reduceat(block, starts), ends - starts)

            def open_pairs(a: np.ndarray, b: np.ndarray, spare: np.ndarray) -> Pairs:
                left = np.minimum(sizes[a] - places[a], sizes[b] - places[b])
                new = (component[a] != component[b]) & ((100 + percent) * left >= percent * (sizes[a] + sizes[b]))
                new &= ~crossing[a] | (block[a] != block[b])  # pairs within a block belong to the block's own cell
                return a[new], b[new], spare[new]

            found = []
            # A branch that fits one leaf needs no boxes: all such branches are compared together, step by step.
            end_of = np.repeat(np.where(ends - starts <= LEAF, ends, 0), ends - starts)
            for step in range(1, 3 if extent == "neighbours" else LEAF):
                a = np.flatnonzero(end_of > np.arange(len(branch)) + step)
                if not len(a):
                    break
                a, b, _ = open_pairs(a, a + step, a)
                for k in range(0, len(a), 50_000):
                    x, y = a[k : k + 50_000], b[k : k + 50_000]
                    spare = spare_overlap(sizes[x], points[x], sizes[y], points[y], percent)
                    found.append((x[spare >= 0], y[spare >= 0], spare[spare >= 0]))
            for s, e in zip(starts[ends - starts > LEAF], ends[ends - starts > LEAF], strict=True):
                near = neighbour_pairs(sizes[s:e], points[s:e], nodes[s:e], percent) if extent == "neighbours" else tree_pairs(sizes[s:e], points[s:e], percent)
                found.extend(open_pairs(a + s, b + s, spare) for a, b, spare in near)
            a, b, spare = (np.concatenate([np.zeros(0, np.int64), *(pairs[k] for pairs in found)]) for k in range(3))
            marked = np.zeros(len(a), bool)
            if extent == "closest":
                cells = np.repeat(np.arange(len(starts)), ends - starts)
                chosen, others = closest_partners(cells, component, (a, b, spare))
                a, b, left_out = a[chosen], b[chosen], cells[a[others]]
                in_cells, first = np.unique(cells[a], return_index=True)
                marked = np.isin(np.arange(len(a)), first[np.isin(in_cells, left_out)])
            pairs = [np.minimum(nodes[a], nodes[b]), np.maximum(nodes[a], nodes[b])]
            table = pa.table([*pairs, pa.array(branch[a], mask=~marked)], names=["a", "b", "unfinished"])
            return table.group_by(["a", "b", "unfinished"]).aggregate([]).combine_chunks()

        waiting: list[pa.RecordBatch] = []  # rows of a group that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            rows = pa.Table.from_batches(waiting)
            last = pc.and_(pc.equal(rows["branch"], rows["branch"][-1]), pc.equal(rows["cell"], rows["cell"][-1]))
            complete = rows.num_rows - pc.sum(last).as_py()
            if complete:
                yield from emit(rows.slice(0, complete)).to_batches()
                waiting = rows.slice(complete).to_batches()
        if waiting:
            yield from emit(pa.Table.from_batches(waiting)).to_batches()

    columns = ["branch", "cell", "set_id", "n_shingles", "place", "point", "component", "block"]
    return members.select(columns).repartition("branch", "cell").sortWithinPartitions("branch", "cell", "n_shingles").mapInArrow(search, "a long, b long, unfinished long").distinct()


def connect(links: DataFrame, folder: str) -> DataFrame:
    """Return ``node, component`` for every node of ``links`` (``a, b``), the component being its smallest node.

    Each round joins every node to its smallest neighbour and keeps the links
    between the joined groups, so the number of rounds grows with the logarithm
    of the longest chain.  Rounds are written to ``folder``.
    """
    spark, round_number = links.sparkSession, 0
    joined = None
    while True:
        links.select("a", "b").where("a <> b").distinct().write.parquet(f"{folder}/links-{round_number}")
        links = spark.read.parquet(f"{folder}/links-{round_number}")
        if links.isEmpty():
            return joined if joined is not None else spark.createDataFrame([], "node long, component long")
        both = links.union(links.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component"))
        step.write.parquet(f"{folder}/step-{round_number}")
        step = spark.read.parquet(f"{folder}/step-{round_number}")
        if joined is None:
            joined = step
        else:
            later = step.select(F.col("node").alias("component"), F.col("component").alias("further"))
            joined = joined.join(later, "component", "left").select("node", F.coalesce("further", "component").alias("component"))
        joined.write.parquet(f"{folder}/joined-{round_number}")
        joined = spark.read.parquet(f"{folder}/joined-{round_number}")
        a, b = (step.select(F.col("node").alias(side), F.col("component").alias(f"to_{side}")) for side in "ab")
        links = links.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        round_number += 1


def _joined(components: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Join the components (``set_id, component``) that ``links`` connect; written to ``folder``."""
    a, b = (components.select(F.col("set_id").alias(side), F.col("component").alias(f"to_{side}")) for side in "ab")
    between = links.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
    further = connect(between, folder).select(F.col("node").alias("component"), F.col("component").alias("further"))
    components.join(further, "component", "left").select("set_id", F.coalesce("further", "component").alias("component")).write.parquet(f"{folder}/components")
    return components.sparkSession.read.parquet(f"{folder}/components")


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets really are similar, from the texts of their documents."""
    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles = shingle_sets(batch.column("text"), width)
            ids = np.array([_set_id(s) for s in shingles], np.int64)
            same = ids == batch.column("set_id").to_numpy()  # other texts may share id and key
            lists = pa.array([s.view(np.int64) for s, keep in zip(shingles, same, strict=True) if keep], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(ids[same]), lists], names=["set_id", "shingles"])

    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = sets.select("set_id", F.col("doc_id").alias("holder"), F.col("text_key").alias("held")).join(needed, "set_id")
    held = F.col("doc_id").eqNullSafe(F.col("holder")) & (F.col("text_key") == F.col("held"))
    shingles = wanted.join(texts, held).select("set_id", "text").mapInArrow(expand, "set_id long, shingles array<long>").dropDuplicates(["set_id"])
    a, b = (shingles.select(F.col("set_id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(a, "a").join(b, "b").where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def link_documents(df: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row.

    Rows are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` per cent or more.  ``component_id`` is the
    smallest id that a row reaches through links, its own included.  Rows
    without words are linked with nothing.  Rows that share an id keep their own
    sets and links.  Rows with a NULL id take part, and have no component where
    they reach no id.
    """
    spark, folder = df.sparkSession, new_output_dir(df.sparkSession, "shingle-join")
    texts = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("text_key", F.xxhash64("text"))
    index_documents(texts, width, percent).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")

    # Equal sets are one node from here on, however many copies there are.
    worded = index.where("n_shingles > 0")
    # Its texts are fetched by the smallest id and a text of that row; rows with a NULL id count only where there are no others.
    held = F.coalesce(F.min_by("text_key", "doc_id"), F.min("text_key"))
    worded.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), held.alias("text_key")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    branches = worded.select("set_id", "branches").dropDuplicates(["set_id"]).select("set_id", F.posexplode("branches").alias("place", "branch"))
    counts = branches.groupBy("branch").agg(F.count("*").alias("size")).where("size > 1")
    branches.join(counts, "branch").write.parquet(f"{folder}/members")
    points = worded.select("set_id", "n_shingles", "point").dropDuplicates(["set_id"])
    members = spark.read.parquet(f"{folder}/members").join(points, "set_id").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    members = members.withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))

    cell: Column = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(other, "block") * F.col("blocks") + F.greatest(other, "block"))
    components, tried = sets.select("set_id", F.col("set_id").alias("component")), None
    for extent in ("neighbours", "closest", "all"):
        if extent == "neighbours":
            cells = members.withColumn("component", F.col("set_id")).withColumn("cell", F.col("block"))
        else:
            placed = members.join(components, "set_id")
            open_branches = placed.groupBy("branch").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("branch")
            cells = placed.join(open_branches, "branch").withColumn("cell", F.explode(cell))
        _branch_pairs(cells, percent, extent).write.parquet(f"{folder}/{extent}")
        found = spark.read.parquet(f"{folder}/{extent}")
        pairs = found.select("a", "b").distinct()
        _verified(pairs.join(tried, ["a", "b"], "left_anti") if tried else pairs, sets, texts, width, percent).write.parquet(f"{folder}/{extent}-links")
        components = _joined(components, spark.read.parquet(f"{folder}/{extent}-links"), f"{folder}/{extent}-joined")
        tried = tried.union(pairs) if tried else pairs
        if extent == "closest":
            members = members.join(found.select(F.col("unfinished").alias("branch")).distinct(), "branch", "left_semi")

    labels = sets.join(components, "set_id")
    smallest = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = labels.join(smallest, "component").select("set_id", "component_id")
    linked = worded.select("doc_id", "n_shingles", "set_id").join(named, "set_id").select("doc_id", "n_shingles", "component_id")
    return linked.union(index.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
