"""A hash manifest of a dataset: a tree of digests that proves each row's place in it.

The rows of each group (a source, say) are the leaves of one tree, in the order
of their ids; the tops of these trees, ordered by group, are the leaves of
another, whose top is the digest of the whole dataset.  Sixteen neighbours make
one node of the level above.

Only every second level is stored, as blocks of 256 neighbours.  A proof needs
the siblings of a row on all levels: those in between are computed again, block
by block, from the stored nodes below them, and never written.  Leaves are
numbered by a range partitioning, so a group of any size is spread over many
tasks, and no task holds more than a block together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.columns import bound

#: Neighbours that make one node of the level above.
FAN = 16
#: Levels from one stored level to the next, and the nodes of a stored block.
STRIDE = 2
BLOCK = FAN**STRIDE

#: Siblings on each level, from the leaf to the top: digests before and after the node, joined.
PROOF_TYPE = "array<struct<before:string,after:string>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values: each as its UTF-8 length, a colon and the value, or ``-`` for NULL."""

    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def _level_above(digests: Column) -> Column:
    """Digests of each run of ``FAN`` neighbours; the last run may be shorter."""
    runs = F.sequence(F.lit(0), ((F.size(digests) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(digests, run * FAN + 1, F.lit(FAN)), ""), 256))


def _block_top(nodes: Column, total: Column) -> Column:
    """Digest of a whole block; a tree whose level has a single node doesn't rise further."""

    def rise(digests: Column, level: int) -> Column:
        if level == STRIDE:
            return F.get(digests, F.lit(0))
        return bound(F.when(total > FAN**level, _level_above(digests)).otherwise(digests), lambda above: rise(above, level + 1))

    return bound(F.transform(nodes, lambda node: node["digest"]), lambda digests: rise(digests, 0))


def _siblings(digests: Column, place: Column) -> Column:
    """The neighbours in the run of the node at ``place``, before and after it."""
    inside = place % FAN
    return F.struct(
        F.array_join(F.slice(digests, place - inside + 1, inside), "").alias("before"),
        F.array_join(F.slice(digests, place + 2, FAN - 1 - inside), "").alias("after"),
    )


def _with_proofs(nodes: Column, total: Column, above: Column) -> Column:
    """Each node of a block with its siblings inside the block, followed by the block's own proof."""

    def prove(levels: list[Column]) -> Column:
        if len(levels) < STRIDE:
            return bound(_level_above(levels[-1]), lambda level: prove([*levels, level]))

        def steps(place: Column) -> list[Column]:
            return [F.when(total > FAN**k, F.array(_siblings(level, (place / FAN**k).cast("int")))).otherwise(F.array().cast(PROOF_TYPE)) for k, level in enumerate(levels)]

        return F.transform(nodes, lambda node, place: F.struct(node.alias("node"), F.concat(*steps(place), above).alias("proof")))

    return bound(F.transform(nodes, lambda node: node["digest"]), lambda leaves: prove([leaves]))


def _write_numbered(leaves: DataFrame, folder: str) -> DataFrame:
    """Add ``idx``, a leaf's place in its ``tree`` by ``key`` and digest, and ``total``, the tree's leaves.

    ``leaves`` must be a written table, as it is read twice.
    """
    ordered = leaves.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key", "digest")
    ordered.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}).write.parquet(f"{folder}/ordered")
    placed = leaves.sparkSession.read.parquet(f"{folder}/ordered")
    # A tree has one row for each part that holds leaves of it.
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return placed.join(parts, ["tree", "part"]).withColumn("idx", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Gather up to ``BLOCK`` neighbours in one row."""
    carried = [c for c in nodes.columns if c not in ("tree", "total", "idx")]
    return nodes.groupBy("tree", "total", F.expr(f"idx div {BLOCK}").alias("block")).agg(F.sort_array(F.collect_list(F.struct("idx", *carried))).alias("nodes"))


def _write_forest(leaves: DataFrame, folder: str) -> DataFrame:
    """Store every second level of each tree; return ``tree, digest`` of their tops."""
    spark = leaves.sparkSession
    nodes, level = _write_numbered(leaves, folder), 0
    while True:
        _in_blocks(nodes).write.parquet(f"{folder}/level-{level}")
        blocks = spark.read.parquet(f"{folder}/level-{level}")
        tops = blocks.select("tree", "total", F.col("block").alias("idx"), _block_top(F.col("nodes"), F.col("total")).alias("digest"))
        nodes = tops.withColumn("total", F.ceil(F.col("total") / BLOCK))
        if (blocks.agg(F.max("total")).first()[0] or 0) <= BLOCK:
            return nodes.select("tree", "digest")
        level += STRIDE


def write_manifest(df: DataFrame, folder: str, columns: list[str], group_col: str = "source", id_col: str = "doc_id", keep: list[str] | None = None) -> None:
    """Write the manifest of ``df`` into the new folder ``folder``.

    A leaf is the :func:`row_digest` of ``columns``.  Leaves ascend by id, NULL
    first, and rows with the same id by digest, so repeated rows have places of
    their own.  Rows without a group form the first group.  ``keep`` names
    further columns that :func:`read_proofs` shall return; others are left out,
    whatever their names.  An empty table gives a manifest without proofs.
    """
    spark = df.sparkSession
    # Groups compare by their bytes, and the mark before a name puts the NULL group first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    kept = F.struct(F.lit(True).alias("row"), *[F.col(c).alias(f"kept_{c}") for c in keep or []])
    df.select(tree.alias("tree"), F.col(id_col).alias("key"), row_digest(*columns).alias("digest"), kept.alias("kept")).write.parquet(f"{folder}/leaves")
    tops = _write_forest(spark.read.parquet(f"{folder}/leaves"), f"{folder}/groups")
    tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest").write.parquet(f"{folder}/tops")
    _write_forest(spark.read.parquet(f"{folder}/tops"), f"{folder}/whole").write.parquet(f"{folder}/root")


def _proofs_below(spark: SparkSession, folder: str, tops: DataFrame) -> DataFrame:
    """Carry the proofs of the trees' tops down to their leaves: ``node, proof`` and the other columns of ``tops``."""
    most, level = spark.read.parquet(f"{folder}/level-0").agg(F.max("total")).first()[0] or 0, 0
    while most > BLOCK:
        most, level = -(-most // BLOCK), level + STRIDE
    carried = [c for c in tops.columns if c not in ("tree", "proof")]
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for stored in range(level, -1, -STRIDE):
        blocks = spark.read.parquet(f"{folder}/level-{stored}").join(above, ["tree", "block"])
        proven = blocks.select("tree", *carried, F.explode(_with_proofs(F.col("nodes"), F.col("total"), F.col("proof"))).alias("found"))
        above = proven.select("tree", *carried, F.col("found.node").alias("node"), F.col("found.proof").alias("proof"), F.col("found.node.idx").alias("block"))
        if stored:
            above = above.drop("node")
    return above.drop("tree", "block")


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``id, leaf, subroot, root, proof`` and the kept columns for every row of the manifest in ``folder``.

    ``subroot`` is the top of the row's group, ``root`` that of the dataset.
    ``proof`` lists the siblings on each level, with which :func:`fold` gets
    from the leaf to the root.
    """
    # One row holds the root, so this join sends one digest to every task.
    root = spark.read.parquet(f"{folder}/root").select("tree", F.col("digest").alias("root"), F.array().cast(PROOF_TYPE).alias("proof"))
    groups = _proofs_below(spark, f"{folder}/whole", root).select(F.col("node.key").alias("tree"), F.col("node.digest").alias("subroot"), "root", "proof")
    rows = _proofs_below(spark, f"{folder}/groups", groups)
    kept = [name for name in rows.schema["node"].dataType["kept"].dataType.names if name.startswith("kept_")]
    return rows.select(F.col("node.key").alias("id"), F.col("node.digest").alias("leaf"), "subroot", "root", "proof",
                       *[F.col(f"node.kept.`{name}`").alias(name.removeprefix("kept_")) for name in kept])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the dataset's only for an unchanged row."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
