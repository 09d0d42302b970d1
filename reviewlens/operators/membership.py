"""Splitting a large table by a list of keys, without shuffling rows that can't be on the list.

A short list is sent to every task.  A longer one is first turned into a Bloom
filter of bounded size, which is sent instead: rows whose key is not in the
filter are not on the list, and only the others are shuffled and compared with
the list itself.  The filter is made of blocks, and all bits of a key lie in one
block, so a row looks up a single block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import new_output_dir

#: Keys that are sent to every task as they are; about 30 MB.
MAX_BROADCAST_KEYS = 500_000
#: Bits of a filter for each key, and bits that a key sets.
BITS_PER_KEY = 16
HASHES = 5
#: A block has 1,024 words of 64 bits.  The largest filter takes 128 MB; with
#: more keys than it has room for, it lets more rows pass, and the result stays the same.
BLOCK_WORDS = 1024
MAX_BLOCKS = 1 << 14


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _places(key: Column) -> list[Column]:
    """Places of a key's bits within its block."""
    return [F.pmod(F.xxhash64(key, F.lit(k)), F.lit(64 * BLOCK_WORDS)) for k in range(HASHES)]


def _word(place: Column) -> Column:
    return F.shiftright(place, 6).cast("int")


def _bit(place: Column) -> Column:
    return (place % 64).cast("int")


def _bloom_filter(keys: DataFrame, column: str, blocks: int) -> DataFrame:
    """All blocks as ``block, words``."""
    key = F.col(column)
    bits = keys.select(_block(key, blocks).alias("block"), F.explode(F.array(*_places(key))).alias("place"))
    bits = bits.select("block", _word(F.col("place")).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("place"))).alias("bits"))
    unset = keys.sparkSession.range(blocks * BLOCK_WORDS).select((F.col("id") % blocks).alias("block"), F.floor(F.col("id") / blocks).cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = bits.union(unset).groupBy("block", "word").agg(F.bit_or("bits").alias("bits"))
    in_order = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return words.groupBy("block").agg(F.transform(in_order, lambda word: word["bits"]).alias("words"))


def split_by_keys(df: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``df`` whose ``column`` is not among ``keys``, and those whose is.

    ``keys`` holds the column, repeated or not.  A NULL is never among them.
    Every row of ``df`` is in exactly one result, with its columns unchanged.
    """
    spark = df.sparkSession
    folder = new_output_dir(spark, "keys")
    keys.select(column).where(F.col(column).isNotNull()).distinct().write.parquet(f"{folder}/listed")
    listed = spark.read.parquet(f"{folder}/listed")
    n = listed.count()
    if n <= MAX_BROADCAST_KEYS:
        listed = F.broadcast(listed)
        return tuple(df.join(listed, column, how).select(*df.columns) for how in ("left_anti", "left_semi"))

    blocks = min(MAX_BLOCKS, n * BITS_PER_KEY // (64 * BLOCK_WORDS) + 1)
    _bloom_filter(listed, column, blocks).write.parquet(f"{folder}/filter")
    sieve = F.broadcast(spark.read.parquet(f"{folder}/filter").select(F.col("block").alias("_block"), F.col("words").alias("_words")))
    possible = F.lit(True)
    for place in _places(F.col(column)):
        possible = possible & (F.bit_get(F.get("_words", _word(place)), _bit(place)) == 1)
    sifted = df.join(sieve, _block(F.col(column), blocks) == F.col("_block")).withColumn("_possible", possible & F.col(column).isNotNull())
    others = sifted.where(~F.col("_possible")).select(*df.columns)
    suspects = sifted.where("_possible").select(*df.columns)
    cleared = suspects.join(listed, column, "left_anti").select(*df.columns)
    return others.union(cleared), suspects.join(listed, column, "left_semi").select(*df.columns)
