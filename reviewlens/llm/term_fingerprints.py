"""Document fingerprints from terms of middling rarity.

Very common terms say nothing about a text and very rare ones change with
every edit, so only terms within a band of inverse document frequency count.
Those form the lexicon, from which many small lexicons are drawn at random.  A
text's terms of one lexicon, sorted and hashed together, give one part of its
fingerprint.  An edit changes only the parts whose terms it touches, so the
share of equal parts measures how alike two texts are.  Long texts hold many
terms of every lexicon, so the lexicons come in three densities.  Everything is
built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.columns import bound

#: A lexicon term occurs in at least and at most these shares of all texts.
BAND = (0.01, 0.3)
#: Small lexicons of each density, and the divisors by which denser ones are thinned.
PARTS = 24
THINNING = (1, 4, 16)
#: Texts with fewer lexicon terms are fingerprinted by all of their terms.
MIN_TERMS = 8
#: Characters that end a term, besides the blank.
BREAKS = "\t\n\x0b\x0c\r.,;:!?\"()|"


def terms(text: Column) -> Column:
    """Hashes of the distinct terms of a text: lower-case runs between white space and punctuation."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), BREAKS, " " * len(BREAKS))
    return F.array_distinct(F.transform(F.split(plain, " "), lambda term: F.xxhash64(term)))


def fit_lexicon(df: DataFrame, text_col: str = "text", band: tuple[float, float] = BAND) -> list[int]:
    """Hashes of the terms within the band of document frequency, counted over all texts.

    Texts hold a limited number of distinct terms, so at most their mean number
    divided by the lower share can pass, however large the collection is.
    An empty table gives an empty lexicon.
    """
    texts = df.count()
    counted = df.select(F.explode(terms(F.col(text_col))).alias("term")).groupBy("term").count()
    empty = F.xxhash64(F.lit(""))
    kept = counted.where((F.col("count") >= max(2, band[0] * texts)) & (F.col("count") <= max(2, band[1] * texts)) & (F.col("term") != empty))
    return sorted(row.term for row in kept.select("term").toLocalIterator())


def fingerprint(text: Column, lexicon: list[int]) -> Column:
    """The fingerprint of a text: four hexadecimal digits for each small lexicon, ``-`` where it has no term.

    Parts are joined by ``.`` and densities by ``/``.  Equal texts have equal
    fingerprints.  NULL and empty texts share one.
    """
    def of_band(all_terms: Column) -> Column:
        known = F.filter(all_terms, lambda term: term.isin(lexicon)) if lexicon else F.array().cast("array<bigint>")
        return bound(known, lambda ts: F.when(F.size(ts) >= MIN_TERMS, ts).otherwise(all_terms))

    def join_parts(ordered: Column) -> Column:
        def part(number: Column) -> Column:
            mine = F.filter(ordered, lambda term: F.pmod(term, F.lit(PARTS)) == number)
            return bound(mine, lambda ts: F.when(F.size(ts) > 0, F.substring(F.lpad(F.hex(F.xxhash64(ts)), 16, "0"), 1, 4)).otherwise("-"))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), part), ".")

    def join_densities(ordered: Column) -> Column:
        def thinned(by: int) -> Column:
            return F.filter(ordered, lambda term: F.pmod(F.shiftright(term, 24), F.lit(by)) == 0)

        return F.concat_ws("/", *[bound(thinned(by), join_parts) for by in THINNING])

    return bound(F.sort_array(bound(terms(text), of_band)), join_densities)


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their fingerprints: 0 to 1, and 1 for equal fingerprints.

    For each density, the share of equal parts among those where either text has
    terms; the result is the largest share that rests on a quarter of the parts.
    """
    def share(pairs: Column) -> Column:
        used = F.filter(pairs, lambda pair: (pair["a"] != "-") | (pair["b"] != "-"))
        return bound(used, lambda u: F.size(F.filter(u, lambda pair: pair["a"] == pair["b"])) / F.greatest(F.size(u), F.lit(PARTS // 4)))

    def density(x: Column, y: Column) -> Column:
        return bound(F.zip_with(F.split(x, r"\."), F.split(y, r"\."), lambda p, q: F.struct(p.alias("a"), q.alias("b"))), share)

    return F.when(a == b, F.lit(1.0)).otherwise(F.array_max(F.zip_with(F.split(a, "/"), F.split(b, "/"), density)))


def with_next(df: DataFrame, id_col: str, columns: list[str], rows_per_range: int = 2_000, max_ranges: int = 50_000) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next smaller id; the last row meets the first.

    Ids are cut into ranges that are ordered side by side.  Each range also
    receives the first row of the range after it, so no row needs a global
    order.  Rows with a NULL id come last.
    """
    key = F.col(id_col).cast("long")
    low, high, rows = df.agg(F.min(key), F.max(key), F.count("*")).first()
    low, high = low or 0, high or 0
    ranges = min(max_ranges, rows // rows_per_range + 1)
    width = max(1, -(-(high - low + 1) // ranges))
    place = F.coalesce(F.floor((key - F.lit(low)) / F.lit(width)), F.lit(-1)).cast("long")

    # At most one row for each range; NULL ids have a range of their own at the end.
    heads = sorted(df.groupBy(place.alias("range")).agg(F.max(key).alias("head")).collect(), reverse=True)
    guests = [(head.head, before.range) for before, head in zip(heads, heads[1:] + heads[:1], strict=True) if head.head is not None]
    guest_table = df.sparkSession.createDataFrame(guests, "guest_id long, guest_range long")
    placed = df.withColumn("_range", place).join(F.broadcast(guest_table), key == F.col("guest_id"), "left")
    dealt = placed.withColumn("_range", F.explode(F.when(F.col("guest_range").isNull(), F.array(F.struct("_range", F.lit(False).alias("guest"))))
                              .otherwise(F.array(F.struct("_range", F.lit(False).alias("guest")), F.struct(F.col("guest_range").alias("_range"), F.lit(True).alias("guest"))))))
    order = "PARTITION BY _range._range ORDER BY _range.guest, {0} DESC NULLS LAST".format(f"`{id_col}`")
    following = dealt.select("*", *[F.expr(f"lead(`{c}`) OVER ({order})").alias(f"next_{c}") for c in columns])
    return following.where(~F.col("_range.guest")).drop("_range", "guest_id", "guest_range")
