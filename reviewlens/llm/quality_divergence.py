"""Rule-based document quality: does a text use characters and common words as its language does?

Every text becomes two histograms, one of character classes and one of the
commonest words of its language.  Each is compared with the average histogram
of that language in the collection by Jensen-Shannon distance.  Short texts have
noisy histograms, so a comparison counts only above a minimum length.  Two
plain rules come first: too few words, or mostly repeated passages.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.columns import OTHER_WHITE_SPACE, bound, count_characters, pieces
from reviewlens.session import new_output_dir

#: The commonest words of each known language; other languages share the last entry.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "was", "for", "on"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "des", "ein"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "est", "que"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "": ["the", "de", "la", "in", "a", "en", "der", "die", "el", "le", "et", "und"],
}
SYMBOLS = "#*$%&|<>"
#: Character classes of the histogram besides white space and SYMBOLS; all other characters form the last class.
CAPITALS, MARKS = "A-Z", r"!?.,;:'\"()\-"

MIN_WORDS = 50
#: Lengths from which a histogram is compared, and the largest distance that a good text may have.
MIN_CHARS_COMPARED, MAX_CLASS_DISTANCE = 200, 0.2
MIN_WORDS_COMPARED, MAX_WORD_DISTANCE = 200, 0.24

_POSITION_BITS = 24


def repeated_window_words(word_list: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs at least twice in the text.

    Window hashes carry their position in the low bits, so one sort brings
    equal windows together; neighbours are then compared word by word.
    ``word_list`` is best a column of its own, not an expression, since it is
    looked up for every repeat.
    """
    mask = (1 << _POSITION_BITS) - 1

    def windows(hashes: Column) -> Column:
        def packed(first: Column, at: Column) -> Column:
            key = F.xxhash64(first, *[F.get(hashes, at + k) for k in range(1, width)])
            return key.bitwiseAND(F.lit(~mask)).bitwiseOR(at.cast("long"))

        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0))), packed)

    def equal_neighbours(ordered: Column) -> Column:
        """Positions of neighbouring windows whose hashes agree, as one number each: two positions of 24 bits."""
        return F.filter(F.transform(ordered, lambda x, j: F.when(
            F.shiftright(x.bitwiseXOR(F.get(ordered, j + 1)), _POSITION_BITS) == 0,
            F.shiftleft(x.bitwiseAND(F.lit(mask)), _POSITION_BITS).bitwiseOR(F.get(ordered, j + 1).bitwiseAND(F.lit(mask))))), lambda pair: pair.isNotNull())

    def places(pair: Column) -> tuple[Column, Column]:
        return F.shiftright(pair, _POSITION_BITS).cast("int"), pair.bitwiseAND(F.lit(mask)).cast("int")

    def same_words(pair: Column) -> Column:
        a, b = places(pair)
        same = F.lit(True)
        for k in range(width):
            same = same & (F.get(word_list, a + k) == F.get(word_list, b + k))
        return same

    ordered = F.sort_array(bound(F.transform(word_list, lambda w: F.xxhash64(w)), windows))
    repeats = F.filter(bound(ordered, equal_neighbours), same_words)
    covered = F.transform(repeats, lambda pair: F.array(*[place + k for place in places(pair) for k in range(width)]))
    return F.size(F.array_distinct(F.flatten(covered))).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(" " + OTHER_WHITE_SPACE)) != "")
    return bound(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long")


def _shares(counts: list[Column], total: Column) -> Column:
    """A histogram over the counted classes and the rest of ``total``."""
    rest = total
    for count in counts:
        rest = rest - count
    return F.transform(F.array(*counts, F.greatest(rest, F.lit(0))), lambda c: c / F.greatest(total, F.lit(1)))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms: 0 for equal ones, 1 for ones without overlap."""
    def half(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda a, b: half(a, b) + half(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda total, part: total + part) / 2, F.lit(0.0)))


def text_statistics(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts and histograms of every row's whole text; NULL texts are empty, NULL and unknown languages share ``''``."""
    known = F.col(lang_col).isin([lang for lang in COMMON_WORDS if lang])
    lists = F.create_map(*[part for lang, ws in COMMON_WORDS.items() for part in (F.lit(lang), F.array(*map(F.lit, ws)))])
    everyone = sorted({word for ws in COMMON_WORDS.values() for word in ws})

    def common_counts(ws: Column, common: Column) -> Column:
        hits = F.filter(ws, lambda w: w.isin(everyone))
        return bound(hits, lambda hs: F.transform(common, lambda c: F.size(F.filter(hs, lambda h: h == c)).cast("long")))

    rows = df.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.when(known, F.col(lang_col)).otherwise("").alias("lang"),
    ).withColumn("pieces", pieces(F.col("text"))).withColumn("words", F.filter("pieces", lambda piece: piece != ""))
    counted = rows.select(
        "doc_id", "lang",
        F.length("text").cast("long").alias("n_chars"),
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.size("pieces") + 1).cast("long").alias("word_chars"),
        count_characters(F.col("text"), SYMBOLS).alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        count_characters(F.col("text"), CAPITALS).alias("capitals"),
        count_characters(F.col("text"), MARKS).alias("marks"),
        common_counts(F.col("words"), F.element_at(lists, F.col("lang"))).alias("common"),
    )
    classes = _shares([F.col("n_chars") - F.col("word_chars"), *map(F.col, ("n_symbols", "capitals", "marks"))], F.col("n_chars"))
    seen = F.aggregate("common", F.lit(0).cast("long"), lambda total, c: total + c)
    common = F.transform(F.concat("common", F.array(F.col("n_words") - seen)), lambda c: c / F.greatest(F.col("n_words"), F.lit(1)))
    return counted.select("doc_id", "lang", "n_chars", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          classes.alias("class_shares"), common.alias("common_shares"))


def judge_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Judge every row: its counts, ``class_distance``, ``word_distance``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words and texts with more than half of
    their words in repeated three-word windows.  A language's reference is the
    average over all its texts that pass those rules; where none does, nothing
    is compared.  Each row is judged by itself, so repeated rows and NULL ids
    keep their own verdicts; NULL and empty texts fail.
    """
    folder = new_output_dir(df.sparkSession, "text-statistics")
    text_statistics(df, id_col, text_col, lang_col).write.parquet(folder)
    statistics = df.sparkSession.read.parquet(folder).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))

    n_classes, n_common = 5, len(COMMON_WORDS[""]) + 1
    references = statistics.where(~F.col("base_failed")).groupBy("lang").agg(
        F.array(*[F.avg(F.get("class_shares", F.lit(k))) for k in range(n_classes)]).alias("class_reference"),
        F.array(*[F.avg(F.get("common_shares", F.lit(k))) for k in range(n_common)]).alias("common_reference"),
    )  # one row for each language of COMMON_WORDS at most
    compared = statistics.join(F.broadcast(references), "lang", "left").select(
        "doc_id", "n_chars", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("n_chars") >= MIN_CHARS_COMPARED, divergence(F.col("class_shares"), F.col("class_reference"))).alias("class_distance"),
        F.when(F.col("n_words") >= MIN_WORDS_COMPARED, divergence(F.col("common_shares"), F.col("common_reference"))).alias("word_distance"),
    )
    strange = (F.coalesce("class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE) | (F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE)
    return compared.withColumn("kept", ~F.col("base_failed") & ~strange)
