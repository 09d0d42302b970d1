"""Looking words up in a word list inside a projection, at the same cost for lists of any length."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_lookup(entries: dict[str, str]) -> Callable[[Column], Column]:
    """A function from a word column to the word's value, NULL for words not listed.

    The list becomes one constant in the plan: an array of small maps, indexed
    by a hash of the word.  Word lists are model state, so they don't grow with
    the rows they are applied to.
    """
    size = max(1, len(entries))
    buckets: list[dict[str, str]] = [{} for _ in range(size)]
    for word, value in entries.items():
        buckets[zlib.crc32(word.encode()) % size][word] = value
    table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,string>>")

    def look_up(word: Column) -> Column:
        return F.try_element_at(F.get(table, (F.crc32(word) % size).cast("int")), word)

    return look_up
