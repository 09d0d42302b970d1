"""Column expressions shared by the operators that run on DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space besides the blank: tab, line feed, vertical tab, form feed, carriage return.
OTHER_WHITE_SPACE = "\t\n\x0b\x0c\r"


def bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)`` with ``value`` evaluated once, however often the function uses it.

    A column used inside a lambda is otherwise evaluated again for every array
    element whenever the optimizer merges the projection that made it.
    """
    return F.element_at(F.transform(F.array(value), function), 1)


def blanks_only(text: Column) -> Column:
    """``text`` with every ASCII white-space character turned into a blank."""
    for character in OTHER_WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return text


def pieces(text: Column) -> Column:
    """``text`` cut at every ASCII white-space character; runs of them leave empty pieces, NULL gives one."""
    return F.split(blanks_only(F.coalesce(text, F.lit(""))), " ")


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for NULL."""
    return F.filter(pieces(text), lambda piece: piece != "")


def count_characters(text: Column, members: str) -> Column:
    """How many characters of ``text`` the regular-expression class ``[members]`` covers."""
    return F.length(F.regexp_replace(text, f"[^{members}]+", "")).cast("long")
