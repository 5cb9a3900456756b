"""Column expressions over texts: words, lines and values bound once inside an expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words: space and \x09-\x0D.
SPACES = r"[ \t\n\x0B\f\r]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The text's words in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def filled_lines(text: Column) -> Column:
    """Lines, split at \\n, that hold at least one word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))


def windows(tokens: Column, size: int) -> Column:
    """Hashes of every run of `size` tokens; empty when there are fewer. `tokens` must be a bound value."""
    return F.transform(F.slice(tokens, 1, F.greatest(F.size(tokens) - (size - 1), F.lit(0))),
                       lambda x, i: F.xxhash64(x, *[F.get(tokens, i + k) for k in range(1, size)]))
