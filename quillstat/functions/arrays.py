"""Array and text column functions: sums over nested lists and numeric tokens in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed ASCII integer at the start of a token: the text start or a blank,
# tab or line break, then an optional sign and the digit run (captured).
LEADING_INTEGER = r"(?:^|[ \t\r\n])([+-]?[0-9]+)"


def sum_over(items: Column, term) -> Column:
    """Sum of `term(element)` over an array; null terms add nothing, an empty array gives 0."""
    return F.aggregate(items, F.lit(0.0), lambda acc, x: acc + F.coalesce(term(x).cast("double"), F.lit(0.0)))


def max_leading_integer(text: Column) -> Column:
    """Largest integer that starts any blank-separated token of `text`, floored at 0.

    A token counts when it begins with an optional sign and ASCII digits; the
    value is that sign and digit run ('42kg' gives 42). Values outside the
    64-bit range are ignored. Null text gives 0.
    """
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LEADING_INTEGER), 1)
    values = F.transform(found, lambda t: t.try_cast("bigint"))
    return F.greatest(F.coalesce(F.array_max(values), F.lit(0)), F.lit(0)).cast("bigint")
