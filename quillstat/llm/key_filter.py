"""A compact filter that spares rows without partners the way through a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, 64 to a row: the broadcast table never has more than FILTER_BITS / 64 rows.
FILTER_BITS = 1 << 24


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` may be in `keys` (one column) and those where it certainly isn't.

    The keys are folded into a bit table of bounded size that every task holds. With very many keys
    more rows end up on the first side, which costs the join that follows some time but
    never a match. Null keys are on the second side. Both parts keep the columns of `rows`.
    """
    def place(c) -> tuple:
        at = F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
        return F.shiftright(at, 6), F.pmod(at, F.lit(64)).cast("int")

    word, bit = place(keys[keys.columns[0]])
    table = (keys.select(word.alias("__word"), bit.alias("__bit")).distinct().groupBy("__word")
             .agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits")))
    word, bit = place(F.col(key))
    marked = (rows.withColumn("__word", word).withColumn("__at", bit).join(F.broadcast(table), "__word", "left")
              .withColumn("__may", F.col(key).isNotNull() & F.coalesce(F.expr("getbit(__bits, __at)") == 1, F.lit(False))))
    return marked.where("__may").select(*rows.columns), marked.where("not __may").select(*rows.columns)
