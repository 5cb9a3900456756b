"""Removal of lines that repeat across or within documents up to small edits.

Lines are normalised, and their words fall into five groups by first letter. Each group gives one block
of the line's SimHash, so an edited word mostly changes one block, and lines with up to three edited
words agree in two whole blocks. Lines are joined on every pair of blocks: the digest of all
words in the two groups, and for long lines, where edits reach every group, also the SimHash bits.
Lines in the same bucket are ordered by length and compared with their neighbours, which joins nearly
all copies in proportion to the lines. Then every line is compared with all lines of its buckets that are
in another group, so no pair that shares a bucket is left out. Candidates are confirmed by edit
similarity, and each connected group keeps its first line.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstat.llm.components import connected_components
from quillstat.llm.key_filter import split_by_keys
from quillstat.session import cut_lineage

_GROUPS, _BITS = 5, 12
_BLOCK = (1 << _BITS) - 1
_PAIRS = list(combinations(range(_GROUPS), 2))


def _each_group(value: int) -> int:
    return sum(value << _BITS * group for group in range(_GROUPS))


#: Neighbours compared within a bucket before the lines of different groups are.
NEIGHBOURS = 2
#: Lines of a bucket whose comparisons with the others are left to one task.
BLOCK_LINES = 1000
#: Numbers of 64 bits in a line's sketch.
SKETCH_WORDS = 8
#: From this length on, unlike lines are told by their five-letter sequences, not by their ends.
LONG_CHARS = 600
#: Longer lines are first compared piece by piece.
PIECE = 250
#: Below so many words, a pair of groups counts although one of them is empty.
SHORT_WORDS = 12
#: Lines of so many words are also joined on SimHash bits.
LONG_WORDS = 100
#: Above this length a sample of the words, chosen by their hashes, stands for the line in its SimHash.
SAMPLED_CHARS = 1 << 15


def normalised(line: Column) -> Column:
    """Lower-case letters, marks, digits and symbols; anything else is one space, but for a minus sign before a digit."""
    return F.trim(F.lower(F.regexp_replace(line, r"(?:(?!-\p{N})[^\p{L}\p{M}\p{N}\p{S}])+", " ")))


def _words(plain: Column) -> Column:
    """Words; in scripts of three-byte letters, many of which put no spaces, every letter."""
    return F.when(F.octet_length(plain) > 2 * F.length(plain), F.split(F.replace(plain, F.lit(" "), F.lit("")), "")).otherwise(F.split(plain, " "))


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with at least one letter: id, line number, normalised text, its hash and length."""
    return (docs.select("id", F.posexplode(F.split("text", "\n")).alias("line", "raw")).where(F.col("raw").rlike(r"\p{L}"))
            .select("id", "line", normalised(F.col("raw")).alias("plain"))
            .select("*", F.xxhash64("plain").alias("key"), F.length("plain").alias("length")))


def _allowed(length: Column, percent: int) -> Column:
    """Edits that two lines may differ in when the longer one has `length` characters."""
    return F.floor(length * (100 - percent) / 100).cast("int")


def _without_common_ends(x: Column, y: Column) -> Column:
    """x and y without most of what they begin and end with alike, which leaves their edit distance as it is."""
    def step(pair: Column, part: Column) -> Column:
        n = F.ceil(F.least(F.length(pair["x"]), F.length(pair["y"])) / part).cast("int")
        same = F.left(pair["x"], n) == F.left(pair["y"], n)
        return F.struct(*[F.when(same, F.substring(pair[c], n + 1, F.length(pair[c]))).otherwise(pair[c]).alias(c) for c in "xy"])

    def turned(pair: Column) -> Column:
        return F.struct(F.reverse(pair["x"]).alias("x"), F.reverse(pair["y"]).alias("y"))

    parts = F.array(*[F.lit(2 ** k) for k in (1, 1, 1, 2, 2, 3, 3, 4, 4, 5)])
    ahead = F.aggregate(parts, F.struct(x.alias("x"), y.alias("y")), step, turned)
    return F.aggregate(parts, ahead, step)


def _may_be_within() -> Column:
    """False only if x and y are more than `allowed` edits apart; costs far less than their distance.

    Of the edits, one end of the lines has at most half. They also shift where that end stops, by as many
    letters at most, so ends of equal length are no further apart than twice that half. One edit touches five
    sequences of five letters.
    """
    size = "least(5 * allowed div 2, least(length(x), length(y)) div 2)"
    ends = " or ".join(f"levenshtein({end}(x, int({size})), {end}(y, int({size})), int(allowed div 2 * 2)) >= 0" for end in ("left", "right"))
    grams = [f"regexp_extract_all({c}, '(?=(.....))', 1)" for c in "xy"]
    return F.expr(f"if(length(x) < {LONG_CHARS}, {ends}, size(array_except({', '.join(grams)})) <= 5 * allowed)")


def _within() -> Column:
    """Whether rest.x and rest.y are at most `allowed` edits apart.

    The distance costs as much as the bound given to it, so close pairs are settled by small bounds. It also
    grows with the square of the length, so long lines are first compared in pieces, whose distances add up
    to no less than that of the lines.
    """
    def piece(side: str, i: Column) -> Column:
        return F.substring(F.col(f"rest.{side}"), i * PIECE + 1, F.lit(PIECE))

    longer = F.greatest(F.length("rest.x"), F.length("rest.y"))
    pieces = F.aggregate(F.sequence(F.lit(0), F.floor(longer / PIECE).cast("int")), F.lit(0), lambda n, i: n + F.levenshtein(piece("x", i), piece("y", i)))
    exact = F.expr(" or ".join(f"levenshtein(rest.x, rest.y, least({bound}, allowed)) >= 0" for bound in (4, 16, 64, "allowed")))
    return F.when(longer <= PIECE, exact).otherwise((pieces <= F.col("allowed")) | F.expr("levenshtein(rest.x, rest.y, allowed) >= 0"))


def _numbers(plain: Column) -> Column:
    return F.regexp_replace(plain, r"[^\p{N}-]+", " ")


def _hashed(lines: DataFrame) -> DataFrame:
    """id, line, key, length, n (words), SimHash and the digest of each group's words, for every line.

    The SimHash counts, for all groups in one sum, the words that have a bit set. Adding
    2^11 - 1 - n / 2 to a group's count sets its highest bit exactly when more than half of its n words have the bit.
    """
    names = ["id", "line", "key", "length"]
    words = (lines.select(*names, F.explode(_words(F.col("plain"))).alias("word")).select(*names, "word", F.xxhash64("word").alias("h"))
             .withColumn("g", F.ascii("word") % _GROUPS)
             .withColumn("one", F.when((F.col("length") <= SAMPLED_CHARS) | (F.shiftrightunsigned("h", 58) == 0), F.expr(f"shiftleft(1L, {_BITS} * g)"))))
    counts = [F.try_sum(F.when(F.shiftrightunsigned("h", j).bitwiseAND(F.lit(1)) == 1, F.col("one"))).alias(f"s{j}") for j in range(_BITS)]
    # The upper halves of the hashes can't overflow their sum.
    digests = [F.sum(F.when(F.col("g") == g, F.shiftright("h", 32))).alias(f"d{g}") for g in range(_GROUPS)]
    counted = words.groupBy(*names).agg(F.count("*").alias("n"), F.try_sum("one").alias("all"), *counts, *digests)
    half = 1 << _BITS - 1
    lift = F.lit(_each_group(half - 1)) - F.shiftrightunsigned(F.coalesce("all", F.lit(0)), 1).bitwiseAND(F.lit(_each_group(half - 1)))
    bits = [F.shiftrightunsigned((F.coalesce(f"s{j}", F.lit(0)) + F.col("lift")).bitwiseAND(F.lit(_each_group(half))), _BITS - 1 - j) for j in range(_BITS)]
    return counted.withColumn("lift", lift).select(*names, "n", reduce(Column.bitwiseOR, bits).alias("sim"), *[f"d{g}" for g in range(_GROUPS)])


def _buckets(distinct: DataFrame) -> DataFrame:
    """bucket, key, length and size of the bucket, for each bucket that a line shares with others."""
    def block(g: int) -> Column:
        return F.shiftrightunsigned("sim", _BITS * g).bitwiseAND(F.lit(_BLOCK))

    # A short line may have no word in some groups; one word is then enough.
    some = [(F.when(F.col("n") < SHORT_WORDS, F.coalesce(f"d{a}", f"d{b}")).otherwise(F.col(f"d{a}") + F.col(f"d{b}"))).isNotNull() for a, b in _PAIRS]
    exact = [F.when(some[i], F.xxhash64(F.lit(i), f"d{a}", f"d{b}")) for i, (a, b) in enumerate(_PAIRS)]
    bits = [F.when(F.col("n") >= LONG_WORDS, F.xxhash64(F.lit(-1 - i), block(a), block(b))) for i, (a, b) in enumerate(_PAIRS)]
    rows = distinct.select("key", "length", F.explode(F.array(*exact, *bits)).alias("bucket")).where("bucket is not null")
    return rows.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).where("size > 1")


def _plausible(x: str, y: str, percent: int) -> Column:
    """Whether two lines are about as long."""
    return F.abs(F.col(f"{x}.length") - F.col(f"{y}.length")) <= _allowed(F.greatest(f"{x}.length", f"{y}.length"), percent)


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(f"{x}.key", f"{y}.key").alias("a"), F.greatest(f"{x}.key", f"{y}.key").alias("b")]


def _neighbours(buckets: DataFrame, percent: int) -> DataFrame:
    """Pairs of keys whose lines are neighbours in some bucket."""
    order = Window.partitionBy("bucket").orderBy("length", "key")
    line = F.struct("key", "length")
    before = [F.lag(line, k).over(order) for k in range(1, NEIGHBOURS + 1)]
    return (buckets.select(line.alias("l"), F.array(*before).alias("before")).select("l", F.explode("before").alias("p"))
            .where(_plausible("l", "p", percent)).select(*_pair("l", "p")).distinct())


def _sketches(spelled: DataFrame) -> DataFrame:
    """key and s0, s1, ...: for each bit, whether an odd number of the line's three-letter sequences fall on it.

    One edit takes away three sequences at most and brings three, so it turns no more than six bits.
    """
    grams = (spelled.select("key", F.explode_outer(F.regexp_extract_all("plain", F.lit("(?=(...))"), F.lit(1))).alias("gram"))
             .withColumn("h", F.xxhash64("gram")).withColumn("bit", F.expr("if(gram is null, 0L, shiftleft(1L, int(h & 63)))")))
    bits = [F.bit_xor(F.when(F.shiftrightunsigned("h", 6) % SKETCH_WORDS == i, F.col("bit")).otherwise(F.lit(0).cast("long"))).alias(f"s{i}") for i in range(SKETCH_WORDS)]
    return grams.groupBy("key").agg(*bits)


def _across_groups(buckets: DataFrame, spelled: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of keys whose lines share a bucket but no group, unless their sketches rule them out; also the group of b and how far the sketches differ.

    All lines outside a bucket's largest group are compared with all others, so a large group costs nothing by itself.
    """
    grouped = buckets.where(F.col("size") > NEIGHBOURS + 1).join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    mixed = (grouped.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket")
             .agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("groups")).where("groups > 1").select("bucket", "main"))
    rows = cut_lineage(grouped.join(mixed, "bucket"))
    keys = cut_lineage(rows.select("key").distinct())
    mixed_lines = split_by_keys(spelled, "key", keys)[0].join(keys, "key", "left_semi")
    sketched = _sketches(mixed_lines).join(mixed_lines.select("key", "numbers"), "key")
    # Lines that are alike enough fall into the same or adjacent classes of length.
    width = max(log(100 / max(percent, 1)), 0.001)
    rows = cut_lineage(rows.join(sketched, "key").withColumn("class", F.floor(F.log("length") / width)).withColumn("blocks", F.ceil(F.col("size") / BLOCK_LINES).cast("int")))
    line = F.struct("key", "length", "component", "main", *[f"s{i}" for i in range(SKETCH_WORDS)])
    outside = rows.where("component <> main").select("bucket", "numbers", "class", F.pmod(F.xxhash64("key"), "blocks").cast("int").alias("block"), line.alias("l"))
    others = (rows.select("bucket", "numbers", F.explode(F.sequence(F.col("class") - 1, F.col("class") + 1)).alias("class"), "blocks", line.alias("p"))
              .select("bucket", "numbers", "class", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "p"))
    turned = sum((F.bit_count(F.col(f"l.s{i}").bitwiseXOR(F.col(f"p.s{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
    return (outside.join(others, ["bucket", "numbers", "class", "block"])
            .where("l.component <> p.component and (p.component = p.main or l.key < p.key)").where(_plausible("l", "p", percent))
            .withColumn("turned", turned).where(F.col("turned") <= 6 * _allowed(F.greatest("l.length", "p.length"), percent))
            .select(F.col("l.key").alias("a"), F.col("p.key").alias("b"), F.col("p.component").alias("to"), "turned").distinct())


def _still_apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose lines are in different groups; `to` is any line of b's group."""
    sides = (pairs.select("a", "to").distinct().join(groups.select(F.col("id").alias("a"), F.col("component").alias("x")), "a", "left")
             .join(groups.select(F.col("id").alias("to"), F.col("component").alias("y")), "to", "left"))
    return pairs.join(sides.where(F.coalesce("x", "a") != F.coalesce("y", "to")).select("a", "to"), ["a", "to"], "left_semi").select("a", "b")


def _links(pairs: DataFrame, spelled: DataFrame, percent: int) -> DataFrame:
    """Of the candidate pairs, those whose lines are similar enough and hold the same numbers."""
    spelled, _ = split_by_keys(spelled, "key", pairs.select(F.explode(F.array("a", "b"))))
    return (pairs.join(spelled.select(F.col("key").alias("a"), F.col("plain").alias("x"), "numbers"), "a")
            .join(spelled.select(F.col("key").alias("b"), F.col("plain").alias("y"), "numbers"), ["b", "numbers"])
            .withColumn("allowed", _allowed(F.greatest(F.length("x"), F.length("y")), percent))
            .where(_may_be_within())
            .withColumn("rest", F.explode(F.array(_without_common_ends(F.col("x"), F.col("y")))))
            .where(_within()).select("a", "b"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 90) -> DataFrame:
    """Keep one occurrence of each group of lines whose edit similarity is at least `percent` / 100.

    Returns all rows and columns of `docs`, with `text_col` without its repeated lines, and n_removed.
    The occurrence with the smallest id, then line number, stays. Edit similarity is 1 less the
    Levenshtein distance of the normalised lines over the longer one's length. Lines with different
    numbers are never copies, so rows of a table and numbered steps stay. Lines without a letter
    always stay, as do null and empty texts and rows without an id. Rows that repeat an id count as one
    document. A column named n_removed is replaced.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    lines = cut_lineage(_hashed(_lines(texts)))
    same = ["length", "n", "sim", *[f"d{g}" for g in range(_GROUPS)]]
    distinct = cut_lineage(lines.groupBy("key").agg(F.min(F.struct("id", "line")).alias("first"), *[F.first(c).alias(c) for c in same]))
    buckets = cut_lineage(_buckets(distinct))
    pairs = cut_lineage(_neighbours(buckets, percent))

    # Only the first occurrences of candidate lines are read again for their text.
    crowded = buckets.where(F.col("size") > NEIGHBOURS + 1).select("key")
    wanted = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("key")).union(crowded).distinct().join(distinct, "key")
                         .select("key", F.xxhash64("first.id", "first.line").alias("spot"), "first.id", "first.line"))
    raw = texts.select("id", F.posexplode(F.split("text", "\n")).alias("line", "raw")).withColumn("spot", F.xxhash64("id", "line"))
    near, _ = split_by_keys(raw, "spot", wanted.select("spot"))
    same = F.filter(F.array(normalised(F.col("raw"))), lambda plain: F.xxhash64(plain) == F.col("key"))
    spelled = cut_lineage(near.join(wanted, ["spot", "id", "line"]).select("key", F.explode(same).alias("plain"))
                          .withColumn("numbers", F.xxhash64(_numbers(F.col("plain")))))
    links = cut_lineage(_links(pairs, spelled, percent))
    groups = cut_lineage(connected_components(links).withColumnRenamed("id", "key"))
    rest = cut_lineage(_across_groups(buckets, spelled, groups, percent))
    # One link joins two groups, so the likeliest pair of a line and a group is tried before the others.
    likeliest = rest.groupBy("a", "to").agg(F.min(F.struct("turned", "b"))["b"].alias("b")).select("a", "b")
    links = links.union(cut_lineage(_links(likeliest, spelled, percent)))
    apart = cut_lineage(_still_apart(rest, connected_components(links)))
    links = links.union(cut_lineage(_links(apart, spelled, percent)))
    groups = connected_components(links).withColumnRenamed("id", "key")
    grouped = distinct.join(groups, "key", "left").select("key", "first", F.coalesce("component", "key").alias("root"))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("kept"))
    kept = grouped.join(firsts, "root").select("key", "kept")
    removed = cut_lineage(lines.join(kept, "key").where((F.col("id") != F.col("kept.id")) | (F.col("line") != F.col("kept.line")))
                          .groupBy("id").agg(F.collect_set("line").alias("lines")))

    rows = docs.withColumn("__id", F.col(id_col).cast("long"))
    touched, untouched = split_by_keys(rows, "__id", removed.select("id"))
    left = F.array_join(F.filter(F.split(F.col(text_col), "\n"), lambda x, i: ~F.array_contains("__lines", i)), "\n")
    names = [c for c in docs.columns if c.lower() != "n_removed"]
    touched = touched.join(removed.select(F.col("id").alias("__id"), F.col("lines").alias("__lines")), "__id", "left")
    cut = touched.withColumn(text_col, F.when(F.col("__lines").isNull(), F.col(text_col)).otherwise(left))
    return (cut.select(*[F.col(f"`{c}`") for c in names], F.coalesce(F.size("__lines"), F.lit(0)).cast("long").alias("n_removed"))
            .union(untouched.select(*[F.col(f"`{c}`") for c in names], F.lit(0).cast("long").alias("n_removed"))))
