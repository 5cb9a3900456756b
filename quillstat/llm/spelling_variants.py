"""Spelling variants: words that differ in one character, found through the nodes of two tries.

The nodes of a trie of all words, and of a trie of all words written backwards, are numbered. A word
without its character at place i is then a pair of integers: the node of what stands before and the
node of what stands behind. Words that differ in that character alone have this pair in common, and a
word that lacks the character has it where its own two parts meet. So an equi-join of pairs finds all
neighbours and nothing else, and no pair belongs to more words than there are letters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstat.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """Runs of Latin letters in the text, A-Z in lower case; none for null."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), 0)


def _walk(batches: Iterator[pa.RecordBatch], path: list[int], made: int, first: str) -> Iterator[tuple[str, list[int], int]]:
    """Each key with its nodes, and the number of nodes made so far; `path` has the nodes of `first`, the first key."""
    before = first
    for batch in batches:
        for key in batch.column("key").to_pylist():
            shared = len(commonprefix((before, key)))
            new = len(key) - shared
            path = path[:shared] + list(range(made + 1, made + new + 1))
            made += new
            before = key
            yield key, path, made


def number_trie_nodes(words: DataFrame, key: Column, nodes: str, order: str | None = None) -> DataFrame:
    """Add the column `nodes`: the numbers of the trie's nodes on the way to `key`, the root (0) first.

    `key` must be unique and not null. The keys are sorted over all tasks, so a node's words lie
    together. A first pass finds the nodes that each task makes; from the tasks' first and last words follows where the
    next one goes on. `order`, if given, names a column for the key's place among all keys.
    """
    keyed = cut_lineage(words.withColumn("key", key).repartitionByRange("key").sortWithinPartitions("key").withColumn("part", F.spark_partition_id()))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        head = next(batches, None)
        if head is None:
            return
        first, count = head.column("key")[0].as_py(), 0
        for last, path, made in _walk((b for part in ((head,), batches) for b in part), [-1] * len(first), 0, first):
            count += 1
        yield pa.RecordBatch.from_pylist([{"part": head.column("part")[0].as_py(), "first": first, "last": last, "path": path, "made": made, "size": count}])

    starts, total, place, before, way = {}, 0, 0, "", []
    found = keyed.select("part", "key").mapInArrow(ends, "part long, first string, last string, path array<long>, made long, size long").collect()
    for row in sorted(found, key=lambda r: r.part):
        shared = len(commonprefix((before, row.first)))
        new = len(row.first) - shared
        start = way[:shared] + list(range(total + 1, total + new + 1))
        total += new
        starts[row.part] = (row.first, start, total, place)
        before, way = row.last, [start[i] if x < 0 else total + x for i, x in enumerate(row.path)]
        total, place = total + row.made, place + row.size
    known = words.sparkSession.sparkContext.broadcast(starts)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = None
        for batch in batches:
            if not batch.num_rows:
                continue
            first, path, made, at = known.value[batch.column("part")[0].as_py()] if walk is None else walk
            paths = []
            for first, path, made in _walk(iter((batch,)), path, made, first):
                paths.append([0, *path])
            places = pa.array(range(at, at + batch.num_rows), pa.int64())
            walk = first, path, made, at + batch.num_rows
            kept = batch.select([c for c in batch.schema.names if c not in ("key", "part")])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(paths, pa.list_(pa.int64())), *[places] * bool(order)], names=names)

    names = [*words.columns, nodes, *[order] * bool(order)]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema) + f", `{nodes}` array<long>" + f", `{order}` long" * bool(order)
    return keyed.mapInArrow(number, schema)


def _neighbours(words: DataFrame) -> DataFrame:
    """Number of neighbours of each word that has any, and the most frequent one, as (place, n_near, best: (n, -place))."""
    skipped = F.transform("letters", lambda x, i: F.struct(
        F.get("ahead", i).alias("p"), F.get("behind", F.size("letters") - 1 - i).alias("s"), F.lit(True).alias("skip"),
        # Leaving out any letter of a run of equal ones gives the same word, so only the first one counts.
        ((i == 0) | (x != F.get("letters", i - 1))).alias("fresh")))
    joints = F.transform("ahead", lambda x, i: F.struct(x.alias("p"), F.get("behind", F.size("letters") - i).alias("s"), F.lit(False).alias("skip"), F.lit(False).alias("fresh")))
    pairs = (words.withColumn("letters", F.split("word", ""))
             .select("place", F.struct("n", (-F.col("place")).alias("at")).alias("me"), F.inline(F.concat(skipped, joints))))
    group = Window.partitionBy("p", "s")
    ranked = group.orderBy(F.desc("skip"), F.desc("me")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = pairs.select(
        "place", "me", "skip", "fresh", F.count(F.when(F.col("skip"), 1)).over(group).alias("skips"), F.count(F.when(F.col("fresh"), 1)).over(group).alias("longer"),
        F.max(F.when(F.col("fresh"), F.col("me"))).over(group).alias("best_longer"), F.max(F.when(~F.col("skip"), F.col("me"))).over(group).alias("shorter"),
        F.first("me").over(ranked).alias("one"), F.nth_value(F.when(F.col("skip"), F.col("me")), 2).over(ranked).alias("two"))
    other = F.when(F.col("one") == F.col("me"), F.col("two")).otherwise(F.col("one"))
    shorter = F.when(F.col("fresh"), F.col("shorter"))
    near = F.when(F.col("skip"), F.col("skips") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)).otherwise(F.col("longer"))
    best = F.when(F.col("skip"), F.greatest(other, shorter)).otherwise(F.col("best_longer"))
    return met.select("place", near.alias("near"), best.alias("best")).where("near > 0").groupBy("place").agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))


def group_spelling_variants(occurrences: DataFrame, word_col: str = "word", least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Find the usual form of every rare spelling.

    `occurrences` has a row for each occurrence of a word. Words are the distinct values of at least `least_letters`
    code points that occur `least_count` times or more; nulls and other columns are ignored. Two words are near if they
    differ by one inserted, deleted or replaced code point.

    Returns per word: word, form (its most frequent near word, if that occurs at least `ratio` times as often; ties go to
    the smaller in code-point order), root (the last word on the way from form to form; the word itself without a
    form), n (occurrences), n_near (near words) and form_n (occurrences of form).
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in circles")
    counts = cut_lineage(occurrences.select(F.col(word_col).alias("word")).where(F.char_length("word") >= least_letters)
                         .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    most = counts.agg(F.max("n")).first()[0] or 1
    ahead = number_trie_nodes(counts, F.col("word"), "ahead", order="place")
    words = cut_lineage(number_trie_nodes(ahead, F.reverse("word"), "behind"))
    near = _neighbours(words).withColumn("form_n", F.col("best.n")).withColumn("form_at", -F.col("best.at"))
    has_form = F.col("form_n") >= ratio * F.col("n")
    judged = cut_lineage(words.select("place", "word", "n").join(near, "place", "left")
                         .select("place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("form_at")).alias("form_at"),
                                 F.when(has_form, F.col("form_n")).alias("form_n")))
    # Each form is `ratio` times as frequent as the last, so a way has few steps; every round doubles the steps taken.
    roots = judged.where("form_at is not null").select("place", F.col("form_at").alias("root_at"))
    steps = math.log(max(1, most / least_count), ratio)
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("place").alias("root_at"), F.col("root_at").alias("next_at"))
        roots = roots.join(further, "root_at", "left").select("place", F.coalesce("next_at", "root_at").alias("root_at"))
    spelled = judged.select(F.col("place").alias("at"), F.col("word").alias("text"))
    return (judged.join(roots, "place", "left")
            .join(spelled.select(F.col("at").alias("form_at"), F.col("text").alias("form")), "form_at", "left")
            .join(spelled.select(F.col("at").alias("root_at"), F.col("text").alias("root")), "root_at", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.col("n_near").cast("long").alias("n_near"), "form_n"))
