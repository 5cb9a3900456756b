"""Near-duplicate documents by MinHash with tensored banding.

A document's set holds its distinct five-word shingles. Two small collections of
short MinHash bands are computed per set; every pair (one band of each) is a table
key, so `bands` x `bands` tables cost only 2 x `bands` bands of MinHash work.

Keys only propose candidates. Inside a table, sets are ordered by their key and
then by further bands, and each set is compared with its neighbour; the best-linked
set of each band bucket is then compared with the whole bucket. That joins nearly all
copies, in proportion to the rows however large a group is. What is left are sets that share a
bucket but no group yet, such as texts from one template: each of them is compared with all sets of
other groups in its buckets, until a link joins the two groups or no likely pair is left. Small buckets are paired by a join,
large ones compared block by block. Every link is confirmed on the full shingle sets, and groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.components import connected_components
from quillstat.llm.key_filter import split_by_keys
from quillstat.llm.wordgrams import inside, mix, window_hashes, word_slices
from quillstat.session import cut_lineage

SHINGLE_WORDS = 5
BANDS = 7
BAND_ROWS = 3
_HASHES = 2 * BANDS * BAND_ROWS
_FACTORS = mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)
#: Share of equal MinHash values below which a pair can't plausibly reach the threshold:
#: four standard deviations under it.
_SLACK = 4.0
#: Sets of a bucket that are compared with each other in one task, and how many shingles they have in all.
BLOCK_SETS = 3000
BLOCK_SHINGLES = 10_000_000
#: Buckets of up to so many sets are paired by a join, which moves signatures instead of a copy of every set for every bucket.
PAIRED_SETS = 32


def _shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of (first row, distinct shingle hashes text after text, their bounds)."""
    for words in word_slices(texts, lower=True):
        grams = window_hashes(words.hashes, SHINGLE_WORDS)
        keep = np.flatnonzero(inside(words.first, SHINGLE_WORDS))
        owner = np.searchsorted(words.first, keep, side="right") - 1
        grams = grams[keep]
        short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
        whole = [window_hashes(words.hashes[words.first[i]:words.first[i + 1]], int(words.counts[i])) for i in short]
        if len(short):
            owner, grams = np.concatenate((owner, short)), np.concatenate((grams, *whole))
        order = np.lexsort((grams, owner))
        owner, grams = owner[order], grams[order]
        if len(grams):
            new = np.concatenate(([True], (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])))
            owner, grams = owner[new], grams[new]
        yield words.row, grams, np.searchsorted(owner, np.arange(len(words.first)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, grams, first in _shingles(batch.column(1)):
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            signature = np.zeros((len(counts), _HASHES), dtype=np.uint32)
            key = np.zeros((len(counts), 2), dtype=np.uint64)
            if len(full):
                for i, factor in enumerate(_FACTORS):
                    signature[full, i] = np.minimum.reduceat((grams * factor) >> np.uint64(32), first[full])
                key[full, 0] = np.add.reduceat(grams, first[full])
                key[full, 1] = np.add.reduceat(mix(grams), first[full])
            valid = counts == 0
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(counts)), pa.array(counts.astype(np.int64)),
                pa.array([None if e else k.tobytes() for e, k in zip(valid, key)], pa.binary()),
                pa.array([None if e else s.tobytes() for e, s in zip(valid, signature)], pa.binary()),
            ], names=["id", "n_shingles", "set_key", "signature"])


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band: rows x (2 * BANDS)."""
    bands = signature.reshape(len(signature), 2 * BANDS, BAND_ROWS).astype(np.uint64)
    key = np.full(bands.shape[:2], 7, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return key


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, _HASHES)


def _table_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every set and pair of bands: the table key, then two further bands to order by."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            keys, ids = _band_keys(_signatures(part.column(1))), part.column(0).to_numpy(zero_copy_only=False)
            a, b = keys[:, :BANDS], keys[:, BANDS:]
            for i in range(BANDS):
                for j in range(BANDS):
                    table = mix(mix(a[:, i] + np.uint64(i * BANDS + j + 1)) + b[:, j])
                    then = (a[:, (i + 1) % BANDS] & np.uint64(0xFFFFFFFF00000000)) | (b[:, (j + 1) % BANDS] >> np.uint64(32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(table.view(np.int64)), pa.array(then.view(np.int64)), pa.array(ids)], names=["key", "then", "id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of adjacent rows with the same table key, in a partition sorted by key."""
    last_key = last_id = None
    for batch in batches:
        key, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
        if last_key is not None:
            key, ids = np.concatenate(([last_key], key)), np.concatenate(([last_id], ids))
        if not len(key):
            continue
        same = key[1:] == key[:-1]
        x, y = ids[:-1][same], ids[1:][same]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], names=["a", "b"])
        last_key, last_id = key[-1], ids[-1]


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every set and band: the bucket's key, the id, and what else comes with the set's id and signature."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        keys = _band_keys(_signatures(batch.column(1)))
        for i in range(2 * BANDS):
            yield pa.RecordBatch.from_arrays([pa.array(mix(keys[:, i] + np.uint64(i)).view(np.int64)), pa.array(ids), *batch.columns[2:]],
                                             names=["key", "id", *batch.schema.names[2:]])


def _plausible(threshold: float):
    """Drop candidate pairs whose sizes or MinHash agreement rule the threshold out."""
    least = threshold - _SLACK * (threshold * (1 - threshold) / _HASHES) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                agree = (_signatures(batch.column(2)) == _signatures(batch.column(3))).mean(axis=1)
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(agree >= least)) for c in batch.columns[:2]], names=["a", "b"])
    return run


def _linked(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of `others` are similar enough to `one`, by their full shingle sets. No set is empty."""
    size = np.array([len(o) for o in others])
    step, shared = max(1, 1_000_000 // len(one)), []
    for at in range(0, len(others), step):
        part = np.concatenate(others[at:at + step])
        same = one[np.minimum(np.searchsorted(one, part), len(one) - 1)] == part
        shared.append(np.add.reduceat(same, np.cumsum(size[at:at + step]) - size[at:at + step], dtype=np.int64))
    both = np.concatenate(shared)
    return 100 * both >= percent * (len(one) + size - both)


def _across_groups(percent: int):
    """Links between sets from different groups in one block pair of a bucket.

    Rows hold the bucket, its two blocks, the set's own block, id, group, signature and shingles. Each set outside the largest
    group is compared with the others, the likeliest of each group first. One link joins two groups, so only one is returned,
    and the rest of a group is compared only while no link to it is found.
    """
    threshold = percent / 100
    least = threshold - _SLACK * (threshold * (1 - threshold) / _HASHES) ** 0.5

    def run(table: pa.Table) -> pa.Table:
        low, high, own, ids, group = (table[c].to_numpy() for c in ("low", "high", "own", "id", "component"))
        signature = _signatures(table["signature"])
        grams = [np.frombuffer(g.as_buffer(), np.uint64) for g in table["grams"]]
        size = np.array([len(g) for g in grams])
        left, right = own == low, own == high
        names, sizes = np.unique(group, return_counts=True)
        main, group = group == names[sizes.argmax()], group.copy()
        pairs = []
        for side, other in ((left, right), (right, left))[:1 if low[0] == high[0] else 2]:
            theirs = np.flatnonzero(other)
            for i in np.flatnonzero(side & ~main):
                rest = theirs[(group[theirs] != group[i]) & (100 * np.minimum(size[theirs], size[i]) >= percent * np.maximum(size[theirs], size[i]))]
                agree = (signature[rest] == signature[i]).mean(axis=1)
                near, agree = rest[agree >= least], agree[agree >= least]
                near = near[np.lexsort((ids[near], -agree, group[near]))]
                best = np.unique(group[near], return_index=True)[1]
                for tried in (near[best], np.delete(near, best)):
                    tried = tried[group[tried] != group[i]]
                    if len(tried):
                        linked = tried[_linked(grams[i], [grams[j] for j in tried], percent)]
                        for j in linked[np.unique(group[linked], return_index=True)[1]]:
                            pairs.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                            group[group == group[j]] = group[i]
        ends = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})
    return run


def _rest(sets: DataFrame, texts: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share a bucket but no group."""
    grouped = (sets.join(groups, "id", "left").select("id", "signature", F.col("n_shingles").alias("size"), F.coalesce("component", "id").alias("component"))
               .mapInArrow(_band_rows, "key long, id long, size long, component long"))
    mixed = cut_lineage(grouped.groupBy("key")
                        .agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"), F.sum("size").alias("size"))
                        .where("x < y").select("key", "n", "size"))
    likely, _ = split_by_keys(grouped.select("key", "id", "component"), "key", mixed.select("key"))
    found = cut_lineage(likely.join(mixed, "key"))

    few = found.where(F.col("n") <= PAIRED_SETS)
    one, two = (few.select("key", F.col("id").alias(end), F.col("component").alias(f"{end}_component")) for end in "ab")
    pairs = one.join(two, "key").where("a < b and a_component <> b_component").select("a", "b").distinct()
    close = _likely(pairs, sets, percent)

    # Every set of a larger bucket goes to all pairs of blocks that hold its own one.
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col("size") / BLOCK_SHINGLES)).cast("int")
    placed = (found.where(F.col("n") > PAIRED_SETS).withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "component"))
    full = _full_sets_of(_ends(close).union(placed.select("id")), texts)
    across = (placed.join(sets.select("id", "signature"), "id").join(full, "id").groupBy("key", "low", "high")
              .applyInArrow(_across_groups(percent), "a long, b long").distinct())
    return _confirmed(close, full, percent).union(cut_lineage(across))


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, grams, first in _shingles(batch.column(1)):
            ids = batch.column(0).slice(row, len(first) - 1)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([grams[first[i]:first[i + 1]].tobytes() for i in range(len(ids))], pa.binary())], names=["id", "grams"])


def _full_sets_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Shingle sets of the texts with these ids. Most other texts are dropped where they are read, before the join shuffles them."""
    ids = ids.distinct()
    likely, _ = split_by_keys(texts, "id", ids)
    return cut_lineage(likely.join(ids, "id", "left_semi").mapInArrow(_full_sets, "id long, grams binary"))


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], names=["a", "b"])
    return run


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the candidate pairs, those that sizes and MinHash values don't rule out."""
    one = sets.select(F.col("id").alias("a"), F.col("n_shingles").alias("na"), F.col("signature").alias("sa"))
    two = sets.select(F.col("id").alias("b"), F.col("n_shingles").alias("nb"), F.col("signature").alias("sb"))
    return cut_lineage(
        pairs.join(one, "a").join(two, "b")
        .where((100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")))
        .select("a", "b", "sa", "sb").mapInArrow(_plausible(percent / 100), "a long, b long"))


def _confirmed(likely: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Of the likely pairs, those whose full shingle sets are similar enough."""
    return cut_lineage(
        likely.join(full.select(F.col("id").alias("a"), F.col("grams").alias("ga")), "a")
        .join(full.select(F.col("id").alias("b"), F.col("grams").alias("gb")), "b")
        .select("a", "b", "ga", "gb").mapInArrow(_confirm(percent), "a long, b long"))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("id"))


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Of the candidate pairs, those whose full shingle sets are similar enough."""
    likely = _likely(pairs, sets, percent)
    return _confirmed(likely, _full_sets_of(_ends(likely), texts), percent)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    Returns one row per input row with a non-null id: the id, n_shingles (set
    size), component_id (smallest id reachable over links) and kept (the row's
    id is the component's). Words are lower-cased A-Z; a text of fewer than five
    words has one shingle, its whole sequence. Null, empty and blank texts have no
    shingles, link with nothing and are kept. Equal sets always link. Other
    columns are ignored, so names can't clash; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    rows = cut_lineage(texts.mapInArrow(_sketch, "id long, n_shingles long, set_key binary, signature binary"))
    sets = cut_lineage(rows.where("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")))

    keyed = sets.select("id", "signature")
    parts = max(8, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    near = (keyed.mapInArrow(_table_rows, "key long, then long, id long")
            .repartitionByRange(parts, "key", "then", "id").sortWithinPartitions("key", "then", "id")
            .mapInArrow(_neighbours, "a long, b long").distinct())
    links = _links(near, sets, texts, percent)

    # The best-linked set of each band bucket is a hub: most of a group of edited copies links to it.
    degree = _ends(links).groupBy("id").agg(F.count("*").alias("n")).where("n > 1")
    buckets = sets.select("id", "signature", "n_shingles").mapInArrow(_band_rows, "key long, id long, size long")
    hubs = buckets.join(degree, "id").groupBy("key").agg(F.max(F.struct("n", -F.col("id"))).alias("top")).select(
        "key", (-F.col("top")["col2"]).alias("hub"))
    spokes = (buckets.join(hubs, "key").where("id <> hub")
              .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
              .join(links, ["a", "b"], "left_anti"))
    links = links.union(_links(spokes, sets, texts, percent))

    links = links.union(_rest(sets, texts, connected_components(links), percent))

    groups = connected_components(links).withColumnRenamed("component", "root")
    by_key = sets.select("id", "set_key").join(groups, "id", "left").select("set_key", F.coalesce("root", "id").alias("component_id"))
    return (rows.select("id", "n_shingles", "set_key").join(by_key, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
