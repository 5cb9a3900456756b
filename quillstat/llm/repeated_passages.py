"""Removal of passages that repeat across documents, by suffixes grouped on hashed prefixes.

Every word position starts a suffix. Two suffixes meet in a node of the corpus' suffix
tree at depth d when their first d words agree, so a node is named by the hash of its
word path. Nodes of depth `window` or more are the repeats to remove, and only
branches that lead to one are built:

* a suffix's anchor is the smallest short-prefix hash within its first `window` words;
  suffixes that agree to that depth share it. Anchors found in one document only close
  their branch, which leaves a small share of all suffixes;
* the remaining suffixes are partitioned by their path, sorted, and read as a stream in
  which each deep node is a run. A node's smallest document keeps its words. Nodes under
  a very frequent anchor are split over several tasks and settled in a second, small pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.wordgrams import mix, window_hashes, word_slices
from quillstat.session import cut_lineage

PREFIX_WORDS = 8
#: Documents under one anchor that a single task takes; beyond it the anchor's nodes are split.
GROUP_DOCUMENTS = 20_000


def _sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every run of `size` values, by doubling."""
    span = 1
    while 2 * span <= size:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = size - span
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def _anchors_of(words: np.ndarray, window: int) -> np.ndarray:
    """Anchor of every window of the text."""
    short = min(PREFIX_WORDS, window)
    return _sliding_min(window_hashes(words, short), window - short + 1)


def _survey(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(1)):
                anchors, whole = [], []
                for a, b in zip(part.first[:-1], part.first[1:]):
                    if b - a < window:
                        anchors.append(None)
                        whole.append(None)
                        continue
                    words = part.hashes[a:b]
                    anchors.append(np.unique(_anchors_of(words, window)).view(np.int64))
                    whole.append(window_hashes(words, len(words)).tobytes() + window_hashes(mix(words), len(words)).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.row, len(whole)), pa.array(whole, pa.binary()), pa.array(anchors, pa.list_(pa.int64()))],
                    names=["id", "whole", "anchors"])
    return run


def _suffixes(window: int):
    """(path, share, id, at): the deep node of each suffix whose anchor several documents have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in word_slices(batch.column(1)):
                for i, (a, b) in enumerate(zip(part.first[:-1], part.first[1:]), part.row):
                    if b - a < window:
                        continue
                    shared = np.array(batch.column(2)[i].as_py(), dtype=np.int64)
                    tasks = np.array(batch.column(3)[i].as_py(), dtype=np.int64)
                    order = np.argsort(shared)
                    shared, tasks = shared[order], tasks[order]
                    words = part.hashes[a:b]
                    own = _anchors_of(words, window).view(np.int64)
                    slot = np.minimum(np.searchsorted(shared, own), len(shared) - 1)
                    at = np.flatnonzero(shared[slot] == own)
                    path, first = np.unique(window_hashes(words, window)[at].view(np.int64), return_index=True)
                    at = at[first]  # one row for all places of a path in the text
                    n = tasks[slot[at]]
                    share = np.where(n > 1, int(mix(np.array([ids[i]]).astype(np.uint64))[0] >> np.uint64(8)) % np.maximum(n, 1) + 1, 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(path), pa.array(share.astype(np.int32)), pa.array(np.full(len(at), ids[i])), pa.array(at.astype(np.int32))],
                        names=["path", "share", "id", "at"])
    return run


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read suffixes sorted by (path, share, id); each equal path is one deep node.

    Suffixes of a document behind the node's first are repeats. Of a split node the
    first document's suffixes stay open: another share may hold a smaller one.
    """
    node = None
    for batch in batches:
        if not batch.num_rows:
            continue
        path, share, ids, _ = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        new = np.ones(len(path), dtype=bool)
        new[1:] = (path[1:] != path[:-1]) | (share[1:] != share[:-1])
        start = np.flatnonzero(new)
        lowest = ids[start]
        if node is not None and node[:2] == (path[0], share[0]):
            lowest[0] = node[2]
        node = (path[-1], share[-1], lowest[-1])
        later = ids > lowest[np.cumsum(new) - 1]
        keep = pa.array(later | (share > 0))
        yield pa.RecordBatch.from_arrays([*(c.filter(keep) for c in batch.columns), pa.array(~later).filter(keep)],
                                         names=["path", "share", "id", "at", "open"])


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                gone = 0
                if starts.is_valid:
                    at = np.frombuffer(starts.values.buffers()[1], np.int32)[starts.values.offset:][:len(starts.values)]
                    cover = np.zeros(len(words) + window + 1, dtype=np.int32)
                    if len(at) and at.min() < 0:
                        cover[0] = 1
                    else:
                        paths = window_hashes(next(word_slices(pa.array([text.as_py()]))).hashes, window)
                        at = np.flatnonzero(np.isin(paths, paths[at]))
                        cover[at] += 1
                        cover[at + window] -= 1
                    out = np.cumsum(cover)[:len(words)] > 0
                    gone = int(out.sum())
                    words = [words[i] for i in np.flatnonzero(~out)]
                counts.append(gone + len(words))
                removed.append(gone)
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["id", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Remove words that lie in a passage of `window` words found in a document with a smaller id.

    Returns one row per input row: the id, n_words, n_removed and kept_text (the kept
    words joined by one space). Words are separated by space and \\x09-\\x0D and compared
    as they are; repeats are judged on the input. A null text has no words. A row
    without an id keeps all its words and removes none elsewhere. Ids are unique; equal
    rows that repeat an id count as one document. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    unnamed, texts = texts.where("id is null"), texts.where("id is not null")
    survey = cut_lineage(texts.mapInArrow(_survey(window), "id long, whole binary, anchors array<long>")
                         .where("whole is not null"))
    firsts = survey.groupBy("whole").agg(F.min("id").alias("first"))
    copies = survey.join(firsts, "whole").where("id > first").select("id", F.lit(-1).alias("at"))
    anchors = survey.join(firsts, "whole").where("id = first").select("id", F.explode("anchors").alias("anchor")).distinct()
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select(
        "anchor", F.ceil(F.col("n") / GROUP_DOCUMENTS).alias("tasks"))
    branches = (anchors.join(shared, "anchor").groupBy("id")
                .agg(F.collect_list(F.struct("anchor", "tasks")).alias("b")).select("id", "b.anchor", "b.tasks"))
    suffixes = (texts.join(branches, "id").select("id", "text", "anchor", "tasks")
                .mapInArrow(_suffixes(window), "path long, share int, id long, at int"))
    row = "path long, share int, id long, at int, open boolean"
    found = suffixes.repartition("path", "share").sortWithinPartitions("path", "share", "id").mapInArrow(_repeats, row)
    settled = (found.where("open").select("path", F.lit(0).alias("share"), "id", "at")
               .repartition("path").sortWithinPartitions("path", "id").mapInArrow(_repeats, row))
    starts = (found.where("not open").select("id", "at").union(settled.select("id", "at")).union(copies)
              .groupBy("id").agg(F.collect_list("at").alias("starts")))
    return (texts.join(starts, "id", "left").select("id", "text", "starts")
            .union(unnamed.select("id", "text", F.lit(None).cast("array<int>")))
            .mapInArrow(_cut(window), "id long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))
