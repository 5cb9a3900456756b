"""Packing documents into fixed-length training sequences, in order.

Documents are laid end to end in id order within each input partition. Where one
sequence ends and the next begins is chosen by dynamic programming: a cut costs
nothing at a document's end, a little at a sentence's end and more elsewhere, and every
padded position costs one. The cheapest start of a sequence that ends at a given cut
is the minimum over a sliding range of earlier cuts, which a monotone queue keeps
at hand, so the choice takes time in proportion to the number of cuts.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quillstat.llm.byte_alphabet import letter_bytes

SENTENCE_CUT = 2
OTHER_CUT = 16
#: Steps between the cuts offered besides document and sentence ends, as a part of the sequence size.
OTHER_STEPS = 64
#: Sequences whose cuts are chosen together.
BLOCK_SEQUENCES = 64
#: White space of this length in one run overflows the fast encoder's pattern matcher; such texts take the slower library.
BLANK_RUN = 100_000
_LONG_BLANKS = re.compile(r"\s{%d}" % BLANK_RUN)
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenIds:
    """Ids of a byte-level BPE vocabulary whose ids follow the order of its merges."""

    def __init__(self, source: str):
        spec = json.loads(source)
        if spec["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError("the vocabulary isn't a plain byte-level one")
        known = letter_bytes()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in added}
        made = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in spec["model"]["merges"]]
        if any(a >= b for a, b in zip(made, made[1:])):
            raise ValueError("the vocabulary's ids don't follow its merges")
        spelled = {bytes(known[c] for c in t): i for t, i in vocab.items()}
        self.added, self.source, self.library = added, source, None
        self.encoding = tiktoken.Encoding("corpus", pat_str=_WORDS, mergeable_ranks=spelled, special_tokens=added)
        self.ends_sentence = np.zeros(max([*vocab.values(), *added.values()]) + 1, dtype=bool)
        for token, i in spelled.items():
            self.ends_sentence[i] = token.rstrip(b"\"')").endswith((b".", b"!", b"?", b"\n"))

    def __call__(self, text: str) -> np.ndarray:
        if len(text) > BLANK_RUN and _LONG_BLANKS.search(text):
            if self.library is None:
                self.library = Tokenizer.from_str(self.source)
                self.library.no_truncation()
                self.library.no_padding()
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        special = any(t in text for t in self.added)
        return np.array(self.encoding.encode(text, allowed_special="all") if special else self.encoding.encode_ordinary(text), dtype=np.uint32)


def choose_cuts(at: list[int], price: list[int], size: int) -> tuple[list[float], list[int]]:
    """Cheapest way to reach each cut from at[0], and the cut before it.

    `at` ascends by steps of at most `size`; a sequence from cut i to cut j costs
    its padding plus price[j].
    """
    cost, before = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int, int]] = deque([(at[0], at[0], 0)])  # (cost + position, position, cut), costs ascending
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - size:
            queue.popleft()
        start = queue[0]
        total = start[0] + size - here + price[j]
        cost[j], before[j] = total, start[2]
        total += here
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, here, j))
    return cost, before


def _tail_lengths(n: int) -> list[int]:
    """Powers of two that add up to n, largest first: such sequences need no padding."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


class _Packer:
    def __init__(self, tokens: TokenIds, size: int, end_id: int, first_sequence: int):
        self.tokens, self.size, self.end_id, self.sequence = tokens, size, end_id, first_sequence
        self.docs: deque[tuple[object, np.ndarray, int]] = deque()  # id, token ids, tokens given out
        self.waiting = 0

    def add(self, ident, text: str) -> Iterator[tuple]:
        ids = np.append(self.tokens(text), np.uint32(self.end_id))
        self.docs.append((ident, ids, 0))
        self.waiting += len(ids)
        if self.waiting >= BLOCK_SEQUENCES * self.size:
            yield from self._pack(last=False)

    def finish(self) -> Iterator[tuple]:
        if self.waiting:
            yield from self._pack(last=True)

    def _cuts(self) -> tuple[list[int], list[int]]:
        at, price, base = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], 0
        for _, ids, done in self.docs:
            rest = ids[done:]
            ends = np.flatnonzero(self.tokens.ends_sentence[rest[:-1]]) + 1
            ends = ends[ends < len(rest)]
            at += [ends + base, np.array([base + len(rest)])]
            price += [np.full(len(ends), SENTENCE_CUT), np.zeros(1, np.int64)]
            base += len(rest)
        at, price = np.concatenate(at), np.concatenate(price)
        other = np.setdiff1d(np.arange(self.size // OTHER_STEPS, base, self.size // OTHER_STEPS), at)
        order = np.argsort(np.concatenate((at, other)), kind="stable")
        return np.concatenate((at, other))[order].tolist(), np.concatenate((price, np.full(len(other), OTHER_CUT)))[order].tolist()

    def _pack(self, last: bool) -> Iterator[tuple]:
        at, price = self._cuts()
        cost, before = choose_cuts(at, price, self.size)
        end = at[-1]
        if last:  # what is left behind the last full sequence is cut into powers of two
            ends = [j for j in range(len(at)) if end - at[j] < self.size]
            j = min(ends, key=lambda j: cost[j] + OTHER_CUT * max(0, (end - at[j]).bit_count() - 1))
            tail = _tail_lengths(end - at[j])
        else:
            j, tail = min((j for j in range(len(at)) if end - at[j] < self.size), key=cost.__getitem__), []
        lengths = []
        while j:
            lengths.append(at[j] - at[before[j]])
            j = before[j]
        for n in lengths[::-1] + tail:
            yield from self._emit(n)

    def _emit(self, length: int) -> Iterator[tuple]:
        offset = 0
        while offset < length:
            ident, ids, done = self.docs.popleft()
            n = min(length - offset, len(ids) - done)
            yield ident, done, n, ids[done:done + n], len(ids), self.sequence, offset
            offset += n
            if done + n < len(ids):
                self.docs.appendleft((ident, ids, done + n))
        self.waiting -= length
        self.sequence += 1


_tokens: dict[int, TokenIds] = {}


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Pack tokenised documents into sequences of at most `size` tokens.

    `vocabulary` is a byte-level tokenizers JSON; each document's ids are followed by
    `end_id`. Returns one row per piece of a document: the id, start and length
    within its ids, ids_crc32 (of little-endian unsigned 32-bit ids), doc_tokens,
    sequence_id, offset within the sequence and, `with_ids`, the piece's token_ids.
    Full sequences are padded to `size`; the last ones of a partition have
    powers of two as lengths and need no padding.

    A null or empty text is one `end_id`. Ids may be null or repeat: each row is packed
    as a document of its own. Other columns are ignored. Rows are sorted within
    their partition, so a task that runs again makes the same sequences.
    """
    with open(vocabulary, encoding="utf-8") as f:
        source = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(source.value)
        tokens = _tokens.get(key) or _tokens.setdefault(key, TokenIds(source.value))
        packer = _Packer(tokens, size, end_id, TaskContext.get().partitionId() << 32)
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            ident, start, n, ids, total, sequence, offset = zip(*rows)
            crc = [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]
            columns = [pa.array(ident, batch_type), *(pa.array(c, pa.int64()) for c in (start, n, crc, total, sequence, offset))]
            if with_ids:
                columns.append(pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())))
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            batch_type = batch.schema.field(0).type
            for ident, text in zip(batch.column(0), batch.column(1)):
                rows.extend(packer.add(ident.as_py(), text.as_py() or ""))
                if len(rows) > 1000:
                    yield flush()
        rows.extend(packer.finish())
        if rows:
            yield flush()

    kind = docs.schema[id_col].dataType.simpleString()
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["token_ids"] * with_ids
    schema = f"id {kind}, " + ", ".join(f"`{n}` long" for n in names[1:7]) + ", token_ids array<int>" * with_ids
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .sortWithinPartitions("id", "text").mapInArrow(run, schema).withColumnRenamed("id", id_col))
