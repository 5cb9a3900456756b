"""Byte-pair encoding and decoding as streaming transducers.

A merge can change tokens to its left only through a chain of later merges, each of
which takes the piece that the one before it left behind. The longest such chain
of the merge list is the sufficient lookahead: once that many symbols follow a token,
no continuation of the word can change it. Words are therefore encoded through a
buffer of fixed size, however long they are, and decoding keeps at most the bytes of
one unfinished character.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.byte_alphabet import byte_letters, letter_bytes

#: Words whose tokens a worker remembers.
MEMORY_WORDS = 400_000
#: Characters of a text that are looked at together; a piece ends before white space where there is any.
PIECE_CHARS = 1 << 16
_NONE = 1 << 60


class Merges:
    """The merge list of a vocabulary file, its lookahead and the encoding of one word."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(pairs)}
        self.lookahead = self._lookahead(pairs)

    def _length(self, piece: str) -> int:
        return len(piece.removesuffix(self.suffix)) if self.suffix else len(piece)

    def _lookahead(self, pairs: list[tuple[str, str]]) -> int:
        """Longest reach to the left of a chain of merges, by dynamic programming from the last merge to the first."""
        reach_by_start: dict[str, int] = {}
        longest = 0
        for left, right in reversed(pairs):
            reach = self._length(left) + reach_by_start.get(left, 0)
            longest = max(longest, reach)
            for n in range(1, len(right) + 1):
                if reach_by_start.get(right[:n], 0) < reach:
                    reach_by_start[right[:n]] = reach
        return longest + 1

    def _merge(self, pieces: list[str]) -> list[str]:
        """Apply the earliest merge of the list, leftmost first, until none fits."""
        rank = self.rank.get
        ranks = [rank(pair, _NONE) for pair in zip(pieces, pieces[1:])]
        while ranks and (best := min(ranks)) != _NONE:
            i = ranks.index(best)
            pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((pieces[i - 1], pieces[i]), _NONE)
            if i < len(ranks):
                ranks[i] = rank((pieces[i], pieces[i + 1]), _NONE)
        return pieces

    def encode(self, word: str) -> list[str]:
        """Tokens of one word given in byte letters; the buffer holds a fixed number of symbols."""
        span, at, tokens = 4 * self.lookahead, 0, []
        while len(word) - at > span:
            end = 0
            for piece in self._merge(list(word[at:at + span])):
                if end + len(piece) > span - self.lookahead:
                    break
                tokens.append(piece)
                end += len(piece)
            at += end
        rest = list(word[at:])
        if rest:
            rest[-1] += self.suffix
        return tokens + self._merge(rest)


class Decoder:
    """Turn tokens into text one by one.

    With a byte-level decoder, a character is given out as soon as its last byte is
    there, and malformed bytes become U+FFFD. Without a decoder, the tokens' own
    spellings are set apart by a space.
    """

    def __init__(self, spec: dict):
        self.bytes = codecs.getincrementaldecoder("utf-8")("replace") if spec.get("decoder") else None
        self.first = True

    def feed(self, token: str) -> str:
        if self.bytes is None:
            text, self.first = token if self.first else " " + token, False
            return text
        known = letter_bytes()
        raw = bytes(known[c] for c in token) if all(c in known for c in token) else token.encode()
        return self.bytes.decode(raw)

    def finish(self) -> str:
        return self.bytes.decode(b"", True) if self.bytes else ""


class Codec:
    """Normalising, splitting, encoding and decoding as one vocabulary file describes them."""

    def __init__(self, source: str):
        self.spec = json.loads(source)
        self.merges = Merges(self.spec)
        self.spelling = {i: t for t, i in self.merges.ids.items()}
        steps = self.spec.get("normalizer") or {}
        kinds = [s["type"] for s in steps.get("normalizers", [steps] if steps else [])]
        self.compose, self.lower = "NFC" in kinds, "Lowercase" in kinds
        split = [s for s in self.spec["pre_tokenizer"].get("pretokenizers", []) if s["type"] == "Split"]
        if not split or not split[0]["invert"] or split[0]["behavior"] != "Removed":
            raise ValueError("the vocabulary needs a pattern that matches its words")
        self.words = regex.compile(split[0]["pattern"]["Regex"])
        self.added = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        self.spelling |= {i: t for t, i in self.added.items()}
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self.known: dict[str, tuple[str, str]] = {}

    def _word(self, word: str) -> tuple[str, str]:
        letters = byte_letters()
        ids = [self.merges.ids[t] for t in self.merges.encode("".join([letters[b] for b in word.encode()]))]
        return " ".join(map(str, ids)), self.decode(ids)

    def decode(self, ids: list[int]) -> str:
        decoder = Decoder(self.spec)
        return "".join([decoder.feed(self.spelling[i]) for i in ids]) + decoder.finish()

    def _plain(self, text: str, ids: list[str], spelled: list[str]) -> None:
        at = 0
        while at < len(text):
            end = at + PIECE_CHARS
            if end < len(text):
                space = max(text.rfind(" ", at, end), text.rfind("\n", at, end))
                end = space if space > at else min((x for x in (text.find(" ", end), text.find("\n", end)) if x > 0), default=len(text))
            piece = text[at:end]
            if not piece.isascii() and self.compose:
                piece = unicodedata.normalize("NFC", piece)
            if self.lower:  # letter by letter, so a final sigma is an ordinary one
                piece = piece.replace("Σ", "σ").lower()
            words = self.words.findall(piece)
            known = self.known
            for word in set(words).difference(known):
                known[word] = self._word(word)
            found = [known[w] for w in words]
            ids.extend([f[0] for f in found])
            spelled.extend([f[1] for f in found])
            if len(known) > MEMORY_WORDS:
                known.clear()
            at = end

    def transcode(self, text: str) -> tuple[str, str]:
        """The text's ids in decimal, joined by one space, and the text decoded from them."""
        ids: list[str] = []
        spelled: list[str] = []
        at = 0
        for m in self.special.finditer(text) if self.special and "<|" in text else ():
            self._plain(text[at:m.start()], ids, spelled)
            ids.append(str(self.added[m[0]]))
            spelled.append(self.decode([self.added[m[0]]]))
            at = m.end()
        self._plain(text[at:] if at else text, ids, spelled)
        return " ".join(ids), " ".join(spelled)


_codecs: dict[int, Codec] = {}


def transcode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with the vocabulary file `vocabulary` and decode it again.

    The file is a tokenizers JSON with BPE merges and a word pattern. Returns one row
    per input row: the id, n_tokens, token_ids (decimal ids joined by one
    space) and decoded. No special tokens are added; their names in a text count
    as those tokens. Null text is empty: no tokens and an empty decoded text.
    Rows are independent, so ids may be null or repeat. Other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as f:
        source = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(source.value)
        codec = _codecs.get(key) or _codecs.setdefault(key, Codec(source.value))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, decoded = zip(*[codec.transcode(t or "") for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([x.count(" ") + 1 if x else 0 for x in ids], pa.int64()), pa.array(ids), pa.array(decoded)],
                    names=["id", "n_tokens", "token_ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, n_tokens long, token_ids string, decoded string").withColumnRenamed("id", id_col))
