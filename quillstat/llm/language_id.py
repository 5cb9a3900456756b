"""Language identification by compression.

Each language has a dictionary of raw text. A text is compressed with every dictionary, and the
one that leaves the fewest bytes names its language: what the text shares with the dictionary costs little.
Where two dictionaries do almost equally well, the answer isn't sure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes compressed at a time: small enough for the dictionary to matter in all of a long text.
PIECE = 4096
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageDictionaries:
    """Sample text of each language, the language with most texts first."""

    texts: tuple[tuple[str, bytes], ...]

    def compressors(self) -> list[tuple[str, zstandard.ZstdCompressor]]:
        settings = zstandard.ZstdCompressionParameters(window_log=17, hash_log=16, chain_log=16, search_log=3, min_match=3, target_length=32,
                                                       strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_dict_id=False)
        return [(lang, zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                                                compression_params=settings)) for lang, text in self.texts]


def letters_only(text: Column) -> Column:
    """The text's words in lower case with one space around each; one space where it has no letter, or is null."""
    words = F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{M}]+", " ")
    return F.when(text.rlike(r"\p{L}"), words).otherwise(" ")


def fit_dictionaries(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 200,
                     chars_per_text: int = 500) -> LanguageDictionaries:
    """Gather each language's dictionary from its labelled texts.

    A dictionary holds a passage of at most `chars_per_text` characters from each of `texts_per_language` different
    texts, chosen by hash; more texts hardly improve the answers. Rows without a language or without
    letters are left out. Raises ValueError if no text is left.
    """
    known = (docs.select(F.col(lang_col).alias("lang"), letters_only(F.col(text_col)).alias("words"))
             .where("lang is not null and words <> ' '").withColumn("hash", F.xxhash64("words")))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n"))
    # About twice as many texts as needed pass the first test; copies pass or fail together.
    share = F.least(F.lit(1.0), 2.0 * texts_per_language / F.col("n") + 10.0 / F.col("n"))
    start = F.pmod("hash", F.greatest(F.char_length("words") - chars_per_text, F.lit(1)).cast("long")).cast("int") + 1
    picked = (known.join(F.broadcast(sizes), "lang").where(F.pmod("hash", F.lit(1 << 30)) < share * (1 << 30))
              .select("lang", "n", "hash", F.substring("words", start, F.lit(chars_per_text)).alias("part")).distinct()
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("hash", "part"))).where(F.col("place") <= texts_per_language))
    parts: dict[tuple, list[str]] = {}
    for row in sorted(picked.collect(), key=lambda r: (-r.n, r.lang, r.place)):
        parts.setdefault((row.lang, row.n), []).append(row.part)
    if not parts:
        raise ValueError("no labelled text to learn from")
    return LanguageDictionaries(tuple((lang, "".join(p).encode()) for (lang, _), p in parts.items()))


def identify_languages(docs: DataFrame, dictionaries: LanguageDictionaries, id_col: str = "doc_id", text_col: str = "text",
                       least_margin: float = 0.02) -> DataFrame:
    """Name the language of every text, from its whole length.

    Returns one row per row of `docs`: the id, lang_pred (the language whose dictionary
    compresses the text best; ties go to the one with more texts), score (bytes that it spares against the second
    best, as a share from 0 to 1; 1 if only one language is known) and rejected (score below `least_margin`).
    A null text, or one without letters, gets `und` with score 0 and is rejected. Ids may be null or
    repeat. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value.compressors()
        for batch in batches:
            langs, scores = [], []
            for words in batch.column(1):
                text = words.as_py()
                if text == " ":
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                text = text.encode()
                pieces = [text[i:i + PIECE] for i in range(0, len(text), PIECE)]
                sizes = [sum(len(c.compress(p)) for p in pieces) for _, c in known]
                least = min(sizes)
                best = sizes.index(least)
                second = min(sizes[:best] + sizes[best + 1:], default=None)
                langs.append(known[best][0])
                scores.append(1.0 if second is None else 1 - least / second)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = (docs.select(F.col(id_col).alias("id"), letters_only(F.col(text_col)).alias("words"))
             .mapInArrow(run, f"id {kind}, lang_pred string, score double"))
    return found.select(F.col("id").alias(id_col), "lang_pred", "score", ((F.col("score") < least_margin) | (F.col("lang_pred") == UNKNOWN)).alias("rejected"))
