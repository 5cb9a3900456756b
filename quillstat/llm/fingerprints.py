"""Document fingerprints by winnowing.

Every run of GRAM_WORDS words is hashed, and of every WINDOW_GRAMS neighbouring hashes the
smallest is kept, the rightmost of equal ones, with its position. Two texts that share a
run of GRAM_WORDS + WINDOW_GRAMS - 1 words therefore always share a kept hash. All of it is
one column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstat.llm.text_columns import bind, windows, words

GRAM_WORDS = 3
WINDOW_GRAMS = 4
#: Low bits of a mark that hold its position, counted from the right so that a minimum prefers later ones.
_POSITION_BITS = 24
_POSITIONS = (1 << _POSITION_BITS) - 1
#: Documents that are put in order by one task, as long as MAX_BLOCKS blocks suffice.
BLOCK_DOCUMENTS = 1024
MAX_BLOCKS = 65_536


def marks(text: Column) -> Column:
    """The fingerprint as an array of longs in text order: hash above, position below.

    A text of fewer than GRAM_WORDS words has one mark for its whole sequence; null,
    empty and blank texts have none. Positions count modulo 2^24.
    """
    def select(h: Column) -> Column:
        full = F.slice(h, 1, F.greatest(F.size(h) - (WINDOW_GRAMS - 1), F.least(F.size(h), F.lit(1))))
        return F.array_distinct(F.transform(full, lambda x, i: F.least(x, *[F.get(h, i + k) for k in range(1, WINDOW_GRAMS)])))

    def hashes(w: Column) -> Column:
        grams = F.when(F.size(w) >= GRAM_WORDS, windows(w, GRAM_WORDS)).when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " "))))
        return F.transform(F.coalesce(grams, F.array().cast("array<bigint>")),
                           lambda x, i: x.bitwiseAND(F.lit(~_POSITIONS)).bitwiseOR(F.lit(_POSITIONS) - i.bitwiseAND(F.lit(_POSITIONS))))

    return bind(bind(words(text), hashes), select)


def hashes_of(fingerprint: Column) -> Column:
    return F.transform(fingerprint, lambda x: F.shiftright(x, _POSITION_BITS))


def positions_of(fingerprint: Column) -> Column:
    """First word of each kept run."""
    return F.transform(fingerprint, lambda x: F.lit(_POSITIONS) - x.bitwiseAND(F.lit(_POSITIONS)))


def spelled(fingerprint: Column) -> Column:
    """The fingerprint as text: the kept hashes in hexadecimal, in text order."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(F.shiftright(x, _POSITION_BITS).bitwiseAND(F.lit((1 << 40) - 1))))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of kept hashes that two fingerprints have in common, 0 to 1; 1 for two empty ones."""
    def of(x: Column) -> Column:
        union = F.size(F.array_union(x["a"], x["b"]))
        return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(x["a"], x["b"])) / union)
    return bind(F.struct(hashes_of(a).alias("a"), hashes_of(b).alias("b")), of)


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document the text and marks of the next one by ascending id; the first follows the last.

    Returns id, text, marks, next_text and next_marks. Null text is empty. Rows without an id
    come before all others; rows with equal ids are ordered by text. Documents are dealt into blocks
    of neighbouring ids, and the first document of each block is copied to the block before.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    low, high, n = rows.agg(F.min("id"), F.max("id"), F.count("*")).first()
    blocks = min(MAX_BLOCKS, n // BLOCK_DOCUMENTS + 1)
    low, high = low or 0, high or 0
    block = F.coalesce(F.least(F.floor((F.col("id").cast("double") - low) / (high - low + 1) * blocks), F.lit(blocks - 1)), F.lit(0))
    rows = rows.withColumn("block", block.cast("int"))
    # At most MAX_BLOCKS rows, so one task orders them and every task may hold them.
    heads = rows.where("id is not null").groupBy("block").agg(F.min("id").alias("id"))
    in_order = Window.partitionBy(F.lit(0)).orderBy("block")
    last = F.max("block").over(Window.partitionBy(F.lit(0)))
    heads = heads.select("id", F.coalesce(F.lag("block").over(in_order), last).alias("before"))
    dealt = (rows.join(F.broadcast(heads), "id", "left")
             .withColumn("copy", F.explode(F.when(F.col("before").isNull(), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
             .select("id", "text", "copy", F.when(F.col("copy"), F.col("before")).otherwise(F.col("block")).alias("block"))
             .repartition("block").withColumn("marks", marks(F.col("text"))))
    order = Window.partitionBy("block").orderBy("copy", "id", "text")
    return (dealt.withColumn("next_text", F.lead("text").over(order)).withColumn("next_marks", F.lead("marks").over(order))
            .where("not copy").select("id", "text", "marks", F.coalesce("next_text", "text").alias("next_text"),
                                      F.coalesce("next_marks", "marks").alias("next_marks")))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add `marks` and `fingerprint` to every row; equal texts get equal ones. Columns of these names are replaced."""
    return docs.withColumn("marks", marks(F.col(text_col))).withColumn("fingerprint", spelled(F.col("marks")))


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints react when the last quarter of each text is replaced by the start of the next text.

    Returns the id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited
    (likeness to the edited text's fingerprint) and near_next (to the next document's).
    """
    own = with_next_text(docs, id_col, text_col).withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = own.withColumn("edited_text", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut),
                                                    F.substring("next_text", F.lit(1), cut)))
    return (edited.withColumn("edited_marks", marks(F.col("edited_text")))
            .select(F.col("id").alias(id_col), "n_chars", "edited_text", spelled(F.col("marks")).alias("fingerprint"),
                    spelled(F.col("edited_marks")).alias("edited_fingerprint"),
                    likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
                    likeness(F.col("marks"), F.col("next_marks")).alias("near_next")))
