"""Text documents: the largest integer that starts any token of a document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import max_leading_integer
from ..session import read_table


def document_max_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the largest leading integer among its tokens, or 0 (whole text, no shuffle)."""
    df = read_table(spark, data_dir, "documents")
    return df.select("doc_id", max_leading_integer(F.col("text")).alias("max_number"))


DOCUMENT_MAX_NUMBER_SQL = r"""
WITH t AS (SELECT doc_id, unnest(regexp_split_to_array(coalesce(text, ''), '[ \t\r\n]+')) AS tok FROM documents),
v AS (SELECT doc_id, TRY_CAST(regexp_extract(tok, '^[+-]?[0-9]+', 0) AS BIGINT) AS v FROM t)
SELECT d.doc_id, greatest(coalesce(max(v.v), 0), 0)::BIGINT AS max_number
FROM documents d LEFT JOIN v USING (doc_id) GROUP BY d.doc_id"""
