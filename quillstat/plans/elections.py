"""Vote counts per candidate, state and year: party vote summaries and state-years won.

Party names are trimmed and upper-cased; a state-year is (year, state_po),
since state names come in mixed case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import groups_won_by
from ..session import read_table

TARGET_PARTY = "DEMOCRAT"


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "elections").withColumn(
        "party", F.upper(F.trim(F.col("party_simplified"))))


def party_vote_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party: rows, mean votes rounded half to even, and median votes."""
    return results(spark, data_dir).groupBy("party").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.bround(F.avg(F.col("candidatevotes").cast("double")), 0).alias("mean_votes"),
        F.median(F.col("candidatevotes").cast("double")).alias("median_votes"))


PARTY_VOTE_MEAN_MEDIAN_SQL = """
SELECT upper(trim(party_simplified)) AS party, count(*) AS n,
       round_even(avg(candidatevotes), 0)::DOUBLE AS mean_votes, median(candidatevotes)::DOUBLE AS median_votes
FROM elections GROUP BY 1"""


def election_party_wins(spark: SparkSession, data_dir: str, target: str = TARGET_PARTY) -> DataFrame:
    """State-years where the target party fielded a candidate and no rival got strictly more votes."""
    df = results(spark, data_dir)
    won = groups_won_by(df, ["year", "state_po"], F.col("party"), "candidatevotes", target.upper(),
                        extra=[F.max("totalvotes").alias("totalvotes")])
    return won.select(
        "year", "state_po", F.col("target_votes").cast("bigint"), F.col("runner_up_votes").cast("bigint"),
        (F.col("target_votes") - F.col("runner_up_votes")).cast("bigint").alias("margin"),
        F.try_divide(F.col("target_votes").cast("double"), F.col("totalvotes")).alias("share"))


ELECTION_PARTY_WINS_SQL = """
WITH e AS (SELECT *, upper(trim(party_simplified)) AS party FROM elections),
g AS (SELECT year, state_po, max(candidatevotes) FILTER (WHERE party = 'DEMOCRAT') AS target_votes,
             max(candidatevotes) FILTER (WHERE party <> 'DEMOCRAT') AS runner_up_votes,
             max(totalvotes) AS totalvotes
      FROM e GROUP BY year, state_po)
SELECT year, state_po, target_votes, runner_up_votes, target_votes - runner_up_votes AS margin,
       target_votes / totalvotes AS share
FROM g WHERE target_votes IS NOT NULL AND (runner_up_votes IS NULL OR runner_up_votes <= target_votes)"""
