"""Feed items as a stream: running per-feed summaries and next-fit batching with state.

Both jobs read a folder of feed-item files with a fixed schema as a file
stream, drop re-sent items by item_id (the deduplication state is keyed by
item_id and spread over the state-store partitions), and checkpoint into the
given folder, so a restart resumes where the last committed micro-batch ended.

Results go to a changelog folder through `foreachBatch`: each micro-batch
overwrites its own `batch=<id>` sub-folder, so a replayed batch after a
failure rewrites the same rows instead of adding to them. The current state
is the latest row per key across the changelog.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.window import Window

FEED_SCHEMA = "item_id bigint, feed_id bigint, seq bigint, value double, arrived_at timestamp_ntz"
SENTINEL = -999.0


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Feed item files (Parquet) as a stream with the fixed schema, oldest files first."""
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _changelog_writer(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(os.path.join(sink_dir, f"batch={batch_id}"))
    return write


def _run(query_builder, checkpoint_dir: str, sink_dir: str, timeout_s: float | None) -> None:
    query = query_builder.foreachBatch(_changelog_writer(sink_dir)) \
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def _read_changelog(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """All micro-batches written so far; no rows while the sink doesn't exist. `sink_dir` may be any path or URI that Spark reads."""
    schema += ", batch_id bigint"
    try:
        return spark.read.schema(schema).parquet(sink_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


SUMMARY_SCHEMA = ("feed_id bigint, n_items bigint, total double, n_positive bigint, n_negative bigint, "
                  "n_zero bigint")


def start_running_summary(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                          timeout_s: float | None = None) -> None:
    """Process every available feed file: per-feed count, total and sign counts, updated per micro-batch."""
    items = read_feed_stream(spark, source_dir).dropDuplicates(["item_id"])
    v = F.col("value")
    counted = items.where(v.isNotNull() & (v != F.lit(SENTINEL)))
    summary = counted.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(v).alias("total"), F.count_if(v > 0).alias("n_positive"),
        F.count_if(v < 0).alias("n_negative"), F.count_if(v == 0).alias("n_zero"))
    _run(summary.writeStream.outputMode("update"), checkpoint_dir, sink_dir, timeout_s)


def running_summary_state(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The latest summary row of every feed in the changelog."""
    log = _read_changelog(spark, sink_dir, SUMMARY_SCHEMA)
    latest = log.groupBy("feed_id").agg(F.max_by(F.struct(*[c for c in log.columns if c not in ("feed_id", "batch_id")]),
                                                 F.col("batch_id")).alias("s"))
    return latest.select("feed_id", F.col("s.n_items").cast("bigint").alias("n_items"), F.col("s.total").alias("total"),
                         *[F.col(f"s.{c}").cast("bigint").alias(c) for c in ["n_positive", "n_negative", "n_zero"]])


BATCH_SCHEMA = "feed_id bigint, batch_no int, n_items bigint, total double, is_open boolean, kind string, item_id bigint"


def _pack(capacity: float):
    """Next-fit packing per feed across micro-batches; the open batch lives in the group state."""

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        feed = int(key[0])
        if state.exists:
            batch_no, n, total, last_seq = state.get
        else:
            batch_no, n, total, last_seq = 0, 0, 0.0, None
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        rows = pd.concat(frames).sort_values(["arrived_at", "seq", "item_id"])
        out = []
        for seq, item, value in zip(rows["seq"].tolist(), rows["item_id"].tolist(), rows["value"].tolist()):
            if last_seq is not None and seq < last_seq:
                out.append((feed, None, None, None, None, "late", item))
            last_seq = seq if last_seq is None else max(last_seq, seq)
            if value is None or value != value or value <= 0 or value == SENTINEL:
                continue
            if batch_no == 0:
                batch_no, n, total = 1, 1, value
            elif total + value <= capacity:
                n, total = n + 1, total + value
            else:
                out.append((feed, batch_no, n, total, False, "batch", None))
                batch_no, n, total = batch_no + 1, 1, value
        if batch_no > 0:
            out.append((feed, batch_no, n, total, True, "batch", None))
        state.update((batch_no, n, total, last_seq))
        yield pd.DataFrame(out, columns=["feed_id", "batch_no", "n_items", "total", "is_open", "kind", "item_id"])

    return fn


def start_capacity_batches(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                           capacity: float = 100.0, timeout_s: float | None = None) -> None:
    """Pack arriving items per feed into batches of `capacity`, emitting each batch when it closes.

    Every micro-batch also emits the feed's open batch (is_open) and reports
    items arriving behind a later seq of the same feed (kind 'late').
    """
    items = read_feed_stream(spark, source_dir).dropDuplicates(["item_id"])
    packed = items.groupBy("feed_id").applyInPandasWithState(
        _pack(capacity), BATCH_SCHEMA, "batch_no int, n bigint, total double, last_seq bigint", "append",
        GroupStateTimeout.NoTimeout)
    _run(packed.writeStream.outputMode("append"), checkpoint_dir, sink_dir, timeout_s)


def capacity_batches_state(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every closed batch plus each feed's open batch, from the changelog."""
    log = _read_changelog(spark, sink_dir, BATCH_SCHEMA).where(F.col("kind") == "batch")
    pick = Window.partitionBy("feed_id", "batch_no").orderBy(F.col("is_open").asc(), F.col("batch_id").desc())
    return log.withColumn("__r", F.row_number().over(pick)).where("__r = 1") \
        .select("feed_id", "batch_no", "n_items", "total", "is_open")


def late_items(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Items that arrived behind a later seq of the same feed."""
    log = _read_changelog(spark, sink_dir, BATCH_SCHEMA).where(F.col("kind") == "late")
    return log.select("feed_id", "item_id").distinct()
