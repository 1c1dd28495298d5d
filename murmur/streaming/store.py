"""Streaming report over the growing comment store."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.operators import store as store_ops
from murmur.streaming.tables import BatchLog, bind_checkpoint, latest_by

REPORT_KEY = ["window_start", "source", "topic", "sentiment"]
REPORT_COLUMNS = ["window_start", "window_end", "source", "topic", "sentiment", "count"]


def hourly_counts(store_stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Comment counts per (hour, source, topic, sentiment), watermarked on event
    time: a window's state is dropped once the watermark passes its end."""
    rows = store_ops.store_scan(store_stream).withWatermark("event_time", delay)
    return rows.groupBy(F.window("event_time", "1 hour"), "source", "topic", "sentiment").count()


def _counts(root: str) -> BatchLog:
    return BatchLog(posixpath.join(root, "counts"), latest_by(*REPORT_KEY))


def start_report(store_stream: DataFrame, root: str, checkpoint: str, delay: str = "1 hour",
                 available_now: bool = False) -> StreamingQuery:
    """Keep hourly counts in ``<root>/counts`` current as the store grows. Each
    batch writes the counts that it changed."""
    bind_checkpoint(store_stream.sparkSession, root, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _counts(root).write(batch.select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "source",
            "topic", "sentiment", F.col("count").cast("bigint").alias("count")), batch_id)

    writer = (hourly_counts(store_stream, delay).writeStream.outputMode("update")
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def compact_report(spark: SparkSession, root: str) -> None:
    """Fold the counts written so far into one row per key."""
    _counts(root).compact(spark)


def read_report(spark: SparkSession, root: str) -> DataFrame:
    table = _counts(root).read(spark)
    if table is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, "
                                     "source string, topic string, sentiment string, "
                                     "count bigint")
    return table.select(*REPORT_COLUMNS)
