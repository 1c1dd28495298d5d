"""Streaming jobs over landed comment-API polls.

Polls arrive in ``fetched_at`` order; subscriptions are a static dimension.
A comment re-appears in several overlapping polls, so each job remembers what
it has seen in a :class:`~murmur.streaming.tables.KeyedTable` partitioned by
the comment's publish date, which every sighting of a comment shares. Where the
date is missing or unreadable, the comment is looked up by a hash of its key.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.functions import dates
from murmur.operators import feeds
from murmur.operators.joins import broadcast_if_small
from murmur.sources import sinks
from murmur.streaming.tables import bind_checkpoint, BatchLog, KeyedTable


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


#: Hash buckets in which copies of a comment without a readable date are looked up.
KEY_BUCKETS = 32

# ----------------------------------------------------------------- once per subscription

DEDUP_COLUMNS = ["subscription_id", "comment_id", "video_id", "poll_id", "fetched_at", "text"]


def start_comment_dedup(polls: DataFrame, subs: DataFrame, root: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Emit each polled comment once per subscription whose video it is, at its
    earliest poll, however far apart the polls that list it."""
    bind_checkpoint(polls.sparkSession, root, checkpoint)
    table = KeyedTable(posixpath.join(root, "comments"), ["subscription_id", "comment_id"],
                       "published_date", KEY_BUCKETS)
    video_subs = broadcast_if_small(
        feeds.subscription_feeds(subs).where(F.col("feed") == "videos")
        .select("subscription_id", F.col("match_key").alias("video_id")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (feeds.video_comments(batch).where(F.col("comment_id").isNotNull())
                .join(video_subs, "video_id"))
        first = feeds.first_sightings(
            rows, ["fetched_at", "poll_id", "position"], ["subscription_id", "comment_id"],
            ["video_id", "text", "published_time"])
        first = first.withColumn("published_date", dates.utc_date("published_time"))
        table.append_new(first.select(*DEDUP_COLUMNS, "published_date"), batch_id)

    return _start(polls, handle, checkpoint, available_now)


def read_comment_dedup(spark: SparkSession, root: str) -> DataFrame:
    t = KeyedTable(posixpath.join(root, "comments"), ["subscription_id", "comment_id"],
                   "published_date").read(spark)
    if t is None:
        return spark.createDataFrame([], "subscription_id bigint, comment_id string, "
                                     "video_id string, poll_id bigint, fetched_at timestamp, "
                                     "text string")
    return t.select(*DEDUP_COLUMNS)


# ----------------------------------------------------------------- fresh comments

MESSAGE_COLUMNS = ["subscription_id", "message_id", "source", "date", "videoId", "comment",
                   "topic"]


def start_fresh_comments(polls: DataFrame, subs: DataFrame, root: str, checkpoint: str,
                         n: int = 5, limit: str = "5 minutes",
                         available_now: bool = False) -> StreamingQuery:
    """The video feed as a stream: newest ``n`` per poll, first sighting only,
    fresh within ``limit`` of that poll, routed to subscriptions and published.

    Every first sighting is remembered, fresh or not, so a stale comment is
    dropped silently and never emitted by a later poll.
    """
    bind_checkpoint(polls.sparkSession, root, checkpoint)
    seen = KeyedTable(posixpath.join(root, "seen"), ["video_id", "comment_id"], "published_date", KEY_BUCKETS)
    messages = BatchLog(posixpath.join(root, "messages"))
    published = posixpath.join(root, "published")
    subscribers = broadcast_if_small(
        subs.where((F.col("videos") == F.lit(True)) & F.col("keyword").isNotNull()
                   & (F.col("keyword") != ""))
        .select("subscription_id", "video_id", F.col("keyword").alias("topic")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        top = feeds.latest_comments(batch, n).where(F.col("comment_id").isNotNull())
        first = feeds.first_sightings(top, ["fetched_at", "poll_id", "rank"], ["video_id", "comment_id"],
                                      ["text", "published_time"])
        first = first.withColumn("published_date", dates.utc_date("published_time"))
        new = seen.new_rows(first, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            seen.write(new, batch_id)
            fresh = feeds.filter_recent(new, limit)
            out = fresh.join(subscribers, "video_id").select(
                "subscription_id", F.col("comment_id").alias("message_id"),
                F.lit("youtube").alias("source"),
                dates.format_utc("published_time").alias("date"),
                F.col("video_id").alias("videoId"), F.col("text").alias("comment"), "topic")
            messages.write(out, batch_id)
            # Each batch's messages also go out as JSON lines, one folder per
            # batch so that a replay rewrites the same folder.
            written = messages.read_batch(batch.sparkSession, batch_id)
            if written is not None:
                sinks.write_json_lines(feeds.with_json_value(written),
                                       posixpath.join(published, f"batch={batch_id}"),
                                       mode="overwrite")
        finally:
            new.unpersist()

    return _start(polls, handle, checkpoint, available_now)


def read_fresh_comments(spark: SparkSession, root: str) -> DataFrame:
    t = BatchLog(posixpath.join(root, "messages")).read(spark)
    if t is None:
        return spark.createDataFrame([], "subscription_id bigint, message_id string, "
                                     "source string, date string, videoId string, "
                                     "comment string, topic string")
    return t.select(*MESSAGE_COLUMNS)
