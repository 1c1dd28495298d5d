"""Streaming jobs over the message log.

The log arrives as a stream of ``(log_offset, log_partition, log_time,
value)`` rows: from Kafka (:func:`kafka_log`) or from landed Parquet files
(:func:`murmur.sources.tables.read_table_stream`). Every job checkpoints, and
its sink is idempotent per micro-batch, so a restart resumes where it stopped
and a replayed micro-batch is stored once.

Redelivered copies of a record are byte-equal, so they share their event date
and log date; :class:`~murmur.streaming.tables.KeyedTable` uses that to drop
copies exactly, however far apart they arrive, while reading only the key
columns of the dates a micro-batch touches.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.functions import dates, envelope, text
from murmur.functions.lexicon import in_row
from murmur.operators import messages as msg
from murmur.operators import report
from murmur.operators.sentiment import enrich
from murmur.plans.messages import ENRICHED_COLUMNS, enrich_records
from murmur.streaming.tables import MERGE_EVERY, BatchLog, KeyedTable, bind_checkpoint, summed_by

KEY = ["log_partition", "log_offset"]


def kafka_log(spark: SparkSession, servers: str, topic: str,
              starting_offsets: str = "earliest") -> DataFrame:
    """The log topic as a stream with the landed-table columns (needs the Spark
    Kafka connector on the classpath)."""
    return log_rows(spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                    .option("subscribe", topic).option("startingOffsets", starting_offsets).load())


def log_rows(records: DataFrame) -> DataFrame:
    """Kafka records under the column names of the landed log table."""
    return records.select(F.col("offset").alias("log_offset"), F.col("partition").alias("log_partition"),
                          F.col("timestamp").alias("log_time"), "value")


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ----------------------------------------------------------------- enrich

def enrich_tables(root: str, merge_every: int = MERGE_EVERY) -> tuple[KeyedTable, KeyedTable]:
    """The comment table (partitioned by event date) and the reject table.

    Rejected records are rare, so their table is partitioned by log month:
    copies share it, and a batch checks one or two small partitions.
    """
    return (KeyedTable(posixpath.join(root, "comments"), KEY, "event_date", merge_every=merge_every),
            KeyedTable(posixpath.join(root, "rejects"), KEY, "log_month", merge_every=merge_every))


def start_enrich(log: DataFrame, lexicon: DataFrame, root: str, checkpoint: str,
                 available_now: bool = False, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Decode, validate, clean, score and label the log as it arrives.

    Accepted records go to ``<root>/comments`` partitioned by event date;
    rejected ones to ``<root>/rejects`` with their reason. Every ``merge_every``
    batches their small files are merged; :func:`read_enriched` finds the rows
    before and after.
    """
    bind_checkpoint(log.sparkSession, root, checkpoint)
    comments, rejects = enrich_tables(root, merge_every)
    table = in_row(lexicon)
    words = lexicon if table is None else table

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = msg.split_records(batch, dedup=True)
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            comments.append_new(enrich_records(parsed, words), batch_id)
            bad = (parsed.where(F.col("reason").isNotNull())
                   .select("log_partition", "log_offset", "value", "reason",
                           F.trunc(dates.utc_date("log_time"), "month").alias("log_month")))
            rejects.append_new(bad, batch_id)
        finally:
            parsed.unpersist()

    return _start(log, handle, checkpoint, available_now, None)


def read_enriched(spark: SparkSession, root: str) -> DataFrame:
    table = enrich_tables(root)[0].read(spark)
    if table is None:
        return spark.createDataFrame([], _enriched_schema(spark))
    return table.select(*ENRICHED_COLUMNS)


def _enriched_schema(spark: SparkSession):
    return ("log_partition int, log_offset bigint, source string, event_time timestamp, "
            "event_date date, item_id string, message_id string, comment string, "
            "topic string, cleaned_comment string, polarity double, sentiment string")


# ----------------------------------------------------------------- distinct records

def start_distinct_records(log: DataFrame, root: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Pass each decoded record on once, dropping redelivered copies."""
    bind_checkpoint(log.sparkSession, root, checkpoint)
    table = KeyedTable(posixpath.join(root, "records"), KEY, "log_date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = msg.decode_messages(batch, dedup=True)
        table.append_new(rows.withColumn("log_date", dates.utc_date("log_time")), batch_id)

    return _start(log, handle, checkpoint, available_now)


def read_distinct_records(spark: SparkSession, root: str) -> DataFrame:
    table = KeyedTable(posixpath.join(root, "records"), KEY, "log_date").read(spark)
    if table is None:
        return spark.createDataFrame([], "log_partition int, log_offset bigint, "
                                     "log_time timestamp, source string, date string, "
                                     "item_id string, comment string, topic string, "
                                     "message_id string")
    return table.select(*msg.DECODED_COLUMNS)


# ----------------------------------------------------------------- preview

def preview(log: DataFrame) -> DataFrame:
    """Every landed row under the older notebook schema, comment trimmed and
    lower-cased; values that are not a JSON object in UTF-8 give nulls."""
    value = envelope.value_text("value")
    data = envelope.decode_object(value, envelope.LEGACY_SCHEMA)
    return log.select("log_partition", "log_offset",
                      data.getField("source").alias("source"),
                      data.getField("commentDate").alias("comment_date"),
                      text.normalize_text(data.getField("comment")).alias("comment"))


def start_preview(log: DataFrame, checkpoint: str, sink: str = "console",
                  path: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Show each micro-batch as it arrives, in append mode.

    ``sink`` is ``console`` (print each batch), ``memory`` (a queryable table
    named ``log_preview``) or ``parquet`` (files under ``path``, exactly once).
    """
    writer = preview(log).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if sink == "parquet":
        writer = writer.format("parquet").option("path", path)
    elif sink == "memory":
        writer = writer.format("memory").queryName("log_preview")
    else:
        writer = writer.format("console").option("truncate", "false")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ----------------------------------------------------------------- positive share

def accepted_stream(log: DataFrame, delay: str) -> DataFrame:
    """Accepted records of a log stream that name a source, each once.

    De-duplication keys include the event time, so a copy that arrives after
    its key left the state is older than the watermark and dropped as late
    rather than counted twice.
    """
    parsed = msg.parse_records(log).where(F.col("reason").isNull() & F.col("_env.source").isNotNull())
    rows = parsed.select(*KEY, F.col("_env.source").alias("source"), F.col("_env.comment").alias("comment"), "event_time")
    return rows.withWatermark("event_time", delay).dropDuplicates(KEY + ["event_time"])


def _shares(root: str) -> BatchLog:
    return BatchLog(posixpath.join(root, "shares"), summed_by("window_start", "source"))


def start_positive_share(log: DataFrame, lexicon: DataFrame, root: str, checkpoint: str,
                         delay: str = "10 minutes", available_now: bool = False) -> StreamingQuery:
    """Keep hourly label counts per source in ``<root>/shares``: each batch adds what it counted."""
    bind_checkpoint(log.sparkSession, root, checkpoint)
    table = in_row(lexicon)
    words = lexicon if table is None else table

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = (enrich(batch, words).groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "source")
                  .agg(*[F.count_if(F.col("sentiment") == lab).alias(lab.lower()) for lab in report.LABELS]))
        _shares(root).write(counts, batch_id)

    return _start(accepted_stream(log, delay), handle, checkpoint, available_now)


def read_positive_share(spark: SparkSession, root: str) -> DataFrame:
    """Label counts and positive share per hour and source."""
    counts = _shares(root).read(spark)
    if counts is None:
        counts = spark.createDataFrame([], "window_start timestamp, source string, positive bigint, "
                                           "neutral bigint, negative bigint")
    counts = counts.withColumn("total", F.col("positive") + F.col("neutral") + F.col("negative"))
    return report.with_positive_share(counts).select(
        "window_start", "source", "positive", "neutral", "negative", "total", "positive_percentage")


# ----------------------------------------------------------------- word counts

def _increments(root: str) -> BatchLog:
    return BatchLog(posixpath.join(root, "increments"), summed_by("topic", "word"))


def start_word_counts(log: DataFrame, root: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Running counts of cleaned words per topic over distinct accepted records.

    Each micro-batch stores its new record keys and its word-count increments
    (one partition per batch); the running counts are the sum of increments.
    """
    bind_checkpoint(log.sparkSession, root, checkpoint)
    seen = KeyedTable(posixpath.join(root, "records"), KEY, "event_date")
    increments = _increments(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = msg.parse_records(batch).where(F.col("reason").isNull())
        rows = msg.distinct_records(parsed.select(
            "log_partition", "log_offset", F.col("_env.topic").alias("topic"),
            F.col("_env.comment").alias("comment"),
            dates.utc_date("event_time").alias("event_date")))
        fresh = seen.new_rows(rows, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            seen.write(fresh.select(*KEY, "event_date"), batch_id)
            increments.write(report.topic_word_counts(fresh), batch_id)
        finally:
            fresh.unpersist()

    return _start(log, handle, checkpoint, available_now)


def read_word_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = _increments(root).read(spark)
    return counts if counts is not None else spark.createDataFrame([], "topic string, word string, count bigint")


# ----------------------------------------------------------------- model scoring

def start_model_scoring(log: DataFrame, model_path: str, root: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Score each distinct accepted record with the saved model as it arrives.

    The model is loaded once, before the stream starts; every script is kept.
    """
    from murmur.operators import model as model_ops

    bind_checkpoint(log.sparkSession, root, checkpoint)
    fitted = model_ops.load(model_path)
    table = KeyedTable(posixpath.join(root, "scores"), KEY, "log_date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = msg.parse_records(batch).where(F.col("reason").isNull())
        rows = msg.distinct_records(parsed.select(
            "log_partition", "log_offset", F.col("_env.comment").alias("comment"),
            dates.utc_date("log_time").alias("log_date")))
        fresh = table.new_rows(rows, batch_id)
        table.write(model_ops.predict(fitted, fresh)
                    .select("log_partition", "log_offset", "comment", "prediction", "log_date"),
                    batch_id)

    return _start(log, handle, checkpoint, available_now)


def read_model_scores(spark: SparkSession, root: str) -> DataFrame:
    t = KeyedTable(posixpath.join(root, "scores"), KEY, "log_date").read(spark)
    if t is None:
        return spark.createDataFrame([], "log_partition int, log_offset bigint, comment string, "
                                     "prediction string")
    return t.select("log_partition", "log_offset", "comment", "prediction")
