"""Streaming jobs run to completion over the landed tables.

Each job streams a landed table (file source, ``availableNow`` trigger), lets
the query consume everything available, stops, and returns the table the
stream wrote. The same ``start_*`` functions run continuously against Kafka
or a landing folder in production.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from murmur.session import run_dir
from murmur.sources.tables import read_table, read_table_stream
from murmur.streaming import log as log_jobs
from murmur.streaming import store as store_jobs
from murmur.streaming import videos as video_jobs


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _root(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_dir(spark, job)
    return root, posixpath.join(root, "checkpoint")


def stream_enrich(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """The log as a stream, decoded, validated, scored and appended."""
    root, ckpt = _root(spark, "stream_enrich")
    log = read_table_stream(spark, base_dir, "msg_log", max_files_per_trigger)
    _run(log_jobs.start_enrich(log, read_table(spark, base_dir, "lexicon"), root, ckpt,
                               available_now=True))
    return log_jobs.read_enriched(spark, root)


def stream_distinct_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log as a stream, each decoded record passed on once."""
    root, ckpt = _root(spark, "stream_distinct_records")
    log = read_table_stream(spark, base_dir, "msg_log")
    _run(log_jobs.start_distinct_records(log, root, ckpt, available_now=True))
    return log_jobs.read_distinct_records(spark, root)


def stream_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed log row under the older schema, as it arrives."""
    root, ckpt = _root(spark, "stream_preview")
    path = posixpath.join(root, "preview")
    log = read_table_stream(spark, base_dir, "msg_log")
    _run(log_jobs.start_preview(log, ckpt, sink="parquet", path=path, available_now=True))
    return spark.read.parquet(path)


def stream_positive_share(spark: SparkSession, base_dir: str, delay: str = "10 minutes"
                          ) -> DataFrame:
    """Hourly positive share per source kept current from the log."""
    root, ckpt = _root(spark, "stream_positive_share")
    log = read_table_stream(spark, base_dir, "msg_log")
    _run(log_jobs.start_positive_share(log, read_table(spark, base_dir, "lexicon"), root, ckpt,
                                       delay, available_now=True))
    return log_jobs.read_positive_share(spark, root)


def stream_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts of cleaned words per topic over the log stream."""
    root, ckpt = _root(spark, "stream_word_counts")
    log = read_table_stream(spark, base_dir, "msg_log")
    _run(log_jobs.start_word_counts(log, root, ckpt, available_now=True))
    return log_jobs.read_word_counts(spark, root)


def stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each polled comment once per subscription, from the stream of polls."""
    root, ckpt = _root(spark, "stream_dedup")
    polls = read_table_stream(spark, base_dir, "video_polls")
    _run(video_jobs.start_comment_dedup(polls, read_table(spark, base_dir, "subscriptions"),
                                        root, ckpt, available_now=True))
    return video_jobs.read_comment_dedup(spark, root)


def stream_fresh_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The video feed as a stream, equal to the batch video feed."""
    root, ckpt = _root(spark, "stream_fresh_comments")
    polls = read_table_stream(spark, base_dir, "video_polls")
    _run(video_jobs.start_fresh_comments(polls, read_table(spark, base_dir, "subscriptions"),
                                         root, ckpt, available_now=True))
    return video_jobs.read_fresh_comments(spark, root)


def stream_report(spark: SparkSession, base_dir: str, delay: str = "1 hour") -> DataFrame:
    """Hourly counts per source, topic and label kept current as the store grows."""
    root, ckpt = _root(spark, "stream_report")
    store = read_table_stream(spark, base_dir, "comment_store")
    _run(store_jobs.start_report(store, root, ckpt, delay, available_now=True))
    return store_jobs.read_report(spark, root)


def stream_model_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the log with a model fitted once on the training split."""
    from murmur.plans.model import train_and_save

    root, ckpt = _root(spark, "stream_model_scoring")
    model_path = train_and_save(spark, base_dir, posixpath.join(root, "model"))
    log = read_table_stream(spark, base_dir, "msg_log")
    _run(log_jobs.start_model_scoring(log, model_path, root, ckpt, available_now=True))
    return log_jobs.read_model_scores(spark, root)
