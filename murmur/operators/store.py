"""Operators over the comment store (the table of scored comments)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions import dates, envelope
from murmur.operators.columns import computed_once

STORE_COLUMNS = ["doc_id", "source", "date", "video_id", "message_id", "comment", "topic",
                 "sentiment", "batch_id", "written_at"]

SCAN_COLUMNS = ["doc_id", "source", "event_time", "event_date", "item_id", "message_id",
                "comment", "topic", "sentiment"]


def with_event_time(store: DataFrame) -> DataFrame:
    """Add ``event_time`` parsed from the stored date text (null when unreadable).

    Parsed once per row: filters on it are not rewritten into a second parse.
    """
    return computed_once(store, event_time=dates.parse_event_time("date"))


def store_scan(store: DataFrame) -> DataFrame:
    """Stored comments with a readable date, without storage bookkeeping."""
    return (with_event_time(store).where(F.col("event_time").isNotNull())
            .select("doc_id", "source", "event_time",
                    dates.utc_date("event_time").alias("event_date"),
                    F.col("video_id").alias("item_id"), "message_id", "comment", "topic",
                    "sentiment"))


def store_scan_rejects(store: DataFrame) -> DataFrame:
    """Stored rows whose date cannot be read, with reason ``bad_date``."""
    return (with_event_time(store).where(F.col("event_time").isNull())
            .select(*STORE_COLUMNS, F.lit("bad_date").alias("reason")))


def normalize_dates(store: DataFrame) -> DataFrame:
    """Stored date text to a UTC timestamp and canonical ``yyyy-MM-dd HH:mm:ss`` text."""
    return (with_event_time(store)
            .select("doc_id", "date", "event_time",
                    dates.format_utc("event_time").alias("date_text")))


def dedup_store(store: DataFrame) -> DataFrame:
    """Drop copies written by retried micro-batches.

    Rows equal in every column but ``doc_id`` (nulls equal) form a group; the
    smallest ``doc_id`` of each group is kept. This is one hash aggregation on
    all content columns, with partial aggregation before the shuffle; groups
    are tiny, so hot videos or topics cause no skew.
    """
    content = [c for c in STORE_COLUMNS if c != "doc_id"]
    return (store.groupBy(*content).agg(F.min("doc_id").alias("doc_id"))
            .select(*STORE_COLUMNS))


def publish_values(store: DataFrame) -> DataFrame:
    """Each stored comment as a UTF-8 JSON envelope with all six keys."""
    return store.select("doc_id", envelope.encode_envelope(
        "source", "date", "video_id", "comment", "topic", "message_id").alias("value"))


MERGE_KEY = ["topic", "message_id"]
MERGE_VALUES = ["doc_id", "source", "date", "video_id", "comment", "sentiment", "batch_id",
                "written_at"]


def last_per_key(rows: DataFrame, keys: list[str], order: list[str],
                 values: list[str]) -> DataFrame:
    """The last row of each key in ``order`` (ascending), as one aggregation.

    ``max`` over a struct led by the order columns picks the last row; the
    aggregation combines map-side, so a key repeated many times costs no more
    than its partial results.
    """
    rest = [c for c in values if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (rows.groupBy(*keys).agg(F.max(packed).alias("_last"))
            .select(*keys, *[F.col("_last." + c).alias(c) for c in values]))


def store_merge_rows(store: DataFrame) -> DataFrame:
    """The merge input: stored rows that carry a message id."""
    return store.where(F.col("message_id").isNotNull())


def merge_into(incoming: DataFrame, path: str) -> None:
    """Add ``incoming`` store rows to the merged table at ``path``.

    Only the last row of each (topic, message_id) in ``incoming`` is written;
    what is stored already stays as it is, and :func:`read_merged` picks the
    last row of each key. The cost follows the incoming rows, and adding the
    same rows again changes no result.
    """
    _last_rows(store_merge_rows(incoming)).write.mode("append").parquet(path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The merged table: one row per (topic, message_id), the last in (written_at, doc_id) order.

    ``merge_into(read_merged(spark, path), new_path)`` compacts the table into a new folder.
    """
    return _last_rows(spark.read.parquet(path))


def _last_rows(rows: DataFrame) -> DataFrame:
    return last_per_key(rows, MERGE_KEY, ["written_at", "doc_id"], MERGE_VALUES)
