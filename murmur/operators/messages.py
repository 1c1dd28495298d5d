"""Decoding and validating message-log records.

A record is identified by ``(log_partition, log_offset)``; redelivered copies
are byte-for-byte equal and count once. Validation order, first failure wins:

1. ``bad_json``   empty value, invalid UTF-8, or not one JSON object
2. ``no_comment`` comment missing or null
3. ``bad_date``   the date text (``date``, else ``commentDate``) is null or
                  matches none of the accepted formats
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions import dates, envelope
from murmur.operators.columns import computed_once

KEY = ["log_partition", "log_offset"]

DECODED_COLUMNS = ["log_partition", "log_offset", "log_time", "source", "date", "item_id",
                   "comment", "topic", "message_id"]


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record; redelivered copies collapse.

    Copies are byte-equal rows, so dropping equal rows drops them. That is a
    hash aggregation on the whole row (combined map-side, no sort), whereas
    de-duplicating on the key alone would aggregate the other columns with
    ``first`` and fall back to a sort-based aggregation for strings.
    """
    return log.distinct()


def parse_records(log: DataFrame) -> DataFrame:
    """Attach the decoded envelope, its date text, event time and reject reason.

    Adds ``_env`` (struct), ``_ok``, ``date``, ``event_time`` and ``reason``
    (null when the record is accepted). Does not de-duplicate.
    """
    text = envelope.value_text("value")
    parsed = computed_once(log, _text=text, _env=envelope.decode_envelope(text))
    ok = F.col("_env").isNotNull()
    parsed = parsed.withColumn("_ok", ok).withColumn(
        "date", F.when(F.col("_ok"), envelope.envelope_date("_text", "_env")))
    parsed = computed_once(parsed, event_time=dates.parse_event_time("date"))
    reason = (F.when(~F.col("_ok"), F.lit("bad_json"))
               .when(F.col("_env.comment").isNull(), F.lit("no_comment"))
               .when(F.col("event_time").isNull(), F.lit("bad_date")))
    return parsed.withColumn("reason", reason).drop("_text")


def _fields(parsed: DataFrame) -> list:
    return [F.col("_env.source").alias("source"),
            F.col("_env.videoId").alias("item_id"),
            F.col("_env.comment").alias("comment"),
            F.col("_env.topic").alias("topic"),
            F.col("_env.message_id").alias("message_id")]


# Copies of a record are byte-equal, so parsing before or after removing them
# gives the same rows. Parsing first keeps the text work in the scan's tasks,
# and the key shuffle comes last.

def _dedup(df: DataFrame, dedup: bool) -> DataFrame:
    return distinct_records(df) if dedup else df


def decode_messages(log: DataFrame, dedup: bool = True) -> DataFrame:
    """Records that hold one JSON object, as message columns (valid or not as comments)."""
    p = parse_records(log).where(F.col("_ok"))
    source, item_id, comment, topic, message_id = _fields(p)
    return _dedup(p.select("log_partition", "log_offset", "log_time", source, "date", item_id,
                           comment, topic, message_id), dedup)


def reject_messages(log: DataFrame, dedup: bool = True) -> DataFrame:
    """Records that cannot become comments, with the first failing check as reason."""
    return _dedup(parse_records(log).where(F.col("reason").isNotNull())
                  .select("log_partition", "log_offset", "value", "reason"), dedup)


def accepted_messages(log: DataFrame, dedup: bool = True) -> DataFrame:
    """Accepted records with ``event_time`` (UTC) and ``event_date``."""
    p = parse_records(log).where(F.col("reason").isNull())
    return _dedup(p.select("log_partition", "log_offset", "log_time", *_fields(p), "date",
                           "event_time", dates.utc_date("event_time").alias("event_date")),
                  dedup)


def split_records(log: DataFrame, dedup: bool = True) -> DataFrame:
    """Accepted and rejected records in one frame, for writers that emit both.

    Cache or checkpoint the result before writing two outputs from it.
    """
    p = parse_records(log)
    return _dedup(p.select("log_partition", "log_offset", "log_time", "value", "reason",
                           *_fields(p), "date", "event_time",
                           dates.utc_date("event_time").alias("event_date")), dedup)
