"""Jobs over the message log: decode, quarantine, enrich and back-fill.

Each job takes ``(spark, base_dir)``, reads ``msg_log`` (and ``lexicon``)
under ``base_dir`` and returns a DataFrame; jobs that write tables write under
the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators import messages as msg
from murmur.operators import report
from murmur.operators.sentiment import enrich
from murmur.plans import sql
from murmur.session import run_dir
from murmur.sources import sinks
from murmur.sources.tables import read_table

ENRICHED_COLUMNS = ["log_partition", "log_offset", "source", "event_time", "event_date",
                    "item_id", "message_id", "comment", "topic", "cleaned_comment", "polarity",
                    "sentiment"]


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log records that hold one JSON object, decoded under either envelope schema."""
    return msg.decode_messages(read_table(spark, base_dir, "msg_log"))


def reject_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records that cannot become comments, each with one reason; written to a
    quarantine folder so the stream never stops on them."""
    rejects = msg.reject_messages(read_table(spark, base_dir, "msg_log"))
    path = out_dir or run_dir(spark, "rejected_messages")
    sinks.write_table(rejects, path)
    return spark.read.parquet(path).select("log_partition", "log_offset", "value", "reason")


def enriched_messages(log: DataFrame, lexicon: DataFrame, dedup: bool = True) -> DataFrame:
    """Accepted records, cleaned, scored and labelled (rows of the comment table).

    Redelivered copies are byte-equal, so they are scored alike and removed at the end.
    """
    accepted = msg.accepted_messages(log, dedup=False)
    rows = enrich(accepted, lexicon).select(*ENRICHED_COLUMNS)
    return msg.distinct_records(rows) if dedup else rows


def enrich_records(parsed: DataFrame, lexicon: DataFrame | Column) -> DataFrame:
    """Enrich rows of :func:`murmur.operators.messages.split_records` that were accepted."""
    accepted = parsed.where(F.col("reason").isNull())
    return enrich(accepted, lexicon).select(*ENRICHED_COLUMNS)


def write_comment_table(log: DataFrame, lexicon: DataFrame, table: str, rejects: str,
                        dedup: bool = True) -> None:
    """Decode, validate and enrich ``log``; replace the touched date partitions of
    ``table`` and append the quarantined records to ``rejects``.

    Each write parses the log anew: that costs less than holding a whole log in
    memory or on the executors' disks, and loses nothing with an executor. A
    rerun over the same log rewrites the same partitions with the same rows.
    """
    parsed = msg.split_records(log, dedup=False)
    enriched = enrich_records(parsed, lexicon)
    sinks.overwrite_partitions(msg.distinct_records(enriched) if dedup else enriched,
                               table, ["event_date"])
    rejected = (parsed.where(F.col("reason").isNotNull())
                .select("log_partition", "log_offset", "value", "reason"))
    rejected = msg.distinct_records(rejected) if dedup else rejected
    sinks.overwrite_partitions(rejected.withColumn("reason_part", F.col("reason")),
                               rejects, ["reason_part"])


def read_comment_table(spark: SparkSession, table: str) -> DataFrame:
    """The enriched comment table written at ``table``."""
    return spark.read.parquet(table).select(*ENRICHED_COLUMNS)


def backfill_store(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the enriched comment table from the whole log in one batch."""
    root = out_dir or run_dir(spark, "backfill_store")
    table, rejects = root + "/comments", root + "/rejects"
    write_comment_table(read_table(spark, base_dir, "msg_log"),
                        read_table(spark, base_dir, "lexicon"), table, rejects)
    return read_comment_table(spark, table)


def daily_positive_share_of(enriched: DataFrame) -> DataFrame:
    """Label counts and positive share per (event_date, source)."""
    rows = enriched.where(F.col("source").isNotNull())
    counts = (rows.groupBy(F.col("event_date").alias("day"), "source")
              .agg(*[F.count_if(F.col("sentiment") == F.lit(lab)).alias(lab.lower())
                     for lab in report.LABELS]))
    counts = counts.withColumn("total", F.col("positive") + F.col("neutral") + F.col("negative"))
    return report.with_positive_share(counts).select(
        "day", "source", "positive", "neutral", "negative", "total", "positive_percentage")


def daily_positive_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of positive comments per day and source, straight from the raw log."""
    enriched = enriched_messages(read_table(spark, base_dir, "msg_log"),
                                 read_table(spark, base_dir, "lexicon"), dedup=False)
    # Only what is counted goes through the removal of copies, not the comments.
    rows = enriched.select("log_partition", "log_offset", "event_date", "source", "sentiment")
    return daily_positive_share_of(msg.distinct_records(rows))


# ----------------------------------------------------------------- reference SQL

# Valid UTF-8 text that parses as JSON, else NULL.
_JSON = ("(CASE WHEN coalesce(json_valid(try(decode(value))), false) "
         "THEN try(decode(value)) END)")

DECODED_RECORDS_SQL = f"""
WITH recs AS (SELECT DISTINCT log_partition, log_offset, log_time, value FROM msg_log),
txt AS (SELECT *, {_JSON} AS t FROM recs),
obj AS (SELECT * FROM txt WHERE coalesce(json_type(t) = 'OBJECT', false))
SELECT log_partition, log_offset, {sql.utc('log_time')} AS log_time,
       json_extract_string(t, '$.source') AS source,
       CASE WHEN json_exists(t, '$.date') THEN json_extract_string(t, '$.date')
            ELSE json_extract_string(t, '$.commentDate') END AS date,
       json_extract_string(t, '$.videoId') AS item_id,
       json_extract_string(t, '$.comment') AS comment,
       json_extract_string(t, '$.topic') AS topic,
       json_extract_string(t, '$.message_id') AS message_id
FROM obj
"""

_CHECKED_SQL = f"""
WITH recs AS (SELECT DISTINCT log_partition, log_offset, log_time, value FROM msg_log),
txt AS (SELECT *, {_JSON} AS t FROM recs),
obj AS (SELECT *, coalesce(json_type(t) = 'OBJECT', false) AS ok FROM txt),
f AS (SELECT *,
        CASE WHEN ok THEN json_extract_string(t, '$.comment') END AS comment,
        CASE WHEN ok THEN (CASE WHEN json_exists(t, '$.date') THEN json_extract_string(t, '$.date')
                                ELSE json_extract_string(t, '$.commentDate') END) END AS date
      FROM obj),
p AS (SELECT *, {sql.parse_time('date')} AS event_time FROM f)
SELECT *, CASE WHEN NOT ok THEN 'bad_json' WHEN comment IS NULL THEN 'no_comment'
               WHEN event_time IS NULL THEN 'bad_date' END AS reason
FROM p
"""

REJECTED_RECORDS_SQL = f"""
SELECT log_partition, log_offset, value, reason FROM ({_CHECKED_SQL}) WHERE reason IS NOT NULL
"""

_ENRICHED_BASE_SQL = f"""
WITH c AS ({_CHECKED_SQL}),
a AS (SELECT log_partition, log_offset, json_extract_string(t, '$.source') AS source,
             event_time, CAST(event_time AS DATE) AS event_date,
             json_extract_string(t, '$.videoId') AS item_id,
             json_extract_string(t, '$.message_id') AS message_id, comment,
             json_extract_string(t, '$.topic') AS topic,
             {sql.tokens('comment')} AS toks
      FROM c WHERE reason IS NULL),
s AS (SELECT a.log_partition, a.log_offset, count(l.word) AS matched,
             sum(l.score) AS score_sum
      FROM a, unnest(a.toks) AS u(w) LEFT JOIN lexicon l ON l.word = u.w
      GROUP BY a.log_partition, a.log_offset)
SELECT a.log_partition, a.log_offset, a.source, a.event_time, a.event_date, a.item_id,
       a.message_id, a.comment, a.topic, array_to_string(a.toks, ' ') AS cleaned_comment,
       CASE WHEN coalesce(s.matched, 0) = 0 THEN 0.0
            ELSE CAST(s.score_sum AS DOUBLE) / (CAST(s.matched AS DOUBLE) * 100.0) END AS polarity,
       CASE WHEN coalesce(s.score_sum, 0) > 0 THEN 'POSITIVE'
            WHEN coalesce(s.score_sum, 0) = 0 THEN 'NEUTRAL' ELSE 'NEGATIVE' END AS sentiment
FROM a LEFT JOIN s USING (log_partition, log_offset)
"""

ENRICHED_MESSAGES_SQL = _ENRICHED_BASE_SQL

DAILY_POSITIVE_SHARE_SQL = f"""
WITH e AS ({_ENRICHED_BASE_SQL})
SELECT event_date AS day, source,
       CAST(count(*) FILTER (WHERE sentiment = 'POSITIVE') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS BIGINT) AS neutral,
       CAST(count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS BIGINT) AS negative,
       CAST(count(*) AS BIGINT) AS total,
       count(*) FILTER (WHERE sentiment = 'POSITIVE') / count(*) * 100.0 AS positive_percentage
FROM e WHERE source IS NOT NULL
GROUP BY event_date, source
"""
