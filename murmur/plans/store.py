"""Jobs over the comment store: scan, repair, re-score and publish.

Each job takes ``(spark, base_dir)`` and reads ``comment_store`` (and
``lexicon``) under ``base_dir``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators import sentiment
from murmur.operators import store as ops
from murmur.plans import sql
from murmur.session import run_dir
from murmur.sources import formats, sinks
from murmur.sources.tables import read_table


def _store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "comment_store")


def scanned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store rows with a readable date (lazy, nothing written)."""
    return ops.store_scan(_store(spark, base_dir))


def store_scan(spark: SparkSession, base_dir: str, reject_dir: str | None = None) -> DataFrame:
    """Every stored comment with a parsed event time; unreadable dates go to a
    reject folder with reason ``bad_date``."""
    store = _store(spark, base_dir)
    sinks.write_table(ops.store_scan_rejects(store), reject_dir or run_dir(spark, "store_rejects"))
    return ops.store_scan(store)


def normalize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored date texts as a UTC timestamp and one canonical text."""
    return ops.normalize_dates(_store(spark, base_dir))


def dedup_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store without copies left by retried micro-batches."""
    return ops.dedup_store(_store(spark, base_dir))


def publish_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode stored comments as JSON envelopes and write them as JSON lines."""
    values = ops.publish_values(_store(spark, base_dir))
    sinks.write_json_lines(values, out_dir or run_dir(spark, "published_messages"))
    return values


def store_merge(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert stored comments into a table keyed by (topic, message_id).

    Rows apply in ``written_at`` then ``doc_id`` order, so the last applied
    row of a key is the one kept. With ``table_dir`` naming an existing merged
    table, the store's rows are merged into it.
    """
    path = table_dir or posixpath.join(run_dir(spark, "merged_comments"), "table")
    ops.merge_into(_store(spark, base_dir), path)
    return ops.read_merged(spark, path).select(*ops.MERGE_KEY, *ops.MERGE_VALUES)


def normalize_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored comments trimmed of outer Unicode white space and lower-cased."""
    return sentiment.normalize_comments(_store(spark, base_dir)).select(
        "doc_id", "normalized_comment")


def clean_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored comments reduced to the lower-case ASCII words the scorer reads."""
    return sentiment.clean_comments(_store(spark, base_dir)).select("doc_id", "cleaned_comment")


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return sentiment.score_text(_store(spark, base_dir), read_table(spark, base_dir, "lexicon"))


def score_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon polarity of each stored comment: mean score of its known words."""
    return _scored(spark, base_dir).select("doc_id", "cleaned_comment", "matched", "polarity")


def label_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """POSITIVE, NEUTRAL or NEGATIVE per stored comment, on the exact sum."""
    return _scored(spark, base_dir).select("doc_id", "polarity", "sentiment")


def rescore_store(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Relabel every stored comment with the current lexicon, write the relabelled
    store as a new table version and return where labels changed."""
    store = _store(spark, base_dir).withColumnRenamed("sentiment", "stored_sentiment")
    scored = sentiment.score_text(store, read_table(spark, base_dir, "lexicon"))
    path = out_dir or run_dir(spark, "rescored_store")
    sinks.write_table(scored.select(*ops.STORE_COLUMNS, "stored_sentiment"), path)
    return spark.read.parquet(path).withColumnRenamed("sentiment", "new_label").select(
        "doc_id", "stored_sentiment", F.col("new_label").alias("new_sentiment"),
        (~F.col("stored_sentiment").eqNullSafe(F.col("new_label"))).alias("changed"))


def export_store(spark: SparkSession, base_dir: str, format: str = "json",
                 out_dir: str | None = None) -> DataFrame:
    """Copy the store to JSON lines, CSV, ORC or Parquet; returns the copy as read back."""
    store, path = _store(spark, base_dir), out_dir or run_dir(spark, "exported_store")
    formats.write_as(store, path, format)
    return formats.read_as(spark, path, format, store.schema)


def label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per source, stored label and current lexicon label."""
    from murmur.operators.report import label_agreement as agreement

    store = _store(spark, base_dir).withColumnRenamed("sentiment", "stored_sentiment")
    return agreement(sentiment.score_text(store, read_table(spark, base_dir, "lexicon")))


# ----------------------------------------------------------------- reference SQL

STORE_SCAN_SQL = f"""
SELECT doc_id, source, event_time, CAST(event_time AS DATE) AS event_date, video_id AS item_id,
       message_id, comment, topic, sentiment
FROM (SELECT *, {sql.parse_time('date')} AS event_time FROM comment_store)
WHERE event_time IS NOT NULL
"""

NORMALIZED_DATES_SQL = f"""
SELECT doc_id, date, event_time, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS date_text
FROM (SELECT *, {sql.parse_time('date')} AS event_time FROM comment_store)
"""

DEDUPED_STORE_SQL = """
SELECT min(doc_id) AS doc_id, source, date, video_id, message_id, comment, topic, sentiment,
       batch_id, timezone('UTC', written_at) AS written_at
FROM comment_store
GROUP BY source, date, video_id, message_id, comment, topic, sentiment, batch_id, written_at
"""

MERGED_STORE_SQL = """
SELECT topic, message_id, doc_id, source, date, video_id, comment, sentiment, batch_id,
       timezone('UTC', written_at) AS written_at
FROM (SELECT *, row_number() OVER (PARTITION BY topic, message_id
                                   ORDER BY written_at DESC, doc_id DESC) AS rn
      FROM comment_store WHERE message_id IS NOT NULL)
WHERE rn = 1
"""

NORMALIZED_COMMENTS_SQL = f"""
SELECT doc_id, lower({sql.strip('comment')}) AS normalized_comment FROM comment_store
"""

CLEANED_COMMENTS_SQL = f"""
SELECT doc_id, {sql.clean('comment')} AS cleaned_comment FROM comment_store
"""

_SCORED_SQL = f"""
WITH t AS (SELECT doc_id, comment, sentiment AS stored_sentiment,
                  {sql.tokens('comment')} AS toks FROM comment_store),
s AS (SELECT t.doc_id, count(l.word) AS matched, sum(l.score) AS score_sum
      FROM t, unnest(t.toks) AS u(w) LEFT JOIN lexicon l ON l.word = u.w
      GROUP BY t.doc_id)
SELECT t.doc_id, t.stored_sentiment, array_to_string(t.toks, ' ') AS cleaned_comment,
       CASE WHEN t.comment IS NULL THEN NULL ELSE CAST(coalesce(s.matched, 0) AS INTEGER) END
         AS matched,
       CASE WHEN t.comment IS NULL THEN NULL WHEN coalesce(s.matched, 0) = 0 THEN 0.0
            ELSE CAST(s.score_sum AS DOUBLE) / (CAST(s.matched AS DOUBLE) * 100.0) END AS polarity,
       CASE WHEN t.comment IS NULL THEN NULL WHEN coalesce(s.score_sum, 0) > 0 THEN 'POSITIVE'
            WHEN coalesce(s.score_sum, 0) = 0 THEN 'NEUTRAL' ELSE 'NEGATIVE' END AS sentiment
FROM t LEFT JOIN s USING (doc_id)
"""

POLARITY_SQL = f"SELECT doc_id, cleaned_comment, matched, polarity FROM ({_SCORED_SQL})"

LABELS_SQL = f"SELECT doc_id, polarity, sentiment FROM ({_SCORED_SQL})"

RESCORED_SQL = f"""
SELECT doc_id, stored_sentiment, sentiment AS new_sentiment,
       stored_sentiment IS DISTINCT FROM sentiment AS changed
FROM ({_SCORED_SQL})
"""

LABEL_AGREEMENT_SQL = f"""
SELECT c.source, r.stored_sentiment, r.sentiment AS new_sentiment, CAST(count(*) AS BIGINT) AS count
FROM ({_SCORED_SQL}) r JOIN comment_store c USING (doc_id)
GROUP BY c.source, r.stored_sentiment, r.sentiment
"""
