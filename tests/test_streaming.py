"""Streams over landing folders that the tests fill file by file: restart from
the checkpoint, redelivered copies far apart, and a replayed micro-batch."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from murmur.operators import feeds
from murmur.plans import messages as batch_jobs
from murmur.sources.tables import SCHEMAS, read_folder_stream, read_table
from murmur.streaming import log as log_jobs
from murmur.streaming import store as store_jobs
from murmur.streaming import videos as video_jobs


def land(folder, table, parts, start, stop):
    """Write parts [start, stop) of ``table`` as files with rising mtimes."""
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(parts[i], path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def split_log(sf_dir, n=4):
    t = pq.read_table(os.path.join(sf_dir, "msg_log.parquet")).sort_by("log_offset")
    size = (t.num_rows + n - 1) // n
    parts = [t.slice(i * size, size) for i in range(n)]
    # A redelivered copy of early records arrives in the last file.
    parts[-1] = pq.read_table(os.path.join(sf_dir, "msg_log.parquet")).filter(
        pc.less(pc.field("log_offset"), 50)).cast(t.schema)
    parts[-1] = __import__("pyarrow").concat_tables([t.slice((n - 1) * size, size), parts[-1]])
    return parts


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def undo_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="murmur-stream-")


def test_enrich_restart_and_replay(spark, sf_dir, work):
    parts = split_log(sf_dir)
    landing, root, ckpt = (os.path.join(work, x) for x in ("landing", "out", "ckpt"))
    lexicon = read_table(spark, sf_dir, "lexicon")
    land(landing, None, parts, 0, 2)
    log_jobs.start_enrich(read_folder_stream(spark, landing, "msg_log", 1), lexicon, root, ckpt,
                          available_now=True).awaitTermination()
    land(landing, None, parts, 2, 4)
    log_jobs.start_enrich(read_folder_stream(spark, landing, "msg_log", 1), lexicon, root, ckpt,
                          available_now=True).awaitTermination()
    undo_last_commit(ckpt)
    log_jobs.start_enrich(read_folder_stream(spark, landing, "msg_log", 1), lexicon, root, ckpt,
                          available_now=True).awaitTermination()
    got = log_jobs.read_enriched(spark, root)
    want = batch_jobs.enriched_messages(spark.read.parquet(landing), lexicon)
    cols = batch_jobs.ENRICHED_COLUMNS
    assert got.count() == got.select("log_partition", "log_offset").distinct().count()
    assert rows(got, cols) == rows(want, cols)
    rejects = spark.read.parquet(os.path.join(root, "rejects"))
    assert rejects.count() == rejects.select("log_partition", "log_offset").distinct().count()


def test_enrich_goes_on_while_its_files_are_merged(spark, sf_dir, work):
    parts = split_log(sf_dir)
    landing, root, ckpt = (os.path.join(work, x) for x in ("landing", "out", "ckpt"))
    lexicon = read_table(spark, sf_dir, "lexicon")
    for first, last in ((0, 3), (3, 4)):
        land(landing, None, parts, first, last)
        log_jobs.start_enrich(read_folder_stream(spark, landing, "msg_log", 1), lexicon, root, ckpt,
                              available_now=True, merge_every=2).awaitTermination()
    undo_last_commit(ckpt)
    log_jobs.start_enrich(read_folder_stream(spark, landing, "msg_log", 1), lexicon, root, ckpt,
                          available_now=True, merge_every=1).awaitTermination()
    want = batch_jobs.enriched_messages(spark.read.parquet(landing), lexicon)
    assert rows(log_jobs.read_enriched(spark, root), batch_jobs.ENRICHED_COLUMNS) == rows(want, batch_jobs.ENRICHED_COLUMNS)
    assert spark.read.parquet(os.path.join(root, "comments-merges")).count() == 2


def test_word_counts_and_distinct_records(spark, sf_dir, work):
    parts = split_log(sf_dir)
    landing = os.path.join(work, "landing")
    land(landing, None, parts, 0, 4)
    root, ckpt = os.path.join(work, "wc"), os.path.join(work, "wc-ckpt")
    q = log_jobs.start_word_counts(read_folder_stream(spark, landing, "msg_log", 1), root, ckpt,
                                   available_now=True)
    q.awaitTermination()
    undo_last_commit(ckpt)
    log_jobs.start_word_counts(read_folder_stream(spark, landing, "msg_log", 1), root, ckpt,
                               available_now=True).awaitTermination()
    got = log_jobs.read_word_counts(spark, root)
    lexicon = read_table(spark, sf_dir, "lexicon")
    from murmur.operators.report import topic_word_counts
    want = topic_word_counts(batch_jobs.enriched_messages(spark.read.parquet(landing), lexicon))
    assert rows(got, ["topic", "word", "count"]) == rows(want, ["topic", "word", "count"])

    root2, ckpt2 = os.path.join(work, "dr"), os.path.join(work, "dr-ckpt")
    log_jobs.start_distinct_records(read_folder_stream(spark, landing, "msg_log", 1), root2, ckpt2,
                                    available_now=True).awaitTermination()
    got2 = log_jobs.read_distinct_records(spark, root2)
    from murmur.operators.messages import DECODED_COLUMNS, decode_messages
    want2 = decode_messages(spark.read.parquet(landing))
    assert rows(got2, DECODED_COLUMNS) == rows(want2, DECODED_COLUMNS)


def test_positive_share_within_bounds(spark, sf_dir, work):
    parts = split_log(sf_dir)
    landing = os.path.join(work, "landing")
    land(landing, None, parts, 0, 4)
    lexicon = read_table(spark, sf_dir, "lexicon")
    root, ckpt = os.path.join(work, "ps"), os.path.join(work, "ps-ckpt")
    log_jobs.start_positive_share(read_folder_stream(spark, landing, "msg_log", 1), lexicon, root,
                                  ckpt, "10 minutes", available_now=True).awaitTermination()
    got = {(r["window_start"], r["source"]): r for r in log_jobs.read_positive_share(spark, root).collect()}
    full = (batch_jobs.enriched_messages(spark.read.parquet(landing), lexicon)
            .where(F.col("source").isNotNull())
            .groupBy(F.window("event_time", "1 hour").start.alias("w"), "source")
            .agg(F.count(F.lit(1)).alias("n")))
    full = {(r["w"], r["source"]): r["n"] for r in full.collect()}
    assert got and set(got) <= set(full)
    for k, r in got.items():
        assert r["total"] <= full[k]
        assert r["total"] == r["positive"] + r["neutral"] + r["negative"]
        assert abs(r["positive_percentage"] - 100.0 * r["positive"] / r["total"]) < 1e-9


def test_positive_share_counts_each_record_once(spark, work):
    """Made-up records; a copy arrives after a restart, and the last batch is replayed."""
    def record(offset, minute, comment):
        value = json.dumps({"source": "youtube", "date": f"2024-03-01 12:{minute:02d}:00", "videoId": "v", "comment": comment,
                            "topic": "t", "message_id": str(offset)})
        return offset, 0, dt.datetime(2024, 3, 1, 12, minute), bytearray(value, "utf-8")

    landing, root, ckpt = (os.path.join(work, x) for x in ("landing", "shares", "ckpt"))
    lexicon = spark.createDataFrame([("good", 50), ("bad", -70)], SCHEMAS["lexicon"])

    def run(*records):
        if records:
            spark.createDataFrame(records, SCHEMAS["msg_log"]).coalesce(1).write.mode("append").parquet(landing)
        log_jobs.start_positive_share(read_folder_stream(spark, landing, "msg_log"), lexicon, root, ckpt,
                                      available_now=True).awaitTermination()
        return [(r["source"], r["positive"], r["neutral"], r["negative"], r["positive_percentage"])
                for r in log_jobs.read_positive_share(spark, root).collect()]

    assert run(record(1, 1, "good"), record(2, 2, "bad"), record(3, 3, "bus")) == [("youtube", 1, 1, 1, pytest.approx(100 / 3))]
    assert run(record(1, 1, "good"), record(4, 4, "very good")) == [("youtube", 2, 1, 1, 50.0)]
    undo_last_commit(ckpt)
    assert run() == [("youtube", 2, 1, 1, 50.0)]


def test_fresh_comments_and_dedup_match_batch(spark, sf_dir, work):
    t = pq.read_table(os.path.join(sf_dir, "video_polls.parquet")).sort_by("fetched_at")
    n = 3
    size = (t.num_rows + n - 1) // n
    parts = [t.slice(i * size, size) for i in range(n)]
    landing = os.path.join(work, "polls")
    land(landing, None, parts, 0, n)
    subs = read_table(spark, sf_dir, "subscriptions")
    root, ckpt = os.path.join(work, "fresh"), os.path.join(work, "fresh-ckpt")
    video_jobs.start_fresh_comments(read_folder_stream(spark, landing, "video_polls", 1), subs,
                                    root, ckpt, available_now=True).awaitTermination()
    undo_last_commit(ckpt)
    video_jobs.start_fresh_comments(read_folder_stream(spark, landing, "video_polls", 1), subs,
                                    root, ckpt, available_now=True).awaitTermination()
    got = video_jobs.read_fresh_comments(spark, root)
    want = feeds.video_feed_messages(spark.read.parquet(landing), subs)
    cols = video_jobs.MESSAGE_COLUMNS
    assert rows(got, cols) == rows(want, cols)

    root2, ckpt2 = os.path.join(work, "dedup"), os.path.join(work, "dedup-ckpt")
    video_jobs.start_comment_dedup(read_folder_stream(spark, landing, "video_polls", 1), subs,
                                   root2, ckpt2, available_now=True).awaitTermination()
    got2 = video_jobs.read_comment_dedup(spark, root2)
    assert got2.count() == got2.select("subscription_id", "comment_id").distinct().count()
    polls = spark.read.parquet(landing)
    video_subs = (feeds.subscription_feeds(subs).where("feed = 'videos'")
                  .select("subscription_id", F.col("match_key").alias("video_id")))
    want2 = feeds.first_sightings(
        feeds.video_comments(polls).where(F.col("comment_id").isNotNull()).join(video_subs, "video_id"),
        ["fetched_at", "poll_id", "position"], ["subscription_id", "comment_id"],
        ["video_id", "text"])
    cols2 = video_jobs.DEDUP_COLUMNS
    assert rows(got2, cols2) == rows(want2, cols2)


def test_report_counts_within_bounds(spark, sf_dir, work):
    t = pq.read_table(os.path.join(sf_dir, "comment_store.parquet")).sort_by(
        [("written_at", "ascending"), ("doc_id", "ascending")])
    n = 3
    size = (t.num_rows + n - 1) // n
    parts = [t.slice(i * size, size) for i in range(n)]
    landing = os.path.join(work, "store")
    land(landing, None, parts, 0, n)
    root, ckpt = os.path.join(work, "rep"), os.path.join(work, "rep-ckpt")
    store_jobs.start_report(read_folder_stream(spark, landing, "comment_store", 1), root, ckpt,
                            available_now=True).awaitTermination()
    got = store_jobs.read_report(spark, root)
    from murmur.operators.store import store_scan
    full = (store_scan(spark.read.parquet(landing))
            .groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "source",
                     "topic", "sentiment").agg(F.count(F.lit(1)).alias("n")))
    key = ["window_start", "source", "topic", "sentiment"]
    fullmap = {tuple(r[k] for k in key): r["n"] for r in full.collect()}
    gotmap = {tuple(r[k] for k in key): r["count"] for r in got.collect()}
    assert len(gotmap) == got.count()
    assert set(gotmap) <= set(fullmap)
    assert all(v <= fullmap[k] for k, v in gotmap.items())
    assert sum(gotmap.values()) >= 0.9 * sum(fullmap.values())
