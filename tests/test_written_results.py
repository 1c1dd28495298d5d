"""What jobs publish and score, checked against values worked out by hand (all input is made up)."""

import datetime as dt
import json

from murmur.plans import pages, store, streams
from murmur.sources.tables import SCHEMAS

T = dt.datetime(2024, 3, 1, 12)


def test_published_lines(spark, tmp_path):
    rows = [("1", "youtube", "2024-03-01 10:00:00", "v", "m", 'say "é"\nnow', "buses", "POSITIVE", 1, T),
            ("2", None, None, None, None, None, None, None, 1, T)]
    spark.createDataFrame(rows, SCHEMAS["comment_store"]).write.parquet(str(tmp_path / "comment_store.parquet"))
    store.publish_messages(spark, str(tmp_path), str(tmp_path / "out"))
    lines = [json.loads(r[0]) for r in spark.read.text(str(tmp_path / "out")).collect()]
    keys = ["source", "date", "videoId", "comment", "topic", "message_id"]
    assert all(sorted(line) == sorted(keys) for line in lines)
    assert sorted(([line[k] for k in keys] for line in lines), key=str) == sorted(
        [["youtube", "2024-03-01 10:00:00", "v", 'say "é"\nnow', "buses", "m"], [None] * 6], key=str)


COMMENT = ('<li class="comment even thread-even depth-1 not-reply"><div class="comment-date">d</div>'
           '<div class="comment-text">{}</div><span class="comment-recat-number">{}</span></li>')


def test_reader_comments_are_labelled(spark, tmp_path):
    said = [("Good, good but BAD", " 12 "), ("bad", "9000000000000000000"), ("the", "many")]
    html = '<ul class="comment-list hide-comments">' + "".join(COMMENT.format(*c) for c in said) + "</ul>"
    rows = [("https://n.example/1", None, T, html), ("https://n.example/s", "bus", T, html)]
    spark.createDataFrame(rows, SCHEMAS["web_pages"]).write.parquet(str(tmp_path / "web_pages.parquet"))
    spark.createDataFrame([("good", 50), ("bad", -70)], SCHEMAS["lexicon"]).write.parquet(str(tmp_path / "lexicon.parquet"))
    got = pages.article_comment_sentiment(spark, str(tmp_path)).orderBy("position").collect()
    assert [(r["reactions_count"], r["cleaned_comment"], round(r["polarity"], 9), r["sentiment"]) for r in got] == [
        (12, "good good bad", 0.1, "POSITIVE"), (9000000000000000000, "bad", -0.7, "NEGATIVE"), (None, "", 0.0, "NEUTRAL")]


def test_stream_scores_each_accepted_record_once(spark, tmp_path):
    labelled = [(i, text, label) for i, (text, label) in enumerate(
        [("ممتاز", "POSITIVE"), ("سيء", "NEGATIVE"), ("mardi", "NEUTRAL")] * 10)]
    spark.createDataFrame(labelled, SCHEMAS["labelled_texts"]).write.parquet(str(tmp_path / "labelled_texts.parquet"))

    def record(offset, comment):
        value = json.dumps({"source": "youtube", "date": "2024-03-01 10:00:00", "videoId": "v", "comment": comment,
                            "topic": "t", "message_id": "m"})
        return offset, 0, T, bytearray(value, "utf-8")

    log = [record(1, "ممتاز"), record(1, "ممتاز"), record(2, "سيء"), record(3, None), (4, 0, T, bytearray(b"{broken"))]
    spark.createDataFrame(log, SCHEMAS["msg_log"]).coalesce(1).write.parquet(str(tmp_path / "msg_log.parquet"))
    got = sorted(tuple(r) for r in streams.stream_model_scoring(spark, str(tmp_path)).collect())
    assert got == [(0, 1, "ممتاز", "POSITIVE"), (0, 2, "سيء", "NEGATIVE")]
