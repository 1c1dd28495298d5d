"""The command-line runner lists every job and runs one."""

import os

from murmur.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("daily_positive_share", "backfill_store", "stream_enrich", "top_words_by_topic",
                 "news_feed_ingest", "evaluate_sentiment_model"):
        assert name in out
    assert all(fn.__doc__ for fn in jobs().values())


def test_runs_a_job(spark, small_dir, capsys):
    out = os.path.join(os.environ.get("TMPDIR", "/tmp"), "murmur-cli-" + os.urandom(4).hex())
    assert main(["summary_metrics", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
