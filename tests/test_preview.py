"""The preview stream over a landing folder the test fills (made-up records)."""

import datetime as dt
import os
import tempfile

from murmur.sources.tables import read_folder_stream
from murmur.streaming import log as log_jobs

LOG_SCHEMA = "log_offset bigint, log_partition int, log_time timestamp, value binary"


def test_preview_every_row(spark):
    folder = tempfile.mkdtemp(prefix="murmur-preview-")
    t = dt.datetime(2024, 1, 1)
    values = [b'{"source": "x", "commentDate": "2024-01-01 10:00:00", "comment": "  \\u00c9T\\u00c9 Ok\\n"}',
              b'{"source": "y", "date": "2024-01-01", "comment": null}',
              b'{oops', b'\xff\xfe', b'[{"source": "z"}]']
    rows = [(i, 0, t, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows + rows[:1], LOG_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, "in"))
    out = os.path.join(folder, "out")
    log_jobs.start_preview(read_folder_stream(spark, os.path.join(folder, "in"), "msg_log"),
                           os.path.join(folder, "ckpt"), sink="parquet", path=out,
                           available_now=True).awaitTermination()
    got = sorted((r["log_offset"], r["source"], r["comment_date"], r["comment"])
                 for r in spark.read.parquet(out).collect())
    assert got == [(0, "x", "2024-01-01 10:00:00", "été ok"), (0, "x", "2024-01-01 10:00:00", "été ok"),
                   (1, "y", None, None), (2, None, None, None), (3, None, None, None),
                   (4, None, None, None)]
