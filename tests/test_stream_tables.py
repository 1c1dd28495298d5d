"""The per-batch tables: keys stored once across batches and replays, null
partition values, and upserts by key."""

import datetime as dt
import os
import tempfile

import pytest

from murmur.streaming import compaction
from murmur.streaming.tables import BatchLog, KeyedTable, latest_by, summed_by

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_keyed_table_across_batches(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="murmur-keyed-"), "t")
    table = KeyedTable(path, ["k"], "d")
    schema = "k int, v string, d date"
    b0 = spark.createDataFrame([(1, "a", D1), (2, "b", None)], schema)
    table.append_new(b0, 0)
    b1 = spark.createDataFrame([(1, "a", D1), (2, "b", None), (3, "c", D2)], schema)
    assert sorted(r["k"] for r in table.append_new(b1, 1).collect()) == [3]
    # replaying batch 1 stores the same rows again, not twice
    table.append_new(b1, 1)
    got = sorted((r["k"], r["v"], r["d"]) for r in table.read(spark).collect())
    assert got == [(1, "a", D1), (2, "b", None), (3, "c", D2)]


def test_keyed_table_finds_copies_without_a_partition_value(spark):
    table = KeyedTable(os.path.join(tempfile.mkdtemp(prefix="murmur-keyed-"), "t"), ["k"], "d")
    schema = "k int, d date"
    table.append_new(spark.createDataFrame([(1, None)], schema), 0)
    table.append_new(spark.createDataFrame([(1, D1), (2, D1)], schema), 1)
    table.append_new(spark.createDataFrame([(2, None), (3, D2)], schema), 2)
    assert sorted(map(tuple, table.read(spark).select("k", "d").collect())) == [(1, None), (2, D1), (3, D2)]


def test_rows_without_a_partition_value_read_only_their_buckets(spark):
    """Copies are found whichever of them lacks the value, also when a batch runs again."""
    path = os.path.join(tempfile.mkdtemp(prefix="murmur-keyed-"), "t")
    table, schema = KeyedTable(path, ["k"], "d", buckets=16), "k int, d date"
    days = [dt.date(2024, 1, 1 + k % 20) for k in range(200)]
    table.append_new(spark.createDataFrame([(k, day) for k, day in enumerate(days)] + [(500, None)], schema), 0)
    batch = spark.createDataFrame([(7, None), (300, None), (500, D1), (301, D2)], schema)
    for _ in range(2):
        assert sorted(r.k for r in table.append_new(batch, 1).collect()) == [300, 301]
    stored = [r.k for r in table.read(spark).collect()]
    assert sorted(stored) == [*range(200), 300, 301, 500]
    undated = spark.createDataFrame([(7, None)], schema)
    read = table.earlier_keys_like(undated, 2)
    folders = {part for file in read.inputFiles() for part in file.split("/") if part.startswith("key_bucket=")}
    assert len(folders) == 1 and 7 in {r.k for r in read.collect()} and read.count() < 50
    assert table.new_rows(undated, 2).count() == 0


def test_merged_files_keep_each_key_once(spark, monkeypatch):
    """Merging every two batches, with a batch and a merge that were interrupted and ran again."""
    path = os.path.join(tempfile.mkdtemp(prefix="murmur-keyed-"), "t")
    schema = "k int, d date"
    batches = [[(1, D1), (2, None)], [(1, D1), (3, D2)], [(2, D1), (3, D2), (4, None)], [(4, D1), (5, None)], [(5, None), (1, D1), (6, D2)],
               [(6, None), (7, D1)]]

    def run(batch_id):
        table = KeyedTable(path, ["k"], "d", buckets=4, merge_every=2)
        table.append_new(spark.createDataFrame(batches[batch_id], schema), batch_id)

    def stored():
        return sorted((r.k, r.d) for r in KeyedTable(path, ["k"], "d").read(spark).collect())

    run(0)
    run(1)
    # Batch 2 got as far as storing a row, and its rerun as far as copying the files.
    KeyedTable(path, ["k"], "d").write(spark.createDataFrame([(4, None)], schema), 2)
    copy = compaction.compact

    def interrupted(*args):
        copy(*args)
        raise InterruptedError

    monkeypatch.setattr(compaction, "compact", interrupted)
    with pytest.raises(InterruptedError):
        run(2)
    monkeypatch.setattr(compaction, "compact", copy)
    for batch_id in (2, 2, 3, 4, 4, 5):
        run(batch_id)
    assert stored() == [(1, D1), (2, None), (3, D2), (4, None), (5, None), (6, D2), (7, D1)]
    merges = spark.read.parquet(path + "-merges").orderBy("before").collect()
    assert [m.before for m in merges] == [2, 4] and merges[0].replaced == path
    assert spark.read.parquet(merges[0].folder).select("_metadata.file_path").distinct().count() == 3  # one file a date


def test_batch_log_adds_increments_once(spark):
    log = BatchLog(os.path.join(tempfile.mkdtemp(prefix="murmur-log-"), "inc"), summed_by("w"))
    log.write(spark.createDataFrame([("a", 1)], "w string, n bigint"), 0)
    for _ in range(2):  # the second write is a replay
        log.write(spark.createDataFrame([("a", 2), ("b", 1)], "w string, n bigint"), 1)
    assert sorted(map(tuple, log.read(spark).collect())) == [("a", 3), ("b", 1)]
    log.compact(spark)
    assert sorted(map(tuple, log.read(spark).select("w", "n").collect())) == [("a", 3), ("b", 1)]
    log.write(spark.createDataFrame([("b", 4)], "w string, n bigint"), 2)
    log.compact(spark)
    log.compact(spark)
    assert sorted(map(tuple, log.read(spark).select("w", "n").collect())) == [("a", 3), ("b", 5)]


def test_batch_log_keeps_latest_values(spark):
    log = BatchLog(os.path.join(tempfile.mkdtemp(prefix="murmur-log-"), "counts"), latest_by("w", "s"))
    log.write(spark.createDataFrame([("h1", "x", 1), ("h1", None, 2)], "w string, s string, n bigint"), 0)
    log.compact(spark)
    log.write(spark.createDataFrame([("h1", None, 5), ("h2", "x", 1)], "w string, s string, n bigint"), 1)
    got = sorted((r["w"], r["s"] or "", r["n"]) for r in log.read(spark).collect())
    assert got == [("h1", "", 5), ("h1", "x", 1), ("h2", "x", 1)]


def test_batch_log_empty_batch(spark):
    log = BatchLog(os.path.join(tempfile.mkdtemp(prefix="murmur-log-"), "m"))
    log.write(spark.createDataFrame([], "w string"), 0)
    assert log.read_batch(spark, 0) is None
    log.write(spark.createDataFrame([("a",)], "w string"), 1)
    assert log.read_batch(spark, 1).count() == 1
