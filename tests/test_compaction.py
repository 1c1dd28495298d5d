"""Merging small files keeps every row."""

from collections import Counter

from pyspark.sql import functions as F

from murmur.streaming.compaction import _files, compact


def rows(df):
    return Counter(df.select("day", "batch_id", "text").collect())


def test_compact(spark, tmp_path):
    source, once, again, small = (str(tmp_path / n) for n in ("source", "once", "again", "small"))
    table = spark.range(600).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("day"), (F.col("id") % 10).alias("batch_id"),
        F.when(F.col("id") % 7 > 0, F.concat(F.lit("text "), F.col("id") % 20)).alias("text"))
    table.repartition(2).write.partitionBy("day", "batch_id").parquet(source)
    report = compact(spark, source, once, "day").collect()
    assert rows(spark.read.parquet(once)) == rows(table)
    found = {r["day"]: r for r in report}
    assert set(found) == {None, 1, 2}
    for r in found.values():
        assert (r["comments"], r["batches"], r["files_after"]) == (200, 10, 1)
        assert r["files_before"] >= 10

    compact(spark, once, again, "day")
    assert rows(spark.read.parquet(again)) == rows(table)
    # A tiny target size never gives a day more files than it had.
    for r in compact(spark, source, small, "day", target_bytes=2000).collect():
        assert 1 < r["files_after"] <= r["files_before"]
    assert rows(spark.read.parquet(small)) == rows(table)


def test_files_are_counted_unopened(spark, tmp_path):
    for day, name in (("007", "a"), ("007", "b"), ("8", "a")):
        (tmp_path / f"day={day}").mkdir(exist_ok=True)
        (tmp_path / f"day={day}" / f"{name}.parquet").write_text("not parquet, made up for the test")
    day = spark.createDataFrame([], "day string").schema["day"]
    assert Counter(r["day"] for r in _files(spark, str(tmp_path), day).collect()) == {"007": 2, "8": 1}


def test_given_types_of_partition_values(spark, tmp_path):
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    table = spark.createDataFrame([("007", 1, "a"), ("007", 2, "a"), (None, None, None)], "day string, batch_id bigint, text string")
    table.write.partitionBy("day", "batch_id").parquet(source)
    report = compact(spark, source, target, "day", schema=table.schema).collect()
    assert {r["day"]: (r["comments"], r["batches"], r["files_after"]) for r in report} == {"007": (2, 2, 1), None: (1, 0, 1)}
    assert rows(spark.read.schema(table.schema).parquet(target)) == rows(table)
