"""Sinks: Parquet tables, date-partitioned tables, JSON-lines folders and the log.

Writes are idempotent where a job may be retried: partitioned tables use
dynamic partition overwrite, so a rerun replaces exactly the partitions it
produces and leaves every other partition untouched.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path``; by default a table already there is
    an error, so nothing the caller holds is replaced by accident."""
    df.write.mode(mode).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    A rebalance on the partition columns lets adaptive execution split a hot
    partition value over several tasks and merge small ones, so each value
    gets a few well-sized files instead of one file per task.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def write_json_lines(df: DataFrame, path: str, value: str = "value",
                     mode: str = "append") -> None:
    """Write one UTF-8 JSON message per line into a folder of text files."""
    df.select(value).write.mode(mode).text(path)


def kafka_rows(df: DataFrame, value: str = "value", key: str | None = None) -> DataFrame:
    """The columns a Kafka sink takes: binary ``value``, and ``key`` where one is named."""
    cols = [df[value].cast("binary").alias("value")]
    if key is not None:
        cols.append(df[key].cast("binary").alias("key"))
    return df.select(*cols)


def publish_to_kafka(df: DataFrame, servers: str, topic: str, value: str = "value",
                     key: str | None = None) -> None:
    """Publish messages to a Kafka topic (needs the Spark Kafka connector on the
    classpath). Messages are unkeyed unless ``key`` names a column."""
    (kafka_rows(df, value, key).write.format("kafka")
       .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


# ----------------------------------------------------------------- keyed partitions

# Most partition values a batch may touch and still be pruned by value.
PRUNE_VALUE_LIMIT = 10_000


def touched_partitions(rows: DataFrame, col: str) -> list | None:
    """The distinct values of ``col`` in ``rows`` (at most PRUNE_VALUE_LIMIT,
    else None: read every partition)."""
    return profile_partitions(rows, col)[0]


def profile_partitions(rows: DataFrame, col: str) -> tuple[list | None, int | None]:
    """(distinct values of ``col``, row count) from one grouped count; both None
    when there are more than PRUNE_VALUE_LIMIT values (the count is then unknown)."""
    groups = rows.groupBy(col).count().limit(PRUNE_VALUE_LIMIT + 1).collect()
    if len(groups) > PRUNE_VALUE_LIMIT:
        return None, None
    return [g[0] for g in groups], sum(g[1] for g in groups)


def _parquet_or_none(spark: SparkSession, base: str, path: str) -> DataFrame | None:
    try:
        return spark.read.option("basePath", base).parquet(path)
    except AnalysisException as error:
        # A folder without data files has no schema to infer: nothing was stored yet.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when there is none; an unreadable table is an error."""
    return _parquet_or_none(spark, path, path)


def read_partitions(spark: SparkSession, path: str, col: str,
                     values: list | None) -> DataFrame | None:
    """The partitions ``col=value`` of the table at ``path`` (all when ``values``
    is None), or None when none exists.

    Only the named partition folders are listed, so the cost of a read follows
    the partitions a batch touches, not the age of the table.
    """
    if values is None:
        return read_or_none(spark, path)
    if not values:
        return None
    names = sorted({"__HIVE_DEFAULT_PARTITION__" if v is None else str(v) for v in values})
    pattern = posixpath.join(path, f"{col}={{{','.join(names)}}}")
    return _parquet_or_none(spark, path, pattern)


def in_values(col: str, values: list | None) -> F.Column:
    if values is None:
        return F.lit(True)
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(*present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | F.col(col).isNull()
    return cond
