"""Merging the many small files that micro-batches leave in a partitioned table."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StringType, StructField, StructType

from murmur.session import checkpointed
from murmur.sources.sinks import in_values, read_or_none, read_partitions

#: Size at which a partition gets another file.
TARGET_BYTES = 256 << 20


def _files(spark: SparkSession, folder: str, partition: StructField) -> DataFrame:
    """Partition value and ``length`` of each data file; no file is opened for it."""
    columns = (StructType().add("path", "string").add("modificationTime", "timestamp").add("length", "long")
               .add("content", "binary").add(partition))
    return spark.read.format("binaryFile").schema(columns).load(folder).select(partition.name, "length")


def compact(spark: SparkSession, source: str, target: str, partition: str = "event_date",
            batch: str = "batch_id", target_bytes: int = TARGET_BYTES, schema: StructType | None = None) -> DataFrame:
    """Rewrite the table at ``source`` into the new folder ``target`` with few files per partition.

    A partition gets one file, or as many as its size asks for. Rows, repeated
    ones included, keep their values; ``batch`` becomes an ordinary column. The
    old table is left as it is, and ``target`` counts only once Spark has
    marked it complete, so an interrupted run loses and repeats nothing: run it
    again into another folder, then let readers switch.

    ``schema`` spares guessing the type of each folder's partition values,
    which takes long where there are very many.

    Returns per partition value its rows, batches and files before and after.
    """
    table = (spark.read.schema(schema) if schema else spark.read).parquet(source)
    if table.schema[partition].dataType == NullType():  # all values are null
        table = table.withColumn(partition, F.col(partition).cast("string"))
    # One row per partition value, kept so that the many small files are counted once.
    before = checkpointed(_files(spark, source, table.schema[partition]).groupBy(partition).agg(
        F.count("*").alias("files_before"), F.sum("length").alias("bytes")))
    wanted = F.least("files_before", F.ceil(F.col("bytes") / target_bytes)).cast("int")
    upto = Window.orderBy(partition)
    layout = (before.withColumn("files", wanted).withColumn("last", F.sum("files").over(upto).cast("int"))
              .select(F.col(partition).alias("_value"), "files", "last"))
    total = layout.agg(F.max("last")).first()[0] or 1
    columns = table.columns
    share = F.pmod(F.xxhash64(*[c for c in columns if c != partition]), F.col("files")).cast("int")
    placed = table.join(F.broadcast(layout), F.col(partition).eqNullSafe(F.col("_value")))
    (placed.repartitionById(total, F.col("last") - 1 - share).select(*columns)
     .write.partitionBy(partition).parquet(target))

    written = spark.read.schema(table.schema).parquet(target)
    rows = written.groupBy(partition).agg(F.count("*").alias("comments"), F.countDistinct(batch).alias("batches"))
    after = _files(spark, target, table.schema[partition]).groupBy(partition).agg(F.count("*").alias("files_after"))
    measured = (rows.unionByName(before.drop("bytes"), allowMissingColumns=True)
                .unionByName(after, allowMissingColumns=True))
    return measured.groupBy(partition).agg(
        *[F.max(c).alias(c) for c in ("comments", "batches", "files_before", "files_after")])


class BatchFolders:
    """The folders of a table that one stream writes, batch by batch.

    A stream leaves a file for each partition value and batch. :meth:`merge`,
    called by the stream between two batches, copies the batches since the last
    merge into few files and lets later batches go to a new folder. So each row
    is copied once, however old the table gets. Both changes take effect with
    one row of ``<path>-merges``, written last: readers see the rows either in
    the old folder or in the new ones, also when a merge is interrupted.

    Replaced folders stay for readers that are still at work. That table names
    them (column ``replaced``), to be deleted when no reader needs them.
    """

    def __init__(self, path: str, partition: str, batch: str = "batch_id"):
        self.path = path.rstrip("/")
        self.partition = partition
        self.batch = batch

    def _merges(self, spark: SparkSession) -> list[Row]:
        merges = read_or_none(spark, self.path + "-merges")
        return [] if merges is None else merges.orderBy("before").collect()

    def _current(self, merges: list[Row]) -> str:
        return f"{self.path}-from-{merges[-1].before}" if merges else self.path

    def current(self, spark: SparkSession) -> str:
        """The folder to which batches are written now."""
        return self._current(self._merges(spark))

    def read(self, spark: SparkSession, values: list | None = None) -> DataFrame | None:
        """The rows with these partition values (None: all), or None where nothing is stored."""
        merges, found = self._merges(spark), []
        for folder, before in [*((m.folder, m.before) for m in merges), (self._current(merges), None)]:
            rows = read_partitions(spark, folder, self.partition, values)
            if rows is not None:
                # An interrupted batch may have been copied in part; it ran again after the merge.
                found.append(rows if before is None else rows.where(F.col(self.batch) < before))
        if not found:
            return None
        # A folder that holds only nulls tells no type.
        kinds = [rows.schema[self.partition].dataType for rows in found]
        kind = next((k for k in kinds if k not in (NullType(), StringType())), StringType())
        found = [rows if k == kind else rows.withColumn(self.partition, F.col(self.partition).cast(kind)) for rows, k in zip(found, kinds)]
        return reduce(DataFrame.unionByName, found).where(in_values(self.partition, values))

    def merge(self, spark: SparkSession, batch_id: int, every: int = 1) -> None:
        """Merge the files of the batches before ``batch_id``, if at least ``every`` came since the last merge."""
        merges = self._merges(spark)
        if batch_id - (merges[-1].before if merges else 0) < every:
            return
        source, target = self._current(merges), f"{self.path}-merged-{uuid.uuid4().hex}"
        if read_or_none(spark, source) is None:
            return
        compact(spark, source, target, self.partition, self.batch)
        spark.createDataFrame([(batch_id, target, source)], "before bigint, folder string, replaced string") \
            .coalesce(1).write.mode("append").parquet(self.path + "-merges")
