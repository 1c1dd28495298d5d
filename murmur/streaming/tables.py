"""Idempotent tables written from ``foreachBatch``.

Spark replays a micro-batch with the same id after a failure, so every write
here is keyed by the batch id and replaces exactly what that batch wrote:

* :class:`KeyedTable` stores each key once, ever. A batch's rows are checked
  against the keys of *earlier* batches, then written to the partitions
  ``(<prune column>, batch_id)`` with dynamic overwrite. The prune column is a
  value that copies of a record share where they have it (its event date,
  say), so the check reads only the key columns of the few partitions a batch
  touches, probing them with the batch's broadcast keys. Where rows may lack
  the value, the keys are stored a second time by hash bucket, and such a row
  is checked against its bucket only. The stream merges its small files as it
  goes.
* :class:`BatchLog` keeps one partition per batch, for increments or changed
  values; readers combine them by key, and compaction does so for good.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.joins import broadcast_if_small
from murmur.sources.sinks import profile_partitions, read_or_none
from murmur.streaming.compaction import BatchFolders

BATCH = "batch_id"
BUCKET = "key_bucket"
# Largest micro-batch (rows) whose keys are broadcast to find repeats.
BATCH_KEY_LIMIT = 5_000_000
# Batches after which a stream merges the files they left.
MERGE_EVERY = 1000


class KeyedTable:
    """A table that holds each key once, written micro-batch by micro-batch."""

    def __init__(self, path: str, keys: Sequence[str], prune: str, buckets: int = 0, merge_every: int = MERGE_EVERY):
        """buckets: into how many hash buckets the keys go for rows without a prune value; 0 if every row has one."""
        self.keys = list(keys)
        self.prune = prune
        self.buckets = buckets
        self.merge_every = merge_every
        self.rows = BatchFolders(path, prune)
        self.index = BatchFolders(path.rstrip("/") + "-keys", BUCKET)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.keys), F.lit(self.buckets))

    def earlier_keys(self, spark: SparkSession, prune_values: list | None, batch_id: int) -> DataFrame | None:
        """Keys that earlier batches stored in the partitions of these values; None if there are none."""
        table = self.rows.read(spark, prune_values)
        return None if table is None else table.where(F.col(BATCH) < batch_id).select(*self.keys)

    def earlier_keys_like(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        """Keys that earlier batches stored in the hash buckets of these rows; None if there are none."""
        buckets = sorted(r[0] for r in rows.select(self._bucket()).distinct().collect())
        table = self.index.read(rows.sparkSession, buckets)
        return None if table is None else table.where(F.col(BATCH) < batch_id).select(*self.keys)

    def new_rows(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Rows whose key no earlier batch stored (``rows`` hold one row per key).

        The stored keys of the touched partitions can be many (a day of the
        log) while a micro-batch is bounded by its trigger. So the batch's keys
        are broadcast (after a size check) and the stored keys stream past
        them in a semi-join; only keys seen before come back, and the final
        anti-join is against that small set. Nothing large is shuffled.
        """
        spark = rows.sparkSession
        for folders in (self.rows, self.index):
            folders.merge(spark, batch_id, self.merge_every)
        values, count = profile_partitions(rows, self.prune)
        alike = None
        if values and None in values:
            if self.buckets:
                alike = self.earlier_keys_like(rows.where(F.col(self.prune).isNull()), batch_id)
            else:
                values = None
        elif values:
            values = [*values, None]  # an earlier copy may lack the value
        earlier = self.earlier_keys(spark, values, batch_id)
        if earlier is None or alike is None:
            earlier = alike if earlier is None else earlier
        else:
            earlier = earlier.union(alike)
        if earlier is None:
            return rows
        keys = rows.select(*self.keys)
        if count is not None and count <= BATCH_KEY_LIMIT:
            probe = F.broadcast(keys)
        else:
            probe = broadcast_if_small(keys, BATCH_KEY_LIMIT)
        seen = earlier.join(probe, self.keys, "left_semi")
        return rows.join(seen, self.keys, "left_anti")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .hint("rebalance", self.prune)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.prune, BATCH).parquet(self.rows.current(rows.sparkSession)))
        if self.buckets:
            (rows.select(*self.keys, self._bucket().alias(BUCKET), F.lit(batch_id).cast("bigint").alias(BATCH))
             .hint("rebalance", BUCKET)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BUCKET, BATCH).parquet(self.index.current(rows.sparkSession)))

    def append_new(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the new rows of a batch and return them (persisted by the caller
        if it reads them again)."""
        fresh = self.new_rows(rows, batch_id)
        if not self.buckets:
            self.write(fresh, batch_id)
            return fresh
        fresh.persist(StorageLevel.MEMORY_AND_DISK)  # written twice
        try:
            self.write(fresh, batch_id)
        finally:
            fresh.unpersist()
        return fresh

    def read(self, spark: SparkSession) -> DataFrame | None:
        table = self.rows.read(spark)
        return None if table is None else table.drop(BATCH)


class BatchLog:
    """Rows per micro-batch; a replayed batch replaces its own partition and no other.

    ``fold`` combines rows of the same key; it must not matter whether it is
    applied once or in steps. :meth:`compact` folds all batches so far into a
    new folder and only then records that readers start from there, so an
    interrupted compaction or write loses nothing.
    """

    def __init__(self, path: str, fold: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.fold = fold

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(posixpath.join(self.path, "batches")))

    def _folded(self, spark: SparkSession) -> tuple[int, str] | None:
        """The last batch that was folded, and the folder it was folded into."""
        marks = read_or_none(spark, posixpath.join(self.path, "folded"))
        return marks and marks.orderBy(F.desc("upto")).first()

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All rows, folded; None before the first write."""
        rows, folded = read_or_none(spark, posixpath.join(self.path, "batches")), self._folded(spark)
        if rows is not None and folded:
            rows = rows.where(F.col(BATCH) > folded[0]).unionByName(spark.read.parquet(folded[1]))
        return self.fold(rows) if rows is not None and self.fold else rows

    def compact(self, spark: SparkSession) -> None:
        """Fold the batches so far into one row per key."""
        rows = read_or_none(spark, posixpath.join(self.path, "batches"))
        upto = rows and rows.agg(F.max(BATCH)).first()[0]
        if upto is None or not self.fold:
            return
        folder = posixpath.join(self.path, f"base-{uuid.uuid4().hex}")
        whole = self.read(spark)
        whole = whole if BATCH in whole.columns else whole.withColumn(BATCH, F.lit(upto).cast("bigint"))
        whole.write.parquet(folder)
        spark.createDataFrame([(upto, folder)], "upto bigint, folder string").write.mode("append").parquet(
            posixpath.join(self.path, "folded"))

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """What one batch wrote (None when it wrote no rows), listing only its
        own folder."""
        return read_or_none(spark, posixpath.join(self.path, "batches", f"{BATCH}={batch_id}"))


def latest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """A fold that keeps each key's row of the last batch."""
    def fold(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != BATCH]
        last = rows.groupBy(*keys).agg(F.max(F.struct(BATCH, *values)).alias("last"))
        return last.select(*keys, "last.*")
    return fold


def summed_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """A fold that adds up all other columns."""
    def fold(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != BATCH]
        return rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in values])
    return fold


def bind_checkpoint(spark: SparkSession, root: str, checkpoint: str) -> None:
    """Tie the tables under ``root`` to one checkpoint.

    Batch ids restart from zero with a new checkpoint, so a second checkpoint
    writing the same tables would overwrite earlier batches' partitions. The
    first start records its checkpoint in ``<root>/_checkpoint``; a start with
    another checkpoint is refused.
    """
    marker = posixpath.join(root, "_checkpoint")
    try:
        owner = [r[0] for r in spark.read.text(marker).collect()]
    except AnalysisException:
        owner = []
    if owner and owner[0] != checkpoint:
        raise RuntimeError(f"{root} is written by the stream checkpointed at {owner[0]}; "
                           f"refusing to write it from {checkpoint}")
    if not owner:
        spark.createDataFrame([(checkpoint,)], "value string").coalesce(1) \
            .write.mode("overwrite").text(marker)
