"""What each quality filter removes, in every order in which filters can be applied.

Documents arrive file by file as micro-batches. Per language, counters tell how
many documents fail which set of filters. Most filters look at one text only.
Whether a text is a copy depends on the whole table: for each text, a state
table keeps the smallest document id so far. When a smaller one arrives, the
document that held the place has become a copy, and its earlier entry in the
counters is taken back. The counters then give all orders of the filters at once.
"""

from __future__ import annotations

import posixpath
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.llm.common import written
from murmur.session import run_dir
from murmur.sources.tables import stream_glob
from murmur.streaming.tables import BatchLog, bind_checkpoint, summed_by

#: The filter that a text fails if a smaller document id has the same text.
COPY = "E"
GROUP = ["part", "fails", "good", "toxic"]


def failures(text: Column) -> Column:
    """The letters of the filters that a text fails on its own.

    A: under 100 words. B: distinct words are under 80 % of all. C: over 10 %
    of the characters are capitals A to Z. D: holds one of # $ % & * |.
    """
    # Splitting at single spaces is faster than matching words. The one-element array makes Spark split once for both counts.
    split = F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    words = F.transform(F.array(split), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    failed = F.transform(F.array(words), lambda w: F.concat(
        F.when(w["all"] < 100, "A").otherwise(""), F.when(100 * w["distinct"] < 80 * w["all"], "B").otherwise("")))[0]
    return F.concat(failed, F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text), "C").otherwise(""),
                    F.when(text.rlike("[#$%&*|]"), "D").otherwise(""))


def label_flags(labels: DataFrame) -> DataFrame:
    """One row for each labelled document: id, good, toxic. Of several rows for a document, one that says so is enough."""
    says = lambda label: F.max(F.coalesce(F.col(label) == 1, F.lit(False)))
    return labels.groupBy(F.col("doc_id").alias("id")).agg(says("quality").alias("good"), says("toxic").alias("toxic"))


def judged(docs: DataFrame, flags: DataFrame) -> DataFrame:
    """Documents as the counters see them. Columns: key (digest of the text), those of GROUP, id, first and rows.

    Copies in one batch come down to one row for each key and group: the
    smallest id, how many rows have it (``first``), and all rows (``rows``).
    """
    text = F.coalesce("text", F.lit(""))
    # Documents without an id are no copies and have none.
    key = F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2(text, 256)))
    rows = docs.select(F.col("doc_id").alias("id"), key.alias("key"), F.coalesce("lang", F.lit("")).alias("part"), failures(text).alias("fails"))
    rows = rows.groupBy("key", "id", "part", "fails").agg(F.count("*").alias("n")).join(flags, "id", "left")
    rows = rows.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    return rows.groupBy("key", *GROUP).agg(F.min(F.struct("id", "n")).alias("least"), F.sum("n").alias("rows")).select(
        "key", *GROUP, "least.id", F.col("least.n").alias("first"), "rows")


def start_counting(docs: DataFrame, flags: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Count a stream of documents (doc_id, text, lang) into the tables under ``root``, until all files are read.

    flags: as :func:`label_flags` returns them. Every write belongs to a batch, so that a
    batch that is repeated after a failure replaces what it wrote before.
    """
    bind_checkpoint(docs.sparkSession, root, checkpoint)
    state = lambda batch_id: posixpath.join(root, "texts", f"after-{batch_id}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = judged(batch, flags).withColumn("held", F.lit(False))
        if batch_id:
            earlier = spark.read.parquet(state(batch_id - 1))
            rows = rows.unionByName(earlier.withColumn("rows", F.col("first")).withColumn("held", F.lit(True)))
        least = F.min("id").over(Window.partitionBy("key"))
        step = posixpath.join(root, "batches", str(batch_id))
        rows.withColumn("copy", F.coalesce(F.col("id") > least, F.lit(False))).write.mode("overwrite").parquet(step)
        rows = spark.read.parquet(step)
        rows.where("key is not null and not copy").select("key", *GROUP, "id", "first").write.mode("overwrite").parquet(state(batch_id))
        # What the batch adds, with the rows beyond the smallest id as copies; then what becomes of earlier entries.
        as_copy = F.concat("fails", F.lit(COPY))
        entry = lambda fails, n: F.struct(fails.alias("fails"), n.cast("long").alias("n"))
        own, copies = F.when(F.col("copy"), 0).otherwise(F.col("first")), F.when(F.col("copy"), F.col("rows")).otherwise(F.col("rows") - F.col("first"))
        added = F.array(entry(F.col("fails"), F.when(F.col("key").isNull(), F.col("rows")).otherwise(own)),
                        entry(as_copy, F.when(F.col("key").isNull(), 0).otherwise(copies)))
        moved = F.array(entry(F.col("fails"), -F.col("first")), entry(as_copy, F.col("first")))
        changes = rows.where("not held or copy").select("part", "good", "toxic", F.explode(F.when(F.col("held"), moved).otherwise(added)).alias("entry"))
        counters(root).write(changes.select("part", "entry.fails", "good", "toxic", "entry.n").groupBy(*GROUP).agg(F.sum("n").alias("n")), batch_id)

    return docs.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def counters(root: str) -> BatchLog:
    """Documents by language, failed filters and labels: each batch adds its changes."""
    return BatchLog(posixpath.join(root, "counters"), summed_by(*GROUP))


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counters so far: the columns of GROUP and n."""
    counts = counters(root).read(spark)
    return counts if counts is not None else spark.createDataFrame([], "part string, fails string, good boolean, toxic boolean, n bigint")


def filter_orders(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each step of each order of the filters removes, from documents counted by the filters they fail.

    Columns: part, filter_order, step, kept (documents after the step), removed
    (by the step), redundant (fail its filter but were removed earlier),
    unique_fails (fail no other filter), good_lost and toxic_lost (removed ones
    with that label), shapley (what its filter removes over all orders).
    """
    with_label = lambda label: F.sum(F.when(F.col(label), F.col("n")).otherwise(0)).alias(label)
    sums = counts.groupBy("part", "fails").agg(F.sum("n").alias("n"), with_label("good"), with_label("toxic"))
    orders = F.explode(F.array(*[F.lit("".join(order)) for order in permutations(filters)])).alias("filter_order")
    steps = sums.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    own, earlier = F.substr("filter_order", F.col("step"), F.lit(1)), F.left("filter_order", F.col("step") - 1)
    fails_own, gone = F.contains("fails", own), F.call_function("translate", earlier, F.col("fails"), F.lit("")) != earlier
    total = lambda condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("long")
    found = steps.groupBy("part", "filter_order", "step").agg(
        total(~gone & ~fails_own).alias("kept"), total(~gone & fails_own).alias("removed"), total(gone & fails_own).alias("redundant"),
        total(F.col("fails") == own).alias("unique_fails"), total(~gone & fails_own, "good").alias("good_lost"),
        total(~gone & fails_own, "toxic").alias("toxic_lost"))
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", own)))


def documents_filter_orders(spark: SparkSession, base: str, batches: int = 4) -> DataFrame:
    """The effect of five filters on all documents, in all 120 orders.

    The files of the table are read in at most about ``batches`` micro-batches.
    """
    path, root = f"{base}/documents.parquet", run_dir(spark, "filter-audit")
    table = spark.read.parquet(path)
    files = -(-len(table.inputFiles()) // batches)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(files, 1)).parquet(stream_glob(path))
    flags = written(label_flags(spark.read.parquet(f"{base}/labels.parquet")), root, "labels")
    start_counting(stream, flags, root, posixpath.join(root, "checkpoint")).awaitTermination()
    return filter_orders(read_counts(spark, root))
