"""Mixing the sources of a corpus to target weights.

Every source is put in a random but repeatable order and cut at exactly its
budget of words. Positions come from distributed prefix sums over range-sorted
partitions, so that no source has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.common import WORD, scratch, written


def running_total(rows: DataFrame, group: str, order: Sequence[str], value: str, folder: str, name: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the earlier rows of the same group.

    Rows are range-partitioned in order, summed within each partition and
    group, and shifted by the sums of the earlier partitions: one row for each
    partition and group. The partitioning is written once, since sums and rows
    must come from the same one.
    """
    placed = rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id())
    placed = written(placed, folder, name)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy(group, "part").agg(F.sum(value).alias("total"))
    shifts = shifts.select(F.col(group).alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shift"))
    within = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = summed.join(shifts, F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    return joined.withColumn("before", F.col("within") + F.col("shift")).select(*rows.columns, "before")


def targets(sizes: DataFrame, share: float, epochs: float) -> DataFrame:
    """Add ``target``: words for each source, in proportion to its weight.

    All targets together are ``share`` of all sizes. A target stops at
    ``epochs`` times its source's size, and what is left over goes to the
    others by weight until none is above. sizes: source, size, weight.
    """
    most = F.col("size") * epochs
    budget = share * (sizes.agg(F.sum("size")).first()[0] or 0)
    level, full = 0.0, None
    while True:
        above = F.col("weight") * level >= most
        count, capped, weight = sizes.agg(F.count_if(above), F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("weight")))).first()
        if count == full or not weight:
            break
        full, level = count, (budget - (capped or 0)) / weight
    target = F.least(F.col("weight") * level, most) if weight else most
    return sizes.withColumn("target", target.cast("double"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, epochs: float = 2.0,
        folder: str | None = None) -> DataFrame:
    """How many words of each document go into the mix.

    A document's size is its number of words, 0 for a null text. Sources in
    code-point order, null last, get the ``weights`` in turn. Each source gives
    all its documents as often as its target allows, then those first in hash
    order, the last of them only in part, so that its words meet the target.
    Columns: doc_id, digest (a hash of the row's id and text), source, size,
    source_size, target, taken (words, repeats counted). Every row gives one
    row; repeated rows are taken one after the other.
    """
    folder = folder or scratch(docs, "mixing")
    digest = F.xxhash64(F.col("doc_id").cast("string"), "text")
    sized = docs.select("doc_id", digest.alias("digest"), "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    # Counting words costs the most by far, and range-sorting reads its input twice.
    sized = written(sized, folder, "sizes")
    placed = running_total(sized, "source", ["digest", "doc_id", "size"], "size", folder, "documents")
    # The prefix sums have been written with the sizes: the sources are counted from that table, not from the texts.
    placed = written(placed, folder, "placed")
    sources = placed.groupBy("source").agg(F.sum("size").alias("size")).withColumn("all", F.lit(0)).withColumn("one", F.lit(1))
    sources = sources.withColumn("last", F.col("source").isNull())
    sources = running_total(sources, "all", ["last", "source"], "one", folder, "sources")
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("before") % len(weights)).cast("int"))
    sources = written(sources.select("source", "size", turn.alias("weight")), folder, "weights")
    aims = targets(sources, share, epochs).select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target")
    rows = placed.join(aims, F.col("source").eqNullSafe(F.col("of")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - whole * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return rows.select("doc_id", "digest", "source", "size", "source_size", "target",
                       (whole * F.col("size") + part).cast("long").alias("taken"))


def first_words(text, count):
    """The text up to the end of its ``count``-th word, white space as it is."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, 1, count), "")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                    epochs: float = 2.0) -> DataFrame:
    """The mix itself: each document as often as it is taken; columns stay as they are.

    Where a source's budget ends inside a document, that copy is cut there, and
    its n_chars, if the table has it, tells the length of what is left.
    Documents without words take no budget and are not in the mix.
    """
    taken = mix(docs, weights, share, epochs).where("taken > 0").groupBy("doc_id", "digest")
    taken = taken.agg(F.sum("taken").alias("taken"), F.first("size").alias("size")).withColumnRenamed("doc_id", "id")
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col("doc_id").cast("string"), "text").alias("key"), F.col("doc_id").alias("own"))
    nth = F.row_number().over(Window.partitionBy("key", "own").orderBy(F.lit(0)))
    # A repeated row stands for all its repeats: their words were added up.
    rows = keyed.join(taken.hint("merge"), (F.col("key") == F.col("digest")) & F.col("own").eqNullSafe(F.col("id")))
    rows = rows.withColumn("nth", nth).where("nth = 1")
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))
    rows = rows.select("doc", "size", "taken", F.explode(copies).alias("copy"))
    left = F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    text = F.when(left == F.col("size"), F.col("doc.text")).otherwise(first_words(F.col("doc.text"), left))
    cut = {"text": text, "n_chars": F.when(left == F.col("size"), F.col("doc.n_chars")).otherwise(F.char_length(text))} \
        if "n_chars" in docs.columns else {"text": text}
    return rows.select(*[cut[c].cast(docs.schema[c].dataType).alias(c) if c in cut else F.col("doc")[c].alias(c) for c in docs.columns])


def documents_mix(spark, base: str) -> DataFrame:
    """Mix all documents: one and a half times their words, no source more than twice."""
    found = mix(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select("doc_id", "size", "source_size", "target", "taken")
