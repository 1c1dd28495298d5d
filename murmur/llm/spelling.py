"""Groups of spelling variants in a corpus.

Words that differ by one letter are found through two tries, one over the words
and one over the reversed words. Every trie node has a number, so that a word
cut at some place is a pair of numbers: the node of what stands before and the
node of what stands after. Two words with the same pair around a skipped letter
differ in that letter; a word whose plain cut equals another one's pair around
a skipped letter lacks that letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.common import ascii_lower, scratch, written

#: Nodes of up to this many letters are numbered by the letters themselves, so that words which
#: share no more than these can be numbered in different tasks. All words are longer.
SHARED = 6
#: Numbers a task can give to nodes.
NODES = 1 << 40


def corpus_words(docs: DataFrame, length: int = 7) -> DataFrame:
    """Every run of at least ``length`` Latin letters, A to Z lower-cased. Columns: doc_id, word.

    Null texts have none; repeated rows repeat theirs.
    """
    runs = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"[A-Za-zÀ-ÿ]{{{length},}}"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", ascii_lower(F.col("word")))


def with_nodes(words: DataFrame, spelt: str, name: str) -> DataFrame:
    """Add ``name``: the trie nodes on the way through the word in column ``spelt``, from the root to its end.

    Equal beginnings, and only those, have equal numbers. Rows must be sorted
    by ``spelt``, and all that agree on the first SHARED letters must be in one
    partition. A task keeps no more than the way of the last word.
    """
    schema = words.withColumn(name, F.array().cast("array<bigint>")).schema

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, way, new = "", [0], TaskContext.get().partitionId() * NODES
        for batch in batches:
            ways = []
            for word in batch.column(spelt).to_pylist():
                same = 0
                for a, b in zip(word, last):
                    if a != b:
                        break
                    same += 1
                way = way[:same + 1]
                for size in range(same + 1, len(word) + 1):
                    new += 1
                    way.append(new if size > SHARED else -int.from_bytes(word[:size].encode("latin-1"), "big"))
                ways.append(way)
                last = word
            yield batch.append_column(name, pa.array(ways, pa.list_(pa.int64())))

    return words.mapInArrow(numbered, schema)


def cuts(words: DataFrame) -> DataFrame:
    """Every cut of every word as a pair of trie nodes.

    words: word, n, before (nodes of its beginnings) and after (nodes of its
    endings). Columns: before, after, id, n and skipped: 0 for a plain cut, 1
    where a letter between the two parts is skipped, and 2 where that letter
    repeats the one before it, so that skipping either leaves the same word.
    """
    size = F.char_length("word")
    pair = lambda before, after, skipped: F.struct(F.get("before", before).alias("before"), F.get("after", after).alias("after"), skipped.alias("skipped"))
    again = lambda at: (at > 1) & (F.substr("word", at, F.lit(1)) == F.substr("word", at - 1, F.lit(1)))
    pairs = F.concat(F.transform(F.sequence(F.lit(0), size), lambda at: pair(at, size - at, F.lit(0))),
                     F.transform(F.sequence(F.lit(1), size), lambda at: pair(at - 1, size - at, F.when(again(at), 2).otherwise(1))))
    return words.select(F.element_at("before", -1).alias("id"), "n", F.explode(pairs).alias("pair")).select("id", "n", "pair.*")


def near_words(words: DataFrame) -> DataFrame:
    """How many words are one letter away from each word, and the most frequent of them. Takes the columns of :func:`cuts`.

    Columns: id, n_near, near (struct of n and the negative id); words without a near one are left out.
    Words that meet at a pair differ in one letter, so their number is bounded by the alphabet. They are
    not paired up: each takes its count and its best neighbour from the group as a whole.
    """
    own = F.struct("n", (-F.col("id")).alias("id"))
    plain, skipped = F.col("skipped") == 0, F.col("skipped") > 0
    order = Window.partitionBy("before", "after").orderBy(plain, F.desc("n"), "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    over = {"first": F.first(F.when(skipped, own)), "second": F.nth_value(F.when(skipped, own), 2), "others": F.count_if(skipped),
            "whole": F.last(F.when(plain, own)), "longer": F.count_if(F.col("skipped") == 1),
            "longest": F.max(F.when(F.col("skipped") == 1, own))}
    met = cuts(words).withColumns({k: v.over(order) for k, v in over.items()})
    shorter = (F.col("skipped") == 1) & F.col("whole").isNotNull()
    replaced = F.when(F.col("first.id") == own.id, F.col("second")).otherwise(F.col("first"))
    met = met.select("id", F.when(plain, F.col("longer")).otherwise(F.col("others") - 1 + shorter.cast("int")).alias("n_near"),
                     F.when(plain, F.col("longest")).otherwise(F.greatest(replaced, F.when(shorter, F.col("whole")))).alias("near"))
    return met.where("n_near > 0").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("near").alias("near"))


def follow(links: DataFrame, folder: str) -> DataFrame:
    """The end of the chain that starts at each link. Columns of both: id, root. Chains have no circles.

    Each step doubles how far every link reaches.
    """
    links, step, going = written(links, folder, "links-0"), 0, True
    while going:
        ahead = links.select(F.col("id").alias("root"), F.col("root").alias("next"))
        step += 1
        links = written(links.join(ahead, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                        folder, f"links-{step}")
        going = not links.where("moved").isEmpty()
        links = links.select("id", "root")
    return links


def variants(words: DataFrame, length: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """The spelling variants among the words of a corpus.

    words: one row for each occurrence, in column ``word``, of letters up to ÿ.
    Words of fewer than ``length`` letters (7 at least) or ``least``
    occurrences are left out; null words too. Two words are near if they differ
    by one inserted, deleted or replaced letter. A word's form is its most
    frequent near word, the first in code-point order among equals, if that
    one occurs ``times`` as often or more.

    Columns: word, form (null if none), root (where following the forms ends;
    the word itself without a form), n (occurrences), n_near, form_n.
    """
    if length <= SHARED:
        raise ValueError(f"words need more than {SHARED} letters")
    folder = scratch(words, "spelling")
    counts = words.where(F.char_length("word") >= length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counts = written(counts, folder, "words")
    # Ranges rather than hashes: numbers then rise in code-point order.
    placed = counts.withColumn("start", F.left("word", F.lit(SHARED))).repartitionByRange("start").sortWithinPartitions("word")
    placed = with_nodes(placed, "word", "before").withColumn("turned", F.reverse("word"))
    placed = placed.withColumn("start", F.left("turned", F.lit(SHARED))).repartition("start").sortWithinPartitions("turned")
    placed = written(with_nodes(placed, "turned", "after").select("word", "n", "before", "after"), folder, "nodes")
    near = written(near_words(placed), folder, "near")
    named = placed.select(F.element_at("before", -1).alias("id"), "word", "n").join(near, "id", "left")
    formed = F.col("near.n") >= times * F.col("n")
    named = written(named.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, -F.col("near.id")).alias("form_id"),
                                 F.when(formed, F.col("near.n")).alias("form_n")), folder, "forms")
    roots = follow(named.where("form_id is not null").select("id", F.col("form_id").alias("root")), folder)
    other = lambda name: named.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))
    linked = named.where("form_id is not null").join(roots.withColumnRenamed("root", "root_id"), "id")
    linked = linked.join(other("form"), "form_id").join(other("root"), "root_id")
    alone = named.where("form_id is null").withColumn("form", F.lit(None).cast("string")).withColumn("root", F.col("word"))
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    return linked.select(*columns).union(alone.select(*columns))
