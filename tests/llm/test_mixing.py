"""Source targets, cuts and repeats on small rows."""

import pytest
from pyspark.sql import functions as F

from murmur.llm import mixing

ROWS = [(i, " ".join(f"w{k}" for k in range(i % 7 + 1)), "big") for i in range(200)]
ROWS += [(300 + i, "one  two\nthree ", "mid") for i in range(30)] + [(400, "a b", None), (400, "a b", None), (None, "c", "mid"),
                                                                      (401, None, "mid"), (402, "", "empty")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumn("n_chars", F.char_length("text"))


def level_out(sizes, weights, share, epochs):
    """Hand out the budget by weight; what is above a cap goes to the others, until none is."""
    budget, targets = share * sum(sizes), [0.0] * len(sizes)
    free = set(range(len(sizes)))
    while free:
        part = (budget - sum(t for i, t in enumerate(targets) if i not in free)) / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * part >= epochs * sizes[i]}
        for i in full or free:
            targets[i] = epochs * sizes[i] if full else weights[i] * part
        free -= full or free
    return targets


def test_mix_meets_targets_and_repeats(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(ROWS)
    sources = ["big", "empty", "mid", None]
    size = {s: sum(len((t or "").split()) for _, t, o in ROWS if o == s) for s in sources}
    want = dict(zip(sources, level_out([size[s] for s in sources], [5, 2, 1, 5], 1.5, 2.0)))
    for source in sources:
        own = [r for r in rows if r.source == source]
        assert all(r.target == pytest.approx(want[source]) and r.source_size == size[source] for r in own)
        assert abs(sum(r.taken for r in own) - want[source]) <= 0.5
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    again = sorted((str(r.doc_id), r.taken) for r in mixing.mix(docs.repartition(5)).collect())
    assert again == sorted((str(r.doc_id), r.taken) for r in rows)


def test_mixed_documents(docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.schema.names == docs.schema.names
    rows = mixed.collect()
    assert all(r.n_chars == len(r.text) for r in rows)
    taken = {r.source: r.n for r in mixing.mix(docs).groupBy("source").agg(F.sum("taken").alias("n")).collect() if r.n}
    words = {}
    for row in rows:
        words[row.source] = words.get(row.source, 0) + len(row.text.split())
    assert words == taken
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_first_words_keep_white_space(spark):
    row = spark.createDataFrame([(" a  b\n\nc d ",)], "t string")
    cuts = row.select(*[mixing.first_words(F.col("t"), F.lit(n)) for n in (1, 2, 3)]).first()
    assert tuple(cuts) == (" a", " a  b", " a  b\n\nc")
