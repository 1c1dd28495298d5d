"""Exact and near copies against brute force on small rows, odd ones included."""

import random
from itertools import combinations

import pytest

from murmur.llm import exact_copies, near_copies

SCHEMA = "doc_id long, text string, source string, kept string"
LONG = "Long text of many words. " * 4000
ROWS = [(1, "Same text", "a", "x"), (2, "SAME TEXT", None, None), (3, "same text", "a", "x"), (3, "same text", "a", "x"),
        (4, "", "b", "x"), (5, None, "b", "x"), (6, "É", "b", "x"), (7, "é", "b", "x"), (None, "Same text", "b", "x"),
        (None, "no id", "b", "x"), (8, LONG, "b", "x"), (9, LONG + "end", "b", "x"), (10, LONG.upper(), "b", "x"),
        (11, "x" * 64, "b", "x"), (12, "X" * 64, "b", "x"), (13, "x" * 65, "b", "x")]


def key(text):
    return (text or "").encode().lower()


def test_exact_copies(spark):
    groups = {}
    for row in ROWS:
        groups.setdefault(key(row[1]), []).append(row[0])
    marked = exact_copies.mark_copies(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert len(marked) == len(ROWS)
    kept = {}
    for row in marked:
        ids = groups[key(row.text)]
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
        assert row.group_size == len(ids)
        if row.kept:
            kept[key(row.text)] = kept.get(key(row.text), 0) + 1
            assert row.doc_id == row.keep_id
    assert kept == dict.fromkeys(groups, 1)


def test_drop_copies_keeps_columns_and_empty_tables(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    left = exact_copies.drop_copies(docs)
    assert left.schema.names == docs.schema.names and left.count() == len({key(r[1]) for r in ROWS})
    assert exact_copies.drop_copies(docs.limit(0)).count() == 0
    assert near_copies.drop_near_copies(docs.limit(0)).count() == 0


def connected(values, bits):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in combinations(sorted(values), 2):
        if (a ^ b).bit_count() <= bits:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {v: find(v) for v in values}


@pytest.mark.parametrize("crowded", [1, 5, 64])
def test_fingerprint_links_match_brute_force(spark, tmp_path, crowded):
    """With blocks of any size, by pairs and by shared neighbours."""
    draw = random.Random(3)
    values = {0, (1 << 63) - 1, *range(40)}
    for _ in range(60):
        value = draw.getrandbits(63)
        values.add(value)
        for _ in range(draw.randint(0, 4)):
            value ^= 1 << draw.randrange(63) | 1 << draw.randrange(63)
            values.add(value)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = near_copies.close_pairs(frame, 2, str(tmp_path / "links"), crowded)
    roots = {r.a: r.b for r in near_copies.components(links, str(tmp_path / "parts")).collect()}
    assert {v: roots.get(v, v) for v in values} == connected(values, 2)


def test_near_copies(spark):
    draw = random.Random(5)
    words = [f"w{draw.randrange(500)}" for _ in range(900)]
    text = " ".join(words)
    rows = [(5, text, None), (3, text.upper(), "a"), (3, text, "a"), (4, "  ".join([*words[:-1], "other"]), "a"), (7, None, "a"),
            (6, " \n", "a"), (8, "two words", "a"), (None, "two words", "a"), (9, " ".join(reversed(words)), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    groups = {(r.doc_id, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert groups == {(5, 3), (3, 3), (4, 3), (7, 6), (6, 6), (8, 8), (None, 8), (9, 9)}
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [3, 6, 8, 9]
