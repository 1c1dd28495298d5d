"""Searching with listed triples finds the same rows and reads fewer files."""

import pytest
from pyspark.sql import functions as F

from murmur.operators.report import SEARCH_COLUMNS, search_comments
from murmur.operators.search import file_triples, required_triples, without_hopeless_files

COMMENTS = ["The scooter is fast", "SCOOT over", "a ſcooter", "ab", "", None, "line\nbreak here", "price 100$ + tax", "été à PARIS", "ÉTÉ",
            "مرحبا بالعالم", "DİSK full", "good", "goood food", "a.b+c", "diſK", "🙂🙂🙂🙂", "STRAẞE"]


def test_required_triples():
    assert required_triples("Scoot") == {"sco", "coo", "oot"}
    assert required_triples("goo+d fo") == {"goo", "d f", " fo"}
    assert required_triples("^abc.def$") == {"abc", "def"}
    assert required_triples("a.bc") == required_triples("été") == required_triples("") == set()
    assert required_triples("scoot|bike") == required_triples("(?x)sco ot") == required_triples("scoo?t") == required_triples(r"\bscoot") == set()
    assert required_triples("b+c", literal=True) == {"b+c"}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A file for each comment, the last of them not listed."""
    folder = tmp_path_factory.mktemp("search")
    path, listed = str(folder / "store with space"), str(folder / "triples")
    rows = [{"comment": c, "day": i % 3} for i, c in enumerate(COMMENTS)]

    def write(part):
        frame = spark.createDataFrame(part, "comment string, day int")
        frame = frame.select("*", *[F.lit(None).cast("string").alias(c) for c in SEARCH_COLUMNS if c != "comment"])
        frame.repartition(len(part), "comment").write.mode("append").partitionBy("day").parquet(path)

    for row in rows:
        write([row])
    file_triples(spark.read.parquet(path)).write.parquet(listed)
    write([{"comment": "one more scooter", "day": 1}])
    return spark.read.parquet(path), spark.read.parquet(listed)


@pytest.mark.parametrize("term, literal, files", [
    ("scoot", False, 4), ("disk", False, 3), ("goo+d", False, 3), ("été", False, 19), ("straße", False, 2), ("مرحبا", False, 2), ("b+c", True, 2),
    ("100$ + T", True, 2), ("k.here", False, 2), ("🙂🙂🙂", False, 2), ("sco|goo", False, 19), ("nowhere", False, 1)])
def test_search_reads_only_files_with_all_triples(stored, term, literal, files):
    table, triples = stored
    narrowed = without_hopeless_files(table, triples, term, literal)
    assert narrowed.select("_metadata.file_path").distinct().count() == files
    found, whole = (sorted(r.comment for r in search_comments(t, term, literal).collect()) for t in (narrowed, table))
    assert found == whole and (found or term == "nowhere")
