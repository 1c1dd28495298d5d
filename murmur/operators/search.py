"""Text search that leaves out files without a match.

A table lists the letter triples of each data file of a comment table. A search
first looks up the triples that every match must contain, then reads only the
files that hold all of them. Files written since are always read.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters outside A to Z that match one of its letters when case is ignored: Kelvin sign, long s, dotted I, dotless i.
_ALIKE = "Kſİı"
_FOLD = str.maketrans(string.ascii_uppercase + _ALIKE, string.ascii_lowercase + "ksii")


def required_triples(term: str, literal: bool = False) -> set[str]:
    """Triples of characters that every text matching ``term`` contains; none where that isn't plain to see.

    Of a regular expression, only those made of ordinary characters and ``. ^ $ +``
    are looked into. Letters with case outside A to Z are passed over.
    """
    if not literal and re.search(r"[\\|?*{}()\[\]]", term):
        return set()
    runs, run = [], ""
    for char in term:
        folded = char.translate(_FOLD)
        caseless = folded in string.ascii_lowercase or char.lower() == char == char.upper()
        if caseless and (literal or char not in ".^$+"):
            run += folded
        else:
            runs, run = [*runs, run], ""
    return {r[i:i + 3] for r in [*runs, run] for i in range(len(r) - 2)}


def file_triples(table: DataFrame, column: str = "comment") -> DataFrame:
    """The triples of characters in each data file of ``table``. Columns: triple, file.

    An empty triple marks every file as listed. Write the result sorted by
    triple, so that a search reads only a few row groups; for new files, append
    theirs. ``table`` must be read from files.
    """
    folded = F.translate(column, *("".join(map(chr, part)) for part in (_FOLD.keys(), _FOLD.values())))
    triples = F.array_distinct(F.regexp_extract_all(F.coalesce(folded, F.lit("")), F.lit("(?s)(?=(...))"), 1))
    rows = table.select(F.explode(F.array_append(triples, F.lit(""))).alias("triple"), F.col("_metadata.file_path").alias("file"))
    return rows.distinct().repartitionByRange("triple", "file").sortWithinPartitions("triple", "file")


def without_hopeless_files(table: DataFrame, triples: DataFrame, term: str, literal: bool = False) -> DataFrame:
    """``table`` without the files that cannot hold a match of ``term``, by their listed triples.

    Pass the result to :func:`murmur.operators.report.search_comments`: it finds
    the same rows as in the whole table. Only names of files come to the driver.
    """
    wanted = required_triples(term, literal)
    if not wanted:
        return table
    found = triples.where(F.col("triple").isin("", *wanted)).groupBy("file").agg(F.countDistinct("triple").alias("n"))
    hopeless = [r.file for r in found.where(F.col("n") <= len(wanted)).collect()]
    return table.where(~F.col("_metadata.file_path").isin(hopeless)) if hopeless else table
