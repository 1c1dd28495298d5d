"""Helpers shared by the corpus operators: text normalisation, folds and bounded label samples."""

from __future__ import annotations

import posixpath
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import run_dir

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, 0 to folds - 1, from the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(labels: DataFrame, label: str, docs: DataFrame, per_label: int) -> DataFrame:
    """Texts of at most ``per_label`` documents of each non-null label. Columns: label, text.

    A hash of the id picks the same documents in every run. Only ids and labels
    are ranked; the list of picked ids is small by construction and goes to
    every task that scans the texts. An id that repeats counts once.
    """
    picked = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null and label is not null").distinct()
    picked = picked.withColumn("pick", F.xxhash64(F.col("doc_id").cast("string")))
    # First within 64 shares of a label, so that a frequent one is no single task's work.
    for group in (["label", F.pmod("pick", F.lit(64))], ["label"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("pick", "doc_id"))
        picked = picked.withColumn("rank", rank).where(F.col("rank") <= per_label).drop("rank")
    picked = picked.select("doc_id", "label")
    found = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    return found.dropDuplicates(["doc_id", "label"]).select("label", "text")


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a table in ``folder`` and read it back: later steps start from the files,
    which survive the loss of an executor."""
    path = posixpath.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch(df: DataFrame, job: str) -> str:
    """A new folder for the intermediate tables of one run, in the shared checkpoint folder."""
    return run_dir(df.sparkSession, job)
