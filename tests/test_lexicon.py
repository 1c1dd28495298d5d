"""The two ways to score with a lexicon agree, and the small one shuffles no comments."""

from pyspark.sql import functions as F

from murmur.functions import lexicon, text
from murmur.operators import report
from murmur.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_in_row_and_joined_scores_agree(spark, sf_dir):
    store = read_table(spark, sf_dir, "comment_store").select("doc_id", text.clean_text("comment").alias("cleaned"))
    words = read_table(spark, sf_dir, "lexicon")
    words = words.union(words.selectExpr("word", "score + 5")).union(spark.createDataFrame([(None, 3), ("the", None)], words.schema))
    rows = [sorted(map(tuple, lexicon.score_words(store, "cleaned", words, most).collect())) for most in (1000, 0)]
    assert rows[0] == rows[1] and any(r[3] for r in rows[0])


def test_small_lexicons_need_no_shuffle(spark, sf_dir):
    store = read_table(spark, sf_dir, "comment_store").withColumn("cleaned", text.clean_text("comment"))
    scored = lexicon.score_words(store, "cleaned", read_table(spark, sf_dir, "lexicon"))
    assert "Exchange" not in plan(scored)
    empty = spark.createDataFrame([], "word string, score int")
    assert {tuple(r) for r in lexicon.score_words(store, "cleaned", empty).select(
        F.col("cleaned").isNull(), "matched", "score_sum").distinct().collect()} == {(False, 0, 0), (True, None, None)}


def test_summary_copies_no_rows(spark, sf_dir):
    assert "Expand" not in plan(report.summary_metrics(read_table(spark, sf_dir, "comment_store")))
