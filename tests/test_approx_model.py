"""Approximate panels against exact counts, and the classifier's quality bar."""

import os

import pytest
from pyspark.sql import functions as F

from murmur.operators import approx, model
from murmur.operators.report import word_frequencies
from murmur.plans import report
from murmur.sources.tables import read_table


def test_approx_summary_within_error(spark, sf_dir):
    rows = report.report_rows(spark, sf_dir)
    got = report.approx_summary_metrics(spark, sf_dir).first()
    exact = rows.agg(F.count(F.lit(1)).alias("c"), F.countDistinct("topic").alias("topics"),
                     F.countDistinct("source").alias("sources"),
                     F.countDistinct("item_id").alias("items"),
                     F.countDistinct("message_id").alias("messages")).first()
    assert got["comments"] == exact["c"]
    for k in ("topics", "sources", "items", "messages"):
        if exact[k] < 100:
            assert got[k] == exact[k]
        else:
            assert abs(got[k] - exact[k]) <= 0.1 * exact[k]


def test_items_per_topic_within_error(spark, sf_dir):
    rows = report.report_rows(spark, sf_dir)
    got = {r["topic"]: r for r in report.approx_items_per_topic(spark, sf_dir).collect()}
    exact = (rows.where(F.col("topic").isNotNull()).groupBy("topic")
             .agg(F.count(F.lit(1)).alias("c"), F.countDistinct("item_id").alias("i")).collect())
    assert set(got) == {r["topic"] for r in exact}
    for r in exact:
        g = got[r["topic"]]
        assert g["comments"] == r["c"]
        assert g["items"] == r["i"] if r["i"] < 100 else abs(g["items"] - r["i"]) <= 0.1 * r["i"]


def test_small_groups_exact_large_estimated(spark):
    rows = [("big", f"v{i}") for i in range(3000)] + [("small", f"v{i % 40}") for i in range(500)]
    rows += [("small", None), (None, "x")]
    df = spark.createDataFrame(rows, "topic string, item_id string")
    got = {r["topic"]: r["items"] for r in approx.approx_distinct_per_group(df, "topic", "item_id").collect()}
    assert got["small"] == 40.0
    assert abs(got["big"] - 3000) <= 300


def test_heavy_hitters(spark, sf_dir):
    rows = report.report_rows(spark, sf_dir)
    counts = {r["word"]: r["count"] for r in word_frequencies(rows).collect()}
    total = sum(counts.values())
    got = {r["word"]: r["count_estimate"] for r in report.approx_top_words(spark, sf_dir).collect()}
    for w, c in counts.items():
        if c >= 0.01 * total:
            assert w in got and abs(got[w] - c) <= 0.1 * c
        if c < 0.005 * total:
            assert w not in got


def test_model_quality_and_reload(spark, tmp_path):
    root = os.environ["TEST_DATA_DIR"]
    base = os.path.join(root, "sf0.1")
    train, test = model.split(read_table(spark, base, "labelled_texts"))
    assert train.count() >= 1000
    fitted = model.fit(train)
    path = str(tmp_path / "model")
    model.save(fitted, path)
    first = model.predict(fitted, test).select("text_id", "prediction")
    again = model.predict(model.load(path), test).select("text_id", "prediction")
    assert sorted(first.collect()) == sorted(again.collect())
    scores = model.evaluate(model.predict(fitted, test)).first()
    assert scores["accuracy"] >= 0.65
    assert scores["accuracy"] >= scores["majority_rate"] + 0.10


def test_model_handles_empty_and_any_script(spark):
    # Made-up labelled comments in three scripts.
    rows = [(i, t, lab) for i, (t, lab) in enumerate(
        [("great lovely", "POSITIVE"), ("awful terrible", "NEGATIVE"), ("ممتاز جميل", "POSITIVE"),
         ("سيء", "NEGATIVE"), ("très bien", "POSITIVE"), ("nul déçu", "NEGATIVE"),
         ("okay", "NEUTRAL"), ("great", "POSITIVE")] * 5)]
    df = spark.createDataFrame(rows, "text_id bigint, comment string, label string")
    fitted = model.fit(df)
    probe = spark.createDataFrame([(1, "ممتاز"), (2, None), (3, ""), (4, "NUL")],
                                  "text_id bigint, comment string")
    got = {r["text_id"]: r["prediction"] for r in model.predict(fitted, probe).collect()}
    assert got[1] == "POSITIVE" and got[4] == "NEGATIVE"
    assert got[2] == got[3] == "POSITIVE"


def test_heavy_hitters_on_skewed_partitions(spark):
    # Made-up word stream: one word dominates a single partition, another is
    # spread thinly over all partitions, many rare words fill the rest.
    rows = []
    for p in range(8):
        for i in range(400):
            words = [f"rare{p}_{i}", f"tail{i % 97}"]
            if i % 10 == 0:
                words.append("thin")
            if p == 3:
                words += ["hot"] * 3
            rows.append((p, " ".join(words)))
    df = spark.createDataFrame(rows, "p int, comment string").repartition(8, "p")
    got = {r["word"]: r["count_estimate"] for r in approx.heavy_hitters(df, 0.01).collect()}
    counts = {r["word"]: r["count"] for r in word_frequencies(df).collect()}
    total = sum(counts.values())
    for w, c in counts.items():
        if c >= 0.01 * total:
            assert w in got and abs(got[w] - c) <= 0.1 * c, (w, c, got.get(w))
        if c < 0.005 * total:
            assert w not in got
    assert "hot" in got and "thin" in got


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "topic string, source string, item_id string, "
                                      "message_id string, comment string")
    row = approx.approx_summary(empty, {"topics": "topic", "sources": "source"}).first()
    assert (row["comments"], row["topics"], row["sources"]) == (0, 0.0, 0.0)
    assert approx.approx_distinct_per_group(empty, "topic", "item_id").count() == 0
    assert approx.heavy_hitters(empty, 0.01).count() == 0
