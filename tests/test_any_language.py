"""Labels in any language and comment themes, on comments made up for the test."""

from pyspark.sql import functions as F

from murmur.operators import model, sentiment, themes
from murmur.plans import model as jobs
from murmur.sources.tables import read_table

LEXICON = [("good", 50), ("bad", -60)]
LABELLED = [(i, text, label) for i, (text, label) in enumerate(
    [("ممتاز جميل", "POSITIVE"), ("سيء غالي", "NEGATIVE"), ("très déçu", "NEGATIVE"), ("fantastique", "POSITIVE"),
     ("mardi", "NEUTRAL")] * 6)]


def test_lexicon_first_then_model(spark, tmp_path):
    lexicon = spark.createDataFrame(LEXICON, "word string, score int")
    fitted = model.fit(spark.createDataFrame(LABELLED, "text_id bigint, comment string, label string"))
    model.save(fitted, str(tmp_path / "model"))
    texts = ["good", "good bad", "ممتاز", "سيء", "", None, "ممتاز good", "déçu"]
    comments = spark.createDataFrame([(str(i), t, "stored") for i, t in enumerate(texts)],
                                     "doc_id string, comment string, sentiment string")
    saved = model.load(str(tmp_path / "model"))
    rows = model.label_any_language(comments, lexicon, saved).collect()
    got = {r["doc_id"]: (r["method"], r["sentiment"], r["comment"]) for r in rows}
    alone = {r["doc_id"]: r["prediction"] for r in model.predict(saved, comments).collect()}
    assert {k: v[2] for k, v in got.items()} == {str(i): t for i, t in enumerate(texts)}
    assert [got[str(i)][:2] for i in range(8)] == [
        ("lexicon", "POSITIVE"), ("lexicon", "NEGATIVE"), ("model", "POSITIVE"), ("model", "NEGATIVE"),
        ("model", alone["4"]), (None, None), ("lexicon", "POSITIVE"), ("model", "NEGATIVE")]


def test_learned_lexicon_scores_comments(spark, small_dir, tmp_path):
    learned = jobs.learn_lexicon(spark, small_dir, str(tmp_path)).where("score > 0").first()
    rows = spark.createDataFrame([(learned["word"],)], "comment string")
    scored = sentiment.score_text(rows, read_table(spark, str(tmp_path), "lexicon")).first()
    assert (scored["score_sum"], scored["sentiment"]) == (learned["score"], "POSITIVE")


def test_themes_follow_the_wording(spark):
    said = [("late bus again", "NEGATIVE"), ("bus late", "NEGATIVE"), ("bus was late", "POSITIVE"),
            ("green park trees", "POSITIVE"), ("trees in the park", "POSITIVE")] * 4
    rows = spark.createDataFrame([("city", t, s) for t, s in said] + [("city", "the", None), ("city", None, None), (None, "bus", None)],
                                 "topic string, comment string, sentiment string")
    got = [tuple(r) for r in themes.describe(themes.assign(rows, 2), 2).collect()]
    assert sorted((t, n, c, round(p, 3), sorted(w)) for t, n, c, p, w in got) == [
        ("city", 1, 12, 33.333, ["bus", "late"]), ("city", 2, 8, 100.0, ["park", "trees"])]
    assert themes.describe(themes.assign(rows.where("false"), 2)).count() == 0


def test_themes_read_each_comment_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def read(comment):
        reads.add(1)
        return comment
    rows = spark.createDataFrame([("city", t, "NEUTRAL") for t in ("late bus", "green park") * 10],
                                 "topic string, comment string, sentiment string")
    assert themes.assign(rows.withColumn("comment", F.udf(read)("comment")), 2).count() == 20
    assert reads.value == 20
