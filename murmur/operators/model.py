"""A multilingual sentiment classifier on Spark ML.

Features come from the raw comment: Unicode word tokens (letters, digits,
'_'; every script kept, case folded), hashed to term counts, and IDF weights. A
multinomial logistic regression predicts POSITIVE, NEUTRAL or NEGATIVE. The
fitted pipeline carries its own label names and the majority training label,
which it predicts for a comment with no token (empty or null), so the saved
model alone scores a table or a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, RegexTokenizer,
                                SQLTransformer, StringIndexer)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.sentiment import score_text

TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


@dataclass(frozen=True)
class ModelParams:
    features: int = 1 << 18
    max_iter: int = 20
    reg_param: float = 0.01


def split(labelled: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """(train, test): rows with ``text_id % folds == 0`` are held out."""
    held_out = (F.col("text_id") % folds) == 0
    return labelled.where(~held_out), labelled.where(held_out)


def fit(train: DataFrame, params: ModelParams = ModelParams(), text_col: str = "comment",
        label_col: str = "label") -> PipelineModel:
    """Fit the classifier; only the training rows' labels are used."""
    rows = train.where(F.col(label_col).isNotNull())
    indexer = StringIndexer(inputCol=label_col, outputCol="_y",
                            stringOrderType="frequencyDesc").fit(rows)
    labels = list(indexer.labels)
    majority = labels[0]
    stages = [
        SQLTransformer(statement=f"SELECT *, coalesce(`{text_col}`, '') AS _text FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKEN_PATTERN, gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=params.features),
        IDF(inputCol="_tf", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_y", predictionCol="_index",
                           rawPredictionCol="_raw", probabilityCol="_probability",
                           maxIter=params.max_iter, regParam=params.reg_param),
        IndexToString(inputCol="_index", outputCol="_predicted", labels=labels),
        SQLTransformer(statement=(
            "SELECT *, CASE WHEN size(_tokens) = 0 THEN '" + majority.replace("'", "''")
            + "' ELSE _predicted END AS prediction FROM __THIS__")),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(rows))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with a ``prediction`` column (never null) and no helper columns."""
    out = model.transform(df)
    helpers = [c for c in out.columns if c.startswith("_") and c not in df.columns]
    return out.drop(*helpers)


def label_any_language(comments: DataFrame, lexicon: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``method`` and ``sentiment`` to comments: the lexicon's label where it knows
    a word (``lexicon``), else what the model reads from the raw text (``model``).

    Both are null for a null comment. The model sees an empty text where the
    lexicon decides, so it does no work there.
    """
    scored = score_text(comments.drop("sentiment", "method"), lexicon)
    by_lexicon = F.col("matched") > 0
    asked = scored.select(*[c for c in comments.columns if c not in ("comment", "sentiment", "method")],
                          F.col("comment").alias("_original"), by_lexicon.alias("_known"),
                          F.col("sentiment").alias("_label"),
                          F.when(~by_lexicon, F.col("comment")).alias("comment"))
    given = F.col("_original").isNotNull()
    return (predict(model, asked)
            .withColumn("method", F.when(given, F.when(F.col("_known"), "lexicon").otherwise("model")))
            .withColumn("sentiment", F.when(given, F.when(F.col("_known"), F.col("_label"))
                                            .otherwise(F.col("prediction"))))
            .withColumn("comment", F.col("_original"))
            .drop("_original", "_known", "_label", "prediction"))


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def evaluate(scored: DataFrame, label_col: str = "label") -> DataFrame:
    """One row: n_test, accuracy, majority_rate (share of the test split's most
    frequent label), from one aggregation per label and one over the labels."""
    by_label = scored.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("prediction") == F.col(label_col)).alias("_hits"))
    totals = by_label.agg(F.sum("_n").alias("_total"), F.sum("_hits").alias("_hits"),
                          F.max("_n").alias("_top"))
    n = F.coalesce(F.col("_total"), F.lit(0)).cast("bigint")
    return totals.select(
        n.alias("n_test"),
        F.when(n > 0, F.col("_hits") / n).otherwise(F.lit(0.0)).alias("accuracy"),
        F.when(n > 0, F.col("_top") / n).otherwise(F.lit(0.0)).alias("majority_rate"))
