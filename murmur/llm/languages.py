"""Language identification for texts that may mix languages.

A text is modelled as a mixture: every n-gram was drawn from one of the known
languages. Expectation-maximisation estimates the share of each language from
the n-gram likelihoods, and a penalty per language decides how many the text
really holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.common import fold, labelled_sample

BUCKETS = 1 << 16
UNKNOWN = "und"
#: ASCII letters stay, other ASCII characters become spaces; the bytes of other scripts stay.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass
class LanguageModel:
    """Log-likelihood of each n-gram bucket (columns) in each language (rows)."""

    languages: list[str]
    log_p: np.ndarray


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the text's four-byte grams, lower-cased letters only, and their counts.

    A text with a letter has at least one gram: a single short letter is filled up with a space.
    """
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS).split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    letters = (b" %b " % b" ".join(words)).ljust(4)
    b = np.frombuffer(letters, np.uint8).astype(np.uint32)
    code = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
    counts = np.bincount((code * np.uint32(2654435761)) >> np.uint32(16), minlength=BUCKETS)
    seen = np.flatnonzero(counts > 0)
    return seen, counts[seen].astype(float)


def train(docs: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Learn n-gram likelihoods from ``text`` and ``lang`` of at most ``per_language`` documents
    of each language."""
    counts: dict[str, np.ndarray] = {}
    for row in labelled_sample(docs, "lang", docs, per_language).toLocalIterator():
        seen, n = gram_counts(row.text)
        counts.setdefault(row.label, np.zeros(BUCKETS))[seen] += n
    languages = sorted(counts)
    table = np.array([counts[k] for k in languages]).reshape(len(languages), BUCKETS) + 0.1
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32))


def mixture(log_p: np.ndarray, counts: np.ndarray, starts: np.ndarray, allowed: np.ndarray,
            rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Language shares and log-likelihood of each text by expectation-maximisation.

    log_p: (languages, grams); starts: each text's first gram; allowed:
    (languages, texts), the languages a text may use.
    """
    sizes = np.diff(np.append(starts, len(counts)))
    top = log_p.max(0)
    p = np.exp(log_p - top)
    total = np.add.reduceat(counts, starts)
    shares = allowed / allowed.sum(0)
    for _ in range(rounds):
        joint = p * np.repeat(shares, sizes, 1)
        joint *= counts / joint.sum(0)
        shares = np.add.reduceat(joint, starts, 1) / total
    fit = np.log((p * np.repeat(shares, sizes, 1)).sum(0)) + top
    return shares, np.add.reduceat(counts * fit, starts)


def language_shares(model: LanguageModel, grams: list[tuple[np.ndarray, np.ndarray]],
                    penalty: float) -> np.ndarray:
    """Shares (texts, languages) under the language set with the best penalised likelihood.

    Each language beyond the first costs ``penalty`` times the log of the
    number of grams. Starting from all languages, the weakest one is dropped
    as long as that raises the penalised likelihood. A text whose best single
    language is within one penalty of the full mixture needs no search: no
    larger set can gain more than the full mixture does.
    """
    sizes = np.array([len(seen) for seen, _ in grams])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    counts = np.concatenate([n for _, n in grams]).astype(np.float32)
    log_p = np.take(model.log_p, np.concatenate([seen for seen, _ in grams]), 1)
    single = np.add.reduceat(log_p * counts, starts, 1)
    cost = penalty * np.log1p(np.add.reduceat(counts, starts))
    every = np.ones(single.shape, np.float32)
    shares, likelihood = mixture(log_p, counts, starts, every)
    best = np.eye(len(single))[single.argmax(0)]
    for i in np.flatnonzero(likelihood - single.max(0) > cost):
        at = slice(starts[i], starts[i] + sizes[i])
        allowed, now, fit = every[:, :1], shares[:, i], likelihood[i] - cost[i] * (len(every) - 1)
        while allowed.sum() > 1:
            fewer = allowed.copy()
            fewer[np.where(allowed[:, 0] > 0, now, np.inf).argmin()] = 0
            trial, value = mixture(log_p[:, at], counts[at], np.array([0]), fewer)
            value = value[0] - cost[i] * (fewer.sum() - 1)
            if value < fit:
                break
            allowed, now, fit = fewer, trial[:, 0], value
        best[i] = now
    return best


def tagger(model: LanguageModel, penalty: float = 8.0):
    """A column function: the text's language, its share, and the whole chosen set with shares."""
    names = np.array(model.languages + [UNKNOWN])

    @F.pandas_udf("lang_pred string, score double, languages array<string>, shares array<double>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_tag(batch.iloc[at:at + 256], model, names, penalty) for at in range(0, len(batch), 256)]
            yield pd.concat(found, ignore_index=True)

    return tag.asNondeterministic()


def _tag(texts: pd.Series, model: LanguageModel, names: np.ndarray, penalty: float) -> pd.DataFrame:
    known = np.array([bool(t) and len(names) > 1 and any(map(str.isalpha, t)) for t in texts], bool)
    shares = np.zeros((len(texts), len(names)))
    shares[~known, -1] = 1
    if known.any():
        shares[known, :-1] = language_shares(model, [gram_counts(t) for t in texts[known]], penalty)
    chosen = [np.flatnonzero(s > 0.001) if k else [] for s, k in zip(shares, known)]
    return pd.DataFrame({"lang_pred": names[shares.argmax(1)],
                         "score": np.where(known, shares.max(1), 0.0).clip(0, 1),
                         "languages": [list(names[c]) for c in chosen],
                         "shares": [list(s[c]) for s, c in zip(shares, chosen)]})


def predict(docs: DataFrame, model: LanguageModel, penalty: float = 8.0) -> DataFrame:
    """The languages of every text. Columns: doc_id, lang_pred, score, languages, shares.

    lang_pred is the language with the largest share and score that share;
    languages and shares hold the whole chosen set. A text that is null or has
    no letter, and any text under a model without languages, gets ``und``,
    score 0 and empty lists. Every input row gives one row, repeated rows too;
    other columns of the input are ignored.
    """
    return docs.select("doc_id", tagger(model, penalty)("text").alias("found")).select("doc_id", "found.*")


def predict_held_out(docs: DataFrame, folds: int = 5) -> DataFrame:
    """Predict every document's language with a model that never saw fold 0.

    Learns from text and language of the other folds. Adds held_out: whether
    the document is in fold 0 (false for a null id, which is in no fold).
    """
    found = predict(docs, train(docs.where(fold(F.col("doc_id"), folds) != 0)))
    return found.withColumn("held_out", F.coalesce(fold(F.col("doc_id"), folds) == 0, F.lit(False)))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """Keep the documents whose language can be told, with ``lang`` set to the predicted language.

    The model is learned from the documents' own ``lang`` values. Columns stay as they are.
    """
    found = docs.select(F.struct("*").alias("doc"), tagger(train(docs))("text").alias("found"))
    kept = found.where(F.col("found.lang_pred") != UNKNOWN)
    return kept.select(*[F.col("found.lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c)
                         for c in docs.columns])


def documents_language(spark, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled documents."""
    return predict_held_out(spark.read.parquet(f"{base}/documents.parquet"))
