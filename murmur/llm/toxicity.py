"""Toxicity scores from a small recurrent network.

A bidirectional gated recurrent network reads windows of words. Each word comes
in as evidence on the word itself and on its character n-grams, so that new
forms of a known insult still count. Attention pools a window into one score,
and a document scores as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.common import fold, labelled_sample

BUCKETS = 1 << 18
GRAM = 5
HIDDEN = 4
#: Words in a window. A window starts at every word, so that each stretch of up to 9 words is seen whole.
WINDOW = 9
WINDOWS_AT_ONCE = 1 << 11
#: A document counts as toxic from this score on.
TOXIC = 0.7
TEXTS_AT_ONCE = 1000


@dataclass
class Evidence:
    """In how many toxic and clean documents each hashed word and n-gram occurred."""

    seen: np.ndarray = field(default_factory=lambda: np.zeros((2, 2, BUCKETS), np.float32))  # word or gram, label
    documents: np.ndarray = field(default_factory=lambda: np.zeros(2))

    def weigh(self, kind: int, buckets: np.ndarray, own: int | None, prior: float = 10.0) -> np.ndarray:
        """Log ratio of the toxic to the clean rate, 0 for what was never seen.
        ``own``: label of a training document, which must not count for itself."""
        rates = []
        for label in (0, 1):
            seen = self.seen[kind, label][buckets] - (own == label)
            start = prior * self.documents[label] / max(self.documents.sum(), 1)
            rates.append(np.log((seen + start + 1e-6) / (self.documents[label] + start + 1e-6)))
        return np.clip(rates[1] - rates[0], -4, 6).astype(np.float32)


def hashed(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word, buckets of all words' character n-grams, and each word's first n-gram."""
    marked = pc.binary_join_element_wise("<", words.cast(pa.string()), ">" + "\0" * (GRAM - 2), "")
    ends = np.frombuffer(marked.buffers()[1], np.int32)[marked.offset:marked.offset + len(marked) + 1].astype(np.int64)
    text = np.frombuffer(marked.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    code = np.zeros(len(text) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        code = code << np.uint64(8) | text[k:len(text) - GRAM + 1 + k]
    code = code * np.uint64(0x9E3779B97F4A7C15)
    ends -= ends[0]
    inside = np.ones(len(code), bool)
    for k in range(1, GRAM):
        inside[ends[1:-1] - k] = False  # these would reach into the next word
    starts = ends[:-1] - (GRAM - 1) * np.arange(len(words))
    code = code[inside]
    whole = np.add.reduceat(code ^ code >> np.uint64(29), starts) * np.uint64(0x9E3779B97F4A7C15)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    return (whole >> shift).astype(np.int64), (code >> shift).astype(np.int64), starts


def inputs(words: pa.Array, evidence: Evidence, own: int | None = None) -> np.ndarray:
    """The network's input for each word: evidence on the word, and the highest and mean evidence on its n-grams."""
    if not len(words):
        return np.zeros((0, 3), np.float32)
    whole, grams, starts = hashed(words)
    gram = evidence.weigh(1, grams, own)
    sizes = np.diff(np.append(starts, len(grams)))
    return np.stack([evidence.weigh(0, whole, own), np.maximum.reduceat(gram, starts),
                     np.add.reduceat(gram, starts) / sizes], 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = 0.5 * x
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


class Network:
    """Bidirectional gated recurrent units, attention over their states, and a logistic output.

    Arrays have a first axis for the two directions.
    """

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        h = HIDDEN
        self.weights = {k: v.astype(np.float32) for k, v in {
            "input": rng.normal(0, 0.4, (2, 3, 3 * h)), "bias": np.zeros((2, 1, 3 * h)),
            "state": rng.normal(0, 0.3, (2, h, 3 * h)), "attend": rng.normal(0, 0.3, (2, h, 1)),
            "out": rng.normal(0, 0.3, (2, h, 1)), "shift": np.zeros(1)}.items()}

    def gates(self, x: np.ndarray) -> np.ndarray:
        """The input's share of the gates. x: (..., 2, words, 3); returned: (..., 2, 3 * HIDDEN, words)."""
        return np.ascontiguousarray((x @ self.weights["input"] + self.weights["bias"]).swapaxes(-1, -2))

    def forward(self, gates: Iterable[np.ndarray], learning: bool = True) -> tuple[np.ndarray, tuple]:
        """Logits of windows, and what :meth:`gradients` needs if ``learning``. gates: (2, 3 * HIDDEN, windows) for each step."""
        w, h = self.weights, HIDDEN
        to_gates, attend = w["state"].swapaxes(1, 2), w["attend"].swapaxes(1, 2)
        state, states, shares, steps = None, [], [], []
        for gate in gates:
            if state is None:
                state = np.zeros((2, h, gate.shape[2]), gate.dtype)
                pooled, mass = state, 0
            mixed = to_gates @ state
            keep_reset = _sigmoid(gate[:, :2 * h] + mixed[:, :2 * h])
            keep, reset = keep_reset[:, :h], keep_reset[:, h:]
            new = reset * mixed[:, 2 * h:]
            new += gate[:, 2 * h:]
            np.tanh(new, out=new)
            if learning:
                steps.append((state, keep, reset, new, mixed[:, 2 * h:]))
            state = keep * (state - new)
            state += new
            share = np.exp(attend @ state)
            pooled, mass = pooled + share * state, mass + share
            if learning:
                states.append(state)
                shares.append(share)
        pooled /= mass
        kept = (np.stack(states), (np.stack(shares) / mass)[:, :, 0], pooled, steps) if learning else ()  # step, direction, unit, window
        return (w["out"] * pooled).sum((0, 1)) + w["shift"], kept

    def gradients(self, x: np.ndarray, error: np.ndarray, kept: tuple) -> dict[str, np.ndarray]:
        """Back-propagation through time. x: inputs (step, 2, windows, 3); error: of each logit."""
        w, (states, share, pooled, steps) = self.weights, kept
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["shift"][:] = error.sum()
        grads["out"] = (pooled * error).sum(-1, keepdims=True)
        to_pooled = w["out"] * error
        score = share * ((states - pooled) * to_pooled).sum(2)
        grads["attend"] = (states * score[:, :, None]).sum((0, 3))[..., None]
        to_states = share[:, :, None] * to_pooled + score[:, :, None] * w["attend"]
        back = np.zeros_like(pooled)
        for t in range(len(steps) - 1, -1, -1):
            state, keep, reset, new, mixed = steps[t]
            back = back + to_states[t]
            to_new = back * (1 - keep) * (1 - new * new)
            to_keep = back * (state - new) * keep * (1 - keep)
            to_reset = to_new * mixed * reset * (1 - reset)
            gate = np.concatenate([to_keep, to_reset, to_new], 1)
            inner = np.concatenate([to_keep, to_reset, to_new * reset], 1)
            grads["input"] += x[t].swapaxes(1, 2) @ gate.swapaxes(1, 2)
            grads["bias"] += gate.sum(2)[:, None]
            grads["state"] += state @ inner.swapaxes(1, 2)
            back = back * keep + w["state"] @ inner
        return grads

    def fit(self, x: np.ndarray, labels: np.ndarray, rounds: int = 300, batch: int = 128, rate: float = 0.02) -> None:
        """Adam on the logistic loss, with a toxic window for three clean ones. x: (windows, steps, 3)."""
        rng = np.random.default_rng(11)
        groups = [np.flatnonzero(labels == k) for k in (0, 1)]
        if not all(map(len, groups)):
            return
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for n in range(1, rounds + 1):
            chosen = np.concatenate([rng.choice(groups[0], batch * 3 // 4), rng.choice(groups[1], batch // 4)])
            both = np.stack([x[chosen], x[chosen, ::-1]]).transpose(2, 0, 1, 3)
            logits, kept = self.forward(self.gates(both))
            for k, g in self.gradients(both, (_sigmoid(logits) - labels[chosen]) / len(chosen), kept).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                step = rate / (1 + 3 * n / rounds) * mean[k] / (1 - 0.9 ** n)
                self.weights[k] -= (step / (np.sqrt(square[k] / (1 - 0.99 ** n)) + 1e-6)).astype(np.float32)

    def scores(self, x: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Score of the window that starts at each word, but for the last WINDOW - 1 ones.

        x: inputs of the distinct words; words: their numbers in order. Neighbouring windows read
        the same words one step apart, so that each step is a slice of the words' gates.
        """
        table, count, out = np.concatenate(self.gates(np.stack([x, x]))).T.copy(), len(words) - WINDOW + 1, []
        for at in range(0, count, WINDOWS_AT_ONCE):
            size = min(WINDOWS_AT_ONCE, count - at)
            gates = np.ascontiguousarray(table[words[at:at + size + WINDOW - 1]].T).reshape(2, 3 * HIDDEN, -1)
            steps = (np.stack([gates[0, :, t:t + size], gates[1, :, WINDOW - 1 - t:WINDOW - 1 - t + size]]) for t in range(WINDOW))
            out.append(_sigmoid(self.forward(steps, learning=False)[0]))
        return np.concatenate(out)


def filled_up(words: np.ndarray, sizes: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of several texts, each text filled up to a whole window at least, with the first
    and the end of the places where a window of each text can start."""
    room = np.maximum(sizes, WINDOW)
    first = np.cumsum(room) - room
    filled = np.full(room.sum(), padding)
    filled[np.arange(len(words)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)] = words
    return filled, first, first + room - WINDOW + 1


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}_]+"), 0)


def train(labels: DataFrame, docs: DataFrame, per_label: int = 1500) -> tuple[Evidence, Network]:
    """Learn from at most ``per_label`` documents of each ``toxic`` label, 0 or 1.

    A toxic document need not be toxic throughout: its window with the strongest
    evidence stands for it, and likewise for a clean one. Without examples of
    both labels every score is near one half or below.
    """
    sample = labelled_sample(labels, "toxic", docs, per_label)
    rows = sample.select("label", _words(F.col("text")).alias("words")).toLocalIterator()
    texts = [(int(row.label), pa.array(row.words, pa.string()).dictionary_encode()) for row in rows]
    evidence = Evidence()
    for label, words in texts:
        evidence.documents[label] += 1
        if len(words):
            whole, grams, _ = hashed(words.dictionary)
            evidence.seen[0, label][np.unique(whole)] += 1
            evidence.seen[1, label][np.unique(grams)] += 1
    chosen = np.zeros((len(texts), WINDOW, 3), np.float32)
    for i, (label, words) in enumerate(texts):
        x = np.concatenate([inputs(words.dictionary, evidence, label), np.zeros((1, 3), np.float32)])
        numbers, _, _ = filled_up(words.indices.to_numpy(), np.array([len(words)]), len(x) - 1)
        strength = np.lib.stride_tricks.sliding_window_view(x[:, :2].sum(1)[numbers], WINDOW)
        best = (strength.max(1) + strength.mean(1)).argmax()
        chosen[i] = x[numbers[best:best + WINDOW]]
    network = Network()
    network.fit(chosen, np.array([label for label, _ in texts]))
    return evidence, network


def scorer(evidence: Evidence, network: Network):
    """A column function from a text's words to its score, 0 to 1."""

    def score(lists: pa.ListArray) -> np.ndarray:
        words = lists.flatten().dictionary_encode()
        x = np.concatenate([inputs(words.dictionary, evidence), np.zeros((1, 3), np.float32)])
        numbers, first, end = filled_up(words.indices.to_numpy(), np.diff(lists.offsets.to_numpy()).astype(np.int64), len(x) - 1)
        scores = np.append(network.scores(x, numbers), 0)
        # Between the last window of a text and the first of the next one lie windows that hold words of both.
        return np.maximum.reduceat(scores, np.stack([first, end], 1).ravel())[::2]

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [score(batch.slice(at, TEXTS_AT_ONCE)) for at in range(0, len(batch), TEXTS_AT_ONCE)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return lambda text: scored(_words(text))


def score_toxicity(docs: DataFrame, model: tuple[Evidence, Network]) -> DataFrame:
    """Score every whole text. Columns: doc_id, score (0 to 1), predicted (1 from TOXIC on, else 0).

    Null and empty texts get the score of a window without words. Every row
    gives one row, repeated rows too; other columns of the input are ignored.
    """
    scored = docs.select("doc_id", scorer(*model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def documents_toxicity(spark, base: str, folds: int = 3) -> DataFrame:
    """Score all documents with a model that never saw the labels of fold 1.

    held_out tells whether a document is in that fold (false for a null id).
    """
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    model = train(labels.where(fold(F.col("doc_id"), folds) != 1), docs)
    held_out = F.coalesce(fold(F.col("doc_id"), folds) == 1, F.lit(False))
    return score_toxicity(docs, model).withColumn("held_out", held_out)
