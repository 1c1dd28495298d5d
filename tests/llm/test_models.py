"""Toxicity and main-text models: held-out accuracy on rows built here, and odd input."""

import random
import time
from itertools import product

import numpy as np
import pytest

from murmur.llm import main_text, toxicity
from murmur.llm.page_layouts import Page


def documents(count):
    """Made-up texts; the toxic ones hold forms of two invented insults."""
    draw = random.Random(2)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 7))) for _ in range(400)]
    for i in range(count):
        toxic = i % 4 == 0
        text = draw.choices(words, k=draw.randint(5, 400))
        for _ in range(3 * toxic):
            text.insert(draw.randrange(len(text)), draw.choice(["blorgwitz", "zumfrak"]) + draw.choice(["", "en", "os", "ity"]))
        yield i, " ".join(text), int(toxic)


def test_toxicity_held_out(spark):
    rows = list(documents(900))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.where("doc_id % 3 > 0"), frame)
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(frame.where("doc_id % 3 = 0"), model).collect()}
    assert np.mean([found[i] == toxic for i, _, toxic in rows if i in found]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "!"), (3, "la " * 50_000), (3, "la " * 50_000)], "doc_id long, text string")
    scores = [r.score for r in toxicity.score_toxicity(odd, model).collect()]
    assert len(scores) == 5 and all(0 <= s < toxicity.TOXIC for s in scores)
    untrained = toxicity.train(frame.limit(0), frame)
    assert toxicity.score_toxicity(frame.limit(0), untrained).count() == 0


def test_every_window_is_scored():
    """The score of texts with one window from every word, against running the network window by window."""
    network, draw, size = toxicity.Network(), np.random.default_rng(1), toxicity.WINDOW
    x = np.concatenate([draw.normal(size=(20, 3)), np.zeros((1, 3))]).astype(np.float32)
    sizes = np.array([0, 3, size, 40, 0, 100, size + 1])
    words = draw.integers(0, 20, sizes.sum())
    numbers, first, end = toxicity.filled_up(words, sizes, 20)
    scores = network.scores(x, numbers)
    for text, a, b in zip(np.split(words, np.cumsum(sizes)[:-1]), first, end):
        text = np.append(text, [20] * (size - len(text))).astype(int)
        windows = np.stack([x[text[i:i + size]] for i in range(len(text) - size + 1)])
        logits, _ = network.forward(network.gates(np.stack([windows, windows[:, ::-1]]).transpose(2, 0, 1, 3)))
        assert b - a == len(windows) and np.allclose(scores[a:b], 1 / (1 + np.exp(-logits)), atol=1e-5)


def test_network_gradients():
    """Back-propagation agrees with finite differences."""
    network, draw = toxicity.Network(), np.random.default_rng(0)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    x, target = draw.normal(size=(5, 2, 3, 3)), np.array([1.0, 0.0, 1.0])

    def loss():
        logits, kept = network.forward(network.gates(x))
        return np.logaddexp(0, logits).sum() - (target * logits).sum(), logits, kept

    _, logits, kept = loss()
    gradients = network.gradients(x, 1 / (1 + np.exp(-logits)) - target, kept)
    for name, weights in network.weights.items():
        at = tuple(draw.integers(n) for n in weights.shape)
        before = weights[at]
        weights[at] = before + 1e-4
        high = loss()[0]
        weights[at] = before - 1e-4
        low = loss()[0]
        weights[at] = before
        assert abs((high - low) / 2e-4 - gradients[name][at]) < 1e-3, name


def test_main_text(spark):
    pages = [Page(seed) for seed in range(10_000, 10_100)]
    plain = "<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two&nbsp;three<p>Four.</article><footer>&copy; x</footer>"
    html = [p.html for p in pages] + [plain, plain, None, "", "<p", "<!--", "<script>x", "plain words " * 9000]
    frame = spark.createDataFrame([(i, h, "x") for i, h in enumerate(html)], "page_id int, html string, text string")
    rows = {r.page_id: r for r in main_text.extract(frame).collect()}
    assert len(rows) == len(html)
    assert sum(rows[i].text == " ".join(p.text.split(" ")) for i, p in enumerate(pages)) >= 90
    assert rows[100].text == rows[101].text == "A & B\nOne two three\nFour." and rows[100].n_chars == 25
    assert [rows[i].text for i in (102, 103, 105, 106)] == [""] * 4


@pytest.mark.parametrize("piece", ['<a href="', "<div class='x", "<script ", "<!", "</", "<a \"'>", '<p title="a>b" '])
def test_broken_pages_take_time_in_proportion(piece):
    """A megabyte of tags left open; reading it anew for each tag would take minutes."""
    start = time.process_time()
    main_text.leaf_blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 10


def test_best_labels_against_all_sequences():
    draw = np.random.default_rng(3)
    for size in range(1, 8):
        model = main_text.BlockModel(draw.normal(size=(main_text.FEATURES, 2)), draw.normal(size=(2, 2)))
        rows = [draw.integers(0, main_text.FEATURES, 3) for _ in range(size)]
        score = lambda labels: (sum(model.emit[r, k].sum() for r, k in zip(rows, labels))
                                + sum(model.follow[a, b] for a, b in zip(labels, labels[1:])))
        assert tuple(model.labels(rows)) == max(product((0, 1), repeat=size), key=score)
