"""Whole results of the corpus operators against plain Python on small tables, odd rows included."""

import hashlib
import os
import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from murmur.llm import chat, exact_copies, main_text, mixing, near_copies, tokens

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def simhash(text):
    words = WORDS.findall((text or "").translate(UPPER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), seed=42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_values(spark):
    texts = ["One two THREE four", "one", "a b", "É é x\x0by", "a a a a a a", "w " * 5000, " \n", "", None]
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.fingerprint for r in found.collect()} == {i: f"{simhash(t):016x}" for i, t in enumerate(texts)}


def test_digests_of_exact_copies(spark, tmp_path):
    rows = [(1, "Same É"), (2, "sAME É"), (3, "same é"), (4, None), (5, ""), (6, "long " * 30_000), (7, "LONG " * 30_000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    plain = {i: (t or "").translate(UPPER) for i, t in rows}
    groups = {i: [k for k, other in plain.items() if other == text] for i, text in plain.items()}
    assert sorted(map(tuple, exact_copies.documents_copies(spark, str(tmp_path)).collect())) == [
        (i, max(groups[i]), len(groups[i]), i == max(groups[i]), sha(text)) for i, text in plain.items()]


def test_conversation_digests(spark):
    # Made-up turns with control strings, backslashes, nulls and a role that is not learned from.
    talks = {1: [("system", "be \\kind"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "<|im_end|>\nyes\\")],
             2: [("user", None), ("assistant", "a"), ("user", "é🙂"), ("assistant", "b\n")], 3: [("user", "x" * 100_000)]}
    rows = [(conv, turn, role, text) for conv, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    lengths = {}
    for row in formatted.collect():
        lengths[row.conv_id] = lengths.get(row.conv_id, 0) + sum(len(s.text) for s in row.segments)
    found = {r.conv_id: r for r in chat.conversation_digests(chat.read_turns(formatted)).collect()}
    assert set(found) == set(talks)
    for conv, turns in talks.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        got = found[conv]
        assert (got.n_turns, got.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text or ''}\n" for role, text in turns)))
        assert (got.loss_chars, got.loss_sha256, got.formatted_chars) == (len(learned), sha(learned), lengths[conv])


def test_words_taken_from_each_document(spark):
    """Documents come in the order of their hashes; the last one before the budget ends gives a part."""
    rows = [(i, " ".join(["w"] * (i % 9)), "ab"[i % 5 == 0]) for i in range(120)]
    found = {r.doc_id: r for r in mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    for source in "ab":
        own = [(i, text, len(text.split())) for i, text, s in rows if s == source]
        total, target = sum(n for _, _, n in own), found[own[0][0]].target
        whole, left = divmod(int(target + 0.5), total)
        keyed = [(xxhash.xxh64_intdigest(text.encode(), seed=xxhash.xxh64_intdigest(str(i).encode(), seed=42)), i, n) for i, text, n in own]
        for _, i, n in sorted((key - (1 << 64) * (key >> 63), i, n) for key, i, n in keyed):
            part = min(n, left)
            left -= part
            assert found[i].taken == whole * n + part


def test_best_block_labels():
    """Viterbi decoding finds the best of all label sequences."""
    draw = np.random.default_rng(4)
    for size in (1, 2, 5, 8):
        model = main_text.BlockModel(draw.normal(size=(20, 2)), draw.normal(size=(2, 2)) * 2)
        rows = [draw.choice(20, 3, replace=False) for _ in range(size)]

        def score(labels):
            return sum(model.emit[r, k].sum() for r, k in zip(rows, labels)) + sum(model.follow[a, b] for a, b in zip(labels, labels[1:]))

        assert tuple(model.labels(rows)) == max(product((0, 1), repeat=size), key=score)


def test_pipeline(spark, tmp_path):
    """Odd rows go, one row of each group of copies stays, and ids decode to the texts."""
    tiktoken = pytest.importorskip("tiktoken")
    spoken = {"en": "the house near river was built with stone and it is still place where they live".split(),
              "de": "das haus am fluss wurde aus stein gebaut und ist noch immer der ort an dem sie wohnen".split()}
    rows = []
    for i in range(40):
        lang = ("en", "de")[i % 2]
        rows.append((i, " ".join(random.Random(i).choices(spoken[lang], k=60)), lang, "s"))
    long = random.Random(9).choices(spoken["en"], k=4000)
    rows += [(50, " ".join(long), "en", "s"), (51, " ".join([*long[:-1], "end"]), None, "s"), (52, rows[0][1].upper(), "en", "s"), (39, rows[39][1], "de", "s"),
             (60, None, "en", "s"), (61, "", None, "s"), (62, "12 !?", "en", "s"), (None, None, None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # The upper-case copy has the larger id and stays.
    assert {r.doc_id for r in result} == {*range(1, 40), 50, 52}
    texts = {i: text for i, text, *_ in rows}
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    coder = tiktoken.Encoding("test", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    for row in result:
        assert texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        assert row.lang == ("de" if row.doc_id % 2 else "en")
        assert coder.decode(np.frombuffer(row.token_ids, "<u4").tolist()) == row.text
    kept = sum(len(texts[i].split()) for i in {r.doc_id for r in result})
    assert abs(sum(len(r.text.split()) for r in result) - 1.5 * kept) <= 1
