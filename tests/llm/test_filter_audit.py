"""Filter orders against applying the filters one after the other."""

import random
import re
from itertools import permutations

from murmur.llm import filter_audit

DOCS = "doc_id long, text string, lang string, source string"


def documents():
    """Made-up texts that fail all kinds of filters, many of them copies, with odd ids and languages."""
    draw = random.Random(6)
    plain = " ".join(f"word{i}" for i in range(120))
    texts = ["", None, " \n", plain, plain + " #", plain.upper(), "short text", "same " * 200, "SAME " * 200, plain + " more", "A|b", "É " * 100 + plain]
    rows = [(draw.randrange(200), draw.choice(texts), draw.choice(["en", "de", None, ""]), "x") for _ in range(300)]
    return rows + [(None, plain, "en", "x"), (None, plain, "en", "x"), (5000, "z" * 1_000_000, "de", "x")]


def failed(text, smaller):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": smaller}


def brute_force(rows, good, toxic):
    least = {}
    for i, text, *_ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    parts = {}
    for i, text, lang, _ in rows:
        parts.setdefault(lang or "", []).append((i, failed(text or "", i is not None and i > least[text or ""])))
    out, shapley = {}, {}
    for part, docs in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [i for i, fails in left if fails[f]]
                left = [d for d in left if not d[1][f]]
                failing = sum(fails[f] for _, fails in docs)
                alone = sum(fails[f] and sum(fails.values()) == 1 for _, fails in docs)
                out[part, order, step] = (len(left), len(gone), failing - len(gone), alone, sum(i in good for i in gone), sum(i in toxic for i in gone))
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
    return {(*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_all_orders_with_late_smaller_ids(spark, tmp_path):
    rows = documents()
    for k in range(6):  # one file each; later files hold smaller ids as well as larger ones
        spark.createDataFrame(rows[k::6], DOCS).coalesce(1).write.mode("append").parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 3 == 0), int(i % 7 == 0)) for i in range(150)] + [(6, None, None), (None, 1, 1), (1, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    want = brute_force(rows, {i for i, q, _ in labels if q and i is not None}, {i for i, _, t in labels if t and i is not None})
    for batches in (1, 6):
        found = [tuple(r) for r in filter_audit.documents_filter_orders(spark, str(tmp_path), batches).collect()]
        assert len(found) == len(want) == 3 * 120 * 5 and set(found) == want


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert filter_audit.documents_filter_orders(spark, str(tmp_path)).count() == 0
