"""Search results equal a plain calculation in whole numbers, ties included."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from geopulse.llm import ranking
from geopulse.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain(docs, items, most):
    counted = {i: Counter(terms(t)) for i, t in docs}
    n_docs, total = sum(bool(c) for c in counted.values()), sum(c.total() for c in counted.values())
    having, asked, result = Counter(t for c in counted.values() for t in c), defaultdict(set), []
    for item, text in items:
        asked[item].update(terms(text))
    for item, own in asked.items():
        scored = []
        for i, c in counted.items():
            score, length = 0, 10 + 90 * c.total() * n_docs // max(total, 1)
            for t in own & c.keys():
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
                score += w * (10**9 * c[t] // (1000 * c[t] + 8 * length))
            if score > 0:
                scored.append((-score, i))
        result += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:most])]
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(8)
    words = [f"W{i}" if i % 3 else f"é{i}É" for i in range(300)] + ["in-between", "a_b", "漢字", "\x7f!", "İ"]
    text = lambda n: " ".join(words[int(len(words) * draw.random() ** 2)] for _ in range(n))
    docs = [(i, text(draw.randint(0, 60))) for i in range(400)]
    docs += [(i, docs[7][1]) for i in range(1000, 1400)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "long " * 50_000)]
    draw.shuffle(docs)
    items = [(i, text(draw.randint(1, 40))) for i in range(30)] + [(3, docs[0][1]), (None, "w1 w2"), (50, None), (51, "nowhere"), (52, "LONG")]
    return docs, items


@pytest.mark.parametrize("sizes", [(1024, 2048, 512), (64, 50, 8)])
def test_best_documents(spark, tables, sizes, monkeypatch):
    for name, value in zip(("DOCUMENTS", "TERMS", "ITEMS"), sizes):
        monkeypatch.setattr(ranking, name, value)
    docs, items = tables
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    found = rank_documents(df, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, items, 10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert rank_documents(docs.limit(0), items).collect() == rank_documents(docs, items.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in rank_documents(docs, items).collect()] == [("x", 1, 1)]
