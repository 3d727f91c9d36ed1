from collections import Counter

import numpy as np
import pytest

from geopulse.llm import repeated_text
from geopulse.llm.repeated_text import remove_repeated_text

SCHEMA = "doc_id long, text string, n_spans string"


def plain(texts, length):
    """Every string of the length, counted over all texts."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((bytes(b for b, g in zip(t, gone) if not g), int(np.count_nonzero(gone[:-1] & ~np.roll(gone, 1)[:-1]))))
    return out


@pytest.mark.parametrize("length", [40, 7])
def test_removed_bytes_match_counting_every_string(spark, length):
    rng = np.random.default_rng(length)
    letters = lambda n: "".join(rng.choice(list("abcdé \n"), n))
    passage, base = letters(90), letters(300)
    texts = [letters(200) + passage + letters(int(rng.integers(0, 90))) for _ in range(12)]
    for _ in range(12):  # near copies with changed letters
        at = int(rng.integers(0, 299))
        texts.append(base[:at] + "X" + base[at + 1 :])
    texts += [base, base, "ab" * 200, "q" * 300, "ab" * 150 + "z", None, "", "short", passage[:39], passage[5:50], letters(3000)]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(3, texts[3], None), (None, "only once " * 2, None)]
    got = remove_repeated_text(spark.createDataFrame(rows, SCHEMA), length=length).collect()
    want = plain([r[1] for r in rows], length)
    key = lambda r: (str(r[0]), r[1] or "", r[2], r[3])
    assert sorted(((r.doc_id, r.text, bytes(r.kept_bytes), r.n_spans) for r in got), key=key) == sorted(
        ((r[0], r[1], *w) for r, w in zip(rows, want)), key=key
    )


def test_empty_table(spark):
    assert remove_repeated_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_blocks_cover_every_string_once_and_alike(monkeypatch):
    rng = np.random.default_rng(3)
    texts = [bytes(rng.integers(97, 100, n, dtype=np.uint8)) for n in (1000, 39, 40, 0, 95, 300)]

    def strings():
        found = repeated_text.runs(texts, 40, 12)
        return [(d, t, f + i) for r in found for d, t, f, l in zip(r[0], *r[3:]) for i in range(l - f + 1)]

    whole = strings()
    monkeypatch.setattr(repeated_text, "BLOCK", 100)
    parts = strings()
    assert len(parts) == len(whole) == 961 + 1 + 56 + 261 and set(parts) == set(whole)
