from collections import Counter, defaultdict

import numpy as np
import pytest

from geopulse.llm import mixing
from geopulse.llm.mixing import mix, plan_mix

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes):
    """Weights 1, 2, 3 in turn; whatever a source cannot take is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    capped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        unit = (total - sum(capped.values())) / max(sum(weights[s] for s in free), 1)
        above = [s for s in free if weights[s] * unit > 3 * sizes[s]]
        if not above:
            return capped | {s: weights[s] * unit for s in free}
        capped |= {s: 3 * sizes[s] for s in above}


def documents():
    rng = np.random.default_rng(3)
    sources = ["hot"] * 600 + ["b", "ä", "Z", None] * 60 + ["tiny", "", "none"]
    rows = [(i, "word " * int(rng.integers(0, 60)), s, "x") for i, s in enumerate(sources)]
    rows += [(900, None, "b", None), (901, "long " * 20_000, "hot", None), (None, "a b", "b", None), (5, rows[5][1], "hot", "x")]
    return rows


@pytest.mark.parametrize("group", [50, 20_000])
def test_taken_words_meet_the_targets(spark, monkeypatch, group):
    monkeypatch.setattr(mixing, "GROUP", group)
    monkeypatch.setattr(mixing, "FAN_IN", 4)
    rows = documents()
    df = spark.createDataFrame(rows, SCHEMA)
    got = plan_mix(df.repartition(3)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, plan_mix(df.repartition(7)).collect()), key=repr)
    sizes, longest, of = defaultdict(int), defaultdict(int), {}
    for doc_id, text, source, _ in rows:
        n = len((text or "").split())
        sizes[source] += n
        longest[source] = max(longest[source], n)
        of[doc_id] = source
    want, taken = plain_targets(sizes), Counter()
    assert len(got) == len(rows)
    for r in got:
        source = of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert r.taken <= 3 * r.size and (r.taken == 0 if r.size == 0 else r.taken % r.size == 0)
        taken[source] += r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= longest[source] + 1e-6


def test_mix_repeats_whole_rows(spark):
    df = spark.createDataFrame(documents(), SCHEMA)
    planned = Counter({(r.doc_id): 0 for r in df.collect()})
    for r in plan_mix(df).collect():
        planned[r.doc_id] += r.taken // r.size if r.size else 0
    rows = mix(df).collect()
    assert Counter(r.doc_id for r in rows) == +planned
    assert set(map(tuple, rows)) <= set(map(tuple, df.collect()))
    assert mix(df.limit(0)).collect() == plan_mix(df.limit(0)).collect() == []
