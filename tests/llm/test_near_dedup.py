import numpy as np
import xxhash

from geopulse.llm import near_dedup
from geopulse.llm.near_dedup import drop_near_copies, fingerprint, indexed_links, mark_near_copies


def plain_fingerprint(text, size=4):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    ids = {i: i for i, _ in rows}

    def root(i):
        while ids[i] != i:
            i = ids[i]
        return i

    for i, (a, x) in enumerate(rows):
        for b, y in rows[:i]:
            if (x ^ y).bit_count() <= 4:
                a_root, b_root = root(a), root(b)
                ids[max(a_root, b_root)] = min(a_root, b_root)
    return {i: root(i) for i, _ in rows}


def texts():
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}É" for i in range(400)]
    base = [" ".join(rng.choice(vocabulary, 300)) for _ in range(30)]
    near = [b.replace(b.split()[k * 7], "changed", 1) for k in range(6) for b in base[:12]]
    odd = ["", None, "one", "ONE", "one two three", " one\ttwo \n three", "a b c d", "x" * 30_000, "y z " * 5_000]
    return base + near + base[:5] + odd


def test_components_match_comparing_all_pairs(spark):
    rows = list(enumerate(texts()))
    got = {r.doc_id: r for r in mark_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = [(i, plain_fingerprint(t or "")) for i, t in rows]
    want = plain_components(prints)
    assert len(set(want.values())) < len(want) - 20
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in got.items()} == {
        i: (x, want[i]) for i, x in prints
    }
    assert all(fingerprint((t or "").encode()) % 2**64 == x for (_, t), (_, x) in zip(rows, prints))


def test_large_buckets_are_searched_in_parts(spark):
    rng = np.random.default_rng(6)
    centre = int(rng.integers(0, 2**62))
    values = {centre ^ sum(1 << int(b) for b in rng.integers(0, 63, rng.integers(0, 7))) for _ in range(300)}
    values |= {int(x) for x in rng.integers(0, 2**63 - 1, 200)}
    df = spark.createDataFrame([(v,) for v in values], "__fingerprint long")
    want = plain_components([(v, v) for v in sorted(values)])
    for part in (40, 8192):
        links = [(r.a, r.b) for r in near_dedup.linked_fingerprints(df, part=part).collect()]
        assert all((a ^ b).bit_count() <= 4 or want[a] == want[b] for a, b in links)
        labels = near_dedup.connected_components(df.withColumnRenamed("__fingerprint", "node"), spark.createDataFrame(links, "a long, b long"))
        assert {r.node: r.label for r in labels.collect()} == want


def test_index_finds_the_links_of_a_dense_group():
    rng = np.random.default_rng(7)
    values = np.unique(rng.integers(0, 2**14, 3000, dtype=np.uint64) << np.uint64(20))
    values = values[np.argsort([int(v) ^ int(v) >> 1 for v in values])]
    labels = indexed_links(values, 1)
    want = plain = np.arange(len(values))
    a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= 1, 1))
    want = near_dedup.forest(len(values), plain, a, b)
    assert (labels == want).all()


def test_first_row_of_a_group_stays_with_its_columns(spark):
    schema = "doc_id long, text string, component_id string"
    df = spark.createDataFrame([(7, "a b c d e", "p"), (3, "A b c d e", "q"), (3, "a b c d e", "q"), (None, "a b c d e", None), (9, "other words stand here", None)], schema)
    assert sorted(map(tuple, drop_near_copies(df).select("doc_id", "component_id").collect())) == [(3, "q"), (9, None)]
    assert drop_near_copies(df.limit(0)).collect() == []
    assert mark_near_copies(df.limit(0)).collect() == []
