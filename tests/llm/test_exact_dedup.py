import hashlib
from collections import defaultdict

from geopulse.llm.exact_dedup import drop_copies, mark_copies

SCHEMA = "doc_id long, text string, kept string"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        first = True
        for i in ids:
            out.append((i, keep, len(ids), i == keep and first, digest))
            first = first and i != keep
    return sorted(out, key=repr)


def test_marks_match_a_plain_grouping(spark):
    rows = [(i, f"text {i % 7}" if i % 3 else "hot", "x") for i in range(300)]
    rows += [(400, None, None), (401, "", None), (None, "hot", None), (None, "only null", None), (299, "text 5", "x")]
    rows += [(500, "é" * 50_000, "x"), (501, "é" * 50_000, "x"), (502, "Hot", "x"), (503, "hot ", "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = expected(rows)
    for frequent in (1, 1024):
        got = mark_copies(df, frequent=frequent).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
        assert sorted(map(tuple, got.collect()), key=repr) == want


def test_one_row_of_each_text_stays_with_its_columns(spark):
    df = spark.createDataFrame([(1, "a", "p"), (2, "a", "q"), (2, "a", "q"), (3, "b", None)], SCHEMA)
    assert sorted(map(tuple, drop_copies(df).collect())) == [(2, "a", "q"), (3, "b", None)]
    assert drop_copies(df.limit(0)).collect() == []
