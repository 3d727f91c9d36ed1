import random

from pyspark.sql import functions as F

from geopulse.llm.web_archive import capture_index, merge_runs, payload_digest, read_captures, url_key, write_archives


def test_loser_tree_sorts_any_runs():
    rng = random.Random(1)
    for k in range(1, 12):
        runs = [sorted((rng.randrange(9),) for _ in range(rng.randrange(1, 9))) for _ in range(k)]
        keys = [x for run in runs for x in run]
        starts = [sum(map(len, runs[:i])) for i in range(k)]
        assert [keys[i] for i in merge_runs(keys, starts)] == sorted(keys)


def test_url_keys():
    assert url_key("http://www.Shop.Example.com:80/A?b=2&a=1") == "com,example,shop)/a?a=1&b=2"
    assert url_key(None) == ")/" and url_key("http://[bad") == "http://[bad"


def test_archives_give_back_what_was_written(spark, tmp_path):
    same = "\r\n\r\nWARC/1.1\r\n\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n é"
    html = [same, "é" * 9, "", None, same, "x" * 300_000, same, "\r\n", "last"] + [f"page {i}" for i in range(50)]
    rows = [(100 - i, f"http://h{i % 7}.example.com/{i}\r\nX: y", h, "own") for i, h in enumerate(html)]
    rows += [(7, None, same, None), (None, "http://a.example", same, None), (100, "http://h0.example.com/0", same, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload_digest string").repartition(5)
    write_archives(pages, str(tmp_path / "warc"), F.timestamp_seconds(F.col("page_id") % 3))
    got = capture_index(read_captures(spark, str(tmp_path / "warc"))).collect()
    first = {}
    for page_id, _, text, _ in rows:
        if page_id is not None:
            first[text or ""] = min(page_id, first.get(text or "", page_id))
    want = []
    for page_id, _, text, _ in rows:
        payload, is_first = (text or "").encode(), page_id == first[text or ""]
        want.append((page_id, len(payload), payload_digest(payload), "response" if is_first else "revisit", None if is_first else first[text or ""]))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r[c] for c in columns) for r in got), key=repr) == sorted(want, key=repr)
    keys = [(r.url_key, r.captured_at, r.page_id or -1) for r in got]
    assert keys == sorted(keys)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "none"), F.timestamp_seconds("page_id"))
    assert capture_index(read_captures(spark, str(tmp_path / "none"))).collect() == []
