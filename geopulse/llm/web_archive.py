"""Web archives (WARC): writing pages, reading them back, and one ordered index of all captures.

A page whose payload was captured before is written as a revisit record that
refers to the first capture. Spark's text writer makes the files: a record is one
value, and the two line ends that close a record are the separator. They can thus
lie in any store that Spark reaches.

Reading yields the captures of each archive sorted by URL key and time. The index
over all archives is an external merge: ranges of keys go to tasks, and each task
merges the sorted runs it receives with a loser tree. Together the ranges are the
capture history of every URL, in global order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.common import stored, text_of
from geopulse.operators.joins import join_on_hot_keys

#: Pages in an archive file, at most.
PAGES_PER_FILE = 5000
END = "\r\n"
CAPTURE = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string"
)
NAMES = [c.split()[0] for c in CAPTURE.split(", ")]
#: Captures are ordered by these columns.
ORDER = NAMES[:3]


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str | None) -> str:
    """A URL in sortable form: host from its last part to its first, then the rest, in lower case and without ``www``."""
    try:
        parts = urlsplit((url or "").strip())
        host = re.sub(r"^www\d*\.", "", parts.hostname or "")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:  # such as an impossible port
        return (url or "").lower()
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return (",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + query).lower()


def write_archives(pages: DataFrame, path: str, captured_at: Column, html: str = "html") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files into the new folder ``path``.

    Of equal payloads the page with the smallest ``page_id`` is a response, as is
    any row of the same number; a missing number is larger than all others.
    Control characters in a URL are escaped; a missing URL leaves its header out.
    """

    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([payload_digest(t.as_py()) for t in texts])

    rows = pages.select(
        "page_id",
        F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20").alias("url"),
        text_of(html).alias("html"),
        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"),
        F.arrow_udf(digest, "string")(text_of(html).cast("binary")).alias("digest"),
    )
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    known = join_on_hot_keys(rows, firsts.drop("n"), ["digest"], "left")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    size = F.octet_length(F.col("html").cast("binary"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), size, F.lit(END + END)
    )
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit(f"{END}WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{END}WARC-Date: "), F.coalesce("captured_at", F.lit("1970-01-01T00:00:00Z")),
        F.coalesce(F.concat(F.lit(f"{END}WARC-Target-URI: "), "url"), F.lit("")),
        F.lit(f"{END}WARC-Payload-Digest: sha1:"), "digest",
        F.when(again, F.concat(F.lit(f"{END}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}WARC-Refers-To: <urn:page:"), "first", F.lit(">"))).otherwise(""),
        F.lit(f"{END}Content-Type: application/http;msgtype=response{END}Content-Length: "),
        F.octet_length(block.cast("binary")), F.lit(END + END), block,
    )
    options = {"lineSep": END + END, "compression": "gzip", "maxRecordsPerFile": PAGES_PER_FILE}
    known.select(record.alias("value")).write.options(**options).text(path)


def headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to an empty line, names in lower case; none at the end of the file."""
    fields = {}
    while (line := stream.readline().decode().rstrip(END)) != "":
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    return fields


def captures_of(archive: bytes) -> Iterator[tuple]:
    """The captures of an archive, with the digest of each payload as read."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(archive))
    number = lambda field: int(m[1]) if (m := re.search(r":(-?\d+)>", field or "")) else None
    while fields := headers(stream):
        block = io.BytesIO(stream.read(int(fields["content-length"])))
        stream.read(len(END + END))
        size, payload = int(headers(block)["content-length"]), block.read()
        kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
        if kind == "response" and (payload_digest(payload), len(payload)) != (digest, size):
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        url, refers_to = fields.get("warc-target-uri"), number(fields.get("warc-refers-to"))
        yield url_key(url), fields["warc-date"], number(fields["warc-record-id"]), url, kind, refers_to, size, digest


def sort_key(capture: tuple) -> tuple:
    """Order of captures as Spark has it: nulls first, strings by code point."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives of a folder; those of one archive are a sorted run."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows = sorted(captures_of(archive.as_py()), key=sort_key)
                yield from pa.Table.from_pylist([dict(zip(NAMES, r)) for r in rows], schema=schema).to_batches()

    schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in CAPTURE.split(", ")])
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, CAPTURE)


def merge_runs(keys: list[tuple], starts: list[int]) -> list[int]:
    """Positions of ``keys`` in sorted order; a sorted run begins at each of ``starts``.

    A loser tree: each inner node keeps the run that lost there, so that the next
    winner is found by comparing along one path.
    """
    k = len(starts)
    ends, heads = [*starts[1:], len(keys)], list(starts)

    def less(a: int, b: int) -> bool:  # run -1 comes before all others and only fills the tree
        if a < 0 or b < 0:
            return a < b
        if heads[a] == ends[a] or heads[b] == ends[b]:
            return heads[b] == ends[b] and heads[a] != ends[a]
        return (keys[heads[a]], a) < (keys[heads[b]], b)

    losers = [-1] * k

    def play(run: int) -> None:
        node = (run + k) // 2
        while node:
            if less(losers[node], run):
                run, losers[node] = losers[node], run
            node //= 2
        losers[0] = run

    for run in range(k - 1, -1, -1):
        play(run)
    order = []
    for _ in keys:
        winner = losers[0]
        order.append(heads[winner])
        heads[winner] += 1
        play(winner)
    return order


def capture_index(captures: DataFrame) -> DataFrame:
    """All captures in global order of URL key, time and page: the partitions follow each other."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and len(table):
            keys = [sort_key(x) for x in zip(*(table[c].to_pylist() for c in ORDER))]
            starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1])]
            yield from table.take(pa.array(merge_runs(keys, starts))).combine_chunks().to_batches()

    runs = stored(captures, "captures")  # ranges are chosen by a look at the keys first
    return runs.repartitionByRange(*ORDER).mapInArrow(merge, CAPTURE)
