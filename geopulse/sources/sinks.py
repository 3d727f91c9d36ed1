"""Writing tables: full replacement, partitioned folders and versioned merges."""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path``.

    The old table is deleted first, so a write that fails leaves none; run it again.

    ``sort_by`` stores rows in that global order (a range shuffle); use it
    only where readers rely on the order.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return fs.exists(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = filesystem(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not _exists(spark, path):
        return None
    fs, hpath = filesystem(spark, path)
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream)
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


class VersionedTable:
    """A table kept as immutable version folders plus a small commit marker.

    ``root/v=<n>`` holds version n; ``root/_current`` names the committed
    version and the deliveries it has absorbed. A new version is written
    beside the current one and only then committed, so a merge that stops
    part-way leaves the previous version in force and can simply be rerun.
    Old versions are left in place for readers still using them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self) -> dict:
        text = read_text(self.spark, os.path.join(self.root, "_current"))
        return json.loads(text) if text else {"version": None, "applied": []}

    def current_version(self) -> int | None:
        return self._marker()["version"]

    def applied(self) -> list[str]:
        return list(self._marker()["applied"])

    def last_applied(self) -> str | None:
        applied = self._marker()["applied"]
        return applied[-1] if applied else None

    def read(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(os.path.join(self.root, f"v={v}"))

    def commit(self, df: DataFrame, delivery: str, sort_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and commit it as having absorbed ``delivery``."""
        marker = self._marker()
        nxt = 0 if marker["version"] is None else marker["version"] + 1
        write_table(df, os.path.join(self.root, f"v={nxt}"), sort_by=sort_by)
        marker = {"version": nxt, "applied": marker["applied"] + [delivery]}
        write_text(self.spark, os.path.join(self.root, "_current"), json.dumps(marker))
        return nxt


def list_files(spark: SparkSession, paths: list[str]) -> dict[str, list[int]]:
    """Size and modification time of every file under ``paths``; no data is read."""
    found = {}
    for path in paths:
        fs, hpath = filesystem(spark, path)
        files = fs.listFiles(hpath, True) if fs.exists(hpath) else None
        while files and files.hasNext():
            st = files.next()
            found[st.getPath().toString()] = [st.getLen(), st.getModificationTime()]
    return found


def source_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and modification times of every file under ``paths``."""
    return hashlib.sha256(json.dumps([paths, sorted(list_files(spark, paths).items())]).encode()).hexdigest()


def read_marker(spark: SparkSession, table: str) -> str | None:
    """The fingerprint recorded beside ``table`` when it was written, if any."""
    return read_text(spark, os.path.join(table, "_source.json"))


def write_marker(spark: SparkSession, table: str, fingerprint: str) -> None:
    write_text(spark, os.path.join(table, "_source.json"), fingerprint)
