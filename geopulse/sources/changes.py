"""Tables kept current by keyed changes, and their compaction.

Parquet files can't be updated in place, so a keyed table is a base plus a log of
changes: every batch of changes adds a folder with the new rows of the keys it
touched, and a key's latest change counts. A batch that is applied again replaces its own
folder only. Compaction writes what the table holds as a new base; readers switch to
it with one small file, so they see the table as it was or as it is, and an
interrupted compaction has no effect.
"""

from __future__ import annotations

import json
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.operators.joins import rows_not_among, same_keys
from geopulse.sources.sinks import filesystem, read_text, write_text

# Folders that this process wrote. Compaction deletes no others.
_written: set[str] = set()


class ChangeLog:
    """A keyed table as a base and the changes of each batch, newer ones first in force.

    ``root`` holds one folder ``_batch=<id>`` for each batch; the base lies beside it.
    NULL is a key value like any other. A batch with a boolean column ``_removed`` takes
    keys out of the table where it is true.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.path = root.rstrip("/")
        self.keys = keys

    # ---- writing -----------------------------------------------------------

    def start(self, rows: DataFrame) -> None:
        """Make ``rows`` the base of an empty table."""
        self._rebase(rows, -1)

    def append(self, changed: DataFrame, batch_id: int) -> None:
        """Add the changes of a batch, or replace those it left when it ran before."""
        if "_removed" not in changed.columns:
            changed = changed.withColumn("_removed", F.lit(False))
        (
            changed.withColumn("_batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch")
            .parquet(self.path)
        )
        _written.add(f"{self.path}/_batch={batch_id}")

    def replace(self, before: DataFrame, after: DataFrame, batch_id: int, ignore: tuple[str, ...] = ()) -> None:
        """Store as a batch what turns the rows ``before`` of this table into ``after``."""
        found = differences(before, after, self.keys, ignore)
        self.append(found.withColumn("_removed", F.col("change") == "removed").drop("change"), batch_id)

    def _rebase(self, rows: DataFrame, through: int) -> None:
        folder = f"{self.path}-base/through={through}"
        rows.write.mode("overwrite").parquet(folder)
        write_text(self.spark, f"{self.path}-base/_current", json.dumps({"through": through, "schema": rows.schema.json()}))
        _written.add(folder)

    # ---- reading -----------------------------------------------------------

    def _base(self) -> dict | None:
        text = read_text(self.spark, f"{self.path}-base/_current")
        return json.loads(text) if text else None

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def batch(self, batch_id: int, schema: T.StructType) -> DataFrame:
        """The rows that a batch changed, without those it removed."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], schema)
        return log.where((F.col("_batch") == batch_id) & ~F.col("_removed")).select(*schema.fieldNames())

    def touched(self, batch_id: int) -> DataFrame:
        """The keys that a batch changed or removed."""
        log = self._log()
        if log is None:
            return self.current().limit(0).select(*self.keys)
        return log.where(F.col("_batch") == batch_id).select(*self.keys)

    def is_compacted(self, batch_id: int) -> bool:
        """Whether a batch is part of the base."""
        base = self._base()
        return base is not None and batch_id <= base["through"]

    def last_batch(self) -> int:
        """The latest batch that changed the table; -1 if none did."""
        base = self._base()
        return max([base["through"] if base else -1, *self._folders(self.path, "_batch=")])

    def current(self, schema: T.StructType | None = None, before: int | None = None) -> DataFrame:
        """The latest row of every key; ``schema`` gives the columns when nothing was written yet.

        ``before`` leaves out that batch and later ones; a compaction in the meantime would have merged them.
        """
        base, log = self._base(), self._log()
        schema = schema or T.StructType.fromJson(json.loads(base["schema"]))
        names = schema.fieldNames()
        if base and before is not None and base["through"] >= before:
            raise ValueError(f"batch {before} is part of the base of {self.path}")
        if log is not None and base:
            log = log.where(F.col("_batch") > base["through"])
        if log is not None and before is not None:
            log = log.where(F.col("_batch") < before)
        stored = self.spark.read.schema(schema).parquet(f"{self.path}-base/through={base['through']}") if base else None
        if log is None:
            return stored if stored is not None else self.spark.createDataFrame([], schema)
        values = [c for c in names if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(F.max(F.struct("_batch", "_removed", *values)).alias("_v"))
        changed = latest.where("NOT _v._removed").select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*names)
        if stored is None:
            return changed
        return rows_not_among(stored, latest, self.keys).select(*names).unionByName(changed)

    # ---- compaction ----------------------------------------------------------

    def stored_rows(self) -> int:
        """Rows in storage, superseded versions and removals counted too."""
        base, log = self._base(), self._log()
        rows = self.spark.read.parquet(f"{self.path}-base/through={base['through']}").count() if base else 0
        if log is not None:
            rows += log.where(F.col("_batch") > (base["through"] if base else -1)).count()
        return rows

    def compact(self, schema: T.StructType | None = None, through: int | None = None) -> tuple[int, int]:
        """Store one row for each key; returns the rows kept and the versions dropped.

        ``through`` names the last batch if later tables changed without this one. No batch may be written meanwhile. Superseded folders of this process are deleted once
        the new base is in force; those of earlier runs stay and count no more (see
        :meth:`superseded`). A reader that started before finds its files gone and has to read again.
        """
        before = self.stored_rows()
        base, through = self._base(), max(self.last_batch(), -1 if through is None else through)
        if base is None or through > base["through"]:
            self._rebase(self.current(schema), through)
        for folder in self.superseded():
            if folder in _written:
                fs, path = filesystem(self.spark, folder)
                fs.delete(path, True)
                _written.discard(folder)
        after = self.stored_rows()
        return after, before - after

    def superseded(self) -> list[str]:
        """Folders that no reader needs any more."""
        base = self._base()
        if base is None:
            return []
        old = [f"{self.path}/_batch={n}" for n in self._folders(self.path, "_batch=") if n <= base["through"]]
        return old + [f"{self.path}-base/through={n}" for n in self._folders(f"{self.path}-base", "through=") if n < base["through"]]

    def _folders(self, parent: str, prefix: str) -> list[int]:
        fs, path = filesystem(self.spark, parent)
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(n.removeprefix(prefix)) for n in names if n.startswith(prefix))


def differences(before: DataFrame, after: DataFrame, keys: list[str], ignore: tuple[str, ...] = ()) -> DataFrame:
    """What turns ``before`` into ``after``: its rows, with ``change`` (added, removed or changed).

    Rows match on ``keys``, NULL equal to NULL. A removed row shows its old values. Columns
    named in ``ignore`` make no difference.
    """
    names = after.columns
    old = before.select(F.struct(*names).alias("old"), F.struct(*keys).alias("key"))
    new = after.select(F.struct(*names).alias("new"), F.struct(*keys).alias("key"))
    both = old.alias("o").join(new.alias("n"), same_keys("o.key", "n.key", keys), "full_outer")
    compared = [c for c in names if c not in ignore]
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    return both.select(change.alias("change"), F.coalesce("new", "old").alias("row")).where("change IS NOT NULL").select("row.*", "change")
