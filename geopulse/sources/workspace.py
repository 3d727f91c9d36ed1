"""Session settings and the shared working folder.

Jobs that publish tables, cut lineage or keep streaming progress need a folder
every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session, never invented here.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every time in the log is UTC. Column expressions in this library are built
    to not depend on the session zone, but ``TIMESTAMP`` outputs (such as the
    run instant of the recommendations) are rendered through it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def tune(spark: SparkSession) -> SparkSession:
    """Runtime settings the jobs rely on for speed.

    ``spark.sql.codegen.hugeMethodLimit`` is lowered to the JVM's own JIT limit
    (8000 bytes of bytecode): a generated method above it would never be
    compiled and would run interpreted, so Spark falls back to smaller
    per-operator code instead. Adaptive execution (on by default) is kept on
    so partition counts, skewed joins and broadcast choices follow the data.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder: ``spark.checkpoint.dir``.

    Raises when the session names none; the caller must configure it (tests
    set a scratch folder of their own).
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a path every executor can read and write"
        )
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable when only the conf names a folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "lineage"))
    return spark.sparkContext.getCheckpointDir()


def table_dir(spark: SparkSession, source: str, name: str) -> str:
    """A stable folder under the shared folder for table ``name`` built from ``source``.

    The same source always maps to the same folder, so a rerun replaces its
    own output instead of piling up copies.
    """
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "geopulse", tag, name)
