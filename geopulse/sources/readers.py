"""Readers for the event log, the city list and stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.sources.schemas import CITY_FIELDS, CITY_TEXT, EVENTS


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the nested event log with the declared schema.

    Declaring the schema keeps the job independent of whatever the file
    footers say and lets Parquet prune nested payload fields per query.
    """
    return spark.read.schema(EVENTS).parquet(path)


def read_cities(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read the city list as four text fields named by position.

    A ``.csv``/``.txt`` path is read as a header-less delimited text file; any
    other path as Parquet holding the same four fields as text. Nothing is
    typed or cleaned here (see ``geopulse.operators.extract.clean_cities``).
    """
    if path.lower().endswith((".csv", ".txt")):
        return spark.read.schema(CITY_TEXT).option("sep", sep).option("header", "false").csv(path)
    raw = spark.read.parquet(path)
    if len(raw.columns) != len(CITY_FIELDS):
        raise ValueError(f"city list needs {len(CITY_FIELDS)} fields, found {raw.columns}")
    return raw.select(
        *[F.col(f"`{src}`").cast("string").alias(dst) for src, dst in zip(raw.columns, CITY_FIELDS)]
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored (Parquet) table."""
    return spark.read.parquet(path)


class InputFolder:
    """The input tables of one snapshot, kept as Parquet in one folder.

    The folder holds ``geo_events.parquet``, ``late_events.parquet``,
    ``city_centres.parquet`` and, for delivery statistics, ``event_receipts.parquet``;
    each can be a single file or a folder of parts.
    """

    EVENTS = "geo_events.parquet"
    LATE_EVENTS = "late_events.parquet"
    CITIES = "city_centres.parquet"
    RECEIPTS = "event_receipts.parquet"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def events(self) -> DataFrame:
        return read_events(self.spark, self.path(self.EVENTS))

    def late_events(self) -> DataFrame:
        return read_events(self.spark, self.path(self.LATE_EVENTS))

    def cities(self) -> DataFrame:
        return read_cities(self.spark, self.path(self.CITIES))

    def receipts(self) -> DataFrame:
        return read_table(self.spark, self.path(self.RECEIPTS))
