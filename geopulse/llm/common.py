"""Steps that several corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.sources.workspace import shared_dir

#: Words are runs of anything but the six ASCII white-space characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_of(column: str) -> Column:
    """The text as a string; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Cuts the lineage, so that a lost executor never repeats what led here, and
    fixes the rows for every later reader. Each call has a folder of its own.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
