"""Helpers shared by the corpus operators: reading tables, temporary column names, size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.session import work_dir
from retailstar.sources.publish import new_version

# A table of at most this many narrow rows (an id and a few numbers) is sent to every executor;
# a larger one is joined by key.
BROADCAST_ROWS = 500_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a lost executor costs no rework."""
    work_dir(df.sparkSession)  # gives a local session without a checkpoint folder one of its own
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared work folder and read back, for loops that join each turn's result with itself.

    A checkpoint hands on the estimated size of its plan, and a join multiplies
    the estimates of both sides: the number's length doubles with every join,
    and after a dozen turns it fills the driver. Stored files have their own size.
    """
    path = work_dir(df.sparkSession, "turns", new_version())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, wish: str) -> str:
    """``wish``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it is counted to have at most ``max_rows`` rows, else as it is."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` (binary) holds about ``max_bytes``; a longer value comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
