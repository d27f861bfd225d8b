"""The documents table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


@contextmanager
def short_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs that run inside pass at most `rows` rows at once to Python.

    A task holds a batch several times, in the JVM and in its Python worker, and whole texts are large.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= rows:
        spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def free_name(df: DataFrame, name: str) -> str:
    """This name, or the next longer one that no column of `df` has in any spelling of cases."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key() -> Column:
    """A document's id, or for one without an id a number of 2^62 or more made from its text."""
    return F.coalesce("doc_id", F.xxhash64("text").bitwiseAND((1 << 62) - 1) + F.lit(1 << 62))
