"""Readers and writers of the topics as tables (Parquet by default).

Readers always apply the producer's fixed schema, so type drift fails fast and
Parquet gets column pruning and filter pushdown from the projection that
follows. Writers cluster rows by the record key the topics are keyed by.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracefold import schemas


def table_path(folder: str, name: str) -> str:
    """Path of a topic table inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Batch read of one topic table against its fixed schema."""
    return spark.read.format(fmt).schema(schema).load(path)


def read_span_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.SPAN_RECORDS, fmt)


def read_span_dumps(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.SPAN_DUMPS, fmt)


def read_trace_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.TRACE_FEED, fmt)


def stream_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Streaming read of a folder of topic files (or of one file) against a fixed schema.

    A micro-batch takes `max_files` files, or files of `max_bytes` together and at least one; else all there are.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.load(_stream_path(spark, path))


def _stream_path(spark: SparkSession, path: str) -> str:
    # A file stream source lists a folder or a glob; one file is named by a glob matching only itself.
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        head, tail = path[:-1], path[-1]
        return f"{head}[{tail}]"
    return path


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from `spark.checkpoint.dir`, which on a cluster names a shared file
    system. Where that is unset, it is a folder in the warehouse, which executors
    reach as well. The same folder backs `DataFrame.checkpoint()`.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = f"{spark.conf.get('spark.sql.warehouse.dir')}/_shared"
        spark.conf.set("spark.checkpoint.dir", d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    if d.startswith("file:"):
        d = d[len("file:"):]
    return d


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return os.path.join(shared_folder(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps start from the files."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_keyed(df: DataFrame, path: str, key: str, mode: str = "overwrite") -> None:
    """Write a table clustered by its record key and sorted by it.

    This is the table form of a topic keyed by `key`: rows of one key are
    adjacent, so keyed reads prune by min/max statistics. Spark chooses the
    number of files by size, and spreads a key with very many rows over several.
    """
    (
        df.hint("rebalance", F.col(key))
        .sortWithinPartitions(key)
        .write.mode(mode)
        .parquet(path)
    )


def write_spans(spans: DataFrame, path: str) -> None:
    """Publish translated spans keyed and partitioned by trace id."""
    write_keyed(spans, path, "trace_id")


def write_traces(traces: DataFrame, path: str) -> None:
    """Publish reduced traces keyed by their representative's trace id."""
    cols = ["trace_id"] + [c for c in traces.columns if c != "trace_id"]
    write_keyed(traces.select(*cols), path, "trace_id")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written by this library with the schema and column order of `like`."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)



def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder lies at a path of any file system that Spark reads."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)
