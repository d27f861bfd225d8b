"""Import the dump topic run by run into a kept trace table.

A store is a folder with these tables, all but `traces` partitioned by run:

- `planned`, `done`: the greatest payload_seq of each run, written before and after it
- `payloads`: content addresses of imported payloads, so that re-deliveries are known in later runs
- `spans`, `rejected`: what translation gave; spans are partitioned by period too
- `traces`: reduced traces, partitioned by the period of their windows

A run decodes only payloads beyond those of finished runs. It writes the periods
anew in which it brought spans, from the spans of all runs, and leaves the files of the
others. A run that failed is repeated with its planned limit and replaces what it had
written, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracefold import schemas
from tracefold.functions.columns import floor_div
from tracefold.operators import ingest as ig
from tracefold.operators import spans as sp
from tracefold.plans.ingest import translated_as_spans
from tracefold.plans.reconstruction import reconstruct
from tracefold.sources import tables

#: Length of the parts in which the trace table is written anew; a multiple of the windows' length.
PERIOD_MS = 150 * sp.WINDOW_MS


def _limits(spark: SparkSession, path: str) -> dict[int, int]:
    """Greatest payload_seq by run; there is one row for each run."""
    if not tables.exists(spark, path):
        return {}
    return {r.run: r.through for r in spark.read.schema("through long, run int").parquet(path).collect()}


def _note(spark: SparkSession, path: str, through: int) -> None:
    spark.range(1).select(F.lit(through).cast("long").alias("through")).write.mode("overwrite").parquet(path)


def _new_payloads(dumps: DataFrame, store: str, run: int) -> DataFrame:
    """Payloads whose bytes came neither earlier in this run nor in an earlier one; notes their content addresses."""
    spark = dumps.sparkSession
    fresh = ig.with_payload_digest(ig.first_deliveries(dumps))
    known = spark.read.schema("digest string, run int").parquet(f"{store}/payloads").where(F.col("run") < run) if run else None
    fresh.where("digest is not null").select("digest").distinct().write.mode("overwrite").parquet(f"{store}/payloads/run={run}")
    return (fresh.join(known.select("digest").distinct(), "digest", "left_anti") if run else fresh).drop("digest")


def import_run(dumps: DataFrame, store: str, through: int) -> int:
    """Import the payloads up to payload_seq `through` that no finished run has imported; returns the limit of this run.

    That is the planned one if the last run failed, so call again until the limit is reached.
    """
    spark = dumps.sparkSession
    done = _limits(spark, f"{store}/done")
    run, after = len(done), max(done.values(), default=None)
    if after is not None and through <= after:
        return after
    through = _limits(spark, f"{store}/planned").get(run, through)
    _note(spark, f"{store}/planned/run={run}", through)
    here = dumps.where(F.col("payload_seq") <= through)
    here = here if after is None else here.where(F.col("payload_seq") > after)
    decoded = ig.decode_span_dumps(_new_payloads(here, store, run)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        translated, rejected = ig.translate(decoded, keep=("payload_seq", "position"))
        tables.write_table(rejected, f"{store}/rejected/run={run}")
        spans = translated.withColumn("period", floor_div("start_ns", PERIOD_MS * 10**6))
        spans.hint("rebalance", F.col("period")).sortWithinPartitions("period", "trace_id").write.mode("overwrite").partitionBy("period").parquet(f"{store}/spans/run={run}")
    finally:
        decoded.unpersist()
    kept = spark.read.schema(StructType([*translated.schema.fields]).add("run", "integer").add("period", "long")).parquet(f"{store}/spans")
    touched = kept.where(F.col("run") == run).select("period").distinct()
    valid = kept.join(touched, "period", "left_semi").where((F.col("start_ns") >= 0) & F.col("trace_id").isNotNull())
    traces = reconstruct(translated_as_spans(valid), grace_ms=None).withColumn("period", floor_div("window_start_ms", PERIOD_MS))
    traces.hint("rebalance", F.col("period")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(f"{store}/traces")
    _note(spark, f"{store}/done/run={run}", through)
    return through


def imported_traces(spark: SparkSession, store: str) -> DataFrame:
    """The trace table of a store in which at least one run has finished."""
    like = reconstruct(spark.createDataFrame([], schemas.SPANS), grace_ms=None)
    return spark.read.schema(StructType([*like.schema.fields]).add("period", "long")).parquet(f"{store}/traces").drop("period")


def incremental_import(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """The trace table after importing a folder's dump topic in several runs."""
    dumps = tables.read_span_dumps(spark, tables.table_path(folder, "span_dumps"))
    first, last = dumps.agg(F.min("payload_seq"), F.max("payload_seq")).first()
    first, last = (0, 0) if last is None else (first, last)
    store = tables.run_folder(spark, "incremental_import")
    for i in range(1, runs + 1):
        import_run(dumps, store, first + (last - first) * i // runs)
    return imported_traces(spark, store)
