"""Table sources and sinks: fixed schemas, keyed writes, framing of topic values."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from table_checks import sf_folder
from tracefold import schemas
from tracefold.sources import kafka, tables


def test_readers_apply_fixed_schemas(spark):
    folder = sf_folder()
    assert tables.read_span_records(spark, tables.table_path(folder, "span_records")).schema == schemas.SPAN_RECORDS
    assert tables.read_span_dumps(spark, tables.table_path(folder, "span_dumps")).schema == schemas.SPAN_DUMPS
    assert tables.read_trace_feed(spark, tables.table_path(folder, "trace_feed")).schema == schemas.TRACE_FEED


def test_keyed_write_round_trip(spark, scratch_dir):
    feed = tables.read_trace_feed(spark, tables.table_path(sf_folder(), "trace_feed"))
    path = os.path.join(scratch_dir, "keyed")
    tables.write_keyed(feed, path, "trace_id")
    back = tables.read_back(spark, path, feed)
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0
    # Every trace id lives in exactly one file.
    per_file = back.select("trace_id", F.input_file_name().alias("f")).distinct()
    assert per_file.groupBy("trace_id").count().filter("count > 1").count() == 0


def test_registry_frame_round_trip(spark):
    df = spark.createDataFrame([(bytearray(b"avro-body"),)], "body binary")
    framed = df.select(kafka.add_registry_frame(F.col("body"), 258).alias("v"))
    (row,) = framed.select("v", kafka.strip_registry_frame(F.col("v")).alias("b")).collect()
    assert bytes(row.v[:5]) == b"\x00\x00\x00\x01\x02"
    assert bytes(row.b) == b"avro-body"
