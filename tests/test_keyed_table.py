"""The keyed upsert table: batches in order, re-applied prefixes and one-shot merges agree."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from table_checks import sf_folder
from tracefold.plans import feed as fp
from tracefold.sources import tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_batches_and_replays_give_the_one_shot_table(spark, scratch_dir):
    feed = fp.feed_state_rows(tables.read_trace_feed(spark, tables.table_path(sf_folder(), "trace_feed")))
    lo, hi = feed.select(F.percentile_approx("record_offset", [0.3, 0.7], 1000)).first()[0]
    parts = [
        feed.filter(F.col("record_offset") <= lo),
        feed.filter((F.col("record_offset") > lo) & (F.col("record_offset") <= hi)),
        feed.filter(F.col("record_offset") > hi),
    ]

    one_shot = fp.latest_trace_state_table(spark, os.path.join(scratch_dir, "one")).merge(feed)

    table = fp.latest_trace_state_table(spark, os.path.join(scratch_dir, "many"))
    table.merge(parts[0])
    table.merge(parts[1])
    table.merge(parts[0])  # a prefix applied again changes nothing
    table.merge(parts[2])
    table.merge(parts[1].unionByName(parts[2]))  # and so does a replay of later batches
    assert rows(table.current()) == rows(one_shot)


def test_versions_count_records_per_trace(spark, scratch_dir):
    feed = fp.feed_state_rows(tables.read_trace_feed(spark, tables.table_path(sf_folder(), "trace_feed")))
    merged = fp.latest_trace_state_table(spark, os.path.join(scratch_dir, "t")).merge(feed)
    want = {r.trace_id: r["count"] for r in feed.groupBy("trace_id").count().collect()}
    got = {r.trace_id: r.versions for r in merged.collect()}
    assert got == want
    latest = {r.trace_id: r.m for r in feed.groupBy("trace_id").agg(F.max("record_offset").alias("m")).collect()}
    assert {r.trace_id: r.record_offset for r in merged.collect()} == latest
