"""Continuous jobs over topic files staged here in several parts, with restarts from the checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_checks import data_folders, sf_folder
from test_ingest import far_folder
from tracefold import schemas
from tracefold.operators import feed as fd
from tracefold.operators import ingest as ig
from tracefold.plans import reconstruction as rc
from tracefold.plans import streams
from tracefold.sources import tables
from tracefold.streaming import jobs as sj
from tracefold.streaming import updates_stream


def stage(df, topic, key, parts):
    """Write a table as `parts` files in key order, one folder per part."""
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    width = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.filter((F.col(key) >= lo + i * width) & (F.col(key) < lo + (i + 1) * width))
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(topic, f"part-{i:03d}"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", data_folders())
def test_translator_stream_restarts_without_loss_or_duplicates(spark, scratch_dir, folder):
    dumps = tables.read_span_dumps(spark, tables.table_path(folder, "span_dumps"))
    topic, out = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "out")
    glob = os.path.join(topic, "part-*", "*.parquet")
    half = dumps.filter(F.col("payload_seq") < 15)
    stage(half, topic, "payload_seq", 2)
    streams.translate_span_dumps_stream_job(sj.read_stream(spark, glob, schemas.SPAN_DUMPS, 1), out)
    rest = dumps.filter(F.col("payload_seq") >= 15)
    rest.coalesce(1).write.mode("overwrite").parquet(os.path.join(topic, "part-010"))
    streams.translate_span_dumps_stream_job(sj.read_stream(spark, glob, schemas.SPAN_DUMPS, 1), out)
    got = sj.read_batches(spark, os.path.join(out, "spans"), streams.translated_schema(spark))
    want_spans, want_rejected = ig.translate(ig.decode_span_dumps(dumps))
    assert rows(got) == rows(want_spans)
    got_rej = sj.read_batches(spark, os.path.join(out, "rejected"), streams.rejected_schema(spark))
    assert rows(got_rej.drop("detail")) == rows(want_rejected.drop("detail"))


@pytest.mark.parametrize("folder", data_folders())
def test_consumer_stream_equals_batch_reports(spark, scratch_dir, folder):
    feed = tables.read_trace_feed(spark, tables.table_path(folder, "trace_feed"))
    topic, out = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "out")
    stage(feed, topic, "record_offset", 3)
    streams.trace_feed_consumer_stream_job(sj.read_stream(spark, os.path.join(topic, "part-*", "*.parquet"), schemas.TRACE_FEED, 1), out)
    spans = sj.read_batches(spark, os.path.join(out, "spans"), streams.span_lines_schema(spark))
    summary = sj.read_batches(spark, os.path.join(out, "summary"), streams.summary_schema(spark))
    assert rows(spans) == rows(fd.span_details(feed))
    assert rows(summary) == rows(fd.trace_summary(feed))


@pytest.mark.parametrize("folder", data_folders())
def test_late_monitor_stream_applies_the_exact_rule_across_batches(spark, scratch_dir, folder):
    records = tables.read_span_records(spark, tables.table_path(folder, "span_records"))
    topic, out = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "out")
    stage(records, topic, "record_offset", 4)
    streams.late_span_monitor_stream_job(sj.read_stream(spark, os.path.join(topic, "part-*", "*.parquet"), schemas.SPAN_RECORDS, 1), out)
    counts = sj.read_batches(spark, os.path.join(out, "counts"), streams.LATE_COUNTS)
    total = counts.agg(F.sum("late_spans")).first()[0] or 0
    assert total == rc.late_spans(spark, folder).count()


@pytest.mark.parametrize("folder", data_folders())
def test_dedup_stream_keeps_first_delivery_once(spark, scratch_dir, folder):
    from tracefold.plans.analytics import span_redeliveries

    records = tables.read_span_records(spark, tables.table_path(folder, "span_records"))
    topic, out = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "out")
    stage(records, topic, "record_offset", 3)
    streams.dedup_spans_stream_job(sj.read_stream(spark, os.path.join(topic, "part-*", "*.parquet"), schemas.SPAN_RECORDS, 1), out)
    got = sj.read_batches(spark, os.path.join(out, "spans"), streams.dedup_schema(spark))
    offsets = [r.record_offset for r in got.select("record_offset").collect()]
    assert len(offsets) == len(set(offsets))
    copies = {r.record_offset for r in span_redeliveries(spark, folder).collect()}
    assert not copies & set(offsets)
    valid = {r.record_offset for r in rc.span_windows(spark, folder).select("record_offset").collect()}
    late = {r.record_offset for r in rc.late_spans(spark, folder).collect()}
    assert set(offsets) <= valid
    assert (valid - late - copies) == set(offsets)
    # Every column of the first delivery is kept; its start is one number.
    start = (F.col("start_time.seconds") * 1_000_000_000 + F.col("start_time.nano_adjust")).alias("start_ns")
    kept = ["record_offset", "trace_id", "span_id", start, "end_time_ms", "duration_ms", "operation_name", "request_count", "hostname", "app_name", "published_at"]
    assert rows(got) == rows(records.filter(F.col("record_offset").isin(offsets)).select(*kept))


def test_stream_sources_read_a_single_file(spark):
    df = tables.stream_table(spark, tables.table_path(sf_folder(), "trace_feed"), schemas.TRACE_FEED)
    assert df.isStreaming


def test_update_feed_stream_equals_batch_across_batches(spark, scratch_dir):
    from tracefold.plans import updates

    folder = sf_folder()
    records = tables.read_span_records(spark, tables.table_path(folder, "span_records"))
    topic, out = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "out")
    stage(records, topic, "record_offset", 3)
    updates_stream.reconstruct_trace_updates_stream_job(sj.read_stream(spark, os.path.join(topic, "part-*", "*.parquet"), schemas.SPAN_RECORDS, 1), out)
    stream = sj.read_batches(spark, os.path.join(out, "updates"), updates_stream.updates_schema(spark))
    batch = updates.reconstruct_trace_updates(spark, folder).select(*stream.columns)
    assert stream.count() == batch.count()
    assert stream.exceptAll(batch).count() == 0


def test_only_the_state_for_a_replay_remains(spark, scratch_dir):
    records = tables.read_span_records(spark, tables.table_path(sf_folder(), "span_records")).limit(600)
    topic, out = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "out")
    stage(records, topic, "record_offset", 5)
    streams.dedup_spans_stream_job(sj.read_stream(spark, os.path.join(topic, "part-*", "*.parquet"), schemas.SPAN_RECORDS, 1), out)
    assert len([f for f in os.listdir(os.path.join(out, "spans")) if f.startswith("batch_id=")]) == 5
    for state in ("_clock", "_seen"):
        assert sorted(f for f in os.listdir(os.path.join(out, state)) if f.startswith("batch_id=")) == ["batch_id=3", "batch_id=4"]


@pytest.mark.parametrize("folder", data_folders())
def test_windowed_streams_equal_batch_in_windows_without_late_spans(spark, folder):
    late = {r.window_start_ms for r in rc.late_spans(spark, folder).select("window_start_ms").collect()}
    traces = streams.reconstruct_traces_stream(spark, folder)
    batch = rc.reconstruct_traces(spark, folder).select(*traces.columns)
    clean = lambda df: sorted(repr(r) for r in df.collect() if r.window_start_ms not in late)
    assert clean(traces) == clean(batch)
    keys = [(r.window_start_ms, repr(r.shape)) for r in traces.select("window_start_ms", "shape").collect()]
    assert len(keys) == len(set(keys)) > 0
    counts = streams.window_app_counts_stream(spark, folder)
    direct = rc.span_windows(spark, folder).join(tables.read_span_records(spark, tables.table_path(folder, "span_records")).select("record_offset", F.col("app_name").alias("app"), F.col("request_count").alias("n")), "record_offset")
    direct = direct.groupBy("window_start_ms", F.col("app").alias("app_name")).agg(F.count(F.lit(1)).alias("spans"), F.sum("n").alias("requests"))
    assert clean(counts) == clean(direct)


def test_translator_stream_takes_payloads_far_along_the_topic(spark, scratch_dir):
    got = streams.translate_span_dumps_stream(spark, far_folder(spark, scratch_dir)).collect()
    assert sorted(r.operation_name for r in got) == ["m10", "m11", "m20", "m21", "m30", "m30", "m31", "m31"]


@pytest.mark.parametrize("job,output", [(streams.dedup_spans_stream, "spans"), (streams.late_span_monitor_stream, "counts"), (updates_stream.reconstruct_trace_updates_stream, "updates")])
def test_small_files_share_a_micro_batch(spark, scratch_dir, monkeypatch, job, output):
    records = tables.read_span_records(spark, tables.table_path(sf_folder(), "span_records")).limit(600)
    records.repartition(5).write.parquet(os.path.join(scratch_dir, "span_records.parquet"))
    out = os.path.join(scratch_dir, "out")
    monkeypatch.setattr(tables, "run_folder", lambda spark, name: out)
    job(spark, scratch_dir)
    assert [f for f in os.listdir(os.path.join(out, output)) if f.startswith("batch_id=")] == ["batch_id=0"]
