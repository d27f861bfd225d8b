"""Topic records with the producer's field names, and reconstruction from a topic with several partitions."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from test_properties import GRACE, WINDOW, sequential_model

from tracefold import schemas
from tracefold.operators import spans as sp
from tracefold.plans.reconstruction import reconstruct
from tracefold.sources import topic_records as topics
from tracefold.streaming.jobs import read_stream
from tracefold.streaming.partitioned import partitioned_traces_job

PARTITIONS = 3
FIELDS = "struct<spanId:string,traceId:string,startTime:struct<seconds:long,nanoAdjust:int>,endTime:long,duration:long,operationName:string,requestCount:int,hostname:string,appName:string>"


def made_up_spans(n: int = 400) -> list[tuple]:
    """(partition, offset, trace, id, start ns, end ms, duration, operation, count, host, app); traces stay in one partition."""
    rng = random.Random(11)
    offsets, out = [0] * PARTITIONS, []
    for i in range(n):
        trace = f"t{rng.randrange(40)}"
        partition = int(trace[1:]) % PARTITIONS
        # Event time moves on, and some spans come much too late.
        ms = max(0, i * 60 + rng.choice([0, 0, 0, -3000, -9000, -15000, 2000]) + rng.randrange(900))
        out.append((partition, offsets[partition], trace, f"s{i}", ms * 1_000_000 + rng.randrange(1_000_000), ms + rng.randrange(50), 7, rng.choice(["A", "B", "C"]), 1, rng.choice(["h", None]), "app"))
        offsets[partition] += rng.choice([1, 1, 3])
    return out


def value(row: tuple) -> tuple:
    _, _, trace, span, start, end, duration, operation, n, host, app = row
    return (span, trace, None if start is None else (start // 10**9, start % 10**9), end, duration, operation, n, host, app)


def by_partition_clocks(spans: list[tuple]) -> set[tuple]:
    """The sequential model over what each partition's own clock lets through."""
    clocks, accepted = {}, []
    for partition, offset, trace, span, start, *rest in sorted(spans, key=lambda r: (r[1], r[0])):
        time = start // 1_000_000
        clocks[partition] = max(time, clocks.get(partition, time))
        if time // WINDOW * WINDOW + WINDOW > clocks[partition] - GRACE:
            accepted.append((offset * PARTITIONS + partition, trace, span, start, *rest))
    return sequential_model(accepted, grace=None)


@pytest.mark.parametrize("interleaving", ["by offset", "one partition after the other"])
def test_traces_do_not_depend_on_how_partitions_interleave(spark, scratch_dir, interleaving):
    spans = made_up_spans()
    order = sorted(spans, key=(lambda r: (r[1], r[0])) if interleaving == "by offset" else (lambda r: (r[0], r[1])))
    invalid = [(p, 10_000, "t", "x", None, 0, 0, "A", 1, None, None) for p in range(PARTITIONS)]
    closing = [(p, 10_001, "end", "e", 10**12, 10**6, 0, "end", 1, None, None) for p in range(PARTITIONS)]
    files, out = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "out")
    cut = len(order) // 3 + 1
    for part in [order[:cut], order[cut : 2 * cut], order[2 * cut :] + invalid, closing]:
        rows = [(r[0], r[1], value(r)) for r in part]
        spark.createDataFrame(rows, f"partition int, offset long, value {FIELDS}").coalesce(1).write.mode("append").parquet(files)
        if part is not order[:cut]:  # two micro-batches in the first run, then a restart for each
            partitioned_traces_job(read_stream(spark, files, spark.read.parquet(files).schema, 1), out, PARTITIONS)
    found = spark.read.parquet(os.path.join(out, "traces")).collect()
    got = [
        (
            r.window_start_ms, tuple((e.operation_name, e.hostname, e.app_name) for e in r.shape), r.trace_id, r.trace_count, r.start_ns, r.end_ms, r.duration_ns,
            tuple((s.operation_name, s.request_count, s.hostname, s.span_id) for s in r.spans),
        )
        for r in found
    ]
    want = by_partition_clocks(spans)
    assert len(got) == len(set(got)) > 20 and set(got) == want
    assert spark.read.parquet(os.path.join(out, "rejected")).select("offset", "reason").distinct().collect() == [(10_000, "null_start")]


def test_producer_fields_are_mapped_both_ways(spark):
    rows = [(i, "a" * 32, f"s{i}", 1_777_881_600_000_000_013 + i, 1_777_881_600_500, 5, op, 2, "h", None) for i, op in enumerate(["x", "y", "y"])]
    spans = spark.createDataFrame(rows, schemas.SPANS)
    sent = topics.span_values(spans).select("key", F.lit(1).alias("partition"), F.col("value.startTime.nanoAdjust").cast("long").alias("offset"), "value")
    assert sent.select("value").schema["value"].dataType.simpleString().replace("bigint", "long") == FIELDS
    back = sp.records_to_spans(sp.valid_span_records(topics.span_records(sent)))
    assert back.drop("seq").exceptAll(spans.drop("seq")).count() == 0 and back.count() == 3

    traces = reconstruct(spans)
    sent = topics.trace_values(traces).select("key", F.lit(0).alias("partition"), F.lit(9).cast("long").alias("offset"), "value")
    read = topics.trace_records(sent)
    assert read.drop("partition").schema.simpleString() == schemas.TRACE_FEED.simpleString()
    record = read.first()
    assert (record.trace_id, record.start_time.nano_adjust, record.trace_count, [s.operation_name for s in record.span_list]) == ("a" * 32, 13, 1, ["x", "y"])
