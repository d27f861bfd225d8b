"""Span-dump ingest: payloads built here are encoded, then decoded and translated by the jobs.

The payload bytes below are made up for the tests; the truncated and junk ones
are deliberately corrupt.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from table_checks import data_folders, sf_folder
from tracefold import schemas
from tracefold.functions import span_dump_codec as codec
from tracefold.operators import ingest as ig

TID = bytes.fromhex("c0ffee00112233445566778899aabbcc")
SID = bytes.fromhex("0badcafe12345678")
ATTRS = {
    "method_fqn": "shop.cart.Basket.addItem",
    "host": "node-17",
    "application_name": "checkout",
}
RECEIVED = dt.datetime(2026, 5, 4, 8, 0, 0)


def span(**kw):
    base = {"trace_id": TID, "span_id": SID, "start": (1777881600, 250000400), "end": (1777881600, 975000000), "attributes": dict(ATTRS)}
    base.update(kw)
    return base


def payloads():
    good = codec.encode_dump([span(), span(span_id=bytes(8))])
    return [
        (0, good),
        (1, codec.encode_dump([span(attributes={"method_fqn": "a.b", "application_name": "x"})])),  # no host
        (2, codec.encode_dump([span(trace_id=TID[:8])])),  # short trace id
        (3, codec.encode_dump([span(trace_id=TID + b"\x01\x02\x03\x04")])),  # 20-byte trace id, cut to 16
        (4, codec.encode_dump([span(span_id=SID[:4])])),  # short span id
        (5, codec.encode_dump([span(attributes={**ATTRS, "host": 7})])),  # integer-valued host
        (6, codec.encode_dump([span(start=None)])),  # no start time
        (7, b""),  # empty payload: parses, no spans
        (8, bytes.fromhex("0a0501")),  # truncated
        (9, None),  # null payload
        (10, good),  # re-delivered copy of payload 0
        (11, codec.encode_dump([span(attributes={**ATTRS, "extra.key": "v"})])),
    ]


@pytest.fixture(scope="module")
def dumps(spark):
    rows = [(seq, None, value, RECEIVED) for seq, value in payloads()]
    return spark.createDataFrame(rows, schemas.SPAN_DUMPS)


def test_decode_status(dumps):
    got = {r.payload_seq: (r.status, r.span_count) for r in ig.decode_span_dumps(dumps).collect()}
    assert got[0] == ("ok", 2)
    assert got[7] == ("ok", 0)
    assert got[8] == ("corrupt", None)
    assert got[9] == ("null", None)


def test_first_span_translation(dumps):
    spans, _ = ig.translate(ig.decode_span_dumps(dumps))
    r = spans.filter("arrival_seq = 0").first()
    assert r.trace_id == "c0ffee00112233445566778899aabbcc"
    assert r.span_id == "0badcafe12345678"
    assert r.start_ns == 1777881600250000400
    assert r.end_ms == 1777881600975
    assert r.duration_ms == 725
    assert r.operation_name == ATTRS["method_fqn"]
    assert (r.hostname, r.app_name, r.request_count) == ("node-17", "checkout", 1)


def test_rejections_and_defaults(dumps):
    spans, rejected = ig.translate(ig.decode_span_dumps(dumps))
    reasons = {(r.payload_seq, r.position): r.reason for r in rejected.collect()}
    assert reasons == {
        (1, 0): "missing_attribute",
        (2, 0): "short_trace_id",
        (4, 0): "short_span_id",
        (8, None): "corrupt_payload",
        (9, None): "null_payload",
    }
    by_seq = {r.arrival_seq: r for r in spans.collect()}
    assert by_seq[3 << 20].trace_id == TID.hex()
    assert by_seq[5 << 20].hostname == ""
    assert by_seq[6 << 20].start_ns == 0
    assert by_seq[(0 << 20) + 1].span_id == "0" * 16
    assert len(by_seq) == 2 + 1 + 1 + 1 + 2 + 1  # payloads 0, 3, 5, 6, 10 (two spans), 11


def test_redelivered_and_dedup(dumps):
    red = [(r.payload_seq, r.original_seq, r.copy_number) for r in ig.redelivered_payloads(dumps).collect()]
    assert red == [(10, 0, 1)]
    spans, _ = ig.translate(ig.decode_span_dumps(ig.first_deliveries(dumps)))
    assert sorted(r.arrival_seq >> 20 for r in spans.collect()).count(10) == 0


def _python_translation(folder):
    """Brute-force translation of a dump table on the driver, for comparison."""
    table = pq.read_table(os.path.join(folder, "span_dumps.parquet")).to_pylist()
    out = {}
    for row in table:
        status, _, _, spans = codec.decode_payload(row["value"])
        if status != "ok":
            continue
        for pos, s in enumerate(spans):
            attrs = dict(s["attributes"])
            if any(k not in attrs for k in ("method_fqn", "host", "application_name")):
                continue
            if len(s["trace_id"]) < 16 or len(s["span_id"]) < 8:
                continue
            start = s["start_seconds"] * 10**9 + s["start_nanos"]
            end_ms = (s["end_seconds"] * 10**9 + s["end_nanos"]) // 10**6
            out[row["payload_seq"] * 2**20 + pos] = (
                s["trace_id"][:16].hex(),
                s["span_id"][:8].hex(),
                start,
                end_ms,
                end_ms - start // 10**6,
                attrs["method_fqn"],
                attrs["host"],
                attrs["application_name"],
            )
    return out


@pytest.mark.parametrize("folder", data_folders())
def test_translation_matches_brute_force(spark, folder):
    from tracefold.plans import ingest

    got = {
        r.arrival_seq: (r.trace_id, r.span_id, r.start_ns, r.end_ms, r.duration_ms, r.operation_name, r.hostname, r.app_name)
        for r in ingest.translate_span_dumps(spark, folder).collect()
    }
    assert got == _python_translation(folder)


def test_reject_summary_adds_up(spark):
    from tracefold.plans import ingest

    folder = sf_folder()
    summary = {r.outcome: r.n for r in ingest.dump_reject_summary(spark, folder).collect()}
    decoded = ingest.decode_span_dumps(spark, folder).collect()
    parsed_spans = sum(r.span_count or 0 for r in decoded)
    span_outcomes = sum(summary.get(k, 0) for k in ("translated", "missing_attribute", "short_trace_id", "short_span_id"))
    assert span_outcomes == parsed_spans
    assert summary.get("null_payload", 0) == sum(r.status == "null" for r in decoded)
    assert summary.get("corrupt_payload", 0) == sum(r.status == "corrupt" for r in decoded)


@pytest.mark.parametrize("folder", data_folders())
def test_dedup_translation_drops_exactly_the_copies(spark, folder):
    from tracefold.plans import ingest

    table = pq.read_table(os.path.join(folder, "span_dumps.parquet")).to_pylist()
    first_by_value = {}
    copies = set()
    for row in sorted(table, key=lambda r: r["payload_seq"]):
        if row["value"] is None:
            continue
        if row["value"] in first_by_value:
            copies.add(row["payload_seq"])
        else:
            first_by_value[row["value"]] = row["payload_seq"]
    want = {k for k in _python_translation(folder) if (k >> 20) not in copies}
    got = {r.arrival_seq for r in ingest.translate_span_dumps_dedup(spark, folder).collect()}
    assert got == want
    red = {r.payload_seq for r in ingest.redelivered_payloads(spark, folder).collect()}
    assert red == copies


@pytest.mark.parametrize("folder", data_folders())
def test_translation_until_error(spark, folder, scratch_dir):
    from tracefold.plans import ingest

    rejects = [r for r in ingest.rejected_dump_records(spark, folder).collect() if r.reason != "corrupt_payload"]
    first = min(rejects, key=lambda r: (r.payload_seq, -1 if r.position is None else r.position))
    published = sum(seq >> 20 < first.payload_seq for seq in _python_translation(folder))
    [row] = ingest.translate_until_error(spark, folder).collect()
    assert tuple(row) == (True, first.payload_seq, first.position, first.reason, published)
    dumps = spark.read.parquet(os.path.join(folder, "span_dumps.parquet"))
    with pytest.raises(ingest.TranslationStopped, match=f"payload {first.payload_seq},"):
        ingest.publish_until_error(dumps, os.path.join(scratch_dir, "strict"), strict=True)
    good = ingest.publish_until_error(dumps.where(f"payload_seq < {first.payload_seq}"), os.path.join(scratch_dir, "good"), strict=True)
    assert tuple(good.first()) == (False, None, None, None, published)


def test_only_times_that_overflow_are_rejected(spark):
    # The last nanosecond that 64 bits hold is 9223372036.854775807 s after 1970, the first as long before.
    times = [(9_223_372_036, 854_775_807), (9_223_372_036, 854_775_808), (5_000_000_000, 0), (-9_223_372_036, 0), (-9_223_372_037, 0)]
    value = codec.encode_dump([span(start=t, end=t) for t in times])
    spans, rejected = ig.translate(ig.decode_span_dumps(spark.createDataFrame([(0, None, value, RECEIVED)], schemas.SPAN_DUMPS)))
    assert {(r.arrival_seq, r.start_ns, r.end_ms) for r in spans.collect()} == {
        (0, 2**63 - 1, 9_223_372_036_854), (2, 5_000_000_000_000_000_000, 5_000_000_000_000), (3, -9_223_372_036_000_000_000, -9_223_372_036_000),
    }
    assert {(r.position, r.reason) for r in rejected.collect()} == {(1, "time_out_of_range"), (4, "time_out_of_range")}


def test_import_equals_the_sequential_model(spark):
    from test_properties import sequential_model

    from tracefold.plans.ingest import dumps_to_traces, translate_span_dumps

    # The whole job over a folder's payloads, spans taken one by one in order of arrival.
    folder = sf_folder()
    fields = ["arrival_seq", "trace_id", "span_id", "start_ns", "end_ms", "duration_ms", "operation_name", "request_count", "hostname", "app_name"]
    want = sequential_model([tuple(r) for r in translate_span_dumps(spark, folder).select(*fields).collect()])
    got = {
        (
            r.window_start_ms, tuple((e.operation_name, e.hostname, e.app_name) for e in r.shape), r.trace_id, r.trace_count, r.start_ns, r.end_ms, r.duration_ns,
            tuple((s.operation_name, s.request_count, s.hostname, s.span_id) for s in r.spans),
        )
        for r in dumps_to_traces(spark, folder).collect()
    }
    assert len(got) > 100 and got == want


# Payloads far along a topic: 2^43 is the first payload_seq whose spans have no 64-bit arrival_seq.
FAR = [2**43 - 1, 2**43, 2**43 + 1, 2**62]


def far_folder(spark, folder):
    """A dump table with the payloads FAR, each with two spans of one trace; the last payload repeats the first."""
    ids = [bytes([i]) * 8 for i in range(8)]
    values = [codec.encode_dump([span(span_id=ids[2 * i + k], attributes={**ATTRS, "method_fqn": f"m{3 - i}{k}"}) for k in range(2)]) for i in range(3)]
    rows = [(seq, None, values[i % 3], RECEIVED) for i, seq in enumerate(FAR)]
    spark.createDataFrame(rows, schemas.SPAN_DUMPS).write.parquet(os.path.join(folder, "span_dumps.parquet"))
    return folder


def test_payloads_far_along_the_topic_are_translated(spark, scratch_dir):
    from tracefold.plans import ingest

    got = [(r.arrival_seq, r.operation_name) for r in ingest.translate_span_dumps(spark, far_folder(spark, scratch_dir)).collect()]
    held = [(2**63 - 2**20, "m30"), (2**63 - 2**20 + 1, "m31")]
    assert sorted(got, key=str) == sorted(held + [(None, m) for m in ("m20", "m21", "m10", "m11", "m30", "m31")], key=str)


def test_traces_of_payloads_far_along_the_topic_keep_their_order(spark, scratch_dir):
    from tracefold.plans import ingest

    [trace] = ingest.dumps_to_traces(spark, far_folder(spark, scratch_dir)).collect()
    assert [s.operation_name for s in trace.shape] == ["m30", "m31", "m20", "m21", "m10", "m11"]
    assert [s.request_count for s in trace.spans] == [2, 2, 1, 1, 1, 1]


def test_distinct_payloads_far_along_the_topic_are_translated(spark, scratch_dir):
    from tracefold.plans import ingest

    got = ingest.translate_span_dumps_dedup(spark, far_folder(spark, scratch_dir)).collect()
    assert sorted(r.operation_name for r in got) == ["m10", "m11", "m20", "m21", "m30", "m31"]


def test_payloads_are_decoded_a_few_at_a_time():
    size = codec.PIECE_BYTES // 5 * 2
    values = [codec.encode_dump([span(attributes={**ATTRS, "text": c * size})]) for c in "abcde"] + [None, b""]
    columns = {"payload_seq": range(7), "received_at": pa.array([RECEIVED] * 7, pa.timestamp("us", tz="UTC")), "value": pa.array(values, pa.binary())}
    pieces = list(codec.decode_batches([pa.RecordBatch.from_pydict(columns)]))
    assert [p.num_rows for p in pieces] == [2, 2, 3]
    assert [(r["payload_seq"], r["status"], r["span_count"]) for p in pieces for r in p.to_pylist()] == [(i, "ok", 1) for i in range(5)] + [(5, "null", None), (6, "ok", 0)]
