"""Operational analytics over the span topic and the reconstructed traces.

Each public function takes `(spark, folder)` where `folder` holds the topic
tables and returns the job's result as a DataFrame. SQL constants state the
exact ones in DuckDB's dialect for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.functions import sketches
from tracefold.functions.columns import NANOS_PER_MS, ZERO_TRACE_ID, floor_div, is_zero_trace, ns_to_ms, timestamp_to_ms
from tracefold.operators import spans as sp
from tracefold.operators import stats as st
from tracefold.operators.ranking import top_k, top_k_per_group
from tracefold.plans import reconstruction as rc
from tracefold.sources import tables

HOUR_MS = 3_600_000
MINUTE_MS = 60_000

# Columns that make two span records copies of one another (all but offset and publish time).
SPAN_CONTENT_COLUMNS = [
    "trace_id",
    "span_id",
    "start_time",
    "end_time_ms",
    "duration_ms",
    "operation_name",
    "request_count",
    "hostname",
    "app_name",
]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_span_records(spark, tables.table_path(folder, "span_records"))


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid span records with start_ns."""
    return sp.valid_span_records(_records(spark, folder))


def _start_hour(start_ns: str = "start_ns") -> F.Column:
    """The UTC hour of a start, whatever the session's time zone."""
    return F.timestamp_seconds(floor_div(start_ns, 3600 * 10**9) * 3600)


# ---------------------------------------------------------------- per-span aggregates


def orphan_span_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per application: spans, spans with the all-zero trace id, null trace ids and the orphan share."""
    return (
        _records(spark, folder)
        .groupBy("app_name")
        .agg(
            F.count(F.lit(1)).alias("spans"),
            F.count(F.when(is_zero_trace("trace_id"), 1)).alias("orphans"),
            F.count(F.when(F.col("trace_id").isNull(), 1)).alias("null_trace"),
        )
        .withColumn("orphan_share", F.col("orphans") / F.col("spans"))
    )


def distinct_traces_per_app(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct traces and spans per application and hour of start."""
    return (
        _valid(spark, folder)
        .groupBy("app_name", _start_hour().alias("hour_start"))
        .agg(F.count_distinct("trace_id").alias("traces"), F.count(F.lit(1)).alias("spans"))
    )


def approx_distinct_traces_per_app(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ distinct trace counts per application and hour (1% standard error)."""
    return (
        _valid(spark, folder)
        .groupBy("app_name", _start_hour().alias("hour_start"))
        .agg(F.approx_count_distinct("trace_id", 0.01).alias("approx_traces"), F.count(F.lit(1)).alias("spans"))
    )


def operation_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per operation: spans, requests, distinct traces and hosts, min/max/mean duration."""
    return (
        _valid(spark, folder)
        .groupBy("operation_name")
        .agg(
            F.count(F.lit(1)).alias("spans"),
            F.sum(F.col("request_count").cast("long")).alias("requests"),
            F.count_distinct("trace_id").alias("traces"),
            F.count_distinct("hostname").alias("hosts"),
            F.min("duration_ms").alias("min_ms"),
            F.max("duration_ms").alias("max_ms"),
            F.avg("duration_ms").alias("avg_ms"),
        )
    )


def operation_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 of duration per operation (rank error well under 1%)."""
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], 10_000)
    return (
        _valid(spark, folder)
        .groupBy("operation_name")
        .agg(F.count(F.lit(1)).alias("spans"), q.alias("_q"))
        .select("operation_name", "spans", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])])
    )


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p99/p99.9 of publish delay after span end, per application."""
    delay = timestamp_to_ms("published_at") - F.col("end_time_ms")
    q = F.percentile_approx(delay, [0.5, 0.99, 0.999], 100_000)
    return (
        _records(spark, folder)
        .filter(F.col("app_name").isNotNull())
        .groupBy("app_name")
        .agg(F.count(F.lit(1)).alias("spans"), q.alias("_q"))
        .select("app_name", "spans", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50_ms", "p99_ms", "p999_ms"])])
    )


def clock_skew_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts with spans that end before they start: spans, skewed spans and the largest skew."""
    skew = ns_to_ms("start_ns") - F.col("end_time_ms")
    return (
        _valid(spark, folder)
        .filter(F.col("hostname").isNotNull())
        .groupBy("hostname")
        .agg(
            F.count(F.lit(1)).alias("spans"),
            F.count(F.when(skew > 0, 1)).alias("skewed"),
            F.max(skew).alias("max_skew_ms"),
        )
        .filter(F.col("skewed") > 0)
    )


def host_window_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per 4-second window and host: spans, requests, distinct operations and traces."""
    return (
        rc.windowed_spans(_records(spark, folder))
        .groupBy("window_start_ms", "hostname")
        .agg(
            F.count(F.lit(1)).alias("spans"),
            F.sum("request_count").alias("requests"),
            F.count_distinct("operation_name").alias("operations"),
            F.count_distinct("trace_id").alias("traces"),
        )
    )


def operation_rate_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Spans and requests per operation in 60-second windows sliding every 10 seconds."""
    step = floor_div(ns_to_ms("start_ns"), 10_000) * F.lit(10_000)
    steps = _valid(spark, folder).groupBy(step.alias("step_ms"), "operation_name").agg(
        F.count(F.lit(1)).alias("spans"), F.sum(F.col("request_count").cast("long")).alias("requests")
    )
    # A step of 10 seconds lies in six windows, so only its totals are repeated.
    windows = steps.withColumn("window_start_ms", F.explode(st.sliding_window_starts(F.col("step_ms"), 60_000, 10_000)))
    return windows.groupBy("window_start_ms", "operation_name").agg(F.sum("spans").alias("spans"), F.sum("requests").alias("requests"))


def trace_sample(spark: SparkSession, folder: str, share_per_mille: int = 100) -> DataFrame:
    """A stable sample of whole traces: a trace is kept by a hash of its id alone (10% by default)."""
    keep = F.pmod(F.xxhash64("trace_id"), F.lit(1000)) < F.lit(share_per_mille)
    return _valid(spark, folder).filter(keep).select("record_offset", "trace_id", "span_id", "operation_name")


def approx_top_operations(spark: SparkSession, folder: str, capacity: int = 2000, top: int = 20) -> DataFrame:
    """Heavy hitters: operations holding more than 1/20 of the valid spans, by Misra-Gries summaries.

    Each task keeps at most `capacity` counters; summed summaries undercount
    by at most N / (capacity + 1), so with the default every operation above
    N/20 is listed and every count is within N/1000.
    """
    valid = _valid(spark, folder).select("operation_name")
    summary = valid.mapInArrow(sketches.misra_gries_batches("operation_name", capacity), "value string, count long")
    approx = summary.groupBy(F.col("value").alias("operation_name")).agg(F.sum("count").alias("approx_spans"))
    n = valid.count()
    heavy = approx.filter(F.col("approx_spans") > F.lit(n / 20 - n / (capacity + 1)))
    return heavy.orderBy(F.desc("approx_spans"), "operation_name").limit(top).select("operation_name", "approx_spans")


def duration_outliers(spark: SparkSession, folder: str, min_spans: int = 20, threshold: int = 5) -> DataFrame:
    """Spans slower than their operation's median + threshold * max(MAD, 1), exact robust statistics."""
    valid = _valid(spark, folder)
    baseline = st.robust_baseline(valid.select("operation_name", "duration_ms"), "operation_name", "duration_ms")
    baseline = baseline.filter(F.col("n") >= min_spans)
    return (
        valid.join(baseline, "operation_name")
        .filter(F.col("duration_ms") > F.col("median") + F.lit(threshold) * F.greatest(F.col("mad"), F.lit(1)))
        .select(
            "record_offset",
            "operation_name",
            "duration_ms",
            F.col("median").alias("median_ms"),
            F.col("mad").alias("mad_ms"),
        )
    )


def span_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Span records repeating an earlier record (all columns but offset and publish time)."""
    rep = st.repeated_records(_records(spark, folder), "record_offset", SPAN_CONTENT_COLUMNS)
    return rep.select("record_offset", F.col("original").alias("original_offset"), "copy_number")


def span_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of data-quality counts over the span topic."""
    records = _records(spark, folder)
    staged = sp.with_reject_reason(records)
    valid = staged.filter(F.col("reason").isNull())
    base = staged.agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_span_count"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.count(
            F.when(F.col("reason").isNull() & (F.col("end_time_ms") * F.lit(NANOS_PER_MS) < F.col("start_ns")), 1)
        ).alias("end_before_start"),
        F.count(
            F.when(
                F.col("reason").isNull() & (F.col("duration_ms") != F.col("end_time_ms") - ns_to_ms("start_ns")), 1
            )
        ).alias("duration_mismatch"),
        F.count(F.when(is_zero_trace("trace_id"), 1)).alias("zero_trace"),
    )
    late = sp.flag_late(sp.assign_windows(sp.records_to_spans(valid.drop("reason")))).agg(F.count_if("late").alias("late"))
    redelivered = st.repeated_records(records, "record_offset", SPAN_CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("redelivered")
    )
    metrics = [
        "records", "valid_span_count", "rejected", "late", "redelivered", "end_before_start", "duration_mismatch", "zero_trace",
    ]
    base_cols = [c for c in metrics if c not in ("late", "redelivered")]
    long_form = (
        base.select(F.explode(F.map_from_arrays(F.array(*[F.lit(c) for c in base_cols]), F.array(*base_cols))).alias("metric", "value"))
        .unionByName(late.select(F.lit("late").alias("metric"), F.col("late").alias("value")))
        .unionByName(redelivered.select(F.lit("redelivered").alias("metric"), F.col("redelivered").alias("value")))
    )
    return long_form.groupBy().pivot("metric", metrics).agg(F.first("value")).select(*metrics)


def trace_sessions(spark: SparkSession, folder: str, gap_ns: int = 2_000_000_000) -> DataFrame:
    """Activity sessions per trace id: a new one starts after a gap of more than 2 s."""
    tables.shared_folder(spark)
    valid = _valid(spark, folder).select("trace_id", "start_ns", "end_time_ms", "operation_name")
    opened = st.sessions(valid, "trace_id", "start_ns", F.col("end_time_ms") * F.lit(NANOS_PER_MS), gap_ns)
    return opened.groupBy("trace_id", "session_start_ns").agg(
        F.max("end_time_ms").alias("session_end_ms"),
        F.count(F.lit(1)).alias("spans"),
        F.count_distinct("operation_name").alias("operations"),
    )


def span_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid span records into a table partitioned by event hour and read it back.

    Invalid records go to a quarantine table. Writing again with overwrite
    replaces the table with the same rows.
    """
    valid, rejected = sp.split_span_records(_records(spark, folder))
    rows = valid.select(
        "record_offset",
        "trace_id",
        "span_id",
        "start_ns",
        "end_time_ms",
        "duration_ms",
        "operation_name",
        "request_count",
        "hostname",
        "app_name",
        _start_hour().alias("event_hour"),
    )
    out = tables.run_folder(spark, "span_table_load")
    rows.hint("rebalance", F.col("event_hour")).write.partitionBy("event_hour").parquet(f"{out}/spans")
    tables.write_table(rejected, f"{out}/rejected")
    return spark.read.schema(rows.schema).parquet(f"{out}/spans").select(*rows.columns)


# ---------------------------------------------------------------- over assembled and reduced traces


def _traces(spark: SparkSession, folder: str) -> DataFrame:
    return rc.traces_of(spark, folder)


def trace_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many traces have each number of merged spans, and their total requests."""
    return _traces(spark, folder).groupBy("span_count").agg(
        F.count(F.lit(1)).alias("traces"), F.sum("requests").alias("requests")
    )


def largest_trace_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per window, the trace with the most merged spans (ties: earliest first arrival)."""
    best = F.max_by(F.struct("trace_id", "span_count", "first_seq"), F.struct("span_count", -F.col("first_seq")))
    return (
        _traces(spark, folder)
        .groupBy("window_start_ms")
        .agg(best.alias("_b"))
        .select("window_start_ms", "_b.trace_id", "_b.span_count", "_b.first_seq")
    )


def split_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Traces cut into pieces by the fixed windows (the all-zero id is ignored)."""
    return (
        _traces(spark, folder)
        .filter(~is_zero_trace("trace_id"))
        .groupBy("trace_id")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.min("window_start_ms").alias("first_window_ms"),
            F.max("window_start_ms").alias("last_window_ms"),
            F.sum("span_count").alias("pieces_spans"),
        )
        .filter(F.col("windows") >= 2)
    )


def top_slowest_traces(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k assembled traces with the largest extent (end - start in ns)."""
    traces = _traces(spark, folder).withColumn("extent_ns", F.col("end_ms") * F.lit(NANOS_PER_MS) - F.col("start_ns"))
    ranked = top_k(traces, [F.desc("extent_ns"), F.asc("window_start_ms"), F.asc("trace_id")], k)
    return ranked.select("rank", "window_start_ms", "trace_id", "extent_ns", "span_count")


def trace_extent_quantiles_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p95/p99 of trace extent per minute of window start."""
    extent = F.col("end_ms") * F.lit(NANOS_PER_MS) - F.col("start_ns")
    q = F.percentile_approx(extent, [0.5, 0.95, 0.99], 10_000)
    return (
        _traces(spark, folder)
        .groupBy((floor_div("window_start_ms", MINUTE_MS) * F.lit(MINUTE_MS)).alias("minute_start_ms"))
        .agg(F.count(F.lit(1)).alias("traces"), q.alias("_q"))
        .select("minute_start_ms", "traces", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50_ns", "p95_ns", "p99_ns"])])
    )


def operation_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of operations that run in the same (window, trace), with how many traces hold both.

    Traces are first folded by their set of operations, so the pairs of one
    set are listed once with its trace count rather than once per trace.
    """
    merged = rc.merged_spans_of(spark, folder).filter(~is_zero_trace("trace_id"))
    sets = merged.groupBy("window_start_ms", "trace_id").agg(F.array_sort(F.collect_set("operation_name")).alias("ops"))
    per_set = sets.groupBy("ops").agg(F.count(F.lit(1)).alias("n")).filter(F.size("ops") >= 2)
    firsts = per_set.select("n", "ops", F.posexplode("ops").alias("i", "op_a"))
    pairs = firsts.select("n", "op_a", F.explode(F.slice("ops", F.col("i") + 2, F.size("ops"))).alias("op_b"))
    return pairs.groupBy("op_a", "op_b").agg(F.sum("n").alias("traces"))


def app_dependency_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Service dependency map: how often one application's call is followed by another's.

    Spans carry no parent id, so consecutive entries of a trace's call shape
    (first-arrival order) stand in for caller and callee. One row per ordered
    pair of different applications (nulls are their own value): the number of
    such steps and of traces holding at least one. The all-zero trace id, which
    joins unrelated spans, is ignored.
    """
    traces = _traces(spark, folder).filter(~is_zero_trace("trace_id"))
    apps = traces.select("window_start_ms", "trace_id", F.col("shape.app_name").alias("apps")).filter(F.size("apps") >= 2)
    steps = apps.select(
        "window_start_ms",
        "trace_id",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("apps") - 1),
                lambda i: F.struct(F.element_at("apps", i).alias("caller"), F.element_at("apps", i + 1).alias("callee")),
            )
        ).alias("e"),
    ).filter(~F.col("e.caller").eqNullSafe(F.col("e.callee")))
    per_trace = steps.groupBy("window_start_ms", "trace_id", "e.caller", "e.callee").agg(F.count(F.lit(1)).alias("n"))
    return per_trace.groupBy("caller", "callee").agg(F.sum("n").alias("steps"), F.count(F.lit(1)).alias("traces"))


def shape_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per call shape: how many traces and how long they take (approximate p50/p95/p99 of extent).

    A regression in one request pattern shows up here even when the overall
    latency distribution hides it.
    """
    extent = F.col("end_ms") * F.lit(NANOS_PER_MS) - F.col("start_ns")
    q = F.percentile_approx(extent, [0.5, 0.95, 0.99], 10_000)
    return (
        _traces(spark, folder)
        .groupBy("shape")
        .agg(
            F.count(F.lit(1)).alias("traces"),
            q.alias("_q"),
            F.min("window_start_ms").alias("first_window_ms"),
            F.max("window_start_ms").alias("last_window_ms"),
        )
        .select(
            "shape",
            "traces",
            *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50_ns", "p95_ns", "p99_ns"])],
            "first_window_ms",
            "last_window_ms",
        )
    )


def _reduced(spark: SparkSession, folder: str) -> DataFrame:
    return rc.reduced_traces_of(spark, folder)


def shape_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct call shape: windows, traces, first and last window, length."""
    return _reduced(spark, folder).groupBy("shape").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("trace_count").alias("traces"),
        F.min("window_start_ms").alias("first_window_ms"),
        F.max("window_start_ms").alias("last_window_ms"),
        F.first(F.size("shape")).cast("int").alias("span_positions"),
    )


def _hourly_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _reduced(spark, folder)
        .withColumn("hour_start_ms", floor_div("window_start_ms", HOUR_MS) * F.lit(HOUR_MS))
        .groupBy("hour_start_ms", "shape")
        .agg(F.sum("trace_count").alias("traces"), F.min("window_start_ms").alias("first_window_ms"))
    )


def shape_novelty(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the call shapes never seen in an earlier hour, with their traces that hour."""
    first = _hourly_shapes(spark, folder).groupBy("shape").agg(
        F.min_by(F.struct("hour_start_ms", "traces"), "hour_start_ms").alias("_f")
    )
    return first.select("_f.hour_start_ms", "shape", "_f.traces")


def top_shapes_per_hour(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent call shapes of each hour."""
    hourly = _hourly_shapes(spark, folder).withColumn(
        "_json", F.to_json("shape", {"ignoreNullFields": "false"})
    )
    order = [F.desc("traces"), F.asc("first_window_ms"), F.asc(F.size("shape")), F.asc("_json")]
    ranked = top_k_per_group(hourly, ["hour_start_ms"], order, k, salt=F.col("_json"))
    return ranked.select("hour_start_ms", "rank", "shape", "traces")


# ---------------------------------------------------------------- DuckDB statements of the same results

_VALID = """
valid AS (
  SELECT *, start_time.seconds * 1000000000 + start_time.nano_adjust AS start_ns
  FROM span_records
  WHERE trace_id IS NOT NULL AND start_time IS NOT NULL AND operation_name IS NOT NULL
    AND start_time.seconds * 1000000000 + start_time.nano_adjust >= 0
)
"""

ORPHAN_SPAN_SHARE_SQL = f"""
SELECT app_name, count(*) AS spans,
       count(*) FILTER (WHERE trace_id = '{ZERO_TRACE_ID}') AS orphans,
       count(*) FILTER (WHERE trace_id IS NULL) AS null_trace,
       count(*) FILTER (WHERE trace_id = '{ZERO_TRACE_ID}') / count(*) AS orphan_share
FROM span_records GROUP BY app_name
"""

DISTINCT_TRACES_PER_APP_SQL = "WITH " + _VALID + """
SELECT app_name, date_trunc('hour', make_timestamp(start_ns // 1000)) AS hour_start,
       count(DISTINCT trace_id) AS traces, count(*) AS spans
FROM valid GROUP BY 1, 2
"""

OPERATION_LATENCY_STATS_SQL = "WITH " + _VALID + """
SELECT operation_name, count(*) AS spans, sum(request_count)::BIGINT AS requests,
       count(DISTINCT trace_id) AS traces, count(DISTINCT hostname) AS hosts,
       min(duration_ms) AS min_ms, max(duration_ms) AS max_ms, avg(duration_ms) AS avg_ms
FROM valid GROUP BY operation_name
"""

CLOCK_SKEW_HOSTS_SQL = "WITH " + _VALID + """
SELECT hostname, count(*) AS spans,
       count(*) FILTER (WHERE start_ns // 1000000 - end_time_ms > 0) AS skewed,
       max(start_ns // 1000000 - end_time_ms) AS max_skew_ms
FROM valid WHERE hostname IS NOT NULL GROUP BY hostname
HAVING count(*) FILTER (WHERE start_ns // 1000000 - end_time_ms > 0) > 0
"""

HOST_WINDOW_LOAD_SQL = "WITH " + _VALID + """
SELECT (start_ns // 1000000) // 4000 * 4000 AS window_start_ms, hostname, count(*) AS spans,
       sum(request_count)::BIGINT AS requests, count(DISTINCT operation_name) AS operations,
       count(DISTINCT trace_id) AS traces
FROM valid GROUP BY 1, 2
"""

OPERATION_RATE_SLIDING_SQL = "WITH " + _VALID + """, w AS (
  SELECT operation_name, request_count, (start_ns // 1000000) // 10000 * 10000 - 10000 * j AS window_start_ms
  FROM valid, range(6) t(j)
)
SELECT window_start_ms, operation_name, count(*) AS spans, sum(request_count)::BIGINT AS requests
FROM w GROUP BY 1, 2
"""

DURATION_OUTLIERS_SQL = "WITH " + _VALID + """,
ranked AS (
  SELECT operation_name, duration_ms, record_offset,
         row_number() OVER (PARTITION BY operation_name ORDER BY duration_ms) AS r,
         count(*) OVER (PARTITION BY operation_name) AS n
  FROM valid
), med AS (
  SELECT operation_name, any_value(n) AS n, min(duration_ms) FILTER (WHERE r = (n + 1) // 2) AS median
  FROM ranked GROUP BY operation_name
), dev AS (
  SELECT v.operation_name, abs(v.duration_ms - m.median) AS d,
         row_number() OVER (PARTITION BY v.operation_name ORDER BY abs(v.duration_ms - m.median)) AS r, m.n
  FROM valid v JOIN med m USING (operation_name)
), mad AS (
  SELECT operation_name, min(d) FILTER (WHERE r = (n + 1) // 2) AS mad FROM dev GROUP BY operation_name
)
SELECT v.record_offset, v.operation_name, v.duration_ms, m.median AS median_ms, d.mad AS mad_ms
FROM valid v JOIN med m USING (operation_name) JOIN mad d USING (operation_name)
WHERE m.n >= 20 AND v.duration_ms > m.median + 5 * greatest(d.mad, 1)
"""

SPAN_REDELIVERIES_SQL = """
WITH g AS (
  SELECT record_offset,
         min(record_offset) OVER (PARTITION BY trace_id, span_id, start_time, end_time_ms, duration_ms,
                                  operation_name, request_count, hostname, app_name) AS original_offset,
         row_number() OVER (PARTITION BY trace_id, span_id, start_time, end_time_ms, duration_ms,
                            operation_name, request_count, hostname, app_name ORDER BY record_offset) - 1 AS copy_number
  FROM span_records
)
SELECT record_offset, original_offset, copy_number::INTEGER AS copy_number FROM g WHERE copy_number > 0
"""

TRACE_SESSIONS_SQL = "WITH " + _VALID + """,
prev AS (
  SELECT trace_id, start_ns, end_time_ms, operation_name,
         max(end_time_ms * 1000000) OVER (PARTITION BY trace_id ORDER BY start_ns
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM valid
), flagged AS (
  SELECT *, max(CASE WHEN prev_end IS NULL OR start_ns > prev_end + 2000000000 THEN start_ns END)
             OVER (PARTITION BY trace_id ORDER BY start_ns RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start_ns
  FROM prev
)
SELECT trace_id, session_start_ns, max(end_time_ms) AS session_end_ms, count(*) AS spans,
       count(DISTINCT operation_name) AS operations
FROM flagged GROUP BY 1, 2
"""

SPAN_TABLE_LOAD_SQL = "WITH " + _VALID + """
SELECT record_offset, trace_id, span_id, start_ns, end_time_ms, duration_ms, operation_name, request_count,
       hostname, app_name, date_trunc('hour', make_timestamp(start_ns // 1000)) AS event_hour
FROM valid
"""

_TRACES = "WITH " + rc._VALID_SPANS_SQL + "," + rc._MERGE_SQL.format(source="accepted") + "," + rc._TRACE_SQL

TRACE_SIZE_HISTOGRAM_SQL = _TRACES + """,
req AS (SELECT window_start_ms, trace_id, sum(request_count) AS requests FROM merged GROUP BY 1, 2)
SELECT t.span_count, count(*) AS traces, sum(r.requests)::BIGINT AS requests
FROM traces t JOIN req r USING (window_start_ms, trace_id) GROUP BY t.span_count
"""

LARGEST_TRACE_PER_WINDOW_SQL = _TRACES + """
SELECT window_start_ms, arg_max(trace_id, (span_count, -first_seq)) AS trace_id,
       max(span_count) AS span_count, arg_max(first_seq, (span_count, -first_seq)) AS first_seq
FROM traces GROUP BY window_start_ms
"""

SPLIT_TRACES_SQL = _TRACES + f"""
SELECT trace_id, count(*) AS windows, min(window_start_ms) AS first_window_ms, max(window_start_ms) AS last_window_ms,
       sum(span_count)::BIGINT AS pieces_spans
FROM traces WHERE trace_id <> '{ZERO_TRACE_ID}' GROUP BY trace_id HAVING count(*) >= 2
"""

TOP_SLOWEST_TRACES_SQL = _TRACES + """
SELECT row_number() OVER (ORDER BY end_ms * 1000000 - start_ns DESC, window_start_ms, trace_id)::INTEGER AS rank,
       window_start_ms, trace_id, end_ms * 1000000 - start_ns AS extent_ns, span_count
FROM traces ORDER BY rank LIMIT 100
"""

OPERATION_COOCCURRENCE_SQL = _TRACES.replace("WITH ", "WITH ", 1) + f""",
ops AS (SELECT DISTINCT window_start_ms, trace_id, operation_name FROM merged WHERE trace_id <> '{ZERO_TRACE_ID}')
SELECT a.operation_name AS op_a, b.operation_name AS op_b, count(*) AS traces
FROM ops a JOIN ops b ON a.window_start_ms = b.window_start_ms AND a.trace_id = b.trace_id
 AND a.operation_name < b.operation_name
GROUP BY 1, 2
"""

_REDUCED = _TRACES + ", reduced AS (" + rc._REDUCE_SQL + ")"

SHAPE_CATALOG_SQL = _REDUCED + """
SELECT shape, count(*) AS windows, sum(trace_count)::BIGINT AS traces, min(window_start_ms) AS first_window_ms,
       max(window_start_ms) AS last_window_ms, len(shape)::INTEGER AS span_positions
FROM reduced GROUP BY shape
"""

SHAPE_NOVELTY_SQL = _REDUCED + """,
hourly AS (
  SELECT window_start_ms // 3600000 * 3600000 AS hour_start_ms, shape, sum(trace_count)::BIGINT AS traces
  FROM reduced GROUP BY 1, 2
)
SELECT hour_start_ms, shape, traces FROM hourly h
WHERE hour_start_ms = (SELECT min(hour_start_ms) FROM hourly h2 WHERE h2.shape = h.shape)
"""

APP_DEPENDENCY_EDGES_SQL = _TRACES + f""",
apps AS (
  SELECT window_start_ms, trace_id, list_transform(shape, lambda e: e.app_name) AS a
  FROM traces WHERE trace_id <> '{ZERO_TRACE_ID}' AND len(shape) >= 2
),
steps AS (
  SELECT window_start_ms, trace_id, a[i] AS caller, a[i + 1] AS callee
  FROM apps, range(1, len(a)) t(i)
  WHERE a[i] IS DISTINCT FROM a[i + 1]
)
SELECT caller, callee, count(*) AS steps, count(DISTINCT (window_start_ms, trace_id)) AS traces
FROM steps GROUP BY caller, callee
"""

SPAN_QUALITY_SUMMARY_SQL = f"""
WITH {_VALID.strip()}
SELECT
  (SELECT count(*) FROM span_records) AS records,
  (SELECT count(*) FROM valid) AS valid_span_count,
  (SELECT count(*) FROM span_records) - (SELECT count(*) FROM valid) AS rejected,
  (SELECT count(*) FROM ({rc.LATE_SPANS_SQL})) AS late,
  (SELECT count(*) FROM ({SPAN_REDELIVERIES_SQL})) AS redelivered,
  (SELECT count(*) FROM valid WHERE end_time_ms * 1000000 < start_ns) AS end_before_start,
  (SELECT count(*) FROM valid WHERE duration_ms <> end_time_ms - start_ns // 1000000) AS duration_mismatch,
  (SELECT count(*) FROM span_records WHERE trace_id = '{ZERO_TRACE_ID}') AS zero_trace
"""
