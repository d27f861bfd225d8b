"""Load and capacity reports over the span topic: application trees, concurrency and latency shifts.

Each public function takes `(spark, folder)` where `folder` holds the topic
tables. SQL constants state the same results in DuckDB's dialect for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracefold.functions.columns import NANOS_PER_MS, floor_div
from tracefold.operators import spans as sp
from tracefold.operators.prefix_scan import Running, prefix_scan
from tracefold.operators.stats import content_digest
from tracefold.plans.analytics import HOUR_MS, SPAN_CONTENT_COLUMNS
from tracefold.sources import tables

# Width of the time buckets in which a host's running calls are counted: about four seconds.
CONCURRENCY_BUCKET_NS = 1 << 32


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return sp.valid_span_records(tables.read_span_records(spark, tables.table_path(folder, "span_records")))


def application_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Each application's packages, classes and methods as a tree, with the load on every node.

    An operation name belongs to itself and to each part of it that ends just
    before a dot. Calls, traces and hosts are counted for each operation first, so
    only these counts are repeated for the levels above.
    """
    valid = _valid(spark, folder).withColumn("parts", F.split("operation_name", r"\.", -1))
    calls = valid.groupBy("app_name", "operation_name", "parts").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("request_count").cast("long")).alias("requests"))
    own = F.when(F.col("path") == F.col("operation_name"), F.col("n")).otherwise(0)
    spans = _tree_nodes(calls).select("app_name", "path", "depth", F.col("n").alias("spans"), own.alias("own_spans"), "requests")
    nodes = spans.unionByName(_tree_members(valid, "trace_id", "traces"), True).unionByName(_tree_members(valid, "hostname", "hosts"), True)
    counts = ("spans", "own_spans", "requests", "traces", "hosts")
    return nodes.groupBy("app_name", "path", "depth").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts])


def _tree_nodes(operations: DataFrame) -> DataFrame:
    """Each row once for every part of its operation name, with the `path` and its `depth`."""
    paths = F.transform(F.sequence(F.lit(1), F.size("parts")), lambda i: F.array_join(F.slice("parts", F.lit(1), i), "."))
    return operations.select("*", F.posexplode(paths).alias("level", "path")).withColumn("depth", F.col("level") + 1)


def _tree_members(valid: DataFrame, member: str, count: str) -> DataFrame:
    """Distinct values of `member` on each path, in rows to be summed.

    A member's operations are sorted by their parts, so those below a path are
    adjacent. Each counts only on the levels that it does not share with the one
    before it.
    """
    before = F.lag("parts").over(Window.partitionBy("app_name", member).orderBy("parts"))
    differs = F.array_position(F.zip_with("parts", before, lambda a, b: a.eqNullSafe(b)), False)
    distinct = valid.filter(F.col(member).isNotNull()).select("app_name", "parts", member).distinct()
    first = distinct.withColumn("shared", F.coalesce(differs - 1, F.lit(0))).groupBy("app_name", "parts", "shared").agg(F.count(F.lit(1)).alias(count))
    return _tree_nodes(first).filter(F.col("level") >= F.col("shared")).select("app_name", "path", "depth", count)


def host_peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: calls, the most that ran at one moment, when that was first so, and its busy time.

    Re-delivered spans count once. Starts and ends at the same instant are summed
    first; the running count is a two-level scan over time, so a busy host is
    spread over tasks.
    """
    end_ns = F.col("end_time_ms") * F.lit(NANOS_PER_MS)
    calls = (
        _valid(spark, folder)
        .filter(F.col("hostname").isNotNull() & (F.col("start_ns") > 0) & (end_ns > F.col("start_ns")))
        .select("hostname", "start_ns", end_ns.alias("end_ns"), content_digest(SPAN_CONTENT_COLUMNS).alias("content"))
        .distinct()
    )
    edges = F.explode(F.array(
        F.struct(F.col("start_ns").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end_ns").alias("at"), F.lit(-1).alias("step"))
    ))
    steps = calls.select("hostname", edges.alias("edge")).groupBy("hostname", "edge.at").agg(
        F.sum("edge.step").alias("step"), F.count(F.when(F.col("edge.step") > 0, 1)).alias("started")
    )
    running = prefix_scan(steps, ["hostname"], "at", [Running("running", "sum", "step")], CONCURRENCY_BUCKET_NS)
    # Busy time is the sum of the instants at which a host falls idle less those at which it wakes.
    before, at = F.col("running") - F.col("step"), F.col("at").cast("decimal(20,0)")
    turn = F.when((F.col("running") == 0) & (before > 0), at).when((F.col("running") > 0) & (before == 0), -at)
    return (
        running.groupBy("hostname")
        .agg(
            F.sum("started").alias("spans"),
            F.max(F.struct("running", (-F.col("at")).alias("earliest"))).alias("top"),
            F.sum(turn).cast("long").alias("busy_ns"),
        )
        .select("hostname", "spans", F.col("top.running").alias("peak"), (-F.col("top.earliest")).alias("peak_start_ns"), "busy_ns")
    )


def operation_latency_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Per operation and hour: how far its durations moved from the hour before.

    shift is the greatest distance between the two hours' cumulative shares (the
    Kolmogorov-Smirnov statistic). It is read off counts per duration, so no
    task holds all spans of an operation.
    """
    hour = floor_div("start_ns", HOUR_MS * NANOS_PER_MS)
    counts = _valid(spark, folder).groupBy("operation_name", hour.alias("hour"), "duration_ms").agg(F.count(F.lit(1)).alias("n"))
    # Each hour's counts stand once for itself and once as the past of the next one.
    sides = F.explode(F.array(
        F.struct(F.col("hour"), F.col("n").alias("now"), F.lit(0).cast("long").alias("past")),
        F.struct((F.col("hour") + 1).alias("hour"), F.lit(0).cast("long").alias("now"), F.col("n").alias("past")),
    ))
    both = counts.select("operation_name", "duration_ms", sides.alias("side")).groupBy("operation_name", "side.hour", "duration_ms").agg(
        F.sum("side.now").alias("now"), F.sum("side.past").alias("past")
    )
    whole = Window.partitionBy("operation_name", "hour")
    upto = whole.orderBy("duration_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = both.select(
        "operation_name", "hour", "duration_ms",
        *[F.sum(c).over(w).alias(f"{c}_{name}") for c in ("now", "past") for name, w in (("upto", upto), ("all", whole))],
    ).filter("now_all > 0 AND past_all > 0")
    median = lambda c: F.min(F.when(F.col(f"{c}_upto") * 2 >= F.col(f"{c}_all"), F.col("duration_ms")))
    return ranked.groupBy("operation_name", (F.col("hour") * HOUR_MS).alias("hour_start_ms")).agg(
        F.max("now_all").alias("spans"),
        F.max("past_all").alias("previous_spans"),
        median("now").alias("median_ms"),
        median("past").alias("previous_median_ms"),
        F.max(F.abs(F.col("now_upto") / F.col("now_all") - F.col("past_upto") / F.col("past_all"))).alias("shift"),
    )


# ---------------------------------------------------------------- DuckDB statements of the same results

_VALID_SQL = """
WITH valid AS (
  SELECT *, start_time.seconds * 1000000000 + start_time.nano_adjust AS start_ns
  FROM span_records
  WHERE trace_id IS NOT NULL AND start_time IS NOT NULL AND operation_name IS NOT NULL
    AND start_time.seconds * 1000000000 + start_time.nano_adjust >= 0
)"""

APPLICATION_STRUCTURE_SQL = _VALID_SQL + """,
ends AS (
  SELECT *, unnest(list_append(list_filter(range(1, length(operation_name) + 1), lambda i: operation_name[i] = '.'), length(operation_name) + 1)) AS stop
  FROM valid
),
nodes AS (SELECT *, left(operation_name, stop - 1) AS path FROM ends)
SELECT app_name, path, (length(path) - length(replace(path, '.', '')) + 1)::INTEGER AS depth, count(*) AS spans,
       count(*) FILTER (path = operation_name) AS own_spans, sum(request_count)::BIGINT AS requests,
       count(DISTINCT trace_id) AS traces, count(DISTINCT hostname) AS hosts
FROM nodes GROUP BY app_name, path
"""

HOST_PEAK_CONCURRENCY_SQL = _VALID_SQL + """,
calls AS (
  SELECT DISTINCT trace_id, span_id, start_ns, end_time_ms, duration_ms, operation_name, request_count, hostname, app_name
  FROM valid WHERE hostname IS NOT NULL AND start_ns > 0 AND end_time_ms * 1000000 > start_ns
),
edges AS (
  SELECT hostname, start_ns AS t, 1 AS step FROM calls UNION ALL SELECT hostname, end_time_ms * 1000000, -1 FROM calls
),
steps AS (SELECT hostname, t, sum(step) AS step, count(*) FILTER (step > 0) AS started FROM edges GROUP BY hostname, t),
running AS (
  SELECT hostname, t, started, sum(step) OVER (PARTITION BY hostname ORDER BY t) AS n, lead(t) OVER (PARTITION BY hostname ORDER BY t) AS until
  FROM steps
),
peaks AS (SELECT *, max(n) OVER (PARTITION BY hostname) AS peak FROM running)
SELECT hostname, sum(started)::BIGINT AS spans, max(peak)::BIGINT AS peak, min(t) FILTER (n = peak) AS peak_start_ns,
       (sum(until - t) FILTER (n > 0))::BIGINT AS busy_ns
FROM peaks GROUP BY hostname
"""

OPERATION_LATENCY_SHIFT_SQL = _VALID_SQL + """,
hourly AS (SELECT operation_name, start_ns // 3600000000000 AS hour, duration_ms FROM valid),
totals AS (
  SELECT operation_name, hour, count(*) AS n, quantile_disc(duration_ms, 0.5) AS median_ms FROM hourly GROUP BY operation_name, hour
),
pairs AS (
  SELECT a.operation_name, a.hour, a.n, b.n AS m, a.median_ms, b.median_ms AS previous_median_ms
  FROM totals a JOIN totals b ON a.operation_name = b.operation_name AND a.hour = b.hour + 1
),
points AS (
  SELECT p.operation_name, p.hour, h.duration_ms, count(*) FILTER (h.hour = p.hour) / any_value(p.n) AS now, count(*) FILTER (h.hour < p.hour) / any_value(p.m) AS past
  FROM pairs p JOIN hourly h ON h.operation_name = p.operation_name AND h.hour IN (p.hour, p.hour - 1)
  GROUP BY p.operation_name, p.hour, h.duration_ms
),
gaps AS (
  SELECT operation_name, hour, abs(sum(now - past) OVER (PARTITION BY operation_name, hour ORDER BY duration_ms)) AS gap FROM points
)
SELECT p.operation_name, p.hour * 3600000 AS hour_start_ms, p.n AS spans, p.m AS previous_spans, p.median_ms, p.previous_median_ms, max(g.gap) AS shift
FROM pairs p JOIN gaps g ON p.operation_name = g.operation_name AND p.hour = g.hour
GROUP BY ALL
"""
