"""Running (prefix) aggregates over an ordered column, split so no task holds a whole group.

A plain `Window.partitionBy(keys).orderBy(seq)` sorts every group in one task,
and a global running maximum (no partition key) runs in a single task. Both
break when one key holds a large share of the rows. This operator computes the
same result in levels:

1. Cut the order column into buckets of `bucket_width` consecutive values and
   aggregate each `(keys, bucket)` (map-side partial aggregation applies).
2. Take the running aggregate *over buckets* on that small table, shifted by
   one, to get the value carried into each bucket. A task takes one row for each
   bucket of a key: a million for 10^12 rows in buckets of a million.
3. Join it back and finish with a window partitioned by `(keys, bucket)`: each
   window partition holds at most `bucket_width` rows when the order column is
   unique.

The operators used (min, max, sum, count) are associative, so the result is
exactly that of the one-level window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions.columns import col, floor_div

DEFAULT_BUCKET_WIDTH = 1 << 20


@dataclass(frozen=True)
class Running:
    """One running aggregate: `name = op(value)` over rows with order <= the current row."""

    name: str
    op: str  # "min", "max" or "sum"
    value: Column | str


_AGG = {"min": F.min, "max": F.max, "sum": F.sum}
_COMBINE = {"min": F.least, "max": F.greatest}


def _combine(op: str, carried: Column, current: Column) -> Column:
    if op == "sum":
        return F.when(carried.isNull(), current).when(current.isNull(), carried).otherwise(carried + current)
    # least/greatest skip nulls, so an empty carried value leaves the current one.
    return _COMBINE[op](carried, current)


MIN_SPREAD_WIDTH = 1 << 12
MAX_SPREAD_WIDTH = 1 << 22


def spread_width(df: DataFrame, order: str) -> int:
    """A bucket width that gives every core a few buckets of a global (keyless) scan.

    Reads the order column's range once. The width stays between 2^12 and 2^22
    values, so tasks never sort more than ~4M rows (for a unique order column)
    and the bucket table stays small.
    """
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    if lo is None:
        return MIN_SPREAD_WIDTH
    cores = df.sparkSession.sparkContext.defaultParallelism
    width = (hi - lo + 1) // max(4 * cores, 1) + 1
    return int(min(max(width, MIN_SPREAD_WIDTH), MAX_SPREAD_WIDTH))


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    aggregates: Sequence[Running],
    bucket_width: int | None = DEFAULT_BUCKET_WIDTH,
    frame: str = "rows",
) -> DataFrame:
    """Add one column per `Running` holding its value over the rows before this one.

    `frame` picks which rows count: "rows" takes rows up to and including this
    one by position (use it with a unique order column), "peers" takes rows
    whose order value is <= this row's, and "before" rows whose order value is
    strictly smaller (null when there are none). `keys` must not be null. With a
    non-unique order column (a time, say) a bucket holds the rows of a span of
    `bucket_width` order values, so pick the width by the key's rate.
    """
    keys = list(keys)
    if bucket_width is None:
        bucket_width = spread_width(df, order)
    bucket = "_scan_bucket"
    staged = df.withColumn(bucket, floor_div(order, bucket_width))
    for a in aggregates:
        staged = staged.withColumn(f"_scan_v_{a.name}", col(a.value))

    per_bucket = staged.groupBy(*keys, bucket).agg(
        *[_AGG[a.op](f"_scan_v_{a.name}").alias(f"_scan_b_{a.name}") for a in aggregates]
    )
    carried = _carried(per_bucket, keys, bucket, aggregates)

    joined = staged.join(carried, on=[*keys, bucket], how="inner")
    within = _frame(Window.partitionBy(*keys, bucket).orderBy(order), frame)
    for a in aggregates:
        joined = joined.withColumn(
            a.name,
            _combine(a.op, F.col(f"_scan_c_{a.name}"), _AGG[a.op](f"_scan_v_{a.name}").over(within)),
        )
    drop = [bucket] + [f"_scan_{p}_{a.name}" for a in aggregates for p in ("v", "c")]
    return joined.drop(*drop)


def _carried(per_bucket: DataFrame, keys: list[str], bucket: str, aggregates: Sequence[Running]) -> DataFrame:
    """For each bucket of a key, the aggregates over all earlier buckets."""
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(*keys, bucket, *[_AGG[a.op](f"_scan_b_{a.name}").over(earlier).alias(f"_scan_c_{a.name}") for a in aggregates])


def _frame(ordered, frame: str):
    if frame == "rows":
        return ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if frame == "peers":
        return ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    if frame == "before":
        return ordered.rangeBetween(Window.unboundedPreceding, -1)
    raise ValueError(f"unknown frame {frame!r}")
