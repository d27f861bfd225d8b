"""Find the most similar earlier pattern of each new one, a pattern being a set of operations.

The similarity of two patterns is the number of operations they share over the
number that either has (Jaccard). Two patterns at least as similar as a limit
share one of their few rarest operations, so only those are joined. The search
starts with a high limit. Patterns that find a partner there are done, as no other
pattern can be closer, and only the rest go on to lower limits; the last one
compares all operations. No pattern or partner is left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.sources.tables import stored

#: Falling limits of similarity; at 0 one shared operation is enough.
LIMITS = (0.8, 0.5, 0.25, 0.0)


def with_rare_first(patterns: DataFrame) -> DataFrame:
    """Adds `marks`: a hash for each operation, those that the fewest patterns have first."""
    single = patterns.select("key", F.explode(F.transform("operations", lambda x: F.xxhash64(x))).alias("mark"))
    spread = single.groupBy("mark").agg(F.count(F.lit(1)).alias("n"))
    marks = single.join(spread, "mark").groupBy("key").agg(F.transform(F.array_sort(F.collect_list(F.struct("n", "mark"))), lambda x: x["mark"]).alias("marks"))
    return patterns.join(marks, "key")


def marked(patterns: DataFrame, limit: float, side: str) -> DataFrame:
    """One row for each operation of which a pattern must share one to be as similar as the limit."""
    # The small term keeps a product such as 0.8 * 5 from being rounded up to the next number.
    needed = F.greatest(F.lit(1), F.ceil(F.size("marks") * limit - 1e-9))
    rarest = F.slice("marks", 1, (F.size("marks") - needed + 1).cast("int"))
    return patterns.select(F.explode(rarest).alias("mark"), F.struct("key", "hour", F.size("marks").alias("size")).alias(side))


def nearest_earlier(hourly: DataFrame, limits: Sequence[float] = LIMITS) -> DataFrame:
    """(operations, hour, traces, nearest, similarity) for each pattern that first occurs after the first hour.

    `hourly` (operations, hour, traces) holds one row for each pattern and hour in
    which it occurs; operations is a sorted array without repeats, nulls or being
    empty. Of equally similar earlier patterns the one with more traces before the
    new one's hour is taken, then the least array. If none shares an operation,
    nearest is null and similarity 0.
    """
    hourly = stored(hourly.withColumn("key", F.sha2(F.to_json("operations"), 256)), "hourly-patterns")
    first = hourly.groupBy("key").agg(F.min(F.struct("hour", "traces")).alias("f"), F.first("operations").alias("operations"))
    patterns = stored(with_rare_first(first.select("key", "operations", "f.hour", "f.traces")), "patterns")
    start = patterns.agg(F.min("hour").alias("start"))
    new = patterns.join(F.broadcast(start), F.col("hour") > F.col("start")).drop("start")
    sets = patterns.select("key", "operations")
    found, waiting = [], new
    for limit in limits:
        close = (F.col("new.hour") > F.col("old.hour")) & (F.col("new.size") >= F.col("old.size") * limit - 1e-9) & (F.col("old.size") >= F.col("new.size") * limit - 1e-9)
        pairs = marked(waiting, limit, "new").join(marked(patterns, limit, "old"), "mark").where(close)
        pairs = pairs.select(F.col("new.key").alias("key"), F.col("new.hour").alias("hour"), F.col("old.key").alias("old")).distinct()
        both = pairs.join(sets, "key").join(sets.select(F.col("key").alias("old"), F.col("operations").alias("old_operations")), "old")
        shared = F.size(F.array_intersect("operations", "old_operations"))
        scored = both.select("key", "hour", "old", (shared / (F.size("operations") + F.size("old_operations") - shared)).alias("similarity"))
        best = scored.withColumn("best", F.max("similarity").over(Window.partitionBy("key")))
        found.append(stored(best.where((F.col("similarity") == F.col("best")) & (F.col("best") >= limit) & (F.col("best") > 0)).drop("best"), "similar-patterns"))
        waiting = waiting.join(found[-1], "key", "left_anti")
    ties = found[0]
    for more in found[1:]:
        ties = ties.unionByName(more)
    past = hourly.select(F.col("key").alias("old"), F.col("hour").alias("past"), F.col("traces").alias("past_traces"))
    counted = ties.join(past, "old").where("past < hour").groupBy("key", "old", "similarity").agg(F.sum("past_traces").alias("past_traces"))
    named = counted.join(sets.select(F.col("key").alias("old"), "operations"), "old")
    nearest = named.groupBy("key").agg(F.min(F.struct(-F.col("past_traces"), "operations"))["operations"].alias("nearest"), F.first("similarity").alias("similarity"))
    return new.join(nearest, "key", "left").select("operations", "hour", "traces", "nearest", F.coalesce("similarity", F.lit(0.0)).alias("similarity"))
