"""Mix sources to target weights by whole blocks of words.

A source's documents stand in a seeded random order, cut into blocks of equal
size. Sainte-Laguë apportionment gives the next block of the mix to the source
with the highest quotient weight / (2 * blocks so far + 1). A prefix of that
sequence is itself an apportionment, so the mix can be cut into shards, each
with whole quotas. A source's quota is a run of its blocks from a seeded start,
round and round, so that nearly all documents are taken whole.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracefold.llm.tables import documents, free_name, row_key
from tracefold.sources.tables import stored

BLOCK_WORDS = 16
SEED = 7


def apportion(weights: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë: whole shares of `seats` by highest quotients; of equal quotients the first wins.

    Starts from the shares rounded down and hands out or moves single seats until none is worth more elsewhere.
    """
    share = np.floor(weights * (seats / max(weights.sum(), 1e-300))).astype(np.int64)
    if not weights.any():
        return share
    while True:
        wanted = weights / (2 * share + 1)
        most = int(np.argmax(wanted))
        if share.sum() == seats:
            owned = np.where(share > 0, weights / np.maximum(2 * share - 1, 1), np.inf)
            least = len(owned) - 1 - int(np.argmin(owned[::-1]))
            if (wanted[most], -most) <= (owned[least], -least):
                return share
            share[least] -= 1
        share[most] += 1


def capped_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Shares of `total` by weight, none above `most` times its size; what is cut off goes to the others by weight."""
    limits, target = most * sizes, np.zeros(len(sizes))
    free = np.ones(len(sizes), bool)
    while free.any():
        target[free] = weights[free] * ((total - limits[~free].sum()) / weights[free].sum())
        over = free & (target > limits)
        if not over.any():
            break
        target[over] = limits[over]
        free &= ~over
    return target


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, most: float = 3.0, shards: int = 16, seed: int = SEED) -> DataFrame:
    """(doc_id, size, source_size, target, taken, shard) of every row of `docs` (doc_id, text, source).

    The mix has as many words as all documents together; a word is a run without
    white space. Without `weights`, the sources in code point order, null last,
    weigh 1, 2, 3 and so on in turn. taken counts the words that the mix takes from a
    document, repeats included, at most `most` times its size. shard is the part
    of the mix that its first taken block goes to, null if none is taken. A null
    text has size 0. Only one row for each source passes through the driver.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")).orderBy(F.asc_nulls_last("source")).toPandas()
    words = sources["source_size"].to_numpy(np.int64)
    share = np.array([weights.get(s, 0.0) for s in sources["source"]]) if weights is not None else np.arange(len(words)) % 3 + 1.0
    target = capped_targets(words, share, float(words.sum()), most)
    blocks = -(-words // BLOCK_WORDS)
    seats = round(target.sum() / BLOCK_WORDS)
    quotas = np.diff([np.minimum(apportion(target, seats * i // shards), math.floor(most) * blocks) for i in range(shards + 1)], axis=0)
    start = np.array([np.random.default_rng([seed, i]).integers(max(1, n)) for i, n in enumerate(blocks.tolist())], np.int64)
    plan = spark.createDataFrame(
        [
            (None if pd.isna(s) else s, *map(int, x[:-1]), float(x[-1]), np.cumsum(q).tolist())
            for s, q, *x in zip(sources["source"], quotas.T, words, blocks, start, target)
        ],
        "source string, source_size long, blocks long, start long, target double, quotas array<long>",
    )
    # Where each document's words begin in its source: sums over random groups of documents, then a running sum in each group.
    groups = math.isqrt(int(sources["docs"].sum())) + 1
    placed = sized.withColumn("rank", F.xxhash64("doc_id", F.lit(seed))).withColumn("group", F.pmod("rank", F.lit(groups)))
    before = placed.groupBy("source", "group").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("of"), F.col("group").alias("at"), (F.sum("n").over(Window.partitionBy("source").orderBy("group")) - F.col("n")).alias("before")
    )
    inside = Window.partitionBy("source", "group").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("first", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("group") == F.col("at"))).drop("of", "at", "rank", "group")
    placed = placed.join(F.broadcast(plan.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    first, last = F.col("first") + F.col("before"), F.col("first") + F.col("before") + F.col("size")
    quota = F.element_at("quotas", -1)
    rounds, rest = F.floor(quota / F.greatest("blocks", F.lit(1))), quota % F.greatest("blocks", F.lit(1))
    overlap = lambda a, b: F.greatest(F.least(last, b * BLOCK_WORDS) - F.greatest(first, a * BLOCK_WORDS), F.lit(0))
    end = F.col("start") + rest
    taken = rounds * F.col("size") + overlap(F.col("start"), F.least(end, F.col("blocks"))) + overlap(F.lit(0), F.greatest(end - F.col("blocks"), F.lit(0)))
    turn = F.pmod(F.floor(first / BLOCK_WORDS) - F.col("start"), F.greatest("blocks", F.lit(1)))
    turn = F.when(turn < quota, turn).otherwise(0)
    return placed.select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), F.when(taken > 0, F.size(F.filter("quotas", lambda q: q <= turn))).alias("shard")
    )


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix as whole documents with the columns of `docs`.

    A document comes as often as the mix takes it, to the nearest whole number;
    only the two at the ends of a source's run are taken in part. Documents
    without words are not in the mix.
    """
    key, times = free_name(docs, "mixed_id"), free_name(docs, "times")
    whole = F.round(F.col("taken") / F.col("size")).cast("int")
    mixed = mix_sources(docs.select(row_key().alias("doc_id"), "text", "source"), **how).where("size > 0")
    mixed = mixed.groupBy(F.col("doc_id").alias(key)).agg(F.max(whole).alias(times)).where(F.col(times) > 0)
    return docs.join(mixed, row_key() == F.col(key)).withColumn(times, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents at weights 1, 2 and 3 takes from each."""
    return mix_sources(documents(spark, folder))
