"""Choose documents that resemble good ones by importance resampling.

Two models of hashed word and word-pair counts are set against each other: one
of documents labelled as good, one of all documents. A document's weight is the
ratio of its chances under both. Gumbel noise on the weights' logarithms makes
the highest k a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.llm.chunks import sums
from tracefold.llm.tables import documents
from tracefold.llm.text import mix, text_slices, words
from tracefold.sources.tables import stored

BUCKETS = 1 << 16
SEED = 11


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's tokens and of its pairs of neighbours, and how many it has. Punctuation has tokens of its own."""
    found = words(texts, marks=True)
    ends = np.cumsum(found.counts)
    pairs = found.hashes * np.uint64(3) + np.append(found.hashes[1:], np.zeros(1, np.uint64))[: len(found.hashes)]
    # A text's last token has no next one, and stands alone twice.
    last = ends[found.counts > 0] - 1
    pairs[last] = found.hashes[last]
    both = np.stack([found.hashes, mix(pairs)], axis=1).reshape(-1)
    return (both % np.uint64(BUCKETS)).astype(np.int64), 2 * found.counts


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Logarithm of the ratio of each bucket's chances: in documents of `good` (doc_id) to all."""
    marked = docs.select("doc_id", "text").join(F.broadcast(good.select("doc_id", F.lit(1).alias("good"))), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, of_good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in text_slices(batches):
            buckets, counts = features(batch.column("text"))
            total += np.bincount(buckets, minlength=BUCKETS)
            chosen = np.repeat(batch.column("good").is_valid().to_numpy(zero_copy_only=False), counts)
            of_good += np.bincount(buckets[chosen], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "total": total, "good": of_good})

    counted = marked.mapInArrow(count, "bucket long, total long, good long").groupBy("bucket").agg(F.sum("total").alias("total"), F.sum("good").alias("good")).toPandas().sort_values("bucket")
    if not len(counted):
        return np.zeros(BUCKETS)
    share = lambda n: np.log((n + 1.0) / (n.sum() + BUCKETS))
    return share(counted["good"].to_numpy()) - share(counted["total"].to_numpy())


def highest(scored: DataFrame, column: str, k: int, small: int = 10_000) -> tuple[float, int]:
    """A bound above which fewer than k values lie, and the k-th highest value's place among the next `small` at most.

    Counts values in ranges and goes on in the range that holds the k-th highest.
    """
    low, high, n = scored.agg(F.min(column), F.max(column), F.count(column)).first()
    above = 0
    while n > small and low < high:
        step = (high - low) / 1000
        part = F.least(F.floor((F.col(column) - low) / step), F.lit(999))
        counts = scored.where(F.col(column).between(low, high)).groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for row in sorted(counts, key=lambda r: -r["part"]):
            if above + row["n"] >= k:
                break
            above += row["n"]
        low, high, n = row["low"], row["high"], row["n"]
    return high, k - above


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, most_good: int = 20_000, seed: int = SEED) -> DataFrame:
    """(doc_id, log_weight, drawn, kept) for every row of `docs` (doc_id, text).

    The model of good documents is fitted on `most_good` of those whose `quality`
    in `labels` is 1, chosen by a hash of the id; the other one on all documents.
    `share` of all documents is kept; by default that of good ones among the
    labelled. drawn is the weight's logarithm with noise, which depends on the id
    and the seed alone. Null and empty texts have a weight of 1. Without labels,
    all weights are near 1 and all documents are kept.
    """
    good = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most_good)
    ratios = log_ratios(docs, good)
    if share is None:
        share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
        share = 1.0 if share is None else share

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            buckets, counts = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sums(ratios[buckets], counts))], names=["doc_id", "log_weight"])

    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = stored(docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, log_weight double").withColumn("drawn", F.col("log_weight") - F.log(-F.log(chance))), "weights")
    k = round(share * scored.count())
    if k == 0:
        return scored.withColumn("kept", F.lit(False))
    bound, rest = highest(scored, "drawn", k)
    # Values at the bound or below it are in order here; their number is bounded.
    last = scored.where(F.col("drawn") <= bound).orderBy(F.desc("drawn"), "doc_id").limit(rest).agg(F.min(F.struct("drawn", (-F.col("doc_id")).alias("id")))).first()[0]
    return scored.withColumn("kept", F.struct("drawn", (-F.col("doc_id")).alias("id")) >= F.struct(F.lit(last["drawn"]).alias("drawn"), F.lit(last["id"]).cast("long").alias("id")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and choice of every document against those labelled as good."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
