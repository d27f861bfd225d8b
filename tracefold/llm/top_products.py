"""The vectors with the highest inner products, by a three-phase uniform threshold.

Vectors are whole numbers, dealt over blocks, and the components are cut into
parts. In a block, each part gives every query a list of partial scores.

1. Each block takes the best of every part's list, completes their scores and
   sends the best of those. The k-th best of all that a query got is its cutoff:
   at least k vectors are that good, so nothing below it can be in the result.
2. With the cutoffs back in the blocks, a vector that reaches one must have a part
   that reaches the cutoff's equal share. Those vectors are collected.
3. Their remaining parts are added, and what reaches the cutoff is ranked.

Queries are dealt over blocks too, and each pair of blocks is a task's work of
bounded size. A block never sends more than k vectors for a query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracefold.sources.tables import stored

BLOCK = 4096
QUERY_BLOCK = 4096
#: Queries compared at once; bounds the memory for partial scores.
STRIPE = 256
PARTS = 4


def partial_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whole-number inner products (part, query, row); their sum over the parts is the score."""
    cuts = np.array_split(np.arange(queries.shape[1]), min(PARTS, queries.shape[1]))
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    if most < 2**53:  # exact in floating point, which multiplies matrices much faster
        queries, rows = queries.astype(float), rows.astype(float)
    return np.stack([(queries[:, c] @ rows[:, c].T).astype(np.int64) for c in cuts])


def best(scores: np.ndarray, ids: np.ndarray, query: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k best pairs: highest scores, ties to the smaller id."""
    order = np.lexsort((ids[row], -scores, query))
    query = query[order]
    starts = np.flatnonzero(np.concatenate([[True], query[1:] != query[:-1]])) if len(query) else np.empty(0, np.int64)
    rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
    return order[rank < k]


def first_lists(parts: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of the k best rows of every part's list for each query, each pair once; `own` marks pairs to leave out."""
    wanted = np.zeros(own.shape, bool)
    for scores in parts:
        scores = np.where(own, np.iinfo(np.int64).min, scores)
        top = np.argpartition(scores, max(0, own.shape[1] - k), axis=1)[:, -k:]
        np.put_along_axis(wanted, top, True, axis=1)
    return np.nonzero(wanted & ~own)


def reaching(parts: np.ndarray, own: np.ndarray, cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of all rows with a part of at least an equal share of the query's cutoff."""
    share = (cutoff // len(parts) + (cutoff % len(parts) != 0))[:, None]
    # The greatest part is at least the mean, and a whole number at least the mean rounded up.
    return np.nonzero((parts.max(axis=0) >= share) & ~own)


def top_products(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best partners of each row of `vectors` (vec_id, embedding) for which `is_query` holds.

    A component x counts as floor(scale * x), and the score is the inner product
    of two vectors of equal length. Ties go to the smaller vec_id, and no vector is
    its own partner. Vectors without an id, null or empty ones and those with null
    or non-finite components take no part. Of rows with the same id, the one with
    the least vector counts. Scores must fit into 64 bits.
    """
    v = F.col("embedding").cast("array<double>")
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.select("vec_id", v.alias("v")).where(F.col("vec_id").isNotNull() & (F.size("v") > 0) & ~bad)
    whole = good.select("vec_id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("v"))
    rows = stored(whole.groupBy("vec_id").agg(F.min("v").alias("v")).withColumns({"width": F.size("v"), "is_query": is_query}), "vectors")
    sizes = rows.groupBy("width").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.greatest(F.ceil(F.count_if("is_query") / QUERY_BLOCK), F.lit(1)).cast("int").alias("query_blocks")
    )
    dealt = rows.join(sizes, "width").withColumns(
        {"block": F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"), "query_block": F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("query_blocks")).cast("int")}
    )
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    candidates = dealt.select("width", "vec_id", "v", "block", every("query_blocks").alias("query_block"))
    own = [F.col(c).alias(c) for c in ("width", "vec_id", "v", "query_block")]
    queries = dealt.where("is_query").select(*own, every("blocks").alias("block"))
    cell = ["width", "block", "query_block"]

    def compare(asked: pd.DataFrame, rows: pd.DataFrame, find) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(asked) and len(rows):
            ids, x = rows["vec_id"].to_numpy(), np.stack(rows["v"].to_numpy())
            for start in range(0, len(asked), STRIPE):
                some = asked.iloc[start : start + STRIPE]
                parts = partial_scores(np.stack(some["v"].to_numpy()), x)
                query, row = find(parts, some["vec_id"].to_numpy()[:, None] == ids[None, :], some)
                score = parts[:, query, row].sum(axis=0)
                if "cutoff" in some:
                    reached = score >= some["cutoff"].to_numpy()[query]
                    query, row, score = query[reached], row[reached], score[reached]
                kept = best(score, ids, query, row, k)
                out.append(pd.DataFrame({"query_id": some["vec_id"].to_numpy()[query[kept]], "vec_id": ids[row[kept]], "score": score[kept]}))
        return pd.concat(out)

    def gather(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return compare(asked, rows, lambda parts, own, some: first_lists(parts, own, k))

    def collect(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return compare(asked, rows, lambda parts, own, some: reaching(parts, own, some["cutoff"].to_numpy()))

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = "query_id long, vec_id long, score long"
    lists = queries.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInPandas(gather, found)
    # The best k of all lists; a query with fewer has no cutoff.
    cutoffs = stored(
        lists.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("cutoff")), "cutoffs"
    )
    bounded = queries.join(cutoffs.withColumnRenamed("query_id", "vec_id"), "vec_id").withColumn("cutoff", F.coalesce("cutoff", F.lit(-(1 << 63))))
    reached = bounded.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInPandas(collect, found)
    return reached.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def closest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest products of every fiftieth vector of the embeddings table with all others."""
    return top_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
