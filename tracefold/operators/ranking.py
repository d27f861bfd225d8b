"""Top-k per group and global top-k without sorting a whole group in one task.

A `row_number()` over `Window.partitionBy(group)` sorts every group in a
single task, so one hot group serialises the job. Here each group is first cut
into `salt_buckets` pieces by a hash of a tie-free column, the top k of every
piece is kept, and only those `k * salt_buckets` survivors per group are ranked
together. The result is the exact top k, because every member of a group's
top k is also in the top k of its piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt: Column,
    rank_column: str = "rank",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Rows ranked 1..k within each group by `order` (which must have no ties)."""
    group = list(group)
    piece = F.pmod(F.xxhash64(salt), F.lit(salt_buckets))
    staged = df.withColumn("_piece", piece)
    first = Window.partitionBy(*group, "_piece").orderBy(*order)
    survivors = staged.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r", "_piece")
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_column, F.row_number().over(final).cast("int")).filter(F.col(rank_column) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_column: str = "rank") -> DataFrame:
    """Global top k with ranks: each partition keeps its own top k before the final merge."""
    best = df.orderBy(*order).limit(k)
    # `orderBy(...).limit(k)` plans as TakeOrderedAndProject (per-partition top k);
    # the rank is numbered over those k rows only.
    return best.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)).cast("int"))
