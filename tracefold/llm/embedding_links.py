"""Exact near-duplicate links between embeddings of one label, by cover trees.

Equal vectors of a label are one point. The points of a label are dealt over
blocks of bounded size; each block has a cover tree, and each pair of blocks of
a label is compared by a traversal of both trees in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators.graph import connected_components
from tracefold.llm.cover_tree import build, pairs_within
from tracefold.sources.tables import stored

BLOCK = 2048


def unit_vectors(rows: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in double precision, and the same at length 1."""
    x = np.stack(rows.to_numpy()).astype(np.float64)
    return x, x / np.linalg.norm(x, axis=1, keepdims=True)


def least_reached(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The least id that each point reaches by links from i to j, which come in both directions."""
    least, before = ids.copy(), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, i, before[j])
    return least


def cosine_links(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and not null and their cosine
    in double precision is `threshold` or more. component_id is the least vec_id
    that a vector reaches by links, its own included, and such a least vector is
    kept. Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing, and neither do vectors of different lengths.
    """
    own = vectors.select("vec_id", F.col("label").alias("label"), F.col("embedding").cast("array<double>").alias("v"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = own.where(F.col("label").isNotNull() & F.col("v").isNotNull() & ~bad & F.exists("v", lambda x: x != 0))
    # Adding 0 makes -0.0 and 0.0 one value.
    keyed = good.select("vec_id", "label", F.transform("v", lambda x: x + F.lit(0.0)).alias("v")).withColumn("key", F.sha2(F.to_json(F.struct("label", "v")).cast("binary"), 256))
    members = stored(keyed.select("vec_id", "key"), "members")
    points = stored(keyed.groupBy("key").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"), F.first("label").alias("label"), F.first("v").alias("v")), "points")
    group = ["label", "width"]
    points = points.withColumn("width", F.size("v"))
    sizes = points.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = (
        points.join(sizes, group)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "copies", "v", "block", *group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        within = rows["low"].iloc[0] == rows["high"].iloc[0]
        side = rows["block"].to_numpy() == rows["low"].iloc[0]
        left, right = rows[side], rows if within else rows[~side]
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "least": [], "n": []})
        (x, unit_x), (y, unit_y) = unit_vectors(left["v"]), unit_vectors(right["v"])
        i, j = pairs_within(tree := build(unit_x), tree if within else build(unit_y), unit_x, unit_y, np.sqrt(2 - 2 * threshold))
        if within:
            i, j = i[i != j], j[i != j]
        cosine = np.einsum("ij,ij->i", x[i], y[j]) / (np.linalg.norm(x[i], axis=1) * np.linalg.norm(y[j], axis=1))
        i, j = i[cosine >= threshold], j[cosine >= threshold]
        if not within:
            i, j = np.concatenate([i, j + len(left)]), np.concatenate([j + len(left), i])
            left = pd.concat([left, right])
        ids, copies = left["id"].to_numpy(), left["copies"].to_numpy()
        linked = np.unique(i)
        return pd.DataFrame({"id": ids[linked], "least": least_reached(ids, i, j)[linked], "n": np.bincount(i, copies[j], len(ids))[linked].astype(np.int64)})

    # One row for each linked point of a pair of blocks, however many links it has there.
    links = stored(dealt.groupBy(*group, "low", "high").applyInPandas(link, "id long, least long, n long"), "links")
    partners = links.groupBy("id").agg(F.sum("n").alias("n"))
    known = (
        points.select("key", "id", "copies")
        .join(partners, "id", "left")
        .join(connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b"))), "id", "left")
        .select("key", F.coalesce("component", "id").alias("component_id"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    )
    found = members.join(known, "key").select("vec_id", "component_id", "n_links")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, components and kept vectors of the embeddings table at a cosine of 0.98."""
    return cosine_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
