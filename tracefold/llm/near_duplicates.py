"""Join documents whose sets of word n-grams are alike, found by MinHash banding.

Documents with equal n-gram sets are one class from the start, and only its
first document goes on. A shuffle on band hashes links each class to the first
one of every bucket it falls into. What hangs together by such links is a group
of candidates, and within a group every pair is compared on its full sets. Large
groups are cut into blocks, and each pair of blocks is a task's work of bounded
size, so that neither copies nor very common passages gather in one place.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators.graph import connected_components
from tracefold.llm.tables import documents
from tracefold.llm.text import mix, ngrams, text_slices, words
from tracefold.sources.tables import stored

BLOCK = 512
COLUMNS = 4096


def choose_bands(threshold: float, recall: float = 0.999, most: int = 128) -> tuple[int, int]:
    """Bands and rows of a signature of at most `most` values that finds a pair at the threshold with chance `recall`.

    Of all such forms, the one with the most rows has the fewest needless candidates.
    """
    for rows in range(most, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold**rows < recall else 1
        if bands * rows <= most:
            return bands, rows
    raise ValueError("no banding of this size reaches the recall")


def gram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct n-gram hashes of each text, end to end, and their number. Their owners are not mixed."""
    found = words(texts)
    grams, counts = ngrams(found.hashes, found.counts, size)
    owner = np.repeat(np.arange(len(counts), dtype=np.uint32), counts)
    order = np.lexsort((grams, owner))
    grams = grams[order]
    keep = np.ones(len(grams), bool)
    keep[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[keep], np.bincount(owner[keep], minlength=len(counts))


def band_hashes(grams: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of each set that isn't empty."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    factors = np.random.default_rng(4).integers(1, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(starts), bands), np.uint64)
    if len(starts):
        for i, factor in enumerate(factors):
            band = out[:, i // rows]
            band[:] = mix(band + np.minimum.reduceat(grams * factor, starts))
    return out


def compare(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of the threshold or more."""
    sizes = np.array([len(x) for x in [*left, *right]])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, gram, count = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    shared = count[gram] > 1
    owner, gram = owner[shared], (np.cumsum(count > 1) - 1)[gram[shared]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, COLUMNS):
        a, b = np.searchsorted(gram, [start, start + COLUMNS])
        has = np.zeros((len(sizes), min(COLUMNS, int(gram[b - 1]) - start + 1)), np.float32)
        has[owner[a:b], gram[a:b] - start] = 1
        common += has[: len(left)] @ has[len(left) :].T
    either = sizes[: len(left), None] + sizes[None, len(left) :] - common
    return common >= threshold * either - 1e-6


def jaccard_join(docs: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of `docs` (doc_id, text).

    Two documents are linked if their sets of `size`-word n-grams have a Jaccard
    similarity of `threshold` or more; a text of fewer words is one n-gram.
    n_links counts a document's links. class_id is the least doc_id that it
    reaches by links, its own included. A text that is null or has no words links
    with nothing. A row given twice counts as one document.
    """
    spark = docs.sparkSession
    bands, rows = choose_bands(threshold)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            grams, counts = gram_sets(batch.column("text"), size)
            ends = np.cumsum(counts)
            data = memoryview(np.ascontiguousarray(grams)).cast("B")
            keys = [hashlib.blake2b(data[8 * (e - n) : 8 * e], digest_size=16).digest() if n else None for e, n in zip(ends.tolist(), counts.tolist())]
            hashes = band_hashes(grams, counts, bands, rows).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum(counts > 0)]) * bands
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.reshape(-1)))],
                names=["doc_id", "grams", "bands"],
            )

    signed = stored(docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, grams binary, bands array<long>"), "signatures")
    classes = stored(
        signed.where("grams is not null").groupBy("grams").agg(F.min("doc_id").alias("first"), F.count_distinct("doc_id").alias("copies"), F.min("bands").alias("bands")), "classes"
    )
    buckets = classes.select("first", F.posexplode("bands").alias("band", "hash"))
    least = buckets.groupBy("band", "hash").agg(F.min("first").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    touching = buckets.join(least, ["band", "hash"]).where("first != least").select(F.col("first").alias("a"), F.col("least").alias("b"))
    candidates = stored(connected_components(touching), "candidates")
    sizes = candidates.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            grams, counts = gram_sets(batch.column("text"), size)
            offsets = pa.py_buffer((8 * np.concatenate([[0], np.cumsum(counts)])).astype(np.int32).tobytes())
            whole = pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(np.ascontiguousarray(grams))])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "component", "copies", "blocks")), whole], names=["id", "component", "copies", "blocks", "grams"])

    chosen = (
        candidates.join(sizes, "component")
        .join(classes.select(F.col("first").alias("id"), "copies"), "id")
        .join(docs.select(F.col("doc_id").alias("id"), "text"), "id")
        .select("id", "component", "copies", "blocks", "text")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (
        chosen.mapInArrow(sets, "id long, component long, copies long, blocks int, grams binary")
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other", "blocks")
    )

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id")
        within = group["low"].iloc[0] == group["high"].iloc[0]
        side = group["block"].to_numpy() == group["low"].iloc[0]
        left, right = group[side], group if within else group[~side]
        if not len(right):
            return pd.DataFrame({"id": [], "least": [], "n": []})
        read = lambda part: [np.frombuffer(x, np.uint64) for x in part["grams"]]
        alike = compare(read(left), read(right), threshold)
        if within:
            np.fill_diagonal(alike, False)
        a, b = left["id"].to_numpy(), right["id"].to_numpy()
        n = [(left, alike @ right["copies"].to_numpy())] + ([] if within else [(right, left["copies"].to_numpy() @ alike)])
        ids = np.concatenate([p["id"].to_numpy() for p, _ in n])
        return pd.DataFrame({"id": ids, "least": roots(alike, a, b, within), "n": np.concatenate([x for _, x in n])})

    found = stored(dealt.groupBy("component", "low", "high").applyInPandas(verify, "id long, least long, n long"), "verified")
    links = found.groupBy("id").agg(F.sum("n").alias("links"))
    joined = connected_components(found.where("id != least").select(F.col("id").alias("a"), F.col("least").alias("b")))
    known = (
        classes.select(F.col("first").alias("id"), "grams", "copies")
        .join(links, "id", "left")
        .join(joined, "id", "left")
        .select("grams", F.coalesce("component", "id").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    )
    return signed.select("doc_id", "grams").join(known, "grams", "left").select("doc_id", F.coalesce("class", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"))


def roots(alike: np.ndarray, a: np.ndarray, b: np.ndarray, within: bool) -> np.ndarray:
    """The least id that each row, and unless `within` then each column, reaches by links of this matrix."""
    left, right = a.copy(), b.copy()
    top = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(alike, right[None, :], top).min(axis=1))
        new_right = new_left if within else np.minimum(right, np.where(alike, new_left[:, None], top).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            return left if within else np.concatenate([left, right])
        left, right = new_left, new_right


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document, by five-word n-grams at a similarity of 0.8."""
    return jaccard_join(documents(spark, folder))
