"""How far the sources of a language differ in their words, and which words set each apart.

A first pass finds the terms that enough documents of a language have. They are
dealt over shards of bounded size, and each shard becomes a minimal perfect hash
with its keys stored. A second pass counts again: the hashes are broadcast, and each
task raises one slot of a dense array for every occurrence in a source. If there
are more terms than one broadcast may hold, further passes take the other shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracefold.llm.perfect_hash import PerfectHash, build
from tracefold.llm.tables import documents
from tracefold.llm.terms import BATCH_ROWS, COUNTED, count_words, in_language, split
from tracefold.llm.text import text_slices
from tracefold.sources.tables import stored

CHUNK_WORDS = 3_000_000
SHARD_TERMS = 1 << 16
#: Shards in one broadcast: four million terms, about 50 MB.
SHARDS_AT_ONCE = 64
#: Shares, of all sources of a language and some of its terms, that are compared at once.
PART_SHARES = 1 << 18

_codes = np.arange(256)
#: Terms have letters and all that isn't ASCII.
_APART = (_codes <= 0x40) | ((_codes >= 0x5B) & (_codes <= 0x60)) | ((_codes >= 0x7B) & (_codes <= 0x7F))


def with_groups(docs: DataFrame) -> DataFrame:
    lang, source = F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit(""))
    return docs.select("text", lang.alias("lang"), source.alias("source"), F.xxhash64(lang).alias("language"))


def document_frequencies(docs: DataFrame) -> DataFrame:
    """(lang, key, term, n): how many rows of `docs` in each language have each term."""
    counted = with_groups(docs).select("text", "lang", "language").mapInArrow(lambda batches: count_words(batches, _APART, by_text=True), COUNTED)
    return counted.groupBy("lang", "key", F.col("word").alias("term")).agg(F.sum("n").alias("n"))


def hash_shards(terms: DataFrame, shards: int) -> DataFrame:
    """(shard, levels, keys): the perfect hash of each of the `shards` shards that has any of `terms` (key)."""

    def hashed(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy().view(np.uint64)
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "levels": [[x.tobytes() for x in build(keys)]], "keys": [keys.tobytes()]})

    return terms.select("key", shard_of(F.col("key"), shards).alias("shard")).groupBy("shard").applyInPandas(hashed, "shard int, levels array<binary>, keys binary")


def shard_of(key: Column, shards: int) -> Column:
    return F.pmod(key, F.lit(shards)).cast("int")


def recount(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, key, n): how often each of `terms` (key) occurs in each source of its language, if it does."""
    spark, n_shards = docs.sparkSession, max(1, -(-terms.count() // SHARD_TERMS))
    shards = stored(hash_shards(terms, n_shards), "hashes")
    counts = None
    for start in range(0, n_shards, SHARDS_AT_ONCE):
        rows = shards.where(F.col("shard").between(start, start + SHARDS_AT_ONCE - 1)).collect()
        held = spark.sparkContext.broadcast({r["shard"]: ([bytes(x) for x in r["levels"]], bytes(r["keys"])) for r in rows})
        some = with_groups(docs).mapInArrow(lambda batches, held=held: raise_slots(batches, held, n_shards), "lang string, source string, key long, n long")
        counts = some if counts is None else counts.union(some)
    return counts.groupBy("lang", "source", "key").agg(F.sum("n").alias("n"))


def raise_slots(batches: Iterator[pa.RecordBatch], held, n_shards: int) -> Iterator[pa.RecordBatch]:
    """Counts of the broadcast terms by source, for a run of texts at a time."""
    hashes = {s: PerfectHash([np.frombuffer(x, np.uint8) for x in levels], np.frombuffer(keys, np.uint64)) for s, (levels, keys) in held.value.items()}
    order = sorted(hashes)
    starts = np.cumsum([0] + [len(hashes[s].keys) for s in order])
    stored_keys = np.concatenate([np.empty(0, np.uint64), *(hashes[s].keys for s in order)])
    groups: dict[tuple[str, str], int] = {}

    def slots(keys: np.ndarray) -> np.ndarray:
        shard = keys.view(np.int64) % n_shards
        out = np.full(len(keys), -1, np.int32)
        by = np.argsort(shard.astype(np.uint16 if n_shards < 1 << 16 else np.int64), kind="stable")
        ends = np.searchsorted(shard[by], order, "right")
        for s, start, a, b in zip(order, starts, np.searchsorted(shard[by], order), ends):
            found = hashes[s].places(keys[by[a:b]])
            out[by[a:b]] = np.where(found >= 0, found + start, -1)
        return out

    def flushed(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        slot, group = map(np.concatenate, zip(*held))
        by = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[by], np.arange(len(groups)), "right")
        for (lang, source), a, b in zip(list(groups), [0, *ends], ends):
            if b > a:
                dense = np.bincount(slot[by[a:b]], minlength=len(stored_keys))
                hit = np.flatnonzero(dense)
                for i in range(0, len(hit), BATCH_ROWS):
                    at = hit[i : i + BATCH_ROWS]
                    same = [pa.array([x]).dictionary_encode().take(pa.array(np.zeros(len(at), np.int8))).cast(pa.string()) for x in (lang, source)]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(stored_keys[at].view(np.int64)), pa.array(dense[at])], names=["lang", "source", "key", "n"])

    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in text_slices(batches):
        found, _ = split(batch.column("text"), _APART)
        own = [groups.setdefault(g, len(groups)) for g in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())]
        slot = slots(in_language(found, batch.column("language").to_numpy()))
        known = slot >= 0
        waiting.append((slot[known], np.repeat(np.array(own, np.int32), found.counts)[known]))
        if sum(len(x) for x, _ in waiting) >= CHUNK_WORDS:
            yield from flushed(waiting)
            waiting = []
    if waiting:
        yield from flushed(waiting)


def share(n, total, terms) -> Column:
    """1 + floor(10^9 (n + 2) / (total + 2 terms)), exact."""
    wide = lambda x: F.col(x).cast("decimal(20, 0)") if isinstance(x, str) else F.lit(x).cast("decimal(20, 0)")
    return F.call_function("div", (wide(n) + 2) * 1_000_000_000, wide(total) + wide(terms) * 2) + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def source_divergence(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for the sources of each language of `docs` (text, lang, source).

    A language keeps the V terms that `least` of its rows or more have. In a source
    with N occurrences of kept terms, one with n of them has the smoothed share
    p = 1 + floor(10^9 (n + 2) / (N + 2V)). Two shares differ by
    floor((p - q)^2 / (p + q)). Part "pair" adds this up over all kept terms for every
    other source of the language. Part "term" has up to `top` terms of a source
    whose share there is above that in the whole language. Ranks go by descending
    value, then by the item's bytes.

    Null texts, languages and sources count as empty strings, and each row counts,
    also if given twice. A source without terms is compared like any other.
    """
    named = with_groups(docs)
    terms = stored(document_frequencies(docs).where(F.col("n") >= least).drop("n"), "terms")
    counts = stored(recount(docs, terms), "counts")
    vocabulary = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = named.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(vocabulary, "lang", "left").fillna(0, ["total", "v"])
    # A term that a source lacks has this share there; where no term is kept it isn't used.
    groups = stored(groups.withColumn("absent", F.when(F.col("v") > 0, share(0, "total", "v"))), "groups")

    parts = groups.groupBy("lang").agg(F.ceil(F.max("v") * F.count(F.lit(1)) / PART_SHARES).cast("int").alias("parts"))
    placed = counts.join(groups.drop("absent"), ["lang", "source"]).withColumn("p", share("n", "total", "v")).join(parts, "lang")
    cells = placed.select("lang", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int").alias("part"), "source", "key", "p")
    every = groups.join(parts.where("parts > 0"), "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "source", "absent")

    def compare(rows: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source")
        keys, term = np.unique(rows["key"].to_numpy(), return_inverse=True)
        p = np.repeat(sources["absent"].to_numpy(np.int64)[:, None], len(keys), axis=1)
        p[pd.Index(sources["source"]).get_indexer(rows["source"]), term] = rows["p"].to_numpy()
        names = sources["source"].to_numpy()
        out = [pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})]
        for i, name in enumerate(names):
            value = distance(p[i + 1 :], p[i]).sum(axis=1)
            out.append(pd.DataFrame({"lang": sources["lang"].iloc[0], "source": name, "item": names[i + 1 :], "value": value}))
        return pd.concat(out)

    halves = cells.groupBy("lang", "part").cogroup(every.groupBy("lang", "part")).applyInPandas(compare, "lang string, source string, item string, value long")
    halves = stored(halves.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pairs")
    both = halves.unionByName(halves.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = others.join(both, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0))).withColumn("rank", F.row_number().over(ranked))

    whole = counts.groupBy("lang", "key").agg(F.sum("n").alias("n")).join(sizes.groupBy("lang").agg(F.sum("total").alias("total")), "lang").join(vocabulary, "lang")
    above = placed.select("lang", "source", "key", "p").join(whole.select("lang", "key", share("n", "total", "v").alias("q")), ["lang", "key"]).where("p > q")
    above = above.withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
    near = above.withColumn("rank", F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))).where(F.col("rank") <= top)
    best = near.join(terms, ["lang", "key"]).withColumn("item", F.col("term")).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
    shown = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return shown(pairs, "pair").unionByName(shown(best, "term"))


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of the documents table, and the words that set them apart."""
    return source_divergence(documents(spark, folder))
