"""An interpolated modified Kneser-Ney bigram model over the whole corpus.

Bigrams are counted in Spark: each task adds up its own, a shuffle by bigram
hash brings equal ones together, and each of the resulting shards becomes sorted
arrays of hashes and counts in the shared folder. Scoring tasks map those files
into memory and look n-grams up in sorted order. The number of shards follows the
length of all texts, so a shard's size doesn't grow. The shared folder must be
mounted on all machines; a shard that a task can't see there is an error.

A bigram's key has the upper 32 bits of both words' hashes, which tells some
hundred million distinct words apart. Single words have keys of 64 bits.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.llm.chunks import sums
from tracefold.llm.tables import documents
from tracefold.llm.text import mix, text_slices, words
from tracefold.sources.tables import run_folder

END = np.uint64(0x5851F42D4C957F2D)
HALF = np.uint64(32)
CHUNK_TOKENS = 4_000_000
SLICE_BYTES = 8 << 20
#: Characters of text for each shard of the model.
SHARD_CHARACTERS = 16_000_000


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens and their number for each text: its words with A-Z lowered, then one end."""
    found = words(texts, fold=True)
    return np.insert(found.hashes, np.cumsum(found.counts), END), found.counts + 1


def bigrams(hashes: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it; an end also stands before a text's first token."""
    before = np.concatenate([[END], hashes[:-1]]) if len(hashes) else hashes
    return before >> HALF << HALF | hashes >> HALF


def tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their number or the sum of their counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    totals = np.diff(np.append(starts, len(keys))) if counts is None else np.add.reduceat(counts.astype(np.int64), starts) if len(keys) else counts
    return keys[starts], totals


def narrow(counts: np.ndarray) -> np.ndarray:
    """The same counts in the smallest unsigned type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each key. Words are dealt by the upper half of their hash, all that a bigram has of them."""
    return ((mix(keys) >> HALF) % np.uint64(shards)).astype(np.uint16 if shards < 1 << 16 else np.uint32)


def discounts(n: np.ndarray) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more lose, by how many n-grams occur 1, 2, 3 and 4 times."""
    n1, n2, n3, n4 = np.maximum(np.asarray(n, float), 1)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.95, 1.9, 2.85])


def of_counts(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array under its name at once, so that a repeated task leaves one whole file."""
    own = os.path.join(folder, f"{name}-{uuid.uuid4().hex}")
    with open(own, "wb") as f:
        np.save(f, array)
    os.replace(own, os.path.join(folder, f"{name}.npy"))


@lru_cache(maxsize=100_000)
def mapped(folder: str, name: str) -> np.ndarray:
    """An array of the model, mapped into memory."""
    path = os.path.join(folder, f"{name}.npy")
    return np.load(path, mmap_mode="r") if os.path.getsize(path) > 128 else np.load(path)


class Model(NamedTuple):
    """What scoring tasks need besides the files."""

    folder: str
    shards: int
    n_tokens: int
    n_distinct: int
    bigram_discounts: np.ndarray
    word_discounts: np.ndarray
    word_ones: np.ndarray
    n_bigrams: int
    filled: frozenset[tuple[int, int]]

    def floor(self) -> float:
        """The chance of each single word, known or not, that the discounts leave."""
        single, double = self.word_ones[:2]
        lost = self.word_discounts[1:] @ [single, double, self.n_distinct - single - double]
        return lost / max(1, self.n_bigrams) / (self.n_distinct + 1) if self.n_distinct else 1.0


def pieces(kind: int, keys: np.ndarray, counts: np.ndarray, shards: int, by: np.ndarray) -> dict[str, list]:
    """Rows of one shard each: its keys and counts as bytes."""
    shard = shard_of(by, shards)
    order = np.argsort(shard, kind="stable")
    ends = np.cumsum(np.bincount(shard, minlength=shards)).tolist()
    keys, counts = keys[order], narrow(counts[order])
    spans = [(i, a, b) for i, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]
    return {
        "kind": [kind] * len(spans), "shard": [i for i, _, _ in spans], "type": [counts.dtype.str] * len(spans),
        "keys": [keys[a:b].tobytes() for _, a, b in spans], "counts": [counts[a:b].tobytes() for _, a, b in spans],
    }


PIECES = "kind long, shard long, type string, keys binary, counts binary"
TOTALS = "kind int, shard int, total double, distinct long, ones array<long>"


def gathered(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and summed counts of a shard's pieces."""
    keys = np.concatenate([np.frombuffer(x, np.uint64) for x in rows["keys"]])
    return tally(keys, np.concatenate([np.frombuffer(x, t) for x, t in zip(rows["counts"], rows["type"])]))


def train(docs: DataFrame) -> Model:
    """Count the whole texts of `docs` (text) and write the model. Null texts count as empty ones, which have one end."""
    spark = docs.sparkSession
    folder = run_folder(spark, "ngram-model")
    if "://" in folder:
        raise ValueError(f"the model's files are mapped into memory, so {folder} must be a mounted folder")
    shards = 1 + (docs.agg(F.sum(F.char_length("text"))).first()[0] or 0) // SHARD_CHARACTERS
    os.makedirs(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def packed() -> Iterator[pa.RecordBatch]:
            hashes = np.concatenate(held)
            held.clear()
            # Every text is closed by an end, so the end before the first text stands before this run too.
            keys, counts = tally(bigrams(hashes))
            yield pa.RecordBatch.from_pydict(pieces(2, keys, counts, shards, keys))
            keys, counts = tally(hashes)
            yield pa.RecordBatch.from_pydict(pieces(1, keys, counts, shards, keys >> HALF))

        for batch in text_slices(batches, most=SLICE_BYTES):
            held.append(tokens(batch.column("text"))[0])
            if sum(map(len, held)) >= CHUNK_TOKENS:
                yield from packed()
        if held:
            yield from packed()

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        kind, shard = int(rows["kind"].iloc[0]), int(rows["shard"].iloc[0])
        keys, counts = gathered(rows)
        save(folder, f"keys-{kind}-{shard}", keys)
        save(folder, f"counts-{kind}-{shard}", narrow(counts))
        return pd.DataFrame({"kind": [kind], "shard": [shard], "total": [float(counts.sum())], "distinct": [len(keys)], "ones": [of_counts(counts)]})

    def summed(kind: int, of: list) -> tuple[int, int, np.ndarray]:
        own = [r for r in of if r["kind"] == kind]
        return int(sum(r["total"] for r in own)), sum(r["distinct"] for r in own), np.sum([[0] * 4, *(r["ones"] for r in own)], axis=0)

    totals = docs.select("text").mapInArrow(count, PIECES).groupBy("kind", "shard").applyInPandas(merge, TOTALS).collect()
    n_tokens, n_distinct, _ = summed(1, totals)
    _, n_bigrams, ones = summed(2, totals)
    lost = discounts(ones)
    filled = frozenset((r["kind"], r["shard"]) for r in totals)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                if (2, shard) not in filled:
                    continue
                keys, counts = mapped(folder, f"keys-2-{shard}"), mapped(folder, f"counts-2-{shard}")
                first = keys >> HALF
                starts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
                mass = np.add.reduceat(lost[np.minimum(counts, 3)], starts).astype(np.float32)
                own = pieces(3, first[starts].astype(np.uint32), mass.view(np.uint32), shards, first[starts])
                yield pa.RecordBatch.from_pydict(own)
                second, kinds = tally(keys & np.uint64(0xFFFFFFFF))
                yield pa.RecordBatch.from_pydict(pieces(4, second.astype(np.uint32), kinds, shards, second))

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        words = mapped(folder, f"keys-1-{shard}") >> HALF
        out: dict[int, np.ndarray] = {}
        for kind, name in ((3, "mass"), (4, "before")):
            own = rows[rows["kind"] == kind]
            values = [np.frombuffer(x, t) for x, t in zip(own["counts"], own["type"])]
            values = [x.astype(np.uint32).view(np.float32) for x in values] if kind == 3 else values
            total = np.zeros(len(words), np.float64)
            for keys, add in zip(own["keys"], values):
                total[np.searchsorted(words, np.frombuffer(keys, np.uint32))] += add
            # Words whose upper halves agree share their sum.
            out[kind] = total[np.searchsorted(words, words)]
            save(folder, f"{name}-{shard}", out[kind].astype(np.float32) if kind == 3 else narrow(out[kind].astype(np.int64)))
        return pd.DataFrame({"kind": [4], "shard": [shard], "total": [out[4].sum()], "distinct": [len(words)], "ones": [of_counts(out[4])]})

    ids = spark.range(0, shards, 1, min(shards, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    _, _, ones = summed(4, ids.mapInArrow(spread, PIECES).groupBy("shard").applyInPandas(finish, TOTALS).collect())
    return Model(folder, shards, n_tokens, n_distinct, lost, discounts(ones), ones, n_bigrams, filled)


def find(model: Model, kind: int, keys: np.ndarray, by: np.ndarray, names: list[str]) -> list[np.ndarray]:
    """The model's values for ascending keys, 0 where it has none."""
    out = [np.zeros(len(keys)) for _ in names]
    shard = shard_of(by, model.shards)
    order = np.argsort(shard, kind="stable")
    ends = np.cumsum(np.bincount(shard, minlength=model.shards)).tolist()
    for i, (a, b) in enumerate(zip([0, *ends], ends)):
        if b > a and (kind, i) in model.filled:
            known = mapped(model.folder, f"keys-{kind}-{i}")
            places = order[a:b]
            at = np.minimum(np.searchsorted(known, keys[places]), len(known) - 1)
            hit = known[at] == keys[places]
            for values, name in zip(out, names):
                values[places[hit]] = mapped(model.folder, f"{name}-{i}")[at[hit]]
    return out


def token_scores(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of whole texts: whether training had it, log10 of its chance by smoothed counts, and its chance after the one before."""
    distinct, at = np.unique(np.append(hashes, END), return_inverse=True)
    at, before = at[:-1], np.concatenate([at[-1:], at[:-2]])
    seen, mass, kinds = find(model, 1, distinct, distinct >> HALF, ["counts-1", "mass", "before"])
    base = np.log10((seen + 0.1) / (model.n_tokens + 0.1 * (model.n_distinct + 1)))
    alone = (kinds - model.word_discounts[np.minimum(kinds, 3).astype(int)]) / max(1, model.n_bigrams) + model.floor()
    passed = np.where(seen > 0, mass / np.maximum(seen, 1), 1.0)
    keys, place = np.unique(bigrams(hashes), return_inverse=True)
    (pairs,) = find(model, 2, keys, keys, ["counts-2"])
    pairs = (pairs - model.bigram_discounts[np.minimum(pairs, 3).astype(int)])[place]
    chance = pairs / np.maximum(seen[before], 1) + passed[before] * alone[at]
    return seen[at] > 0, base[at], chance


def score_texts(model: Model, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """For each text: tokens, those seen in training, log10 probability by smoothed word counts, and by the model."""
    hashes, counts = tokens(texts)
    seen, base, chance = token_scores(model, hashes)
    return counts, sums(seen, counts), sums(base, counts), sums(np.log10(chance), counts)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, score_texts(model, batch.column("text")))], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: str, parts: int):
    """True for one in `parts` documents, chosen by the checksum of the id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of nine tenths of them; the rest is held out."""
    docs = documents(spark, folder)
    model = train(docs.where(~held_out("doc_id", 10)))
    return score(docs, model).select(
        "doc_id", held_out("doc_id", 10).alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
