"""Find toxic words in documents with a conditional random field, and score the documents by them.

Labels are given for documents only. All labelled documents are counted to list the
words and word beginnings that stand in toxic ones and hardly any other. The list
tags the tokens of a bounded sample, on which the field is fitted. From a word's
surroundings and beginning it also learns forms that the list lacks; listed words
count as toxic whether the sample has them or not. A document's score comes from
its tokens' marginal chances.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.llm.crf import Field, fit, marginals
from tracefold.llm.ngram_model import held_out
from tracefold.llm.tables import documents, short_batches
from tracefold.llm.text import MULTIPLIER, Words, mix, prefix_hashes, text_bytes, text_slices, words
from tracefold.sources.tables import stored

CHAIN = 32
FEATURES = 1 << 18
SAMPLE = 1000
SLICE_BYTES = 1 << 20
#: Features that a word has from its own letters.
FORMS = 4


class Tagger(NamedTuple):
    """field: tags tokens; listed: ascending hashes of toxic words and beginnings; document: weights of a constant, the greatest chance's log-odds and the log of the summed chances."""

    field: Field
    listed: np.ndarray
    document: np.ndarray


def token_features(found: Words) -> np.ndarray:
    """Hashes of each word, its first 4, 5 and 6 bytes, and the words before and after it, case aside."""
    own, ends = found.hashes, np.cumsum(found.counts)
    first, last = (ends - found.counts)[found.counts > 0], ends[found.counts > 0] - 1
    before, after = np.roll(own, 1), np.roll(own, -1)
    before[first], after[last] = 0, 0
    return np.stack([own, *(prefix_hashes(found, n) for n in (4, 5, 6)), mix(before + np.uint64(1)), mix(after + np.uint64(2))], axis=1)


def chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers of chains of up to CHAIN neighbours within a text, and which of them exist."""
    per_text = -(-counts // CHAIN)
    ends = np.repeat(np.cumsum(counts), per_text)
    number = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    at = (np.repeat(np.cumsum(counts) - counts, per_text) + number * CHAIN)[:, None] + np.arange(CHAIN)
    mask = at < ends[:, None]
    return np.where(mask, at, 0), mask


def token_chances(field: Field, listed: np.ndarray, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Chance that each token is toxic. A listed one scores at least what gives it a chance of 95% among clean words."""
    scores = field.weights[(features % np.uint64(FEATURES)).astype(np.int64)].sum(axis=1)
    into, out_of = max(field.steps[0, 0] - field.steps[0, 1], field.first[0] - field.first[1]), max(field.steps[0, 0] - field.steps[1, 0], 0)
    scores = np.where(tag(features, listed), np.maximum(scores, 3 + into + out_of), scores)
    at, mask = chains(counts)
    out = np.zeros(len(features))
    if len(at):
        out[at[mask]] = marginals(field, scores[at], mask)[0][mask]
    return out


def word_chances(field: Field, listed: np.ndarray, texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of all texts, and the chance that each is toxic."""
    found = words(texts, fold=True)
    return found, token_chances(field, listed, token_features(found), found.counts)


def summaries(chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What a document's score is made of; see Tagger."""
    most, total = np.zeros(len(counts)), np.zeros(len(counts))
    if len(chances):
        starts = (np.cumsum(counts) - counts)[counts > 0]
        most[counts > 0], total[counts > 0] = np.maximum.reduceat(chances, starts), np.add.reduceat(np.where(chances > 0.1, chances, 0), starts)
    most = np.clip(most, 1e-4, 1 - 1e-4)
    return np.stack([np.ones(len(counts)), np.log(most / (1 - most)), np.log1p(total)], axis=1)


def tag(features: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Tokens whose word or beginning is listed."""
    if not len(listed):
        return np.zeros(len(features), bool)
    own = features[:, :FORMS]
    return (listed[np.minimum(np.searchsorted(listed, own), len(listed) - 1)] == own).any(axis=1)


def form_counts(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words and beginnings, and how many toxic texts and how many others have each. All texts have form 0."""
    found = words(texts, fold=True)
    forms = np.concatenate([np.zeros(len(toxic), np.uint64), token_features(found)[:, :FORMS].reshape(-1)])
    owner = np.concatenate([np.arange(len(toxic)), np.repeat(np.arange(len(toxic)), found.counts * FORMS)])
    once = np.unique(mix(forms + owner.astype(np.uint64) * np.uint64(MULTIPLIER)), return_index=True)[1]
    values, place = np.unique(forms[once], return_inverse=True)
    bad = np.bincount(place, toxic[owner[once]], len(values)).astype(np.int64)
    return values, bad, np.bincount(place, minlength=len(values)) - bad


def toxic_forms(docs: DataFrame, rows: DataFrame) -> np.ndarray:
    """Ascending hashes of words and beginnings that are 20 times as frequent in toxic documents as in others.

    All documents in `rows` (doc_id, toxic) count, equal texts once. A form must be
    in so many toxic ones that by chance less than one of all forms would be.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SLICE_BYTES):
            forms, bad, good = form_counts(batch.column("text"), pc.equal(batch.column("toxic"), 1).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([pa.array(forms.view(np.int64)), pa.array(bad), pa.array(good)], names=["form", "bad", "good"])

    first = docs.select("doc_id", F.xxhash64("text").alias("copy")).join(rows, "doc_id").groupBy("copy", "toxic").agg(F.min("doc_id").alias("doc_id"))
    labelled = docs.select("doc_id", "text").join(first, "doc_id").select("text", "toxic")
    summed = labelled.mapInArrow(count, "form long, bad long, good long").groupBy("form").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    with short_batches(docs.sparkSession):
        counts = stored(summed, "word-forms")
    whole = counts.where("form = 0").first()
    if whole is None or not whole.bad or not whole.good:
        return np.empty(0, np.uint64)
    share, seen = whole.bad / (whole.bad + whole.good), F.col("bad") + F.col("good")
    # Chernoff's bound for the chance of as many toxic documents among those that have the form.
    surprise = F.col("bad") * F.log(F.col("bad") / seen / share) + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / seen / (1 - share))).otherwise(0)
    frequent = (F.col("bad") + 0.1) / (whole.bad + 0.2) >= 20 * (F.col("good") + 0.1) / (whole.good + 0.2)
    listed = counts.where(F.col("bad") > 0).where(frequent & (surprise >= math.log(counts.count()))).select("form").toArrow()
    return np.sort(listed["form"].to_numpy().view(np.uint64))


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / len(y) + penalty * w
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + penalty * np.eye(len(w)), slope)
    return w


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Tagger:
    """List toxic words by all labelled documents, and fit a tagger on the whole texts of some.

    These are at most `most` documents with `toxic` 1 and as many with 0, chosen by a hash of the id.
    """
    rows = labels.where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    sample = None
    for t in (0, 1):
        part = rows.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        sample = part if sample is None else sample.union(part)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic").toArrow().combine_chunks().sort_by("doc_id")
    toxic = texts["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return Tagger(Field(np.zeros(FEATURES), np.zeros((2, 2)), np.zeros(2)), np.empty(0, np.uint64), np.array([3.0 if len(toxic) and toxic.all() else -3.0, 0, 0]))
    listed = toxic_forms(docs, rows)
    # The sample too is read slice by slice; only numbers below FEATURES stay of its tokens.
    parts = []
    for batch in text_slices(texts.to_batches(), most=SLICE_BYTES):
        found = words(batch.column("text"), fold=True)
        features = token_features(found)
        parts.append(((features % np.uint64(FEATURES)).astype(np.int32), tag(features, listed), found.counts))
    numbers, tags, counts = map(np.concatenate, zip(*parts))
    at, mask = chains(counts)
    # All chains with a tagged token, and as many others.
    some = (tags[at] & mask).any(axis=1)
    rng = np.random.default_rng(5)
    rest = np.flatnonzero(~some)
    chosen = np.concatenate([np.flatnonzero(some), rng.choice(rest, min(len(rest), 2 * int(some.sum()) + 100), replace=False)])
    field = fit(numbers[at[chosen]], mask[chosen], tags[at[chosen]], FEATURES)
    field = field._replace(weights=field.weights.astype(np.float32))
    known = []
    for batch in text_slices(texts.to_batches(), most=SLICE_BYTES):
        found, chances = word_chances(field, listed, batch.column("text"))
        known.append(summaries(chances, found.counts))
    return Tagger(field, listed, logistic(np.concatenate(known), toxic))


def judge(tagger: Tagger, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """Score of each text, and the places of its toxic words."""
    found, chances = word_chances(tagger.field, tagger.listed, texts)
    score = 1 / (1 + np.exp(-np.clip(summaries(chances, found.counts) @ tagger.document, -30, 30)))
    data, offsets = text_bytes(texts)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    bad = np.flatnonzero(chances >= 0.5)
    begins = characters[offsets[np.searchsorted(offsets, found.starts[bad], "right") - 1]]
    spans = pa.StructArray.from_arrays([pa.array(characters[found.starts[bad]] - begins), pa.array(characters[found.ends[bad]] - begins)], ["start", "end"])
    owned = np.searchsorted(bad, np.concatenate([[0], np.cumsum(found.counts)]))
    return score, pa.ListArray.from_arrays(pa.array(owned, pa.int32()), spans)


def score_toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """(doc_id, score, spans) for every row of `docs` (doc_id, text).

    score is the chance, from 0 to 1, that a document is labelled as toxic. spans
    are the places of words that are more likely toxic than not: first character
    and the one after the last. Null and empty texts have the score of a text
    without toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SLICE_BYTES):
            score, spans = judge(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), spans], names=["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, spans array<struct<start: long, end: long>>")


def without_toxic(docs: DataFrame, tagger: Tagger, limit: float = 0.5) -> DataFrame:
    """The rows of `docs` whose text scores below the limit, with all columns."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SLICE_BYTES):
            yield batch.filter(pa.array(judge(shared.value, batch.column("text"))[0] < limit))

    return docs.mapInArrow(run, docs.schema)


def learned(docs: DataFrame, labels: DataFrame) -> Tagger:
    """A tagger from the labelled documents that are not held out, four fifths of all."""
    return train(docs, labels.where(~held_out("doc_id", 5)))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = documents(spark, folder)
    scored = score_toxicity(docs, learned(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
