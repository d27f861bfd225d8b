"""Mine phrases that occur often and hold together, by Toivonen's method.

Part of the documents propose phrases: what occurs there more often than a lowered
bound. A pass over all documents then counts the proposed phrases and their
negative border exactly. The border holds the phrases that weren't proposed though
both of their parts, the phrase without its last and without its first word, were.
A phrase can only be frequent if its parts are, so the count is complete unless a
border phrase turns out frequent. Then it joins the proposed ones, and a further
pass counts what it adds, until a pass finds none. How the sample falls thus
changes the number of passes, never the result.

Tasks tell proposed phrases from others by a table of bits at hashed places. It has
a fixed greatest size; a full one lets more phrases through to the count, which
costs time and changes nothing else.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracefold.llm import terms
from tracefold.llm.tables import documents, short_batches
from tracefold.llm.terms import BATCH_ROWS, in_language, split
from tracefold.llm.text import mix, text_slices
from tracefold.sources.tables import stored

LONGEST = 4
WORDS = [f"w{i}" for i in range(LONGEST)]
CHUNK_WORDS = 1_000_000
MOST_BITS = 28
BUCKET_BITS = 15

_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_APART = _ENDS | np.isin(np.arange(256), list(b" \t"))


def longer(keys: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of phrases that go on by one word."""
    return mix(keys * np.uint64(0x9E3779B97F4A7C15) + last)


def is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set; the highest bits of a key are its place."""
    place = keys >> np.uint64(64 - (len(bits) * 8).bit_length() + 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def with_language(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    return docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("language"))


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, key, word, n): how often each word occurs in each language; key is its hash there."""
    return with_language(docs).mapInArrow(lambda batches: terms.count_words(batches, _APART), terms.COUNTED).groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, known: np.ndarray | None = None, counted: np.ndarray | None = None) -> DataFrame:
    """(w0, w1, w2, w3, n): how often each phrase of two to four words occurs; missing words are 0.

    With `known`, only phrases whose parts both have their bits set there, and
    not both in `counted`. Without it, all phrases of two and three words.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((known, counted))

    def tally(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        words, piece = map(np.concatenate, zip(*held))
        held.clear()
        known, counted = shared.value
        keys = words
        for size in range(2, LONGEST + 1 if known is not None else LONGEST):
            n = len(words) - size + 1
            if n <= 0:
                break
            wanted = piece[size - 1 :] == piece[:n]
            if known is not None:
                has = is_set(known, keys)
                wanted &= has[:-1] & has[1:]
            if counted is not None:
                had = is_set(counted, keys)
                wanted &= ~(had[:-1] & had[1:])
            keys = longer(keys[:-1], words[size - 1 :])
            places = np.flatnonzero(wanted)
            _, first, total = np.unique(keys[places], return_index=True, return_counts=True)
            first = places[first]
            for i in range(0, len(first), BATCH_ROWS):
                at = first[i : i + BATCH_ROWS]
                own = [words[at + j].view(np.int64) if j < size else np.zeros(len(at), np.int64) for j in range(LONGEST)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, own), pa.array(total[i : i + BATCH_ROWS])], names=[*WORDS, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        pieces = n = 0
        for batch in text_slices(batches):
            found, data = split(batch.column("text"), _APART)
            text = np.repeat(np.arange(len(found.counts)), found.counts)
            piece = np.cumsum(_ENDS[data], dtype=np.int64)[found.starts] + text + pieces if len(text) else text
            held.append((in_language(found, batch.column("language").to_numpy()), piece))
            pieces += int(_ENDS[data].sum()) + len(found.counts)
            n += len(piece)
            if n >= CHUNK_WORDS:
                yield from tally(held)
                n = 0
        if held:
            yield from tally(held)

    schema = ", ".join(f"{w} long" for w in WORDS) + ", n long"
    return with_language(docs).select("text", "language").mapInArrow(run, schema).groupBy(*WORDS).agg(F.sum("n").alias("n"))


def keyed(phrases: DataFrame) -> DataFrame:
    """(key) of each row of `phrases`, which has some or all of the columns for words."""
    names = [w for w in WORDS if w in phrases.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_numpy().view(np.uint64) for c in batch.columns]
            keys = columns[0]
            for c in columns[1:]:
                keys = np.where(c != 0, longer(keys, c), keys)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["key"])

    return phrases.select(*names).mapInArrow(run, "key long")


def bit_table(keys: DataFrame, size: int) -> np.ndarray:
    """2^size bits, packed, with those of `keys` set. They are put together in Spark, so this alone reaches the driver."""
    place = F.shiftrightunsigned("key", 64 - size) + 1
    parts = keys.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
    bits = np.zeros(1 << size >> 3, np.uint8)
    for r in parts.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        at = (r["bucket"] - 1) << (BUCKET_BITS - 3)
        bits[at : at + len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)[: len(bits) - at]
    return bits


def frequent_phrases(docs: DataFrame, words: DataFrame, support: int = 30, parts: int = 8) -> DataFrame:
    """(w0, w1, w2, w3, n) of all phrases of two to four words that occur `support` times or more in their language.

    `words` is the result of `count_words`. One in `parts` documents proposes phrases.
    """
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)
    lowered = max(2, support // (2 * parts))
    proposed = stored(keyed(count_phrases(sample).where(F.col("n") >= lowered)).union(keyed(words.where(F.col("n") >= support).select(F.col("key").alias("w0")))), "proposed")
    size = min(MOST_BITS, max(BUCKET_BITS, math.ceil(math.log2(16 * proposed.count() + 1))))
    known, counted, found = bit_table(proposed, size), None, []
    while True:
        found.append(stored(count_phrases(docs, known, counted).where(F.col("n") >= support), "phrases"))
        border = bit_table(keyed(found[-1].where(f"{WORDS[-1]} = 0")), size)
        if not (border & ~known).any():
            break
        known, counted = known | border, known
    whole = found[0]
    for more in found[1:]:
        whole = whole.union(more)
    return whole


def collocations(docs: DataFrame, support: int = 30, most: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `most` best phrases of each language of `docs` (doc_id, text, lang).

    Texts, with A-Z lowered, are parted into pieces at . , ; : ! ? and line ends,
    and those into words at spaces and tabs. A candidate has two to four words and
    occurs a >= `support` times. Cut after one of its words, its parts occur l and r
    times, and the cut with the lowest score floor(2000000 a / (l + r)) counts, of
    equal ones the first. Candidates that lie in a longer one at least 80% as
    frequent are left out. n is the number of words of the language. Ties go to the
    more frequent phrase, then to the first in byte order.

    A null text is an empty one, a null language is "und". Each row counts, also
    if given twice. Words are compared by hashes of 64 bits.
    """
    with short_batches(docs.sparkSession):
        words = stored(count_words(docs), "words")
        phrases = frequent_phrases(docs, words, support)
    filled = F.filter(F.array(*WORDS), lambda w: w != 0)
    candidates = stored(phrases.select(filled.alias("p"), F.col("n").alias("a")), "candidates")
    known = candidates.unionByName(words.where(F.col("n") >= support).select(F.array("key").alias("p"), F.col("n").alias("a")))

    cuts = candidates.select("p", "a", F.explode(F.sequence(F.lit(1), F.size("p") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("p", F.lit(1), F.col("k")), "rest": F.slice("p", F.col("k") + 1, F.size("p") - F.col("k"))})
    cuts = cuts.join(known.select(F.col("p").alias("first"), F.col("a").alias("l")), "first").join(known.select(F.col("p").alias("rest"), F.col("a").alias("r")), "rest")
    cuts = cuts.withColumn("score", F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)").cast("long"))
    scored = cuts.groupBy("p", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("p", "a", "cut.l", "cut.r", "cut.score")

    inner = candidates.where(F.size("p") > 2).select("p", "a", F.explode(F.sequence(F.lit(2), F.size("p") - 1)).alias("size"))
    inner = inner.select("p", "a", "size", F.explode(F.sequence(F.lit(1), F.size("p") - F.col("size") + 1)).alias("at"))
    holding = inner.groupBy(F.slice("p", F.col("at"), F.col("size")).alias("p")).agg(F.max("a").alias("longer"))
    free = scored.join(holding, "p", "left").where(F.col("longer").isNull() | (F.col("longer").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * 80)).drop("longer")

    # Only phrases that can be among the best, ties included, get their words back.
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    placed = free.join(words.select("lang", F.col("key").alias("start")), F.col("start") == F.col("p")[0]).drop("start")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    near = placed.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= most).drop("rank")
    spelled = near.select("*", F.posexplode("p").alias("at", "key")).join(words.select("key", "word"), "key")
    spelled = spelled.groupBy("lang", "p", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = spelled.withColumn("phrase", F.array_join("words.word", " ")).join(totals, "lang")
    return named.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language of the documents table."""
    return collocations(documents(spark, folder))
