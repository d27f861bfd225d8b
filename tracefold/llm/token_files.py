"""Tokenized documents in compact files, ordered by document id.

The files are a Parquet table with one row per frame (see `rans`), so that
Spark's writers and readers carry them to and from any store, and a lost
task's frames are written again. Nothing is gathered beyond one frame.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracefold.llm import rans
from tracefold.llm.chunks import ChunkCache, chunks, sums
from tracefold.llm.tables import documents
from tracefold.llm.text import text_slices
from tracefold.sources.tables import run_folder

FRAME_IDS = 1 << 21
SLICE_BYTES = 4 << 20
#: White space as byte-level tokenizers see it. A space between two of these may not start a token.
_WHITE = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_UNSAFE = f"{_WHITE} (?:{_WHITE}|$)"
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: No token of a byte-level tokenizer holds a letter and a mark after it, apostrophes aside.
_MARKS = r"([A-Za-zÀ-ÖØ-öø-ɏ])([.,;:!?%$#&*|])"

FRAMES = pa.schema(
    [("part", pa.int32()), ("frame", pa.int32()), ("n_ids", pa.int64()), ("ids_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64()))]
    + [("bits", pa.int32()), ("table", pa.binary()), ("words", pa.binary()), ("block_words", pa.list_(pa.int64())), ("states", pa.binary()), ("places", pa.binary()), ("checksums", pa.list_(pa.int64()))]
)
FRAMES_SQL = "part int, frame int, n_ids long, ids_before long, doc_ids array<long>, doc_lengths array<long>, bits int, table binary, words binary, block_words array<long>, states binary, places binary, checksums array<long>"


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> tuple[ChunkCache, str | None]:
    """The tokenizer, and a pattern of the tokens that it looks for in a text before all others, such as <|endoftext|>."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    added = "|".join(re.escape(x.content) for x in tokenizer.get_added_tokens_decoder().values())

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, counts.sum()), counts

    return ChunkCache(encode), added or None


def tokenize(texts: pa.Array, definition: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, end to end and each closed by `end_id`, and the number for each text."""
    cache, added = _tokenizer(definition)
    found, counts = chunks(texts, _UNSAFE, _CUT, _MARKS, added)
    ids, lengths = cache.lookup(found)
    n = sums(lengths, counts)
    return np.insert(ids, np.cumsum(n), end_id), n + 1


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Write the token ids of `docs` (doc_id, text) to `path`, in ascending order of doc_id.

    A null text has only the end id. Rows that share a doc_id are kept, in the
    order of their texts. The tokenizer file is read here and sent to the tasks.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, frame, before = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            nonlocal frame, before, held
            ids, lengths, docs = (np.concatenate(x) for x in zip(*held))
            row = {"part": part, "frame": frame, "ids_before": before, "doc_ids": docs.tolist(), "doc_lengths": lengths.tolist()} | rans.pack(ids)
            frame, before, held = frame + 1, before + len(ids), []
            return pa.RecordBatch.from_pylist([row], FRAMES)

        for batch in text_slices(batches, most=SLICE_BYTES):
            held.append((*tokenize(batch.column("text"), definition, end_id), batch.column("doc_id").to_numpy()))
            if sum(len(x[0]) for x in held) >= FRAME_IDS:
                yield packed()
        if held:
            yield packed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, FRAMES_SQL).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of token files: doc_id, start, n_tokens, ids_crc32.

    start counts the ids of all documents before it. ids_crc32 is the checksum of
    its ids as little-endian unsigned 32-bit integers, taken from the decoded ids.
    """
    frames = spark.read.schema(FRAMES_SQL).parquet(path)
    parts = frames.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offsets = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, lengths = rans.unpack(row), np.array(row["doc_lengths"])
                ends = np.cumsum(lengths)
                whole = memoryview(ids.astype("<u4")).cast("B")
                checks = [zlib.crc32(whole[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), row["doc_lengths"])]
                yield pa.RecordBatch.from_pydict(
                    {"part": np.full(len(ends), row["part"], np.int32), "doc_id": row["doc_ids"], "start": row["ids_before"] + ends - lengths, "n_tokens": lengths, "ids_crc32": checks}
                )

    decoded = frames.mapInArrow(read, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return decoded.join(offsets, "part").select("doc_id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize the documents table into token files and read every document's place and checksum back."""
    path = run_folder(spark, "token-files")
    write_token_files(documents(spark, folder), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path)
