"""Encode texts as the pieces of a SentencePiece BPE model, and decode them, with numpy alone.

BPE's result is the only path through a word on which each piece is one that BPE
itself leaves whole, and each two neighbours are what BPE makes of the two
together. A Viterbi pass finds it: words of equal length advance together,
character by character; hashes of the last 1 to n characters probe the sorted
keys of all pieces; a path that ends in a piece scores 1 if it holds and 0 if
not, and the maximum over all lengths leaves the backpointer.

A long word, such as a text without spaces, advances as many blocks at once. What
ends at a character depends only on what ends at the few before it, so a block
that starts somewhat early and there agrees with the block before it is right.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tracefold.llm.chunks import ChunkCache, chunks, sums
from tracefold.llm.tables import documents
from tracefold.llm.text import text_slices

BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.int64(1) << 60
SPACE = "▁"
NORMAL, UNKNOWN, BYTE = 1, 2, 6
#: Characters of a block, and how many earlier ones it starts. Many lengths divide the block, so blocks of a repeated character agree as well.
BLOCK, EARLY = 240, 64
#: Words that advance together in one pass hold at most so many characters.
PASS = 2_000_000


def character_values(codes: np.ndarray) -> np.ndarray:
    """A 64-bit value for each code point."""
    h = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Pieces:
    """The pieces of a model file and how BPE puts each together."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or spec.precompiled_charsmap or not spec.escape_whitespaces or spec.remove_extra_whitespaces:
            raise ValueError("only BPE models that leave texts as they are can be read")
        self.dummy_prefix = spec.add_dummy_prefix
        names, kinds = [p.piece for p in proto.pieces], np.array([p.type for p in proto.pieces])
        self.unknown = int(np.flatnonzero(kinds == UNKNOWN)[0])
        self.bytes = np.full(256, self.unknown, np.int32)
        for i in np.flatnonzero(kinds == BYTE).tolist():
            self.bytes[int(names[i][3:5], 16)] = i
        normal = np.flatnonzero(kinds == NORMAL)
        spelled = [n.encode() for n in names]
        for i in np.flatnonzero(kinds != NORMAL).tolist():
            spelled[i] = bytes([int(names[i][3:5], 16)]) if kinds[i] == BYTE else " ⁇ ".encode() if kinds[i] == UNKNOWN else b""
        self.spelled = pa.array([s.replace(SPACE.encode(), b" ") for s in spelled], pa.binary())
        scores = np.array([p.score for p in proto.pieces])
        # Merges happen by descending score. Rank 0 is for single characters.
        order = np.unique(-scores[normal], return_inverse=True)[1] + 1
        lengths = np.array([len(names[i]) for i in normal])
        self.longest = int(lengths.max())
        self.powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(self.longest, BASE)]))
        keys = np.array([self.key(names[i]) for i in normal.tolist()], np.uint64)
        at = np.argsort(keys)
        self.keys, self.ids, self.rank, self.length = keys[at], normal[at].astype(np.int32), order[at].astype(np.int64), lengths[at]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.keys >> np.uint64(42)] = True
        self._split({names[i]: int(r) for i, r in zip(normal.tolist(), order)}, [names[i] for i in self.ids.tolist()])

    def key(self, text: str) -> int:
        h = np.uint64(0)
        with np.errstate(over="ignore"):
            for v in character_values(np.array([ord(c) for c in text])):
                h = h * BASE + v
        return int(h)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key among the pieces, -1 where there is none."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def _split(self, ranks: dict[str, int], names: list[str]) -> None:
        """For each piece the two that BPE joins last, when that happens, and whether BPE leaves the piece whole."""
        place = {n: i for i, n in enumerate(names)}
        n = len(names)
        self.left, self.right = np.full(n, -1), np.full(n, -1)
        self.born, self.whole = np.zeros(n, np.int64), np.ones(n, bool)
        for i, name in enumerate(names):
            parts, latest = list(name), 0
            while len(parts) > 1:
                rank, j = min((ranks.get(a + b, NEVER), j) for j, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    self.whole[i] = False
                    break
                latest = max(latest, int(rank))
                if len(parts) == 2:
                    self.left[i], self.right[i] = place.get(parts[0], -1), place.get(parts[1], -1)
                parts[j : j + 2] = [parts[j] + parts[j + 1]]
            self.born[i] = latest

    def neighbours(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE leaves the border between pieces a and b, by their places; -1 is a character without a piece.

        Runs both pieces' joins backwards. At no time may what stands at either side of the border have a join that comes before their own next ones.
        """
        holds = np.ones(len(a), bool)
        live = np.flatnonzero((a >= 0) & (b >= 0))
        a, b = a[live], b[live]
        next_a, next_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(live):
            joined = self.find(self.keys[a] * self.powers[self.length[b]] + self.keys[b])
            when = np.where(joined >= 0, self.rank[joined], NEVER)
            # Of equal joins the leftmost comes first.
            breaks = (when < next_a) & (when <= next_b) & (when < NEVER)
            holds[live[breaks]] = False
            later_a = self.born[a] > self.born[b]
            part_a, part_b = self.right[a], self.left[b]
            back_a = later_a | ((self.born[a] == self.born[b]) & (part_a >= 0) & (part_b < 0))
            go = ~breaks & np.where(back_a, part_a >= 0, part_b >= 0)
            next_a = np.where(back_a, self.born[a], next_a)[go]
            next_b = np.where(back_a, next_b, self.born[b])[go]
            a, b, live = np.where(back_a, part_a, a)[go], np.where(back_a, b, part_b)[go], live[go]
        return holds

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, end to end, and the number for each. Spaces count as the model's space mark."""
        texts = [t.replace(" ", SPACE) for t in texts]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = np.cumsum(sizes) - sizes
        piece = self.paths(codes, begins, begins + sizes)
        length = np.where(piece >= 0, self.length[piece], 1)
        # Follow the backpointers of all texts at once, last pieces first.
        last = np.zeros(len(codes), bool)
        at = (begins + sizes - 1)[sizes > 0]
        floor = begins[sizes > 0]
        while len(at):
            last[at] = True
            at = at - length[at]
            at, floor = at[at >= floor], floor[at >= floor]
        spots = np.flatnonzero(last)
        ids = np.where(piece[spots] >= 0, self.ids[piece[spots]], -1)
        counts = sums(last, sizes)
        return self.with_bytes(ids, codes[spots], counts) if (ids < 0).any() else (ids, counts)

    def with_bytes(self, ids: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put a character's UTF-8 bytes where it has no piece."""
        owner = np.repeat(np.arange(len(counts)), counts)
        gaps = np.flatnonzero(ids < 0)
        spelled = [chr(c).encode("utf-8", "surrogatepass") for c in codes[gaps].tolist()]
        times = np.ones(len(ids), np.int64)
        times[gaps] = [len(s) for s in spelled]
        out = np.repeat(ids, times)
        out[out < 0] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        return out, np.bincount(np.repeat(owner, times), minlength=len(counts))

    def paths(self, codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each character of all words the place of the piece that ends there, -1 for one without a piece."""
        piece = np.full(len(codes), -1)
        back = np.arange(-self.longest, 0)
        block, early, shift, known = BLOCK, max(EARLY, 2 * self.longest), 0, np.zeros(len(begins), np.int64)
        while len(begins):
            blocks = np.maximum(1, -(-(ends - begins - early) // block))
            left = blocks - known
            word = np.repeat(np.arange(len(begins)), left)
            nth = np.arange(len(word)) - np.repeat(np.cumsum(left) - left - known, left)
            start = begins[word] + nth * block
            own, stop = start + np.where(nth > 0, early, 0), np.minimum(start + block + early, ends[word])
            start -= np.where(nth > 0, shift, 0)
            later = np.flatnonzero(nth > 0)
            seen = np.empty((len(later), self.longest), np.int64)
            for rows, spots, found in self.advance(codes, start, stop):
                inside = (spots >= own[rows, None]) & (spots < stop[rows, None])
                piece[spots[inside]] = found[inside]
                some = np.flatnonzero(nth[rows] > 0)
                seen[np.searchsorted(later, rows[some])] = found[some[:, None], (own - start)[rows[some], None] + back]
            wrong = later[(seen != piece[own[later, None] + back]).any(1)]
            known = blocks.copy()
            np.minimum.at(known, word[wrong], nth[wrong])
            again = known < blocks
            begins, ends, known, shift = begins[again], ends[again], known[again], shift + 1
            # Repeated characters agree once blocks start at the right one of them. What never agrees takes longer blocks, at last whole words.
            if shift > self.longest or block > BLOCK:
                block, early, shift, known = 8 * block, 8 * early, 0, np.zeros(len(begins), np.int64)
        return piece

    def advance(self, codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(rows, their characters' places, the pieces that end there) for groups of about equal length; places past a row's stop are to be left."""
        sizes = stops - starts
        step = np.where(sizes > 16, 1 << np.maximum(np.log2(np.maximum(sizes, 1)).astype(np.int64) - 1, 0), 1)
        sizes = -(-sizes // step) * step
        for size in np.unique(sizes[sizes > 0]).tolist():
            rows = np.flatnonzero(sizes == size)
            for part in np.array_split(rows, -(-len(rows) * size // PASS)):
                spots = starts[part, None] + np.arange(size)
                yield part, spots, self.viterbi(codes[np.minimum(spots, len(codes) - 1)])

    def viterbi(self, codes: np.ndarray) -> np.ndarray:
        """For words of equal length: the piece that ends at each character on the one path that holds."""
        n, size = codes.shape
        values = character_values(codes)
        piece = np.full((n, size), -1)
        hashes = np.zeros((n, size + 1), np.uint64)
        for i in range(size):
            hashes[:, i + 1] = hashes[:, i] * BASE + values[:, i]
        for end in range(1, size + 1):
            best = np.zeros(n, np.int8)
            for k in range(min(end, self.longest), 0, -1):
                keys = hashes[:, end] - hashes[:, end - k] * self.powers[k]
                ok = np.flatnonzero((best == 0) & (self.maybe[keys >> np.uint64(42)] | (k == 1)))
                found = self.find(keys[ok])
                real = (found >= 0) & self.whole[found] | (k == 1)
                if end > k:
                    real[real] = self.neighbours(piece[ok[real], end - k - 1], found[real])
                ok, found = ok[real], found[real]
                best[ok] = 1
                piece[ok, end - 1] = found
        return piece

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of piece ids."""
        flat = self.spelled.take(ids.flatten())
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))]), pa.int32()), flat), b"")
        # What the encoder put before the text goes.
        return pc.binary_replace_slice(joined, 0, 1, b"") if self.dummy_prefix else joined


#: Chunks whose ids a worker keeps, also while it does other work.
CACHED_CHUNKS = 300_000


@lru_cache(maxsize=1)
def loaded(model: bytes) -> tuple[Pieces, ChunkCache]:
    pieces = Pieces(model)
    return pieces, ChunkCache(pieces.encode, CACHED_CHUNKS)


#: BPE may join spaces that follow each other, so such texts are cut before the first of them only.
_UNSAFE, _CUT = f"  |{SPACE}", re.compile(f"(?<=[^ {SPACE}])(?= )")


def encode_texts(model: bytes, texts: pa.Array) -> pa.ListArray:
    """Lists of piece ids. A null text counts as empty and has none."""
    pieces, cache = loaded(model)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if pieces.dummy_prefix:
        nothing, space = pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
    found, counts = chunks(texts, _UNSAFE, _CUT)
    ids, lengths = cache.lookup(found)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sums(lengths, counts))]), pa.int32()), pa.array(ids, pa.int32()))


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_pieces, pieces, round_trip) for every row of `docs` (doc_id, text).

    pieces are the ids that the model's own library gives. round_trip tells
    whether decoding them returns the text; it doesn't for texts that hold the
    model's space mark. A null text has no pieces and counts as empty. The model
    file is read here and sent to the tasks.
    """
    model = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids = encode_texts(model, batch.column("text"))
            same = pc.equal(loaded(model)[0].decode(ids), pc.fill_null(batch.column("text").cast(pa.binary()), b""))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.list_value_length(ids), ids, same], names=["doc_id", "n_pieces", "pieces", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_pieces int, pieces array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table as SentencePiece ids."""
    return encode_documents(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
