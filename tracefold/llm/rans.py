"""Token ids packed by a static range asymmetric numeral system.

A frame holds the ids of many documents. They are dealt over independent
blocks, each with its own stream of 32-bit words and `LANES` interleaved coder
states; all blocks share the frame's frequency table. Every `CHECKPOINT` steps
the states and the streams' positions are kept, so a reader can start at any
checkpoint, or run all of them side by side as `unpack` does. Each block has a
checksum of its ids.
"""

from __future__ import annotations

import zlib
from typing import Any

import numpy as np

BLOCKS, LANES, CHECKPOINT = 8, 256, 256
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
MASK = np.uint64(0xFFFFFFFF)


def frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Shares of 2**bits slots in proportion to the counts, at least one for each id that occurs."""
    slots = 1 << bits
    share = np.where(counts > 0, np.maximum(1, counts * (slots / max(1, counts.sum()))), 0).astype(np.int64)
    over = int(share.sum()) - slots
    while over > 0:
        largest = np.argsort(-share, kind="stable")[:over]
        largest = largest[share[largest] > 1]
        share[largest] -= 1
        over -= len(largest)
    share[np.argmax(share)] -= over
    return share


def pack(ids: np.ndarray) -> dict[str, Any]:
    """The frame of some ids, at least one."""
    n, lanes = len(ids), BLOCKS * LANES
    counts = np.bincount(ids)
    bits = max(16, int(np.count_nonzero(counts)).bit_length() + 2)
    share = frequencies(counts, bits)
    first = np.concatenate([[0], np.cumsum(share)[:-1]]).astype(np.uint64)
    share = share.astype(np.uint64)
    steps = -(-n // lanes)
    # Block b holds a run of ids; in it, step t has one id for each lane. Missing ids at the end repeat the most frequent one.
    grid = np.full(steps * lanes, np.argmax(share), np.int64)
    grid[:n] = ids
    blocks = grid.reshape(BLOCKS, steps, LANES)
    state = np.full((BLOCKS, LANES), LOW, np.uint64)
    words: list[np.ndarray] = []
    owners: list[np.ndarray] = []
    written = np.zeros(BLOCKS, np.int64)
    saved, places = [], []
    shift, limit = np.uint64(bits), np.uint64(63 - bits)
    for t in range(steps - 1, -1, -1):
        row = blocks[:, t]
        f = share[row]
        full = state >= (f << limit)
        words.append((state[full] & MASK).astype(np.uint32))
        owners.append(np.repeat(np.arange(BLOCKS, dtype=np.uint8), here := full.sum(axis=1)))
        written += here
        state = np.where(full, state >> WORD, state)
        whole = state // f
        state = (whole << shift) + (state - whole * f) + first[row]
        if t % CHECKPOINT == 0:
            saved.append(state.copy())
            places.append(written.copy())
    stream, owner = np.concatenate(words[::-1]), np.concatenate(owners[::-1])
    return {
        "n_ids": n,
        "bits": bits,
        "table": zlib.compress(share.astype("<u4").tobytes(), 1),
        "words": stream[np.argsort(owner, kind="stable")].astype("<u4").tobytes(),
        "block_words": written.tolist(),
        "states": np.stack(saved[::-1]).astype("<u8").tobytes(),
        "places": (written - np.stack(places[::-1])).astype("<i8").tobytes(),
        "checksums": [zlib.crc32(b.astype("<u4").tobytes()) for b in blocks],
    }


def unpack(frame: dict[str, Any]) -> np.ndarray:
    """The ids of a frame. Raises ValueError if a block's checksum doesn't fit."""
    n, bits = frame["n_ids"], frame["bits"]
    share = np.frombuffer(zlib.decompress(frame["table"]), "<u4").astype(np.uint64)
    first = np.concatenate([[0], np.cumsum(share)[:-1]]).astype(np.uint64)
    slot = np.repeat(np.arange(len(share), dtype=np.uint32), share.astype(np.int64))
    steps = -(-n // (BLOCKS * LANES))
    state = np.frombuffer(frame["states"], "<u8").reshape(-1, BLOCKS, LANES).astype(np.uint64)
    begins = np.concatenate([[0], np.cumsum(frame["block_words"])[:-1]])
    at = np.frombuffer(frame["places"], "<i8").reshape(-1, BLOCKS) + begins
    words = np.concatenate([np.frombuffer(frame["words"], "<u4"), np.zeros(1, np.uint32)]).astype(np.uint64)
    parts = len(state)
    out = np.zeros((BLOCKS, parts * CHECKPOINT, LANES), np.uint32)
    shift, below = np.uint64(bits), np.uint64((1 << bits) - 1)
    for t in range(min(CHECKPOINT, steps)):
        if (parts - 1) * CHECKPOINT + t >= steps and len(state) == parts:  # the last part is shorter
            state, at = state[:-1], at[:-1]
        place = state & below
        ids = slot[place]
        out[:, t : len(state) * CHECKPOINT : CHECKPOINT] = ids.transpose(1, 0, 2)
        state = share[ids] * (state >> shift) + place - first[ids]
        need = state < LOW
        rank = np.cumsum(need, axis=2)
        more = words[np.where(need, at[:, :, None] + rank - 1, -1)]
        state = np.where(need, (state << WORD) | more, state)
        at = at + rank[:, :, -1]
    blocks = out[:, :steps]
    for b, checksum in zip(blocks, frame["checksums"], strict=True):
        if zlib.crc32(b.astype("<u4").tobytes()) != checksum:
            raise ValueError("a block of token ids is damaged")
    return blocks.reshape(-1)[:n]
