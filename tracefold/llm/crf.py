"""A linear-chain conditional random field with two tags, over many chains at once.

Each token has a few hashed features, and its score for tag 1 is the sum of their
weights; a pair of neighbours adds a weight for both tags. Chains are the rows of
a matrix, so each step of the forward and backward passes is one for all chains.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Field(NamedTuple):
    """weights: by feature; steps: 2 x 2 scores of a tag after another; first: scores of a chain's first tag."""

    weights: np.ndarray
    steps: np.ndarray
    first: np.ndarray


def marginals(field: Field, scores: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of tag 1 for each token, and the summed chances of each pair of tags.

    scores: (chains, length), for tag 1; mask: which tokens exist, from the left of each chain on.
    """
    n, length = scores.shape
    emit = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=2)
    steps = np.exp(field.steps)
    ahead, back = np.empty((length, n, 2)), np.ones((length, n, 2))
    for t in range(length):
        new = (np.exp(field.first) if t == 0 else ahead[t - 1] @ steps) * emit[:, t]
        new /= new.sum(axis=1, keepdims=True)
        ahead[t] = new if t == 0 else np.where(mask[:, t, None], new, ahead[t - 1])
    pairs = np.zeros((2, 2))
    for t in range(length - 1, 0, -1):
        after = emit[:, t] * back[t]
        new = after @ steps.T
        both = ahead[t - 1][:, :, None] * steps * after[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True))[mask[:, t]].sum(axis=0)
        back[t - 1] = np.where(mask[:, t, None], new / new.sum(axis=1, keepdims=True), 1.0)
    chance = ahead * back
    return (chance[:, :, 1] / chance.sum(axis=2)).T * mask, pairs


def fit(features: np.ndarray, mask: np.ndarray, tags: np.ndarray, size: int, rounds: int = 8, batch: int = 512, rate: float = 0.3, decay: float = 1e-4, seed: int = 5) -> Field:
    """Weights for chains of known tags by AdaGrad. features: (chains, length, features of a token) below `size`."""
    field = Field(np.zeros(size), np.zeros((2, 2)), np.zeros(2))
    squares = [np.full(x.shape, 1e-2) for x in field]
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        order = rng.permutation(len(features))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            own, here, want = features[rows], mask[rows], tags[rows] * mask[rows]
            found, pairs = marginals(field, field.weights[own].sum(axis=2), here)
            off = (found - want) / len(rows)
            slopes = [np.bincount(own.reshape(-1), np.repeat(off.reshape(-1), own.shape[2]), size), None, np.array([-off[:, 0].sum(), off[:, 0].sum()])]
            seen = np.zeros((2, 2))
            np.add.at(seen, (want[:, :-1][here[:, 1:]].astype(int), want[:, 1:][here[:, 1:]].astype(int)), 1)
            slopes[1] = (pairs - seen) / len(rows)
            for values, square, slope in zip(field, squares, slopes):
                slope = slope + decay * values
                square += slope**2
                values -= rate * slope / np.sqrt(square)
    return field
