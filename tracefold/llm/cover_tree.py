"""A cover tree over points of the unit sphere, and the pairs of points within a distance.

Level by level, a node's points are covered by balls of half its radius; the
balls' centres are its children, and each keeps the greatest distance to any
point below it. Two nodes whose centres lie further apart than the wanted
distance and both of these together can't hold a pair, so the traversal of two
trees leaves them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Slack for rounding in distances that only prune.
SLACK = 1e-6


@dataclass
class Node:
    """centre: a point's row; reach: greatest distance from it to any point below; children: none for a single point."""

    centre: int
    reach: float = 0.0
    children: list[Node] = field(default_factory=list)

    def prepare(self, points: np.ndarray) -> Node:
        self.rows = np.array([c.centre for c in self.children])
        self.centres = points[self.rows]
        self.reaches = np.array([c.reach for c in self.children])
        self.single = np.array([not c.children for c in self.children])
        return self


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def build(points: np.ndarray, rows: np.ndarray | None = None, radius: float = 2.0) -> Node:
    """The tree of some unit vectors, at least one; the first row is the root's centre.

    Points that only rounding tells apart, such as those of parallel vectors, are all children of one node.
    """
    rows = np.arange(len(points)) if rows is None else rows
    node = Node(int(rows[0]), float(distances(points[rows[:1]], points[rows]).max()))
    if len(rows) == 1:
        return node
    if node.reach <= SLACK:
        node.children = [Node(row) for row in rows.tolist()]
        return node.prepare(points)
    radius = min(radius, node.reach + SLACK) / 2
    left = rows
    while len(left):
        near = distances(points[left[:1]], points[left])[0] <= radius
        near[0] = True
        node.children.append(build(points, left[near], radius))
        left = left[~near]
    return node.prepare(points)


def pairs_within(a: Node, b: Node, points_a: np.ndarray, points_b: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows, one below each node, whose distance is at most `most`, besides some that exceed it by rounding."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    above = lambda x, points: Node(x.centre, x.reach, [x]).prepare(points)
    waiting = [(above(a, points_a), above(b, points_b))]
    while waiting:
        x, y = waiting.pop()
        i, j = np.nonzero(distances(x.centres, y.centres) <= most + np.add.outer(x.reaches, y.reaches) + SLACK)
        single = x.single[i] & y.single[j]
        found.append((x.rows[i[single]], y.rows[j[single]]))
        for k, m in zip(i[~single].tolist(), j[~single].tolist()):
            left, right = x.children[k], y.children[m]
            waiting.append((left if left.children else above(left, points_a), right if right.children else above(right, points_b)))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])
