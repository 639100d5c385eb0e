"""Metric trees that are grown middle-out from anchors.

About sqrt(n) anchors divide n points: each new anchor is the point furthest
from its own anchor and takes the points nearer to it.  Larger groups are
divided the same way, and neighbouring groups are joined until one ball is
left.  Every ball keeps the number and the sum of its points, so that a whole
ball can be added to a total without touching its points.

A codebook's totals are then found from the root down: most entries can't be
nearest to any point of a ball, and often one entry is nearest to all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF = 32  # points of a ball that isn't divided further


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(-1))


def divide(points: np.ndarray, count: int) -> np.ndarray:
    """The number of each point's anchor, from at most ``count`` anchors."""
    anchors, owner = points[:1], np.zeros(len(points), np.int64)
    away = lengths(points - anchors[0])
    while len(anchors) < count and away.max() > 0:
        new = points[away.argmax()]
        # A point stays if its anchor is at most half as far from it as from the new anchor.
        near = np.flatnonzero(2 * away > lengths(anchors - new)[owner])
        distance = lengths(points[near] - new)
        moves = distance < away[near]
        owner[near[moves]], away[near[moves]] = len(anchors), distance[moves]
        anchors = np.vstack([anchors, new])
    return owner


@dataclass
class Balls:
    """A binary tree as arrays, the root last.  The points of ball i are
    ``order[start[i]:end[i]]``; its halves are ``halves[i]`` (-1: not divided)."""

    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    halves: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    sums: np.ndarray


def _join(balls: list[int], groups: list[np.ndarray], halves: list[tuple[int, int]]) -> None:
    """Join the two balls with the smallest common ball, until one is left."""
    centre, size = np.stack([g.mean(0) for g in groups]), np.array([len(g) for g in groups])
    radius = np.array([lengths(g - c).max() for g, c in zip(groups, centre)])
    width = lengths(centre[:, None] - centre) + radius[:, None] + radius
    np.fill_diagonal(width, np.inf)
    for _ in groups[1:]:
        i, j = divmod(int(width.argmin()), len(groups))
        halves.append((balls[i], balls[j]))
        balls[i] = len(halves) - 1
        middle = (centre[i] * size[i] + centre[j] * size[j]) / (size[i] + size[j])
        radius[i] = max(radius[k] + lengths(centre[k] - middle) for k in (i, j))
        centre[i], size[i] = middle, size[i] + size[j]
        width[j] = width[:, j] = np.inf
        width[i] = width[:, i] = np.where(np.isinf(width[i]), np.inf, lengths(centre - middle) + radius + radius[i])


def grow(points: np.ndarray) -> Balls:
    """The tree over at least one point (whole numbers, a row each)."""
    halves: list[tuple[int, int]] = []
    leaves: dict[int, np.ndarray] = {}

    def build(rows: np.ndarray) -> int:
        own = points[rows].astype(np.float64)
        owner = divide(own, int(len(rows) ** 0.5) + 1) if len(rows) > LEAF else np.zeros(1, np.int64)
        if owner.any():
            groups = [np.flatnonzero(owner == i) for i in range(owner.max() + 1)]
            groups = [g for g in groups if len(g)]
            _join([build(rows[g]) for g in groups], [own[g] for g in groups], halves)
        else:
            leaves[len(halves)] = rows
            halves.append((-1, -1))
        return len(halves) - 1

    build(np.arange(len(points)))
    count = len(halves)
    size, start = np.zeros((2, count), np.int64)
    for i, (left, right) in enumerate(halves):  # halves come before the ball they make up
        size[i] = len(leaves[i]) if left < 0 else size[left] + size[right]
    order = np.zeros(len(points), np.int64)
    for i in range(count - 1, -1, -1):
        left, right = halves[i]
        if left < 0:
            order[start[i] : start[i] + size[i]] = leaves[i]
        else:
            start[left], start[right] = start[i], start[i] + size[left]
    end, laid = start + size, points[order]
    running = np.vstack([np.zeros_like(laid[:1]), np.cumsum(laid, axis=0)])
    sums = running[end] - running[start]
    centre = sums / size[:, None]
    radius = np.array([lengths(laid[a:b] - c).max() for a, b, c in zip(start, end, centre)])
    return Balls(order, start, end, np.array(halves), centre, radius, sums)


def settle(balls: Balls, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hand balls to the codebook entries that are nearest to all their points.

    From the root down, a ball inherits the entries that may be nearest to some
    point of it and strikes out more.  A ball with one entry left is wholly
    owned.  Returns those balls and their entries, then the undivided balls
    with several entries left and the table of those entries.
    """
    ahead = np.array([len(entries) > 0 and not (entries[:i] == e).all(1).any() for i, e in enumerate(entries)])
    at, left = np.array([len(balls.start) - 1]), ahead[None]  # an entry equal to an earlier one never wins
    owned, owners, open_balls, open_entries = [], [], [], []
    apart = lengths((entries[:, None] - entries).astype(np.float64))
    while len(at):
        gap = np.where(left, ((balls.centre[at][:, None] - entries) ** 2).sum(2), np.inf)
        first = gap.argmin(1)
        # Over the ball, an entry gains at most 2 * radius * distance on the centre's nearest entry.
        gain = 2 * balls.radius[at][:, None] * apart[first]
        left = left & (gap - gap.min(1, keepdims=True) <= gain + 1e-9 * (1 + gain + gap.min(1, keepdims=True)))
        alone, whole = left.sum(1) == 1, balls.halves[at][:, 0] < 0
        owned.append(at[alone]), owners.append(first[alone])
        open_balls.append(at[~alone & whole]), open_entries.append(left[~alone & whole])
        further = ~alone & ~whole
        at, left = balls.halves[at[further]].ravel(), np.repeat(left[further], 2, axis=0)
    return tuple(np.concatenate(x) for x in (owned, owners, open_balls, open_entries))


def members(balls: Balls, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points of the chosen balls, and for each the place of its ball among them."""
    size = balls.end[chosen] - balls.start[chosen]
    ball = np.repeat(np.arange(len(chosen)), size)
    place = np.arange(len(ball)) - np.repeat(np.cumsum(size) - size, size)
    return balls.order[balls.start[chosen][ball] + place], ball
