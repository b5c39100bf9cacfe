"""Links between two sorted sequences of vectors, found by splitting pairs of intervals."""

from __future__ import annotations

import numpy as np

# Intervals of so few vectors are compared.
LEAF = 256
# Room for rounding in bounds and products.
_SLACK = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, first by their largest part, so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def least_distance(a: tuple, b: tuple) -> float:
    """The least squared distance between points within two bounds (lowest and highest corner)."""
    gap = np.maximum(0, np.maximum(a[0] - b[1], b[0] - a[1]))
    return float(gap @ gap)


def greatest_distance(a: tuple, b: tuple) -> float:
    """The greatest squared distance between points within two bounds."""
    far = np.maximum(a[1] - b[0], b[1] - a[0])
    return float(far @ far)


def parts_of(ends: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the smallest node it is connected with, given links as rows of two nodes."""
    part = np.arange(size)
    while len(ends):
        low = np.minimum(part[ends[:, 0]], part[ends[:, 1]])
        new = part.copy()
        for side in (0, 1):
            np.minimum.at(new, part[ends[:, side]], low)
            np.minimum.at(new, ends[:, side], low)
        new = new[new]
        if (new == part).all():
            break
        part = new
    return part


class IntervalJoin:
    """Counts each vector's links and finds which vectors they connect.

    ``left`` and ``right`` are the sequences, or ``right`` is None to join ``left`` with itself.  A vector stands for as many copies as its weight says.
    ``axes`` turn the vectors to the dimensions in which bounds are kept.  Afterwards ``counts`` holds the links of each vector, those of ``left`` first, and ``part`` the
    smallest place it is connected with.
    """

    def __init__(self, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray] | None, min_cosine: float, axes: np.ndarray):
        self.same = right is None
        sides = [left] if self.same else [left, right]
        self.given = np.concatenate([vectors for vectors, _ in sides])
        self.weights = np.concatenate([weights for _, weights in sides])
        self.unit = unit(self.given)
        self.turned = self.unit @ axes
        self.min_cosine, self.limit = min_cosine, 2 - 2 * min_cosine
        self.counts = np.zeros(len(self.given), np.int64)
        self.known: dict = {}
        self.links = [np.zeros((0, 2), np.int64)]
        n = len(left[0])
        self.join((0, n), (0, n) if self.same else (n, len(self.given)))
        self.part = parts_of(np.concatenate(self.links), len(self.given))

    def bounds(self, interval: tuple[int, int]) -> tuple:
        if interval not in self.known:
            rows = self.turned[slice(*interval)]
            self.known[interval] = rows.min(axis=0), rows.max(axis=0)
        return self.known[interval]

    def join(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        """Link what belongs together between two intervals, each pair of intervals once."""
        if self.same and a > b:
            return
        bounds = self.bounds(a), self.bounds(b)
        if least_distance(*bounds) > self.limit + _SLACK:
            return
        if greatest_distance(*bounds) < self.limit - _SLACK:
            self.link_all(a, b)
        elif max(a[1] - a[0], b[1] - b[0]) <= LEAF:
            self.compare(a, b)
        else:
            for x in self.halves(a):
                for y in self.halves(b):
                    self.join(x, y)

    @staticmethod
    def halves(interval: tuple[int, int]) -> list[tuple[int, int]]:
        start, end = interval
        if end - start <= LEAF:
            return [interval]
        middle = (start + end) // 2
        return [(start, middle), (middle, end)]

    def link_all(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        weight = {i: self.weights[slice(*i)].sum() for i in (a, b)}
        self.counts[slice(*a)] += weight[b]
        if a == b:
            self.counts[slice(*a)] -= self.weights[slice(*a)]
        else:
            self.counts[slice(*b)] += weight[a]
        members = np.append(np.arange(*a), np.arange(*b))
        self.links.append(np.stack([np.full(len(members), a[0]), members], axis=1))

    def compare(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        cosine = self.unit[slice(*a)] @ self.unit[slice(*b)].T
        linked = cosine >= self.min_cosine
        # On the very threshold, the order of sums would decide; there the given vectors do.
        for i, j in np.argwhere(np.abs(cosine - self.min_cosine) < _SLACK):
            x, y = self.given[a[0] + i], self.given[b[0] + j]
            linked[i, j] = (x * y).sum() / (np.sqrt((x * x).sum()) * np.sqrt((y * y).sum())) >= self.min_cosine
        if a == b:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return
        self.counts[slice(*a)] += linked @ self.weights[slice(*b)]
        if a != b:
            self.counts[slice(*b)] += linked.T @ self.weights[slice(*a)]
        ends = np.argwhere(linked) + [0, len(linked)]
        if a == b:
            ends[:, 1] -= len(linked)
        # One link for each vector keeps the same ones connected.
        places = np.append(np.arange(*a), np.arange(*b))
        part = parts_of(ends, len(places))
        rows = np.flatnonzero(part != np.arange(len(places)))
        self.links.append(np.stack([places[rows], places[part[rows]]], axis=1))
