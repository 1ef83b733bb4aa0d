"""Metric trees over a shard's vectors, for finding every vector's nearest codebook entry.

A tree is built from the middle outwards.  First about as many anchors as the
root of the number of points are picked, each the point farthest from the
anchor with the widest ball; every point belongs to its nearest anchor.  Large
balls are then cut further in the same way, and neighbouring balls are paired
up to a single one at the top.

Every ball keeps the sum and number of its points.  On the way down a ball
inherits the entries that may be nearest to any of its points from the ball
above and drops those that cannot.  A ball with one entry left is wholly owned
by it: its sum and number count at once, without looking at its points.
"""

from __future__ import annotations

import numpy as np

#: Balls of so many points are not cut further.
LEAF = 64
#: Relative slack for rounding: an entry is dropped only if it is farther by more than that.
SLACK = 1e-9


def anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The number of each point's anchor, of up to ``count`` anchors."""
    picked = [0]
    gaps = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    owner = np.zeros(len(points), dtype=np.int64)
    while len(picked) < count:
        far = int(gaps.argmax())
        if gaps[far] == 0:
            break
        # A point nearer to its anchor than half the way from there to the new one stays where it is.
        apart = np.sqrt(((points[picked] - points[far]) ** 2).sum(axis=1))
        near = np.flatnonzero(gaps > apart[owner] / 2)
        new = np.sqrt(((points[near] - points[far]) ** 2).sum(axis=1))
        moved = new < gaps[near]
        owner[near[moved]], gaps[near[moved]] = len(picked), new[moved]
        picked.append(far)
    return owner


class MetricTree:
    """Balls in order from the top down; each covers the points ``start`` to ``end`` of ``order``."""

    FIELDS = ("points", "order", "start", "end", "parent", "radius", "sums", "leaf")

    def __init__(self, **fields: np.ndarray):
        for name in self.FIELDS:
            setattr(self, name, fields[name])

    @classmethod
    def build(cls, points: np.ndarray) -> MetricTree:
        """The tree of whole-number ``points``, one a row, at least one."""
        order, balls = [], []  # a ball: [first point, end, child balls]
        values = points.astype(np.float64)

        def cut(members: np.ndarray) -> list:
            owner = anchors(values[members], int(np.sqrt(len(members)))) if len(members) > LEAF else np.zeros(1)
            if not owner.any():  # few points, or all the same
                return [members, None]
            groups = np.split(members[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner))[:-1])
            level = [(values[g].mean(axis=0), cut(g)) for g in groups]
            while len(level) > 1:
                level = _paired(level)
            return level[0][1]

        def place(node: list, parent: int) -> int:
            """Lay out a ball's points next to each other; returns where they end."""
            here, start = len(balls), len(order)
            balls.append([start, 0, parent, node[1] is None])
            if node[1] is None:
                order.extend(node[0])
            else:
                for child in node:
                    place(child, here)
            balls[here][1] = len(order)
            return len(order)

        place(cut(np.arange(len(points))), -1)
        order = np.array(order)
        start, end, parent, leaf = (np.array(c) for c in zip(*balls))
        totals = np.vstack([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], axis=0, dtype=np.int64)])
        sums = totals[end] - totals[start]
        centres, ordered = sums / (end - start)[:, None], values[order]
        radius = [np.sqrt(((ordered[a:b] - c) ** 2).sum(axis=1).max()) for a, b, c in zip(start, end, centres)]
        fields = dict(order=order, start=start, end=end, parent=parent, radius=np.array(radius), sums=sums, leaf=leaf)
        return cls(points=points[order], **fields)

    def owners(self, entries: np.ndarray) -> tuple[list[tuple[int, int]], list[tuple[int, np.ndarray]]]:
        """Balls wholly owned by one entry, as (ball, entry), and each point's entry in the other leaves.

        The nearest entry counts, of equally near ones the first.
        """
        entries = entries.astype(np.float64)
        norms = (entries**2).sum(axis=1)
        centres = self.sums / (self.end - self.start)[:, None]
        # A later copy of an entry is never the first of the nearest.
        first = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        lists, whole, mixed = {-1: first}, [], []
        for ball in range(len(self.start)):
            inherited = lists.get(self.parent[ball])
            if inherited is None:
                continue  # part of a ball that is wholly owned
            listed = entries[inherited]
            gaps = norms[inherited] - 2 * (listed @ centres[ball])  # squared distance less the centre's own square
            best = gaps.argmin()
            between = np.sqrt(((listed - listed[best]) ** 2).sum(axis=1))
            slack = SLACK * (np.abs(gaps) + abs(gaps[best]) + 1)
            kept = inherited[gaps - gaps[best] <= 2 * self.radius[ball] * between + slack]
            if len(kept) == 1:
                whole.append((ball, int(kept[0])))
            elif self.leaf[ball]:
                points = self.points[self.start[ball] : self.end[ball]].astype(np.float64)
                mixed.append((ball, kept[(norms[kept] - 2 * (points @ entries[kept].T)).argmin(axis=1)]))
            else:
                lists[ball] = kept
        return whole, mixed

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points nearest to each entry."""
        counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        whole, mixed = self.owners(entries)
        for ball, entry in whole:
            counts[entry] += self.end[ball] - self.start[ball]
            sums[entry] += self.sums[ball]
        if mixed:
            found = np.concatenate([nearest for _, nearest in mixed])
            points = np.concatenate([self.points[self.start[ball] : self.end[ball]] for ball, _ in mixed])
            np.add.at(sums, found, points.astype(np.int64))
            counts += np.bincount(found, minlength=len(entries))
        return counts, sums

    def nearest(self, entries: np.ndarray) -> np.ndarray:
        """The nearest entry of every point, in the order in which the points were given."""
        found = np.empty(len(self.order), np.int64)
        whole, mixed = self.owners(entries)
        for ball, entry in [*whole, *mixed]:
            found[self.order[self.start[ball] : self.end[ball]]] = entry
        return found


def _paired(level: list) -> list:
    """Join each ball with the nearest one that is still single."""
    centres, free, joined = np.array([c for c, _ in level]), np.ones(len(level), bool), []
    for i, (centre, ball) in enumerate(level):
        if not free[i]:
            continue
        free[i] = False
        others = np.flatnonzero(free)
        if not len(others):
            joined.append((centre, ball))
            break
        near = others[((centres[others] - centre) ** 2).sum(axis=1).argmin()]
        free[near] = False
        joined.append(((centre + level[near][0]) / 2, [ball, level[near][1]]))
    return joined
