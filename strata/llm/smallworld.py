"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Points are kept in random order; each layer is a graph over a leading part of them, 16 times
smaller than the layer below. Many points or queries walk the graph at the same time.
"""

from __future__ import annotations

import numpy as np

LINKS = 16


class SmallWorld:
    """An index of the rows of ``vectors`` (unit length)."""

    def __init__(self, vectors: np.ndarray, width: int = 48, batch: int = 128) -> None:
        self.order = np.random.default_rng(5).permutation(len(vectors))
        self.vectors = np.ascontiguousarray(vectors[self.order], np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // 16 + 1)
        self.layers: list[np.ndarray] = []  # from the top
        for size in reversed(sizes):
            graph = np.full((size, 2 * LINKS), -1, np.int32)
            for a in range(0, size, batch):
                self._insert(graph, a, min(a + batch, size), width)
            self.layers.append(graph)

    def _insert(self, graph: np.ndarray, a: int, b: int, width: int) -> None:
        """Link points a..b-1 to points before them and to each other."""
        new = self.vectors[a:b]
        near, close = np.empty((b - a, 0), np.int64), np.empty((b - a, 0), np.float32)
        if a:
            entry = np.minimum(self._descend(new, self.layers), a - 1)
            near, close = self._walk(graph, new, entry, width, a)
        among = new @ new.T
        np.fill_diagonal(among, -np.inf)
        near = np.concatenate([near, np.broadcast_to(np.arange(a, b), (b - a, b - a))], axis=1)
        close = np.concatenate([close, among], axis=1)
        links = self._diverse(near, close, LINKS)
        graph[a:b, :LINKS] = links
        # the other direction: each chosen neighbour chooses anew among its links and the new ones
        source, target = np.repeat(np.arange(a, b), LINKS), links.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, begin, counts = np.unique(target, return_index=True, return_counts=True)
        if not len(nodes):
            return
        rows = np.repeat(np.arange(len(nodes)), counts)
        offered = np.full((len(nodes), counts.max()), -1, np.int64)
        offered[rows, np.arange(len(source)) - begin[rows]] = source
        offered[(offered[:, :, None] == graph[nodes][:, None, :]).any(axis=2)] = -1
        offered = np.concatenate([graph[nodes], offered], axis=1)
        close = np.einsum("nkd,nd->nk", self.vectors[offered], self.vectors[nodes])
        graph[nodes] = self._diverse(offered, np.where(offered < 0, -np.inf, close), 2 * LINKS)

    def _diverse(self, near: np.ndarray, close: np.ndarray, most: int) -> np.ndarray:
        """Choose links: first points closer to the node than to any chosen one, then the nearest."""
        order = np.argsort(-close, axis=1, kind="stable")[:, : 3 * LINKS]
        near, close = np.take_along_axis(near, order, axis=1), np.take_along_axis(close, order, axis=1)
        own = self.vectors[near]
        between = own @ own.transpose(0, 2, 1)
        usable = np.isfinite(close) & (near >= 0)
        chosen, nearest = np.zeros(near.shape, bool), np.full(near.shape, -np.inf, np.float32)
        for k in range(near.shape[1]):
            chosen[:, k] = usable[:, k] & (close[:, k] > nearest[:, k]) & (chosen.sum(axis=1) < most)
            nearest = np.where(chosen[:, k, None], np.maximum(nearest, between[:, k]), nearest)
        first = np.argsort(np.where(chosen, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :most]
        out = np.full((len(near), most), -1, np.int32)
        out[:, : first.shape[1]] = np.where(np.take_along_axis(usable, first, axis=1), np.take_along_axis(near, first, axis=1), -1)
        return out

    def _descend(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        """The nearest point that a narrow walk finds through the given layers."""
        at = np.zeros(len(queries), np.int64)
        for graph in layers:
            at = self._walk(graph, queries, at, 4, len(graph))[0][:, 0]
        return at

    def _walk(self, graph: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search: the best ``width`` points met and their cosines, best first."""
        n = len(queries)
        rows = np.arange(n)
        ids, close = np.full((n, width), -1, np.int64), np.full((n, width), -np.inf, np.float32)
        ids[:, 0], close[:, 0] = entry, np.einsum("nd,nd->n", self.vectors[entry], queries)
        left = np.zeros((n, width), bool)
        left[:, 0] = True
        seen = np.zeros((n, size), bool)
        seen[rows, entry] = True
        while left.any():
            now = left & (np.cumsum(left, axis=1) <= max(2, width // 8))
            left &= ~now
            r, c = np.nonzero(now)
            nearby = graph[ids[r, c]]
            r = np.repeat(r, nearby.shape[1])
            key = r * size + nearby.ravel()
            key = np.unique(key[(nearby.ravel() >= 0) & ~seen.ravel()[np.maximum(key, 0)]])
            if not len(key):
                continue
            seen.ravel()[key] = True
            r, found = np.divmod(key, size)
            begin = np.searchsorted(r, rows)
            column = np.arange(len(r)) - begin[r] + width
            extra = column.max() + 1
            more_ids, more_close = np.full((n, extra), -1, np.int64), np.full((n, extra), -np.inf, np.float32)
            more_left = np.zeros((n, extra), bool)
            more_ids[:, :width], more_close[:, :width], more_left[:, :width] = ids, close, left
            more_ids[r, column] = found
            more_close[r, column] = np.einsum("nd,nd->n", self.vectors[found], queries[r])
            more_left[r, column] = True
            best = np.argsort(-more_close, axis=1, kind="stable")[:, :width]
            ids, close, left = (np.take_along_axis(x, best, axis=1) for x in (more_ids, more_close, more_left))
        return ids, close

    def within(self, queries: np.ndarray, least: float, width: int, batch: int = 128):
        """For each query, all indexed rows found with a cosine of ``least`` or more.

        A beam that holds nothing below ``least`` may have missed some, so its query walks again
        with a beam four times as wide. Yields (query numbers, row numbers) a batch at a time.
        """
        waiting = np.arange(len(queries))
        while len(waiting):
            again = []
            step = max(1, min(batch, (1 << 22) // max(len(self.vectors), 1), (1 << 18) // width))
            for a in range(0, len(waiting), step):
                some = waiting[a : a + step]
                own = np.asarray(queries[some], np.float32)
                ids, close = self._walk(self.layers[-1], own, self._descend(own, self.layers[:-1]), width, len(self.vectors))
                full = (close[:, -1] >= least) & (width < len(self.vectors))
                again.append(some[full])
                r, c = np.nonzero((close >= least) & ~full[:, None])
                yield some[r], self.order[ids[r, c]]
            waiting, width = np.concatenate(again), min(4 * width, len(self.vectors))
