"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once.

Every vector is a node of the bottom layer; each higher layer keeps a random fraction. A search
enters at the top, moves to the nearest node there and goes down; on the bottom layer it keeps a
beam of the nearest nodes seen and follows their links until none of them is new. All queries
take their steps together, so each step is a few numpy calls.
"""

from __future__ import annotations

import numpy as np

LINKS = 8
RETURNS = 3
LAYER_RATE = 1 / 16
BUILD_BEAM = 32
BUILD_BLOCK = 512
QUERY_BLOCK = 1024
STEPS_AT_ONCE = 4


class VectorGraph:
    """The graph of the rows of ``vectors``, which have length 1."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        n = len(vectors)
        rng = np.random.default_rng(seed)
        height = np.floor(np.log(rng.random(n)) / np.log(LAYER_RATE)).astype(int) if n else np.zeros(0, int)
        order = rng.permutation(n)
        # links[layer][node] lists neighbours; n stands for none.
        self.links = [np.full((n + 1, LINKS * (1 if layer else 2)), n, dtype=np.int32)
                      for layer in range(height.max(initial=0) + 1)]
        self.entry = int(height.argmax()) if n else 0
        order = np.concatenate([[self.entry], order[order != self.entry]])[:n]
        done = 1
        while done < n:  # a block is no larger than the graph it joins
            block = order[done:done + min(done, BUILD_BLOCK)]
            self._insert(block, height[block])
            done += len(block)
        self._link_back()

    def _insert(self, nodes: np.ndarray, height: np.ndarray) -> None:
        points = self.vectors[nodes]
        start = np.full(len(nodes), self.entry, dtype=np.int64)
        for layer in range(len(self.links) - 1, -1, -1):
            joins = height >= layer
            found, near = self._walk(points, start, layer, BUILD_BEAM if joins.any() else 1)
            start = found[:, 0]
            if joins.any():
                # Vectors of one block do not find each other in the graph, so they are compared.
                own, among = nodes[joins], points[joins] @ points[joins].T
                np.fill_diagonal(among, -np.inf)
                found = np.hstack([found[joins], np.broadcast_to(own, among.shape)])
                self._link(own, found, np.hstack([near[joins], among]), layer)

    def _link(self, nodes: np.ndarray, found: np.ndarray, near: np.ndarray, layer: int) -> None:
        """Link nodes to the best of what they found, and these back to them."""
        width = self.links[layer].shape[1]
        self.links[layer][nodes] = chosen = self._choose(found, near, width)
        source, target = np.repeat(nodes, width), chosen.ravel()
        source, target = source[target < len(self.vectors)], target[target < len(self.vectors)]
        order = np.lexsort((-np.einsum("id,id->i", self.vectors[source], self.vectors[target]), target))
        source, target = source[order], target[order]
        heads = np.flatnonzero(np.append(True, target[1:] != target[:-1]))[:len(target)]
        place = np.arange(len(target)) - np.repeat(heads, np.diff(np.append(heads, len(target))))
        back = np.full((len(heads), width), len(self.vectors), dtype=np.int64)
        row = np.cumsum(place == 0) - 1
        back[row[place < width], place[place < width]] = source[place < width]
        target = target[heads]
        options = np.hstack([self.links[layer][target], back])
        near = np.einsum("id,ijd->ij", self.vectors[target], self._at(options))
        self.links[layer][target] = self._choose(options, np.where(options < len(self.vectors), near, -np.inf), width)

    def _link_back(self) -> None:
        """Have some nodes that each node of the bottom layer links to link back to it.

        Among many nearly equal vectors, those that others prefer may take all links there are.
        """
        n, links = len(self.vectors), self.links[0]
        used, need = np.zeros(n + 1, dtype=np.int64), np.full(n, RETURNS)
        extra = np.full((n + 1, 3 * RETURNS), n, dtype=np.int32)
        for column in links[:n].T:
            asks = np.flatnonzero((need > 0) & (column < n))
            held = (links[column[asks]] == asks[:, None]).any(axis=1)
            need[asks[held]] -= 1
            asks = asks[~held]
            asks = asks[np.argsort(column[asks], kind="stable")]
            target = column[asks]
            place = used[target] + np.arange(len(asks)) - np.searchsorted(target, target)
            room = place < extra.shape[1]
            extra[target[room], place[room]] = asks[room]
            need[asks[room]] -= 1
            used += np.bincount(target[room], minlength=n + 1)
        self.links[0] = np.hstack([links, extra[:, :used.max(initial=0)]])

    def _at(self, nodes: np.ndarray) -> np.ndarray:
        return self.vectors[np.minimum(nodes, len(self.vectors) - 1)]

    def _choose(self, options: np.ndarray, near: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` options per row: first those nearer to the node than to a better choice.

        Such links lead in different directions; the nearest others fill what room is left.
        """
        order = np.argsort(-near, axis=1, kind="stable")[:, :2 * width]
        options, near = np.take_along_axis(options, order, 1), np.take_along_axis(near, order, 1)
        real = np.isfinite(near)
        real[:, 1:] &= options[:, 1:] != options[:, :-1]
        between = self._at(options)
        between = between @ between.transpose(0, 2, 1)
        taken = np.zeros(options.shape, dtype=bool)
        for i in range(options.shape[1]):
            taken[:, i] = real[:, i] & ~(taken & (between[:, i] > near[:, i:i + 1])).any(axis=1)
        rank = np.where(taken, 0, np.where(real, 1, 2))
        order = np.sort(np.argsort(rank, axis=1, kind="stable")[:, :width], axis=1)  # nearest first
        out = np.full((len(options), width), len(self.vectors), dtype=np.int64)
        out[:, :order.shape[1]] = np.where(np.take_along_axis(real, order, 1), np.take_along_axis(options, order, 1), len(self.vectors))
        return out

    def _walk(self, points: np.ndarray, start: np.ndarray, layer: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes each walk saw and their cosines, nearest first; n and -inf fill up."""
        n, count = len(self.vectors), len(points)
        seen = np.zeros((count, n + 1), dtype=bool)
        seen[:, n] = True
        seen[np.arange(count), start] = True
        found = np.full((count, beam), n, dtype=np.int64)
        near = np.full((count, beam), -np.inf, dtype=np.float32)
        found[:, 0], near[:, 0] = start, np.einsum("id,id->i", points, self.vectors[start])
        fresh = np.isfinite(near)
        active = np.arange(count)
        steps = min(STEPS_AT_ONCE, beam)
        while True:
            active = active[fresh[active].any(axis=1)]
            if not len(active):
                return found, near
            pick = np.argsort(~fresh[active], axis=1, kind="stable")[:, :steps]
            row = active[:, None]
            following = np.where(fresh[row, pick], found[row, pick], n)
            fresh[row, pick] = False
            reached = np.sort(self.links[layer][following].reshape(len(active), -1), axis=1)
            new = ~seen[row, reached]
            new[:, 1:] &= reached[:, 1:] != reached[:, :-1]
            at, place = np.nonzero(new)
            nodes = reached[at, place]
            seen[active[at], nodes] = True
            close = np.full(reached.shape, -np.inf, dtype=np.float32)
            close[at, place] = np.einsum("id,id->i", self.vectors[nodes], points[active[at]])
            near_all = np.hstack([near[active], close])
            order = np.argsort(-near_all, axis=1, kind="stable")[:, :beam]
            near[active] = np.take_along_axis(near_all, order, 1)
            found[active] = np.take_along_axis(np.hstack([found[active], reached]), order, 1)
            fresh[active] = np.take_along_axis(np.hstack([fresh[active], new]), order, 1)

    def within(self, points: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) with a cosine of about ``least`` or more.

        Where the whole beam is that near, there may be more around it than the beam holds;
        from there all links between such nodes are followed.
        """
        start = np.full(len(points), self.entry, dtype=np.int64)
        for layer in range(len(self.links) - 1, 0, -1):
            start = self._walk(points, start, layer, 1)[0][:, 0]
        found, near = self._walk(points, start, 0, min(beam, len(self.vectors)))
        full = near[:, -1] >= least
        row, place = np.nonzero((near >= least) & ~full[:, None])
        queries, nodes = [row], [found[row, place]]
        for query in np.flatnonzero(full):
            nodes.append(self._spread(points[query], found[query], least))
            queries.append(np.full(len(nodes[-1]), query))
        return np.concatenate(queries), np.concatenate(nodes)

    def _spread(self, point: np.ndarray, nodes: np.ndarray, least: float) -> np.ndarray:
        seen = np.zeros(len(self.vectors) + 1, dtype=bool)
        seen[nodes] = seen[-1] = True
        found = [nodes]
        while len(nodes):
            reached = np.zeros(len(seen), dtype=bool)
            reached[self.links[0][nodes]] = True
            reached &= ~seen
            seen |= reached
            nodes = np.flatnonzero(reached)
            nodes = nodes[self.vectors[nodes] @ point >= least]
            found.append(nodes)
        return np.concatenate(found)

    def search(self, points: np.ndarray, least: float, beam: int):
        """Yield the pairs of ``within`` for blocks of queries."""
        points = np.asarray(points, dtype=np.float32)
        for first in range(0, len(points), QUERY_BLOCK):
            query, node = self.within(points[first:first + QUERY_BLOCK], least, beam)
            yield query + first, node
