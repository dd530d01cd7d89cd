"""A hierarchical navigable small-world graph over the vectors of one shard, for many queries at once.

Vectors come in random order, so each upper layer is a prefix of the one below. Vectors are added in
batches: a search finds their neighbours in the graph so far, and of those, each keeps the ones that are not closer to one another than
to it. Searches run in lockstep over arrays, one row per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO

import numpy as np

#: Links kept per vector, and how many times smaller each layer above is.
LINKS, LAYER = 24, 16
#: Vectors added together, and queries searched together.
TOGETHER = 1024
#: Beam while building, and at the first audit.
BEAM = 48
#: Places in the beams of all queries that are searched together.
BEAMS = 1 << 20
#: Links that a walk follows at a time.
WALK = 1 << 21


class VectorGraph:
    """``vectors``: unit vectors in random order (float32). ``layers[k]``: neighbours in layer k, -1 for none."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None, beam: int = BEAM):
        self.vectors, self.beam = vectors, beam
        self.layers = layers if layers is not None else []
        if layers is None:
            size = len(vectors)
            while size:
                self.layers.append(np.full((size, LINKS), -1, np.int32))
                size //= LAYER
            for k in reversed(range(len(self.layers))):
                self._build(k)

        # Links of the lowest layer in both directions: a vector that nobody chose is still found from those that it chose.
        source, place = np.nonzero(self.layers[0] >= 0) if self.layers else (np.zeros(0, int),) * 2
        target = self.layers[0][source, place] if self.layers else source
        ends = np.unique(np.concatenate([source * len(vectors) + target, target.astype(np.int64) * len(vectors) + source]))
        self.around = ends % max(1, len(vectors))
        self.starts = np.searchsorted(ends, np.arange(len(vectors) + 1) * len(vectors))

    def save(self) -> bytes:
        out = BytesIO()
        np.savez(out, vectors=self.vectors, beam=self.beam, **{f"layer{k}": a for k, a in enumerate(self.layers)})
        return out.getvalue()

    @staticmethod
    def load(data: bytes) -> VectorGraph:
        held = np.load(BytesIO(data))
        return VectorGraph(held["vectors"], [held[f"layer{k}"] for k in range(len(held.files) - 2)], int(held["beam"]))

    def _build(self, k: int) -> None:
        links, done = self.layers[k], 0
        while done < len(links):
            new = np.arange(done, min(len(links), max(2 * done, 64), done + TOGETHER))
            queries = self.vectors[new]
            near = queries @ queries.T
            np.fill_diagonal(near, -2)
            own = np.argsort(-near, axis=1)[:, :BEAM]
            places, sims = new[own], np.take_along_axis(near, own, 1)
            if done:
                found, found_sims, _ = self._search(queries, k, BEAM, done)
                places, sims = np.hstack([places, found]), np.hstack([sims, found_sims])
            links[new] = self._chosen(places, sims)
            done = int(new[-1]) + 1
            self._link_back(links, new)

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Offer each new vector to the neighbours that it chose."""
        target, source = links[new].ravel(), np.repeat(new, LINKS)
        target, source = target[target >= 0], source[target >= 0]
        sims = np.einsum("ij,ij->i", self.vectors[target], self.vectors[source])
        order = np.lexsort((-sims, target))
        target, source = target[order], source[order]
        nodes, starts = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(starts, np.diff(np.append(starts, len(target))))
        offered = np.full((len(nodes), LINKS), -1, np.int64)
        kept = rank < LINKS
        offered[np.searchsorted(nodes, target[kept]), rank[kept]] = source[kept]
        for at in range(0, len(nodes), TOGETHER):
            some = nodes[at: at + TOGETHER]
            places = np.hstack([links[some], offered[at: at + TOGETHER]])
            sims = np.einsum("qcd,qd->qc", self.vectors[places], self.vectors[some])
            links[some] = self._chosen(places, np.where(places < 0, -2, sims))

    def _chosen(self, places: np.ndarray, sims: np.ndarray) -> np.ndarray:
        """Of the candidates, up to ``LINKS`` that are nearer to the vector than to any candidate chosen before; then the nearest others."""
        order = np.argsort(-sims, axis=1, kind="stable")[:, : 2 * LINKS]
        places, sims = np.take_along_axis(places, order, 1), np.take_along_axis(sims, order, 1)
        usable = sims > -2
        usable[:, 1:] &= places[:, 1:] != places[:, :-1]
        held = self.vectors[places]
        among = held @ held.transpose(0, 2, 1)
        chosen = np.zeros(places.shape, bool)
        for c in range(places.shape[1]):
            rival = np.where(chosen, among[:, c], -2).max(axis=1)
            chosen[:, c] = usable[:, c] & (rival < sims[:, c])
        rank = np.argsort(np.where(chosen, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :LINKS]
        picked = np.take_along_axis(np.where(usable, places, -1), rank, 1)
        out = np.full((len(places), LINKS), -1, np.int32)
        out[:, : picked.shape[1]] = picked
        return out

    def _search(self, queries: np.ndarray, layer: int, beam: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest vectors found among the first ``size`` of a layer: places, similarities, and all places seen."""
        rows = np.arange(len(queries))[:, None]
        places, sims = np.zeros((len(queries), 1), np.int64), None
        for k in range(len(self.layers) - 1, layer - 1, -1):
            width = beam if k == layer else 4
            seen = np.zeros((len(queries), len(self.layers[k]) + 1), bool)  # the last column stands for no neighbour
            seen[:, -1] = True
            seen[rows, places] = True
            places = np.sort(places, axis=1)
            open_ = np.diff(places, axis=1, prepend=-1) != 0
            sims = np.where(open_, np.einsum("qcd,qd->qc", self.vectors[places], queries), np.float32(-2))
            while open_.any():
                best = np.argsort(np.where(open_, -sims, 2), axis=1)[:, :4]
                live = np.take_along_axis(open_, best, 1)
                np.put_along_axis(open_, best, False, 1)
                near = np.where(live[:, :, None], self.layers[k][np.take_along_axis(places, best, 1)], -1).reshape(len(queries), -1)
                near = np.where(near < size, near, -1)
                near.sort(axis=1)
                near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
                fresh = ~seen[rows, near]
                seen[rows, near] = True
                q, c = np.nonzero(fresh)
                more = np.full(near.shape, -2, np.float32)
                more[q, c] = np.einsum("ij,ij->i", self.vectors[near[q, c]], queries[q])
                places, sims = np.hstack([places, near]), np.hstack([sims, more])
                open_ = np.hstack([open_, fresh])
                top = np.argpartition(-sims, min(width, sims.shape[1]) - 1, axis=1)[:, :width]
                places, sims, open_ = (np.take_along_axis(a, top, 1) for a in (places, sims, open_))
                open_ &= sims > -2
                places = np.where(sims > -2, places, 0)
        return places, sims, seen

    def within(self, queries: np.ndarray, floor: float, slack: float = 0.05) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, place) with a similarity of at least ``floor``: the beam's finds, and all that links lead to from there.

        However many vectors are that near, the walk goes on until no link leads to another one. It follows about ``WALK`` links
        at a time, always from its latest finds. These are in the order of the queries, so a walk that grows goes on with few
        queries while the others wait, and what waits stays small. Each pair comes once.
        """
        together = max(1, BEAMS // self.beam)
        if len(queries) > together:
            for i in range(0, len(queries), together):
                yield from ((q + i, at) for q, at in self.within(queries[i: i + together], floor, slack))
            return
        places, sims, seen = self._search(queries, 0, self.beam, len(self.vectors))
        q, c = np.nonzero(sims >= floor - slack)
        waiting = [(q, places[q, c], sims[q, c])]
        seen[:, :-1] = False
        seen[q, places[q, c]] = True
        while waiting:
            q, at, value = waiting.pop()
            sizes = self.starts[at + 1] - self.starts[at]
            cut = max(1, int(np.searchsorted(np.cumsum(sizes), WALK, side="right")))
            if cut < len(q):
                waiting.append((q[cut:], at[cut:], value[cut:]))
                q, at, value, sizes = q[:cut], at[:cut], value[:cut], sizes[:cut]
            hit = value >= floor
            if hit.any():
                yield q[hit], at[hit]
            ends = np.cumsum(sizes)
            at = self.around[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(sizes.sum())]
            q = np.repeat(q, sizes)
            fresh = ~seen[q, at]
            pairs = np.unique(q[fresh].astype(np.int64) * len(self.vectors) + at[fresh])
            q, at = np.divmod(pairs, len(self.vectors))
            seen[q, at] = True
            value = np.concatenate([np.einsum("ij,ij->i", self.vectors[at[i: i + 100_000]], queries[q[i: i + 100_000]])
                                    for i in range(0, len(q), 100_000)] or [np.zeros(0)])
            near_enough = value >= floor - slack
            if near_enough.any():
                waiting.append((q[near_enough], at[near_enough], value[near_enough]))

    def widen(self, floor: float, recall: float, others: np.ndarray | None = None, sample: int = 1024) -> float:
        """Double the beam until queries of every kind find, on average, this share of the vectors that brute force finds for them.

        The kinds are vectors of the graph, ``others`` that are not in it, and near copies of its vectors, made by small changes.
        """
        own = np.arange(0, len(self.vectors), max(1, len(self.vectors) // sample))
        kinds = [(self.vectors[own], own), (self._near_copies(own, floor), None)]
        if others is not None:
            kinds.append((others, None))
        while True:
            found = min(self._recall(queries, itself, floor) for queries, itself in kinds)
            if found >= recall or self.beam >= len(self.vectors):
                return found
            self.beam *= 2

    def _near_copies(self, places: np.ndarray, floor: float) -> np.ndarray:
        """A vector for each place, turned away from the one there in a random direction, to a similarity between ``floor`` and 1."""
        draw, vectors = np.random.default_rng(2), self.vectors[places]
        aside = draw.normal(size=vectors.shape)
        aside -= np.einsum("ij,ij->i", aside, vectors)[:, None] * vectors
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-30)
        near = draw.uniform(floor, 1, (len(places), 1))
        copies = near * vectors + np.sqrt(1 - near ** 2) * aside
        return (copies / np.linalg.norm(copies, axis=1, keepdims=True)).astype(np.float32)

    def _recall(self, queries: np.ndarray, itself: np.ndarray | None, floor: float) -> float:
        """Mean share found per query. Queries without a match do not count, nor do matches of a vector with ``itself``."""
        shares = []
        for i in range(0, len(queries), 256):
            true = queries[i: i + 256] @ self.vectors.T >= floor
            if itself is not None:
                true[np.arange(len(true)), itself[i: i + 256]] = False
            matched = np.flatnonzero(true.any(axis=1))
            if len(matched):
                true, found = true[matched], np.zeros(len(matched), np.int64)
                for q, at in self.within(queries[i + matched], floor - 1e-5):
                    found += np.bincount(q[true[q, at]], minlength=len(matched))
                shares.append(found / true.sum(axis=1))
        return float(np.concatenate(shares).mean()) if shares else 1.0
