"""Pairwise conditional random field (CRF) on arbitrary graphs, with loopy belief propagation in NumPy."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np

NUM_SWEEPS = 8

# Score used to mask out a disallowed label.
IMPOSSIBLE_SCORE = -60.0

# Approximate number of nodes per message-passing partition, sized to fit in the CPU cache.
_NODES_PER_PARTITION = 5_000


@dataclass(frozen=True)
class Graph:
    """A graph with typed ``edges`` and a fixed number of ``features`` and ``values`` per node.

    Features are indices into ``names``.
    Each edge is a (kind, source, target) row, and its scores are scaled by its entry in ``strengths``.
    """

    features: np.ndarray
    values: np.ndarray
    edges: np.ndarray
    strengths: np.ndarray
    names: Sequence[str] = ()

    def parts(self, size: int) -> Iterator[tuple[slice, "Graph"]]:
        """Yield slices of about ``size`` nodes and their subgraphs. No edge crosses a partition."""
        n_nodes, (_, src, dst) = len(self.features), self.edges.T
        low = np.minimum(src, dst)
        high = np.maximum(src, dst)
        edge_deltas = np.bincount(low, minlength=n_nodes) - np.bincount(
            high, minlength=n_nodes
        )
        split_points = np.flatnonzero(edge_deltas.cumsum() == edge_deltas)
        bounds = np.append(
            split_points[np.diff(split_points // size, prepend=-1) > 0], n_nodes
        )
        partition_ids = bounds.searchsorted(high, "right") - 1
        order = partition_ids.argsort(kind="stable")
        edge_groups = np.split(
            order, np.bincount(partition_ids, minlength=len(bounds)).cumsum()
        )
        for (start, end), edge_ids in zip(pairwise(bounds), edge_groups):
            nodes = slice(start, end)
            edges = self.edges.take(edge_ids, axis=0) - (0, start, start)
            features = self.features[nodes]
            values = self.values[nodes]
            yield nodes, Graph(
                features, values, edges, self.strengths[edge_ids], self.names
            )


@dataclass(frozen=True)
class Field:
    """CRF parameters: ``weights`` per feature and label, ``couplings`` per edge kind and label pair.

    ``rows`` maps a feature to its row in ``weights``. Row 0 is all zeros and is used for unknown features.
    """

    rows: dict[str, int]
    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, graph: Graph, allowed: np.ndarray) -> np.ndarray:
        """Return each node's label probabilities, restricted to its ``allowed`` labels."""
        # Skip edges with all-zero couplings: they send uniform messages, which cancel out.
        has_coupling = self.couplings.any(axis=(1, 2))[graph.edges[:, 0]]
        graph = replace(
            graph,
            edges=graph.edges[has_coupling],
            strengths=graph.strengths[has_coupling],
        )
        rows = self._feature_rows(graph)
        marginals = np.empty(allowed.shape)
        for nodes, subgraph in graph.parts(_NODES_PER_PARTITION):
            scores = _unary_scores(
                self.weights, rows[subgraph.features], subgraph.values
            )
            scores += IMPOSSIBLE_SCORE * ~allowed[nodes]
            marginals[nodes] = _Messages.on(subgraph, scores, self.couplings).passed()[
                0
            ]
        return marginals

    def fitted(
        self,
        graph: Graph,
        allowed: np.ndarray,
        steps: int = 40,
        ridge: float = 0.02,
        lasso: float = 0.1,
    ) -> "Field":
        """Return a CRF trained on the likelihood of the ``allowed`` labels, regularized toward this one.

        A node with several allowed labels is latent. The gradient is the difference between the
        expected counts with and without the labels clamped, normalized by parameter frequency. The
        lasso keeps weak features at zero, since they would accumulate over a long document.
        """
        rows = dict(self.rows)
        for name in sorted(graph.names):
            rows.setdefault(name, len(rows) + 1)
        prior = np.pad(self.weights, ((0, len(rows) - len(self.rows)), (0, 0)))
        model = Field(rows, prior.copy(), self.couplings.copy())
        weights = model.weights
        couplings = model.couplings
        feature_ids = model._feature_rows(graph)[graph.features]

        def sum_by_feature(per_node: np.ndarray) -> np.ndarray:
            return np.bincount(
                feature_ids.ravel(),
                (graph.values * per_node[:, None]).ravel(),
                len(prior),
            )

        def apply_gradient(
            params: np.ndarray, prior_params: np.ndarray, gradient: np.ndarray
        ) -> None:
            delta = (1 - ridge) * (params - prior_params) + gradient
            params[:] = prior_params + delta - delta.clip(-lasso, lasso)

        feature_counts = sum_by_feature(np.ones(len(feature_ids)))[:, None] + 5
        edge_counts = (
            np.bincount(graph.edges[:, 0], minlength=len(couplings))[:, None, None] + 5
        )
        nodes, latent_graph, observed_pairs = _latent_subgraph(
            graph, allowed, couplings
        )
        clamped = allowed.astype(float)
        for _ in range(steps):
            scores = _unary_scores(weights, feature_ids, graph.values)
            masked_scores = scores[nodes] + IMPOSSIBLE_SCORE * ~allowed[nodes]
            clamped[nodes], clamped_pairs = propagate_beliefs(
                masked_scores, latent_graph, couplings
            )
            free, free_pairs = propagate_beliefs(
                scores.astype(np.float32), graph, couplings
            )
            gradient = np.stack(
                [sum_by_feature(residual) for residual in (clamped - free).T], axis=1
            )
            apply_gradient(weights, prior, gradient / feature_counts)
            apply_gradient(
                couplings,
                self.couplings,
                (observed_pairs + clamped_pairs - free_pairs) / edge_counts,
            )
        nonzero_rows = {name: row for name, row in rows.items() if weights[row].any()}
        return Field(
            dict(zip(nonzero_rows, count(1))),
            weights[[0, *nonzero_rows.values()]],
            couplings,
        )

    def _feature_rows(self, graph: Graph) -> np.ndarray:
        get_row = self.rows.get
        return np.array([get_row(name, 0) for name in graph.names], np.intp)


def propagate_beliefs(
    scores: np.ndarray, graph: Graph, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run sum-product and return the node marginals and expected label pair counts per edge kind.

    The number of sweeps is fixed, so a document's result does not depend on others in its batch.
    """
    messages = _Messages.on(graph, scores, couplings)
    marginals, (src, dst) = messages.passed()
    pair_counts = np.zeros_like(couplings)
    for edges, (factors, kind, strength) in messages.runs():
        normalized = src[:, edges] / (src[:, edges] * (factors @ dst[:, edges])).sum(
            axis=0
        )
        pair_counts[kind] += strength * factors * (normalized @ dst[:, edges].T)
    return marginals, pair_counts


@dataclass(frozen=True)
class _Messages:
    """Message-passing state: unary scores (``own``) and incoming messages (``received``).

    ``own`` is indexed by label and node, and ``received`` by label, endpoint and edge. Edges with the
    same kind and strength form a contiguous run between two ``bounds``. ``groups`` holds the factor
    matrix, kind and strength of each run.
    """

    own: np.ndarray
    ends: np.ndarray
    received: np.ndarray
    bounds: np.ndarray
    groups: list[tuple]

    @classmethod
    def on(cls, graph: Graph, scores: np.ndarray, couplings: np.ndarray) -> "_Messages":
        order = np.lexsort((graph.strengths, graph.edges[:, 0]))
        kinds = graph.edges[order, 0]
        strengths = graph.strengths[order]
        run_starts = np.flatnonzero(np.diff([kinds, strengths], prepend=-1).any(axis=0))
        kinds = kinds[run_starts]
        strengths = strengths[run_starts]
        factors = np.exp(
            strengths[:, None, None] * couplings[kinds], dtype=scores.dtype
        )
        endpoints = graph.edges.T[1:].take(order, axis=1)
        groups = list(zip(factors, kinds, strengths))
        received = np.ones((scores.shape[1], *endpoints.shape), scores.dtype)
        return cls(
            scores.T.copy(),
            endpoints,
            received,
            np.append(run_starts, len(order)),
            groups,
        )

    def runs(self) -> Iterator[tuple[slice, tuple]]:
        runs = zip(pairwise(self.bounds.tolist()), self.groups)
        return (
            (slice(start, end), group) for (start, end), group in runs if start < end
        )

    def passed(self) -> tuple[np.ndarray, np.ndarray]:
        """Run all sweeps and return the marginals and the last message sent by each edge endpoint."""
        sent = self._sweeps(self.own.copy(), NUM_SWEEPS)
        return _softmax(self._beliefs()).T, sent

    def _sweeps(self, beliefs: np.ndarray, n_sweeps: int) -> np.ndarray:
        """Run ``n_sweeps`` sweeps, recursively pruning leaf edges from all but the first and last.

        A leaf node always sends the same message, and what it receives only matters at the end.
        """
        sent = self._sweep(beliefs)
        if n_sweeps > 2:
            is_inner = (np.bincount(self.ends.ravel())[self.ends] > 1).all(axis=0)
            inner = np.flatnonzero(is_inner)
            leaf = np.flatnonzero(~is_inner)
            unary = _log_beliefs(
                self.own, self.ends.take(leaf, -1), self.received.take(leaf, -1)
            )
            endpoints = self.ends.take(inner, -1)
            received = self.received.take(inner, -1)
            in_core = np.bincount(endpoints.ravel(), minlength=unary.shape[1]) > 0
            unary = unary.compress(in_core, axis=1)
            endpoints = in_core.cumsum()[endpoints] - 1
            core = _Messages(
                unary, endpoints, received, inner.searchsorted(self.bounds), self.groups
            )
            core._sweeps(core._beliefs(), n_sweeps - 2)
            self.received[:, :, inner] = received
        return self._sweep(self._beliefs()) if n_sweeps > 1 else sent

    def _sweep(self, beliefs: np.ndarray) -> np.ndarray:
        sent = _softmax(beliefs).take(self.ends, axis=1, mode="clip")
        sent /= self.received
        for edges, (factors, *_) in self.runs():
            np.matmul(factors, sent[:, 1, edges], out=self.received[:, 0, edges])
            np.matmul(factors.T, sent[:, 0, edges], out=self.received[:, 1, edges])
        return sent.swapaxes(0, 1)

    def _beliefs(self) -> np.ndarray:
        return _log_beliefs(self.own, self.ends, self.received)


def _log_beliefs(
    unary: np.ndarray, endpoints: np.ndarray, received: np.ndarray
) -> np.ndarray:
    """Return each node's unary scores plus the logs of its incoming messages."""
    beliefs = unary.copy()
    for label_beliefs, label_messages in zip(beliefs, received):
        label_beliefs += np.bincount(
            endpoints.ravel(), np.log(label_messages).ravel(), len(label_beliefs)
        )
    return beliefs


def _latent_subgraph(
    graph: Graph, allowed: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, Graph, np.ndarray]:
    """Return latent nodes and their neighbours, their subgraph, and label pair counts of other edges."""
    is_latent = allowed.sum(axis=1) != 1
    is_latent_edge = is_latent[graph.edges[:, 1:]].any(axis=1)
    edges = graph.edges[is_latent_edge]
    observed_edges = graph.edges[~is_latent_edge]
    nodes = np.union1d(np.flatnonzero(is_latent), edges[:, 1:])
    edges[:, 1:] = nodes.searchsorted(edges[:, 1:])
    pair_counts = np.zeros_like(couplings)
    labels = allowed.argmax(axis=1)
    np.add.at(
        pair_counts,
        (observed_edges[:, 0], *labels[observed_edges[:, 1:].T]),
        graph.strengths[~is_latent_edge],
    )
    features = graph.features[nodes]
    values = graph.values[nodes]
    return (
        nodes,
        Graph(features, values, edges, graph.strengths[is_latent_edge], graph.names),
        pair_counts,
    )


def _unary_scores(
    weights: np.ndarray, feature_ids: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return np.einsum("nfl,nf->nl", weights.take(feature_ids, axis=0), values)


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Apply softmax in place along the first axis."""
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= 1 / scores.sum(axis=0)
    return scores
