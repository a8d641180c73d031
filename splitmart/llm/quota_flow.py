"""Compute a token quota for each source and allocate tokens from document pools to meet it."""

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None

# The sources that a document belongs to. Documents with the same pattern form a pool.
SourcePattern = tuple[Source, ...]

# The number of times a pool's marginal token cost increases per epoch (one pass over the pool).
STEPS_PER_EPOCH = 32


def capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], budget: float
) -> dict[Source, float]:
    """Allocate the budget by weight, redistributing any excess over a source's cap to the others."""
    targets = dict.fromkeys(caps, 0.0)
    shares = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    budget_left = Fraction(budget)
    shares_left = sum(shares.values())
    for source in sorted(shares, key=lambda source: caps[source] / shares[source]):
        target = min(budget_left * shares[source] / shares_left, caps[source])
        targets[source] = float(target)
        budget_left = budget_left - target
        shares_left = shares_left - shares[source]
    return targets


def min_cost_max_flow(
    pool_sizes: Mapping[SourcePattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
) -> dict[SourcePattern, Counter]:
    """Return the tokens each pool supplies to each of its sources, as a min-cost max-flow solution.

    Each pool is fed by parallel arcs of increasing cost, which makes the cost of repetition convex.
    All other arcs have zero cost, so successive shortest paths always start from the cheapest
    unsaturated arc.
    """
    flow = {pattern: Counter() for pattern in pool_sizes}
    suppliers: dict[Source, dict[SourcePattern, None]] = {
        source: {} for source in quotas
    }
    unmet_quotas = dict(quotas)

    def find_augmenting_path(
        start: SourcePattern,
    ) -> list[tuple[SourcePattern, Source]]:
        """Return the forward arcs of an augmenting path, from an unmet quota back to ``start``.

        Each arc takes over flow that the previous arc's pool was sending to the same source.
        """
        paths = {source: [(start, source)] for source in start}
        queue = deque(start)
        while queue:
            source = queue.popleft()
            if unmet_quotas[source]:
                return paths[source]
            for pool in suppliers[source]:
                for neighbour in pool if flow[pool][source] else ():
                    if neighbour not in paths:
                        paths[neighbour] = [(pool, neighbour), *paths[source]]
                        queue.append(neighbour)
        return []

    def saturate(start: SourcePattern, capacity: int) -> bool:
        """Raise a pool's outflow to ``capacity``. If this fails, no later path can start there."""
        while residual := capacity - flow[start].total():
            if not (path := find_augmenting_path(start)):
                return False
            reverse_arcs = [
                (pool, source) for (pool, _), (_, source) in zip(path, path[1:])
            ]
            amount = min(
                residual,
                unmet_quotas[path[0][1]],
                *(flow[pool][dst] for pool, dst in reverse_arcs),
            )
            unmet_quotas[path[0][1]] -= amount
            for pool, source in path:
                flow[pool][source] += amount
                suppliers[source][pool] = None
            for pool, source in reverse_arcs:
                flow[pool][source] -= amount
        return True

    active_pools = list(pool_sizes)
    for cost in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        active_pools = [
            pool
            for pool in active_pools
            if saturate(pool, pool_sizes[pool] * cost // STEPS_PER_EPOCH)
        ]
    return flow
