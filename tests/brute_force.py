"""Pure Python reference implementations of the graph algorithms, for small inputs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in `edges` to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots: dict[int, int] = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def compute_page_rank(
    nodes: Collection[int], edges: Mapping[tuple[int, int], int], iterations: int
) -> dict[int, float]:
    out_weights = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores
