"""Brute-force reference implementations used to verify Spark results in tests."""

from collections.abc import Hashable, Iterable


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict[Hashable, frozenset]:
    """Map each node in ``edges`` to the set of nodes in its connected component."""
    component_by_node = {}
    for u, v in edges:
        merged = component_by_node.get(u, frozenset([u])) | component_by_node.get(
            v, frozenset([v])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
