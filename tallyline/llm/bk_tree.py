"""BK-trees of 64-bit fingerprints (Burkhard and Keller, 1973).

A tree is serialized as an array of nodes so that it can be stored in a DataFrame column.
"""

from collections.abc import Iterator, Sequence

import numpy as np

# Each non-root node is linked to its parent by an edge labelled with their Hamming distance.
_NODE = np.dtype([("value", "<u8"), ("parent", "<u4"), ("distance", "u1")])


class BKTree:
    """A BK-tree of distinct unsigned `values`, with each node's `children` keyed by distance."""

    def __init__(self, values: list[int]):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]

    @classmethod
    def build(cls, values: Sequence[int]) -> "BKTree":
        """Build a tree from one or more distinct values."""
        tree = cls(list(values))
        for node, value in enumerate(values):
            parent = 0
            while parent != node:
                distance = (value ^ values[parent]).bit_count()
                parent = tree.children[parent].setdefault(distance, node)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "BKTree":
        """Deserialize a tree from the output of `to_bytes`."""
        nodes = np.frombuffer(data, _NODE).tolist()
        tree = cls([value for value, _, _ in nodes])
        for node, (_, parent, distance) in enumerate(nodes[1:], 1):
            tree.children[parent][distance] = node
        return tree

    def to_bytes(self) -> bytes:
        """Serialize the tree using 13 bytes per value."""
        nodes = [(self.values[0], 0, 0)] * len(self.values)
        for parent, children in enumerate(self.children):
            for distance, node in children.items():
                nodes[node] = (self.values[node], parent, distance)
        return np.array(nodes, _NODE).tobytes()

    def within(self, query: int, radius: int) -> Iterator[int]:
        """Yield all values whose Hamming distance from `query` is at most `radius`."""
        stack = [0]
        while stack:
            node = stack.pop()
            distance = (query ^ self.values[node]).bit_count()
            if distance <= radius:
                yield self.values[node]
            # Use the triangle inequality to prune subtrees that cannot contain a match.
            for edge_distance, child in self.children[node].items():
                if abs(edge_distance - distance) <= radius:
                    stack.append(child)
