"""A Patricia trie over byte strings that can spill whole subtrees when it grows too large."""

from collections.abc import Iterator

import numpy as np


class Node:
    """A trie node with the `label` of its incoming edge. `value` is set if a key ends here.

    `weight` is the subtree size in caller-defined units. A None child marks a spilled subtree.
    """

    __slots__ = ("label", "children", "value", "weight")

    def __init__(self, label: bytes, weight: int = 0):
        self.label = label
        self.children: dict[int, Node | None] = {}
        self.value = None
        self.weight = weight


class RadixTrie:
    """A trie that compares keys byte by byte and stores common prefixes once."""

    def __init__(self):
        self.root = Node(b"")

    def path_to(self, key: bytes) -> list[Node] | None:
        """Return the path from the root to `key`, creating missing nodes, or None if spilled."""
        path, depth = [self.root], 0
        while depth < len(key):
            children, byte = path[-1].children, key[depth]
            if byte not in children:
                children[byte] = Node(key[depth:])
            elif (child := children[byte]) is None:
                return None
            elif not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(
                    child.label, memoryview(key)[depth:]
                )
                split_node = children[byte] = Node(
                    child.label[:prefix_length], child.weight
                )
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]] = child
            path.append(children[byte])
            depth += len(path[-1].label)
        return path

    def spill(self) -> Iterator[tuple[bytes, object]] | None:
        """Detach a large subtree and return its items, or None if at most one key remains.

        The edge stays marked as spilled, so later occurrences of the same keys are spilled too.
        """
        path = [self.root]
        while nonempty := [
            child for child in path[-1].children.values() if child and child.weight
        ]:
            path.append(max(nonempty, key=lambda child: child.weight))
            if 2 * path[-1].weight <= self.root.weight:
                break
        *ancestors, subtree = path
        if subtree.weight == self.root.weight:
            return None
        ancestors[-1].children[subtree.label[0]] = None
        for node in ancestors:
            node.weight -= subtree.weight
        return _iter_items(subtree, b"".join(node.label for node in ancestors))

    def items(self) -> Iterator[tuple[bytes, object]]:
        """Iterate over the key-value pairs that have not been spilled."""
        return _iter_items(self.root, b"")


def _iter_items(root: Node, prefix: bytes) -> Iterator[tuple[bytes, object]]:
    stack = [(root, prefix)]
    while stack:
        node, prefix = stack.pop()
        key = prefix + node.label
        if node.value is not None:
            yield key, node.value
        stack.extend((child, key) for child in node.children.values() if child)


def _common_prefix_length(left: bytes, right: memoryview) -> int:
    length = min(len(left), len(right))
    mismatch = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    position = int(mismatch.argmax())
    return position if mismatch[position] else length
