"""An adaptive radix tree: byte strings stored by their common prefixes.

A node compresses the bytes that all keys below it share into one prefix. Its table of children is
resized with their number: sorted lists for few, an index of 256 bytes into a short list for up to 48,
and one slot for each byte beyond that.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

#: A node has a sorted list of children up to the first size and an indexed one up to the second.
SORTED_CHILDREN, INDEXED_CHILDREN = 16, 48
_FREE = 255


class Node:
    """``prefix`` follows the byte that leads to the node; ``value`` belongs to the key that ends here."""

    __slots__ = ("prefix", "value", "bytes", "slots")

    def __init__(self, prefix: bytes, value: int | None = None) -> None:
        self.prefix, self.value = prefix, value
        self.bytes: bytearray | None = bytearray()  # sorted bytes, then an index by byte, then nothing
        self.slots: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.bytes is None:
            return self.slots[byte]
        if len(self.bytes) == 256:
            at = self.bytes[byte]
            return None if at == _FREE else self.slots[at]
        at = self.bytes.find(byte)
        return None if at < 0 else self.slots[at]

    def put(self, byte: int, node: Node) -> None:
        """Add or replace the child that ``byte`` leads to, in a larger layout if this one is full."""
        if self.bytes is None:
            self.slots[byte] = node
        elif len(self.bytes) == 256:
            at = self.bytes[byte]
            if at != _FREE:
                self.slots[at] = node
            elif len(self.slots) < INDEXED_CHILDREN:
                self.bytes[byte] = len(self.slots)
                self.slots.append(node)
            else:
                slots: list[Node | None] = [None if at == _FREE else self.slots[at] for at in self.bytes]
                slots[byte] = node
                self.bytes, self.slots = None, slots
        else:
            at = bisect_left(self.bytes, byte)
            if at < len(self.bytes) and self.bytes[at] == byte:
                self.slots[at] = node
            elif len(self.bytes) < SORTED_CHILDREN:
                self.bytes.insert(at, byte)
                self.slots.insert(at, node)
            else:
                index = bytearray([_FREE]) * 256
                for k, b in enumerate(self.bytes):
                    index[b] = k
                self.bytes = index
                self.put(byte, node)

    def children(self) -> Iterator[Node]:
        """The children in the order of their bytes."""
        if self.bytes is None:
            yield from (node for node in self.slots if node)
        elif len(self.bytes) == 256:
            yield from (self.slots[at] for at in self.bytes if at != _FREE)
        else:
            yield from self.slots


class RadixTree:
    """Keys with a number each; a key may be a prefix of another."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value: int) -> None:
        node, above, at = self.root, None, 0
        while True:
            if not key.startswith(node.prefix, at):
                prefix, same = node.prefix, 0
                while at + same < len(key) and key[at + same] == prefix[same]:
                    same += 1
                split = Node(prefix[:same])
                node.prefix = prefix[same + 1:]
                split.put(prefix[same], node)
                above.put(key[at - 1], split)  # the root has no prefix, so it never splits
                node = split
            at += len(node.prefix)
            if at == len(key):
                node.value = value
                return
            above, node = node, node.child(key[at])
            at += 1
            if node is None:
                above.put(key[at - 1], Node(key[at:], value))
                return

    def walk(self) -> Iterator[tuple[Node, int, int, bool]]:
        """Each node before and after all below it: (node, length before it, length with it, whether after).

        The lengths are those of the keys up to there. Nothing recurses, so keys may be of any length.
        """
        stack = [(self.root, 0, 0, False)]
        while stack:
            entry = stack.pop()
            yield entry
            node, _, end, after = entry
            if not after:
                stack.append((*entry[:3], True))
                stack += [(c, end, end + 1 + len(c.prefix), False) for c in reversed(list(node.children()))]
