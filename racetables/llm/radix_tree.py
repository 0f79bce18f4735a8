"""An adaptive radix tree over byte strings: path compression, and nodes that grow with their children."""

from __future__ import annotations

from collections.abc import Iterator

FEW, SOME = 16, 48


class Node:
    """``label`` holds the bytes that lead here from the parent, and ``rows`` what was stored at this key.

    Up to 16 children stand beside their sorted bytes; up to 48 are found through an index of 256
    bytes; more have a slot for each byte. ``any_row`` is a row stored at or below the node.
    """

    __slots__ = ("label", "rows", "any_row", "keys", "slots")

    def __init__(self, label: bytes, any_row: int) -> None:
        self.label, self.any_row = label, any_row
        self.rows: list[int] = []
        self.keys = bytearray()
        self.slots: list[Node | None] = []

    def find(self, byte: int) -> Node | None:
        if len(self.slots) > SOME:
            return self.slots[byte]
        if len(self.slots) > FEW:
            place = self.keys[byte]
            return self.slots[place - 1] if place else None
        place = self.keys.find(byte)
        return self.slots[place] if place >= 0 else None

    def put(self, byte: int, child: Node) -> None:
        """Set the child for ``byte``, changing to the next layout when this one is full."""
        if len(self.slots) > SOME:
            self.slots[byte] = child
        elif len(self.slots) > FEW:
            place = self.keys[byte]
            if place:
                self.slots[place - 1] = child
            elif len(self.slots) < SOME:
                self.slots.append(child)
                self.keys[byte] = len(self.slots)
            else:
                self.slots = [self.slots[place - 1] if place else None for place in self.keys]
                self.slots[byte], self.keys = child, bytearray()
        elif (place := self.keys.find(byte)) >= 0:
            self.slots[place] = child
        else:
            place = sum(key < byte for key in self.keys)
            self.keys.insert(place, byte)
            self.slots.insert(place, child)
            if len(self.slots) > FEW:
                index = bytearray(256)
                for number, key in enumerate(self.keys):
                    index[key] = number + 1
                self.keys = index

    def children(self) -> Iterator[Node]:
        """In the order of their bytes."""
        if FEW < len(self.slots) <= SOME:
            return (self.slots[place - 1] for place in self.keys if place)
        return filter(None, self.slots)


def _common(a: bytes, b: bytes) -> int:
    """The number of leading bytes that ``a`` and ``b`` share."""
    if b.startswith(a):
        return len(a)
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


class RadixTree:
    def __init__(self) -> None:
        self.root = Node(b"", -1)

    def add(self, key: bytes, row: int) -> None:
        """Store ``row`` at ``key``, beside any others there."""
        node, at = self.root, 0
        if node.any_row < 0:
            node.any_row = row
        while at < len(key):
            child = node.find(key[at])
            if child is None:
                child = Node(key[at:], row)
                node.put(key[at], child)
                node, at = child, len(key)
                continue
            shared = _common(child.label, key[at : at + len(child.label)])
            if shared < len(child.label):
                middle = Node(child.label[:shared], child.any_row)
                child.label = child.label[shared:]
                middle.put(child.label[0], child)
                node.put(key[at], middle)
                child = middle
            node, at = child, at + shared
        node.rows.append(row)

    def walk(self) -> Iterator[tuple[Node, int, int]]:
        """Every node before its children, in the order of their keys: the node, the number of its
        parent in this order (-1 for the root), and the length of its key."""
        stack, number = [(self.root, -1, 0)], -1
        while stack:
            node, parent, length = stack.pop()
            number += 1
            length += len(node.label)
            yield node, parent, length
            stack += [(child, number, length) for child in reversed([*node.children()])]
