"""Counting very many different keys in little memory: hash containers below a shallow trie.

A container holds keys and their counts.  One that outgrows its limit is burst: its keys
are dealt to up to 256 containers below by one byte, so that the trie grows only where
keys are many.  When the trie as a whole holds too many keys, its largest subtrees leave
it as sorted runs, to be merged with the runs of other tasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator


class Node:
    __slots__ = ("held", "below")

    def __init__(self) -> None:
        self.held: Counter[bytes] = Counter()
        self.below: dict[bytes, Node] = {}

    def size(self) -> int:
        return len(self.held) + sum(node.size() for node in self.below.values())

    def items(self) -> Iterator[tuple[bytes, int]]:
        yield from self.held.items()
        for node in self.below.values():
            yield from node.items()


class PhraseTrie:
    """Counts of keys, each a row of ids of ``stride`` bytes; a level branches on one id's first byte."""

    def __init__(self, stride: int, levels: int, burst: int = 1 << 16, most: int = 600_000) -> None:
        self.root, self.stride, self.levels, self.burst, self.most = Node(), stride, levels, burst, most

    def add(self, keys: Iterable[bytes]) -> Iterator[list[tuple[bytes, int]]]:
        """Count ``keys``; yields the sorted runs that had to leave."""
        self.root.held.update(keys)
        if len(self.root.held) > self.burst:
            self._burst(self.root, 0)
            yield from self._spill(self.most, self.most // 2)

    def rest(self) -> Iterator[list[tuple[bytes, int]]]:
        """All that is left, as sorted runs."""
        self._burst(self.root, 0)
        yield from self._spill(0, 0)

    def _burst(self, node: Node, level: int) -> None:
        parts: dict[bytes, Counter[bytes]] = defaultdict(Counter)
        at = level * self.stride
        for key, count in node.held.items():
            parts[key[at:at + 1]][key] = count
        node.held = Counter()
        for first, part in parts.items():
            child = node.below.setdefault(first, Node())
            if child.held:
                child.held.update(part)
            else:
                child.held = part
            if len(child.held) > self.burst and level + 1 < self.levels:
                self._burst(child, level + 1)

    def _spill(self, limit: int, keep: int) -> Iterator[list[tuple[bytes, int]]]:
        sizes = {first: node.size() for first, node in self.root.below.items()}
        total = sum(sizes.values())
        if total <= limit:
            return
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if total <= keep:
                break
            total -= sizes[first]
            yield sorted(self.root.below.pop(first).items())
