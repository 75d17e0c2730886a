"""A vectorized HAT-trie for counting trigrams of word ids.

The leaves are hash containers small enough to fit in the CPU cache. A trie node partitions the ids
at its depth into ranges, with one child per range. A full container *bursts*: its range is split in
two or, if the range is a single id, it becomes a node that branches on the next word.

The structure is from Askitis and Sinha, "HAT-trie: A Cache-conscious Trie-based Data Structure for
Strings" (2007).
"""

from collections.abc import Iterator

import numpy as np

from tenantlens.llm.batches import lengths_to_offsets, scrambled

ID_BITS = 21
DEPTH = 3


def packed(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """Pack trigrams of 64-bit ids below 2 ** `ID_BITS` into order-preserving keys."""
    return (first << ID_BITS | second) << ID_BITS | third


def ids_at(keys: np.ndarray, depth: int) -> np.ndarray:
    """Extract the word ids at position `depth` from `packed` keys."""
    return keys >> (DEPTH - 1 - depth) * ID_BITS & (1 << ID_BITS) - 1


class HatTrie:
    """A trie node at `depth` whose containers have 2 ** `slot_bits` slots each."""

    def __init__(self, slot_bits: int = 15, depth: int = 0):
        self._slot_bits = slot_bits
        self._depth = depth
        self._bounds = [0, 1 << ID_BITS]
        self._children: list[HatTrie | _Container] = [_Container(slot_bits)]

    def slots(self) -> int:
        """Return the total number of slots across all containers, including empty slots."""
        return sum(child.slots() for child in self._children)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment each key's count. Keys may repeat, and `counts` must be positive."""
        child_indices = np.searchsorted(
            self._bounds[1:], ids_at(keys, self._depth), "right"
        )
        order = np.argsort(
            child_indices.astype(np.min_scalar_type(len(self._children))), kind="stable"
        )
        offsets = lengths_to_offsets(np.bincount(child_indices))
        # Iterate in reverse so a burst only shifts children that were already processed.
        for child_index in np.flatnonzero(np.diff(offsets))[::-1]:
            key_indices = order[offsets[child_index] : offsets[child_index + 1]]
            child = self._children[child_index]
            if isinstance(child, HatTrie):
                child.add(keys[key_indices], counts[key_indices])
            elif len(
                overflow := key_indices[
                    child.fill(keys[key_indices], counts[key_indices]) :
                ]
            ):
                existing_keys, existing_counts = child.entries()
                self._burst(child_index, existing_keys)
                self.add(
                    np.append(existing_keys, keys[overflow]),
                    np.append(existing_counts, counts[overflow]),
                )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys and their counts, grouped by subtree."""
        keys, counts = zip(
            *(leaf.entries() for leaf in self._containers()), strict=True
        )
        return np.concatenate(keys), np.concatenate(counts)

    def _containers(self) -> Iterator["_Container"]:
        for child in self._children:
            yield from child._containers() if isinstance(child, HatTrie) else [child]

    def _burst(self, child_index: int, keys: np.ndarray) -> None:
        """Replace the container at `child_index`, which holds `keys`, with empty children."""
        low, high = self._bounds[child_index : child_index + 2]
        if high == low + 1:
            self._children[child_index] = HatTrie(self._slot_bits, self._depth + 1)
        else:
            self._bounds.insert(
                child_index + 1, max(low + 1, int(np.median(ids_at(keys, self._depth))))
            )
            self._children[child_index : child_index + 1] = [
                _Container(self._slot_bits) for _ in range(2)
            ]


class _Container:
    """A hash table with linear probing, considered full at a load factor of 0.5."""

    def __init__(self, slot_bits: int):
        self._shift = np.uint64(64 - slot_bits)
        self._keys = np.zeros(1 << slot_bits, np.int64)
        self._counts = np.zeros(1 << slot_bits, np.int64)

    def slots(self) -> int:
        return len(self._keys)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        occupied = np.flatnonzero(self._counts)
        return self._keys[occupied], self._counts[occupied]

    def fill(self, keys: np.ndarray, counts: np.ndarray) -> int:
        """Insert keys in order until the table is full, and return the number consumed."""
        num_consumed = 0
        while (
            num_consumed < len(keys)
            and 2 * (num_occupied := np.count_nonzero(self._counts)) < self.slots()
        ):
            batch = slice(
                num_consumed, num_consumed + self.slots() * 3 // 4 - num_occupied
            )
            self._insert(keys[batch], counts[batch])
            num_consumed = batch.stop
        return min(num_consumed, len(keys))

    def _insert(self, keys: np.ndarray, counts: np.ndarray) -> None:
        slots = (scrambled(keys.view(np.uint64)) >> self._shift).view(np.int64)
        while len(keys):
            # When keys collide on a free slot, one is stored and the rest probe the next slot.
            is_free = self._counts[slots] == 0
            self._keys[slots[is_free]] = keys[is_free]
            is_stored = self._keys[slots] == keys
            np.add.at(self._counts, slots, counts * is_stored)
            remaining = np.flatnonzero(~is_stored)
            keys = keys[remaining]
            counts = counts[remaining]
            slots = (slots[remaining] + 1) % self.slots()
