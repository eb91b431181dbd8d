"""A segment tree that incrementally updates a document's token count as the text is edited.

A leaf is a run of whole pre-tokens. Leaf boundaries fall only where whitespace follows a non-whitespace
character. No pre-token spans such a boundary and the split pattern never looks across one, so a text's
token count is exactly the sum of its leaves' counts.
"""

import math
import re
from collections.abc import Callable
from itertools import accumulate, pairwise

LEAF_CHARS = 256

_LEAF_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")

TokenCounter = Callable[[str], int]


def _split_into_leaves(text: str, min_chars: int) -> list[str]:
    leaves, start = [], 0
    while boundary := _LEAF_BOUNDARY.search(text, start + min_chars):
        leaves.append(text[start : boundary.start()])
        start = boundary.start()
    return [*leaves, text[start:]]


def _subtree_sums(leaf_values: list[int]) -> list[int]:
    """Build sums in heap layout: root at 1, node ``n`` summing ``2n`` and ``2n + 1``, and leaves in the second half."""
    width = 1 << (len(leaf_values) - 1).bit_length()
    sums = [0] * width + leaf_values + [0] * (width - len(leaf_values))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


class SegmentTree:
    """A text split into leaves, with character and token counts for every subtree."""

    def __init__(self, text: str, char_sums: list[int], token_sums: list[int]):
        self._adopt(text, char_sums, token_sums)

    @classmethod
    def encode(cls, text: str, count: TokenCounter) -> "SegmentTree":
        leaves = _split_into_leaves(text, LEAF_CHARS)
        return cls(
            text,
            _subtree_sums(list(map(len, leaves))),
            _subtree_sums(list(map(count, leaves))),
        )

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    @property
    def n_chars(self) -> int:
        return self.char_sums[1]

    @property
    def n_tokens(self) -> int:
        return self.token_sums[1]

    def replace(
        self, start: int, end: int, replacement: str, count: TokenCounter
    ) -> int:
        """Replace the characters in ``[start, end)`` and return the number of characters re-encoded.

        The leaves containing the characters just before and after the edit are included as context. This
        preserves the boundaries at both ends of the region, and therefore every token outside it.
        """
        first, offset = self._locate(start - 1)
        last, _ = self._locate(end)
        old_region = "".join(self.leaves[first : last + 1])
        region = old_region[: start - offset] + replacement + old_region[end - offset :]

        slots = range(first, last + 1)
        chars_per_slot = math.ceil(len(region) / len(slots))
        if chars_per_slot <= 2 * LEAF_CHARS:
            new_leaves = iter(
                _split_into_leaves(region, max(chars_per_slot, LEAF_CHARS))
            )
            for slot in slots:
                self._set_leaf(slot, next(new_leaves, ""), count)
        else:
            self._widen(
                slice(first, last + 1), _split_into_leaves(region, LEAF_CHARS), count
            )
        return len(region)

    def _adopt(self, text: str, char_sums: list[int], token_sums: list[int]) -> None:
        self.char_sums, self.token_sums = char_sums, token_sums
        bounds = accumulate(char_sums[len(char_sums) // 2 :], initial=0)
        self.leaves = [text[start:end] for start, end in pairwise(bounds)]

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, clamped to the text."""
        position = min(max(position, 0), self.n_chars - 1)
        node, offset = 1, 0
        while node < len(self.leaves):
            node *= 2
            if position >= offset + self.char_sums[node]:
                offset += self.char_sums[node]
                node += 1
        return node - len(self.leaves), offset

    def _set_leaf(self, slot: int, text: str, count: TokenCounter) -> None:
        self.leaves[slot] = text
        node = slot + len(self.leaves)
        char_delta = len(text) - self.char_sums[node]
        token_delta = count(text) - self.token_sums[node]
        while node:
            self.char_sums[node] += char_delta
            self.token_sums[node] += token_delta
            node //= 2

    def _widen(self, slots: slice, new_leaves: list[str], count: TokenCounter) -> None:
        """Rebuild the tree to fit more leaves. Unchanged leaves reuse their counts and are not re-encoded."""
        token_counts = self.token_sums[len(self.leaves) :]
        token_counts[slots], self.leaves[slots] = map(count, new_leaves), new_leaves
        char_counts = [len(leaf) for leaf in self.leaves if leaf]
        token_counts = [n for n, leaf in zip(token_counts, self.leaves) if leaf]
        self._adopt(self.text, _subtree_sums(char_counts), _subtree_sums(token_counts))
