"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by BPE.

It is built from merge gadgets (Berglund, Martens and van der Merwe, 2024), starting from a single state with a
self-loop for every byte. Gadgets are applied in merge order. The gadget for ``left + right``:

1. adds an arc for the merged token wherever an arc for ``left`` is followed by one for ``right``, and
2. redirects the arcs for ``left`` to a new copy of their target state that has no arc for ``right``.

All arcs for a token enter the same state, so the transition table stores only each token's target state and each
state's missing arcs. In step 1, a token's missing arc is inherited by its descendants, the tokens that later extend it
to the right. Descendants are numbered directly after their ancestor, so a state's missing arcs form a short list of
ranges that step 1 leaves unchanged.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

_NO_TOKEN = -1


class MergeRule(NamedTuple):
    """A BPE merge rule, expressed as token ids."""

    left: int
    right: int
    merged: int


class TokenAutomaton:
    """A DFA for a byte-level vocabulary, built from the bytes of each token id and the ordered merge rules."""

    def __init__(
        self, labels: Mapping[int, bytes], merges: Sequence[MergeRule]
    ) -> None:
        byte_tokens = [token for token, label in labels.items() if len(label) == 1]
        if len(byte_tokens) != 256:
            raise ValueError(
                "A byte-level vocabulary needs one token for each of the 256 bytes"
            )
        ids = range(max(labels) + 1)
        arc_numbers, subtree_end = _assign_arc_numbers(byte_tokens, merges)
        self._arc = array("i", (arc_numbers.get(token, 0) for token in ids))
        self._length = array("i", (len(labels.get(token, b"")) for token in ids))
        # For each token's target state, store the sorted bounds of its ranges of missing arcs. The entry is None for
        # tokens with no arcs.
        start_state = array("I")
        self._gaps = [start_state if length == 1 else None for length in self._length]
        for merge in merges:
            self._add_gadget(merge, subtree_end)
        self._longest, self._shorter = self._prefix_tables(labels)

    def has_arc(self, previous_token: int, token: int) -> bool:
        """Return whether the target state of ``previous_token`` has an arc for ``token``."""
        return not bisect_right(self._gaps[previous_token], self._arc[token]) & 1

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids on the unique path from the start state whose labels concatenate to ``word``.

        Uses longest-match-first search with backtracking. Each prefix of the word has only one path, so backtracking
        never visits a position twice and the running time is linear in the word length.
        """
        get_longest_match = self._longest.get
        word_length = len(word)
        path: list[int] = []
        position = 0
        while position < word_length:
            end = position + 1
            while (
                end <= word_length
                and (candidate := get_longest_match(word[position:end])) is not None
            ):
                token, end = candidate, end + 1
            while token == _NO_TOKEN or (path and not self.has_arc(path[-1], token)):
                if token == _NO_TOKEN:
                    token = path.pop()
                    position -= self._length[token]
                token = self._shorter[token]
            path.append(token)
            position += self._length[token]
        return path

    def _add_gadget(self, merge: MergeRule, subtree_end: dict[int, int]) -> None:
        left, right, merged = merge
        if None not in (self._gaps[left], self._gaps[right]) and self.has_arc(
            left, right
        ):
            self._gaps[merged] = self._gaps[right]
            self._gaps[left] = _add_range(
                self._gaps[left], self._arc[right], subtree_end[right]
            )
        subtree_end[left] = self._arc[merged]

    def _prefix_tables(
        self, labels: Mapping[int, bytes]
    ) -> tuple[dict[bytes, int], array]:
        """Map each label prefix to its longest matching token, and each token to its longest proper-prefix token."""
        tokens = {
            label: token
            for token, label in labels.items()
            if self._gaps[token] is not None
        }
        longest_match = {b"": _NO_TOKEN}
        fallback = array("i", [_NO_TOKEN]) * len(self._gaps)
        for label, token in tokens.items():
            for end in range(1, len(label) + 1):
                longest_match[label[:end]] = tokens.get(
                    label[:end], longest_match[label[: end - 1]]
                )
            fallback[token] = longest_match[label[:-1]]
        return longest_match, fallback


def _assign_arc_numbers(
    byte_tokens: Sequence[int], merges: Sequence[MergeRule]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each token's arc number and the end of its subtree. Numbering is preorder, latest merge first."""
    subtree_size: dict[int, int] = defaultdict(lambda: 1)
    for merge in reversed(merges):
        subtree_size[merge.left] += subtree_size[merge.merged]

    arc_numbers, free_end, total = {}, {}, 0
    for token in byte_tokens:
        arc_numbers[token] = total
        total = free_end[token] = total + subtree_size[token]
    for left, right, merged in merges:
        if merged in arc_numbers or left not in arc_numbers or right not in arc_numbers:
            raise ValueError("Each merge must make a new token out of two earlier ones")
        free_end[merged] = free_end[left]
        arc_numbers[merged] = free_end[left] = free_end[left] - subtree_size[merged]
    return arc_numbers, {
        token: number + subtree_size[token] for token, number in arc_numbers.items()
    }


def _add_range(bounds: array, start: int, end: int) -> array:
    """Return a copy of the sorted bounds of disjoint ranges with ``[start, end)`` merged in."""
    start_index = bisect_left(bounds, start)
    end_index = bisect_right(bounds, end)
    new_bounds = [
        bound
        for bound, index in ((start, start_index), (end, end_index))
        if index % 2 == 0
    ]
    return (
        bounds[:start_index] + array(bounds.typecode, new_bounds) + bounds[end_index:]
    )
