"""Vectorized batch pre-tokenization for a byte-level BPE tokenizer.

Splits match the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
Whether a pre-token starts at a position depends only on a few surrounding characters, so all positions are evaluated
at once, and an edit can only affect nearby boundaries.
"""

import re
import sys
from collections.abc import Sequence

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from stayflow.llm.groups import lengths_to_offsets

# Contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE_SPACE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _WHITE_SPACE: r"\s"}


class PretokenSplitter:
    """Finds pre-token boundaries. Each special token is its own pre-token and terminates the preceding text.

    Attributes:
        context: Context radius in characters. Characters at this distance or beyond cannot affect a boundary.
    """

    def __init__(self, special_tokens: Sequence[str] = ()) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile("|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._kinds = _build_char_class_table()
        self.context = len(" 'll") + 1 + max(map(len, special_tokens), default=0)

    def boundaries(self, texts: Sequence[str]) -> np.ndarray:
        """Return the character offset of each pre-token in the concatenated texts, followed by the total length."""
        text_starts = lengths_to_offsets([len(text) for text in texts])
        special_spans = self._special_spans(texts, text_starts)
        # Pad so that lookahead from the last character stays in bounds.
        code_points = _to_code_points("".join(texts) + "\0" * 3)
        is_hard_boundary = np.zeros(len(code_points), bool)
        is_hard_boundary[text_starts] = is_hard_boundary[special_spans] = True

        char_classes = self._kinds[code_points]
        is_whitespace = char_classes == _WHITE_SPACE
        is_start = is_hard_boundary.copy()
        # Split on a character class change (except after a space) and before the last character of a whitespace run.
        is_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_start[:-1] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:]

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_hard_boundary[matches + offset]
                ]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start[: text_starts[-1] + 1])

    def _special_spans(
        self, texts: Sequence[str], text_starts: np.ndarray
    ) -> np.ndarray:
        spans = [
            (offset + match.start(), offset + match.end())
            for text, offset in zip(texts if self._special else (), text_starts)
            for match in self._special.finditer(text)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _build_char_class_table() -> np.ndarray:
    """Map each code point to its character class using ``tokenizers``, since Unicode versions differ on letters."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        char_classes[
            _to_code_points(
                Replace(Regex(f"[^{pattern}]+"), "").normalize_str(all_chars)
            )
        ] = char_class
    return char_classes
