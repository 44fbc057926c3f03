r"""Vectorized pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries.

Pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each boundary depends only on neighbouring characters, so a whole column can be split at once.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

from cyclemart.llm.arrays import concat_ranges
from cyclemart.llm.words import SPACE, text_bytes, to_texts

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SYMBOL, _LETTER, _NUMBER, _BLANK = range(4)


def _build_character_classes() -> np.ndarray:
    """Map each code point to its class. Those newer than the Unicode version in ``tokenizers`` count as symbols."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(characters), _SYMBOL, np.uint8)
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for class_id, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_BLANK, r"\s"),
    ):
        members = (match[0] for match in regex.finditer(pattern, characters))
        classes[
            [
                ord(char)
                for char in members
                if unicodedata.category(char) != "Cn"
                or len(pre_tokenize(f"!{char}")) > 1
            ]
        ] = class_id
    return classes


class PreTokenizer:
    """Splits texts into pre-tokens, keeping each occurrence of a special token as a single pre-token."""

    def __init__(self, special_tokens: Iterable[str]) -> None:
        longest_first = sorted(
            (re.escape(token.encode()) for token in special_tokens),
            key=len,
            reverse=True,
        )
        self._special = re.compile(b"|".join(longest_first) or b"(?!)")
        self._classes = _build_character_classes()

    def __call__(self, column: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Return a flat array of pre-tokens and each text's offsets into it."""
        data, text_offsets = text_bytes(column)
        raw = data.tobytes()
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        spans = [
            match.span()
            for byte_range in pairwise(text_offsets.tolist())
            for match in self._special.finditer(raw, *byte_range)
        ]
        special_starts, special_ends = np.searchsorted(
            char_offsets, np.array(spans, np.int64).reshape(-1, 2).T
        )
        is_boundary = np.zeros(len(char_offsets) + 2, bool)
        is_boundary[
            np.concatenate(
                [
                    np.searchsorted(char_offsets, text_offsets),
                    special_starts,
                    special_ends,
                ]
            )
        ] = True

        is_start = self._piece_starts(
            np.frombuffer(f"{raw.decode()}!!!".encode("utf-32-le"), np.uint32),
            is_boundary,
        )
        is_start[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        split_offsets = char_offsets[is_start[: len(char_offsets)]]
        return to_texts(data, split_offsets), np.searchsorted(
            split_offsets, text_offsets
        )

    def _piece_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pre-token starts. Matching stops at boundaries; the last three code points are padding."""
        classes = self._classes.take(code_points)
        is_start = is_boundary.copy()
        is_start[1:] |= classes[1:] != classes[:-1]

        # The last whitespace character before a word joins the word if it is a space, else forms its own pre-token.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_boundary[1:]
        )
        is_start[last_whitespace] = True
        is_start[last_whitespace + 1] = code_points[last_whitespace] != SPACE

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(contraction[1:], 1):
                matches = matches[
                    (code_points[matches + i] == ord(letter))
                    & ~is_boundary[matches + i]
                ]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        return is_start
