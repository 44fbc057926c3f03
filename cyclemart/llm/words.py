"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import hashlib
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cyclemart.llm.arrays import sizes_to_offsets, mix64, hash_pairs, concat_ranges

SPACE = ord(" ")
WHITESPACE = string.whitespace.encode()
PUNCTUATION = string.punctuation.encode()

# Words longer than this many bytes are rare, so they are hashed individually.
_LONG_WORD = 64
_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 byte buffer and offsets of ``texts``, which must not contain nulls."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets. This is the inverse of ``text_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts backed by a single byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``, always followed by a space. ``bounds`` holds each text's word offsets.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, eight bytes at a time. Hashes are deterministic across tasks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = hash_pairs(
            mix64(uint64_view[self.starts] & _LOW_BYTES[np.minimum(sizes, 8)]), sizes
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining_bytes = sizes[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = hash_pairs(hashes[pending], chunks)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            digest = hashlib.blake2b(
                self.data[self.starts[index] : self.ends[index]], digest_size=8
            ).digest()
            hashes[index] = int.from_bytes(digest, "little")
        return hashes

    def joined(self, word_indices: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Join the words at ``word_indices`` with single spaces, producing one string per row defined by ``offsets``."""
        sizes = self.ends[word_indices] - self.starts[word_indices] + 1
        sizes[offsets[1:][np.diff(offsets) > 0] - 1] -= 1
        return to_texts(
            self.data[concat_ranges(self.starts[word_indices], sizes)],
            sizes_to_offsets(sizes)[offsets],
        )


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts into words on the ASCII characters in ``separators``. ``texts`` must not contain nulls."""
    raw, byte_offsets = text_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    )
    space_delimited = raw.tobytes().translate(
        bytes.maketrans(separators, b" " * len(separators))
    )
    data = np.frombuffer(space_delimited + b" " * 8, np.uint8)
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    return Words(data, starts, ends, np.searchsorted(starts, byte_offsets))


def split_normalized_words(texts: pa.Array) -> Words:
    """Lowercase ``texts`` and split them on ASCII whitespace and punctuation."""
    return split_words(pc.utf8_lower(texts), WHITESPACE + PUNCTUATION)
