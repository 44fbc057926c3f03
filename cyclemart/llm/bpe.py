"""Byte-level BPE with a backtracking encoder and an offset-table decoder. Neither requires a shuffle.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that BPE encodes the pair's bytes as those two tokens. The encoder takes the longest
Aho-Corasick match at the current position, falls back to shorter tokens until one is compatible
with the previous token, and backtracks if none is. Each position is abandoned at most once, so
encoding time is linear in the text length, regardless of word length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclemart.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    concat_ranges,
    to_list_array,
)
from cyclemart.llm.corpus import select_texts
from cyclemart.llm.pieces import PreTokenizer
from cyclemart.llm.tasks import map_slices, cache_per_worker

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Size limits for the encoder's two caches: pair compatibility and encoded pieces.
_PAIR_ENTRIES = 1 << 18
_PIECE_BYTES = 24 << 20

# Pre-tokenization and decoding allocate several integers per byte, so use smaller slices than usual.
_SLICE_BYTES = 1 << 19

_NO_TOKEN = -1
_NO_MERGE = 1 << 62


def _build_char_to_byte_map() -> dict[int, int]:
    """Map the code points from U+0100 that tokenizer files use for space and non-printable bytes back to bytes."""
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {256 + index: byte for index, byte in enumerate(escaped_bytes)}


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, ``(left, right, merged)`` merges in rank order, and special token ids."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]

    @staticmethod
    def read(path: str | None = None) -> Vocabulary:
        """Load a byte-level BPE file in ``tokenizers`` format, defaulting to the one in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
            encoding="utf-8",
        ) as file:
            spec = json.load(file)
        if not _is_plain_byte_level(spec):
            raise ValueError(
                "only byte-level BPE without normalizer, prefix space or dropout is supported"
            )
        ids = spec["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        by_id = {
            token_id: token.translate(char_to_byte).encode("latin-1", "replace")
            for token, token_id in ids.items()
        }
        by_id |= {token_id: token.encode() for token, token_id in special.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return Vocabulary(
            [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)],
            merges,
            special,
        )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )


class _PairCache(dict):
    """Cache of token pair compatibility checks, cleared when full."""

    def __init__(self, is_compatible: Callable[[int], bool]) -> None:
        self._is_compatible = is_compatible

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _PAIR_ENTRIES:
            self.clear()
        compatible = self[pair] = self._is_compatible(pair)
        return compatible


class _PieceCache:
    """Cache of token ids per piece, cleared when full. Backed by Arrow, which uses a quarter of a dict's memory."""

    _SCHEMA = pa.schema({"piece": pa.binary(), "ids": pa.list_(pa.int32())})

    def __init__(self, encode_piece: Callable[[bytes], list[int]]) -> None:
        self._encode_piece, self._known = encode_piece, self._SCHEMA.empty_table()

    def ids_of(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for each piece. ``pieces`` must be distinct."""
        if self._known.nbytes > _PIECE_BYTES:
            self._known = self._SCHEMA.empty_table()
        indices = pc.index_in(self._known["piece"], pieces)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(indices.is_valid())
        misses = np.delete(np.arange(len(pieces)), hits)
        new_pieces = pieces.take(misses)
        new_ids = pa.array(
            map(self._encode_piece, new_pieces.to_numpy(False)), cached_ids.type
        )
        self._known = pa.concat_tables(
            [self._known, pa.table([new_pieces, new_ids], schema=self._SCHEMA)]
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )


class Encoder:
    """Encodes texts as token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._special = {
            text.encode(): token_id for text, token_id in vocabulary.special.items()
        }
        self._cut = PreTokenizer(vocabulary.special)
        self._sizes = [len(token) for token in vocabulary.tokens]
        self._pieces, self._compatible = _PieceCache(self._encode_piece), _PairCache(
            self._is_compatible
        )

        # A merge is reachable only if no earlier merge crosses the boundary between its two tokens.
        reachable = {
            token_id for token_id, size in enumerate(self._sizes) if size == 1
        } - set(vocabulary.special.values())
        self._rank_of_pair: dict[int, int] = {}
        self._origins = [(-1, _NO_TOKEN, _NO_TOKEN)] * len(self._sizes)
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            if (
                left in reachable
                and right in reachable
                and self._is_compatible(left << 32 | right)
            ):
                self._rank_of_pair[left << 32 | right], self._origins[merged] = rank, (
                    rank,
                    left,
                    right,
                )
                reachable.add(merged)

        ids = {
            vocabulary.tokens[token_id].decode("latin-1"): token_id
            for token_id in reachable
        }
        self._shorter = [_NO_TOKEN] * len(self._sizes)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, token_id in ids.items():
            self._automaton.add_word(token, token_id)
            prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
            self._shorter[token_id] = next(
                (ids[prefix] for prefix in prefixes if prefix in ids), _NO_TOKEN
            )
        self._automaton.make_automaton()

    def _is_compatible(self, pair: int) -> bool:
        """Undo both tokens' merges in reverse rank order, checking that no cross-boundary merge takes priority."""
        left = pair >> 32
        right = pair & 0xFFFFFFFF
        rank_limit = _NO_MERGE
        while self._rank_of_pair.get(left << 32 | right, _NO_MERGE) >= rank_limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie here.
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False

    def _encode_piece(self, piece: bytes) -> list[int]:
        if piece in self._special:
            return [self._special[piece]]
        data = piece.decode("latin-1")
        sizes = self._sizes
        longest_prefix = self._shorter
        compatible = self._compatible
        longest_match = [_NO_TOKEN] * (len(data) + 1)
        for end_index, token in self._automaton.iter(data):
            longest_match[end_index + 1 - sizes[token]] = token

        tokens = []
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while position < len(data):
            if token == _NO_TOKEN:
                dead_ends.add(position)
                position -= sizes[tokens[-1]]
                token = longest_prefix[tokens.pop()]
            elif (
                position + sizes[token] in dead_ends
                or tokens
                and not compatible[tokens[-1] << 32 | token]
            ):
                token = longest_prefix[token]
            else:
                tokens.append(token)
                position += sizes[token]
                token = longest_match[position]
        return tokens

    def __call__(self, column: pa.Array) -> pa.ListArray:
        pieces, offsets = self._cut(column)
        dict_encoded = pieces.dictionary_encode()
        ids = self._pieces.ids_of(dict_encoded.dictionary.cast(pa.binary())).take(
            dict_encoded.indices
        )
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])


class Decoder:
    """Decodes in-vocabulary token ids to texts using a contiguous byte array and an offset table."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._data = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self._offsets = sizes_to_offsets([len(token) for token in vocabulary.tokens])

    def __call__(self, column: pa.ListArray) -> pa.Array:
        ids, row_offsets = from_list_array(column)
        starts = self._offsets[ids]
        sizes = self._offsets[ids + 1] - starts
        data = self._data[concat_ranges(starts, sizes)].tobytes()
        byte_ranges = pairwise(sizes_to_offsets(sizes)[row_offsets].tolist())
        return pa.array(
            [data[start:end].decode(errors="replace") for start, end in byte_ranges],
            pa.string(),
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id`` and ``ids`` that match the ``tokenizers`` library.

    No tokens are added, and there is no truncation or padding. Special tokens in the text map to
    their ids. Null or empty text yields an empty list. Rows are encoded independently, regardless
    of id. Other columns are ignored, and empty input returns no rows.
    """
    get_encoder = cache_per_worker(docs.sparkSession, lambda: Encoder(vocabulary))
    return map_slices(
        select_texts(docs),
        lambda batch: [get_encoder()(batch["text"])],
        "ids array<int>",
        ["doc_id"],
        _SLICE_BYTES,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, returning ``doc_id`` and ``text``.

    Null and out-of-vocabulary ids are skipped, a null list yields an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    decoder = Decoder(vocabulary)
    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, len(vocabulary.tokens) - 1)
    ).cast("array<int>")
    ids_df = encoded.select("doc_id", valid_ids.alias("ids"))
    return map_slices(
        ids_df,
        lambda batch: [decoder(batch["ids"])],
        "text string",
        ["doc_id"],
        _SLICE_BYTES,
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one task for round-trip validation, returning ``doc_id``, ``ids`` and ``decoded``."""
    get_encoder = cache_per_worker(docs.sparkSession, lambda: Encoder(vocabulary))
    decoder = Decoder(vocabulary)

    def round_trip(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = get_encoder()(batch["text"])
        return [ids, decoder(ids)]

    return map_slices(
        select_texts(docs),
        round_trip,
        "ids array<int>, decoded string",
        ["doc_id"],
        _SLICE_BYTES,
    )
