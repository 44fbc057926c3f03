import hashlib
import os
import sys
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cyclemart.llm import bpe, queries
from cyclemart.llm.bpe import DEFAULT_TOKENIZER, Encoder, Vocabulary, decode, encode
from tests.llm.corpora import make_documents_df, edge_case_rows
from tests.support import assert_rows, collect_rows, count_shuffles

_FRAGMENTS = [
    *"aehnst01=-_.'! \n\t\x1c\x85 é中😀",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(_FRAGMENTS), max_size=60).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    assert encoder(pa.array(texts)).to_pylist() == [library_ids(text) for text in texts]


def test_whitespace_and_contraction_splits_match_reference_tokenizer(
    encoder, library_ids
):
    texts = [
        "".join(parts) for parts in product([*"'sl1! \n", "<|endoftext|>"], repeat=5)
    ]
    assert encoder(pa.array(texts)).to_pylist() == [library_ids(text) for text in texts]


def test_repeated_characters_merge_left_to_right(encoder, library_ids):
    runs = [
        character * length
        for character in "a0-=.*_ \nÃ"
        for length in [*range(1, 140), 20_001]
    ]
    assert encoder(pa.array(runs)).to_pylist() == [library_ids(run) for run in runs]


def test_unicode_character_classes_match_reference_tokenizer(encoder, library_ids):
    code_points = [
        cp
        for cp in range(sys.maxunicode + 1)
        if not 0xD800 <= cp < 0xE000 and cp >> 16 < 4
    ]
    # The character's class determines whether the apostrophe is grouped with it or with the following letter.
    texts = [
        "".join(f"{chr(cp)}'s " for cp in code_points[i : i + 512])
        for i in range(0, len(code_points), 512)
    ]
    encoded = encoder(pa.array(texts)).to_pylist()
    mismatches = [
        hex(ord(text[0]))
        for text, ids in zip(texts, encoded)
        if ids != library_ids(text)
    ]
    assert not mismatches


@pytest.mark.parametrize("piece_bytes", [0, 200, 1 << 20])
def test_cache_resets_do_not_change_token_ids(
    vocabulary, library_ids, monkeypatch, piece_bytes
):
    monkeypatch.setattr(bpe, "_PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(bpe, "_PAIR_ENTRIES", 3)
    encoder = Encoder(vocabulary)
    for i in range(30):
        texts = [f"unbelievably {'ab' * i} often {i % 7}", "", "often unbelievably"]
        assert encoder(pa.array(texts)).to_pylist() == [
            library_ids(text) for text in texts
        ]


def test_edge_cases_round_trip_without_shuffle(spark, vocabulary, library_ids):
    rows = [*edge_case_rows(), (1, "a<|endoftext|> b")]
    encoded_df = encode(make_documents_df(spark, rows), vocabulary)
    assert_rows(encoded_df, [(doc_id, library_ids(text)) for doc_id, text in rows])
    assert_rows(
        decode(encoded_df, vocabulary), [(doc_id, text or "") for doc_id, text in rows]
    )
    assert count_shuffles(decode(encoded_df, vocabulary)) == 0


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, vocabulary, library_ids
):
    rows = [
        (1, None),
        (2, [-1, None, 10**12, *library_ids("ok")]),
        (3, library_ids("😀")[:1]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<long>")
    assert_rows(decode(encoded_df, vocabulary), [(1, ""), (2, "ok"), (3, "�")])


def test_sample_corpus_digests_match_reference_tokenizer(
    spark, medium_dir, library_ids
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = collect_rows(
        queries.read_corpus_table(spark, medium_dir).select("doc_id", "text")
    )
    encoded = [(doc_id, text, library_ids(text)) for doc_id, text in docs]
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert_rows(queries.token_round_trip(spark, medium_dir), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).count()
        == 0
    )
