import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cyclemart.llm.arrays import hash_ngrams
from cyclemart.llm.words import split_normalized_words, split_words

_TEXTS = st.lists(
    st.lists(
        st.sampled_from(["a", "b", " ", "\n", "\v", "\0", "é", " ", "c" * 31])
    ).map("".join)
)


@given(_TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [re.findall("[^\x20\x09-\x0d]+", text) for text in texts]
    assert words.joined(np.arange(len(words.starts)), words.bounds).to_pylist() == [
        " ".join(doc_words) for doc_words in expected
    ]

    all_words = [word for doc_words in expected for word in doc_words]
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_normalization_lowercases_and_strips_punctuation():
    words = split_normalized_words(pa.array(["ÉTÉ, (Sun)-day."]))
    assert words.joined(np.arange(3), words.bounds).to_pylist() == ["été sun day"]


@given(st.lists(st.integers(1, 2), max_size=60), st.integers(1, 13))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(values, size):
    hashes = hash_ngrams(np.array(values, np.uint64), size).tolist()
    ngrams = [
        tuple(values[start : start + size]) for start in range(len(values) - size + 1)
    ]
    assert len(hashes) == len(ngrams)
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))
