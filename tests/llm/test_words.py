"""Test that vectorized tokenization and hashing match processing each text individually."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import tokenize
from trendlift.llm import words

TEXTS = st.lists(
    st.none() | st.text("aB9é日 \t\n\x0b\x00\x1c_.\u00a0", max_size=12), min_size=1
)


@given(TEXTS, st.booleans())
@settings(deadline=None)
def test_split_words_matches_regex_on_sliced_array(texts, split_on_punctuation):
    tokenized = words.split_words(
        pa.array(["skipped text", *texts])[1:], split_on_punctuation
    )
    ids_per_text = np.split(tokenized.ids, tokenized.offsets[1:-1])
    pattern = (
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
        if split_on_punctuation
        else r"[^\x20\x09-\x0D]+"
    )
    assert [
        tokenized.vocabulary.take(token_ids).to_pylist() for token_ids in ids_per_text
    ] == [tokenize(text, pattern) for text in texts]
    assert len(set(tokenized.vocabulary_hashes())) == len(tokenized.vocabulary)


@given(TEXTS, st.integers(1, 30))
@settings(deadline=None)
def test_slices_cover_each_text_exactly_once(texts, max_bytes):
    slices = words.slice_texts_by_bytes(pa.array(texts, pa.string()), max_bytes)
    assert [text for text_slice in slices for text in texts[text_slice]] == texts


@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 5))
def test_ngram_hashes_match_iff_ngrams_are_equal(values, ngram_size):
    hashes = words.hash_ngrams(
        words.permute_hashes(np.array(values, np.uint64), 1), ngram_size
    )
    ngrams = [
        tuple(values[i : i + ngram_size]) for i in range(len(values) - ngram_size + 1)
    ]
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))
