"""Tests that per-word encoding produces the same token ids as full-text encoding."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import EDGE_CASE_TEXTS, load_reference_encoder
from tillcast.errors import InputError
from tillcast.llm.batches import chunk_slices
from tillcast.llm.corpus import sanitize_text
from tillcast.llm.tokenizing import (
    BYTE_BPE,
    WORD_BPE,
    LibraryEncoder,
    split_words,
    get_tokenizer_path,
)
from tillcast.llm.word_cache import WordCache

FRAGMENTS = [
    *" \n\t\r.,!#-'  \x85aZé1Σ́日",
    "'s",
    "'ll",
    "  ",
    "\n\n",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(),
    min_size=1,
)


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return LibraryEncoder(path), load_reference_encoder(path)


@given(texts=EDGE_CASE_TEXTS_STRATEGY)
@settings(deadline=None, max_examples=200)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    assert encoder.by_words
    assert encoder.encode(
        pa.array(["skipped", *texts])[1:]
    ).as_lists().to_pylist() == list(map(reference_encode, texts))


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(
    byte_bpe, tmp_path
):
    tokenizer = Tokenizer.from_file(byte_bpe)
    path = str(tmp_path / "prefixed.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    encoder = LibraryEncoder(path)
    texts = EDGE_CASE_TEXTS[1:-1]
    assert not encoder.by_words
    assert encoder.encode(pa.array(texts)).as_lists().to_pylist() == list(
        map(load_reference_encoder(path), texts)
    )


def test_cache_computes_repeated_word_once_and_stays_correct_when_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return [pc.utf8_length(words)]

    cache = WordCache(compute_lengths, pa.int32(), max_bytes=200)
    for n in range(30):
        words, _ = split_words(pa.array([f"the cat {'w' * (n + 1)}", "", "the"]))
        assert cache.values_of(words).to_pylist() == [3, 4, n + 2, 3]
    assert cache_misses.count(" cat") == 1


def test_chunks_cover_all_values_without_splitting_any():
    values = pa.array(["aaa", "", "bb", "c" * 50, "d", "e"])
    assert [values[row_slice].to_pylist() for row_slice in chunk_slices(values, 5)] == [
        ["aaa", "", "bb"],
        ["c" * 50],
        ["d", "e"],
    ]


def test_invalid_bytes_become_replacement_characters(spark):
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert (
        invalid_utf8_df.select(sanitize_text().cast("binary")).first()[0]
        == "a�b".encode()
    )


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(InputError, match="TOKENIZER_DIR"):
        get_tokenizer_path(BYTE_BPE)
