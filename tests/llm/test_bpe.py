"""Tests for BPE encoding and decoding, using round trips and the tokenizers library as a reference."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    to_multiset,
    load_reference_encoder,
    make_edge_case_rows,
    get_physical_plan,
)
from tests.llm.test_tokenizing import EDGE_CASE_TEXTS_STRATEGY
from tests.support import make_df
from tillcast.errors import InputError
from tillcast.llm import queries
from tillcast.llm.bpe import (
    ByteBpe,
    decode_documents,
    encode_documents,
    merge_long,
    merge_short,
    round_trip_documents,
)
from tillcast.llm.corpus import DOCUMENTS

SUBWORD_STRATEGY = st.text("ab", min_size=1, max_size=3)


@pytest.fixture(scope="module")
def vocabulary(byte_bpe):
    return ByteBpe(byte_bpe)


@pytest.fixture(scope="module")
def library(byte_bpe):
    return Tokenizer.from_file(byte_bpe)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "a"): 2, ("a", "bc"): 3}
    assert [merge_short(word, ranks) for word in ("abc", "aaa", "aabc", "")] == [
        ["abc"],
        ["aa", "a"],
        ["aa", "bc"],
        [],
    ]


@given(
    st.lists(st.tuples(SUBWORD_STRATEGY, SUBWORD_STRATEGY), unique=True),
    st.text("ab", max_size=40),
)
def test_heap_merge_matches_scan_merge(merges, word):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    assert merge_long(word, ranks) == merge_short(word, ranks)


@given(texts=EDGE_CASE_TEXTS_STRATEGY)
@settings(deadline=None, max_examples=200)
def test_encode_matches_reference_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [
        encoded.ids for encoded in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert vocabulary.decode(ids[1:]).to_pylist() == texts[1:]


@given(ids=st.lists(st.integers(90, 260) | st.integers(0, 50_300)))
@settings(deadline=None)
def test_decode_matches_reference(vocabulary, library, ids):
    (text,) = vocabulary.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert text == library.decode(ids, skip_special_tokens=False)


def test_edge_case_documents_round_trip(odd_docs, vocabulary, byte_bpe):
    encode = load_reference_encoder(byte_bpe)
    round_trip_df = decode_documents(encode_documents(odd_docs, vocabulary), vocabulary)
    expected = (
        (doc_id, tuple(encode(text)), text or "", "extra")
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert to_multiset(
        (row.doc_id, tuple(row.ids), row.decoded, row.key)
        for row in round_trip_df.collect()
    ) == to_multiset(expected)
    assert (
        "Exchange" not in get_physical_plan(round_trip_df)
        and round_trip_documents(odd_docs, vocabulary).collect()
        == round_trip_df.collect()
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded_df = make_df(
        spark, "doc_id int, ids array<bigint>", [(1, None), (2, [None, -1, 64, 99_999])]
    )
    assert to_multiset(
        decode_documents(encoded_df, vocabulary).drop("ids")
    ) == to_multiset([(1, ""), (2, "a")])


def test_rejects_non_byte_level_tokenizer(word_bpe):
    with pytest.raises(InputError, match="not a plain byte-level"):
        ByteBpe(word_bpe)


def test_empty_input_returns_no_rows(no_docs, vocabulary):
    assert (
        decode_documents(encode_documents(no_docs, vocabulary), vocabulary).collect()
        == []
    )


def test_round_trip_query_matches_reference(spark, small_dir, byte_bpe):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = load_reference_encoder(byte_bpe)
    expected = []
    for doc in DOCUMENTS.load(spark, small_dir).collect():
        ids = encode(doc.text)
        expected.append(
            (doc.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(doc.text))
        )
    assert to_multiset(queries.bpe_round_trip(spark, small_dir)) == to_multiset(
        expected
    )
