"""Tests for unigram token counts, using brute-force segmentation and the tokenizers library as references."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_edge_case_rows,
    get_physical_plan,
)
from tillcast.llm import queries
from tillcast.llm.corpus import DOCUMENTS
from tillcast.llm.token_counts import (
    WORD_START,
    ScoredTrie,
    TokenCounter,
    UnigramModel,
    count_tokens,
    summarize_token_counts,
)
from tillcast.llm.tokenizing import PIECE_MODEL, get_tokenizer_path

UNIGRAM_VOCAB_STRATEGY = st.dictionaries(
    st.text("abé", min_size=1, max_size=4), st.integers(-9, -1).map(float), min_size=1
)


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_sentencepiece(get_tokenizer_path(PIECE_MODEL))


def enumerate_segmentations(word, model):
    """Yield the score and token count of every possible segmentation of a word."""
    if not word:
        yield 0.0, 0
    for end in range(1, len(word) + 1):
        in_vocab = word[:end] in model.scores
        if in_vocab or end == 1:
            score, token_count = (
                (model.scores[word[:end]], 1)
                if in_vocab
                else (model.unknown_score, len(word[0].encode()))
            )
            yield from (
                (score + suffix_score, token_count + suffix_count)
                for suffix_score, suffix_count in enumerate_segmentations(
                    word[end:], model
                )
            )


@given(UNIGRAM_VOCAB_STRATEGY, st.lists(st.text("abé", max_size=8), max_size=6))
def test_terminal_node_stores_best_segmentation(scores, words):
    model = UnigramModel(scores)
    trie = ScoredTrie(model)
    for word in words:
        node = trie.insert(word)
        segmentations = list(enumerate_segmentations(word, model))
        assert (
            trie.scores[node] == max(segmentations)[0]
            and (trie.scores[node], trie.tokens[node]) in segmentations
        )


def test_trie_scores_shared_prefix_once_and_prefers_longer_piece_on_ties():
    trie = ScoredTrie(
        UnigramModel({"a": -1.0, "b": -1.0, "ab": -2.0}, byte_fallback=False)
    )
    counts = [trie.tokens[trie.insert(word)] for word in ("abab", "aba", "abé", "ab")]
    assert counts == [2, 2, 2, 1] and len(trie.scores) == 1 + 4 + 1


def test_edge_case_token_counts_match_reference(odd_docs, model):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    reference_tokenizer = Tokenizer(
        models.Unigram([("<unk>", 0.0), *byte_pieces, *model.scores.items()], 0, True)
    )
    expected = []
    for doc_id, text, *_ in make_edge_case_rows():
        words = [WORD_START + word for word in text.split(" ")] if text else []
        expected.append(
            (
                doc_id,
                len(words),
                len(reference_tokenizer.encode(words, is_pretokenized=True).ids),
                "extra",
            )
        )
    counts_df = count_tokens(odd_docs, model)
    assert to_multiset(
        counts_df.select("doc_id", "n_pretokens", "n_tokens", "count")
    ) == to_multiset(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_sliced_batch_counts_match_full_batch(model):
    texts = pa.array(EDGE_CASE_TEXTS[1:-1])
    assert TokenCounter(model).count(texts[4:]) == [
        column[4:] for column in TokenCounter(model).count(texts)
    ]


def test_summary_aggregates_counts_per_group(spark):
    docs = documents(
        spark, [(1, "a aa", "en", "web"), (2, "a", "en", "web"), (3, None, None, "web")]
    )
    counts_df = count_tokens(docs, UnigramModel({f"{WORD_START}a": -1.0, "a": -2.0}))
    assert to_multiset(counts_df.select("doc_id", "log_prob")) == to_multiset(
        [(1, -4.0), (2, -1.0), (3, 0.0)]
    )
    assert to_multiset(summarize_token_counts(counts_df)) == to_multiset(
        [("en", "web", 2, 4, 4 / 3), (None, "web", 1, 0, None)]
    )


def test_empty_input_returns_no_rows(no_docs, model):
    assert count_tokens(no_docs, model).collect() == []


def test_token_counts_query_approximates_sentencepiece(spark, small_dir):
    texts = [doc.text for doc in DOCUMENTS.load(spark, small_dir).collect()]
    expected_total = sum(
        map(
            len,
            SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL)).encode(
                texts
            ),
        )
    )
    rows = queries.unigram_token_counts(spark, small_dir).collect()
    assert len(rows) == len(texts) and sum(
        row.n_tokens for row in rows
    ) == pytest.approx(expected_total, rel=0.07)
