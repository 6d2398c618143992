"""Count tokens under a unigram model without materializing them.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens in a chunk
of documents are therefore inserted into a trie, and each node's Viterbi forward score is computed once
for all pre-tokens that share its prefix. Each worker caches the counts at the terminal nodes and inserts
only uncached pre-tokens.
"""

import math
from array import array
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillcast.llm.batches import Ragged, with_computed_columns
from tillcast.llm.corpus import sanitize_text
from tillcast.llm.word_cache import WordCache

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"

# An out-of-vocabulary character scores this much lower than the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

CODE_POINT_BITS = 21

# Longer prefixes are rarely shared, so trie edges beyond this depth are not stored.
SHARED_DEPTH = 64

TERMINAL = pa.struct({"tokens": pa.int64(), "score": pa.float64()})


class UnigramModel:
    """Maps pieces to log-probabilities. An unknown character counts as one token, or one per byte with byte fallback."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool = True):
        self.scores = dict(scores)
        self.byte_fallback = byte_fallback
        self.unknown_score = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        # Index every suffix of every piece, so a backward search can stop once no longer piece can match.
        self.endings = {
            piece[n:]: -math.inf for piece in self.scores for n in range(len(piece))
        } | self.scores

    @staticmethod
    def from_sentencepiece(path: str) -> "UnigramModel":
        """Load pieces and their scores from a SentencePiece model file.

        Unigram models store log-probabilities. BPE models store only integer merge ranks, so their
        n-th piece is assigned a probability proportional to 1 / n, following Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(n): model.get_score(n)
            for n in ids
            if not any(check(n) for check in reserved_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            harmonic_sum = sum(1 / rank for rank in range(1, len(ranked) + 1))
            scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(ranked, 1)
            }
        return UnigramModel(scores, byte_fallback=any(map(model.is_byte, ids)))


class ScoredTrie:
    """A trie that stores the score (``scores``) and token count (``tokens``) of each prefix's best segmentation."""

    def __init__(self, model: UnigramModel):
        self._model = model
        self._children: dict[int, int] = {}
        self.scores = array("d", [0.0])
        self.tokens = array("q", [0])

    def insert(self, word: str) -> int:
        """Insert a pre-token and return its terminal node. Only new nodes are scored."""
        children = self._children
        node = 0
        path = [node]
        for character in word:
            edge = node << CODE_POINT_BITS | ord(character)
            node = children.get(edge)
            if node is None:
                node = self._extend(word, path)
                if len(path) <= SHARED_DEPTH:
                    children[edge] = node
            path.append(node)
        return node

    def _extend(self, word: str, path: list[int]) -> int:
        """Add a child to the last node of ``path``, scoring each piece that ends there. Ties prefer the longer piece."""
        model, scores = self._model, self.scores
        end = len(path)
        character = word[end - 1]
        predecessor = path[-1]
        best_score = scores[predecessor] + model.scores.get(
            character, model.unknown_score
        )
        num_new_tokens = (
            1
            if character in model.scores or not model.byte_fallback
            else len(character.encode())
        )
        for start in range(end - 2, -1, -1):
            score = model.endings.get(word[start:end])
            if score is None:
                break
            score += scores[path[start]]
            if score >= best_score:
                best_score = score
                predecessor = path[start]
                num_new_tokens = 1
        scores.append(best_score)
        self.tokens.append(self.tokens[predecessor] + num_new_tokens)
        return len(scores) - 1


class TokenCounter:
    """Counts tokens per text. Broadcast it so that each Python worker reuses its cached counts across tasks."""

    def __init__(self, model: UnigramModel):
        self._model = model

    @cached_property
    def _terminals(self) -> WordCache:
        return WordCache(self._score, TERMINAL)

    def _score(self, words: pa.Array) -> list[pa.Array]:
        trie = ScoredTrie(self._model)
        nodes = np.fromiter(
            (trie.insert(WORD_START + word) for word in words.to_pylist()), np.int64
        )
        fields = [
            np.asarray(node_values)[nodes] for node_values in (trie.tokens, trie.scores)
        ]
        return [pa.StructArray.from_arrays(fields, type=TERMINAL)]

    def count(self, texts: pa.Array) -> list[pa.Array]:
        """Return the pre-token count, token count and log-probability of each text."""
        pretokens = pc.split_pattern(texts, " ")
        offsets = pretokens.offsets.to_numpy().astype(np.int64)
        terminals = self._terminals.values_of(pretokens.values)
        totals = [
            np.diff(offsets),
            *(
                Ragged(field.to_numpy(), offsets).sums()
                for field in terminals.flatten()
            ),
        ]
        is_empty = pc.binary_length(texts).to_numpy() == 0
        return [pa.array(np.where(is_empty, 0, total)) for total in totals]


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_pretokens``, and the ``n_tokens`` and ``log_prob`` of each text's most probable segmentation.

    Text is split on every space into pre-tokens, each prefixed with the word-start marker, and is not
    normalized. A null or empty text has no tokens and a log-probability of 0. Rows are processed
    independently, with no truncation and no shuffle. Other columns pass through.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(model))
    counts_schema = "n_pretokens bigint, n_tokens bigint, log_prob double"
    return with_computed_columns(
        docs, sanitize_text(), counts_schema, lambda texts: counter.value.count(texts)
    )


def summarize_token_counts(
    token_counts: DataFrame, group_cols: Sequence[str] = ("lang", "source")
) -> DataFrame:
    """Aggregate `count_tokens` output into per-group document count, token count and fertility (tokens per pre-token)."""
    return token_counts.groupBy(*group_cols).agg(
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
        F.try_divide(F.sum("n_tokens"), F.sum("n_pretokens")).alias("fertility"),
    )
