"""Byte-level BPE encoding and decoding, using the vocabulary and merges in a ``tokenizers`` JSON file."""

import heapq
import json
import re
from array import array
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillcast.errors import InputError
from tillcast.llm.batches import Ragged, get_value_offsets, with_computed_columns
from tillcast.llm.corpus import sanitize_text
from tillcast.llm.tokenizing import (
    WORD_DELIMITERS,
    ID_LIST,
    PUNCTUATION,
    WordEncoder,
    split_words,
)

Ranks = dict[tuple[str, str], int]

NO_MERGE = 1 << 29
DELETED = -1

# Scanning for the lowest rank is quadratic in a word's length, so longer words keep their ranks in a heap.
SHORT_WORD_BYTES = 256


def merge_short(word: str, ranks: Ranks) -> list[str]:
    """Tokenize a word by repeatedly merging the lowest-ranked adjacent pair, choosing the leftmost on ties.

    ``offsets`` holds each token's start, and ``pair_ranks[n]`` the rank of merging token ``n`` with the next.
    """
    offsets = list(range(len(word) + 1))
    pair_ranks = [ranks.get(pair, NO_MERGE) for pair in pairwise(word)]
    while pair_ranks and (min_rank := min(pair_ranks)) < NO_MERGE:
        idx = pair_ranks.index(min_rank)
        del offsets[idx + 1], pair_ranks[idx]
        start, end = offsets[idx], offsets[idx + 1]
        merged = word[start:end]
        if idx:
            pair_ranks[idx - 1] = ranks.get(
                (word[offsets[idx - 1] : start], merged), NO_MERGE
            )
        if idx < len(pair_ranks):
            pair_ranks[idx] = ranks.get(
                (merged, word[end : offsets[idx + 2]]), NO_MERGE
            )
    return [word[start:end] for start, end in pairwise(offsets)]


def merge_long(word: str, ranks: Ranks) -> list[str]:
    """Return the same tokens as `merge_short` in O(n log n) time.

    Token boundaries form a doubly linked list. Each heap entry packs a rank and a boundary offset into
    one integer, and becomes stale when that boundary's rank changes.
    """
    size = len(word)
    prev_pos = array("i", range(-1, size))
    next_pos = array("i", range(1, size + 2))
    pair_ranks = array("i", [NO_MERGE]) * size
    merge_heap: list[int] = []

    def update_rank(pos: int) -> None:
        if 0 < pos < size:
            pair_ranks[pos] = ranks.get(
                (word[prev_pos[pos] : pos], word[pos : next_pos[pos]]), NO_MERGE
            )
            if pair_ranks[pos] < NO_MERGE:
                heapq.heappush(merge_heap, pair_ranks[pos] * size + pos)

    for pos in range(size):
        update_rank(pos)
    while merge_heap:
        rank, pos = divmod(heapq.heappop(merge_heap), size)
        if pair_ranks[pos] == rank:
            start, end = prev_pos[pos], next_pos[pos]
            next_pos[start], prev_pos[end], pair_ranks[pos] = end, start, DELETED
            update_rank(start)
            update_rank(end)
    offsets = [pos for pos in range(size) if pair_ranks[pos] != DELETED]
    return [word[start:end] for start, end in pairwise([*offsets, size])]


def byte_alphabet() -> dict[str, int]:
    """Map each vocabulary character to its byte. Space and non-printable bytes use code points from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


class ByteBpe:
    """A byte-level BPE tokenizer. Its lookup tables are built lazily, so it is cheap to broadcast."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            or any(
                set(token["content"]) & set(WORD_DELIMITERS + PUNCTUATION)
                for token in added_tokens
            )
        ):
            raise InputError(f"{path} is not a plain byte-level BPE tokenizer")
        self._special = {token["content"]: token["id"] for token in added_tokens}

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_special": self._special}

    @cached_property
    def _encoder(self) -> WordEncoder:
        model = json.loads(self._definition)["model"]
        vocab = model["vocab"]
        special_tokens = self._special
        ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): i
            for i, pair in enumerate(model["merges"])
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        special_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # What counts as a letter depends on the Unicode version, so use the tokenizers library's own pre-tokenizer.
        pre_tokenizer = ByteLevel(add_prefix_space=False)

        def encode_word(word: str) -> list[int]:
            token_ids = []
            for segment in special_token_pattern.split(word):
                if segment in special_tokens:
                    token_ids.append(special_tokens[segment])
                    continue
                for pretoken, _ in pre_tokenizer.pre_tokenize_str(segment):
                    merge = (
                        merge_short if len(pretoken) <= SHORT_WORD_BYTES else merge_long
                    )
                    token_ids += [vocab[token] for token in merge(pretoken, ranks)]
            return token_ids

        return WordEncoder(
            lambda words: pa.array([encode_word(word) for word in words], ID_LIST)
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        alphabet = byte_alphabet()
        vocab = json.loads(self._definition)["model"]["vocab"]
        bytes_by_id = {
            i: bytes(map(alphabet.get, token))
            for token, i in vocab.items()
            if token not in self._special
        }
        bytes_by_id |= {i: token.encode() for token, i in self._special.items()}
        return pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return self._encoder.encode(*split_words(texts)).as_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        unk_id = len(self._token_bytes) - 1
        ids = pc.fill_null(id_lists.flatten(), unk_id).to_numpy()
        tokens = Ragged.of_bytes(
            self._token_bytes.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        list_offsets = get_value_offsets(id_lists)
        offsets = tokens.offsets[list_offsets - list_offsets[0]].tolist()
        data = memoryview(tokens.values)
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )


def encode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add an ``ids`` column with each text's token ids. Special token strings are encoded as special tokens.

    Null or empty text yields an empty array. Rows are encoded independently without a shuffle, and
    texts and words are never truncated. Other columns pass through.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_columns(
        docs,
        sanitize_text(),
        "ids array<int>",
        lambda texts: [broadcast.value.encode(texts)],
    )


def decode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's ``ids``, including special tokens.

    Null and unknown ids are skipped, and a null array yields an empty string. Incomplete UTF-8
    sequences become replacement characters. Other columns pass through.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ids = F.coalesce(F.col("ids"), F.array()).cast("array<int>")
    return with_computed_columns(
        docs, ids, "decoded string", lambda id_lists: [broadcast.value.decode(id_lists)]
    )


def round_trip_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode and decode like `encode_documents` followed by `decode_documents`, in one Python worker instead of two."""
    broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast.value.encode(texts)
        return [ids, broadcast.value.decode(ids)]

    return with_computed_columns(
        docs, sanitize_text(), "ids array<int>, decoded string", encode_and_decode
    )
