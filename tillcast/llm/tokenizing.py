"""Convert texts to token ids, encoding each distinct word only once.

Subword tokenizers never merge across pre-tokens, and words repeat heavily in a corpus. Texts are therefore
split into words, the words are deduplicated with Arrow, and only those missing from the worker's cache are encoded.
"""

import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillcast.errors import InputError
from tillcast.llm.batches import Ragged, chunk_slices
from tillcast.llm.word_cache import WordCache

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

END_ID = 2

# In a binary column, token ids are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
ID_LIST = pa.list_(pa.int32())

ENCODE_CHUNK_BYTES = 32 * 1024

WORD_DELIMITERS = " \n"
# ASCII punctuation, excluding the apostrophe (used in contractions) and characters used in special tokens.
PUNCTUATION = '!"#$%&()*+,-.:;=?@^`{}~'


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words without copying. Also return each text's first word index, followed by the total count.

    A word ends before a space or line feed that follows a visible character, and before punctuation
    that follows an ASCII letter. There are no other split points, so a word may contain several pre-tokens.
    """
    text_bytes = Ragged.of_bytes(texts)
    byte = np.arange(256)
    is_delimiter, is_punctuation = (
        np.isin(byte, list(chars.encode())) for chars in (WORD_DELIMITERS, PUNCTUATION)
    )
    is_visible = (byte > 0x20) & (byte < 0x7F)
    is_letter = ((byte | 0x20) >= ord("a")) & ((byte | 0x20) <= ord("z"))
    # UTF-8 lead bytes of the two-byte characters from U+00C0 onward, none of which is whitespace.
    is_visible_lead_byte = (byte >= 0xC3) & (byte <= 0xDF)

    data = text_bytes.values
    candidates = np.flatnonzero((is_delimiter | is_punctuation)[data[2:]]) + 2
    after_visible = (
        is_visible[data[candidates - 1]] | is_visible_lead_byte[data[candidates - 2]]
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[
        candidates[
            np.where(
                is_delimiter[data[candidates]],
                after_visible,
                is_letter[data[candidates - 1]],
            )
        ]
    ] = True
    is_word_start[text_bytes.offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    return Ragged(data, word_starts).as_binary().view(pa.string()), np.searchsorted(
        word_starts, text_bytes.offsets
    )


class WordEncoder:
    """Encodes texts with a function that maps words to lists of token ids, caching the result for each word."""

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        def encode_in_chunks(words: pa.Array) -> Iterator[pa.Array]:
            return (
                encode_words(words[chunk].to_pylist())
                for chunk in chunk_slices(words, ENCODE_CHUNK_BYTES)
            )

        self._cache = WordCache(encode_in_chunks, ID_LIST)

    def encode(self, words: pa.Array, text_offsets: np.ndarray) -> Ragged:
        """Return the token ids of each text, given the words and offsets returned by `split_words`."""
        ids_by_word = self._cache.values_of(words)
        return Ragged(
            ids_by_word.values.to_numpy(),
            ids_by_word.offsets.to_numpy()[text_offsets].astype(np.int64),
        )


class LibraryEncoder:
    """Encodes texts with the ``tokenizers`` library, without adding special tokens, truncating or padding.

    Broadcast it so that each Python worker loads the vocabulary once and reuses its cache across tasks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self._definition)
        self.largest_id = max(tokenizer.get_vocab().values())
        self.by_words = splits_at_word_boundaries(tokenizer)

    @cached_property
    def _encoder(self) -> WordEncoder:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_words(words: list[str]) -> pa.Array:
            encoded = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
            return Ragged(np.array(encoded.ids, np.int32), offsets).as_lists()

        return WordEncoder(encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Texts are not split if tokenization depends on context across words."""
        words = (
            split_words(texts)
            if self.by_words
            else (texts.cast(pa.string()), np.arange(len(texts) + 1))
        )
        token_ids = self._encoder.encode(*words)
        return Ragged(token_ids.values.astype(ID_TYPE), token_ids.offsets)


def splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer ends a pre-token at every kind of boundary that `split_words` splits on."""

    def pretokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def pretokenize_by_word(text: str) -> list[str]:
        return [
            piece
            for word in split_words(pa.array([text]))[0].to_pylist()
            for piece in pretokenize(word)
        ]

    boundary_chars = WORD_DELIMITERS + PUNCTUATION
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.rstrip or set(token.content) & set(boundary_chars)
        for token in added_tokens
    ):
        return False
    probes = product(
        ["ab", "A1", "a.", "a'", "aé"], boundary_chars, ["", "c", "2", ".", " c", "\n"]
    )
    return all(
        pretokenize(probe) == pretokenize_by_word(probe)
        for probe in map("".join, probes)
    )
