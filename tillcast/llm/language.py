"""Compression-based language identification.

Each language has a Zstandard dictionary made of raw sample text. A text compresses best with the
dictionary that shares its vocabulary. A prediction is rejected if its margin over the runner-up is too small.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import make_struct
from tillcast.llm.batches import with_computed_columns
from tillcast.llm.corpus import sanitize_text
from tillcast.operators.movement import collect_at_most

UNDETERMINED = "und"

SAMPLE_DOCUMENTS = 256
EXCERPT_CHARS = 1024
MAX_LANGUAGES = 250

MIN_MARGIN = 0.02
COMPRESSION_LEVEL = 7

# Compress in independent blocks; otherwise a long text would mostly match itself instead of the dictionary.
BLOCK_BYTES = 2048

# Maps every non-letter ASCII character to a space.
LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and strip ASCII digits and punctuation, which say little about the language."""
    return b" ".join(text.lower().encode().translate(LETTERS_ONLY_TABLE).split())


class LanguageModel:
    """Language classifier with one raw-content Zstandard dictionary per language."""

    def __init__(
        self, dictionaries: Mapping[str, bytes], level: int = COMPRESSION_LEVEL
    ):
        self.dictionaries = dict(sorted(dictionaries.items()))
        self.level = level

    def __getstate__(self) -> dict:
        return {"dictionaries": self.dictionaries, "level": self.level}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per language, followed by a baseline compressor with no dictionary."""
        return [
            self._compressor(content) for content in (*self.dictionaries.values(), b"")
        ]

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        frame_options = {
            "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
            "write_content_size": False,
            "write_dict_id": False,
        }
        max_dict_size = max(map(len, self.dictionaries.values()))
        params = zstandard.ZstdCompressionParameters.from_level(
            self.level,
            source_size=BLOCK_BYTES,
            dict_size=max_dict_size,
            **frame_options
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    def classify(self, text: str) -> tuple[str, float]:
        """Return the language that compresses the text best and the fraction of bytes saved over the runner-up.

        The no-dictionary baseline can also be the runner-up, so the margin is 0 if no dictionary helps.
        """
        if not self.dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        normalized = _normalize_text(text)
        blocks = [
            normalized[start : start + BLOCK_BYTES]
            for start in range(0, len(normalized), BLOCK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in self._compressors
        ]
        best_size, language = min(zip(sizes, self.dictionaries))
        sizes.remove(best_size)
        return language, max(0.0, 1 - best_size / min(sizes))


def fit_language_model(
    labelled_df: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> LanguageModel:
    """Build dictionaries from ``text`` and ``lang``, ignoring rows with a null label or no letters.

    Each dictionary holds the middle ``excerpt_chars`` characters of at most ``sample_documents`` texts.
    Texts are hashed into that many buckets and the lowest hash in each is selected. This makes the sample
    deterministic, removes duplicates, and caps the sample size however common a language is.
    """
    text = F.col("text")
    text_hash = F.xxhash64("text")
    texts_df = labelled_df.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    excerpt_offset = F.greatest(
        F.shiftright(F.length(text) - excerpt_chars, 1), F.lit(0)
    )
    candidate = make_struct(
        draw=text_hash, excerpt=F.substring(text, excerpt_offset + 1, excerpt_chars)
    )
    samples_df = (
        texts_df.filter(text.rlike(r"\p{L}"))
        .groupBy("lang", F.pmod(text_hash, F.lit(sample_documents)).alias("place"))
        .agg(F.min(candidate)["excerpt"])
    )
    excerpts = defaultdict(list)
    for language, _, excerpt in sorted(
        collect_at_most(samples_df, MAX_LANGUAGES * sample_documents, "sample texts")
    ):
        excerpts[language].append(_normalize_text(excerpt))
    return LanguageModel(
        {language: b" ".join(parts) for language, parts in excerpts.items()}
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, its margin ``score`` (0 to 1), and a ``rejected`` flag for scores below ``min_margin``.

    Predictions use the full text and no other columns. If the text is null or has no letters, or the
    model has no languages, the row is rejected as ``und`` with score 0. Ties go to the first language
    by name, with score 0. Rows are classified independently without a shuffle, and other columns are
    preserved.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def classify_batch(texts: pa.Array) -> list[pa.Array]:
        languages, margins = zip(
            *map(broadcast_model.value.classify, texts.to_pylist())
        )
        return [pa.array(languages, pa.string()), pa.array(margins, pa.float64())]

    predictions_df = with_computed_columns(
        docs_df, sanitize_text(), "lang_pred string, score double", classify_batch
    )
    return predictions_df.withColumn(
        "rejected", (F.col("score") < min_margin) | (F.col("lang_pred") == UNDETERMINED)
    )


def filter_by_language_confidence(
    docs_df: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows that `identify_languages` does not reject, with their columns unchanged."""
    wrapped_df = docs_df.select(F.struct("*").alias("row"), "text")
    return (
        identify_languages(wrapped_df, model, min_margin)
        .filter(~F.col("rejected"))
        .select("row.*")
    )
