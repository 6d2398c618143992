"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.llm.batches import with_computed_columns
from tillcast.llm.components import find_connected_components
from tillcast.llm.corpus import apply_filter_results, row_key, sanitize_text
from tillcast.llm.hamming import find_near_pairs
from tillcast.operators.movement import join_skewed_lookup
from tillcast.sources.scratch import checkpoint, materialize_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Shingles per batch when counting bits; small enough not to overflow the 16-bit counters.
SHINGLE_BATCH_SIZE = 50_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """Return an 8-byte big-endian fingerprint of the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle is
    counted. A text with too few words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def add_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``code`` column with the `simhash` of each full text as a signed 64-bit integer."""
    if shingle_words < 1:
        raise InputError("a shingle must have at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        fingerprints = b"".join(
            simhash(text, shingle_words) for text in texts.to_pylist()
        )
        return [pa.array(np.frombuffer(fingerprints, ">i8").astype(np.int64))]

    return with_computed_columns(
        docs, sanitize_text().cast("binary"), "code bigint", compute_fingerprints
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, hex ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and each connected
    component is identified by its smallest non-null ``doc_id``, or null if it has none. Null and empty texts
    have fingerprint zero and are matched like any other, and long texts are not truncated. Duplicate rows
    are preserved. Other columns are dropped, and empty input produces empty output.
    """
    hashed_docs = materialize_to_parquet(
        add_simhash(docs.select("doc_id", "text"), shingle_words).drop("text"),
        "simhash",
    )
    return _with_component_representatives(hashed_docs, "doc_id", max_distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with its columns unchanged.

    The row with the smallest ``doc_id`` is kept; a null id is kept only if the group has no other. Ties on
    id are broken by a hash of the text, and rows that match on both are deduplicated to one.
    """
    hashed_docs = materialize_to_parquet(
        add_simhash(docs.select(row_key("text"), "text"), shingle_words).drop("text"),
        "simhash",
    )
    filter_results = _with_component_representatives(
        hashed_docs, "key", max_distance
    ).withColumn("kept", F.col("leader") == F.col("key"))
    return apply_filter_results(docs, ["text"], filter_results, once=True)


def _with_component_representatives(
    hashed_docs: DataFrame, id_col: str, max_distance: int
) -> DataFrame:
    """Add ``leader``, the minimum of ``id_col`` in the connected component of each row's ``code``.

    Fingerprints are deduplicated first, so the pair search and component labeling process each only once.
    """
    fingerprints = checkpoint(
        hashed_docs.groupBy("code").agg(
            F.min(id_col).alias("first"), F.count("*").alias("documents")
        )
    )
    roots = find_connected_components(
        find_near_pairs(fingerprints.select("code"), max_distance)
    ).withColumnRenamed("node", "code")
    duplicates = fingerprints.join(roots, "code", "left").filter(
        F.col("root").isNotNull() | (F.col("documents") > 1)
    )
    duplicates = checkpoint(duplicates.withColumn("root", F.coalesce("root", "code")))
    num_duplicates = duplicates.count()
    representatives = duplicates.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("codes")
    )
    lookup = checkpoint(
        join_skewed_lookup(
            duplicates, representatives, ["root"], "codes", num_duplicates
        ).select("code", "documents", "leader")
    )
    return join_skewed_lookup(
        hashed_docs, lookup, ["code"], "documents", num_duplicates
    ).withColumn("leader", F.coalesce("leader", id_col))
