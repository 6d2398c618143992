"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Packing is global, but the driver only collects a histogram: Spark counts pieces by length, `plan_bins`
decides which lengths share a sequence, and each piece is assigned a position based on its rank.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.llm.batches import Ragged, chunk_slices
from tillcast.llm.bin_packing import plan_bins
from tillcast.llm.corpus import sanitize_text
from tillcast.llm.numbering import assign_row_numbers
from tillcast.llm.tokenizing import END_ID, LibraryEncoder
from tillcast.sources.scratch import distribute_package, materialize_to_parquet

SEQUENCE_TOKENS = 1024

PIECE_DDL = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "token_ids"]
PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "each",
]


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece with the columns from `split_documents`, its ``sequence_id`` (consecutive from 0)
    and its ``offset`` in that sequence. Null or empty text produces one piece containing only the end id.
    Duplicate rows and null ``doc_id`` values are preserved, other columns are dropped, and empty input
    produces no rows. Pieces of equal length are ordered by id and content hash, so the result does not
    depend on how the input is partitioned.
    """
    pieces_df = split_documents(docs_df, tokenizer_path, capacity, end_id)
    key_cols = {
        "key": F.monotonically_increasing_id(),
        "content": F.xxhash64("token_ids"),
    }
    pieces_df = materialize_to_parquet(pieces_df.withColumns(key_cols), "pieces")

    # Collects one row per length (at most ``capacity`` rows), which is all the placement plan needs.
    length_counts = dict(pieces_df.groupBy("length").count().collect())
    placements = np.array(
        list(plan_placements(length_counts, capacity)), np.int64
    ).reshape(-1, len(PLACEMENT_COLUMNS))
    placements = F.broadcast(
        docs_df.sparkSession.createDataFrame(
            pa.table(list(placements.T), PLACEMENT_COLUMNS)
        )
    )

    sort_cols = ["length", "doc_id", "piece", "start", "content"]
    ranked_df, _ = assign_row_numbers(
        pieces_df.select(*sort_cols, "key"), [F.col(name) for name in sort_cols]
    )
    relative_rank = F.col("number") - F.col("first_rank")
    assignments_df = (
        ranked_df.select("row.key", "row.length", "number")
        .join(placements, "length")
        .filter((relative_rank >= 0) & (F.col("number") < F.col("end_rank")))
        .select(
            "key",
            (
                F.col("first_sequence")
                + F.call_function("div", relative_rank, F.col("each"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + relative_rank % F.col("each") * F.col("length")
            ).alias("offset"),
        )
    )
    return pieces_df.join(assignments_df, "key").select(
        *PIECE_COLUMNS, "sequence_id", "offset"
    )


def split_documents(
    docs_df: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` in the document, ``length`` and
    ``token_ids`` (little-endian uint32). Only documents longer than ``capacity`` are split: the first
    piece holds the remainder and the rest are full length.
    """
    if capacity < 1:
        raise InputError("a sequence must hold at least one token")
    distribute_package(docs_df.sparkSession)
    encoder = docs_df.sparkSession.sparkContext.broadcast(
        LibraryEncoder(tokenizer_path)
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"]):
                ids = encoder.value.encode(batch["text"][row_slice]).ended_with(end_id)
                yield _build_piece_batch(batch["doc_id"][row_slice], ids, capacity)

    return docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(split_batches, PIECE_DDL)


def _build_piece_batch(doc_ids: pa.Array, ids: Ragged, capacity: int) -> pa.RecordBatch:
    doc_lengths = np.diff(ids.offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(piece_counts) - piece_counts)[doc_index]
    )
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    token_ids = Ragged(
        ids.values, np.append(0, ids.offsets[doc_index] + end)
    ).as_binary()
    return pa.record_batch(
        [
            doc_ids.take(doc_index),
            piece_index.astype(np.int32),
            start,
            end - start,
            token_ids,
        ],
        PIECE_COLUMNS,
    )


def plan_placements(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the packing plan as rows of `PLACEMENT_COLUMNS`, for pieces ranked from 0 by ascending length.

    Each row assigns a range of ranks to consecutive sequences, with ``each`` adjacent pieces per sequence.
    """
    lengths = sorted(length_counts)
    next_rank = dict(
        zip(
            lengths,
            accumulate((length_counts[length] for length in lengths), initial=0),
        )
    )
    sequence_id = 0
    for pattern in plan_bins(length_counts, capacity):
        offset = 0
        for length, group in groupby(pattern.sizes):
            pieces_per_sequence = len(list(group))
            first_rank = next_rank[length]
            next_rank[length] += pieces_per_sequence * pattern.copies
            yield length, first_rank, next_rank[
                length
            ], sequence_id, offset, pieces_per_sequence
            offset += pieces_per_sequence * length
        sequence_id += pattern.copies


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence with ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
