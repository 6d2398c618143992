"""Split CSV files into records in parallel, with support for multiline quoted fields.

Spark splits a large file into chunks at line feeds, so a chunk (identified by the ``piece`` column) may
start inside a quoted field. The first pass therefore summarises each chunk for both initial quote
states. A prefix scan over each file's summaries resolves the actual states, and the second pass
assembles the lines into numbered records. Lines are never persisted, and are shuffled only if the
chunk metadata is too large to broadcast.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import make_struct
from tillcast.operators.movement import is_broadcastable
from tillcast.sources.export_files import QUOTED_TEXT, UNQUOTED_TEXT
from tillcast.sources.scratch import distribute_package

_OPENING_FIELD = f'(?:(?:"{QUOTED_TEXT}"|(?!")){UNQUOTED_TEXT},)*+"{QUOTED_TEXT}'
_OPENS_QUOTES = rf"\A{_OPENING_FIELD}\z"
_STAYS_QUOTED = rf'\A{QUOTED_TEXT}(?:"{UNQUOTED_TEXT},{_OPENING_FIELD})?\z'

# Length of the byte-order mark, which the line reader strips.
_BOM_BYTES = 3
_CHUNK_ROW_BYTES = 128

_CHUNK_DDL = (
    "file_name string, piece bigint, bytes bigint, size bigint, first_record string, "
    "ends_quoted array<boolean>, records array<bigint>"
)
_RECORD_DDL = "file_id bigint, positions array<int>, piece bigint, record_no bigint, record string, whole boolean"


def describe_files(lines_df: DataFrame) -> DataFrame:
    """First pass: return each non-empty file's ``file_name``, ``header`` text and chunk start states (``pieces``).

    ``records`` is the record count excluding the header. A header with quoted line breaks must not
    cross a chunk boundary.
    """
    distribute_package(lines_df.sparkSession)
    chunks_df = _add_quote_flags(lines_df).mapInArrow(_describe_chunks, _CHUNK_DDL)
    chunk_summary = F.struct("piece", "ends_quoted", "records")
    non_empty_chunk_offset = F.when(F.col("records")[0] > 0, F.col("piece"))
    files_df = chunks_df.groupBy("file_name").agg(
        F.min_by("first_record", non_empty_chunk_offset).alias("header"),
        F.sort_array(F.collect_list(chunk_summary)).alias("pieces"),
        (F.sum("bytes") - F.max("size"))
        .isin(1, 1 - _BOM_BYTES)
        .alias("lacks_line_feed"),
    )

    def append_next_state(acc: Column, chunk: Column) -> Column:
        state = F.element_at(acc, -1)
        state_index = state["quoted"].cast("int")
        next_state = make_struct(
            quoted=chunk["ends_quoted"][state_index],
            earlier=state["earlier"] + chunk["records"][state_index],
        )
        return F.array_append(acc, next_state)

    def add_chunk_metadata(chunk: Column, state: Column) -> Column:
        is_last = chunk["piece"] == F.element_at("pieces", -1)["piece"]
        return state.withField("piece", chunk["piece"]).withField(
            "bare_end", is_last & F.col("lacks_line_feed")
        )

    start_states = F.aggregate(
        "pieces",
        F.array(make_struct(quoted=F.lit(False), earlier=F.lit(0).cast("long"))),
        append_next_state,
    )
    chunk_states = F.zip_with(
        "pieces", F.slice("starts", 1, F.size("pieces")), add_chunk_metadata
    )
    record_count = F.greatest(F.element_at("starts", -1)["earlier"] - 1, F.lit(0))
    resolved_df = files_df.withColumn("starts", start_states)
    return resolved_df.select(
        "file_name",
        "header",
        chunk_states.alias("pieces"),
        record_count.alias("records"),
    )


def assemble_records(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Second pass: assemble the lines of each file in ``files_df`` into records.

    ``files_df`` holds rows from ``describe_files`` with ``file_id`` and ``positions`` added.

    Returns each ``record`` without its line terminator, and its ``record_no`` (0 for the header). A record
    that spans chunks is returned as fragments with ``whole`` set to false; concatenate them in ``piece`` order.
    """
    join_keys = ["file_name", "piece"]
    chunk_states_df = files_df.select(
        "file_name", "file_id", "positions", F.inline("pieces")
    )
    if is_broadcastable(
        chunk_states_df.agg(
            F.sum(F.octet_length("file_name") + _CHUNK_ROW_BYTES)
        ).first()[0]
        or 0
    ):
        joined_df = _add_quote_flags(lines_df).join(
            F.broadcast(chunk_states_df), join_keys
        )
    else:
        joined_df = (
            _add_quote_flags(lines_df)
            .join(chunk_states_df, join_keys)
            .repartition(*join_keys)
            .sortWithinPartitions(*join_keys, "position")
        )
    return joined_df.drop("file_name", "size", "position").mapInArrow(
        _assemble_chunk_records, _RECORD_DDL
    )


def _add_quote_flags(lines_df: DataFrame) -> DataFrame:
    """Add each line's source location and quote state flags.

    The flags indicate whether the line ends inside quotes when it starts outside (``opens``) or inside (``stays``) them.
    """
    line = F.col("value")
    has_quote = line.contains('"')
    return lines_df.select(
        F.input_file_name().alias("file_name"),
        F.input_file_block_start().alias("piece"),
        F.col("_metadata.file_size").alias("size"),
        F.monotonically_increasing_id().alias("position"),
        line.cast("binary").alias("line"),
        (has_quote & line.rlike(_OPENS_QUOTES)).alias("opens"),
        (~has_quote | line.rlike(_STAYS_QUOTED)).alias("stays"),
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], file_col: str
) -> Iterator[Iterator[pa.Table]]:
    """Yield each chunk's lines in segments of at most one batch, so memory usage is independent of chunk size."""

    def split_by_chunk(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key_changed = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in (file_col, "piece")
            )
        )
        offsets = [
            0,
            *(pc.indices_nonzero(key_changed).to_numpy() + 1).tolist(),
            len(batch),
        ]
        return (batch[start:stop] for start, stop in pairwise(offsets) if stop > start)

    segments = (segment for batch in batches for segment in split_by_chunk(batch))
    for _, chunk_segments in groupby(
        segments,
        lambda segment: (segment[file_col][0].as_py(), segment["piece"][0].as_py()),
    ):
        yield (pa.Table.from_batches([segment]) for segment in chunk_segments)


def _find_record_boundaries(
    lines: pa.Table, starts_quoted: bool
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return a mask of content lines, a mask of record starts, and whether the last line ends inside quotes.

    Blank lines count as content only inside quotes. Each line either resets the quote state to a fixed
    value, toggles it, or leaves it unchanged.
    """
    opens_quote = lines["opens"].to_numpy()
    stays_quoted = lines["stays"].to_numpy()
    toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
    last_reset_index = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, np.arange(len(opens_quote)), -1)
    )
    quoted_after = (
        np.where(
            last_reset_index >= 0,
            (opens_quote ^ toggle_parity)[last_reset_index],
            starts_quoted,
        )
        ^ toggle_parity
    )
    quoted_before = np.append(starts_quoted, quoted_after[:-1])
    content_mask = (
        quoted_before
        | ~pc.is_in(
            lines["line"], pa.array([b"", b"\r"], lines["line"].type)
        ).to_numpy()
    )
    return content_mask, content_mask & ~quoted_before, bool(quoted_after[-1])


def _join_lines(
    lines: pa.Table, content_mask: np.ndarray, start_mask: np.ndarray
) -> pa.Array:
    """Concatenate lines into records. Any leading lines that continue an earlier record form the first element."""
    offsets = np.unique(
        [0, *np.flatnonzero(start_mask[content_mask]), np.count_nonzero(content_mask)]
    )
    content_lines = (
        lines["line"].filter(content_mask).cast(pa.large_binary()).combine_chunks()
    )
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, content_lines),
        pa.scalar(b"\n", pa.large_binary()),
    )


def _describe_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segments in _iter_chunks(batches, "file_name"):
        ends_quoted, record_counts, line_bytes, first_record_parts = (
            [False, True],
            [0, 0],
            0,
            [],
        )
        for segment in segments:
            (content_mask, start_mask, end_state), (
                _,
                alt_start_mask,
                alt_end_state,
            ) = (_find_record_boundaries(segment, q) for q in ends_quoted)
            if record_counts[0] <= 1:
                first_record_mask = content_mask & (
                    record_counts[0] + np.cumsum(start_mask) == 1
                )
                first_record_parts += _join_lines(
                    segment, first_record_mask, start_mask
                ).to_pylist()
            ends_quoted = [end_state, alt_end_state]
            record_counts = [
                record_counts[0] + np.count_nonzero(start_mask),
                record_counts[1] + np.count_nonzero(alt_start_mask),
            ]
            line_bytes += pc.sum(pc.binary_length(segment["line"])).as_py() + len(
                segment
            )
        row = {
            **segment.select(["file_name", "piece"])[:1].to_pylist()[0],
            "bytes": line_bytes,
            "size": segment["size"][0].as_py(),
            "first_record": b"\n".join(first_record_parts)
            .removesuffix(b"\r")
            .decode(errors="replace"),
            "ends_quoted": ends_quoted,
            "records": record_counts,
        }
        yield pa.RecordBatch.from_pylist([row])


def _assemble_chunk_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assemble each chunk's lines into records.

    Lines are buffered only until a later segment starts a new record, which means the buffered records are complete.
    """
    for segments in _iter_chunks(batches, "file_id"):
        buffer = [next(segments)]
        starts_quoted, record_offset, bare_end = (
            buffer[0][name][0].as_py() for name in ("quoted", "earlier", "bare_end")
        )
        _, start_mask, ends_quoted = _find_record_boundaries(buffer[0], starts_quoted)
        buffered_record_count = np.count_nonzero(start_mask)
        for segment in segments:
            _, start_mask, ends_quoted = _find_record_boundaries(segment, ends_quoted)
            if start_mask.any():
                split_index = int(start_mask.argmax())
                yield from _lines_to_record_batches(
                    pa.concat_tables([*buffer, segment[:split_index]]),
                    starts_quoted,
                    record_offset,
                    bare_end=False,
                )
                starts_quoted = False
                record_offset = record_offset + buffered_record_count
                buffer, buffered_record_count = [
                    segment[split_index:]
                ], np.count_nonzero(start_mask)
            else:
                buffer.append(segment)
        yield from _lines_to_record_batches(
            pa.concat_tables(buffer), starts_quoted, record_offset, bare_end
        )


def _lines_to_record_batches(
    lines: pa.Table, starts_quoted: bool, record_offset: int, bare_end: bool
) -> list[pa.RecordBatch]:
    content_mask, start_mask, ends_quoted = _find_record_boundaries(
        lines, starts_quoted
    )
    record_texts = _join_lines(lines, content_mask, start_mask)
    record_indices = np.arange(len(record_texts))
    is_last = record_indices == len(record_texts) - 1
    has_crlf_terminator = pc.and_(
        pc.ends_with(record_texts, "\r"), ~(is_last & (ends_quoted or bare_end))
    )
    record_texts = pc.if_else(
        has_crlf_terminator, pc.binary_slice(record_texts, 0, -1), record_texts
    )
    records = lines.select(["file_id", "positions", "piece"])[:1].take(
        np.zeros_like(record_indices)
    )
    records = records.append_column(
        "record_no", [record_offset - starts_quoted + record_indices]
    )
    records = records.append_column("record", record_texts.view(pa.large_string()))
    records = records.append_column(
        "whole", [~((record_indices == 0) & starts_quoted | is_last & ends_quoted)]
    )
    return records.to_batches()
