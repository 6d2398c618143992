"""Store token ids as Arrow stream files that a data loader can memory-map.

Documents are concatenated in ``doc_id`` order and packed into fixed-length sequences; see `sequence_streams`
for the file format. Each task writes one uniquely named file of complete documents. The Parquet table
``manifest`` lists only files from successful task attempts, so orphaned files from a lost executor are
never read.
"""

import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.llm.batches import chunk_slices
from tillcast.llm.corpus import sanitize_text
from tillcast.llm.numbering import exclusive_prefix_sum
from tillcast.llm.sequence_streams import SequenceWriter, TokenFile, stream_documents
from tillcast.llm.tokenizing import END_ID, LibraryEncoder
from tillcast.sources.files import HadoopDirectory
from tillcast.sources.scratch import distribute_package

SEQUENCE_TOKENS = 1024
BATCH_SEQUENCES = 1024

# Maximum memory-mapped files cached per reader process, chosen to stay below the usual open-file limit.
MAX_MAPPED_FILES = 256

MANIFEST = "manifest"
FILE_DDL = "part bigint, name string, documents bigint, tokens bigint, sequences bigint"
DOCUMENT_DDL = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    batch_sequences: int = BATCH_SEQUENCES,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and write one file per shuffle partition to ``folder``.

    Returns the manifest: each file's ``name``, its ``documents``, ``tokens`` and ``sequences`` counts, and
    its global offsets ``first_token`` and ``first_sequence``. A null or empty text produces only ``end_id``,
    and a long text spans as many sequences as needed. Null ids sort first, ties on id are broken by a hash
    of the text, and duplicate rows are preserved. Other columns are dropped, and empty input produces no
    token files. The folder must not already contain a manifest, and its file system must be supported
    by PyArrow.
    """
    spark = docs.sparkSession
    output_dir = HadoopDirectory(spark, folder)
    if output_dir.has(MANIFEST):
        raise InputError(f"{folder} already holds token files")
    if min(sequence_tokens, batch_sequences) < 1:
        raise InputError("sequences and batches must not be empty")
    distribute_package(spark)
    base_uri = output_dir.uri()
    local_encoder = LibraryEncoder(tokenizer_path)
    id_type = np.dtype(
        np.uint16 if max(local_encoder.largest_id, end_id) < 2**16 else np.uint32
    )
    encoder = spark.sparkContext.broadcast(local_encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrows"
        writer = SequenceWriter(
            f"{base_uri}/{file_name}", id_type, sequence_tokens, batch_sequences
        )
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                writer.add(
                    batch["doc_id"][chunk],
                    encoder.value.encode(batch["text"][chunk]).ended_with(end_id),
                )
        if writer.documents:
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "name": file_name, **writer.finish()}]
            )

    # Use the input partition id as the last key to spread large groups of duplicate rows across files and avoid skew.
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    keyed = texts.withColumns(
        {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_cols = ["doc_id", "content", "origin"]
    ordered = (
        keyed.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    offset_cols = {
        "first_token": exclusive_prefix_sum("tokens", "part"),
        "first_sequence": exclusive_prefix_sum("sequences", "part"),
    }
    ordered.mapInArrow(write_partition, FILE_DDL).withColumns(
        offset_cols
    ).write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest written by `write_token_files`."""
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents from a folder of token files, using one task per file.

    Returns ``doc_id``, ``start`` (the total token count of all preceding documents), ``n_tokens``, and
    ``token_ids`` as little-endian unsigned 32-bit integers.
    """
    distribute_package(spark)
    base_uri = HadoopDirectory(spark, folder).uri()
    manifest = read_manifest(spark, folder).select("name", "first_token")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            token_offset = entry["first_token"]
            for doc_ids, token_ids in stream_documents(f"{base_uri}/{entry['name']}"):
                columns = [
                    doc_ids,
                    token_offset + token_ids.offsets[:-1],
                    np.diff(token_ids.offsets),
                    token_ids.as_binary(),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )
                token_offset += len(token_ids.values)

    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_files, DOCUMENT_DDL
    )


@lru_cache(maxsize=MAX_MAPPED_FILES)
def _open_token_file(path: str) -> TokenFile:
    return TokenFile(path)


class TokenDataset:
    """Zero-copy random access to all sequences in a local or mounted folder, for use by a data loader.

    It needs no Spark session, memory-maps files lazily, and can be pickled for worker processes.
    """

    def __init__(self, folder: str):
        manifest = (
            pq.read_table(f"{folder}/{MANIFEST}").sort_by("first_sequence").to_pydict()
        )
        self._paths = [f"{folder}/{name}" for name in manifest["name"]]
        self._starts = manifest["first_sequence"]
        self._length = sum(manifest["sequences"])

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return the sequence at ``index`` as a dict keyed by column name."""
        index = range(self._length)[index]
        file_index = bisect_right(self._starts, index) - 1
        return _open_token_file(self._paths[file_index])[
            index - self._starts[file_index]
        ]
