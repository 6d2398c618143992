"""Read and write Arrow stream files of token sequences. Each row is one sequence, with these columns:

- ``input_ids``: a fixed-size list of unsigned token ids.
- ``attention_mask``: a fixed-size list that is false on padding. Only a file's last sequence is padded.
- ``document_mask``: a fixed-size list that is true where a document starts.
- ``doc_ids``: the ids of the documents that start in the sequence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tillcast.llm.batches import Ragged
from tillcast.llm.tokenizing import ID_TYPE

PAD_ID = 0

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop-style URI from Spark to one that Arrow can open."""
    scheme, colon, rest = uri.partition(":")
    return ARROW_SCHEMES.get(scheme, scheme) + colon + rest


class _Tokens:
    """A FIFO buffer of token ``ids``, with a document-start mask (``opens``) and the matching ``doc_ids``."""

    def __init__(self, id_type: np.dtype):
        self.doc_ids = pa.array([], pa.int64())
        self.ids = np.empty(0, id_type)
        self.opens = np.empty(0, bool)

    def extend(
        self, doc_ids: pa.Array, token_ids: np.ndarray, document_mask: np.ndarray
    ) -> None:
        self.doc_ids = pa.concat_arrays([self.doc_ids, doc_ids])
        self.ids = np.concatenate([self.ids, token_ids], dtype=self.ids.dtype)
        self.opens = np.concatenate([self.opens, document_mask])

    def take(self, count: int) -> "_Tokens":
        head = _Tokens(self.ids.dtype)
        num_docs = np.count_nonzero(self.opens[:count])
        head.doc_ids, self.doc_ids = self.doc_ids[:num_docs], self.doc_ids[num_docs:]
        head.ids, self.ids = self.ids[:count], self.ids[count:]
        head.opens, self.opens = self.opens[:count], self.opens[count:]
        return head

    def documents(self) -> tuple[pa.Array, Ragged]:
        return self.doc_ids, Ragged(
            self.ids, np.append(np.flatnonzero(self.opens), len(self.ids))
        )


class SequenceWriter:
    """Writes documents to a single file incrementally. Every batch except the last has ``batch_sequences`` rows."""

    def __init__(
        self, uri: str, id_type: np.dtype, sequence_tokens: int, batch_sequences: int
    ):
        self._address = uri
        self._length = sequence_tokens
        self._batch_tokens = sequence_tokens * batch_sequences
        self._waiting = _Tokens(id_type)
        self._stream = self._writer = None
        self.documents = self.tokens = 0

    def add(self, doc_ids: pa.Array, token_ids: Ragged) -> None:
        """Append documents. Each must have at least one token."""
        document_mask = np.zeros(len(token_ids.values), bool)
        document_mask[token_ids.offsets[:-1]] = True
        self._waiting.extend(doc_ids, token_ids.values, document_mask)
        self.documents += len(doc_ids)
        self.tokens += len(token_ids.values)
        while len(self._waiting.ids) > self._batch_tokens:
            self._write(self._waiting.take(self._batch_tokens))

    def finish(self) -> dict[str, int]:
        """Pad and flush the buffered tokens, close the file, and return its document, token and sequence counts."""
        self._write(self._waiting)
        self._writer.close()
        self._stream.close()
        return {
            "documents": self.documents,
            "tokens": self.tokens,
            "sequences": -(-self.tokens // self._length),
        }

    def _write(self, tokens: _Tokens) -> None:
        padding = (0, -len(tokens.ids) % self._length)
        flat_columns = {
            "input_ids": np.pad(tokens.ids, padding, constant_values=PAD_ID),
            "attention_mask": np.pad(np.ones(len(tokens.ids), bool), padding),
            "document_mask": np.pad(tokens.opens, padding),
        }
        columns = {
            name: pa.FixedSizeListArray.from_arrays(values, self._length)
            for name, values in flat_columns.items()
        }
        doc_offsets = np.cumsum(
            flat_columns["document_mask"].reshape(-1, self._length).sum(axis=1)
        )
        columns["doc_ids"] = pa.ListArray.from_arrays(
            pa.array(np.append(0, doc_offsets), pa.int32()), tokens.doc_ids
        )
        batch = pa.record_batch(columns)
        if self._writer is None:
            file_system, path = FileSystem.from_uri(to_arrow_uri(self._address))
            file_system.create_dir(path.rpartition("/")[0])
            self._stream = file_system.open_output_stream(path)
            self._writer = pa.ipc.new_stream(self._stream, batch.schema)
        self._writer.write_batch(batch)


def stream_documents(uri: str) -> Iterator[tuple[pa.Array, Ragged]]:
    """Yield document ids and token ids by batch, buffering each batch's last document as it may continue in the next."""
    file_system, path = FileSystem.from_uri(to_arrow_uri(uri))
    buffer = _Tokens(ID_TYPE)
    with file_system.open_input_stream(path) as stream:
        for batch in pa.ipc.open_stream(stream):
            token_ids, attention_mask, document_mask = (
                batch[name].flatten().to_numpy(zero_copy_only=False)
                for name in ("input_ids", "attention_mask", "document_mask")
            )
            buffer.extend(
                batch["doc_ids"].flatten(),
                token_ids[attention_mask],
                document_mask[attention_mask],
            )
            if len(buffer.doc_ids) > 1:
                yield buffer.take(np.flatnonzero(buffer.opens)[-1]).documents()
    yield buffer.documents()


class TokenFile:
    """Zero-copy random access to the sequences of a local file. Results are views into the memory-mapped file."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._length = sum(batch.num_rows for batch in self._batches)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return the sequence at ``index`` as a dict keyed by column name."""
        batch_index, row_index = divmod(
            range(self._length)[index], self._batches[0].num_rows
        )
        batch = self._batches[batch_index]
        return {name: batch[name][row_index].values for name in batch.schema.names}
