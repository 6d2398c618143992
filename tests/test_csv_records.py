"""Tests that both CSV parsing passes keep only one batch of lines in memory. The input lines are synthetic."""

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, make_df
from tests.test_sources import EDGE_CASE_CSV_TEXTS
from tillcast.sources import csv_records, export_folder, export_texts
from tillcast.sources.tables import EXPORT_FILES

LINE = {
    **{
        "file_name": "a.csv",
        "file_id": 1,
        "piece": 0,
        "size": 0,
        "positions": [1],
        "line": b"x" * 1000,
    },
    **{"opens": False, "stays": True, "quoted": False, "earlier": 0, "bare_end": False},
}


@pytest.mark.parametrize(
    "one_pass", [csv_records._describe_chunks, csv_records._assemble_chunk_records]
)
def test_memory_does_not_grow_with_chunk_size(one_pass):
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []

    def generate_batches():
        for _ in range(100):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.RecordBatch.from_pylist([LINE] * 100)

    assert sum(map(len, one_pass(generate_batches()))) == (
        10_000 if one_pass is csv_records._assemble_chunk_records else 1
    )
    assert max(allocated_bytes) < 1_000_000


@pytest.mark.parametrize(("batch_lines", "piece_bytes"), [(1, 10**8), (3, 200)])
def test_parses_records_spanning_batches(spark, tmp_path, batch_lines, piece_bytes):
    files = [
        {"file_id": n, "csv_text": text}
        for n, text in enumerate(
            [*EDGE_CASE_CSV_TEXTS, f"\n\n{EDGE_CASE_CSV_TEXTS[0]}"], 1
        )
    ]
    for file in files:
        (tmp_path / f"{file['file_id']}.csv").write_bytes(file["csv_text"].encode())
    from_texts = export_texts.parse_export_texts(
        make_df(spark, EXPORT_FILES.ddl, files)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_lines)
    session.conf.set("spark.sql.files.maxPartitionBytes", piece_bytes)
    from_folder = export_folder.read_export_files(session, str(tmp_path))
    assert_same_rows(
        from_folder.checks.drop("file_name"), from_texts.checks.drop("file_name")
    )
    assert_same_rows(from_folder.records, from_texts.records)
