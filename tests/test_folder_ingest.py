"""Tests that ingesting a folder of exports does no redundant work. The file contents are synthetic."""

import re

import pytest

from tests import odd_tables
from tests.support import assert_same_rows, make_df
from tests.test_sources import EDGE_CASE_CSV_TEXTS, HEADER
from tillcast.plans import ingest
from tillcast.sources.export_folder import read_export_files
from tillcast.sources.export_texts import parse_export_texts
from tillcast.sources.tables import EXPORT_FILES, write_tables

LINE = "4-3-22,Shipped,socks,1,5,north,0\n"


def write_csv_folder(tmp_path, texts):
    folder = tmp_path / "exports"
    folder.mkdir()
    for file_id, text in enumerate(texts, 1):
        (folder / f"{file_id:04}.csv").write_bytes(text.encode())
    return str(folder)


def session_with_split_size(spark, max_partition_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    return session


@pytest.mark.parametrize("piece_bytes", [10**8, 200])
def test_load_log_is_correct_without_rescanning_records(
    spark, tmp_path, monkeypatch, piece_bytes
):
    texts = [
        file["csv_text"] or "" for file in odd_tables.csv_files()
    ] + EDGE_CASE_CSV_TEXTS
    texts += [
        "\n\r\n",
        HEADER,
        f"{HEADER}\n{LINE * 30}",
        f"{HEADER}\n,,,,,,\n\n,,,,,,",
        f"Date\n{LINE}",
    ]
    files_df = make_df(
        spark,
        EXPORT_FILES.ddl,
        [(file_id, "", text) for file_id, text in enumerate(texts, 1)],
    )
    parsed = parse_export_texts(files_df)
    counts_df = (
        parsed.records.groupBy("file_id").count().withColumnRenamed("count", "records")
    )
    expected_df = parsed.checks.join(counts_df, "file_id", "left").fillna(0)
    load_log_input_files = []

    def spy_write_tables(session, tables, folder):
        load_log_input_files.extend(tables["load_log"].inputFiles())
        return write_tables(session, tables, folder)

    monkeypatch.setattr(ingest, "write_tables", spy_write_tables)
    session = session_with_split_size(spark, piece_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    ingest.run(session, write_csv_folder(tmp_path, texts), f"{tmp_path}/raw")
    load_log_df = spark.read.parquet(f"{tmp_path}/raw/load_log")
    assert load_log_df.dtypes == expected_df.dtypes
    assert_same_rows(load_log_df.drop("file_name"), expected_df.drop("file_name"))
    assert not load_log_input_files


def test_record_with_unterminated_quote_is_counted_once(spark, tmp_path):
    folder = write_csv_folder(tmp_path, [f'{HEADER}\n{LINE}4-3-22,"open\n{LINE * 20}'])
    parsed = read_export_files(session_with_split_size(spark, 200), folder)
    assert (
        parsed.counts.collect()
        == parsed.records.groupBy("file_id").count().collect()
        == [(1, 2)]
    )


def test_records_spanning_chunks_are_found_with_predicate_pushdown(
    spark, tmp_path, capsys
):
    status, count = "\n" * 20 + "Shipped", 90_000
    text = HEADER + "".join(f'\n,"{status}",,{qty},,,' for qty in range(1, count + 1))
    session = session_with_split_size(spark, 1_700_000)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    records_df = read_export_files(session, write_csv_folder(tmp_path, [text])).records
    actual = records_df.select("record_no", "qty", "status").collect()
    assert sorted(actual) == [(qty, qty, status) for qty in range(1, count + 1)]
    records_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*Not\(EqualTo\(whole,true\)\)", capsys.readouterr().out
    )


def test_small_files_are_coalesced_and_session_conf_is_preserved(spark, tmp_path):
    session = session_with_split_size(spark, "16m")
    session.conf.set("spark.sql.files.minPartitionNum", 2)
    original_conf = session.conf.getAll
    records_df = read_export_files(
        session, write_csv_folder(tmp_path, [f"{HEADER}\n{LINE}"] * 100)
    ).records
    assert records_df.count() == 100 and len(records_df.inputFiles()) <= 3
    assert session.conf.getAll == original_conf
