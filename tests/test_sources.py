"""Tests for CSV parsing, stored tables and the scratch directory. The file contents are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import odd_tables
from tests.support import assert_same_rows, column, make_df, history
from tillcast.columns import EXPORT_HEADERS
from tillcast.errors import TooManyRowsError
from tillcast.operators import movement
from tillcast.operators.movement import collect_at_most
from tillcast.sources import export_folder, export_texts
from tillcast.sources.files import Journal
from tillcast.sources.scratch import resolve_scratch_root
from tillcast.sources.stored_table import StoredTable
from tillcast.sources.tables import EXPORT_FILES

HEADER = ",".join(EXPORT_HEADERS)
JANUARY = date(2022, 1, 5)
MARCH = date(2022, 3, 5)
TOTALS_DDL = "order_date date, label string, total bigint"

EDGE_CASE_CSV_TEXTS = [
    f'{HEADER}\n  \n4-3-22,"Shipped\r",socks\r,1,5,north,"0\r"\r\n\t\r\n\r\nlast,,,,,,0\r',
    f'\ufeff"Re\nmarks",{HEADER}\r\n"\n\n\r\n",a,"\n","x,""\n"",y","\n",16" wide,"b\r\n"\n\ufeffc,"",d\n',
    f'{HEADER}\n1,"'
    + 'a long, ""quoted""\n\nremark,\n' * 60
    + '",socks\n'
    + '2,"\n","\n"\n' * 50,
]


@pytest.mark.parametrize(
    ("piece_bytes", "broadcast_bytes"), [(10**8, 10**8), (200, 10**8), (200, 0)]
)
def test_folder_reader_matches_text_parser(
    spark, tmp_path, monkeypatch, piece_bytes, broadcast_bytes
):
    monkeypatch.setattr(export_texts, "LONG_TEXT_BYTES", piece_bytes)
    monkeypatch.setattr(movement, "MAX_BROADCAST_BYTES", broadcast_bytes)
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece_bytes)
    spark.conf.set("spark.sql.files.maxPartitionNum", 8)
    files = odd_tables.csv_files()
    files += [
        {"file_id": len(files) + n, "csv_text": text}
        for n, text in enumerate(EDGE_CASE_CSV_TEXTS, 1)
    ]
    for file in files:
        (tmp_path / f"export, 100% [{file['file_id']:02}].csv").write_bytes(
            (file["csv_text"] or "").encode()
        )
    from_folder = export_folder.read_export_files(spark, str(tmp_path))
    from_texts = export_texts.parse_export_texts(
        make_df(spark, EXPORT_FILES.ddl, files)
    )
    assert_same_rows(
        from_folder.checks.drop("file_name"), from_texts.checks.drop("file_name")
    )
    assert_same_rows(from_folder.records, from_texts.records)


def test_parser_unquotes_fields_and_preserves_content(spark):
    long_text = 'say "hi",\r\n' * 20_000
    escaped = long_text.replace('"', '""')
    text = f'\ufeff\r\n{HEADER},Qty\r\n 4-3-22 ,"{escaped}",Cushion 16",2.0,"NA",na,,9\r\n\r\nshort'
    records = export_texts.parse_export_texts(
        make_df(spark, EXPORT_FILES.ddl, [(1, "a.csv", text)])
    ).records
    assert sorted(records.collect()) == [
        (1, 1, " 4-3-22 ", long_text, 'Cushion 16"', 2, None, "na", None),
        (1, 2, "short", None, None, None, None, None, None),
    ]


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), TOTALS_DDL, "order_date")
    keys = ["order_date", "label"]
    table.upsert(
        make_df(spark, TOTALS_DDL, [(JANUARY, "a", 1), (MARCH, None, 2)]), keys
    )
    january_files = table.read(["2022-01"]).inputFiles()
    table.upsert(make_df(spark, TOTALS_DDL, [(MARCH, None, 5), (MARCH, "b", 7)]), keys)
    assert_same_rows(
        table.read(), [(JANUARY, "a", 1), (MARCH, None, 5), (MARCH, "b", 7)]
    )
    assert table.read(["2022-01"]).inputFiles() == january_files


def test_failed_update_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), TOTALS_DDL)
    df = make_df(spark, TOTALS_DDL, [(JANUARY, "a", 1)])
    table.replace(df, batch_id=0)
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            table.read().withColumn("total", F.raise_error("stopped").cast("long")),
            batch_id=1,
        )
    reopened = StoredTable.open(spark, str(tmp_path))
    assert (reopened.read().collect(), reopened.notes) == (
        df.collect(),
        {"batch_id": 0},
    )


def test_table_deletes_only_superseded_directories_it_created(spark, tmp_path):
    df = make_df(spark, TOTALS_DDL, [(JANUARY, "a", 1)])
    StoredTable(spark, str(tmp_path), TOTALS_DDL).replace(df)
    previous_run_dirs = set(tmp_path.glob("rows-*"))
    table = StoredTable(spark, str(tmp_path), TOTALS_DDL)
    for _ in range(4):
        table.replace(df)
    remaining_dirs = set(tmp_path.glob("rows-*"))
    assert previous_run_dirs < remaining_dirs and len(remaining_dirs) == 3
    superseded_dirs = {Path(path).parent for path in table.superseded_paths()}
    (current_dir,) = remaining_dirs - superseded_dirs
    assert previous_run_dirs < superseded_dirs and all(
        current_dir.name in path for path in table.read().inputFiles()
    )


def test_journal_returns_latest_entry(spark, tmp_path):
    assert Journal(spark, str(tmp_path)).latest() is None
    for number in range(12):
        Journal(spark, str(tmp_path)).append({"number": number})
        assert Journal(spark, str(tmp_path)).latest() == {"number": number}


def test_cluster_requires_shared_checkpoint_dir():
    assert resolve_scratch_root("hdfs:///scratch", "yarn") == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_scratch_root(None, "yarn")


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "ids")) == 3
    with pytest.raises(TooManyRowsError, match="at most 3 ids"):
        collect_at_most(spark.range(4), 3, "ids")
