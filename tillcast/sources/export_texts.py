"""Parse export files whose full contents are stored in a table's text column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.movement import repartition_across_cores
from tillcast.sources.export_files import (
    FIELD,
    ExportFiles,
    check_headers,
    header_names,
    locate_fields,
    extract_field_values,
)

# Records from texts above this size are repartitioned across all cores. Smaller texts are parsed without a shuffle.
LONG_TEXT_BYTES = 1024 * 1024

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_RECORD = rf"(?:\A{BYTE_ORDER_MARK})?+(?:\r?\n)*+({FIELD}(?:,{FIELD})*+)"


def parse_export_texts(files: DataFrame) -> ExportFiles:
    """Parse export files from a table with ``file_id``, ``file_name`` and ``csv_text`` columns."""
    is_long = F.octet_length("csv_text") > LONG_TEXT_BYTES
    records = _split_records(files.filter(~is_long)).union(
        repartition_across_cores(_split_records(files.filter(is_long)), "record_no")
    )
    return ExportFiles(
        check_headers(_with_header_names(files)), extract_field_values(records)
    )


def _with_header_names(files: DataFrame) -> DataFrame:
    headers = files.withColumn("header", F.regexp_extract("csv_text", _RECORD, 1))
    return headers.withColumn("names", header_names(F.col("header")))


def _split_records(files: DataFrame) -> DataFrame:
    raw_records = F.array_remove(
        F.regexp_extract_all("csv_text", F.lit(_RECORD), 1), ""
    )
    return (
        locate_fields(_with_header_names(files))
        .select(
            "file_id",
            "positions",
            F.posexplode(raw_records).alias("record_no", "record"),
        )
        .filter(F.col("record_no") > 0)
        .withColumn("record_no", F.col("record_no").cast("long"))
    )
