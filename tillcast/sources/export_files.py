"""Parse raw marketplace exports: CSV files that each have their own header.

Column order and extra columns vary between files, so records are split into positional ``fields``, and
each file's header gives the positions of the seven required columns. `export_folder` reads these files from
storage, and `export_texts` reads them from a table that stores their contents as text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import EXPORT_HEADERS, LINE_COLUMNS
from tillcast.errors import MissingColumnsError
from tillcast.functions.parsing import null_if_missing, parse_quantity
from tillcast.operators.movement import broadcast_if_small
from tillcast.operators.ordering import add_row_numbers
from tillcast.sources.scratch import checkpoint

# A quote opens a quoted field only at the start of the field. Possessive quantifiers prevent backtracking.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
FIELD = rf'(?:"{QUOTED_TEXT}")?+{UNQUOTED_TEXT}'


@dataclass(frozen=True)
class ExportFiles:
    """Header validation results and parsed records for a set of export files.

    ``checks`` has one row per file: ``file_id``, ``file_name``, ``header_columns``, ``missing_columns``
    and ``accepted``. ``records`` has the seven raw fields of the accepted files, keyed by ``file_id`` and
    ``record_no``. Missing-value markers become null, and values are not trimmed. ``counts`` holds the
    record count (``records``) of each accepted file, if the reader has already computed it.
    """

    checks: DataFrame
    records: DataFrame
    counts: DataFrame | None = None

    def set_aside(self) -> DataFrame:
        """Return the files that fail header validation, with their missing columns."""
        return self.checks.filter(~F.col("accepted")).select(
            "file_id", "file_name", "missing_columns"
        )

    def require_all_accepted(self) -> None:
        """Raise `MissingColumnsError` for the first file that fails header validation, if any."""
        first_rejected = self.set_aside().orderBy("file_id").first()
        if first_rejected:
            raise MissingColumnsError(
                first_rejected.file_name, first_rejected.missing_columns.split(",")
            )


def _split_fields(record: Column) -> Column:
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def header_names(header: Column) -> Column:
    """Parse column names from a header with no line terminator. A null or empty header gives an empty array."""
    return F.when(header != "", F.transform(_split_fields(header), _unquote)).otherwise(
        F.array()
    )


def _missing_headers() -> Column:
    return F.array_except(F.lit(list(EXPORT_HEADERS)), "names")


def check_headers(headers: DataFrame) -> DataFrame:
    """Validate each file's header ``names`` to build `ExportFiles.checks`."""
    return headers.select(
        "file_id",
        "file_name",
        F.size("names").alias("header_columns"),
        F.array_join(_missing_headers(), ",").alias("missing_columns"),
        (F.size(_missing_headers()) == 0).alias("accepted"),
    )


def locate_fields(headers: DataFrame) -> DataFrame:
    """Filter to accepted files and add ``positions``, the first occurrence of each required column."""
    positions = F.array(
        *(F.array_position("names", header) for header in EXPORT_HEADERS)
    ).cast("array<int>")
    return (
        headers.filter(F.size(_missing_headers()) == 0)
        .withColumn("positions", positions)
        .drop("names")
    )


def extract_field_values(records: DataFrame) -> DataFrame:
    """Replace ``record`` and ``positions`` with the parsed values of the seven required fields."""
    field_exprs = {
        name: F.try_element_at("fields", F.col("positions")[i])
        for i, name in enumerate(LINE_COLUMNS)
    }
    return (
        records.withColumn("fields", _split_fields(F.col("record")))
        .withColumns(field_exprs)
        .drop("record", "positions", "fields")
        .withColumns({name: _unquote(F.col(name)) for name in LINE_COLUMNS})
        .withColumns({name: null_if_missing(F.col(name)) for name in LINE_COLUMNS})
        .withColumn("qty", parse_quantity(F.col("qty")))
    )


def _unquote(field: Column) -> Column:
    """If the field is quoted, strip the enclosing quotes and unescape doubled quotes."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def to_export_rows(records: DataFrame) -> DataFrame:
    """Convert file records to export rows, with ``row_id`` increasing by ``file_id``, then ``record_no``."""
    files = checkpoint(
        records.groupBy("file_id").agg(F.max("record_no").alias("last_record"))
    )
    stride = (files.agg(F.max("last_record")).first()[0] or 0) + 1
    file_indexes = checkpoint(
        add_row_numbers(files.select("file_id"), "file_id", start=0, order=())
    )
    row_id = F.col("seq") * stride + F.col("record_no")
    return records.join(broadcast_if_small(file_indexes), "file_id").select(
        row_id.alias("row_id"), *LINE_COLUMNS
    )
