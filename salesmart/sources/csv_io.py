"""Headed CSV extracts of order lines, written and read back without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import EXTRACT_COLUMNS, EXTRACT_FIELDS

# One set of options for both directions, so a written folder reads back as
# it was: RFC 4180 quoting (quotes doubled), white space kept, ISO dates,
# empty field for null.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}


# Lines per written file: some 200 MB, since one task reads a file whole if its fields may hold line breaks.
FILE_LINES = 1_000_000


def write_lines_csv(lines: DataFrame, path: str, mode: str = "errorifexists", file_lines: int = FILE_LINES) -> None:
    """Write the 19 extract fields as a headed CSV folder, in files of at most ``file_lines`` lines."""
    writer = lines.select(*EXTRACT_COLUMNS).write.mode(mode).options(**CSV_OPTIONS)
    writer.option("maxRecordsPerFile", file_lines).csv(path)


def read_lines_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV folder of order lines with the fixed 19-field schema.

    The header must name the fields in file order and any unparseable value
    fails the read. With ``multi_line`` quoted fields may hold line breaks, and
    a file is read whole by one task; without, large files are split.
    """
    return (
        spark.read.schema(EXTRACT_FIELDS)
        .options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )
