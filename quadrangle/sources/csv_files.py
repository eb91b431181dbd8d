"""Lossless CSV export and import of tables.

The dialect is RFC 4180 in UTF-8 with a header and LF line endings. Nulls are written as empty
fields and empty strings as a pair of quotes, so no string is reserved as a null marker.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from quadrangle.model.spec import TableSpec

MALFORMED = "malformed_record"

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to NUL, and a NUL before a quote would be lost.
    "charToEscapeQuoteEscaping": '"',
    # An explicit separator stops the parser from normalizing carriage returns inside values.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Multiline CSV files cannot be split across tasks, so cap their size.
_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV to a folder that must not already exist."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).csv(folder)


def read_csv(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read all records using the table's declared schema.

    Malformed records are kept, with their raw text in ``malformed_record``. Spark only detects
    parse errors in the columns a query reads, so write out the full result before filtering it.
    """
    # The reader substitutes nullValue for empty fields, then treats any matching string as null.
    # A random sentinel keeps all real strings, including empty ones, distinct from null.
    return (
        spark.read.schema(f"{spec.ddl}, {MALFORMED} string")
        .options(
            **_CSV_OPTIONS,
            multiLine="true",
            enforceSchema="false",
            nullValue=uuid.uuid4().hex,
        )
        .options(mode="PERMISSIVE", columnNameOfCorruptRecord=MALFORMED)
        .csv(folder)
    )
