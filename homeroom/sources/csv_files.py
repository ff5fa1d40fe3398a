"""Read and write spreadsheet-compatible CSV files that round-trip without data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeroom.sources.storage import materialize, safe_overwrite_writer

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved. An explicit
# line separator stops the parser from normalizing line breaks inside a value.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, order_by: str) -> None:
    """Overwrite ``path`` with CSV files, sorted by ``order_by`` across files in filename order."""
    # Materialize first: a global sort reads its input twice, to sample range bounds and to shuffle.
    sorted_df = materialize(df).orderBy(order_by)
    safe_overwrite_writer(sorted_df, path).options(**CSV_OPTIONS, quoteAll=True).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``write_csv`` output, failing on an invalid header or value. Empty strings become null."""
    strict_options = {"mode": "FAILFAST", "enforceSchema": False}
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, **strict_options, multiLine=True)
        .csv(path)
    )
