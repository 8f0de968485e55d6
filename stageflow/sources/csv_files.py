"""Read and write spreadsheet-compatible CSV files that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Include a header, escape quotes by doubling them, preserve whitespace and write nulls as empty fields.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so limit their size.
ROWS_PER_FILE = 250_000

# The reader replaces empty fields with this sentinel, then converts the sentinel to null. With the
# default nullValue (the empty string), quoted empty strings would also be read as null.
NULL_MARKER = "\ufdd0null\ufdd0"


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a DataFrame as CSV to a new directory, optionally partitioned by a column."""
    df.write.options(**DIALECT, maxRecordsPerFile=ROWS_PER_FILE).save(
        path, "csv", partitionBy=partition_by
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output, failing if a header or value does not match the schema."""
    reader = spark.read.schema(schema).options(
        **DIALECT, multiLine=True, nullValue=NULL_MARKER
    )
    return reader.options(mode="FAILFAST", enforceSchema=False).csv(path)
