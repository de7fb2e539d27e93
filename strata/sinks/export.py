"""CSV export of a table for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 style: a header row, values with commas or quotes quoted, quotes doubled, NULL as an
# empty field (an empty string is written quoted, so it reads back as an empty string), and
# spaces around values kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On read, an unquoted empty field is NULL and a quoted one ("") is an empty string; the NULL
# marker is set to a character CSV text never holds so the two stay apart.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def export_csv(df: DataFrame, folder: str) -> None:
    """Replace the folder's contents with ``df`` as CSV (Spark's overwrite removes the old files)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def read_csv_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(folder)
