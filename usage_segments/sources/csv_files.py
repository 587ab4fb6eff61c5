"""The exports as CSV files with a header, without loss.

Text comes back byte for byte, line breaks, quotes, backslashes and outer
spaces included; only an empty text comes back as null. Since a quoted text may
hold line breaks, one task reads each file whole: many files of moderate size
read faster than few large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Column that holds the text of a line which doesn't fit the declared types.
UNREADABLE = "unreadable_line"

FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files; null and '' are empty fields."""
    microseconds = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    df.write.mode("errorifexists").options(**FORMAT, quoteAll=True, emptyValue="", timestampFormat=microseconds).csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Rows of CSV files with the types of ``schema``, plus ``unreadable_line``.

    That column is null where a line fits. A file whose header names other
    columns, or the same in another order, is refused as a whole.
    """
    with_line = T.StructType([*schema.fields, T.StructField(UNREADABLE, T.StringType())])
    options = dict(FORMAT, multiLine=True, enforceSchema=False, mode="PERMISSIVE", columnNameOfCorruptRecord=UNREADABLE)
    return spark.read.schema(with_line).options(**options).csv(path)
