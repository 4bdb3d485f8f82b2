"""File sinks for published outputs, and readers that load them back.

Tables are written as CSV folders with a header; text is quoted as needed with
doubled quotes inside, so commas, quotes and newlines survive a round trip, as do
blanks at either end of a text and the microseconds of a timestamp.
One-row records are written as one JSON object with null fields kept.  Every
write replaces what was there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Nulls are written as nothing, empty strings as "".  On reading, a quoted empty
# field first becomes a private marker (so it is not taken for null) and then ''.
_EMPTY_MARKER = "\u0000empty\u0000"
_SAME_VALUES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_OPTIONS = {**_SAME_VALUES, "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""'}
READ_CSV_OPTIONS = {
    **_SAME_VALUES,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": _EMPTY_MARKER,
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_record(df: DataFrame, path: str) -> None:
    """A one-row record as a single JSON object (one file), null fields written."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a published CSV folder with its known schema (no inference pass)."""
    df = spark.read.options(**READ_CSV_OPTIONS).schema(schema).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_record(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
