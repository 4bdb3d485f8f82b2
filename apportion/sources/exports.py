"""CSV exports of the workbooks, read as text.

Every cell stays a string, so the cleaners decide what is a number (strictly
for amounts, leniently for percent shares).  Quotes inside fields are doubled.
Multi-line fields are opt-in: they stop Spark from splitting a file across
tasks, which a large export needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion import config as C

BILL_FILES, USAGE_FILES = "*-skus.csv", "*-projects.csv"
MOST_COLUMNS = 64


def read_csv_export(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV files under ``path`` with a header row, all columns as text, plus ``export_file``.

    Header names are kept as written (padding included); the cleaners strip them.
    """
    df = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true" if multi_line else "false")
        .option("nullValue", None)
        .csv(path)
    )
    return df.select(F.col("_metadata.file_name").alias("export_file"), *[F.col(f"`{c}`") for c in df.columns])


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """export_file and kind ('bill' or 'usage') of every export below ``folder``, also of those without lines."""
    found = []
    for kind, pattern in (("bill", BILL_FILES), ("usage", USAGE_FILES)):
        files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
        found.append(files.select(F.col("_metadata.file_name").alias("export_file"), F.lit(kind).alias("kind")))
    return found[0].union(found[1])


def read_export_folder(spark: SparkSession, folder: str, pattern: str, required: tuple[str, ...]) -> DataFrame:
    """The exports below ``folder`` whose names match ``pattern``: export_file, line_no and the required columns, as text.

    Records may hold line breaks inside quotes (CR LF is read as LF), so a file is read by one task, in order, and
    line_no counts its records behind the header.  Each file's own header places its
    columns: files may order them differently and have further ones, up to 64 in all.  A
    file that lacks required columns fails the job with the names of all of them.
    """
    cells = [f"c{i}" for i in range(MOST_COLUMNS)]
    lines = (
        spark.read.schema(", ".join(f"{c} string" for c in cells))
        .options(header=False, multiLine=True, quote='"', escape='"', pathGlobFilter=pattern, recursiveFileLookup=True)
        .csv(folder)
        .select(F.col("_metadata.file_name").alias("export_file"), *cells)
    )

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, places, line = None, [], 0
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            starts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1)] if len(names) else []
            for start, stop in zip(starts, [*starts[1:], len(names)]):
                if names[start] != current:
                    current, line = names[start], 0
                    header = [(batch.column(i)[start].as_py() or "").strip() for i in range(1, MOST_COLUMNS + 1)]
                    if missing := [c for c in required if c not in header]:
                        raise ValueError(f"export {current} is missing required columns: {', '.join(missing)}")
                    places = [header.index(c) + 1 for c in required]
                    start += 1
                part = batch.slice(start, stop - start)
                numbers = pa.array(np.arange(line + 1, line + 1 + part.num_rows), pa.int64())
                line += part.num_rows
                yield pa.RecordBatch.from_arrays([part.column(0), numbers, *(part.column(i) for i in places)], names=[*C.EXPORT_LINEAGE, *required])

    schema = ", ".join(["export_file string", "line_no bigint", *(f"{c} string" for c in required)])
    return lines.mapInArrow(named, schema)
