"""Workbook versions: keep, per source file, only the rows of its latest export.

Workbooks are re-exported (same ``source_file``, later ``file_modified``) and
files are sometimes ingested twice.  A curated table holds, for each file, the
rows of its newest version once each.  Choosing winners is order-independent
and idempotent, so batches can be merged in any order, or again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion import config as C


def once_per_sheet_row(rows: DataFrame) -> DataFrame:
    """Each sheet row of a version once, however often it was ingested."""
    return rows.dropDuplicates(list(C.LINEAGE))


def latest_rows(rows: DataFrame) -> DataFrame:
    """Rows of each source file's latest version, each (file, version, sheet row) once."""
    file_col, version_col = C.LINEAGE[0], C.LINEAGE[1]
    latest = rows.groupBy(file_col).agg(F.max(version_col).alias(version_col))
    winners = rows.join(latest, [file_col, version_col], "left_semi")
    return once_per_sheet_row(winners)
