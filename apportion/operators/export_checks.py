"""CSV exports compared with the workbooks they were made from, file by file and line by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apportion import config as C
from apportion.functions import sum0
from apportion.operators.versions import once_per_sheet_row

FILE, VERSION, ROW = C.LINEAGE
EXPORT, LINE = C.EXPORT_LINEAGE
# The same line of an export and its sheet may differ by rounding up to this much.
ROUNDING = {C.AMOUNT: 1e-6, C.SHARE: 1e-7}


def workbook_of(suffix: str) -> Column:
    """The name of an export's workbook."""
    return F.replace(EXPORT, F.lit(suffix), F.lit(".xlsx"))


def first_versions(rows: DataFrame) -> DataFrame:
    """Rows of each workbook's earliest version, each sheet row once."""
    earliest = rows.groupBy(FILE).agg(F.min(VERSION).alias(VERSION))
    return once_per_sheet_row(rows.join(earliest, [FILE, VERSION], "left_semi"))


def export_file_totals(export: DataFrame, sheet: DataFrame, value: str, suffix: str) -> DataFrame:
    """Per export file: lines, missing values, total and distinct keys, beside its sheet's total.

    Takes cleaned rows of one kind of export and of its sheet.  ``sheet_total`` is that of
    the workbook's earliest version, null if the workbook is not there.
    """
    keys = export.groupBy(EXPORT, *C.KEY).agg(F.count("*").alias("lines"), F.count_if(F.col(value).isNull()).alias("missing_values"), sum0(value).alias("total"))
    files = keys.groupBy(EXPORT).agg(
        F.sum("lines").alias("lines"), F.sum("missing_values").alias("missing_values"), F.sum("total").alias("total"), F.count("*").alias("distinct_keys")
    )
    totals = first_versions(sheet).groupBy(FILE).agg(sum0(value).alias("sheet_total"))
    return files.withColumn(FILE, workbook_of(suffix)).join(totals, FILE, "left").drop(FILE)


def export_line_check(export: DataFrame, sheet: DataFrame, text: tuple[str, ...], value: str, suffix: str) -> DataFrame:
    """Per export file and outcome: how its lines compare with the rows of its workbook's earliest version.

    A line belongs to the sheet row below it by one, since the header is row 1.  Outcomes
    are 'agrees' (equal but for rounding, or both missing), 'differs', 'lost' (only the
    sheet has a value), 'only_export' and 'only_sheet'.  Sheets without an export are left
    out.  Both sides are cleaned rows.
    """
    lines = export.select(EXPORT, (F.col(LINE) + 1).alias(ROW), F.struct(F.col(value).alias("v"), *text).alias("line"))
    exports = export.select(EXPORT).distinct().withColumn(FILE, workbook_of(suffix))
    rows = first_versions(sheet).join(exports, FILE).select(EXPORT, ROW, F.struct(F.col(value).alias("v"), *text).alias("row"))
    both = lines.join(rows, [EXPORT, ROW], "full_outer")
    exported, kept = F.col("line.v"), F.col("row.v")
    outcome = (
        F.when(F.col("row").isNull(), "only_export")
        .when(F.col("line").isNull(), "only_sheet")
        .when((exported.isNull() & kept.isNull()) | (F.abs(exported - kept) <= ROUNDING[value]), "agrees")
        .when(exported.isNull(), "lost")
        .otherwise("differs")
    )
    differs = F.lit(False)
    for column in text:
        differs = differs | (F.col(f"line.{column}") != F.col(f"row.{column}"))
    return both.groupBy(EXPORT, outcome.alias("outcome")).agg(
        F.count("*").alias("lines"), F.count_if(differs).alias("text_differences"), sum0(exported).alias("export_total"), sum0(kept).alias("sheet_total")
    )
