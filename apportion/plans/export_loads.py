"""Loading a folder of CSV exports, and comparing them with the workbooks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion import config as C
from apportion.functions import parse_decimal, strip_unicode
from apportion.operators import cleaning, export_checks
from apportion.sources.exports import BILL_FILES, USAGE_FILES, export_files, read_export_folder
from apportion.sources.tables import BILL_EXPORT_TABLE, BILL_TABLE, USAGE_EXPORT_TABLE, USAGE_TABLE, read_table

BILL_SUFFIX, USAGE_SUFFIX = BILL_FILES[1:], USAGE_FILES[1:]


@dataclass(frozen=True)
class CsvExports:
    """Cleaned rows of both kinds of export, and one row of totals per file."""

    bill: DataFrame
    usage: DataFrame
    totals: DataFrame


def load_csv_exports(spark: SparkSession, folder: str, bill: DataFrame, usage: DataFrame) -> CsvExports:
    """Read the bill and usage exports below ``folder`` and set each file's total beside its workbook's.

    Either kind may be absent.  Missing required columns and amounts that are no numbers
    fail the job; a total that differs from its sheet does not.  ``bill`` and ``usage`` are
    raw sheet rows.
    """
    bill_lines = cleaning.clean_bill_export(read_export_folder(spark, folder, BILL_FILES, C.BILL_EXPORT_REQUIRED))
    usage_lines = cleaning.clean_usage_export(read_export_folder(spark, folder, USAGE_FILES, C.USAGE_EXPORT_REQUIRED))
    totals = export_checks.export_file_totals(bill_lines, cleaning.clean_bill(bill), C.AMOUNT, BILL_SUFFIX).union(
        export_checks.export_file_totals(usage_lines, cleaning.clean_project(usage), C.SHARE, USAGE_SUFFIX)
    )
    none = {"lines": 0, "missing_values": 0, "total": 0.0, "distinct_keys": 0}
    files = export_files(spark, folder).join(totals, "export_file", "left").na.fill(none)
    return CsvExports(bill_lines, usage_lines, files.select("export_file", "kind", *none, "sheet_total"))


def export_line_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the lines of every export compare with its workbook; amounts that are no numbers count as missing."""
    bill_export = read_table(spark, source_dir, BILL_EXPORT_TABLE)
    readable = bill_export.withColumn(C.AMOUNT, parse_decimal(strip_unicode(F.col(C.AMOUNT))).cast("string"))
    bill = export_checks.export_line_check(
        cleaning.clean_bill_export(readable), cleaning.clean_bill(read_table(spark, source_dir, BILL_TABLE)), C.BILL_TEXT, C.AMOUNT, BILL_SUFFIX
    )
    usage = export_checks.export_line_check(
        cleaning.clean_usage_export(read_table(spark, source_dir, USAGE_EXPORT_TABLE)),
        cleaning.clean_project(read_table(spark, source_dir, USAGE_TABLE)),
        C.USAGE_TEXT,
        C.SHARE,
        USAGE_SUFFIX,
    )
    return bill.union(usage)
