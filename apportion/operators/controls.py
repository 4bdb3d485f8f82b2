"""Control totals: sheet totals, export-versus-sheet deltas and per-file totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion import config as C
from apportion.functions import nan_to_null, parse_percent, strict_number, sum0
from apportion.operators.metrics import row_scalar
from apportion.sources.tables import normalize_headers


def sheet_totals(bill: DataFrame, usage: DataFrame) -> DataFrame:
    """Every sheet row counts, repeats included; null and NaN add 0."""
    share = row_scalar(normalize_headers(usage).agg(sum0(nan_to_null(C.SHARE)).alias("s")))
    return normalize_headers(bill).agg(
        sum0(nan_to_null(C.AMOUNT)).alias("workbook_bill_total_kg")
    ).withColumn("workbook_project_share_total", share["s"])


def source_notes(bill: DataFrame, usage: DataFrame) -> DataFrame:
    return sheet_totals(bill, usage)


def export_totals(bill_export: DataFrame, usage_export: DataFrame) -> DataFrame:
    """Export totals: amounts read strictly (missing tokens add 0), percents leniently."""
    share = row_scalar(
        normalize_headers(usage_export).agg(sum0(parse_percent("emissions_pct_of_total")).alias("s"))
    )
    return normalize_headers(bill_export).agg(
        sum0(strict_number(C.AMOUNT, C.AMOUNT)).alias("bill_csv_total_kg")
    ).withColumn("project_csv_share_total", share["s"])


def export_cross_check(
    bill: DataFrame, usage: DataFrame, bill_export: DataFrame, usage_export: DataFrame
) -> DataFrame:
    """Export totals and signed deltas (export minus sheet); a difference never fails."""
    sheet = row_scalar(sheet_totals(bill, usage))
    exp = export_totals(bill_export, usage_export)
    return exp.select(
        "bill_csv_total_kg",
        (F.col("bill_csv_total_kg") - sheet["workbook_bill_total_kg"]).alias("bill_csv_delta_vs_workbook_kg"),
        "project_csv_share_total",
        (F.col("project_csv_share_total") - sheet["workbook_project_share_total"]).alias(
            "project_csv_delta_vs_workbook_share"
        ),
    )


def load_totals(
    bill: DataFrame, usage: DataFrame, bill_export: DataFrame | None, usage_export: DataFrame | None
) -> DataFrame:
    """Sheet totals, export totals and their deltas as one row; null for an export that is not there."""
    none = F.lit(None).cast("double")
    kg, share = none, none
    if bill_export is not None:
        total = normalize_headers(bill_export).agg(sum0(strict_number(C.AMOUNT, C.AMOUNT)).alias("s"))
        kg = row_scalar(total)["s"]
    if usage_export is not None:
        total = normalize_headers(usage_export).agg(sum0(parse_percent("emissions_pct_of_total")).alias("s"))
        share = row_scalar(total)["s"]
    return sheet_totals(bill, usage).select(
        "workbook_bill_total_kg",
        "workbook_project_share_total",
        kg.alias("bill_csv_total_kg"),
        (kg - F.col("workbook_bill_total_kg")).alias("bill_csv_delta_vs_workbook_kg"),
        share.alias("project_csv_share_total"),
        (share - F.col("workbook_project_share_total")).alias("project_csv_delta_vs_workbook_share"),
    )


def file_control_totals(bill: DataFrame, usage: DataFrame) -> DataFrame:
    """Rows and totals per workbook version (source_file, file_modified) in either table."""
    b = normalize_headers(bill).groupBy(*C.LINEAGE[:2]).agg(
        F.count(F.lit(1)).alias("bill_rows"), sum0(nan_to_null(C.AMOUNT)).alias("bill_total_kg")
    )
    u = normalize_headers(usage).groupBy(*C.LINEAGE[:2]).agg(
        F.count(F.lit(1)).alias("usage_rows"), sum0(nan_to_null(C.SHARE)).alias("usage_share_total")
    )
    both = b.join(u, list(C.LINEAGE[:2]), "full_outer")
    return both.select(
        *C.LINEAGE[:2],
        F.coalesce("bill_rows", F.lit(0)).cast("long").alias("bill_rows"),
        F.coalesce("bill_total_kg", F.lit(0.0)).alias("bill_total_kg"),
        F.coalesce("usage_rows", F.lit(0)).cast("long").alias("usage_rows"),
        F.coalesce("usage_share_total", F.lit(0.0)).alias("usage_share_total"),
    )
