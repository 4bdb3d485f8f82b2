"""Cleaning of bill and usage rows, from the sheets and from their CSV exports.

Each cleaner is one projection: it never changes the row count, keeps lineage
columns as they are and is idempotent (cleaning twice equals cleaning once).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from apportion import config as C
from apportion.functions import (
    clean_text,
    composite_key,
    nan_to_null,
    parse_percent,
    strict_number,
)
from apportion.sources.tables import missing_columns, require_columns


def _with_bill_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "bill_key_provider_sku": composite_key(*C.KEY),
            "bill_key_full_grain": composite_key(*C.BILL_TEXT),
        }
    )


def _number(df: DataFrame, name: str) -> Column:
    """A numeric column with NaN as null; one held as text is read strictly."""
    text = isinstance(df.schema[name].dataType, StringType)
    return nan_to_null(strict_number(name, name) if text else F.col(name))


def _lineage(df: DataFrame) -> list[str]:
    """Those of the export lineage columns that a source has; files read by name have no line numbers."""
    return [c for c in C.EXPORT_LINEAGE if c in df.columns]


def clean_bill(bill: DataFrame) -> DataFrame:
    """Bill sheet rows: text defaulted and stripped, NaN amounts null, two composite keys."""
    df = require_columns(bill, C.BILL_REQUIRED, "bill")
    df = df.withColumns({c: clean_text(c) for c in C.BILL_TEXT})
    df = df.withColumn(C.AMOUNT, _number(df, C.AMOUNT))
    return _with_bill_keys(df)


def clean_project(usage: DataFrame) -> DataFrame:
    """Usage sheet rows: 'project' renamed to project_id, text cleaned, NaN shares null."""
    if "project_id" in usage.columns and "project" not in usage.columns:
        usage = usage.withColumnRenamed("project_id", "project")
    df = require_columns(usage, C.USAGE_REQUIRED, "project usage")
    df = df.withColumnRenamed("project", "project_id")
    df = df.withColumns({c: clean_text(c) for c in C.USAGE_TEXT})
    df = df.withColumn(C.SHARE, _number(df, C.SHARE))
    return df.withColumn("project_key_provider_sku", composite_key(*C.KEY))


def clean_both(bill: DataFrame, usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sheets cleaned; fails naming the missing columns of both at once."""
    project = "project_id" if "project_id" in usage.columns else "project"
    required = [project if c == "project" else c for c in C.USAGE_REQUIRED]
    missing = {
        "bill": missing_columns(bill.columns, C.BILL_REQUIRED),
        "project usage": missing_columns(usage.columns, required),
    }
    if any(missing.values()):
        found = "; ".join(f"{label}: {', '.join(names)}" for label, names in missing.items() if names)
        raise ValueError(f"missing required columns: {found}")
    return clean_bill(bill), clean_project(usage)


def clean_bill_export(export: DataFrame) -> DataFrame:
    """Bill CSV export (all text): cleaned like the sheet, amounts read strictly.

    Missing tokens become null; any other text that is not a number fails the job.
    """
    df = require_columns(export, C.BILL_EXPORT_REQUIRED, "bill export")
    df = df.withColumns({c: clean_text(c) for c in C.BILL_TEXT})
    df = df.withColumn(C.AMOUNT, strict_number(C.AMOUNT, C.AMOUNT))
    return _with_bill_keys(df).select(
        *_lineage(df), *C.BILL_TEXT, C.AMOUNT, "bill_key_provider_sku", "bill_key_full_grain"
    )


def clean_usage_export(export: DataFrame) -> DataFrame:
    """Usage CSV export (all text): cleaned like the sheet, percent shares read leniently."""
    df = require_columns(export, C.USAGE_EXPORT_REQUIRED, "usage export")
    df = df.withColumnRenamed("project", "project_id")
    df = df.withColumns({c: clean_text(c) for c in C.USAGE_TEXT})
    df = df.withColumn(C.SHARE, parse_percent("emissions_pct_of_total"))
    df = df.withColumn("project_key_provider_sku", composite_key(*C.KEY))
    return df.select(*_lineage(df), *C.USAGE_TEXT, C.SHARE, "project_key_provider_sku")


def percent_shares(export: DataFrame) -> DataFrame:
    """The usage export's percent text as a share fraction, one row per export row."""
    return export.select(
        *C.EXPORT_LINEAGE, parse_percent("emissions_pct_of_total").alias(C.SHARE)
    )


BILL_SHEET_COLUMNS = (*C.LINEAGE, *C.BILL_TEXT, C.AMOUNT, "bill_key_provider_sku", "bill_key_full_grain")
USAGE_SHEET_COLUMNS = (*C.LINEAGE, *C.USAGE_TEXT, C.SHARE)


def select_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.select(*[F.col(c) for c in columns])
