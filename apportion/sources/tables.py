"""Parquet table sources and header checks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

BILL_TABLE = "bill_skus"
USAGE_TABLE = "project_sku_usage"
BILL_EXPORT_TABLE = "bill_export"
USAGE_EXPORT_TABLE = "usage_export"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``{source_dir}/{name}.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from column names (a padded header still counts)."""
    renamed = {c: c.strip() for c in df.columns if c != c.strip()}
    return df.withColumnsRenamed(renamed) if renamed else df


def missing_columns(columns: Iterable[str], required: Iterable[str]) -> list[str]:
    """Required names absent from ``columns``, compared after trimming, case-sensitively."""
    present = {c.strip() for c in columns}
    return [r for r in required if r not in present]


def require_columns(df: DataFrame, required: Iterable[str], label: str) -> DataFrame:
    """Fail naming every missing required column at once; return the headers normalized."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValueError(f"{label} is missing required columns: {', '.join(missing)}")
    return normalize_headers(df)


def missing_column_rows(
    spark: SparkSession, tables: Mapping[str, DataFrame], required: Mapping[str, Iterable[str]]
) -> DataFrame:
    """One row per (table_name, missing_column); only schemas are inspected, no data is read."""
    rows = [
        (name, column)
        for name, df in tables.items()
        for column in missing_columns(df.columns, required[name])
    ]
    return spark.createDataFrame(rows, "table_name string, missing_column string")
