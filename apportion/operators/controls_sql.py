"""Reference SQL (DuckDB dialect) for the control totals."""

from apportion.operators.cleaning_sql import NUMBER, WS, nan_to_null

_SHEETS = f"""
WITH sheet AS (
  SELECT (SELECT coalesce(sum({nan_to_null('total_emissions_kgco2')}), 0) FROM bill_skus)
           AS workbook_bill_total_kg,
         (SELECT coalesce(sum({nan_to_null('project_share_of_total')}), 0) FROM project_sku_usage)
           AS workbook_project_share_total)
"""

_AMOUNT = f"trim(total_emissions_kgco2, '{WS}')"
_PERCENT = f"regexp_replace(trim(coalesce(emissions_pct_of_total, ''), '{WS}'), '%+$', '')"

_EXPORTS = f""",
export AS (
  SELECT (SELECT coalesce(sum(CASE WHEN total_emissions_kgco2 IS NULL
                                        OR {_AMOUNT} IN ('', 'NA', 'N/A', 'nan') THEN NULL
                                   WHEN regexp_full_match({_AMOUNT}, {NUMBER})
                                     THEN CAST({_AMOUNT} AS DOUBLE)
                                   ELSE error('not a number') END), 0) FROM bill_export)
           AS bill_csv_total_kg,
         (SELECT coalesce(sum(CASE WHEN regexp_full_match({_PERCENT}, {NUMBER})
                                   THEN CAST({_PERCENT} AS DOUBLE) / 100 END), 0) FROM usage_export)
           AS project_csv_share_total)
"""

SOURCE_NOTES_SQL = _SHEETS + "SELECT * FROM sheet"

EXPORT_CROSS_CHECK_SQL = _SHEETS + _EXPORTS + """
SELECT e.bill_csv_total_kg, e.bill_csv_total_kg - s.workbook_bill_total_kg AS bill_csv_delta_vs_workbook_kg,
       e.project_csv_share_total,
       e.project_csv_share_total - s.workbook_project_share_total AS project_csv_delta_vs_workbook_share
FROM sheet s, export e
"""

LOAD_SOURCES_SQL = _SHEETS + _EXPORTS + """
SELECT s.workbook_bill_total_kg, s.workbook_project_share_total,
       e.bill_csv_total_kg, e.bill_csv_total_kg - s.workbook_bill_total_kg AS bill_csv_delta_vs_workbook_kg,
       e.project_csv_share_total,
       e.project_csv_share_total - s.workbook_project_share_total AS project_csv_delta_vs_workbook_share
FROM sheet s, export e
"""

FILE_CONTROL_TOTALS_SQL = f"""
WITH b AS (
  SELECT source_file, file_modified, count(*) AS bill_rows,
         coalesce(sum({nan_to_null('total_emissions_kgco2')}), 0) AS bill_total_kg
  FROM bill_skus GROUP BY source_file, file_modified),
u AS (
  SELECT source_file, file_modified, count(*) AS usage_rows,
         coalesce(sum({nan_to_null('project_share_of_total')}), 0) AS usage_share_total
  FROM project_sku_usage GROUP BY source_file, file_modified)
SELECT coalesce(b.source_file, u.source_file) AS source_file,
       coalesce(b.file_modified, u.file_modified) AS file_modified,
       coalesce(b.bill_rows, 0) AS bill_rows, coalesce(b.bill_total_kg, 0) AS bill_total_kg,
       coalesce(u.usage_rows, 0) AS usage_rows, coalesce(u.usage_share_total, 0) AS usage_share_total
FROM b FULL OUTER JOIN u ON b.source_file = u.source_file AND b.file_modified = u.file_modified
"""

_REQUIRED = {
    "bill_skus": ("provider", "sku_description", "product_category", "usage_category", "total_emissions_kgco2"),
    "project_sku_usage": ("provider", "sku_description", "project", "region", "project_share_of_total"),
    "bill_export": ("provider", "sku_description", "product_category", "usage_category", "total_emissions_kgco2"),
    "usage_export": ("provider", "sku_description", "project", "region", "emissions_pct_of_total"),
}

CHECK_REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, r.c AS missing_column
FROM (VALUES {", ".join(f"('{c}')" for c in cols)}) r(c)
WHERE r.c NOT IN (SELECT trim(column_name) FROM information_schema.columns WHERE table_name = '{table}')"""
    for table, cols in _REQUIRED.items()
)
