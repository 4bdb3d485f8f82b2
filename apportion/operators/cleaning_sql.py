"""Reference SQL (DuckDB dialect) for the cleaning steps, used to test the Spark jobs.

The statements read views named ``bill_skus``, ``project_sku_usage``,
``bill_export`` and ``usage_export``.  ``SOURCES`` is a WITH-clause prelude that
later statements extend: the cleaned bill and usage, the per-key weights and
the flagged bill.
"""

from apportion.functions.text import WHITESPACE_CHARS

WS = WHITESPACE_CHARS.replace("'", "''")


def clean_column(column: str, alias: str | None = None) -> str:
    return f"trim(coalesce(CAST({column} AS VARCHAR), ''), '{WS}') AS {alias or column}"


def nan_to_null(column: str) -> str:
    """NaN as NULL.  Compared as text: DuckDB folds isnan() away on Parquet views."""
    return f"CASE WHEN lower(CAST({column} AS VARCHAR)) = 'nan' THEN NULL ELSE {column} END"


def is_nan(column: str) -> str:
    return f"lower(CAST({column} AS VARCHAR)) = 'nan'"


NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

SOURCES = f"""
WITH bill AS (
  SELECT source_file, file_modified, sheet_row,
         {clean_column('provider')}, {clean_column('sku_description')},
         {clean_column('product_category')}, {clean_column('usage_category')},
         {nan_to_null('total_emissions_kgco2')} AS total_emissions_kgco2
  FROM bill_skus),
bill_keyed AS (
  SELECT *, provider || ' || ' || sku_description AS bill_key_provider_sku,
         provider || ' || ' || sku_description || ' || ' || product_category || ' || '
           || usage_category AS bill_key_full_grain
  FROM bill),
usage AS (
  SELECT source_file, file_modified, sheet_row,
         {clean_column('provider')}, {clean_column('sku_description')},
         {clean_column('project', 'project_id')}, {clean_column('region')},
         {nan_to_null('project_share_of_total')} AS project_share_of_total
  FROM project_sku_usage),
weights AS (
  SELECT provider, sku_description,
         coalesce(sum(project_share_of_total), 0) AS total_project_share_for_sku
  FROM usage GROUP BY provider, sku_description),
coverage AS (
  SELECT b.*, w.total_project_share_for_sku,
         coalesce(w.total_project_share_for_sku > 0, false) AS exact_match_available
  FROM bill_keyed b LEFT JOIN weights w
    ON b.provider = w.provider AND b.sku_description = w.sku_description),
ledger AS (
  SELECT c.source_file, c.file_modified, c.sheet_row, c.provider, c.sku_description,
         c.product_category, c.usage_category, c.total_emissions_kgco2,
         c.total_project_share_for_sku, c.exact_match_available,
         u.project_id, u.region, u.project_share_of_total,
         coalesce(c.exact_match_available AND u.project_share_of_total > 0, false)
           AS matched_project_row
  FROM coverage c LEFT JOIN usage u
    ON c.provider = u.provider AND c.sku_description = u.sku_description),
emissions AS (
  SELECT project_id, region,
         coalesce(sum(total_emissions_kgco2 * project_share_of_total
                      / total_project_share_for_sku), 0) AS exact_allocated_emissions_kgco2,
         coalesce(sum(project_share_of_total), 0) AS matched_input_share
  FROM ledger WHERE matched_project_row GROUP BY project_id, region),
facts AS (
  SELECT c.provider, c.sku_description, c.product_category, c.usage_category,
         u.project_id, u.region, u.project_share_of_total, c.total_project_share_for_sku,
         c.total_emissions_kgco2 * u.project_share_of_total / c.total_project_share_for_sku
           AS allocated_emissions_kgco2,
         'exact_provider_plus_sku' AS allocation_method
  FROM coverage c JOIN usage u
    ON c.provider = u.provider AND c.sku_description = u.sku_description
  WHERE c.exact_match_available AND u.project_share_of_total > 0),
overhead AS (
  SELECT *, 'shared_overhead' AS allocation_method FROM coverage WHERE NOT exact_match_available),
matched_keys AS (
  SELECT DISTINCT b.provider, b.sku_description FROM bill b JOIN weights w
    ON b.provider = w.provider AND b.sku_description = w.sku_description
  WHERE w.total_project_share_for_sku > 0),
project_counts AS (
  SELECT count(DISTINCT project_id) AS n,
         count(DISTINCT CASE WHEN project_share_of_total > 0 THEN project_id END) AS active
  FROM usage),
totals AS (
  SELECT coalesce(sum(total_emissions_kgco2), 0) AS billed,
         coalesce(sum(CASE WHEN NOT exact_match_available THEN total_emissions_kgco2 END), 0)
           AS overhead,
         coalesce(sum(abs(total_emissions_kgco2)), 0) AS abs_total,
         (SELECT coalesce(sum(exact_allocated_emissions_kgco2), 0) FROM emissions) AS allocated
  FROM coverage)
"""

CLEAN_BILL_SQL = SOURCES + "SELECT * FROM bill_keyed"

CLEAN_PROJECT_SQL = (
    SOURCES + "SELECT *, provider || ' || ' || sku_description AS project_key_provider_sku FROM usage"
)

_PERCENT = f"""regexp_replace(trim(coalesce(emissions_pct_of_total, ''), '{WS}'), '%+$', '')"""

PARSE_PERCENT_SQL = f"""
SELECT export_file, line_no,
       CASE WHEN regexp_full_match({_PERCENT}, {NUMBER})
            THEN CAST({_PERCENT} AS DOUBLE) / 100 END AS project_share_of_total
FROM usage_export
"""

_AMOUNT = f"trim(total_emissions_kgco2, '{WS}')"

CLEAN_BILL_EXPORT_SQL = f"""
SELECT export_file, line_no, provider, sku_description, product_category, usage_category,
       total_emissions_kgco2,
       provider || ' || ' || sku_description AS bill_key_provider_sku,
       provider || ' || ' || sku_description || ' || ' || product_category || ' || '
         || usage_category AS bill_key_full_grain
FROM (
  SELECT export_file, line_no,
         {clean_column('provider')}, {clean_column('sku_description')},
         {clean_column('product_category')}, {clean_column('usage_category')},
         CASE WHEN total_emissions_kgco2 IS NULL OR {_AMOUNT} IN ('', 'NA', 'N/A', 'nan') THEN NULL
              WHEN regexp_full_match({_AMOUNT}, {NUMBER}) THEN CAST({_AMOUNT} AS DOUBLE)
              ELSE error('not a number: ' || {_AMOUNT}) END AS total_emissions_kgco2
  FROM bill_export)
"""

CLEAN_USAGE_EXPORT_SQL = f"""
SELECT export_file, line_no, provider, sku_description, project_id, region,
       project_share_of_total, provider || ' || ' || sku_description AS project_key_provider_sku
FROM (
  SELECT export_file, line_no,
         {clean_column('provider')}, {clean_column('sku_description')},
         {clean_column('project', 'project_id')}, {clean_column('region')},
         CASE WHEN regexp_full_match({_PERCENT}, {NUMBER})
              THEN CAST({_PERCENT} AS DOUBLE) / 100 END AS project_share_of_total
  FROM usage_export)
"""
