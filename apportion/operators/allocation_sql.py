"""Reference SQL (DuckDB dialect) for the allocation queries, stated from their definitions.

These build the full bill-times-usage ledger, as the definitions read, and so
serve as an independent check of the pre-aggregated Spark plans.
"""

from apportion.operators.cleaning_sql import SOURCES

SKU_WEIGHTS_SQL = SOURCES + "SELECT * FROM weights"

BILL_MATCH_COVERAGE_SQL = SOURCES + "SELECT * FROM coverage"

ALLOCATION_LEDGER_SQL = SOURCES + """
SELECT *,
       CASE WHEN matched_project_row
            THEN total_emissions_kgco2 * project_share_of_total / total_project_share_for_sku
            ELSE 0.0 END AS allocated_emissions_kgco2,
       CASE WHEN matched_project_row THEN 'exact_provider_plus_sku' ELSE 'shared_overhead' END
         AS allocation_method
FROM ledger
"""

ALLOCATION_FACTS_SQL = SOURCES + "SELECT * FROM facts"

UNALLOCATED_OVERHEAD_SQL = SOURCES + "SELECT * FROM overhead"

MATCHED_USAGE_SQL = SOURCES + """
SELECT u.*, u.provider || ' || ' || u.sku_description AS project_key_provider_sku
FROM usage u SEMI JOIN matched_keys k
  ON u.provider = k.provider AND u.sku_description = k.sku_description
"""

PROJECT_EMISSIONS_SQL = SOURCES + "SELECT * FROM emissions"

PROJECT_MATCH_FLAG_SQL = SOURCES + """
SELECT u.project_id, coalesce(sum(u.project_share_of_total), 0) AS total_input_share,
       bool_or(e.project_id IS NOT NULL) AS has_exact_allocation, min(u.region) AS region
FROM usage u
LEFT JOIN (SELECT DISTINCT project_id FROM emissions) e ON u.project_id = e.project_id
GROUP BY u.project_id
"""

RECONCILIATION_SQL = SOURCES + """
SELECT billed AS billed_total_kg, allocated AS allocated_total_kg, overhead AS overhead_total_kg,
       allocated + overhead - billed AS residual_kg,
       1e-9 * greatest(1.0, abs_total) AS tolerance_kg,
       abs(allocated + overhead - billed) <= 1e-9 * greatest(1.0, abs_total) AS reconciled
FROM totals
"""

TOP_PROJECT_EMISSIONS_SQL = SOURCES + """
SELECT CAST(row_number() OVER (ORDER BY exact_allocated_emissions_kgco2 DESC, project_id, region)
            AS BIGINT) AS rank,
       project_id, region, exact_allocated_emissions_kgco2
FROM emissions
ORDER BY exact_allocated_emissions_kgco2 DESC, project_id, region
LIMIT 10
"""

PROJECT_CATEGORY_EMISSIONS_SQL = SOURCES + """
SELECT project_id, region, usage_category,
       coalesce(sum(allocated_emissions_kgco2), 0) AS exact_allocated_emissions_kgco2,
       count(*) AS fact_rows
FROM facts GROUP BY project_id, region, usage_category
"""
