"""Reference SQL (DuckDB dialect) for the report tables."""

from apportion.operators.cleaning_sql import SOURCES
from apportion.operators.metrics_sql import _GROWTH, _REGIONS

_SHORT = """CASE WHEN suffix({r}, '.gridhost.example') THEN left({r}, length({r}) - 17)
                 ELSE split_part({r}, '.', 1) END"""

REPORT_FOOTPRINT_SQL = SOURCES + """
SELECT 'usage_category' AS dimension, usage_category AS category,
       100 * coalesce(sum(total_emissions_kgco2), 0)
         / nullif((SELECT coalesce(sum(total_emissions_kgco2), 0) FROM bill), 0) AS percent_of_total
FROM bill GROUP BY usage_category
UNION ALL
SELECT 'product_category', product_category,
       100 * coalesce(sum(total_emissions_kgco2), 0)
         / nullif((SELECT coalesce(sum(total_emissions_kgco2), 0) FROM bill), 0)
FROM bill GROUP BY product_category
"""

REPORT_FUNNEL_SQL = SOURCES + """
SELECT CAST(1 AS BIGINT) AS step, 'all_projects' AS stage, n AS projects FROM project_counts
UNION ALL SELECT 2, 'positive_share', active FROM project_counts
UNION ALL SELECT 3, 'exact_allocation', (SELECT count(DISTINCT project_id) FROM emissions)
"""

REPORT_TOP_PROJECTS_SQL = SOURCES + f"""
SELECT rank, project_id || ' (' || {_SHORT.format(r='region')} || ')' AS label,
       exact_allocated_emissions_kgco2 / 1000 AS tonnes
FROM (SELECT *, CAST(row_number() OVER (ORDER BY exact_allocated_emissions_kgco2 DESC, project_id,
                                        region) AS BIGINT) AS rank FROM emissions)
WHERE rank <= 10 ORDER BY rank
"""

REPORT_REGION_BANDS_SQL = SOURCES + _REGIONS + f""",
indexed AS (
  SELECT *, proxy_intensity_kg_per_input_share / nullif(
           (SELECT sum(exact_allocated_emissions_kgco2) / nullif(sum(matched_input_share), 0)
            FROM region_flagged WHERE is_material_customer_region), 0) AS proxy_index_vs_material_avg
  FROM region_flagged)
SELECT region, {_SHORT.format(r='region')} AS short_region, proxy_index_vs_material_avg,
       CASE WHEN proxy_index_vs_material_avg > 1.5 THEN 'high'
            WHEN proxy_index_vs_material_avg >= 1.0 THEN 'elevated' ELSE 'low' END AS band
FROM indexed
WHERE is_material_customer_region AND isfinite(proxy_index_vs_material_avg)
ORDER BY proxy_index_vs_material_avg DESC
"""

REPORT_SCENARIOS_SQL = SOURCES + _GROWTH + """
SELECT CAST(1 AS BIGINT) AS step, 'current_baseline' AS scenario, t / 1000 AS tonnes FROM growth
UNION ALL SELECT 2, 'business_as_usual_plus_20pct_projects', n2 * (t / nullif(n, 0)) / 1000 FROM growth
UNION ALL SELECT 3, 'flat_absolute_emissions_target', t / 1000 FROM growth
UNION ALL SELECT 4, 'stretch_minus_10pct_absolute', 0.9 * t / 1000 FROM growth
"""
