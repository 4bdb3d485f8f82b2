"""Reference SQL (DuckDB dialect) for the portfolio, category, region, growth and ranking metrics."""

from apportion.operators.cleaning_sql import SOURCES

_PORTFOLIO = """
SELECT billed AS total_billed_emissions_kgco2,
       allocated AS exact_allocated_emissions_kgco2,
       overhead AS shared_overhead_emissions_kgco2,
       allocated / nullif(billed, 0) AS exact_allocation_share,
       overhead / nullif(billed, 0) AS shared_overhead_share
FROM totals
"""

PORTFOLIO_SUMMARY_WIDE_SQL = SOURCES + _PORTFOLIO

PORTFOLIO_SUMMARY_SQL = SOURCES + """
SELECT metric, value FROM (
  SELECT 1 AS pos, 'total_billed_emissions_kgco2' AS metric, billed AS value FROM totals
  UNION ALL SELECT 2, 'exact_allocated_emissions_kgco2', allocated FROM totals
  UNION ALL SELECT 3, 'shared_overhead_emissions_kgco2', overhead FROM totals
  UNION ALL SELECT 4, 'exact_allocation_share', allocated / nullif(billed, 0) FROM totals
  UNION ALL SELECT 5, 'shared_overhead_share', overhead / nullif(billed, 0) FROM totals
  UNION ALL SELECT 6, 'projects_total', CAST(n AS DOUBLE) FROM project_counts
  UNION ALL SELECT 7, 'projects_with_positive_share', CAST(active AS DOUBLE) FROM project_counts)
ORDER BY pos
"""


def _mix(category: str) -> str:
    return SOURCES + f"""
SELECT {category}, coalesce(sum(total_emissions_kgco2), 0) AS billed_emissions_kgco2,
       coalesce(sum(total_emissions_kgco2), 0)
         / nullif((SELECT coalesce(sum(total_emissions_kgco2), 0) FROM bill), 0) AS share_of_total
FROM bill GROUP BY {category}
"""


def _coverage(category: str) -> str:
    return SOURCES + f"""
SELECT {category}, coalesce(sum(total_emissions_kgco2), 0) AS billed_emissions_kgco2,
       coalesce(sum(CASE WHEN exact_match_available THEN total_emissions_kgco2 END), 0)
         AS exact_matched_emissions_kgco2,
       coalesce(sum(CASE WHEN exact_match_available THEN total_emissions_kgco2 END), 0)
         / nullif(coalesce(sum(total_emissions_kgco2), 0), 0) AS matched_share
FROM coverage GROUP BY {category}
"""


USAGE_MIX_SQL = _mix("usage_category")
PRODUCT_MIX_SQL = _mix("product_category")
USAGE_COVERAGE_SQL = _coverage("usage_category")
PROVIDER_COVERAGE_SQL = _coverage("provider")
PRODUCT_COVERAGE_SQL = _coverage("product_category")

_REGIONS = """,
matched_rows AS (
  SELECT u.* FROM usage u SEMI JOIN matched_keys k
    ON u.provider = k.provider AND u.sku_description = k.sku_description),
region_share AS (
  SELECT r.region, r.total_input_share, coalesce(m.matched_input_share, 0) AS matched_input_share
  FROM (SELECT region, coalesce(sum(project_share_of_total), 0) AS total_input_share
        FROM usage GROUP BY region) r
  LEFT JOIN (SELECT region, sum(project_share_of_total) AS matched_input_share
             FROM matched_rows GROUP BY region) m ON r.region = m.region),
region_kg AS (
  SELECT s.*, coalesce(k.kg, 0) AS exact_allocated_emissions_kgco2
  FROM region_share s
  LEFT JOIN (SELECT region, sum(exact_allocated_emissions_kgco2) AS kg
             FROM emissions GROUP BY region) k ON s.region = k.region),
region_intensity AS (
  SELECT *, matched_input_share / nullif(total_input_share, 0) AS exact_input_coverage,
         exact_allocated_emissions_kgco2 / nullif(matched_input_share, 0)
           AS proxy_intensity_kg_per_input_share
  FROM region_kg),
region_flagged AS (
  SELECT *, coalesce(matched_input_share >= 0.05
                     AND NOT regexp_matches(region, 'admin|vpn.internal', 'i'), false)
              AS is_material_customer_region
  FROM region_intensity)
"""

REGION_INPUT_SHARE_SQL = SOURCES + _REGIONS + "SELECT * FROM region_share"

REGION_INTENSITY_SQL = SOURCES + _REGIONS + "SELECT * FROM region_intensity"

REGION_PROXY_INDEX_SQL = SOURCES + _REGIONS + """
SELECT *,
       proxy_intensity_kg_per_input_share / nullif(
         (SELECT sum(exact_allocated_emissions_kgco2) / nullif(sum(matched_input_share), 0)
          FROM region_flagged WHERE is_material_customer_region), 0) AS proxy_index_vs_material_avg
FROM region_flagged
"""

_GROWTH = """,
growth AS (
  SELECT n, CAST(round_even(1.2 * n, 0) AS BIGINT) AS n2, active, (SELECT billed FROM totals) AS t
  FROM project_counts)
"""

GROWTH_TARGETS_SQL = SOURCES + _GROWTH + """
SELECT 'current_baseline' AS scenario, n AS projects, t AS total_emissions_kgco2,
       t / nullif(n, 0) AS intensity_kg_per_project FROM growth
UNION ALL
SELECT 'business_as_usual_plus_20pct_projects', n2, n2 * (t / nullif(n, 0)), t / nullif(n, 0) FROM growth
UNION ALL
SELECT 'flat_absolute_emissions_target', n2, t, t / nullif(n2, 0) FROM growth
"""

GROWTH_TARGETS_WIDE_SQL = SOURCES + _GROWTH + """
SELECT n AS current_projects, n2 AS next_year_projects, t AS current_total_emissions_kgco2,
       t / nullif(n, 0) AS current_intensity_kg_per_project,
       t / nullif(n2, 0) AS flat_target_intensity_kg_per_project
FROM growth
"""

REDUCTION_LEVERS_SQL = SOURCES + """
SELECT lever, baseline_emissions_kgco2, rate AS illustrative_reduction_rate,
       baseline_emissions_kgco2 * rate AS illustrative_saving_kgco2
FROM (
  SELECT 1 AS pos, 'reduce_data_transfer_out' AS lever, 0.10 AS rate,
         coalesce(sum(total_emissions_kgco2) FILTER (
           WHERE regexp_matches(sku_description, 'data transfer out', 'i')), 0)
           AS baseline_emissions_kgco2 FROM bill
  UNION ALL
  SELECT 2, 'right_size_i3_4xlarge_fleet', 0.15,
         coalesce(sum(total_emissions_kgco2) FILTER (
           WHERE regexp_matches(sku_description, 'i3\\.4xlarge', 'i')), 0) FROM bill
  UNION ALL
  SELECT 3, 'storage_lifecycle_hygiene', 0.10,
         coalesce(sum(total_emissions_kgco2) FILTER (
           WHERE regexp_matches(sku_description, 'storage|snapshot|gp3|gb-month', 'i')), 0) FROM bill)
ORDER BY pos
"""

_HOTSPOTS = """,
hotspots AS (
  SELECT project_id, region, exact_allocated_emissions_kgco2,
         CAST(row_number() OVER w AS BIGINT) AS rank,
         sum(exact_allocated_emissions_kgco2) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / nullif((SELECT sum(exact_allocated_emissions_kgco2) FROM emissions), 0) AS cumulative_share
  FROM emissions
  WINDOW w AS (ORDER BY exact_allocated_emissions_kgco2 DESC, project_id, region)),
cuts AS (
  SELECT greatest(1, CAST(round_even(n * 0.01, 0) AS BIGINT)) AS k1,
         greatest(1, CAST(round_even(n * 0.05, 0) AS BIGINT)) AS k5
  FROM project_counts),
concentration AS (
  SELECT coalesce(sum(exact_allocated_emissions_kgco2) FILTER (WHERE rank <= 10), 0)
           / nullif(sum(exact_allocated_emissions_kgco2), 0) AS top_10_project_concentration,
         coalesce(sum(exact_allocated_emissions_kgco2) FILTER (WHERE rank <= (SELECT k1 FROM cuts)), 0)
           / nullif(sum(exact_allocated_emissions_kgco2), 0) AS top_1pct_project_concentration,
         coalesce(sum(exact_allocated_emissions_kgco2) FILTER (WHERE rank <= (SELECT k5 FROM cuts)), 0)
           / nullif(sum(exact_allocated_emissions_kgco2), 0) AS top_5pct_project_concentration,
         (SELECT k1 FROM cuts) AS top_1pct_count, (SELECT k5 FROM cuts) AS top_5pct_count
  FROM hotspots)
"""

PROJECT_HOTSPOTS_SQL = SOURCES + _HOTSPOTS + "SELECT * FROM hotspots"

PROJECT_CONCENTRATION_SQL = SOURCES + _HOTSPOTS + "SELECT * FROM concentration"

CALCULATION_SUMMARY_SQL = SOURCES + _HOTSPOTS + _GROWTH + """
SELECT (SELECT count(DISTINCT project_id) FROM emissions) AS projects_with_exact_allocation,
       (SELECT coalesce(sum(project_share_of_total), 0) FROM usage
        WHERE project_id IN (SELECT project_id FROM emissions))
         AS weighted_input_share_on_exact_projects,
       c.top_10_project_concentration, c.top_1pct_project_concentration,
       c.top_5pct_project_concentration,
       g.t / nullif(g.n, 0) AS current_intensity_per_project,
       g.t / nullif(g.active, 0) AS current_active_project_intensity,
       g.t / nullif(g.n2, 0) AS flat_target_intensity_per_project,
       1 - g.n / nullif(g.n2, 0) AS required_intensity_reduction_share
FROM concentration c, growth g
"""
