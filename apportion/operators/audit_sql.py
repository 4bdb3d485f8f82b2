"""Reference SQL (DuckDB dialect) for the source audits."""

from apportion.operators.cleaning_sql import SOURCES, WS

_COLLAPSE = (
    "trim(regexp_replace({c}, '[\\x{{09}}-\\x{{0D}}\\x{{1C}}-\\x{{20}}\\x{{85}}\\x{{A0}}\\x{{1680}}"
    "\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g'), '"
    + WS
    + "') AS {c}"
)


def _collapsed(c: str) -> str:
    return _COLLAPSE.format(c=c)


AUDIT_GRAIN_SQL = SOURCES + """
SELECT count(*) AS bill_rows,
       (SELECT count(*) FROM (SELECT DISTINCT sku_description FROM bill))
         AS bill_unique_sku_descriptions,
       (SELECT count(*) FROM (SELECT DISTINCT provider, sku_description FROM bill))
         AS bill_unique_provider_sku,
       (SELECT count(*) FROM (SELECT DISTINCT provider, sku_description, product_category FROM bill))
         AS bill_unique_provider_sku_product,
       (SELECT count(*) FROM (SELECT DISTINCT provider, sku_description, product_category,
                                              usage_category FROM bill))
         AS bill_unique_full_grain
FROM bill
"""

_KEY_PROFILE = """
key_profile AS (
  SELECT provider, sku_description, count(*) AS bill_rows,
         count(DISTINCT product_category) AS product_categories,
         count(DISTINCT usage_category) AS usage_categories,
         coalesce(sum(total_emissions_kgco2), 0) AS billed_emissions_kgco2
  FROM bill GROUP BY provider, sku_description)
"""

AUDIT_KEY_MULTIPLICITY_SQL = SOURCES + "," + _KEY_PROFILE + """
SELECT count(*) FILTER (WHERE bill_rows > 1) AS duplicate_provider_sku_groups,
       count(*) FILTER (WHERE product_categories > 1) AS provider_sku_multi_product_category_groups,
       count(*) FILTER (WHERE usage_categories > 1) AS provider_sku_multi_usage_category_groups
FROM key_profile
"""

BILL_KEY_CONFLICTS_SQL = SOURCES + "," + _KEY_PROFILE + "SELECT * FROM key_profile WHERE bill_rows > 1"

AUDIT_AMOUNTS_SQL = SOURCES + """
SELECT count(*) FILTER (WHERE total_emissions_kgco2 = 0) AS bill_zero_emission_rows,
       count(*) FILTER (WHERE total_emissions_kgco2 <= 1e-6) AS bill_micro_rows_leq_1e_6,
       coalesce(sum(total_emissions_kgco2), 0) AS bill_total_kg
FROM bill
"""

AUDIT_USAGE_SQL = SOURCES + """
SELECT count(*) AS project_rows,
       count(DISTINCT project_id) AS project_unique_projects,
       count(DISTINCT CASE WHEN project_share_of_total > 0 THEN project_id END)
         AS project_active_projects_positive_share,
       count(DISTINCT region) AS project_unique_regions,
       count(*) FILTER (WHERE project_share_of_total > 0) AS project_positive_rows,
       coalesce(sum(project_share_of_total), 0) AS project_share_total
FROM usage
"""

_PROJECT_REGIONS = """
project_regions AS (
  SELECT project_id, count(DISTINCT region) AS regions, count(*) AS usage_rows,
         coalesce(sum(project_share_of_total), 0) AS total_input_share
  FROM usage GROUP BY project_id)
"""

AUDIT_REGION_STABILITY_SQL = SOURCES + "," + _PROJECT_REGIONS + """
SELECT CAST(coalesce(max(regions), 0) AS BIGINT) AS max_regions_per_project FROM project_regions
"""

PROJECTS_MULTI_REGION_SQL = SOURCES + "," + _PROJECT_REGIONS + """
SELECT * FROM project_regions WHERE regions > 1
"""

_COLLAPSED = f"""
collapsed AS (
  SELECT {_collapsed('provider')}, {_collapsed('sku_description')},
         {_collapsed('product_category')}, {_collapsed('usage_category')},
         provider AS raw_provider, sku_description AS raw_sku, product_category AS raw_product,
         usage_category AS raw_usage, total_emissions_kgco2
  FROM bill)
"""

AUDIT_NEAR_DUPLICATES_SQL = SOURCES + "," + _COLLAPSED + """
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT provider, sku_description,
                                                 product_category, usage_category FROM collapsed))
         AS whitespace_only_near_duplicate_full_grain_groups
FROM collapsed
"""

NEAR_DUPLICATE_GROUPS_SQL = SOURCES + "," + _COLLAPSED + """
SELECT provider, sku_description, product_category, usage_category,
       count(DISTINCT (raw_provider, raw_sku, raw_product, raw_usage)) AS spellings,
       count(*) AS bill_rows,
       coalesce(sum(total_emissions_kgco2), 0) AS billed_emissions_kgco2
FROM collapsed
GROUP BY provider, sku_description, product_category, usage_category
HAVING count(DISTINCT (raw_provider, raw_sku, raw_product, raw_usage)) > 1
"""

_KEY_SETS = """
bill_keys AS (SELECT DISTINCT provider, sku_description FROM bill),
usage_keys AS (SELECT DISTINCT provider, sku_description FROM usage)
"""

KEY_OVERLAP_SQL = SOURCES + "," + _KEY_SETS + """
SELECT (SELECT count(*) FROM (SELECT * FROM bill_keys INTERSECT SELECT * FROM usage_keys))
         AS exact_overlap_provider_sku,
       (SELECT count(*) FROM (SELECT * FROM bill_keys EXCEPT SELECT * FROM usage_keys))
         AS bill_only_provider_sku,
       (SELECT count(*) FROM (SELECT * FROM usage_keys EXCEPT SELECT * FROM bill_keys))
         AS project_only_provider_sku
"""

ORPHAN_SHARE_SQL = SOURCES + "," + _KEY_SETS + """
SELECT coalesce(sum(u.project_share_of_total), 0) AS project_only_share_total
FROM usage u ANTI JOIN bill_keys b
  ON u.provider = b.provider AND u.sku_description = b.sku_description
"""

ORPHAN_KEYS_SQL = SOURCES + "," + _KEY_SETS + """
SELECT u.provider, u.sku_description, count(*) AS usage_rows,
       coalesce(sum(u.project_share_of_total), 0) AS total_project_share_for_sku
FROM usage u ANTI JOIN bill_keys b
  ON u.provider = b.provider AND u.sku_description = b.sku_description
GROUP BY u.provider, u.sku_description
"""


SOURCE_AUDIT_SQL = SOURCES + "," + _KEY_PROFILE + "," + _PROJECT_REGIONS + "," + _COLLAPSED + "," + _KEY_SETS + """,
grain AS (
  SELECT count(*) AS bill_rows,
         (SELECT count(*) FROM (SELECT DISTINCT sku_description FROM bill))
           AS bill_unique_sku_descriptions,
         (SELECT count(*) FROM (SELECT DISTINCT provider, sku_description FROM bill))
           AS bill_unique_provider_sku,
         (SELECT count(*) FROM (SELECT DISTINCT provider, sku_description, product_category
                                FROM bill)) AS bill_unique_provider_sku_product,
         (SELECT count(*) FROM (SELECT DISTINCT provider, sku_description, product_category,
                                                usage_category FROM bill)) AS bill_unique_full_grain,
         count(*) FILTER (WHERE total_emissions_kgco2 = 0) AS bill_zero_emission_rows,
         count(*) FILTER (WHERE total_emissions_kgco2 <= 1e-6) AS bill_micro_rows_leq_1e_6,
         coalesce(sum(total_emissions_kgco2), 0) AS bill_total_kg
  FROM bill),
multiplicity AS (
  SELECT count(*) FILTER (WHERE bill_rows > 1) AS duplicate_provider_sku_groups,
         count(*) FILTER (WHERE product_categories > 1)
           AS provider_sku_multi_product_category_groups,
         count(*) FILTER (WHERE usage_categories > 1) AS provider_sku_multi_usage_category_groups
  FROM key_profile),
usage_profile AS (
  SELECT count(*) AS project_rows,
         count(DISTINCT project_id) AS project_unique_projects,
         count(DISTINCT CASE WHEN project_share_of_total > 0 THEN project_id END)
           AS project_active_projects_positive_share,
         count(DISTINCT region) AS project_unique_regions,
         count(*) FILTER (WHERE project_share_of_total > 0) AS project_positive_rows,
         coalesce(sum(project_share_of_total), 0) AS project_share_total
  FROM usage)
SELECT g.bill_rows, g.bill_unique_sku_descriptions, g.bill_unique_provider_sku,
       g.bill_unique_provider_sku_product, g.bill_unique_full_grain,
       m.duplicate_provider_sku_groups, m.provider_sku_multi_product_category_groups,
       m.provider_sku_multi_usage_category_groups,
       g.bill_zero_emission_rows, g.bill_micro_rows_leq_1e_6, g.bill_total_kg,
       p.project_rows, p.project_unique_projects, p.project_active_projects_positive_share,
       p.project_unique_regions, p.project_positive_rows, p.project_share_total,
       (SELECT CAST(coalesce(max(regions), 0) AS BIGINT) FROM project_regions)
         AS max_regions_per_project,
       (SELECT count(*) FROM (SELECT * FROM bill_keys INTERSECT SELECT * FROM usage_keys))
         AS exact_overlap_provider_sku,
       (SELECT count(*) FROM (SELECT * FROM bill_keys EXCEPT SELECT * FROM usage_keys))
         AS bill_only_provider_sku,
       (SELECT count(*) FROM (SELECT * FROM usage_keys EXCEPT SELECT * FROM bill_keys))
         AS project_only_provider_sku,
       (SELECT coalesce(sum(u.project_share_of_total), 0) FROM usage u ANTI JOIN bill_keys b
          ON u.provider = b.provider AND u.sku_description = b.sku_description)
         AS project_only_share_total,
       (SELECT count(*) FROM collapsed) - (SELECT count(*) FROM (SELECT DISTINCT provider,
          sku_description, product_category, usage_category FROM collapsed))
         AS whitespace_only_near_duplicate_full_grain_groups
FROM grain g, multiplicity m, usage_profile p
"""
