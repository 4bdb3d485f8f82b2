"""Reference SQL (DuckDB dialect) for de-duplicated and latest-version sheet rows."""

from apportion.functions import WHITESPACE_CLASS
from apportion.operators.cleaning_sql import SOURCES

_BILL_COLUMNS = (
    "source_file, file_modified, sheet_row, provider, sku_description, product_category, usage_category, "
    "total_emissions_kgco2, bill_key_provider_sku, bill_key_full_grain"
)
_USAGE_COLUMNS = (
    "source_file, file_modified, sheet_row, provider, sku_description, project_id, region, project_share_of_total"
)

INGESTED_BILL_SQL = SOURCES + f"SELECT DISTINCT {_BILL_COLUMNS} FROM bill_keyed"

INGESTED_USAGE_SQL = SOURCES + f"SELECT DISTINCT {_USAGE_COLUMNS} FROM usage"

_LATEST = """
WHERE file_modified = (SELECT max(file_modified) FROM {t} x WHERE x.source_file = {t}.source_file)
"""

LATEST_BILL_SQL = SOURCES + f"SELECT DISTINCT {_BILL_COLUMNS} FROM bill_keyed" + _LATEST.format(t="bill_keyed")

LATEST_USAGE_SQL = SOURCES + f"SELECT DISTINCT {_USAGE_COLUMNS} FROM usage" + _LATEST.format(t="usage")

PROJECT_EMISSIONS_LATEST_SQL = SOURCES + f""",
latest_bill AS (SELECT DISTINCT {_BILL_COLUMNS} FROM bill_keyed {_LATEST.format(t="bill_keyed")}),
latest_usage AS (SELECT DISTINCT {_USAGE_COLUMNS} FROM usage {_LATEST.format(t="usage")}),
latest_weights AS (
  SELECT provider, sku_description, coalesce(sum(project_share_of_total), 0) AS w
  FROM latest_usage GROUP BY provider, sku_description),
latest_pairs AS (
  SELECT u.project_id, u.region, b.total_emissions_kgco2 * u.project_share_of_total / w.w AS kg,
         u.project_share_of_total AS share
  FROM latest_bill b
  JOIN latest_weights w ON b.provider = w.provider AND b.sku_description = w.sku_description
  JOIN latest_usage u ON b.provider = u.provider AND b.sku_description = u.sku_description
  WHERE w.w > 0 AND u.project_share_of_total > 0)
SELECT project_id, region, coalesce(sum(kg), 0) AS exact_allocated_emissions_kgco2,
       coalesce(sum(share), 0) AS matched_input_share
FROM latest_pairs GROUP BY project_id, region
"""

_ONCE = """
once_bill AS (SELECT DISTINCT * FROM bill), once_usage AS (SELECT DISTINCT * FROM usage),
exports AS (SELECT source_file, file_modified FROM bill UNION SELECT source_file, file_modified FROM usage)"""

PORTFOLIO_HISTORY_SQL = SOURCES + f""", {_ONCE},
months AS (SELECT DISTINCT CAST(date_trunc('month', file_modified) AS DATE) AS month FROM exports),
known_bill AS (
  SELECT m.month, b.* FROM months m JOIN once_bill b
    ON b.file_modified = (SELECT max(x.file_modified) FROM bill x
                          WHERE x.source_file = b.source_file AND x.file_modified < m.month + INTERVAL 1 MONTH)),
known_usage AS (
  SELECT m.month, u.* FROM months m JOIN once_usage u
    ON u.file_modified = (SELECT max(x.file_modified) FROM usage x
                          WHERE x.source_file = u.source_file AND x.file_modified < m.month + INTERVAL 1 MONTH)),
known_weights AS (
  SELECT month, provider, sku_description, sum(project_share_of_total) AS w FROM known_usage GROUP BY ALL),
known_totals AS (
  SELECT b.month, sum(total_emissions_kgco2) AS billed,
         sum(CASE WHEN w > 0 THEN total_emissions_kgco2 END) AS allocated
  FROM known_bill b LEFT JOIN known_weights w USING (month, provider, sku_description) GROUP BY b.month)
SELECT m.month,
       (SELECT count(DISTINCT source_file) FROM exports e WHERE e.file_modified < m.month + INTERVAL 1 MONTH) AS workbooks,
       coalesce(billed, 0) AS total_billed_emissions_kgco2,
       coalesce(allocated, 0) AS exact_allocated_emissions_kgco2,
       coalesce(billed, 0) - coalesce(allocated, 0) AS shared_overhead_emissions_kgco2,
       coalesce(allocated, 0) / nullif(billed, 0) AS exact_allocation_share
FROM months m LEFT JOIN known_totals t ON m.month = t.month
"""

ALLOCATION_BY_VERSION_SQL = SOURCES + f""", {_ONCE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY file_modified) AS version FROM exports),
version_weights AS (
  SELECT source_file, file_modified, provider, sku_description, sum(project_share_of_total) AS w
  FROM once_usage GROUP BY ALL),
version_emissions AS (
  SELECT b.source_file, b.file_modified, u.project_id, u.region,
         coalesce(sum(b.total_emissions_kgco2 * u.project_share_of_total / w.w), 0) AS kg
  FROM once_bill b
  JOIN version_weights w USING (source_file, file_modified, provider, sku_description)
  JOIN once_usage u USING (source_file, file_modified, provider, sku_description)
  WHERE w.w > 0 AND u.project_share_of_total > 0 GROUP BY ALL),
listed AS (
  SELECT n.source_file, n.file_modified, n.version, e.project_id, e.region
  FROM numbered n JOIN version_emissions e ON n.source_file = e.source_file
  JOIN numbered o ON o.source_file = e.source_file AND o.file_modified = e.file_modified
  WHERE o.version IN (1, n.version) GROUP BY ALL)
SELECT l.source_file, l.file_modified, l.version, l.project_id, l.region,
       coalesce(e.kg, 0) AS exact_allocated_emissions_kgco2, coalesce(f.kg, 0) AS first_version_emissions_kgco2
FROM listed l
LEFT JOIN version_emissions e USING (source_file, file_modified, project_id, region)
LEFT JOIN numbered o ON o.source_file = l.source_file AND o.version = 1
LEFT JOIN version_emissions f ON f.source_file = l.source_file AND f.file_modified = o.file_modified
  AND f.project_id = l.project_id AND f.region = l.region
"""


def _restated(sheet: str, rows: str, text: str, value: str, shown: str) -> str:
    """Lists of a group's values before and after, compared as wholes."""
    return f"""
SELECT '{sheet}' AS sheet, source_file, file_modified, provider, sku_description, {shown},
       CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(len(before), 0) AS lines_before, coalesce(len(after), 0) AS lines_after,
       coalesce(list_sum(before), 0) AS value_before, coalesce(list_sum(after), 0) AS value_after
FROM (
  SELECT source_file, file_modified, {text},
         list_sort(list(v) FILTER (side = 'before')) AS before, list_sort(list(v) FILTER (side = 'after')) AS after
  FROM (
    SELECT source_file, {text}, {value} AS v, unnest([file_modified, (
             SELECT min(file_modified) FROM {rows} x
             WHERE x.source_file = r.source_file AND x.file_modified > r.file_modified)]) AS file_modified,
           unnest(['after', 'before']) AS side
    FROM {rows} r) sides
  WHERE file_modified > (SELECT min(file_modified) FROM {rows} x WHERE x.source_file = sides.source_file)
  GROUP BY ALL)
WHERE before IS DISTINCT FROM after"""


RESTATED_LINES_SQL = (
    SOURCES
    + f", {_ONCE}"
    + _restated(
        "SKUs",
        "once_bill",
        "provider, sku_description, product_category, usage_category",
        "total_emissions_kgco2",
        "product_category, usage_category, NULL AS project_id, NULL AS region",
    )
    + " UNION ALL "
    + _restated(
        "Projects",
        "once_usage",
        "provider, sku_description, project_id, region",
        "project_share_of_total",
        "NULL AS product_category, NULL AS usage_category, project_id, region",
    )
)


def _compared(column: str) -> str:
    return f"trim(regexp_replace(lower(replace({column}, chr(8203), '')), '{WHITESPACE_CLASS}+', ' ', 'g'))"


KEY_REPAIR_CANDIDATES_SQL = SOURCES + f""",
billed AS (
  SELECT provider, sku_description, count(*) AS bill_rows, coalesce(sum(total_emissions_kgco2), 0) AS kg
  FROM coverage WHERE NOT exact_match_available GROUP BY provider, sku_description)
SELECT b.provider AS bill_provider, b.sku_description AS bill_sku_description,
       w.provider AS usage_provider, w.sku_description AS usage_sku_description,
       bill_rows, kg AS billed_emissions_kgco2, total_project_share_for_sku AS usage_weight
FROM billed b JOIN weights w
  ON {_compared("b.provider")} = {_compared("w.provider")}
 AND {_compared("b.sku_description")} = {_compared("w.sku_description")}
WHERE total_project_share_for_sku > 0
"""

PROJECT_LEVER_SAVINGS_SQL = SOURCES + """,
levers AS (
  SELECT * FROM (VALUES ('reduce_data_transfer_out', 'data transfer out', 0.1),
                        ('right_size_i3_4xlarge_fleet', 'i3\\.4xlarge', 0.15),
                        ('storage_lifecycle_hygiene', 'storage|snapshot|gp3|gb-month', 0.1)) t(lever, pattern, rate))
SELECT lever, project_id, region, coalesce(sum(kg), 0) AS baseline_emissions_kgco2,
       coalesce(sum(kg), 0) * any_value(rate) AS illustrative_saving_kgco2
FROM (SELECT *, total_emissions_kgco2 * project_share_of_total / total_project_share_for_sku AS kg FROM ledger) JOIN levers ON regexp_matches(sku_description, pattern, 'i')
WHERE matched_project_row GROUP BY lever, project_id, region
"""
