"""Reference SQL (DuckDB dialect) for comparing export lines with sheet rows."""

from apportion.operators.cleaning_sql import CLEAN_USAGE_EXPORT_SQL, NUMBER, SOURCES, WS, clean_column


def first_version(rows: str) -> str:
    """Rows of each workbook's earliest version, each once."""
    return f"""
  SELECT DISTINCT * FROM {rows} r
  WHERE file_modified = (SELECT min(file_modified) FROM {rows} x WHERE x.source_file = r.source_file)"""


_BILL_LINES = f"""
  SELECT export_file, line_no, {clean_column('provider')}, {clean_column('sku_description')}, {clean_column('product_category')},
         {clean_column('usage_category')},
         CASE WHEN regexp_full_match(trim(total_emissions_kgco2, '{WS}'), {NUMBER})
              THEN CAST(trim(total_emissions_kgco2, '{WS}') AS DOUBLE) END AS total_emissions_kgco2
  FROM bill_export"""


def _compared(lines: str, rows: str, text: tuple[str, ...], value: str, rounding: str, suffix: str) -> str:
    differs = " OR ".join(f"e.{c} <> s.{c}" for c in text)
    return f"""
SELECT export_file, outcome, count(*) AS lines, coalesce(sum(CAST(other AS INT)), 0) AS text_differences,
       coalesce(sum(ev), 0) AS export_total, coalesce(sum(sv), 0) AS sheet_total
FROM (
  SELECT coalesce(e.export_file, s.export_file) AS export_file, {differs} AS other, e.{value} AS ev, s.{value} AS sv,
         CASE WHEN s.sheet_row IS NULL THEN 'only_export' WHEN e.line_no IS NULL THEN 'only_sheet'
              WHEN e.{value} IS NULL AND s.{value} IS NULL THEN 'agrees'
              WHEN abs(e.{value} - s.{value}) <= {rounding} THEN 'agrees'
              WHEN e.{value} IS NULL THEN 'lost' ELSE 'differs' END AS outcome
  FROM ({lines}) e
  FULL JOIN (SELECT replace(source_file, '.xlsx', '{suffix}') AS export_file, * FROM ({first_version(rows)})
             WHERE replace(source_file, '.xlsx', '{suffix}') IN (SELECT export_file FROM ({lines}))) s
    ON e.export_file = s.export_file AND e.line_no + 1 = s.sheet_row)
GROUP BY export_file, outcome"""


EXPORT_LINE_CHECK_SQL = (
    SOURCES
    + _compared(
        _BILL_LINES,
        "bill",
        ("provider", "sku_description", "product_category", "usage_category"),
        "total_emissions_kgco2",
        "1e-6",
        "-skus.csv",
    )
    + " UNION ALL "
    + _compared(
        CLEAN_USAGE_EXPORT_SQL,
        "usage",
        ("provider", "sku_description", "project_id", "region"),
        "project_share_of_total",
        "1e-7",
        "-projects.csv",
    )
)
