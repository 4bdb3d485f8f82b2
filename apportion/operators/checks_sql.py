"""Reference SQL (DuckDB dialect) for the declared data tests."""

from apportion.operators.cleaning_sql import SOURCES, is_nan
from apportion.operators.metrics_sql import _REGIONS


def _nulls(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL{' OR ' + is_nan(c) if is_double else ''}) AS null_rows "
        f"FROM {table}"
        for c, is_double in columns
    ]
    return "\nUNION ALL\n".join(parts)


_LINEAGE = [("source_file", False), ("file_modified", False), ("sheet_row", False)]
_EXPORT = [("export_file", False), ("line_no", False)]

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    [
        _nulls(
            "bill_skus",
            _LINEAGE
            + [(c, False) for c in ("provider", "sku_description", "product_category", "usage_category")]
            + [("total_emissions_kgco2", True)],
        ),
        _nulls(
            "project_sku_usage",
            _LINEAGE
            + [(c, False) for c in ("provider", "sku_description", "project", "region")]
            + [("project_share_of_total", True)],
        ),
        _nulls(
            "bill_export",
            _EXPORT
            + [
                (c, False)
                for c in (
                    "provider",
                    "sku_description",
                    "product_category",
                    "usage_category",
                    "total_emissions_kgco2",
                )
            ],
        ),
        _nulls(
            "usage_export",
            _EXPORT
            + [
                (c, False)
                for c in ("provider", "sku_description", "project", "region", "emissions_pct_of_total")
            ],
        ),
    ]
)

CHECK_UNIQUE_SQL = SOURCES + """
SELECT bill_key_full_grain, count(*) AS occurrences
FROM bill_keyed GROUP BY bill_key_full_grain HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = SOURCES + """
SELECT allocation_method, count(*) AS rows FROM overhead
WHERE allocation_method IS NULL OR allocation_method <> 'shared_overhead'
GROUP BY allocation_method
"""

CHECK_EXPRESSION_SQL = SOURCES + """
SELECT * FROM facts WHERE allocated_emissions_kgco2 < 0
"""


def _not_null(model: str, source: str, column: str, double: bool = False) -> str:
    nan = f" OR {is_nan(column)}" if double else ""
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS test, "
        f"count(*) FILTER (WHERE {column} IS NULL{nan}) AS failures FROM {source}"
    )


def _unique(model: str, source: str, column: str) -> str:
    return (
        f"SELECT '{model}', '{column}', 'unique', (SELECT count(*) FROM (SELECT {column} FROM {source} "
        f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1))"
    )


DATA_TESTS_SQL = SOURCES + _REGIONS + "\n" + "\nUNION ALL\n".join(
    [
        _not_null("stg_bill_skus", "bill_keyed", "bill_key_full_grain"),
        _not_null("stg_bill_skus", "bill_keyed", "total_emissions_kgco2", True),
        _unique("stg_bill_skus", "bill_keyed", "bill_key_full_grain"),
        _not_null("stg_project_sku_usage", "usage", "project_id"),
        _not_null("stg_project_sku_usage", "usage", "region"),
        _not_null("stg_project_sku_usage", "usage", "project_share_of_total", True),
        _not_null("int_project_sku_weights", "weights", "provider"),
        _not_null("int_project_sku_weights", "weights", "sku_description"),
        _not_null("int_project_sku_weights", "weights", "total_project_share_for_sku", True),
        _not_null("int_bill_match_coverage", "coverage", "bill_key_full_grain"),
        _not_null("int_bill_match_coverage", "coverage", "total_emissions_kgco2", True),
        _not_null("int_bill_match_coverage", "coverage", "exact_match_available"),
        _unique("int_bill_match_coverage", "coverage", "bill_key_full_grain"),
        _not_null("int_region_input_share", "region_share", "region"),
        _not_null("int_region_input_share", "region_share", "total_input_share", True),
        _not_null("int_region_input_share", "region_share", "matched_input_share", True),
        _unique("int_region_input_share", "region_share", "region"),
        "SELECT 'fct_project_emissions_exact', 'allocated_emissions_kgco2', 'expression_is_true', "
        "count(*) FILTER (WHERE allocated_emissions_kgco2 < 0) FROM facts",
        "SELECT 'fct_unallocated_bill_overhead', 'allocation_method', 'accepted_values', "
        "count(*) FILTER (WHERE allocation_method IS NULL OR allocation_method <> 'shared_overhead') "
        "FROM overhead",
    ]
)
