"""Every job with reference SQL gives the same rows as DuckDB running that SQL on the same tables."""

from __future__ import annotations

import pytest

from apportion import jobs
from apportion.operators import (
    allocation_sql,
    audit_sql,
    checks_sql,
    cleaning_sql,
    controls_sql,
    export_checks_sql,
    metrics_sql,
    reports_sql,
    versions_sql,
)
from apportion.plans import export_loads, runs
from apportion.streaming import ingest, totals
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = {
    "clean_bill": (jobs.clean_bill, cleaning_sql.CLEAN_BILL_SQL, {}),
    "clean_project": (jobs.clean_project, cleaning_sql.CLEAN_PROJECT_SQL, {}),
    "parse_percent": (jobs.parse_percent, cleaning_sql.PARSE_PERCENT_SQL, {}),
    "clean_usage_export": (jobs.clean_usage_export, cleaning_sql.CLEAN_USAGE_EXPORT_SQL, {}),
    "clean_bill_export": (jobs.clean_bill_export, cleaning_sql.CLEAN_BILL_EXPORT_SQL, {}),
    "sku_weights": (jobs.sku_weights, allocation_sql.SKU_WEIGHTS_SQL, {}),
    "bill_match_coverage": (jobs.bill_match_coverage, allocation_sql.BILL_MATCH_COVERAGE_SQL, {}),
    "allocation_ledger": (jobs.allocation_ledger, allocation_sql.ALLOCATION_LEDGER_SQL, {}),
    "allocation_facts": (jobs.allocation_facts, allocation_sql.ALLOCATION_FACTS_SQL, {}),
    "unallocated_overhead": (jobs.unallocated_overhead, allocation_sql.UNALLOCATED_OVERHEAD_SQL, {}),
    "matched_usage": (jobs.matched_usage, allocation_sql.MATCHED_USAGE_SQL, {}),
    "project_emissions": (jobs.project_emissions, allocation_sql.PROJECT_EMISSIONS_SQL, {}),
    "project_match_flag": (jobs.project_match_flag, allocation_sql.PROJECT_MATCH_FLAG_SQL, {}),
    "reconciliation": (jobs.reconciliation, allocation_sql.RECONCILIATION_SQL, {"ignore": ["residual_kg"]}),
    "top_project_emissions": (jobs.top_project_emissions, allocation_sql.TOP_PROJECT_EMISSIONS_SQL, {}),
    "project_category_emissions": (
        jobs.project_category_emissions,
        allocation_sql.PROJECT_CATEGORY_EMISSIONS_SQL,
        {},
    ),
    "audit_grain": (jobs.audit_grain, audit_sql.AUDIT_GRAIN_SQL, {}),
    "audit_key_multiplicity": (jobs.audit_key_multiplicity, audit_sql.AUDIT_KEY_MULTIPLICITY_SQL, {}),
    "audit_amounts": (jobs.audit_amounts, audit_sql.AUDIT_AMOUNTS_SQL, {}),
    "audit_usage": (jobs.audit_usage, audit_sql.AUDIT_USAGE_SQL, {}),
    "audit_region_stability": (jobs.audit_region_stability, audit_sql.AUDIT_REGION_STABILITY_SQL, {}),
    "audit_near_duplicates": (jobs.audit_near_duplicates, audit_sql.AUDIT_NEAR_DUPLICATES_SQL, {}),
    "key_overlap": (jobs.key_overlap, audit_sql.KEY_OVERLAP_SQL, {}),
    "orphan_share": (jobs.orphan_share, audit_sql.ORPHAN_SHARE_SQL, {}),
    "source_audit": (jobs.source_audit, audit_sql.SOURCE_AUDIT_SQL, {}),
    "projects_multi_region": (jobs.projects_multi_region, audit_sql.PROJECTS_MULTI_REGION_SQL, {}),
    "bill_key_conflicts": (jobs.bill_key_conflicts, audit_sql.BILL_KEY_CONFLICTS_SQL, {}),
    "near_duplicate_groups": (jobs.near_duplicate_groups, audit_sql.NEAR_DUPLICATE_GROUPS_SQL, {}),
    "check_not_null": (jobs.check_not_null, checks_sql.CHECK_NOT_NULL_SQL, {}),
    "check_unique": (jobs.check_unique, checks_sql.CHECK_UNIQUE_SQL, {}),
    "check_accepted_values": (jobs.check_accepted_values, checks_sql.CHECK_ACCEPTED_VALUES_SQL, {}),
    "check_expression": (jobs.check_expression, checks_sql.CHECK_EXPRESSION_SQL, {}),
    "data_tests": (jobs.data_tests, checks_sql.DATA_TESTS_SQL, {}),
    "portfolio_summary": (jobs.portfolio_summary, metrics_sql.PORTFOLIO_SUMMARY_SQL, {}),
    "portfolio_summary_wide": (jobs.portfolio_summary_wide, metrics_sql.PORTFOLIO_SUMMARY_WIDE_SQL, {}),
    "usage_mix": (jobs.usage_mix, metrics_sql.USAGE_MIX_SQL, {}),
    "product_mix": (jobs.product_mix, metrics_sql.PRODUCT_MIX_SQL, {}),
    "usage_coverage": (jobs.usage_coverage, metrics_sql.USAGE_COVERAGE_SQL, {}),
    "product_coverage": (jobs.product_coverage, metrics_sql.PRODUCT_COVERAGE_SQL, {}),
    "region_input_share": (jobs.region_input_share, metrics_sql.REGION_INPUT_SHARE_SQL, {}),
    "region_intensity": (jobs.region_intensity, metrics_sql.REGION_INTENSITY_SQL, {}),
    "region_proxy_index": (jobs.region_proxy_index, metrics_sql.REGION_PROXY_INDEX_SQL, {}),
    "growth_targets": (jobs.growth_targets, metrics_sql.GROWTH_TARGETS_SQL, {}),
    "growth_targets_wide": (jobs.growth_targets_wide, metrics_sql.GROWTH_TARGETS_WIDE_SQL, {}),
    "reduction_levers": (jobs.reduction_levers, metrics_sql.REDUCTION_LEVERS_SQL, {}),
    "project_hotspots": (jobs.project_hotspots, metrics_sql.PROJECT_HOTSPOTS_SQL, {}),
    "project_concentration": (jobs.project_concentration, metrics_sql.PROJECT_CONCENTRATION_SQL, {}),
    "calculation_summary": (jobs.calculation_summary, metrics_sql.CALCULATION_SUMMARY_SQL, {}),
    "report_footprint": (jobs.report_footprint, reports_sql.REPORT_FOOTPRINT_SQL, {}),
    "report_funnel": (jobs.report_funnel, reports_sql.REPORT_FUNNEL_SQL, {}),
    "report_top_projects": (jobs.report_top_projects, reports_sql.REPORT_TOP_PROJECTS_SQL, {}),
    "report_region_bands": (jobs.report_region_bands, reports_sql.REPORT_REGION_BANDS_SQL, {}),
    "report_scenarios": (jobs.report_scenarios, reports_sql.REPORT_SCENARIOS_SQL, {}),
    "source_notes": (jobs.source_notes, controls_sql.SOURCE_NOTES_SQL, {}),
    "export_cross_check": (jobs.export_cross_check, controls_sql.EXPORT_CROSS_CHECK_SQL, {}),
    "file_control_totals": (jobs.file_control_totals, controls_sql.FILE_CONTROL_TOTALS_SQL, {}),
    "load_sources": (runs.load_sources_job, controls_sql.LOAD_SOURCES_SQL, {}),
    "stream_ingest_bill": (ingest.stream_ingest_bill_job, versions_sql.INGESTED_BILL_SQL, {}),
    "stream_ingest_usage": (ingest.stream_ingest_usage_job, versions_sql.INGESTED_USAGE_SQL, {}),
    "streaming_sku_weights": (totals.streaming_sku_weights_job, allocation_sql.SKU_WEIGHTS_SQL, {}),
    "streaming_project_emissions": (totals.streaming_project_emissions_job, allocation_sql.PROJECT_EMISSIONS_SQL, {}),
    "streaming_portfolio_totals": (totals.streaming_portfolio_totals_job, metrics_sql.PORTFOLIO_SUMMARY_WIDE_SQL, {}),
    "merge_latest_bill": (runs.merge_latest_bill_job, versions_sql.LATEST_BILL_SQL, {}),
    "merge_latest_usage": (runs.merge_latest_usage_job, versions_sql.LATEST_USAGE_SQL, {}),
    "project_emissions_latest": (runs.project_emissions_latest_job, versions_sql.PROJECT_EMISSIONS_LATEST_SQL, {}),
    "export_line_check": (export_loads.export_line_check, export_checks_sql.EXPORT_LINE_CHECK_SQL, {}),
    "portfolio_history": (jobs.portfolio_history, versions_sql.PORTFOLIO_HISTORY_SQL, {}),
    "allocation_by_version": (jobs.allocation_by_version, versions_sql.ALLOCATION_BY_VERSION_SQL, {}),
    "restated_lines": (jobs.restated_lines, versions_sql.RESTATED_LINES_SQL, {}),
    "key_repair_candidates": (jobs.key_repair_candidates, versions_sql.KEY_REPAIR_CANDIDATES_SQL, {}),
    "project_lever_savings": (jobs.project_lever_savings, versions_sql.PROJECT_LEVER_SAVINGS_SQL, {}),
    "allocation_run": (runs.allocation_run_job, metrics_sql.PORTFOLIO_SUMMARY_SQL, {}),
    "publish_marts": (runs.publish_marts_job, metrics_sql.PORTFOLIO_SUMMARY_WIDE_SQL, {}),
    "check_required_columns": (jobs.check_required_columns, controls_sql.CHECK_REQUIRED_COLUMNS_SQL, {}),
    "provider_coverage": (jobs.provider_coverage, metrics_sql.PROVIDER_COVERAGE_SQL, {}),
    "orphan_keys": (jobs.orphan_keys, audit_sql.ORPHAN_KEYS_SQL, {}),
}

FOLDERS = ("odd", "sf0.001")


@pytest.fixture(scope="module")
def ducks():
    return {f: duck_for(data_dir(f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, ducks, name, folder):
    job, sql, options = CASES[name]
    result = job(spark, data_dir(folder))
    assert_same_rows(result, ducks[folder], sql, **options)
