"""Ready-to-run jobs: each takes a SparkSession and a directory of source tables.

The directory holds ``bill_skus``, ``project_sku_usage`` and, for the export
checks, ``bill_export`` and ``usage_export`` as Parquet.  Every job returns a
lazy DataFrame; nothing runs until the caller acts on it, except that jobs which
publish files, maintain tables or store sums do so before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion import config as C
from apportion.operators import audit, checks, cleaning, controls, growth, history, metrics, per_version, ranking, repairs, reports
from apportion.operators.allocation import Allocation, summed_usage
from apportion.operators.allocation import project_category_emissions as per_category
from apportion.operators.allocation import project_lever_savings as per_lever
from apportion.sources.workbooks import BILL_SHEET, USAGE_SHEET, workbook_rows, workbook_table
from apportion.sources.tables import (
    BILL_EXPORT_TABLE,
    BILL_TABLE,
    USAGE_EXPORT_TABLE,
    USAGE_TABLE,
    missing_column_rows,
    read_table,
)
from apportion.sources.workspace import job_dir, stored


def _raw(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, BILL_TABLE), read_table(spark, source_dir, USAGE_TABLE)


def allocation_of(spark: SparkSession, source_dir: str, settings: C.Settings | None = None) -> Allocation:
    bill, usage = _raw(spark, source_dir)
    return Allocation.of(bill, usage, settings)


def summed_allocation_of(spark: SparkSession, source_dir: str, emissions: bool = False) -> Allocation:
    """The same allocation for results that combine several totals: usage is read once, summed and kept.

    With ``emissions`` the project emissions are kept as well, for results that rank them.
    Both stay in the shared work folder, since the caller reads them after this returns.
    """
    rows = allocation_of(spark, source_dir)
    a = Allocation(rows.bill, stored(summed_usage(rows.usage), "usage-sums"), rows.settings)
    if emissions:
        a.emissions = stored(a.emissions, "project-emissions")
    return a


# --- cleaning and parsing -------------------------------------------------------------


def scan_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both sheets of every file in the ``workbooks`` table as one table, with the sheet's name."""
    bill, usage = workbook_rows(workbook_table(spark, source_dir))
    return bill.select(F.lit(BILL_SHEET).alias("sheet"), "*").unionByName(
        usage.select(F.lit(USAGE_SHEET).alias("sheet"), "*"), allowMissingColumns=True
    )


def clean_bill(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_bill(read_table(spark, source_dir, BILL_TABLE))


def clean_project(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_project(read_table(spark, source_dir, USAGE_TABLE))


def parse_percent(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.percent_shares(read_table(spark, source_dir, USAGE_EXPORT_TABLE))


def clean_bill_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_bill_export(read_table(spark, source_dir, BILL_EXPORT_TABLE))


def clean_usage_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_usage_export(read_table(spark, source_dir, USAGE_EXPORT_TABLE))


# --- allocation -----------------------------------------------------------------------


def sku_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation_of(spark, source_dir).weights


def bill_match_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation_of(spark, source_dir).coverage


def allocation_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation_of(spark, source_dir).ledger


def allocation_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation_of(spark, source_dir).facts


def unallocated_overhead(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation_of(spark, source_dir).overhead


def matched_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation_of(spark, source_dir).matched_usage


def project_emissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation_of(spark, source_dir).emissions


def project_match_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation_of(spark, source_dir).match_flag


def reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation_of(spark, source_dir).reconciliation()


def top_project_emissions(spark: SparkSession, source_dir: str) -> DataFrame:
    a = allocation_of(spark, source_dir)
    return ranking.top_project_emissions(a.emissions, a.settings.top_k)


def project_category_emissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocated kg per project, region and the bill line's usage category.

    Computed like project_emissions, with the bill pre-aggregated per (key, usage
    category) instead of per key, so the fan-out to facts is never built.
    """
    return per_category(allocation_of(spark, source_dir))


def project_lever_savings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reduction levers that apply to each project, and what each could save."""
    return per_lever(allocation_of(spark, source_dir))


# --- workbook versions ----------------------------------------------------------------


def portfolio_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed, allocated and overhead kg as they were known at each month's end."""
    a = allocation_of(spark, source_dir)
    return history.portfolio_history(a.bill, a.usage)


def source_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbooks, and estimated keys and projects, that the data covers by each month's end."""
    a = allocation_of(spark, source_dir)
    return growth.source_growth(a.bill, a.usage, job_dir(spark, "version-sketches", source_dir))


def allocation_by_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each workbook version allocated on its own, beside its file's first version."""
    a = allocation_of(spark, source_dir)
    return per_version.allocation_by_version(a.bill, a.usage)


def restated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that a later export of a workbook added, removed or changed."""
    a = allocation_of(spark, source_dir)
    bill = per_version.restated_lines(a.bill, C.BILL_TEXT, C.AMOUNT).withColumn("sheet", F.lit(BILL_SHEET))
    usage = per_version.restated_lines(a.usage, C.USAGE_TEXT, C.SHARE).withColumn("sheet", F.lit(USAGE_SHEET))
    columns = ("sheet", *C.LINEAGE[:2], *C.BILL_TEXT, "project_id", "region", "change", "lines_before", "lines_after", "value_before", "value_after")
    return bill.unionByName(usage, allowMissingColumns=True).select(*columns)


# --- audits ---------------------------------------------------------------------------


def key_repair_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmatched bill keys that differ from a used key only in case or white space."""
    a = allocation_of(spark, source_dir)
    return repairs.key_repair_candidates(a.bill, a.weights)


def audit_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.audit_grain(allocation_of(spark, source_dir).bill)


def audit_key_multiplicity(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.audit_key_multiplicity(allocation_of(spark, source_dir).bill)


def audit_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.audit_amounts(allocation_of(spark, source_dir).bill)


def audit_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.audit_usage(allocation_of(spark, source_dir).usage)


def audit_region_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.audit_region_stability(allocation_of(spark, source_dir).usage)


def audit_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.audit_near_duplicates(allocation_of(spark, source_dir).bill)


def key_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    a = allocation_of(spark, source_dir)
    return audit.key_overlap(a.bill, a.stats)


def orphan_share(spark: SparkSession, source_dir: str) -> DataFrame:
    a = allocation_of(spark, source_dir)
    return audit.orphan_share(a.bill, a.stats)


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    a = allocation_of(spark, source_dir)
    return audit.orphan_keys(a.bill, a.stats)


def source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    a = allocation_of(spark, source_dir)
    return audit.source_audit(a.bill.repartition(*C.KEY), a.usage, a.stats)


def approx_source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    a = allocation_of(spark, source_dir)
    return audit.approx_source_audit(a.bill, a.usage)


def projects_multi_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.projects_multi_region(allocation_of(spark, source_dir).usage)


def bill_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.bill_key_conflicts(allocation_of(spark, source_dir).bill)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.near_duplicate_groups(allocation_of(spark, source_dir).bill)


# --- data tests -----------------------------------------------------------------------


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    names = (BILL_TABLE, USAGE_TABLE, BILL_EXPORT_TABLE, USAGE_EXPORT_TABLE)
    return checks.check_not_null({n: read_table(spark, source_dir, n) for n in names})


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unique(allocation_of(spark, source_dir).bill)


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_accepted_values(allocation_of(spark, source_dir).overhead)


def check_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.negative_facts(allocation_of(spark, source_dir))


def data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.data_tests(allocation_of(spark, source_dir))


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    names = (BILL_TABLE, USAGE_TABLE, BILL_EXPORT_TABLE, USAGE_EXPORT_TABLE)
    required = {
        BILL_TABLE: C.BILL_REQUIRED,
        USAGE_TABLE: C.USAGE_REQUIRED,
        BILL_EXPORT_TABLE: C.BILL_EXPORT_REQUIRED,
        USAGE_EXPORT_TABLE: C.USAGE_EXPORT_REQUIRED,
    }
    return missing_column_rows(spark, {n: read_table(spark, source_dir, n) for n in names}, required)


# --- portfolio metrics ----------------------------------------------------------------


def portfolio_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.portfolio_summary(summed_allocation_of(spark, source_dir))


def portfolio_summary_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.portfolio_totals(summed_allocation_of(spark, source_dir))


def usage_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.category_mix(allocation_of(spark, source_dir).bill, "usage_category")


def product_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.category_mix(allocation_of(spark, source_dir).bill, "product_category")


def provider_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.category_coverage(allocation_of(spark, source_dir).coverage, "provider")


def usage_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.category_coverage(allocation_of(spark, source_dir).coverage, "usage_category")


def product_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.category_coverage(allocation_of(spark, source_dir).coverage, "product_category")


def region_input_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.region_input_share(summed_allocation_of(spark, source_dir))


def region_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.region_intensity(summed_allocation_of(spark, source_dir))


def region_proxy_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.region_proxy_index(summed_allocation_of(spark, source_dir))


def growth_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.growth_targets(summed_allocation_of(spark, source_dir))


def growth_targets_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.growth_targets_wide(summed_allocation_of(spark, source_dir))


def reduction_levers(spark: SparkSession, source_dir: str) -> DataFrame:
    a = allocation_of(spark, source_dir)
    return metrics.reduction_levers(a.bill, a.settings.levers)


def _concentration(a: Allocation) -> DataFrame:
    hotspots = ranking.project_hotspots(a.emissions)
    n = metrics.project_counts(a.usage).select("projects_total").scalar()
    return ranking.project_concentration(hotspots, n, a.settings.top_k, C.TOP_SHARES)


def project_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    return ranking.project_hotspots(summed_allocation_of(spark, source_dir, emissions=True).emissions)


def project_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return _concentration(summed_allocation_of(spark, source_dir, emissions=True))


def calculation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    a = summed_allocation_of(spark, source_dir, emissions=True)
    return metrics.calculation_summary(a, _concentration(a))


# --- reports --------------------------------------------------------------------------


def report_footprint(spark: SparkSession, source_dir: str) -> DataFrame:
    bill = allocation_of(spark, source_dir).bill
    return reports.report_footprint(
        metrics.category_mix(bill, "usage_category"), metrics.category_mix(bill, "product_category")
    )


def report_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    a = summed_allocation_of(spark, source_dir)
    counts = metrics.project_counts(a.usage)
    allocated = a.emissions.agg(F.count_distinct("project_id"))
    return reports.report_funnel(
        counts.select("projects_total"), counts.select("projects_with_positive_share"), allocated
    )


def report_top_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    a = summed_allocation_of(spark, source_dir, emissions=True)
    top = ranking.top_project_emissions(a.emissions, a.settings.top_k)
    return reports.report_top_projects(top, a.settings.region_suffix, a.settings.top_k)


def report_region_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    a = summed_allocation_of(spark, source_dir)
    return reports.report_region_bands(metrics.region_proxy_index(a), a.settings.region_suffix)


def report_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    a = summed_allocation_of(spark, source_dir)
    return reports.report_scenarios(metrics.growth_targets(a), a.settings.stretch)


# --- control totals -------------------------------------------------------------------


def source_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    bill, usage = _raw(spark, source_dir)
    return controls.source_notes(bill, usage)


def export_cross_check(spark: SparkSession, source_dir: str) -> DataFrame:
    bill, usage = _raw(spark, source_dir)
    return controls.export_cross_check(
        bill,
        usage,
        read_table(spark, source_dir, BILL_EXPORT_TABLE),
        read_table(spark, source_dir, USAGE_EXPORT_TABLE),
    )


def file_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    bill, usage = _raw(spark, source_dir)
    return controls.file_control_totals(bill, usage)
