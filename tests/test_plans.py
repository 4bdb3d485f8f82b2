"""Plan checks: scans prune columns, no Python in the hot path, no single-partition window over projects."""

from __future__ import annotations

from apportion import jobs
from apportion.operators import audit, metrics
from apportion.operators.allocation import Allocation, bill_per_key, key_stats
from apportion.plans import runs
from apportion.sources.tables import BILL_TABLE, USAGE_TABLE, read_table
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_allocation_plans(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.project_emissions, jobs.allocation_facts, jobs.region_proxy_index, jobs.source_audit):
        text = plan_text(job(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.sku_weights(spark, data_dir("sf0.001")))
    scan_lines = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scan_lines
    for line in scan_lines:
        read_schema = line.split("ReadSchema: ")[1]
        assert "sheet_row" not in read_schema and "region" not in read_schema


def test_hotspot_rank_has_no_single_partition_window(spark):
    df = jobs.project_hotspots(spark, data_dir("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in final.splitlines() if "Window [" in line]
    assert windows
    assert all("_range" in line for line in windows if "row_number" in line)


def test_versions_are_allocated_in_one_pass_over_the_usage(spark):
    text = plan_text(jobs.allocation_by_version(spark, data_dir("sf0.001")))
    scans = [line for line in text.split("== Initial Plan ==")[-1].splitlines() if "FileScan parquet" in line]
    assert sum("project_share_of_total#" in line for line in scans) == 1


def test_usage_is_gathered_by_project_once_for_a_whole_run(spark):
    tables = [read_table(spark, data_dir("sf0.001"), name) for name in (BILL_TABLE, USAGE_TABLE)]
    a = runs.materialize(Allocation.of(*tables), runs.PERSISTED)
    try:
        text = plan_text(metrics.project_counts(a.projects)).split("InMemoryRelation")[0]
        assert "InMemoryTableScan" in text and "hashpartitioning(project_id" not in text
    finally:
        runs.release(a)


def test_a_whole_run_moves_bill_and_usage_rows_by_key_once(spark):
    tables = [read_table(spark, data_dir("sf0.001"), name) for name in (BILL_TABLE, USAGE_TABLE)]
    a = runs.materialize_by_key(Allocation.of(*tables))
    try:
        for df in (key_stats(a.usage), bill_per_key(a.bill), audit.audit_key_multiplicity(a.bill)):
            text = plan_text(df).split("InMemoryRelation")[0]
            assert "InMemoryTableScan" in text and "hashpartitioning(provider" not in text
    finally:
        runs.release(a)
