"""Streams give the batch answer whatever the batch boundaries, and resume after a stop."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from apportion.operators.allocation import Allocation
from apportion.operators.metrics import portfolio_totals
from apportion.sources.tables import read_table
from apportion.streaming import ingest, totals
from apportion.streaming.sources import file_stream, table_stream
from tests.conftest import data_dir


def split_into_files(df, folder, parts):
    """Write a table as ``parts`` files landing one after another in ``folder``."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def land(src_folder, landing):
    """Move the data file of a written part into the landing folder under a unique name."""
    for f in os.listdir(src_folder):
        if f.endswith(".parquet"):
            os.rename(os.path.join(src_folder, f), os.path.join(landing, os.path.basename(src_folder) + ".parquet"))


@pytest.fixture()
def folders():
    base = tempfile.mkdtemp(prefix="apportion-stream-")
    os.makedirs(f"{base}/landing_bill")
    os.makedirs(f"{base}/landing_usage")
    return base


def as_map(df, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def test_weights_stream_resumes_without_loss_or_double_counting(spark, folders):
    usage = read_table(spark, data_dir("odd"), "project_sku_usage")
    parts = split_into_files(usage, f"{folders}/staged", 4)
    for p in parts[:2]:
        land(p, f"{folders}/landing_usage")
    target, ckpt = f"{folders}/weights", f"{folders}/ckpt"
    stream = file_stream(spark, f"{folders}/landing_usage", max_files_per_trigger=1)
    totals.streaming_weights(stream, target, ckpt).awaitTermination()
    for p in parts[2:]:
        land(p, f"{folders}/landing_usage")
    stream = file_stream(spark, f"{folders}/landing_usage", max_files_per_trigger=1)
    totals.streaming_weights(stream, target, ckpt).awaitTermination()
    got = as_map(totals.current_weights(spark, target), ["provider", "sku_description"], "total_project_share_for_sku")
    want = as_map(Allocation.of(read_table(spark, data_dir("odd"), "bill_skus"), usage).weights,
                  ["provider", "sku_description"], "total_project_share_for_sku")
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-15) for k in want)


def test_allocation_stream_matches_batch_with_usage_arriving_late(spark, folders):
    folder = data_dir("odd")
    bill, usage = read_table(spark, folder, "bill_skus"), read_table(spark, folder, "project_sku_usage")
    bill_parts = split_into_files(bill, f"{folders}/staged_bill", 2)
    usage_parts = split_into_files(usage, f"{folders}/staged_usage", 3)
    target, ckpt = f"{folders}/alloc", f"{folders}/ckpt_alloc"

    def run():
        totals.streaming_allocation(
            file_stream(spark, f"{folders}/landing_bill", max_files_per_trigger=1),
            file_stream(spark, f"{folders}/landing_usage", max_files_per_trigger=1),
            target,
            ckpt,
        ).awaitTermination()

    # All bill lines first, with one usage file: most lines are still overhead.
    for p in bill_parts:
        land(p, f"{folders}/landing_bill")
    land(usage_parts[0], f"{folders}/landing_usage")
    run()
    # The rest of the usage arrives later and revises earlier allocations.
    for p in usage_parts[1:]:
        land(p, f"{folders}/landing_usage")
    run()
    batch = Allocation.of(bill, usage)
    got = as_map(totals.current_emissions(spark, target), ["project_id", "region"], "exact_allocated_emissions_kgco2")
    want = as_map(batch.emissions, ["project_id", "region"], "exact_allocated_emissions_kgco2")
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-12) for k in want)
    t = totals.current_totals(spark, target).first().asDict()
    w = portfolio_totals(batch).first().asDict()
    for k in w:
        assert t[k] == pytest.approx(w[k], rel=1e-9)


def test_ingest_keeps_each_sheet_row_once_across_batches(spark, folders):
    bill = read_table(spark, data_dir("odd"), "bill_skus")
    # Land the table twice (a repeated ingestion) in separate files and batches.
    parts = split_into_files(bill, f"{folders}/a", 2) + split_into_files(bill, f"{folders}/b", 2)
    for p in parts:
        land(p, f"{folders}/landing_bill")
    target, ckpt = f"{folders}/bill_table", f"{folders}/ckpt_bill"
    stream = file_stream(spark, f"{folders}/landing_bill", max_files_per_trigger=1)
    ingest.ingest_sheet_rows(stream, "bill", target, ckpt).awaitTermination()
    # A restart with nothing new must not change the table.
    ingest.ingest_sheet_rows(file_stream(spark, f"{folders}/landing_bill"), "bill", target, ckpt).awaitTermination()
    got = ingest.read_ingested(spark, target, ("source_file", "file_modified", "sheet_row"))
    distinct = bill.select("source_file", "file_modified", "sheet_row").distinct().count()
    assert got.count() == distinct
    assert got.distinct().count() == distinct


def test_ingest_rejects_missing_columns_before_first_batch(spark, folders):
    df = spark.createDataFrame([("x", 1.0)], "provider string, total_emissions_kgco2 double")
    df.write.parquet(f"{folders}/bad")
    with pytest.raises(ValueError, match="sku_description"):
        ingest.ingest_sheet_rows(file_stream(spark, f"{folders}/bad"), "bill", f"{folders}/t", f"{folders}/c")


def test_allocation_stream_drops_a_key_whose_weight_falls_to_zero(spark, folders):
    # Made-up rows of two keys; a later negative share takes key A's weight to zero, so A's earlier allocation must disappear.
    bill_ddl = (
        "source_file string, file_modified timestamp, sheet_row long, provider string, sku_description string, "
        "product_category string, usage_category string, total_emissions_kgco2 double"
    )
    usage_ddl = (
        "source_file string, file_modified timestamp, sheet_row long, provider string, sku_description string, "
        "project string, region string, project_share_of_total double"
    )
    sku_a, sku_b = "vm", "disk"
    bill = spark.createDataFrame(
        [("b.xlsx", None, 1, "cloud", sku_a, "compute", "cpu", 10.0), ("b.xlsx", None, 2, "cloud", sku_b, "storage", "disk", 5.0)],
        bill_ddl,
    )
    first = spark.createDataFrame(
        [("u.xlsx", None, 1, "cloud", sku_a, "p1", "r1", 0.5), ("u.xlsx", None, 2, "cloud", sku_b, "p2", "r1", 0.2)],
        usage_ddl,
    )
    later = spark.createDataFrame([("u.xlsx", None, 3, "cloud", sku_a, "p3", "r1", -0.5)], usage_ddl)
    bill.coalesce(1).write.parquet(f"{folders}/staged_bill")
    first.coalesce(1).write.parquet(f"{folders}/staged_u1")
    later.coalesce(1).write.parquet(f"{folders}/staged_u2")
    target, ckpt = f"{folders}/alloc", f"{folders}/ckpt_alloc"

    def run():
        totals.streaming_allocation(
            file_stream(spark, f"{folders}/landing_bill"), file_stream(spark, f"{folders}/landing_usage"), target, ckpt
        ).awaitTermination()

    land(f"{folders}/staged_bill", f"{folders}/landing_bill")
    land(f"{folders}/staged_u1", f"{folders}/landing_usage")
    run()
    got = as_map(totals.current_emissions(spark, target), ["project_id", "region"], "exact_allocated_emissions_kgco2")
    assert got == pytest.approx({("p1", "r1"): 10.0, ("p2", "r1"): 5.0})
    land(f"{folders}/staged_u2", f"{folders}/landing_usage")
    run()
    got = as_map(totals.current_emissions(spark, target), ["project_id", "region"], "exact_allocated_emissions_kgco2")
    assert got == pytest.approx({("p2", "r1"): 5.0})
    t = totals.current_totals(spark, target).first()
    assert t["total_billed_emissions_kgco2"] == pytest.approx(15.0)
    assert t["shared_overhead_emissions_kgco2"] == pytest.approx(10.0)


def test_weights_stream_writes_only_the_keys_a_batch_changes(spark, folders):
    usage = read_table(spark, data_dir("odd"), "project_sku_usage")
    usage.coalesce(1).write.parquet(f"{folders}/staged_all")
    picked = usage.where(F.col("provider").isNotNull() & F.col("sku_description").isNotNull()).limit(1).collect()
    one = spark.createDataFrame(picked, usage.schema)
    one.coalesce(1).write.parquet(f"{folders}/staged_one")
    target, ckpt = f"{folders}/weights", f"{folders}/ckpt"
    land(f"{folders}/staged_all", f"{folders}/landing_usage")
    totals.streaming_weights(file_stream(spark, f"{folders}/landing_usage"), target, ckpt).awaitTermination()
    land(f"{folders}/staged_one", f"{folders}/landing_usage")
    totals.streaming_weights(file_stream(spark, f"{folders}/landing_usage"), target, ckpt).awaitTermination()
    assert spark.read.parquet(target).where("_batch = 1").count() == 1
    got = as_map(totals.current_weights(spark, target), ["provider", "sku_description"], "total_project_share_for_sku")
    both = usage.unionByName(one)
    want = as_map(Allocation.of(read_table(spark, data_dir("odd"), "bill_skus"), both).weights,
                  ["provider", "sku_description"], "total_project_share_for_sku")
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-15) for k in want)


@pytest.mark.parametrize("job", [ingest.stream_ingest_bill_job, ingest.stream_ingest_usage_job, totals.streaming_sku_weights_job, totals.streaming_project_emissions_job, totals.streaming_portfolio_totals_job])
def test_streams_read_tables_that_are_folders_of_part_files(spark, folders, job):
    source_dir = data_dir("sf0.001")
    for table in ("bill_skus", "project_sku_usage"):
        read_table(spark, source_dir, table).repartition(3).write.parquet(f"{folders}/{table}.parquet")
    got, want = (sorted((tuple(r) for r in job(spark, d).collect()), key=str) for d in (folders, source_dir))
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert [x if isinstance(x, float) else 0 for x in a] == pytest.approx([x if isinstance(x, float) else 0 for x in b])
        assert [x for x in a if not isinstance(x, float)] == [x for x in b if not isinstance(x, float)]


def test_sums_of_a_single_batch_are_read_where_the_stream_wrote_them(spark):
    source, target = data_dir("sf0.001"), f"{tempfile.mkdtemp(prefix='sums-')}/sums"
    streams = [table_stream(spark, source, name) for name in ("bill_skus", "project_sku_usage")]
    totals.streaming_allocation(*streams, target, f"{target}-checkpoint").awaitTermination()
    files = totals.current_sums(spark, target).inputFiles()
    assert files and all(target in name for name in files)
