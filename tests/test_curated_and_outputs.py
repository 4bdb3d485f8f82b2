"""Curated latest-version tables and published outputs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from apportion.operators import versions
from apportion.plans import runs
from apportion.sources import sinks
from apportion.sources.tables import read_table
from tests.conftest import data_dir, duck_for


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def latest_expected(spark, folder):
    """Rows of each file's latest version, by DuckDB straight from the raw table."""
    con = duck_for(folder)
    rows = con.execute(
        """
        SELECT DISTINCT source_file, sheet_row FROM bill_skus b
        WHERE file_modified = (SELECT max(file_modified) FROM bill_skus x WHERE x.source_file = b.source_file)
        """
    ).fetchall()
    return set(rows)


def test_merge_is_order_independent_and_idempotent(spark):
    folder = data_dir("odd")
    bill = read_table(spark, folder, "bill_skus")
    expected = latest_expected(spark, folder)
    versions_list = [r[0] for r in bill.select("file_modified").distinct().orderBy(F.desc("file_modified")).collect()]
    newest_first = fresh("curated-a-")
    # Merge versions newest first, one batch each, then everything again.
    for v in versions_list[:5]:
        runs.curated_bill(spark, bill.where(F.col("file_modified") == v), newest_first)
    runs.curated_bill(spark, bill.where(~F.col("file_modified").isin(versions_list[:5])), newest_first)
    a = runs.curated_bill(spark, bill, newest_first)
    b = runs.curated_bill(spark, bill, fresh("curated-b-"))
    got_a = {(r["source_file"], r["sheet_row"]) for r in a.collect()}
    got_b = {(r["source_file"], r["sheet_row"]) for r in b.collect()}
    assert got_a == expected == got_b
    assert a.count() == len(expected)


def test_a_merge_stopped_half_way_leaves_the_table_as_it_was(spark):
    bill = read_table(spark, data_dir("odd"), "bill_skus").withColumn("source_file", F.lit("0012"))
    newest = bill.agg(F.max("file_modified")).first()[0]
    older, path = bill.where(F.col("file_modified") < newest), fresh("curated-c-")
    before = sorted(map(str, runs.curated_bill(spark, older, path).collect()))
    # The write fails in one of its rows.
    failing = bill.withColumn("provider", F.when(F.col("sheet_row") == 9, F.raise_error(F.lit("stopped"))).otherwise(F.col("provider")))
    with pytest.raises(Exception, match="stopped"):
        runs.curated_bill(spark, failing, path)
    assert sorted(map(str, runs.curated_bill(spark, older, path).collect())) == before
    merged = runs.curated_bill(spark, bill, path).select("source_file", "file_modified").distinct().collect()
    assert [tuple(r) for r in merged] == [("0012", newest)]


def test_latest_rows_drop_older_versions_even_with_extra_lines(spark):
    rows = [
        ("f", "2026-01-01 00:00:00", 2, "old only"),
        ("f", "2026-01-01 00:00:00", 3, "old"),
        ("f", "2026-02-01 00:00:00", 3, "new"),
        ("f", "2026-02-01 00:00:00", 3, "new"),
        ("g", "2026-01-05 00:00:00", 2, "g"),
    ]
    df = spark.createDataFrame(rows, "source_file string, file_modified string, sheet_row long, v string").withColumn(
        "file_modified", F.to_timestamp("file_modified")
    )
    got = sorted((r["source_file"], r["sheet_row"], r["v"]) for r in versions.latest_rows(df).collect())
    assert got == [("f", 3, "new"), ("g", 2, "g")]


def test_published_outputs_read_back_equal(spark):
    folder = data_dir("sf0.001")
    out = fresh("outputs-")
    bill, usage = read_table(spark, folder, "bill_skus"), read_table(spark, folder, "project_sku_usage")
    summary, written = runs.allocation_run(spark, bill, usage, out)
    names = {r["output_name"]: (r["format"], r["rows"]) for r in written.collect()}
    assert len(names) == 15
    assert sum(1 for f, _ in names.values() if f == "json") == 3
    assert all(n == 1 for f, n in names.values() if f == "json")
    back = sinks.read_csv(spark, f"{out}/portfolio_summary", summary.schema)
    got = {r["metric"]: r["value"] for r in back.collect()}
    want = {r["metric"]: r["value"] for r in summary.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-12) for k in want)
    record = spark.read.json(f"{out}/source_audit").first().asDict()
    assert record["bill_rows"] == bill.count()
    reports = runs.reports_from_outputs(spark, out)
    assert reports["funnel"].count() == 3
    assert reports["top_projects"].count() == 10


def test_csv_text_with_commas_quotes_and_newlines_survives(spark):
    out = os.path.join(fresh("csv-"), "t")
    rows = [("a, b", 'say "hi"', "line1\nline2", ""), (None, "x", "y", "z")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string")
    sinks.write_csv(df, out)
    back = sinks.read_csv(spark, out, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_reports_fail_naming_missing_outputs(spark):
    with pytest.raises(FileNotFoundError, match="project_hotspots"):
        runs.reports_from_outputs(spark, fresh("empty-"))


def test_marts_are_published_and_tested(spark):
    folder = data_dir("sf0.001")
    target = fresh("marts-")
    bill, usage = read_table(spark, folder, "bill_skus"), read_table(spark, folder, "project_sku_usage")
    portfolio, tests = runs.publish_marts(spark, bill, usage, target)
    assert tests.count() == 19
    assert {"fct_project_emissions_exact", "mart_growth_targets"} <= set(os.listdir(target))
    row = portfolio.first()
    assert row["exact_allocated_emissions_kgco2"] + row["shared_overhead_emissions_kgco2"] == pytest.approx(
        row["total_billed_emissions_kgco2"], rel=1e-9
    )
    assert spark.sql("SELECT count(*) FROM int_region_input_share").first()[0] > 0


def test_load_sources_fails_naming_missing_columns_per_table(spark):
    folder = data_dir("sf0.001")
    bill = read_table(spark, folder, "bill_skus").drop("usage_category")
    usage = read_table(spark, folder, "project_sku_usage").drop("region", "project")
    with pytest.raises(ValueError, match=r"bill_skus: usage_category; project_sku_usage: project, region"):
        runs.load_sources(bill, usage, read_table(spark, folder, "bill_export"), read_table(spark, folder, "usage_export"))


def test_csv_export_reads_back_as_text(spark):
    from apportion.operators import cleaning
    from apportion.sources.exports import read_csv_export

    folder = data_dir("odd")
    export = read_table(spark, folder, "usage_export")
    out = os.path.join(fresh("export-"), "usage")
    export.drop("export_file", "line_no").write.option("header", "true").option("escape", '"').csv(out)
    back = read_csv_export(spark, out)
    assert set(back.columns) == {"export_file", "provider", "sku_description", "project", "region", "emissions_pct_of_total"}
    assert back.count() == export.count()
    parsed = cleaning.parse_percent("emissions_pct_of_total")
    want = export.agg(F.sum(parsed)).first()[0]
    got = back.agg(F.sum(parsed)).first()[0]
    assert got == pytest.approx(want, rel=1e-12)
