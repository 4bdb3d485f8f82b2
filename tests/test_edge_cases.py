"""Edge cases of cleaning, matching, reconciliation and the metrics (inputs made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from apportion import config as C
from apportion.operators import audit, checks, cleaning, metrics, ranking
from apportion.operators.allocation import Allocation, ReconciliationError, check_reconciled
from apportion.sources.tables import read_table
from tests.conftest import data_dir

BILL_DDL = "provider string, sku_description string, product_category string, usage_category string, total_emissions_kgco2 double"
USAGE_DDL = "provider string, sku_description string, project string, region string, project_share_of_total double"


def make(spark, bill, usage):
    return Allocation.of(spark.createDataFrame(bill, BILL_DDL), spark.createDataFrame(usage, USAGE_DDL))


def kg_by_project(a):
    return {r["project_id"]: r["exact_allocated_emissions_kgco2"] for r in a.emissions.collect()}


def test_unicode_padding_strips_and_matches(spark):
    a = make(spark, [("\taws\xa0", "　sku ", "g", "C", 10.0)], [("aws", "sku\n", "p", "r", 1.0)])
    assert kg_by_project(a) == {"p": 10.0}


def test_zero_width_space_is_not_whitespace(spark):
    a = make(spark, [("aws", "sku​", "g", "C", 10.0)], [("aws", "sku", "p", "r", 1.0)])
    assert kg_by_project(a) == {}
    assert a.overhead.count() == 1


def test_case_differences_do_not_match(spark):
    a = make(spark, [("AWS", "sku", "g", "C", 10.0)], [("aws", "sku", "p", "r", 1.0)])
    assert kg_by_project(a) == {}


def test_null_keys_become_empty_and_match(spark):
    a = make(spark, [(None, None, None, None, 10.0)], [(None, None, "p", None, 1.0)])
    assert kg_by_project(a) == {"p": 10.0}
    assert a.emissions.first()["region"] == ""


def test_missing_share_receives_nothing(spark):
    a = make(
        spark,
        [("aws", "sku", "g", "C", 10.0)],
        [("aws", "sku", "p", "r", 1.0), ("aws", "sku", "q", "r", None), ("aws", "sku", "s", "r", float("nan"))],
    )
    assert kg_by_project(a) == {"p": 10.0}


def test_negative_share_over_allocates_and_fails_reconciliation(spark):
    a = make(spark, [("aws", "sku", "g", "C", 100.0)], [("aws", "sku", "p", "r", 0.75), ("aws", "sku", "q", "r", -0.25)])
    assert kg_by_project(a) == {"p": pytest.approx(150.0)}
    with pytest.raises(ReconciliationError):
        check_reconciled(a.coverage, a.emissions)
    with pytest.raises(Exception, match="does not reconcile"):
        a.reconciliation().collect()
    with pytest.raises(Exception, match="does not reconcile"):
        a.reconciliation().count()


def test_weight_zero_is_overhead_and_reconciles(spark):
    a = make(spark, [("aws", "sku", "g", "C", 100.0)], [("aws", "sku", "p", "r", 0.25), ("aws", "sku", "q", "r", -0.25)])
    assert kg_by_project(a) == {}
    assert a.overhead.count() == 1
    assert check_reconciled(a.coverage, a.emissions)["reconciled"]


def test_negative_amount_reconciles_but_fails_non_negative_check(spark):
    a = make(spark, [("aws", "sku", "g", "C", -10.0)], [("aws", "sku", "p", "r", 1.0)])
    assert check_reconciled(a.coverage, a.emissions)["reconciled"]
    assert checks.negative_facts(a).count() == 1
    failures = {r["test"]: r["failures"] for r in checks.data_tests(a).collect() if r["model"].startswith("fct")}
    assert failures == {"expression_is_true": 1, "accepted_values": 0}


def test_top_share_cutoffs_round_half_even(spark):
    usage = [("aws", "sku", f"p{i:03d}", "r", 1.0) for i in range(250)]
    a = make(spark, [("aws", "sku", "g", "C", 250.0)], usage)
    hot = ranking.project_hotspots(a.emissions)
    n = metrics.project_counts(a.usage).select("projects_total").scalar()
    conc = ranking.project_concentration(hot, n).first()
    assert (conc["top_1pct_count"], conc["top_5pct_count"]) == (2, 12)
    assert conc["top_5pct_project_concentration"] == pytest.approx(12 / 250)


def test_one_project_in_two_regions(spark):
    a = make(spark, [("aws", "sku", "g", "C", 10.0)], [("aws", "sku", "p", "eu", 1.0), ("aws", "sku", "p", "us", 1.0)])
    assert ranking.project_hotspots(a.emissions).count() == 2
    flags = a.match_flag.collect()
    assert len(flags) == 1 and flags[0]["region"] == "eu"
    assert audit.audit_region_stability(a.usage).first()[0] == 2
    assert audit.projects_multi_region(a.usage).first()["regions"] == 2


def test_region_exclusion_dot_is_a_wildcard(spark):
    bill = [("aws", "sku", "g", "C", 10.0)]
    usage = [("aws", "sku", "p", "dev-vpn-internal.x", 0.5), ("aws", "sku", "q", "eu-1.x", 0.5)]
    idx = {r["region"]: r for r in metrics.region_proxy_index(make(spark, bill, usage)).collect()}
    assert idx["dev-vpn-internal.x"]["is_material_customer_region"] is False
    assert idx["eu-1.x"]["is_material_customer_region"] is True


def test_no_material_region_gives_null_index(spark):
    a = make(spark, [("aws", "sku", "g", "C", 10.0)], [("aws", "sku", "p", "admin.x", 1.0)])
    assert all(r["proxy_index_vs_material_avg"] is None for r in metrics.region_proxy_index(a).collect())


def test_overlapping_levers_both_count(spark):
    a = make(spark, [("aws", "snapshot data transfer out", "g", "S", 10.0)], [])
    levers = {r["lever"]: r["baseline_emissions_kgco2"] for r in metrics.reduction_levers(a.bill).collect()}
    assert levers == {"reduce_data_transfer_out": 10.0, "right_size_i3_4xlarge_fleet": 0.0, "storage_lifecycle_hygiene": 10.0}


def test_doubled_inner_space_breaks_a_lever_phrase(spark):
    a = make(spark, [("aws", "data  transfer out", "g", "S", 10.0)], [])
    levers = {r["lever"]: r["baseline_emissions_kgco2"] for r in metrics.reduction_levers(a.bill).collect()}
    assert levers["reduce_data_transfer_out"] == 0.0


def test_empty_usage_is_all_overhead(spark):
    a = make(spark, [("aws", "sku", "g", "C", 10.0), ("gcp", "x", "g", "C", 5.0)], [])
    t = metrics.portfolio_totals(a).first()
    assert (t["exact_allocated_emissions_kgco2"], t["shared_overhead_emissions_kgco2"]) == (0.0, 15.0)
    assert audit.audit_region_stability(a.usage).first()[0] == 0
    assert metrics.growth_targets_wide(a).first()["current_intensity_kg_per_project"] is None


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([("a", 1.0)], "provider string, total_emissions_kgco2 double")
    with pytest.raises(ValueError, match="sku_description, product_category, usage_category"):
        cleaning.clean_bill(df)


def test_padded_headers_are_accepted(spark):
    df = spark.createDataFrame([("a", "s", "p", "u", 1.0)], BILL_DDL).toDF(
        " provider", "sku_description ", "product_category", "usage_category", "total_emissions_kgco2"
    )
    assert cleaning.clean_bill(df).columns[:2] == ["provider", "sku_description"]


@pytest.mark.parametrize(
    "text, expected",
    [("12.5%", 0.125), ("12.5", 0.125), ("5%%", 0.05), ("junk", None), ("", None), ("NA", None), ("0,5%", None),
     (" 0.5% ", 0.005), ("1e2%", 1.0), ("0%​", None), (None, None), ("-2%", -0.02)],
)
def test_parse_percent(spark, text, expected):
    df = spark.createDataFrame([("f", 1, text)], "export_file string, line_no long, emissions_pct_of_total string")
    got = cleaning.percent_shares(df).first()[C.SHARE]
    assert (got is None and expected is None) or got == pytest.approx(expected)


@pytest.mark.parametrize("bad", ["abc", "1d", "1f", "0,5"])
def test_strict_amounts_fail_on_junk(spark, bad):
    df = spark.createDataFrame(
        [("f", 1, "aws", "s", "g", "C", bad)],
        "export_file string, line_no long, provider string, sku_description string, product_category string, "
        "usage_category string, total_emissions_kgco2 string",
    )
    with pytest.raises(Exception, match="not a number"):
        cleaning.clean_bill_export(df).collect()


def test_strict_amounts_accept_missing_tokens(spark):
    rows = [("f", i, "aws", "s", "g", "C", t) for i, t in enumerate(["", " NA", "N/A", "nan", None, " 1.5 "])]
    df = spark.createDataFrame(
        rows,
        "export_file string, line_no long, provider string, sku_description string, product_category string, "
        "usage_category string, total_emissions_kgco2 string",
    )
    got = [r[C.AMOUNT] for r in cleaning.clean_bill_export(df).orderBy("line_no").collect()]
    assert got == [None, None, None, None, None, 1.5]


def test_cleaning_is_idempotent(spark):
    bill = spark.createDataFrame([(" a\t", "b\xa0 c ", None, "u", float("nan"))], BILL_DDL)
    once = cleaning.clean_bill(bill)
    twice = cleaning.clean_bill(once.drop("bill_key_provider_sku", "bill_key_full_grain"))
    assert once.collect() == twice.collect()
    row = once.first()
    assert (row["provider"], row["sku_description"], row["product_category"], row[C.AMOUNT]) == ("a", "b\xa0 c", "", None)


def test_short_region_labels(spark):
    from apportion.functions import short_region

    df = spark.createDataFrame([("eu-1.gridhost.example",), ("ops.vpn.internal.gridhost.example",), ("me-1",), ("a.b.c",)], "r string")
    got = [r[0] for r in df.select(short_region("r", ".gridhost.example")).collect()]
    assert got == ["eu-1", "ops.vpn.internal", "me-1", "a"]


def test_whitespace_collapse_counts_surplus_rows(spark):
    bill = [("a", "x  y", "g", "C", 1.0), ("a", "x y", "g", "C", 2.0), ("a", "x y", "g", "C", 3.0), ("b", "z", "g", "C", 1.0)]
    a = make(spark, bill, [])
    assert audit.audit_near_duplicates(a.bill).first()[0] == 2
    groups = audit.near_duplicate_groups(a.bill).collect()
    assert len(groups) == 1 and groups[0]["spellings"] == 2 and groups[0]["bill_rows"] == 3
    assert groups[0]["billed_emissions_kgco2"] == pytest.approx(6.0)


def test_reconciliation_row_is_one_row_with_flag(spark):
    a = make(spark, [("aws", "sku", "g", "C", 10.0)], [("aws", "sku", "p", "r", 1.0)])
    row = a.reconciliation().select(F.col("reconciled")).collect()
    assert row[0][0] is True


def test_required_columns_listed_per_table(spark, tmp_path):
    from apportion import jobs

    folder = str(tmp_path)
    spark.createDataFrame([("a", 1.0)], "provider string, total_emissions_kgco2 double").write.parquet(f"{folder}/bill_skus.parquet")
    spark.createDataFrame([("a", "b", "c", "d", 1.0)], USAGE_DDL).write.parquet(f"{folder}/project_sku_usage.parquet")
    spark.createDataFrame([(" provider ", "x")], "` provider ` string, sku_description string").write.parquet(
        f"{folder}/bill_export.parquet"
    )
    spark.createDataFrame([("a",)], "region string").write.parquet(f"{folder}/usage_export.parquet")
    got = {(r[0], r[1]) for r in jobs.check_required_columns(spark, folder).collect()}
    assert got == {
        ("bill_skus", "sku_description"), ("bill_skus", "product_category"), ("bill_skus", "usage_category"),
        ("bill_export", "product_category"), ("bill_export", "usage_category"), ("bill_export", "total_emissions_kgco2"),
        ("usage_export", "provider"), ("usage_export", "sku_description"), ("usage_export", "project"),
        ("usage_export", "emissions_pct_of_total"),
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_usage_profile_equals_the_separate_usage_audits(spark, folder):
    usage = cleaning.clean_project(read_table(spark, data_dir(folder), "project_sku_usage"))
    _assert_usage_profile_matches(usage)


def test_usage_profile_of_an_empty_table(spark):
    usage = cleaning.clean_project(read_table(spark, data_dir("odd"), "project_sku_usage")).limit(0)
    _assert_usage_profile_matches(usage)


def _assert_usage_profile_matches(usage):
    got = audit.usage_profile(usage).first().asDict()
    want = {**audit.audit_usage(usage).first().asDict(), **audit.audit_region_stability(usage).first().asDict()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12), k
