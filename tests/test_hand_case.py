"""A small bill and usage table whose every result is worked out by hand.

The rows are made up for the test.  Bill row 3 has padded keys and row 5 an
inner double space; one usage key has no bill line.
"""

from __future__ import annotations

import math

import pytest

from apportion import config as C
from apportion.operators import audit, metrics, ranking
from apportion.operators.allocation import Allocation

BILL = [
    ("aws", "Data Transfer Out EU", "grid", "Data Transfer", 100.0),
    ("aws", "Data Transfer Out EU", "dedicated", "Data Transfer", 60.0),
    (" aws", "i3.4xlarge hour ", "grid", "Compute", 200.0),
    ("gcp", "Snapshot storage", "grid", "Storage", 80.0),
    ("gcp", "Snapshot  storage", "grid", "Storage", 20.0),
    ("azure", "i3x4xlarge support", "Uncategorized", "Other", 40.0),
    ("aws", "Idle address", "grid", "Other", 0.0),
]
BILL_DDL = "provider string, sku_description string, product_category string, usage_category string, total_emissions_kgco2 double"

USAGE = [
    ("aws", "Data Transfer Out EU", "p1", "eu-1", 0.25),
    ("aws", "Data Transfer Out EU", "p2", "us-1", 0.125),
    ("aws", "Data Transfer Out EU", "p3", "admin", 0.125),
    ("aws", "Data Transfer Out EU", "p4", "ap-1", 0.0),
    ("aws", "i3.4xlarge hour", "p1", "eu-1", 0.0625),
    ("aws", "i3.4xlarge hour", "p2", "us-1", 0.1875),
    ("gcp", "Snapshot storage", "p4", "ap-1", 0.0),
    ("aws", "Idle address", "p5", "ca-1", 0.03125),
    ("gcp", "Orphan SKU", "p6", "ap-1", 0.21875),
]
USAGE_DDL = "provider string, sku_description string, project string, region string, project_share_of_total double"


@pytest.fixture(scope="module")
def alloc(spark):
    bill = spark.createDataFrame(BILL, BILL_DDL)
    usage = spark.createDataFrame(USAGE, USAGE_DDL)
    return Allocation.of(bill, usage)


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_project_emissions_and_ranks(alloc):
    hot = rows_by(ranking.project_hotspots(alloc.emissions), "project_id")
    assert {p: r["rank"] for p, r in hot.items()} == {"p2": 1, "p1": 2, "p3": 3, "p5": 4}
    assert hot["p2"]["exact_allocated_emissions_kgco2"] == pytest.approx(190)
    assert hot["p1"]["exact_allocated_emissions_kgco2"] == pytest.approx(130)
    assert hot["p3"]["exact_allocated_emissions_kgco2"] == pytest.approx(40)
    assert hot["p5"]["exact_allocated_emissions_kgco2"] == pytest.approx(0)
    assert hot["p2"]["cumulative_share"] == pytest.approx(190 / 360)
    assert hot["p1"]["cumulative_share"] == pytest.approx(320 / 360)
    assert hot["p5"]["cumulative_share"] == pytest.approx(1)
    shares = rows_by(alloc.emissions, "project_id")
    assert shares["p2"]["matched_input_share"] == pytest.approx(0.4375)
    assert shares["p1"]["matched_input_share"] == pytest.approx(0.5625)
    assert shares["p3"]["matched_input_share"] == pytest.approx(0.25)
    assert shares["p5"]["matched_input_share"] == pytest.approx(0.03125)


def test_totals_ledger_and_facts(alloc):
    t = metrics.portfolio_totals(alloc).first()
    assert t["total_billed_emissions_kgco2"] == pytest.approx(500)
    assert t["exact_allocated_emissions_kgco2"] == pytest.approx(360)
    assert t["shared_overhead_emissions_kgco2"] == pytest.approx(140)
    assert alloc.overhead.count() == 3
    assert alloc.ledger.count() == 14
    assert alloc.facts.count() == 9
    assert alloc.reconciliation().first()["reconciled"] is True


def test_regions(alloc):
    idx = rows_by(metrics.region_proxy_index(alloc), "region")
    expected = {
        "ca-1": (0.03125, 0.03125, 0.0, 0.0, False, 0.0),
        "admin": (0.125, 0.125, 40.0, 320.0, False, 0.625),
        "eu-1": (0.3125, 0.3125, 130.0, 416.0, True, 0.8125),
        "us-1": (0.3125, 0.3125, 190.0, 608.0, True, 1.1875),
        "ap-1": (0.21875, 0.0, 0.0, None, False, None),
    }
    assert set(idx) == set(expected)
    for region, (total, matched, kg, intensity, material, index) in expected.items():
        r = idx[region]
        assert r["total_input_share"] == pytest.approx(total)
        assert r["matched_input_share"] == pytest.approx(matched)
        assert r["exact_allocated_emissions_kgco2"] == pytest.approx(kg)
        assert r["is_material_customer_region"] is material
        for got, want in ((r["proxy_intensity_kg_per_input_share"], intensity), (r["proxy_index_vs_material_avg"], index)):
            assert (got is None and want is None) or got == pytest.approx(want)


def test_keys_audit_and_levers(alloc):
    ov = audit.key_overlap(alloc.bill, alloc.stats).first()
    assert (ov["exact_overlap_provider_sku"], ov["bill_only_provider_sku"], ov["project_only_provider_sku"]) == (4, 2, 1)
    assert audit.orphan_share(alloc.bill, alloc.stats).first()[0] == pytest.approx(0.21875)
    assert audit.audit_key_multiplicity(alloc.bill).first()["duplicate_provider_sku_groups"] == 1
    amounts = audit.audit_amounts(alloc.bill).first()
    assert (amounts["bill_zero_emission_rows"], amounts["bill_micro_rows_leq_1e_6"]) == (1, 1)
    assert audit.audit_near_duplicates(alloc.bill).first()[0] == 1
    levers = rows_by(metrics.reduction_levers(alloc.bill), "lever")
    assert [levers[n]["baseline_emissions_kgco2"] for n in (lv.name for lv in C.DEFAULT_LEVERS)] == [160, 200, 100]
    assert [levers[n]["illustrative_saving_kgco2"] for n in (lv.name for lv in C.DEFAULT_LEVERS)] == pytest.approx(
        [16, 30, 10]
    )


def test_growth_and_concentration(alloc):
    counts = metrics.project_counts(alloc.usage).first()
    assert (counts["projects_total"], counts["projects_with_positive_share"]) == (6, 5)
    wide = metrics.growth_targets_wide(alloc).first()
    assert wide["next_year_projects"] == 7
    hot = ranking.project_hotspots(alloc.emissions)
    n = metrics.project_counts(alloc.usage).select("projects_total").scalar()
    conc = ranking.project_concentration(hot, n).first()
    assert conc["top_10_project_concentration"] == pytest.approx(1)
    assert conc["top_1pct_project_concentration"] == pytest.approx(190 / 360)
    assert conc["top_5pct_project_concentration"] == pytest.approx(190 / 360)
    summary = metrics.calculation_summary(alloc, ranking.project_concentration(hot, n)).first()
    assert summary["projects_with_exact_allocation"] == 4
    assert summary["required_intensity_reduction_share"] == pytest.approx(1 / 7)
    assert not math.isnan(summary["current_active_project_intensity"])
