"""Formula checks against the figures of a published run of this analysis.

Only the formulas are checked: the run's inputs are not available, so each test
feeds in published inputs (totals, counts, the first columns of a table) and
compares the derived published figures at a relative tolerance of 1e-9.
"""

from __future__ import annotations

import pytest

from apportion.operators import metrics
from apportion.operators.allocation import Allocation

BILLED = 893045.0173278842
PROJECTS, ACTIVE = 4944, 4863

# Published region table: region, total share, matched share, allocated kg, then the
# coverage, intensity, material flag and index derived from them.
REGIONS = [
    ("eu-5.example", 0.055524391077095774, 0.05319036610360683, 14670.460919022207, 0.9579639699200276, 275810.48963728425, True, 0.4686294047595659),
    ("au.example", 0.16570836429841196, 0.1570724230006482, 56040.55673209234, 0.9478846989147033, 356781.64035109506, True, 0.6062074287557234),
    ("us.example", 0.12392257928943179, 0.11509567161671398, 63922.261282722924, 0.9287707879925432, 555383.7115229992, True, 0.9436520651787358),
    ("eu-2.example", 0.1119720440350248, 0.11050450178237675, 65182.05400731848, 0.9868936727439842, 589858.8107811705, True, 1.0022286815562724),
    ("us-2.example", 0.19639438076511004, 0.1884438708998307, 118665.01173089523, 0.9595176306251437, 629710.1156130085, True, 1.069940004960963),
    ("eu.example", 0.07627729941187483, 0.06977701775296594, 44110.811188022824, 0.9147809150425044, 632168.1924582948, True, 1.0741165215625423),
    ("eu-4.example", 0.12773229792212687, 0.12651014347810577, 82626.77111528415, 0.9904319074822705, 653123.685134258, True, 1.1097219841107389),
    ("eu-3.example", 0.06590679890071018, 0.06174422101450278, 40764.25373356189, 0.9368414495069257, 660211.6451349672, True, 1.1217651318549027),
    ("ca-1.example", 0.06828720087245872, 0.06644403067888273, 72420.8841884826, 0.9730085554829152, 1089953.2049535855, True, 1.8519387073526727),
    ("admin.example", 0.008057390347042219, 0.0005640638144777373, 1178.497205765105, 0.07000576988116246, 2089297.6566069343, False, 3.549924147079674),
    ("us.dev.vpn.internal.example", 0.0002172530806557968, 3.3093173992073676e-06, 10.325662202588253, 0.015232545330164769, 3120178.863792699, False, 5.301493665471122),
]

# Published usage categories: billed kg, matched kg, share of the bill, matched share.
CATEGORIES = [
    ("Compute", 306560.11807142856, 202658.49151428568, 0.3432751004968365, 0.661072590881069),
    ("Data Transfer", 286880.68740659824, 281393.3162067703, 0.3212387750227703, 0.9808722878858324),
    ("Storage", 264185.5271269858, 75540.08004431428, 0.2958255429468336, 0.2859357242836566),
    ("Other", 35418.68472287165, 0.0, 0.039660581533559544, 0.0),
]


def test_region_index_from_published_totals(spark):
    base = spark.createDataFrame(
        [r[:4] for r in REGIONS],
        "region string, total_input_share double, matched_input_share double, exact_allocated_emissions_kgco2 double",
    )
    got = {r["region"]: r for r in metrics.index_regions(metrics.intensity_of(base)).collect()}
    assert sum(1 for r in got.values() if r["is_material_customer_region"]) == 9
    for region, _, _, _, coverage, intensity, material, index in REGIONS:
        r = got[region]
        assert r["exact_input_coverage"] == pytest.approx(coverage, rel=1e-9)
        assert r["proxy_intensity_kg_per_input_share"] == pytest.approx(intensity, rel=1e-9)
        assert r["is_material_customer_region"] is material
        assert r["proxy_index_vs_material_avg"] == pytest.approx(index, rel=1e-9)


def _allocation_with(spark, projects: int, active: int, billed: float) -> Allocation:
    """One bill line of ``billed`` kg and ``projects`` usage rows, ``active`` of them positive."""
    bill = spark.createDataFrame(
        [("p", "sku", "g", "C", billed)],
        "provider string, sku_description string, product_category string, usage_category string, "
        "total_emissions_kgco2 double",
    )
    usage = spark.createDataFrame(
        [("p", "sku", f"prj-{i:05d}", "r", 1.0 if i < active else 0.0) for i in range(projects)],
        "provider string, sku_description string, project string, region string, project_share_of_total double",
    )
    return Allocation.of(bill, usage)


def test_growth_scenarios_from_published_totals(spark):
    a = _allocation_with(spark, PROJECTS, ACTIVE, BILLED)
    rows = {r["scenario"]: r for r in metrics.growth_targets(a).collect()}
    assert rows["business_as_usual_plus_20pct_projects"]["projects"] == 5933
    assert rows["business_as_usual_plus_20pct_projects"]["total_emissions_kgco2"] == pytest.approx(1071690.1472100196, rel=1e-9)
    assert rows["current_baseline"]["intensity_kg_per_project"] == pytest.approx(180.63208279285683, rel=1e-9)
    assert rows["flat_absolute_emissions_target"]["intensity_kg_per_project"] == pytest.approx(150.52166144073558, rel=1e-9)


def test_intensities_from_published_totals(spark):
    a = _allocation_with(spark, PROJECTS, ACTIVE, BILLED)
    g = metrics.growth_figures(a).first()
    assert BILLED / g["active"] == pytest.approx(183.6407602977, rel=1e-9)
    assert 1 - g["n"] / g["n2"] == pytest.approx(0.1666947581, rel=1e-9)


def test_category_shares_from_published_totals(spark):
    rows = []
    for category, billed, matched, _, _ in CATEGORIES:
        rows.append(("p", f"{category} matched", "g", category, matched))
        rows.append(("p", f"{category} other", "g", category, billed - matched))
    bill = spark.createDataFrame(
        rows, "provider string, sku_description string, product_category string, usage_category string, total_emissions_kgco2 double"
    )
    usage = spark.createDataFrame(
        [("p", f"{c} matched", "prj", "r", 1.0) for c, *_ in CATEGORIES if c != "Other"],
        "provider string, sku_description string, project string, region string, project_share_of_total double",
    )
    a = Allocation.of(bill, usage)
    mix = {r["usage_category"]: r for r in metrics.category_mix(a.bill, "usage_category").collect()}
    cov = {r["usage_category"]: r for r in metrics.category_coverage(a.coverage, "usage_category").collect()}
    for category, billed, matched, share, matched_share in CATEGORIES:
        assert mix[category]["share_of_total"] == pytest.approx(share, rel=1e-9)
        assert cov[category]["matched_share"] == pytest.approx(matched_share, rel=1e-9, abs=1e-12)
    assert a.check_reconciled()["reconciled"]
