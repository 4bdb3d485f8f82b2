"""Properties: conservation, invariance to partitioning and hot-key splitting, exact distributed ranks."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from apportion import config as C
from apportion.operators import audit, metrics, ranking
from apportion.operators.allocation import Allocation, check_reconciled
from apportion.plans import runs
from apportion.sources.tables import read_table
from tests.conftest import data_dir

BILL_DDL = "provider string, sku_description string, product_category string, usage_category string, total_emissions_kgco2 double"
USAGE_DDL = "provider string, sku_description string, project string, region string, project_share_of_total double"

keys = st.sampled_from(["a", "b", "c", " a", "A"])
bill_rows = st.lists(
    st.tuples(st.just("p"), keys, st.sampled_from(["g", "d"]), st.sampled_from(["C", "S"]),
              st.one_of(st.none(), st.floats(-5, 100, allow_nan=False))),
    max_size=12,
)
usage_rows = st.lists(
    st.tuples(st.just("p"), keys, st.sampled_from(["p1", "p2", "p3"]), st.sampled_from(["r1", "r2"]),
              st.one_of(st.none(), st.floats(0, 1, allow_nan=False))),
    max_size=12,
)

# A skew policy that splits every key with more than two usage rows, to exercise salting.
TINY_TASKS = C.Settings(skew=C.SkewPolicy(hot_share=0.0, rows_per_task=2))


def emissions_map(a):
    return {(r["project_id"], r["region"]): (r[2], r[3]) for r in a.emissions.collect()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bill=bill_rows, usage=usage_rows)
def test_conservation_and_salting_invariance(spark, bill, usage):
    b = spark.createDataFrame(bill, BILL_DDL)
    u = spark.createDataFrame(usage, USAGE_DDL)
    plain = Allocation.of(b, u)
    salted = Allocation.of(b, u, TINY_TASKS)
    assert check_reconciled(plain.coverage, plain.emissions)["reconciled"]
    p, s = emissions_map(plain), emissions_map(salted)
    assert p.keys() == s.keys()
    for k in p:
        assert p[k][0] == pytest.approx(s[k][0], rel=1e-9, abs=1e-12)
        assert p[k][1] == pytest.approx(s[k][1], rel=1e-9, abs=1e-12)
    assert plain.facts.count() == salted.facts.count()
    assert plain.ledger.count() == salted.ledger.count()
    # Facts grouped by project equal the pre-aggregated project totals.
    grouped = {
        (r[0], r[1]): r[2]
        for r in plain.facts.groupBy("project_id", "region").agg(F.sum("allocated_emissions_kgco2")).collect()
    }
    for k, v in grouped.items():
        assert (v or 0.0) == pytest.approx(p[k][0], rel=1e-9, abs=1e-12)


def test_salting_matches_plain_plan_on_real_tables(spark):
    folder = data_dir("odd")
    bill, usage = read_table(spark, folder, "bill_skus"), read_table(spark, folder, "project_sku_usage")
    plain = Allocation.of(bill, usage)
    salted = Allocation.of(bill, usage, C.Settings(skew=C.SkewPolicy(hot_share=0.0, rows_per_task=50)))
    assert salted.hot.count() > 0
    p, s = emissions_map(plain), emissions_map(salted)
    assert p.keys() == s.keys()
    for k in p:
        assert p[k][0] == pytest.approx(s[k][0], rel=1e-9, abs=1e-12)
    assert plain.facts.count() == salted.facts.count()
    assert plain.ledger.count() == salted.ledger.count()
    assert plain.matched_usage.count() == salted.matched_usage.count()
    pr = {r[0]: r[2] for r in metrics.region_input_share(plain).collect()}
    sr = {r[0]: r[2] for r in metrics.region_input_share(salted).collect()}
    assert pr.keys() == sr.keys() and all(pr[k] == pytest.approx(sr[k]) for k in pr)


def test_tables_gathered_by_key_give_the_same_results(spark):
    folder = data_dir("odd")
    bill, usage = read_table(spark, folder, "bill_skus"), read_table(spark, folder, "project_sku_usage")
    plain = Allocation.of(bill, usage)
    p = emissions_map(plain)
    pr = {r[0]: tuple(r)[1:] for r in metrics.region_input_share(plain).collect()}
    for policy in (C.SkewPolicy(), C.SkewPolicy(hot_share=0.0, rows_per_task=50)):
        a = runs.materialize_by_key(Allocation.of(bill, usage, C.Settings(skew=policy)))
        try:
            assert (a.hot is not None) == (policy.rows_per_task == 50)
            g = emissions_map(a)
            assert p.keys() == g.keys()
            assert all(p[k] == pytest.approx(g[k], rel=1e-9, abs=1e-12) for k in p)
            gr = {r[0]: tuple(r)[1:] for r in metrics.region_input_share(a).collect()}
            assert pr.keys() == gr.keys() and all(pr[k] == pytest.approx(gr[k]) for k in pr)
            want = audit.source_audit(plain.bill, plain.usage).first().asDict()
            got = audit.source_audit(a.bill, a.usage, a.stats, projects=a.projects).first().asDict()
            assert got == pytest.approx(want)
            a.check_reconciled()
        finally:
            runs.release(a)


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    bill, usage = read_table(spark, folder, "bill_skus"), read_table(spark, folder, "project_sku_usage")
    one = emissions_map(Allocation.of(bill.coalesce(1), usage.coalesce(1)))
    many = emissions_map(Allocation.of(bill.repartition(7), usage.repartition(13)))
    assert one.keys() == many.keys()
    assert all(one[k][0] == pytest.approx(many[k][0], rel=1e-9, abs=1e-12) for k in one)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_distributed_rank_equals_single_window(spark, partitions):
    rows = [(f"p{i % 37}", f"r{i % 3}", float((i * 7919) % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "project_id string, region string, v double").dropDuplicates(["project_id", "region"])
    ranked = ranking.rank_with_running_sum(df, "v", ["project_id", "region"], partitions=partitions)
    w = Window.orderBy(F.desc("v"), "project_id", "region")
    naive = df.withColumn("rank", F.row_number().over(w)).withColumn(
        "_running", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    got = {(r["project_id"], r["region"]): (r["rank"], r["_running"]) for r in ranked.collect()}
    want = {(r["project_id"], r["region"]): (r["rank"], r["_running"]) for r in naive.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1])


def test_cumulative_share_ends_at_one(spark):
    folder = data_dir("sf0.001")
    a = Allocation.of(read_table(spark, folder, "bill_skus"), read_table(spark, folder, "project_sku_usage"))
    hot = ranking.project_hotspots(a.emissions).orderBy("rank").collect()
    ranks = [r["rank"] for r in hot]
    assert ranks == list(range(1, len(hot) + 1))
    shares = [r["cumulative_share"] for r in hot]
    assert all(x <= y + 1e-12 for x, y in zip(shares, shares[1:]))
    assert shares[-1] == pytest.approx(1.0)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximate_audit_within_five_percent(spark, folder):
    from apportion.operators import audit

    where = data_dir(folder)
    a = Allocation.of(read_table(spark, where, "bill_skus"), read_table(spark, where, "project_sku_usage"))
    approx = audit.approx_source_audit(a.bill, a.usage).first().asDict()
    exact = {**audit.audit_grain(a.bill).first().asDict(), **audit.audit_usage(a.usage).first().asDict()}
    assert approx["bill_rows"] == exact["bill_rows"]
    assert approx["project_rows"] == exact["project_rows"]
    for name in ("bill_unique_provider_sku", "bill_unique_full_grain", "project_unique_projects",
                 "project_active_projects_positive_share", "project_unique_regions"):
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name], name
