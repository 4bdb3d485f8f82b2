"""Sources and sinks lose nothing: missing sheets and columns fail, text numbers are strict, files keep values."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from apportion.operators import cleaning, ranking
from apportion.operators.allocation import Allocation
from apportion.plans import runs
from apportion.sources import sinks
from apportion.sources.exports import read_csv_export

BILL = "provider string, sku_description string, product_category string, usage_category string, total_emissions_kgco2 "
USAGE = "provider string, sku_description string, project_id string, region string, project_share_of_total "


def test_csv_keeps_microseconds_and_outer_blanks(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-exact-"), "t")
    df = spark.createDataFrame([(dt.datetime(2026, 5, 1, 10, 0, 0, 123457), "  a || ")], "t timestamp, k string")
    sinks.write_csv(df, out)
    assert sinks.read_csv(spark, out, df.schema).collect() == df.collect()


def test_amounts_held_as_text_are_read_strictly(spark):
    row = ("aws", "sku", "p", "u")
    amounts = lambda *x: cleaning.clean_bill(spark.createDataFrame([(*row, a) for a in x], BILL + "string"))
    assert [r.total_emissions_kgco2 for r in amounts("1.5", "", None).collect()] == [1.5, None, None]
    for junk in ("1d", "abc"):
        with pytest.raises(Exception, match="not a number"):
            amounts(junk).collect()


def test_usage_named_by_project_id_is_cleaned_too(spark):
    bill = spark.createDataFrame([("aws", "sku", "p", "u", 10.0)], BILL + "double")
    usage = spark.createDataFrame([(" aws", "sku\t", "p1", "r", 0.5)], USAGE + "double")
    assert [r.exact_allocated_emissions_kgco2 for r in Allocation.of(bill, usage).emissions.collect()] == [10.0]
    with pytest.raises(ValueError, match="bill: provider; project usage: region"):
        Allocation.of(bill.drop("provider"), usage.drop("region"))


def test_csv_exports_reach_the_control_totals(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    for name, text in {
        "bill.csv": "provider,sku_description,product_category,usage_category,total_emissions_kgco2\naws,s,p,u,12\n",
        "usage.csv": "provider,sku_description,project,region,emissions_pct_of_total\naws,s,p1,r,50%\n",
    }.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    bill_export, usage_export = (read_csv_export(spark, os.path.join(folder, n)) for n in ("bill.csv", "usage.csv"))
    bill = spark.createDataFrame([("aws", "s", "p", "u", 10.0)], BILL + "double")
    usage = spark.createDataFrame([("aws", "s", "p1", "r", 0.25)], (USAGE + "double").replace("project_id", "project"))
    assert cleaning.clean_bill_export(bill_export).first().total_emissions_kgco2 == 12
    for exports, expected in (
        ((bill_export, usage_export), (10, 0.25, 12, 2, 0.5, 0.25)),
        ((bill_export, None), (10, 0.25, 12, 2, None, None)),
        ((), (10, 0.25, None, None, None, None)),
    ):
        assert tuple(runs.load_sources(bill, usage, *exports).totals.first()) == expected


def test_ranks_have_no_gaps_without_exchange_reuse(spark):
    rows = 1_000_000
    df = spark.range(rows).select("id", (F.xxhash64("id") % 1000).cast("double").alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = ranking.rank_with_running_sum(df, "v", ["id"])
        assert tuple(ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()) == (rows, 1, rows)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
