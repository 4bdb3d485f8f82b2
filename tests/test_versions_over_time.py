"""Histories, versions and key repairs on a few lines worked out by hand; the data is made up."""

from __future__ import annotations

import datetime as dt

from apportion.operators import cleaning, repairs
from apportion.operators.allocation import sku_weights

BILL = "source_file string, file_modified timestamp, sheet_row long, provider string, sku_description string, product_category string, usage_category string, total_emissions_kgco2 double"
USAGE = "source_file string, file_modified timestamp, sheet_row long, provider string, sku_description string, project string, region string, project_share_of_total double"


def at(month, day=5):
    return dt.datetime(2026, month, day)


def bill(spark, *rows):
    return cleaning.clean_bill(spark.createDataFrame([(f, m, n, "cloud", sku, "c", "u", kg) for f, m, n, sku, kg in rows], BILL))


def usage(spark, *rows):
    return cleaning.clean_project(spark.createDataFrame([(f, m, n, "cloud", sku, p, "r", share) for f, m, n, sku, p, share in rows], USAGE))


def test_keys_are_proposed_for_repair_if_only_case_or_white_space_differs(spark):
    b = bill(spark, ("a", at(1), 2, "Big  VM\u200b", 3.0), ("a", at(1), 3, "Big  VM\u200b", None), ("a", at(1), 4, "disk", 1.0), ("a", at(1), 5, "bigvm", 1.0), ("a", at(1), 6, "IDLE", 1.0))
    u = usage(spark, ("a", at(1), 2, "big vm", "p", 0.5), ("a", at(1), 3, "BIG vm", "p", 0.25), ("a", at(1), 4, "disk", "p", 0.1), ("a", at(1), 5, "idle", "p", 0.0))
    rows = sorted(tuple(r) for r in repairs.key_repair_candidates(b, sku_weights(u)).collect())
    assert rows == [
        ("cloud", "Big  VM\u200b", "cloud", "BIG vm", 2, 3.0, 0.25),
        ("cloud", "Big  VM\u200b", "cloud", "big vm", 2, 3.0, 0.5),
    ]
