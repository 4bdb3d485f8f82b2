"""A folder with both kinds of CSV export; the files are made up for the tests."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from apportion import config as C
from apportion.plans.export_loads import load_csv_exports
from apportion.sources.exports import BILL_FILES, read_export_folder
from apportion.sources.tables import read_table
from tests.conftest import data_dir

BILL = [*C.BILL_EXPORT_REQUIRED]
USAGE = [*C.USAGE_EXPORT_REQUIRED]


def folder(files):
    path = tempfile.mkdtemp(prefix="exports-")
    for name, rows in files.items():
        with open(os.path.join(path, name), "w", newline="", encoding="utf-8") as f:
            csv.writer(f).writerows(rows)
    return path


def totals(spark, path):
    sheets = (read_table(spark, data_dir("sf0.001"), t).limit(0) for t in ("bill_skus", "project_sku_usage"))
    return {r.export_file: tuple(r)[1:] for r in load_csv_exports(spark, path, *sheets).totals.collect()}


def test_records_with_line_breaks_commas_and_quotes_stay_whole(spark):
    text = 'VM, "large"\nsecond line\n\nthird'
    path = folder(
        {
            "a-skus.csv": [BILL, ["cloud", text, "c", "u", "1.5"], ["cloud", text, "c", "u", ""], ["cloud", "disk", "c\nd", "u", " 2 "]],
            "b-skus.csv": [["Note", *reversed(BILL)], ["x,y", "4", "u", "c", "disk", "cloud"]],
            "a-projects.csv": [USAGE, ["cloud", text, "p\nq", "r", "50%"], ["cloud", "disk", "p", "r", "0,5%"]],
            "empty-projects.csv": [USAGE],
            "other.csv": [["unrelated"]],
        }
    )
    assert totals(spark, path) == {
        "a-skus.csv": ("bill", 3, 1, 3.5, 2, None),
        "b-skus.csv": ("bill", 1, 0, 4.0, 1, None),
        "a-projects.csv": ("usage", 2, 1, 0.5, 2, None),
        "empty-projects.csv": ("usage", 0, 0, 0.0, 0, None),
    }
    lines = read_export_folder(spark, path, BILL_FILES, C.BILL_EXPORT_REQUIRED).orderBy("export_file", "line_no").collect()
    assert [(r.export_file, r.line_no) for r in lines] == [("a-skus.csv", 1), ("a-skus.csv", 2), ("a-skus.csv", 3), ("b-skus.csv", 1)]
    assert lines[0].sku_description == text


def test_one_kind_of_export_is_enough(spark):
    assert totals(spark, folder({"a-projects.csv": [USAGE, ["c", "s", "p", "r", "10"]]})) == {"a-projects.csv": ("usage", 1, 0, 0.1, 1, None)}
    assert totals(spark, folder({})) == {}


def test_missing_columns_and_junk_amounts_fail(spark):
    with pytest.raises(Exception, match="a-skus.csv is missing required columns: sku_description, total_emissions_kgco2"):
        totals(spark, folder({"a-skus.csv": [["provider", "product_category", "usage_category"], ["a", "b", "c"]]}))
    with pytest.raises(Exception, match="not a number"):
        totals(spark, folder({"a-skus.csv": [BILL, ["cloud", "vm", "c", "u", "12kg"]]}))
