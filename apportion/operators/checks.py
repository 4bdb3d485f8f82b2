"""Declarative data tests: not-null, unique, accepted values and row expressions.

Each check returns the failing rows (or failure counts) as a DataFrame, so a
caller can report them or turn any count above zero into an error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from apportion import config as C
from apportion.operators.allocation import ALLOCATED, FLAG, METHOD, Allocation, allocation_facts
from apportion.operators.metrics import region_input_share


def _is_missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """(table_name, column_name, null_rows) for each column; NaN counts as null in doubles."""
    cols = list(columns or df.columns)
    counts = df.agg(*[F.count_if(_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows")
        )
        for i, c in enumerate(cols)
    ]
    return counts.select(F.inline(F.array(*structs)))


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null counts for every column of every raw table, before cleaning hides them."""
    parts = [null_counts(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_values(df: DataFrame, column: str, count_col: str = "occurrences") -> DataFrame:
    """Non-null values of ``column`` that occur in more than one row, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def check_unique(bill: DataFrame) -> DataFrame:
    """Full-grain bill keys that occur more than once (the grain is declared unique)."""
    return duplicate_values(bill, "bill_key_full_grain")


def rejected_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Values outside ``accepted`` (null included), with how many rows carry each."""
    bad = df.where(F.col(column).isNull() | ~F.col(column).isin(list(accepted)))
    return bad.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def check_accepted_values(overhead: DataFrame) -> DataFrame:
    return rejected_values(overhead, METHOD, [C.METHOD_OVERHEAD])


def negative_facts(a: Allocation) -> DataFrame:
    """Allocation facts with allocated < 0, i.e. failing the non-negative rule.

    With share > 0 and weight > 0, a fact can be negative only when its bill
    amount is, so the fan-out is built from negative bill lines alone and then
    filtered on the exact rule.
    """
    negative_lines = a.coverage.where(F.col(C.AMOUNT) < 0)
    facts = allocation_facts(negative_lines, a.usage, a.hot)
    return facts.where(~F.coalesce(F.col(ALLOCATED) >= 0, F.lit(True)))


def _failures(model: str, column: str, test: str, count: Column) -> Column:
    return F.struct(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(test).alias("test"),
        count.cast("long").alias("failures"),
    )


def not_null_tests(model: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """not_null failures of several columns of one model, from one aggregation."""
    counts = df.agg(*[F.count_if(_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(columns)])
    return counts.select(
        F.inline(F.array(*[_failures(model, c, "not_null", F.col(f"_n{i}")) for i, c in enumerate(columns)]))
    )


def unique_test(model: str, df: DataFrame, column: str) -> DataFrame:
    """unique failures: how many distinct non-null values occur in more than one row."""
    dup = duplicate_values(df, column)
    return dup.agg(F.count(F.lit(1)).alias("n")).select(F.inline(F.array(_failures(model, column, "unique", F.col("n")))))


def data_tests(a: Allocation) -> DataFrame:
    """The nineteen declared tests of the reporting layer, one row each with its failure count.

    Each model's not-null checks share one aggregation.
    """
    region = region_input_share(a)
    parts = [
        not_null_tests("stg_bill_skus", a.bill, ["bill_key_full_grain", C.AMOUNT]),
        unique_test("stg_bill_skus", a.bill, "bill_key_full_grain"),
        not_null_tests("stg_project_sku_usage", a.usage, ["project_id", "region", C.SHARE]),
        not_null_tests("int_project_sku_weights", a.weights, ["provider", "sku_description", C.WEIGHT]),
        not_null_tests("int_bill_match_coverage", a.coverage, ["bill_key_full_grain", C.AMOUNT, FLAG]),
        unique_test("int_bill_match_coverage", a.coverage, "bill_key_full_grain"),
        not_null_tests("int_region_input_share", region, ["region", "total_input_share", "matched_input_share"]),
        unique_test("int_region_input_share", region, "region"),
        negative_facts(a)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.inline(F.array(_failures("fct_project_emissions_exact", ALLOCATED, "expression_is_true", F.col("n"))))),
        check_accepted_values(a.overhead)
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n"))
        .select(F.inline(F.array(_failures("fct_unallocated_bill_overhead", METHOD, "accepted_values", F.col("n"))))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
