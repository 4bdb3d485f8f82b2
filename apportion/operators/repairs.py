"""Proposals for correcting keys whose text keeps them from matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apportion import config as C
from apportion.functions import collapse_whitespace, positive, sum0

ZERO_WIDTH_SPACE = "\u200b"


def comparison_form(text: str | Column) -> Column:
    """Text without zero-width spaces, in lower case and with single blanks; for comparison only."""
    text = F.col(text) if isinstance(text, str) else text
    return collapse_whitespace(F.lower(F.replace(text, F.lit(ZERO_WIDTH_SPACE), F.lit(""))))


def key_repair_candidates(bill: DataFrame, weights: DataFrame) -> DataFrame:
    """Unmatched bill keys beside used keys that differ only in case or white space.

    ``weights`` holds the weight of every usage key.  The keys meet on their comparison
    form, so no two keys are compared that do not agree.  Each pair carries what the bill
    key's lines would allocate if its text were corrected; nothing is reallocated.
    """
    form = [comparison_form(c).alias(f"_{c}") for c in C.KEY]
    used = weights.where(positive(C.WEIGHT)).select(*form, *[F.col(c).alias(f"usage_{c}") for c in C.KEY], F.col(C.WEIGHT).alias("usage_weight"))
    billed = bill.groupBy(*C.KEY).agg(F.count("*").alias("bill_rows"), sum0(C.AMOUNT).alias("billed_emissions_kgco2"))
    unmatched = billed.join(weights.where(positive(C.WEIGHT)), list(C.KEY), "left_anti")
    pairs = unmatched.select(*form, *[F.col(c).alias(f"bill_{c}") for c in C.KEY], "bill_rows", "billed_emissions_kgco2").join(used, [f"_{c}" for c in C.KEY])
    return pairs.select("bill_provider", "bill_sku_description", "usage_provider", "usage_sku_description", "bill_rows", "billed_emissions_kgco2", "usage_weight")
