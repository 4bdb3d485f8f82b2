"""Source audits: grain, key multiplicity, amounts, usage profile, key overlap.

All distinct counts are exact.  ``approx_source_audit`` gives HyperLogLog
estimates of the same counts for inputs where an exact distinct is too costly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion import config as C
from apportion.functions import collapse_whitespace, positive, sum0
from apportion.operators.allocation import USAGE_ROWS, key_stats, project_usage
from apportion.operators.metrics import row_scalar

GRAIN_COLUMNS = (
    "bill_rows",
    "bill_unique_sku_descriptions",
    "bill_unique_provider_sku",
    "bill_unique_provider_sku_product",
    "bill_unique_full_grain",
)


def audit_grain(bill: DataFrame) -> DataFrame:
    """Rows and exact distinct counts at four nested key grains of the bill."""
    return bill.agg(
        F.count(F.lit(1)).alias("bill_rows"),
        F.count_distinct("sku_description").alias("bill_unique_sku_descriptions"),
        F.count_distinct("provider", "sku_description").alias("bill_unique_provider_sku"),
        F.count_distinct("provider", "sku_description", "product_category").alias(
            "bill_unique_provider_sku_product"
        ),
        F.count_distinct(*C.BILL_TEXT).alias("bill_unique_full_grain"),
    )


def bill_key_profile(bill: DataFrame) -> DataFrame:
    """Per bill key: lines, distinct product and usage categories, billed kg."""
    return bill.groupBy(*C.KEY).agg(
        F.count(F.lit(1)).alias("bill_rows"),
        F.count_distinct("product_category").alias("product_categories"),
        F.count_distinct("usage_category").alias("usage_categories"),
        sum0(C.AMOUNT).alias("billed_emissions_kgco2"),
    )


def audit_key_multiplicity(bill: DataFrame) -> DataFrame:
    """Keys with several lines, product categories or usage categories.

    A key has several categories when its smallest and largest differ, so none are gathered.
    """
    keys = bill.groupBy(*C.KEY).agg(
        F.count(F.lit(1)).alias("bill_rows"),
        (F.min("product_category") < F.max("product_category")).alias("products_differ"),
        (F.min("usage_category") < F.max("usage_category")).alias("usages_differ"),
    )
    return keys.agg(
        F.count_if(F.col("bill_rows") > 1).alias("duplicate_provider_sku_groups"),
        F.count_if("products_differ").alias("provider_sku_multi_product_category_groups"),
        F.count_if("usages_differ").alias("provider_sku_multi_usage_category_groups"),
    )


def bill_key_conflicts(bill: DataFrame) -> DataFrame:
    """Bill keys with several lines, with how many categories each carries."""
    return bill_key_profile(bill).where(F.col("bill_rows") > 1)


def audit_amounts(bill: DataFrame, micro: float = C.MICRO_AMOUNT) -> DataFrame:
    """Zero lines, micro lines (amount <= micro, zeros and credits included) and the total."""
    amount = F.col(C.AMOUNT)
    return bill.agg(
        F.count_if(amount == 0).alias("bill_zero_emission_rows"),
        F.count_if(amount <= F.lit(micro)).alias("bill_micro_rows_leq_1e_6"),
        sum0(amount).alias("bill_total_kg"),
    )


def audit_usage(usage: DataFrame) -> DataFrame:
    """Rows, projects, active projects, regions, positive rows and the share total."""
    pos = positive(C.SHARE)
    return usage.agg(
        F.count(F.lit(1)).alias("project_rows"),
        F.count_distinct("project_id").alias("project_unique_projects"),
        F.count_distinct(F.when(pos, F.col("project_id"))).alias("project_active_projects_positive_share"),
        F.count_distinct("region").alias("project_unique_regions"),
        F.count_if(pos).alias("project_positive_rows"),
        sum0(C.SHARE).alias("project_share_total"),
    )


def project_regions(usage: DataFrame) -> DataFrame:
    """Per project: distinct regions, rows and total share."""
    return usage.groupBy("project_id").agg(
        F.count_distinct("region").alias("regions"),
        F.count(F.lit(1)).alias("usage_rows"),
        sum0(C.SHARE).alias("total_input_share"),
    )


def audit_region_stability(usage: DataFrame) -> DataFrame:
    """The largest number of distinct regions on one project (0 for an empty table)."""
    return project_regions(usage).agg(
        F.coalesce(F.max("regions"), F.lit(0)).cast("long").alias("max_regions_per_project")
    )


def projects_multi_region(usage: DataFrame) -> DataFrame:
    return project_regions(usage).where(F.col("regions") > 1)


def _collapsed(bill: DataFrame) -> DataFrame:
    return bill.withColumns({c: collapse_whitespace(c) for c in C.BILL_TEXT})


def audit_near_duplicates(bill: DataFrame) -> DataFrame:
    """Surplus rows once whitespace runs are collapsed: rows minus distinct collapsed tuples."""
    collapsed = _collapsed(bill)
    return collapsed.agg(
        (F.count(F.lit(1)) - F.count_distinct(*C.BILL_TEXT)).alias(
            "whitespace_only_near_duplicate_full_grain_groups"
        )
    )


def near_duplicate_groups(bill: DataFrame) -> DataFrame:
    """Collapsed tuples that gather more than one distinct spelling, for review."""
    spelled = bill.select(
        *[collapse_whitespace(c).alias(c) for c in C.BILL_TEXT],
        F.struct(*[F.col(c) for c in C.BILL_TEXT]).alias("_spelling"),
        C.AMOUNT,
    )
    groups = spelled.groupBy(*C.BILL_TEXT).agg(
        F.count_distinct("_spelling").alias("spellings"),
        F.count(F.lit(1)).alias("bill_rows"),
        sum0(C.AMOUNT).alias("billed_emissions_kgco2"),
    )
    return groups.where(F.col("spellings") > 1)


def key_overlap(bill: DataFrame, stats: DataFrame) -> DataFrame:
    """Distinct keys in both tables, only in the bill, only in usage (one full outer join)."""
    bill_keys = bill.select(*C.KEY).distinct().withColumn("_in_bill", F.lit(True))
    usage_keys = stats.select(*C.KEY).withColumn("_in_usage", F.lit(True))
    both = bill_keys.join(usage_keys, list(C.KEY), "full_outer")
    in_bill, in_usage = F.col("_in_bill").isNotNull(), F.col("_in_usage").isNotNull()
    return both.agg(
        F.count_if(in_bill & in_usage).alias("exact_overlap_provider_sku"),
        F.count_if(in_bill & ~in_usage).alias("bill_only_provider_sku"),
        F.count_if(~in_bill & in_usage).alias("project_only_provider_sku"),
    )


def orphan_share(bill: DataFrame, stats: DataFrame) -> DataFrame:
    """Usage share on keys absent from the bill, from the per-key weights (pre-aggregated)."""
    orphans = stats.join(bill.select(*C.KEY).distinct(), list(C.KEY), "left_anti")
    return orphans.agg(sum0(C.WEIGHT).alias("project_only_share_total"))


SOURCE_AUDIT_COLUMNS = (
    *GRAIN_COLUMNS,
    "duplicate_provider_sku_groups",
    "provider_sku_multi_product_category_groups",
    "provider_sku_multi_usage_category_groups",
    "bill_zero_emission_rows",
    "bill_micro_rows_leq_1e_6",
    "bill_total_kg",
    "project_rows",
    "project_unique_projects",
    "project_active_projects_positive_share",
    "project_unique_regions",
    "project_positive_rows",
    "project_share_total",
    "max_regions_per_project",
    "exact_overlap_provider_sku",
    "bill_only_provider_sku",
    "project_only_provider_sku",
    "project_only_share_total",
    "whitespace_only_near_duplicate_full_grain_groups",
)


def bill_profile(bill: DataFrame, micro: float = C.MICRO_AMOUNT) -> DataFrame:
    """Every per-row bill metric of the audit: grain counts, amounts, near duplicates.

    Each grain is counted over the groups of the next finer one, so no line is expanded
    once per distinct count, and a bill gathered by key only moves one row per key.
    """
    amount = F.col(C.AMOUNT)
    sums = ("bill_rows", "bill_zero_emission_rows", "bill_micro_rows_leq_1e_6", "bill_total_kg")
    groups = bill.groupBy(*C.BILL_TEXT).agg(
        F.count(F.lit(1)).alias("bill_rows"),
        F.count_if(amount == 0).alias("bill_zero_emission_rows"),
        F.count_if(amount <= F.lit(micro)).alias("bill_micro_rows_leq_1e_6"),
        sum0(amount).alias("bill_total_kg"),
    )
    for grain, finer in (
        (C.BILL_TEXT[:3], "bill_unique_full_grain"),
        (C.KEY, "bill_unique_provider_sku_product"),
        (("sku_description",), "bill_unique_provider_sku"),
        ((), "bill_unique_sku_descriptions"),
    ):
        groups = groups.groupBy(*grain).agg(
            F.count(F.lit(1)).alias(finer), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]
        )
        sums = (*sums, finer)
    near = row_scalar(audit_near_duplicates(bill))
    name = "whitespace_only_near_duplicate_full_grain_groups"
    return groups.withColumn(name, near[name])


def usage_profile(usage: DataFrame, projects: DataFrame | None = None) -> DataFrame:
    """Every usage metric of the audit, from the usage summed by :func:`project_usage`.

    A caller that has those sums gives them as ``projects``; ``usage`` is not read then.

    Projects and regions are counted over the sums, so no usage row is expanded once per
    distinct count.  The totals and the per-project figures (a scalar subquery) each read
    the sums once.
    """
    sums = projects if projects is not None else project_usage(usage)
    cells = sums.groupBy("project_id", "region").agg(
        F.sum(USAGE_ROWS).alias("rows"),
        sum0(F.when(positive(C.SHARE), F.col(USAGE_ROWS))).cast("long").alias("positive_rows"),
        F.sum(C.SHARE).alias("share"),
    )
    projects = cells.groupBy("project_id").agg(
        F.count("region").alias("regions"), F.max(F.col("positive_rows") > 0).alias("active")
    )
    per_project = row_scalar(
        projects.agg(
            F.count("project_id").alias("project_unique_projects"),
            F.count_if(F.col("active") & F.col("project_id").isNotNull()).alias(
                "project_active_projects_positive_share"
            ),
            F.coalesce(F.max("regions"), F.lit(0)).cast("long").alias("max_regions_per_project"),
        )
    )
    totals = cells.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("project_rows"),
        F.count_distinct("region").alias("project_unique_regions"),
        F.coalesce(F.sum("positive_rows"), F.lit(0)).alias("project_positive_rows"),
        sum0("share").alias("project_share_total"),
    )
    return totals.select(
        "project_rows",
        per_project["project_unique_projects"].alias("project_unique_projects"),
        per_project["project_active_projects_positive_share"].alias("project_active_projects_positive_share"),
        "project_unique_regions",
        "project_positive_rows",
        "project_share_total",
        per_project["max_regions_per_project"].alias("max_regions_per_project"),
    )


def key_sets(bill: DataFrame, stats: DataFrame) -> DataFrame:
    """Key overlap counts and the orphan share from one full outer join of the key sets."""
    bill_keys = bill.select(*C.KEY).distinct().withColumn("_in_bill", F.lit(True))
    both = bill_keys.join(stats.select(*C.KEY, C.WEIGHT), list(C.KEY), "full_outer")
    in_bill, in_usage = F.col("_in_bill").isNotNull(), F.col(C.WEIGHT).isNotNull()
    return both.agg(
        F.count_if(in_bill & in_usage).alias("exact_overlap_provider_sku"),
        F.count_if(in_bill & ~in_usage).alias("bill_only_provider_sku"),
        F.count_if(~in_bill & in_usage).alias("project_only_provider_sku"),
        sum0(F.when(~in_bill, F.col(C.WEIGHT))).alias("project_only_share_total"),
    )


def source_audit(
    bill: DataFrame, usage: DataFrame, stats: DataFrame | None = None, micro: float = C.MICRO_AMOUNT, projects: DataFrame | None = None
) -> DataFrame:
    """The 23-metric audit record of both sources, as one row.

    ``stats`` and ``projects`` are the usage summed by key and by project, if a caller has them.

    One pass per grain: the bill rows, the bill keys, the usage rows (summed per
    project and region) and the two key sets; the one-row results are combined
    through scalar subqueries.
    """
    stats = stats if stats is not None else key_stats(usage)
    parts = [
        audit_key_multiplicity(bill),
        usage_profile(usage, projects),
        key_sets(bill, stats),
    ]
    base = bill_profile(bill, micro)
    for part in parts:
        record = row_scalar(part)
        base = base.withColumns({c: record[c] for c in part.columns})
    return base.select(*SOURCE_AUDIT_COLUMNS)


def approx_source_audit(bill: DataFrame, usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the audit's distinct counts, relative standard deviation ``rsd``.

    One pass over each table with no shuffle of distinct values; row counts are exact.
    """
    pos = positive(C.SHARE)
    b = bill.agg(
        F.count(F.lit(1)).cast("double").alias("bill_rows"),
        F.approx_count_distinct(F.struct(*C.KEY), rsd).cast("double").alias("bill_unique_provider_sku"),
        F.approx_count_distinct(F.struct(*C.BILL_TEXT), rsd).cast("double").alias("bill_unique_full_grain"),
    )
    u = row_scalar(
        usage.agg(
            F.count(F.lit(1)).cast("double").alias("project_rows"),
            F.approx_count_distinct("project_id", rsd).cast("double").alias("project_unique_projects"),
            F.approx_count_distinct(F.when(pos, F.col("project_id")), rsd)
            .cast("double")
            .alias("project_active_projects_positive_share"),
            F.approx_count_distinct("region", rsd).cast("double").alias("project_unique_regions"),
        )
    )
    return b.select(
        "bill_rows",
        "bill_unique_provider_sku",
        "bill_unique_full_grain",
        u["project_rows"].alias("project_rows"),
        u["project_unique_projects"].alias("project_unique_projects"),
        u["project_active_projects_positive_share"].alias("project_active_projects_positive_share"),
        u["project_unique_regions"].alias("project_unique_regions"),
    )


def orphan_keys(bill: DataFrame, stats: DataFrame) -> DataFrame:
    """Usage keys absent from the bill, with their usage rows and share, largest share first."""
    orphans = stats.join(bill.select(*C.KEY).distinct(), list(C.KEY), "left_anti")
    return orphans.select(
        *C.KEY, F.col(USAGE_ROWS).alias("usage_rows"), F.col(C.WEIGHT).alias("total_project_share_for_sku")
    ).orderBy(F.desc("total_project_share_for_sku"), *C.KEY)
