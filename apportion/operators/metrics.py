"""Portfolio metrics: totals, category mix and coverage, regions, growth scenarios, levers.

One-row results combine totals from different inputs through scalar subqueries
(``DataFrame.scalar()``), which Spark evaluates once and inlines; nothing is
collected to the driver and no table is joined to every row of another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apportion import config as C
from apportion.functions import positive, safe_ratio, scaled_count, search, sum0
from apportion.operators.allocation import (
    FLAG,
    KG,
    MATCHED_SHARE,
    Allocation,
    matched_keys,
    salts,
)
from apportion.operators.skew import salted_join


def row_scalar(one_row: DataFrame) -> Column:
    """A one-row DataFrame as a struct-valued scalar subquery, evaluated once.

    Use ``row_scalar(df)["field"]`` to read its columns inside another query.
    """
    return one_row.select(F.struct(*one_row.columns)).scalar()


def _long_rows(df: DataFrame, name_col: str, value_col: str, names: Sequence[str]) -> DataFrame:
    """Turn one wide row into (name, value) rows, in the given order."""
    structs = [
        F.struct(F.lit(n).alias(name_col), F.col(n).cast("double").alias(value_col)) for n in names
    ]
    return df.select(F.inline(F.array(*structs)))


def project_counts(usage: DataFrame) -> DataFrame:
    """All distinct cleaned project ids ('' included) and those with a positive-share row."""
    per_project = usage.groupBy("project_id").agg(F.max(positive(C.SHARE)).alias("_active"))
    return per_project.agg(
        F.count("project_id").alias("projects_total"),
        F.count(F.when(F.col("_active"), F.col("project_id"))).alias("projects_with_positive_share"),
    )


def portfolio_totals(a: Allocation) -> DataFrame:
    """One row: billed, allocated and overhead kg and the two shares of the billed total."""
    allocated = a.emissions.agg(sum0(KG)).scalar()
    totals = a.coverage.agg(
        sum0(C.AMOUNT).alias("total_billed_emissions_kgco2"),
        sum0(F.when(~F.col(FLAG), F.col(C.AMOUNT))).alias("shared_overhead_emissions_kgco2"),
    ).withColumn("exact_allocated_emissions_kgco2", allocated)
    billed = F.col("total_billed_emissions_kgco2")
    return totals.select(
        billed.alias("total_billed_emissions_kgco2"),
        "exact_allocated_emissions_kgco2",
        "shared_overhead_emissions_kgco2",
        safe_ratio("exact_allocated_emissions_kgco2", billed).alias("exact_allocation_share"),
        safe_ratio("shared_overhead_emissions_kgco2", billed).alias("shared_overhead_share"),
    )


PORTFOLIO_METRICS = (
    "total_billed_emissions_kgco2",
    "exact_allocated_emissions_kgco2",
    "shared_overhead_emissions_kgco2",
    "exact_allocation_share",
    "shared_overhead_share",
    "projects_total",
    "projects_with_positive_share",
)


def portfolio_summary(a: Allocation) -> DataFrame:
    """The portfolio as seven (metric, value) rows; project counts given as doubles."""
    counts = row_scalar(project_counts(a.projects))
    wide = portfolio_totals(a).withColumns(
        {
            "projects_total": counts["projects_total"],
            "projects_with_positive_share": counts["projects_with_positive_share"],
        }
    )
    return _long_rows(wide, "metric", "value", PORTFOLIO_METRICS)


def _over_all_rows() -> Window:
    """A window over a whole small result (one row per category or region), not over input rows."""
    return Window.partitionBy(F.lit(0))


def category_mix(bill: DataFrame, category: str) -> DataFrame:
    """Billed kg per category and its share of the whole bill, largest first.

    The bill total is summed over the per-category rows, so the bill is scanned once.
    """
    per = bill.groupBy(category).agg(sum0(C.AMOUNT).alias("billed_emissions_kgco2"))
    total = F.sum("billed_emissions_kgco2").over(_over_all_rows())
    return per.select(
        category, "billed_emissions_kgco2", safe_ratio("billed_emissions_kgco2", total).alias("share_of_total")
    ).orderBy(F.desc("billed_emissions_kgco2"), category)


def category_coverage(coverage: DataFrame, category: str) -> DataFrame:
    """Billed and exactly matched kg per category, and their ratio; largest billed first."""
    per = coverage.groupBy(category).agg(
        sum0(C.AMOUNT).alias("billed_emissions_kgco2"),
        sum0(F.when(F.col(FLAG), F.col(C.AMOUNT))).alias("exact_matched_emissions_kgco2"),
    )
    return per.select(
        category,
        "billed_emissions_kgco2",
        "exact_matched_emissions_kgco2",
        safe_ratio("exact_matched_emissions_kgco2", "billed_emissions_kgco2").alias("matched_share"),
    ).orderBy(F.desc("billed_emissions_kgco2"), category)


def region_input_share(a: Allocation) -> DataFrame:
    """Per usage region: total share and the share on keys exactly matched in the bill.

    Each usage row counts once however many bill lines its key has.  Usage is summed
    per key and region before it meets the matched keys, so even the most used key
    brings one row per region to the join.
    """
    salt = salts(a.usage)
    per_key = a.usage.groupBy(*C.KEY, *salt, "region").agg(sum0(C.SHARE).alias(C.SHARE))
    keys = matched_keys(a.bill, a.weights).withColumn("_matched", F.lit(True))
    return salted_join(per_key, keys, C.KEY, a.hot if salt else None, ["region"], "left").groupBy("region").agg(
        sum0(C.SHARE).alias("total_input_share"),
        sum0(F.when(F.col("_matched"), F.col(C.SHARE))).alias(MATCHED_SHARE),
    )


def region_intensity(a: Allocation) -> DataFrame:
    """Per region: input coverage and allocated kg per unit of matched share (a proxy)."""
    shares = region_input_share(a)
    kg = a.emissions.groupBy("region").agg(F.sum(KG).alias("_kg"))
    joined = shares.join(kg, ["region"], "left").select(
        "region", "total_input_share", MATCHED_SHARE, F.coalesce(F.col("_kg"), F.lit(0.0)).alias(KG)
    )
    return intensity_of(joined)


def intensity_of(regions: DataFrame) -> DataFrame:
    """Coverage and proxy intensity from (region, total_input_share, matched_input_share, kg)."""
    return regions.select(
        "region",
        "total_input_share",
        MATCHED_SHARE,
        KG,
        safe_ratio(MATCHED_SHARE, "total_input_share").alias("exact_input_coverage"),
        safe_ratio(KG, MATCHED_SHARE).alias("proxy_intensity_kg_per_input_share"),
    )


def region_proxy_index(a: Allocation) -> DataFrame:
    """Each region's intensity against the material customer regions' ratio-of-sums average."""
    s = a.settings
    return index_regions(region_intensity(a), s.min_material_share, s.excluded_region_pattern)


def index_regions(
    intensity: DataFrame,
    min_share: float = C.MIN_MATERIAL_SHARE,
    excluded_pattern: str = C.EXCLUDED_REGION_PATTERN,
) -> DataFrame:
    """Flag material customer regions and index every region's intensity against their average.

    Material: matched share >= ``min_share`` and a name not matching
    ``excluded_pattern`` (case-insensitive search).  The average is a ratio of
    sums over the material regions, taken over the region rows themselves.
    """
    material = (F.col(MATCHED_SHARE) >= F.lit(min_share)) & ~search("region", excluded_pattern)
    flagged = intensity.withColumn("is_material_customer_region", F.coalesce(material, F.lit(False)))
    in_material = F.col("is_material_customer_region")
    everywhere = _over_all_rows()
    average = safe_ratio(
        F.sum(F.when(in_material, F.col(KG))).over(everywhere),
        F.sum(F.when(in_material, F.col(MATCHED_SHARE))).over(everywhere),
    )
    return flagged.withColumn(
        "proxy_index_vs_material_avg", safe_ratio("proxy_intensity_kg_per_input_share", average)
    )


def growth_figures(a: Allocation) -> DataFrame:
    """One row: n projects now, n2 = round-half-even(growth * n), billed total T, active projects."""
    counts = project_counts(a.projects)
    total = a.bill.agg(sum0(C.AMOUNT)).scalar()
    return counts.select(
        F.col("projects_total").alias("n"),
        scaled_count("projects_total", a.settings.growth).alias("n2"),
        total.alias("t"),
        F.col("projects_with_positive_share").alias("active"),
    )


GROWTH_SCENARIOS = (
    "current_baseline",
    "business_as_usual_plus_20pct_projects",
    "flat_absolute_emissions_target",
)


def growth_targets(a: Allocation) -> DataFrame:
    """Baseline, business as usual with more projects, and a flat absolute target."""
    g = growth_figures(a)
    per = safe_ratio("t", "n")
    rows = [
        (GROWTH_SCENARIOS[0], F.col("n"), F.col("t"), per),
        (GROWTH_SCENARIOS[1], F.col("n2"), F.col("n2") * per, per),
        (GROWTH_SCENARIOS[2], F.col("n2"), F.col("t"), safe_ratio("t", "n2")),
    ]
    structs = [
        F.struct(
            F.lit(name).alias("scenario"),
            projects.cast("long").alias("projects"),
            total.cast("double").alias("total_emissions_kgco2"),
            intensity.cast("double").alias("intensity_kg_per_project"),
        )
        for name, projects, total, intensity in rows
    ]
    return g.select(F.inline(F.array(*structs)))


def growth_targets_wide(a: Allocation) -> DataFrame:
    g = growth_figures(a)
    return g.select(
        F.col("n").cast("long").alias("current_projects"),
        F.col("n2").cast("long").alias("next_year_projects"),
        F.col("t").alias("current_total_emissions_kgco2"),
        safe_ratio("t", "n").alias("current_intensity_kg_per_project"),
        safe_ratio("t", "n2").alias("flat_target_intensity_kg_per_project"),
    )


def reduction_levers(bill: DataFrame, levers: Sequence[C.Lever] = C.DEFAULT_LEVERS) -> DataFrame:
    """Per lever: billed kg of the bill lines its text rule selects, and the illustrative saving.

    One scan computes every lever's conditional sum; rules may overlap, so savings
    are not additive.
    """
    sums = bill.agg(
        *[
            sum0(F.when(search("sku_description", lv.pattern, regex=lv.regex), F.col(C.AMOUNT))).alias(
                f"_lever{i}"
            )
            for i, lv in enumerate(levers)
        ]
    )
    structs = [
        F.struct(
            F.lit(lv.name).alias("lever"),
            F.col(f"_lever{i}").alias("baseline_emissions_kgco2"),
            F.lit(lv.rate).alias("illustrative_reduction_rate"),
            (F.col(f"_lever{i}") * F.lit(lv.rate)).alias("illustrative_saving_kgco2"),
        )
        for i, lv in enumerate(levers)
    ]
    return sums.select(F.inline(F.array(*structs)))


def calculation_summary(a: Allocation, concentration: DataFrame) -> DataFrame:
    """Headline figures: allocated projects, their input share, concentration, intensities."""
    g = growth_figures(a)
    allocated_projects = a.emissions.agg(F.count_distinct("project_id")).scalar()
    weighted = a.match_flag.agg(
        sum0(F.when(F.col("has_exact_allocation"), F.col("total_input_share")))
    ).scalar()
    conc = row_scalar(concentration)
    return g.select(
        allocated_projects.alias("projects_with_exact_allocation"),
        weighted.alias("weighted_input_share_on_exact_projects"),
        conc["top_10_project_concentration"].alias("top_10_project_concentration"),
        conc["top_1pct_project_concentration"].alias("top_1pct_project_concentration"),
        conc["top_5pct_project_concentration"].alias("top_5pct_project_concentration"),
        safe_ratio("t", "n").alias("current_intensity_per_project"),
        safe_ratio("t", "active").alias("current_active_project_intensity"),
        safe_ratio("t", "n2").alias("flat_target_intensity_per_project"),
        (F.lit(1.0) - safe_ratio("n", "n2")).alias("required_intensity_reduction_share"),
    )
