"""Report tables: footprint, coverage funnel, top projects, region bands, scenarios.

These carry the calculations behind the charts of a published analysis as plain
tables, so any dashboard can draw them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.functions import short_region

KG = "exact_allocated_emissions_kgco2"


def report_footprint(usage_mix: DataFrame, product_mix: DataFrame) -> DataFrame:
    """Usage and product category shares of the whole bill, in percent, stacked."""

    def percent(df: DataFrame, dimension: str) -> DataFrame:
        return df.select(
            F.lit(dimension).alias("dimension"),
            F.col(dimension).alias("category"),
            (F.col("share_of_total") * F.lit(100.0)).alias("percent_of_total"),
        )

    return percent(usage_mix, "usage_category").unionByName(percent(product_mix, "product_category"))


FUNNEL_STAGES = ("all_projects", "positive_share", "exact_allocation")


def report_funnel(projects_total, projects_positive, projects_allocated) -> DataFrame:
    """Three ordered stage counts; each argument is a one-row DataFrame of one count column."""
    parts = [
        df.select(F.lit(i + 1).cast("long").alias("step"), F.lit(stage).alias("stage"), F.col(df.columns[0]).cast("long").alias("projects"))
        for i, (stage, df) in enumerate(zip(FUNNEL_STAGES, (projects_total, projects_positive, projects_allocated)))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def report_top_projects(hotspots: DataFrame, suffix: str, k: int = 10) -> DataFrame:
    """The ``k`` first hotspot rows, labelled 'project (short region)', in tonnes."""
    top = hotspots.where(F.col("rank") <= k)
    return top.select(
        "rank",
        F.concat(F.col("project_id"), F.lit(" ("), short_region("region", suffix), F.lit(")")).alias("label"),
        (F.col(KG) / F.lit(1000.0)).alias("tonnes"),
    ).orderBy("rank")


def parse_flag(c) -> F.Column:
    """A flag read back from text: 'true', '1' or 'yes' in any case; booleans pass through."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(F.trim(col.cast("string"))).isin("true", "1", "yes"), F.lit(False))


def report_region_bands(index: DataFrame, suffix: str) -> DataFrame:
    """Material regions with a finite index, banded high (> 1.5), elevated (>= 1.0) or low."""
    idx = F.col("proxy_index_vs_material_avg")
    finite = idx.isNotNull() & ~F.isnan(idx) & (F.abs(idx) != F.lit(float("inf")))
    rows = index.where(parse_flag("is_material_customer_region") & finite)
    band = F.when(idx > 1.5, "high").when(idx >= 1.0, "elevated").otherwise("low")
    return rows.select(
        "region", short_region("region", suffix).alias("short_region"), idx.alias("proxy_index_vs_material_avg"), band.alias("band")
    ).orderBy(F.desc("proxy_index_vs_material_avg"), "region")


def report_scenarios(growth: DataFrame, stretch: float = 0.9) -> DataFrame:
    """The growth scenarios in tonnes plus a stretch scenario at ``stretch`` x current."""
    totals = growth.agg(
        *[
            F.max(F.when(F.col("scenario") == s, F.col("total_emissions_kgco2"))).alias(f"_s{i}")
            for i, s in enumerate(
                ("current_baseline", "business_as_usual_plus_20pct_projects", "flat_absolute_emissions_target")
            )
        ]
    )
    rows = [
        (1, "current_baseline", F.col("_s0")),
        (2, "business_as_usual_plus_20pct_projects", F.col("_s1")),
        (3, "flat_absolute_emissions_target", F.col("_s2")),
        (4, "stretch_minus_10pct_absolute", F.col("_s0") * F.lit(stretch)),
    ]
    structs = [
        F.struct(F.lit(step).cast("long").alias("step"), F.lit(name).alias("scenario"), (kg / F.lit(1000.0)).alias("tonnes"))
        for step, name, kg in rows
    ]
    return totals.select(F.inline(F.array(*structs)))
