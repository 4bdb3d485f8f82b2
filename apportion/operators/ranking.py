"""Global ranking, running shares and top-k without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Instead, rows are range-partitioned on the full sort order (Spark samples the
bounds) and written once to the checkpoint folder, so that every later step sees the
same ranges.  They are ranked and summed within each range, and each range's offsets (rows
and sum before it) come from a table with one row per range, which is small by
construction and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions import safe_ratio, scaled_count
from apportion.sources.workspace import ensure_checkpointing

_PART = "_range"


def _order(value: str, ties: Sequence[str]) -> list[Column]:
    return [F.col(value).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ties]]


def rank_with_running_sum(
    df: DataFrame,
    value: str,
    ties: Sequence[str],
    *,
    rank_col: str = "rank",
    running_col: str = "_running",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1..N rank by ``value`` descending (ties by ``ties`` ascending) and a running sum.

    The tie columns must make the order total, so ranks are distinct and
    deterministic.  Work is spread over ``partitions`` range partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order(value, ties)
    ensure_checkpointing(spark)
    ranged = df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()).checkpoint()
    within = Window.partitionBy(_PART).orderBy(*order)
    local = ranged.withColumns(
        {
            "_local_rank": F.row_number().over(within),
            "_local_sum": F.sum(F.coalesce(F.col(value), F.lit(0.0))).over(
                within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        }
    )
    per_range = local.groupBy(_PART).agg(
        F.max("_local_rank").alias("_rows"), F.max_by("_local_sum", "_local_rank").alias("_sum")
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        _PART,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0.0)).alias("_sum_before"),
    )
    out = local.join(F.broadcast(offsets), [_PART])
    return out.withColumns(
        {
            rank_col: (F.col("_rows_before") + F.col("_local_rank")).cast("long"),
            running_col: F.col("_sum_before") + F.col("_local_sum"),
        }
    ).drop(_PART, "_local_rank", "_local_sum", "_rows_before", "_sum_before")


def project_hotspots(emissions: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rank project-region pairs by allocated kg with the running share of the allocated total."""
    kg = "exact_allocated_emissions_kgco2"
    total = emissions.agg(F.sum(kg)).scalar()
    ranked = rank_with_running_sum(
        emissions.select("project_id", "region", kg), kg, ["project_id", "region"], partitions=partitions
    )
    return ranked.select(
        "project_id", "region", kg, "rank", safe_ratio(F.col("_running"), total).alias("cumulative_share")
    )


def top_k(df: DataFrame, k: int, value: str, ties: Sequence[str]) -> DataFrame:
    """The first ``k`` rows by ``value`` descending, ties ascending (a distributed take-ordered)."""
    return df.orderBy(*_order(value, ties)).limit(k)


def top_project_emissions(emissions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` project-region pairs with the most allocated kg, ranked 1..k."""
    kg = "exact_allocated_emissions_kgco2"
    top = top_k(emissions, k, kg, ["project_id", "region"])
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(*_order(kg, ["project_id", "region"]))).cast("long")
    )
    return ranked.select("rank", "project_id", "region", kg)


def project_concentration(
    hotspots: DataFrame, projects_total: Column, top_n: int = 10, shares: Sequence[float] = (0.01, 0.05)
) -> DataFrame:
    """Share of allocated kg held by the top ``top_n`` rows and the top 1% / 5% of all projects.

    ``projects_total`` is a scalar column (all distinct usage projects, allocated
    or not); cut-offs are max(1, round-half-even(n * share)).
    """
    kg = "exact_allocated_emissions_kgco2"
    cut1, cut5 = (scaled_count(projects_total, s, floor_one=True) for s in shares)
    totals = hotspots.agg(
        F.sum(kg).alias("_total"),
        F.sum(F.when(F.col("rank") <= top_n, F.col(kg))).alias("_top"),
        F.sum(F.when(F.col("rank") <= cut1, F.col(kg))).alias("_top1"),
        F.sum(F.when(F.col("rank") <= cut5, F.col(kg))).alias("_top5"),
    )
    return totals.select(
        safe_ratio(F.coalesce("_top", F.lit(0.0)), "_total").alias("top_10_project_concentration"),
        safe_ratio(F.coalesce("_top1", F.lit(0.0)), "_total").alias("top_1pct_project_concentration"),
        safe_ratio(F.coalesce("_top5", F.lit(0.0)), "_total").alias("top_5pct_project_concentration"),
        cut1.alias("top_1pct_count"),
        cut5.alias("top_5pct_count"),
    )
