"""Exact-match allocation of billed amounts to the projects that used each SKU.

For a bill line b and a usage row u of the same key k = (provider, sku_description):

    W(k)            = sum of shares of all usage rows of k (missing shares add 0)
    matched(b)      = W(k) > 0
    allocated(b, u) = amount(b) * share(u) / W(k)   when matched(b) and share(u) > 0

Bill lines that are not matched stay visible as shared overhead; nothing is
spread.  Allocated plus overhead adds back to the bill.

All functions take cleaned frames (see :mod:`apportion.operators.cleaning`) and
return lazy DataFrames.  The row-grain ledger and facts fan out bill lines times
usage rows, so project totals are computed from a per-key pre-aggregate of the
bill instead, which keeps the join many-to-one.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion import config as C
from apportion.functions import positive, search, sum0
from apportion.operators.cleaning import clean_both
from apportion.operators.skew import SALT, found_hot_keys, gather_by_key, hot_keys_of_rows, salted_join

USAGE_ROWS = "_usage_rows"
KG = "exact_allocated_emissions_kgco2"
MATCHED_SHARE = "matched_input_share"
FLAG = "exact_match_available"
METHOD = "allocation_method"
ALLOCATED = "allocated_emissions_kgco2"


def key_stats(usage: DataFrame) -> DataFrame:
    """Per usage key: its weight W (sum of all shares, missing add 0) and its row count."""
    return usage.groupBy(*C.KEY).agg(
        sum0(C.SHARE).alias(C.WEIGHT), F.count(F.lit(1)).alias(USAGE_ROWS)
    )


def salts(usage: DataFrame) -> list[str]:
    """The salt column, if the usage was gathered by key and has hot keys."""
    return [SALT] if SALT in usage.columns else []


def summed_usage(usage: DataFrame) -> DataFrame:
    """Usage with one row per key, project and region in place of many, for results that need no single rows.

    Rows with a positive share are summed apart from the others, so conditions on a
    positive share select the same amounts as before.  Salts of hot keys are kept.
    """
    groups = usage.groupBy(*C.KEY, *salts(usage), "project_id", "region", positive(C.SHARE).alias("_positive"))
    return groups.agg(F.sum(C.SHARE).alias(C.SHARE)).drop("_positive")


def project_usage(usage: DataFrame) -> DataFrame:
    """Shares and rows per project and region, with all rows of a project in one partition.

    Rows with a positive share are summed apart from the others, as in :func:`summed_usage`,
    and all results that look at projects and regions alone may read this in place of the usage.
    The rows are summed before they are gathered by project, so a project brings few of them.
    """
    groups = usage.groupBy("project_id", "region", positive(C.SHARE).alias("_positive"))
    sums = groups.agg(F.sum(C.SHARE).alias(C.SHARE), F.count(F.lit(1)).alias(USAGE_ROWS)).drop("_positive")
    return sums.repartition("project_id")


def sku_weights(usage: DataFrame) -> DataFrame:
    """The weight each bill line of a key is split by; one row per usage key, no filter."""
    return key_stats(usage).select(*C.KEY, C.WEIGHT)


ROW_HASH = "_row_hash"


def usage_row_hash_columns(usage: DataFrame) -> list[str]:
    """Columns that tell usage rows apart, used to spread a hot key over tasks."""
    cols = [c for c in (*C.LINEAGE, *C.EXPORT_LINEAGE) if c in usage.columns]
    return [*cols, "project_id", "region"]


def with_row_hash(usage: DataFrame) -> DataFrame:
    """Add a deterministic per-row hash (the same on a retried task) for salting."""
    return usage.withColumn(ROW_HASH, F.xxhash64(*[F.col(c) for c in usage_row_hash_columns(usage)]))


def bill_match_coverage(bill: DataFrame, weights: DataFrame) -> DataFrame:
    """Every bill line with its key's weight (null if the key has no usage) and the match flag."""
    flagged = bill.join(weights.select(*C.KEY, C.WEIGHT), list(C.KEY), "left")
    return flagged.select(*bill.columns, C.WEIGHT, positive(C.WEIGHT).alias(FLAG))


def unallocated_overhead(coverage: DataFrame) -> DataFrame:
    """Bill lines that cannot be matched exactly: kept whole as shared overhead."""
    return coverage.where(~F.col(FLAG)).withColumn(METHOD, F.lit(C.METHOD_OVERHEAD))


def _usage_side(usage: DataFrame) -> DataFrame:
    return with_row_hash(usage).select(*C.KEY, *salts(usage), "project_id", "region", C.SHARE, ROW_HASH)


def allocation_ledger(coverage: DataFrame, usage: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Every bill line paired with every usage row of its key; bill lines without usage once.

    Built as a (hot-key salted) inner join plus the bill lines whose key has no
    usage row at all (their weight is null), so the fan-out side can be split
    when one key is huge.  Never sum the bill amount over this table: a line
    repeats once per usage row.
    """
    lineage = [c for c in C.LINEAGE if c in coverage.columns]
    bill_cols = [*lineage, *C.BILL_TEXT, C.AMOUNT, C.WEIGHT, FLAG]
    bill_side = coverage.select(*bill_cols)
    pairs = salted_join(
        _usage_side(usage), bill_side.where(F.col(C.WEIGHT).isNotNull()), C.KEY, hot,
        [ROW_HASH],
    ).select(*bill_cols, "project_id", "region", C.SHARE)
    lonely = bill_side.where(F.col(C.WEIGHT).isNull()).select(
        *bill_cols,
        F.lit(None).cast("string").alias("project_id"),
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("double").alias(C.SHARE),
    )
    matched = F.col(FLAG) & positive(C.SHARE)
    return pairs.unionByName(lonely).select(
        *bill_cols,
        "project_id",
        "region",
        C.SHARE,
        matched.alias("matched_project_row"),
        F.when(matched, F.col(C.AMOUNT) * F.col(C.SHARE) / F.col(C.WEIGHT))
        .otherwise(F.lit(0.0))
        .alias(ALLOCATED),
        F.when(matched, F.lit(C.METHOD_EXACT)).otherwise(F.lit(C.METHOD_OVERHEAD)).alias(METHOD),
    )


def allocation_facts(coverage: DataFrame, usage: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Row-grain allocations: matched bill lines times positive-share usage rows of the key."""
    bill_side = coverage.where(F.col(FLAG)).select(*C.BILL_TEXT, C.AMOUNT, C.WEIGHT)
    usage_side = _usage_side(usage.where(positive(C.SHARE)))
    pairs = salted_join(usage_side, bill_side, C.KEY, hot, [ROW_HASH])
    return pairs.select(
        *C.BILL_TEXT,
        "project_id",
        "region",
        C.SHARE,
        C.WEIGHT,
        (F.col(C.AMOUNT) * F.col(C.SHARE) / F.col(C.WEIGHT)).alias(ALLOCATED),
        F.lit(C.METHOD_EXACT).alias(METHOD),
    )


def matched_keys(bill: DataFrame, weights: DataFrame) -> DataFrame:
    """Keys present in the bill whose usage weight is positive (one row per key)."""
    bill_keys = bill.select(*C.KEY).distinct()
    return bill_keys.join(weights.where(positive(C.WEIGHT)).select(*C.KEY), list(C.KEY), "inner")


def matched_usage(usage: DataFrame, bill: DataFrame, weights: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Usage rows of any share whose key is matched in the bill; each row once (semi join)."""
    keys = matched_keys(bill, weights)
    return salted_join(with_row_hash(usage), keys, C.KEY, hot, [ROW_HASH], how="left_semi").select(
        *usage.columns
    )


def bill_per_key(bill: DataFrame) -> DataFrame:
    """Per bill key: summed amount (missing add 0) and number of bill lines."""
    return bill.groupBy(*C.KEY).agg(
        sum0(C.AMOUNT).alias("_key_amount"), F.count(F.lit(1)).alias("_bill_lines")
    )


def key_emissions(bill: DataFrame, usage: DataFrame, stats: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """What every positive-share usage row of a matched key receives, and its matched input share.

    Equal to summing the ledger's matched pairs, without building it: the bill is
    reduced to (summed amount, line count) per key, joined many-to-one to the
    positive-share usage rows, and a usage row's share is multiplied by the line
    count so it still counts once per bill line of its key.
    """
    keys = bill_per_key(bill).join(
        stats.where(positive(C.WEIGHT)).select(*C.KEY, C.WEIGHT), list(C.KEY), "inner"
    )
    usage_side = _usage_side(usage.where(positive(C.SHARE)))
    return salted_join(usage_side, keys, C.KEY, hot, [ROW_HASH]).select(
        *C.KEY,
        "project_id",
        "region",
        (F.col("_key_amount") * F.col(C.SHARE) / F.col(C.WEIGHT)).alias(KG),
        (F.col(C.SHARE) * F.col("_bill_lines")).alias(MATCHED_SHARE),
    )


def project_emissions(
    bill: DataFrame, usage: DataFrame, stats: DataFrame, hot: DataFrame | None = None
) -> DataFrame:
    """Allocated kg and matched input share per (project_id, region)."""
    return key_emissions(bill, usage, stats, hot).groupBy("project_id", "region").agg(
        sum0(KG).alias(KG), sum0(MATCHED_SHARE).alias(MATCHED_SHARE)
    )


def project_match_flag(usage: DataFrame, emissions: DataFrame) -> DataFrame:
    """Per project: total input share, whether it got any exact allocation, its smallest region."""
    allocated = emissions.select("project_id").distinct().withColumn("_allocated", F.lit(True))
    per_project = usage.groupBy("project_id").agg(
        sum0(C.SHARE).alias("total_input_share"), F.min("region").alias("region")
    )
    return per_project.join(allocated, ["project_id"], "left").select(
        "project_id",
        "total_input_share",
        F.coalesce(F.col("_allocated"), F.lit(False)).alias("has_exact_allocation"),
        "region",
    )


def reconciliation_report(
    coverage: DataFrame, emissions: DataFrame, tolerance: float = C.RECONCILE_TOLERANCE
) -> DataFrame:
    """One row: billed, allocated and overhead totals, the residual and whether it is within tolerance.

    The tolerance scales with the bill's absolute mass: tol * max(1, sum |amount|).
    """
    allocated = emissions.agg(sum0(KG)).scalar()
    totals = coverage.agg(
        sum0(C.AMOUNT).alias("billed_total_kg"),
        sum0(F.when(~F.col(FLAG), F.col(C.AMOUNT))).alias("overhead_total_kg"),
        sum0(F.abs(C.AMOUNT)).alias("_abs_total"),
    ).withColumn("allocated_total_kg", allocated)
    residual = F.col("allocated_total_kg") + F.col("overhead_total_kg") - F.col("billed_total_kg")
    tol = F.lit(tolerance) * F.greatest(F.lit(1.0), F.col("_abs_total"))
    return totals.select(
        "billed_total_kg",
        "allocated_total_kg",
        "overhead_total_kg",
        residual.alias("residual_kg"),
        tol.alias("tolerance_kg"),
        (F.abs(residual) <= tol).alias("reconciled"),
    )


def reconciliation(
    coverage: DataFrame, emissions: DataFrame, tolerance: float = C.RECONCILE_TOLERANCE
) -> DataFrame:
    """The reconciliation row; reading it fails with an error when the totals do not reconcile."""
    report = reconciliation_report(coverage, emissions, tolerance)
    failure = F.raise_error(
        F.format_string(
            "allocation does not reconcile: residual %s kg exceeds tolerance %s kg",
            F.col("residual_kg").cast("string"),
            F.col("tolerance_kg").cast("string"),
        )
    )
    # As a condition the check also runs where a caller only counts the row or reads other columns.
    return report.where(F.when(F.col("reconciled"), F.lit(True)).otherwise(failure.cast("boolean")))


class ReconciliationError(RuntimeError):
    """Allocated plus overhead does not add back to the billed total."""


def check_reconciled(coverage: DataFrame, emissions: DataFrame, tolerance: float = C.RECONCILE_TOLERANCE) -> dict:
    """Evaluate the reconciliation now (one small action) and raise if it fails."""
    row = reconciliation_report(coverage, emissions, tolerance).first().asDict()
    if not row["reconciled"]:
        raise ReconciliationError(
            f"allocated {row['allocated_total_kg']} + overhead {row['overhead_total_kg']} "
            f"!= billed {row['billed_total_kg']} (residual {row['residual_kg']}, "
            f"tolerance {row['tolerance_kg']})"
        )
    return row


@dataclass
class Allocation:
    """The allocation of one bill over one usage table, as lazy DataFrames.

    Build it with :meth:`of`; every attribute is computed on first use and shares
    the same cleaned inputs, so one run plans each step once.
    """

    bill: DataFrame
    usage: DataFrame
    settings: C.Settings = field(default_factory=C.Settings)

    @classmethod
    def of(cls, bill: DataFrame, usage: DataFrame, settings: C.Settings | None = None) -> Allocation:
        return cls(*clean_both(bill, usage), settings or C.Settings())

    def gathered(self) -> Allocation:
        """The same allocation with usage summed and both tables laid out by key, for runs that keep them.

        Whatever joins or sums them by key then need not move them again.  A bill with hot
        keys stays as it is, since its lines are only summed by key.
        """
        hot = hot_keys_of_rows(self.usage, C.KEY, self.settings.skew)
        usage = summed_usage(gather_by_key(self.usage, C.KEY, hot, ["project_id", "region"]))
        spread = hot_keys_of_rows(self.bill, C.KEY, self.settings.skew) is not None
        a = Allocation(self.bill if spread else gather_by_key(self.bill, C.KEY, None, []), usage, self.settings)
        a.hot = hot
        a.projects = self.projects  # counts the rows of the sheet, not those sums
        return a

    @cached_property
    def stats(self) -> DataFrame:
        return key_stats(self.usage)

    @cached_property
    def projects(self) -> DataFrame:
        return project_usage(self.usage)

    @cached_property
    def weights(self) -> DataFrame:
        return self.stats.select(*C.KEY, C.WEIGHT)

    @cached_property
    def hot(self) -> DataFrame | None:
        """Hot usage keys with their salt counts, or None when no key is hot.

        Evaluated once, when first needed: a small job over the per-key counts.
        The list holds at most ``1 / hot_share`` keys by construction, so it comes
        back as a local table that every salted join broadcasts; when it is empty
        the joins are planned without salting at all.
        """
        return found_hot_keys(self.stats, C.KEY, USAGE_ROWS, self.settings.skew)

    @cached_property
    def coverage(self) -> DataFrame:
        return bill_match_coverage(self.bill, self.weights)

    @cached_property
    def overhead(self) -> DataFrame:
        return unallocated_overhead(self.coverage)

    @cached_property
    def emissions(self) -> DataFrame:
        return project_emissions(self.bill, self.usage, self.stats, self.hot)

    @cached_property
    def facts(self) -> DataFrame:
        return allocation_facts(self.coverage, self.usage, self.hot)

    @cached_property
    def ledger(self) -> DataFrame:
        return allocation_ledger(self.coverage, self.usage, self.hot)

    @cached_property
    def matched_usage(self) -> DataFrame:
        return matched_usage(self.usage, self.bill, self.weights, self.hot)

    @cached_property
    def match_flag(self) -> DataFrame:
        return project_match_flag(self.projects, self.emissions)

    def reconciliation(self) -> DataFrame:
        return reconciliation(self.coverage, self.emissions, self.settings.reconcile_tolerance)

    def check_reconciled(self) -> dict:
        return check_reconciled(self.coverage, self.emissions, self.settings.reconcile_tolerance)


def project_category_emissions(a: Allocation) -> DataFrame:
    """Allocated kg and fact-row count per (project_id, region, usage_category of the bill line).

    The bill is reduced per (key, usage_category), so each usage row meets at most
    one row per category of its key instead of every bill line.
    """
    per_category = a.coverage.where(F.col(FLAG)).groupBy(*C.KEY, "usage_category").agg(
        sum0(C.AMOUNT).alias("_key_amount"), F.count(F.lit(1)).alias("_bill_lines"), F.first(C.WEIGHT).alias(C.WEIGHT)
    )
    usage_side = _usage_side(a.usage.where(positive(C.SHARE)))
    pairs = salted_join(usage_side, per_category, C.KEY, a.hot, [ROW_HASH])
    return pairs.groupBy("project_id", "region", "usage_category").agg(
        sum0(F.col("_key_amount") * F.col(C.SHARE) / F.col(C.WEIGHT)).alias(KG),
        F.sum("_bill_lines").cast("long").alias("fact_rows"),
    )


def project_lever_savings(a: Allocation) -> DataFrame:
    """Per reduction lever and (project_id, region): the allocated kg it applies to, and what it could save.

    A lever applies to SKUs by their text, so the bill is reduced per key and each key
    gets a row for every lever that selects it.  Levers may overlap.
    """
    levers = F.array_compact(
        F.array(
            *[
                F.when(search("sku_description", lv.pattern, regex=lv.regex), F.struct(F.lit(lv.name).alias("lever"), F.lit(lv.rate).alias("rate")))
                for lv in a.settings.levers
            ]
        )
    )
    keys = bill_per_key(a.bill).join(a.stats.where(positive(C.WEIGHT)).select(*C.KEY, C.WEIGHT), list(C.KEY))
    selected = keys.select(*C.KEY, "_key_amount", C.WEIGHT, F.inline(levers))
    pairs = salted_join(_usage_side(a.usage.where(positive(C.SHARE))), selected, C.KEY, a.hot, [ROW_HASH])
    baseline = F.col("_key_amount") * F.col(C.SHARE) / F.col(C.WEIGHT)
    return (
        pairs.groupBy("lever", "project_id", "region", "rate")
        .agg(sum0(baseline).alias("baseline_emissions_kgco2"))
        .withColumn("illustrative_saving_kgco2", F.col("baseline_emissions_kgco2") * F.col("rate"))
        .drop("rate")
    )
