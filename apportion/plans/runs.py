"""End-to-end runs: the full analysis, the SQL reporting layer, curated tables and reports.

Each run builds lazy DataFrames, evaluates the reconciliation before its first
write (a run that does not add up publishes nothing), then writes.  Shared
intermediate tables are persisted for the length of the run.

The ``*_job`` functions take (spark, source_dir) and keep their files under
``spark.checkpoint.dir`` (see :mod:`apportion.sources.workspace`).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from apportion import config as C
from apportion.operators import audit, checks, cleaning, controls, metrics, ranking, reports, versions
from apportion.operators.allocation import Allocation
from apportion.sources import sinks
from apportion.sources.batches import BATCH, read_batches, write_batch
from apportion.sources.tables import (
    BILL_EXPORT_TABLE,
    BILL_TABLE,
    USAGE_EXPORT_TABLE,
    USAGE_TABLE,
    missing_columns,
    read_table,
)
from apportion.sources.workspace import job_dir

PERSISTED = ("usage", "projects", "stats", "coverage", "emissions")
RECORD_OUTPUTS = ("source_audit", "source_notes", "calculation_summary")


def materialize(a: Allocation, parts: tuple[str, ...] = ("stats", "coverage", "emissions")) -> Allocation:
    """Compute the tables several outputs reuse (key weights, flagged bill, project totals) once.

    They are persisted in memory and on local disk, so every later output and
    subquery reads them instead of recomputing the joins.  Their lineage is short
    (scan, aggregate, join, aggregate), so a partition lost with an executor is
    recomputed from it.  Call :func:`release` when the run is done.
    """
    for name in PERSISTED:
        if name in parts:
            cached = getattr(a, name).persist(StorageLevel.MEMORY_AND_DISK)
            cached.count()
            a.__dict__[name] = cached
    return a


def materialize_by_key(a: Allocation) -> Allocation:
    """The same allocation with every shared table computed once and laid out by key.

    Bill lines are read from the flagged bill then, so sums and joins by key move neither
    them nor the usage again.
    """
    a = materialize(a.gathered(), ("usage", "projects", "stats", "coverage"))
    a.bill = a.coverage.select(*a.bill.columns)
    return materialize(a, ("emissions",))


def release(a: Allocation) -> None:
    """Drop what :func:`materialize` persisted."""
    for name in PERSISTED:
        df = a.__dict__.get(name)
        if df is not None and df.is_cached:
            df.unpersist()


def build_outputs(a: Allocation, raw_bill: DataFrame, raw_usage: DataFrame) -> dict[str, DataFrame]:
    """The twelve output tables and three records of a run, as lazy DataFrames."""
    s = a.settings
    hotspots = ranking.project_hotspots(a.emissions)
    n = metrics.project_counts(a.projects).select("projects_total").scalar()
    concentration = ranking.project_concentration(hotspots, n, s.top_k, C.TOP_SHARES)
    return {
        "portfolio_summary": metrics.portfolio_summary(a),
        "usage_mix": metrics.category_mix(a.bill, "usage_category"),
        "product_mix": metrics.category_mix(a.bill, "product_category"),
        "usage_coverage": metrics.category_coverage(a.coverage, "usage_category"),
        "product_coverage": metrics.category_coverage(a.coverage, "product_category"),
        "project_hotspots": hotspots,
        "project_match_flag": a.match_flag,
        "region_proxy_intensity": metrics.region_proxy_index(a),
        "growth_targets": metrics.growth_targets(a),
        "reduction_levers": metrics.reduction_levers(a.bill, s.levers),
        "project_emissions_exact": a.emissions,
        "unallocated_bill_overhead": a.overhead,
        "source_audit": audit.source_audit(a.bill, a.usage, a.stats, s.micro_amount, a.projects),
        "source_notes": controls.source_notes(raw_bill, raw_usage),
        "calculation_summary": metrics.calculation_summary(a, concentration),
    }


def publish_outputs(spark: SparkSession, outputs: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Write tables as CSV and records as JSON under ``output_dir``, replacing earlier files.

    Returns (output_name, format, rows), counted from the files as read back.
    """
    rows = []
    for name, df in outputs.items():
        path = f"{output_dir.rstrip('/')}/{name}"
        if name in RECORD_OUTPUTS:
            sinks.write_record(df, path)
            written = sinks.read_record(spark, path, df.schema).count()
            rows.append((name, "json", written))
        else:
            sinks.write_csv(df, path)
            written = sinks.read_csv(spark, path, df.schema).count()
            rows.append((name, "csv", written))
    schema = StructType(
        [StructField("output_name", StringType()), StructField("format", StringType()), StructField("rows", LongType())]
    )
    return spark.createDataFrame(rows, schema)


def allocation_run(
    spark: SparkSession,
    bill: DataFrame,
    usage: DataFrame,
    output_dir: str,
    settings: C.Settings | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Clean, audit, allocate, reconcile, then publish every output.

    Missing required columns fail at once, naming all of them.  The
    reconciliation is evaluated before the first write and raises if it fails.
    Returns (portfolio summary, written outputs).
    """
    a = materialize_by_key(Allocation.of(bill, usage, settings))
    try:
        a.check_reconciled()
        outputs = build_outputs(a, bill, usage)
        written = publish_outputs(spark, outputs, output_dir)
        summary = sinks.read_csv(spark, f"{output_dir.rstrip('/')}/portfolio_summary", outputs["portfolio_summary"].schema)
    finally:
        release(a)
    return summary, written


def publish_marts(
    spark: SparkSession, bill: DataFrame, usage: DataFrame, target_dir: str, settings: C.Settings | None = None
) -> tuple[DataFrame, DataFrame]:
    """The SQL reporting layer: staged and intermediate views, five mart tables, data tests.

    Staging and intermediate layers are temporary views; marts are Parquet tables
    under ``target_dir`` (replaced on each run) and are registered as views of the
    same names.  Returns (portfolio mart, data test failures).
    """
    a = materialize(Allocation.of(bill, usage, settings))
    try:
        a.check_reconciled()
        return _write_marts(spark, a, target_dir)
    finally:
        release(a)


def _write_marts(spark: SparkSession, a: Allocation, target_dir: str) -> tuple[DataFrame, DataFrame]:
    views = {
        "stg_bill_skus": a.bill,
        "stg_project_sku_usage": a.usage,
        "int_project_sku_weights": a.weights,
        "int_bill_match_coverage": a.coverage,
        "int_region_input_share": metrics.region_input_share(a),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)

    def publish(name: str, df: DataFrame) -> DataFrame:
        path = f"{target_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        table = spark.read.parquet(path)
        table.createOrReplaceTempView(name)
        return table

    facts = publish("fct_project_emissions_exact", a.facts)
    overhead = publish("fct_unallocated_bill_overhead", a.overhead)
    billed = a.bill.agg(F.coalesce(F.sum(C.AMOUNT), F.lit(0.0)).alias("b"))
    allocated = facts.agg(F.coalesce(F.sum("allocated_emissions_kgco2"), F.lit(0.0))).scalar()
    over = overhead.agg(F.coalesce(F.sum(C.AMOUNT), F.lit(0.0))).scalar()
    portfolio = billed.select(
        F.col("b").alias("total_billed_emissions_kgco2"),
        allocated.alias("exact_allocated_emissions_kgco2"),
        over.alias("shared_overhead_emissions_kgco2"),
    ).select(
        "*",
        (F.col("exact_allocated_emissions_kgco2") / F.nullif(F.col("total_billed_emissions_kgco2"), F.lit(0.0))).alias(
            "exact_allocation_share"
        ),
        (F.col("shared_overhead_emissions_kgco2") / F.nullif(F.col("total_billed_emissions_kgco2"), F.lit(0.0))).alias(
            "shared_overhead_share"
        ),
    )
    portfolio_mart = publish("mart_portfolio_summary", portfolio)
    publish("mart_region_proxy_intensity", metrics.region_intensity(a))
    publish("mart_growth_targets", metrics.growth_targets_wide(a))
    tests = publish("data_test_results", checks.data_tests(a))
    return portfolio_mart, tests


@dataclass(frozen=True)
class LoadedSources:
    """Cleaned sheet and export tables, with control totals and export deltas."""

    bill: DataFrame
    usage: DataFrame
    bill_export: DataFrame | None
    usage_export: DataFrame | None
    totals: DataFrame


def load_sources(
    bill: DataFrame,
    usage: DataFrame,
    bill_export: DataFrame | None = None,
    usage_export: DataFrame | None = None,
) -> LoadedSources:
    """Check and clean both sheets and the exports there are; control totals compare export with sheet.

    Either export may be left out; its totals are then null.

    Every table is checked for its required columns before anything is read, and
    the error names all missing columns of each table.
    """
    problems = []
    for label, df, required in (
        (BILL_TABLE, bill, C.BILL_REQUIRED),
        (USAGE_TABLE, usage, C.USAGE_REQUIRED),
        (BILL_EXPORT_TABLE, bill_export, C.BILL_EXPORT_REQUIRED),
        (USAGE_EXPORT_TABLE, usage_export, C.USAGE_EXPORT_REQUIRED),
    ):
        missing = missing_columns(df.columns, required) if df is not None else []
        if missing:
            problems.append(f"{label}: {', '.join(missing)}")
    if problems:
        raise ValueError("missing required columns: " + "; ".join(problems))
    return LoadedSources(
        bill=cleaning.clean_bill(bill),
        usage=cleaning.clean_project(usage),
        bill_export=cleaning.clean_bill_export(bill_export) if bill_export is not None else None,
        usage_export=cleaning.clean_usage_export(usage_export) if usage_export is not None else None,
        totals=controls.load_totals(bill, usage, bill_export, usage_export),
    )


# --- reports from published outputs -------------------------------------------------------

_REPORT_INPUTS = {
    "usage_mix": "usage_category string, billed_emissions_kgco2 double, share_of_total double",
    "product_mix": "product_category string, billed_emissions_kgco2 double, share_of_total double",
    "portfolio_summary": "metric string, value double",
    "project_hotspots": "project_id string, region string, exact_allocated_emissions_kgco2 double, "
    "rank long, cumulative_share double",
    "region_proxy_intensity": "region string, total_input_share double, matched_input_share double, "
    "exact_allocated_emissions_kgco2 double, exact_input_coverage double, "
    "proxy_intensity_kg_per_input_share double, is_material_customer_region string, "
    "proxy_index_vs_material_avg double",
    "growth_targets": "scenario string, projects long, total_emissions_kgco2 double, intensity_kg_per_project double",
}

REPORT_SCHEMA = StructType(
    [
        StructField("report", StringType()),
        StructField("step", LongType()),
        StructField("label", StringType()),
        StructField("value", DoubleType()),
    ]
)


def reports_from_outputs(
    spark: SparkSession, output_dir: str, suffix: str = C.REGION_SUFFIX, stretch: float = C.STRETCH, k: int = C.TOP_K
) -> dict[str, DataFrame]:
    """Reload published outputs and derive the five report tables.

    Fails naming every missing output before reading any of them.
    """
    base = output_dir.rstrip("/")
    loaded, missing = {}, []
    for name, ddl in _REPORT_INPUTS.items():
        try:
            # Creating the reader lists the folder, so a missing output fails here.
            loaded[name] = sinks.read_csv(spark, f"{base}/{name}", StructType.fromDDL(ddl))
        except AnalysisException:
            missing.append(name)
    try:
        summary = sinks.read_record(
            spark, f"{base}/calculation_summary", StructType.fromDDL("projects_with_exact_allocation long")
        )
    except AnalysisException:
        missing.append("calculation_summary")
    if missing:
        raise FileNotFoundError(f"published outputs missing under {base}: {', '.join(missing)}")

    portfolio = loaded["portfolio_summary"]

    def metric(name: str) -> DataFrame:
        return portfolio.where(F.col("metric") == name).select(F.col("value").cast("long").alias(name))

    index = loaded["region_proxy_intensity"]
    return {
        "footprint": reports.report_footprint(loaded["usage_mix"], loaded["product_mix"]),
        "funnel": reports.report_funnel(
            metric("projects_total"), metric("projects_with_positive_share"), summary
        ),
        "top_projects": reports.report_top_projects(loaded["project_hotspots"], suffix, k),
        "region_bands": reports.report_region_bands(index, suffix),
        "scenarios": reports.report_scenarios(loaded["growth_targets"], stretch),
    }


def stack_reports(tables: dict[str, DataFrame]) -> DataFrame:
    """The report tables in one long table (report, step, label, value)."""
    parts = [
        tables["footprint"].select(
            F.lit("footprint").alias("report"),
            F.lit(None).cast("long").alias("step"),
            F.concat_ws(": ", "dimension", "category").alias("label"),
            F.col("percent_of_total").alias("value"),
        ),
        tables["funnel"].select(F.lit("funnel"), "step", "stage", F.col("projects").cast("double")),
        tables["top_projects"].select(F.lit("top_projects"), "rank", "label", "tonnes"),
        tables["region_bands"].select(
            F.lit("region_bands"),
            F.lit(None).cast("long"),
            F.concat("short_region", F.lit(" ("), "band", F.lit(")")),
            "proxy_index_vs_material_avg",
        ),
        tables["scenarios"].select(F.lit("scenarios"), "step", "scenario", "tonnes"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


# --- curated latest-version tables --------------------------------------------------------


def curated(spark: SparkSession, path: str, schema: StructType, without: str | None = None) -> DataFrame:
    """The rows of each file's latest version over all loads under ``path``, or all but one of them."""
    rows = read_batches(spark, path, schema)
    if without is not None:
        rows = rows.where(F.col(BATCH) != without)
    return versions.latest_rows(rows.drop(BATCH))


def merge_into_curated(spark: SparkSession, incoming: DataFrame, path: str, load: str | None = None) -> DataFrame:
    """Add cleaned sheet rows to a curated table, where each file's latest version wins.

    Only the incoming rows are written, as a partition named ``load``; a repeat under the
    same name replaces it, and a load without a name gets a new one.  A merge that stops
    half-way leaves the table as it was.  Returns the curated table.
    """
    rows = versions.latest_rows(incoming.dropna(subset=list(C.LINEAGE[:2])))
    write_batch(rows, path, load or uuid.uuid4().hex)
    return curated(spark, path, incoming.schema)


def bill_sheet(bill: DataFrame) -> DataFrame:
    """Cleaned bill rows with the columns of the curated table."""
    return cleaning.select_columns(cleaning.clean_bill(bill), cleaning.BILL_SHEET_COLUMNS)


def usage_sheet(usage: DataFrame) -> DataFrame:
    """Cleaned usage rows with the columns of the curated table."""
    return cleaning.select_columns(cleaning.clean_project(usage), cleaning.USAGE_SHEET_COLUMNS)


def curated_bill(spark: SparkSession, bill: DataFrame, path: str, load: str | None = None) -> DataFrame:
    return merge_into_curated(spark, bill_sheet(bill), path, load)


def curated_usage(spark: SparkSession, usage: DataFrame, path: str, load: str | None = None) -> DataFrame:
    return merge_into_curated(spark, usage_sheet(usage), path, load)


def project_emissions_latest(
    spark: SparkSession, bill: DataFrame, usage: DataFrame, bill_path: str, usage_path: str, out_path: str, load: str | None = None
) -> DataFrame:
    """Project emissions over each workbook's latest export only, reconciled, then written."""
    a = Allocation.of(curated_bill(spark, bill, bill_path, load), curated_usage(spark, usage, usage_path, load))
    a = materialize(a)
    try:
        a.check_reconciled()
        a.emissions.write.mode("overwrite").parquet(out_path)
    finally:
        release(a)
    return spark.read.parquet(out_path)


# --- jobs over a folder of source tables --------------------------------------------------


SHEETS = "sheets"  # the load that holds the source tables


def _sheets(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, BILL_TABLE), read_table(spark, source_dir, USAGE_TABLE)


def write_outputs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bill, usage = _sheets(spark, source_dir)
    _, written = allocation_run(spark, bill, usage, job_dir(spark, "outputs", source_dir))
    return written


def allocation_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bill, usage = _sheets(spark, source_dir)
    summary, _ = allocation_run(spark, bill, usage, job_dir(spark, "outputs", source_dir))
    return summary


def publish_marts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bill, usage = _sheets(spark, source_dir)
    portfolio, _ = publish_marts(spark, bill, usage, job_dir(spark, "marts", source_dir))
    return portfolio


def reports_from_outputs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out = job_dir(spark, "outputs", source_dir)
    bill, usage = _sheets(spark, source_dir)
    allocation_run(spark, bill, usage, out)
    return stack_reports(reports_from_outputs(spark, out))


def load_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bill, usage = _sheets(spark, source_dir)
    loaded = load_sources(
        bill, usage, read_table(spark, source_dir, BILL_EXPORT_TABLE), read_table(spark, source_dir, USAGE_EXPORT_TABLE)
    )
    return loaded.totals


def merge_latest_bill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bill = read_table(spark, source_dir, BILL_TABLE)
    return curated_bill(spark, bill, job_dir(spark, "curated_bill_loads", source_dir), SHEETS)


def merge_latest_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    usage = read_table(spark, source_dir, USAGE_TABLE)
    return curated_usage(spark, usage, job_dir(spark, "curated_usage_loads", source_dir), SHEETS)


def project_emissions_latest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bill, usage = _sheets(spark, source_dir)
    return project_emissions_latest(
        spark,
        bill,
        usage,
        job_dir(spark, "curated_bill_loads", source_dir),
        job_dir(spark, "curated_usage_loads", source_dir),
        job_dir(spark, "project_emissions_latest", source_dir),
        SHEETS,
    )

