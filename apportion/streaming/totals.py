"""Streaming allocation: key weights, project emissions and portfolio totals kept current.

Bill and usage rows stream in, in any order.  A bill line that arrives before
any usage of its key is overhead until the key gets positive weight, and every
allocation of a key is revised when more usage arrives.  This works because an
allocation only depends on a few sums per key:

    A(k)       = billed amount of key k          Nb(k) = its bill lines
    W(k)       = usage weight of key k           S(k, p, r) = positive share of (k, project, region)
    kg(p, r)   = sum over keys with W > 0 and bill lines of A(k) * S(k, p, r) / W(k)
    share(p, r)= sum over the same keys of S(k, p, r) * Nb(k)

Those sums are Structured Streaming aggregation state (restored from the
checkpoint after a stop, so nothing is lost or counted twice).  In update output
mode each micro-batch hands ``foreachBatch`` only the groups whose sums changed, as
absolute values.  They are written as one Parquet partition per micro-batch
(:mod:`apportion.sources.batches`), which a replayed batch overwrites.  Readers take each
group's newest sums and derive weights, project emissions and totals from them, so a
batch costs what it changed, not the whole state.  Nothing is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion import config as C
from apportion.functions import positive, safe_ratio, sum0
from apportion.operators import cleaning
from apportion.operators.allocation import KG, MATCHED_SHARE
from apportion.operators.per_version import totals_of_keys
from apportion.sources.batches import BATCH, read_batches, write_batch
from apportion.sources.tables import BILL_TABLE, USAGE_TABLE
from apportion.sources.workspace import job_dir, stored
from apportion.streaming.sources import table_stream

WEIGHTS_SCHEMA = "provider string, sku_description string, total_project_share_for_sku double"


class StreamReconciliationError(RuntimeError):
    """A micro-batch's allocated plus overhead did not add back to the billed total."""



def _start(rows: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool):
    writer = rows.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _newest(batches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Each key's row from the newest batch that has one."""
    values = [c for c in batches.columns if c not in (*key, BATCH)]
    # Column by column, numbers are aggregated by hash; as one struct all rows would be sorted.
    return batches.groupBy(*key).agg(*[F.max_by(c, BATCH).alias(c) for c in values])


# --- key weights ---------------------------------------------------------------------------


def streaming_weights(usage_rows: DataFrame, target: str, checkpoint: str, *, available_now: bool = True):
    """Maintain the per-key usage weights of a usage stream in ``target``; returns the query.

    Each batch writes the keys whose weight changed.  Read the weights with
    :func:`current_weights`.
    """
    weights = cleaning.clean_project(usage_rows).groupBy(*C.KEY).agg(sum0(C.SHARE).alias(C.WEIGHT))
    return _start(weights, lambda batch, batch_id: write_batch(batch, target, batch_id), checkpoint, available_now)


def current_weights(spark: SparkSession, target: str) -> DataFrame:
    """The key weights that a stream maintains in ``target``; no rows if nothing arrived yet."""
    return _newest(read_batches(spark, target, WEIGHTS_SCHEMA, "bigint"), C.KEY)


# --- allocation ---------------------------------------------------------------------------


GROUP = (*C.KEY, "kind", "project_id", "region")
SUMS_SCHEMA = (
    "provider string, sku_description string, kind string, project_id string, region string, amount double, "
    "abs_amount double, rows bigint, share double, positive_share double, positive_rows bigint"
)


def _key_sums(bill_rows: DataFrame, usage_rows: DataFrame) -> DataFrame:
    """One stream of per-(key, kind, project, region) sums over both sources."""
    bill = cleaning.clean_bill(bill_rows).select(
        *C.KEY,
        F.lit("bill").alias("kind"),
        F.lit("").alias("project_id"),
        F.lit("").alias("region"),
        F.col(C.AMOUNT).alias("amount"),
        F.lit(None).cast("double").alias("share"),
    )
    usage = cleaning.clean_project(usage_rows).select(
        *C.KEY,
        F.lit("usage").alias("kind"),
        "project_id",
        "region",
        F.lit(None).cast("double").alias("amount"),
        F.col(C.SHARE).alias("share"),
    )
    return bill.unionByName(usage).groupBy(*GROUP).agg(
        sum0("amount").alias("amount"),
        sum0(F.abs("amount")).alias("abs_amount"),
        F.count(F.lit(1)).alias("rows"),
        sum0("share").alias("share"),
        sum0(F.when(positive("share"), F.col("share"))).alias("positive_share"),
        F.count_if(positive("share")).alias("positive_rows"),
    )


def _key_totals(sums: DataFrame) -> DataFrame:
    """Per key: its billed amount, its weight and its positive shares, in one grouping."""
    return sums.groupBy(*C.KEY).agg(
        F.sum("amount").alias("amount"), F.sum("abs_amount").alias("mass"), F.sum("share").alias("weight"), F.sum("positive_share").alias("positive_share")
    )


def emissions_from_sums(sums: DataFrame) -> DataFrame:
    """Project emissions from the per-key sums (a batch computation over aggregate state)."""
    bill = sums.where(F.col("kind") == "bill").select(*C.KEY, "amount", F.col("rows").alias("lines"))
    weights = sums.where(F.col("kind") == "usage").groupBy(*C.KEY).agg(F.sum("share").alias("w"))
    keys = bill.join(weights.where(F.col("w") > 0), list(C.KEY))
    usage = sums.where((F.col("kind") == "usage") & (F.col("positive_rows") > 0)).select(
        *C.KEY, "project_id", "region", "positive_share"
    )
    return usage.join(keys, list(C.KEY)).groupBy("project_id", "region").agg(
        sum0(F.col("amount") * F.col("positive_share") / F.col("w")).alias(KG),
        sum0(F.col("positive_share") * F.col("lines")).alias(MATCHED_SHARE),
    )


def bill_totals_from_sums(sums: DataFrame) -> DataFrame:
    """Billed kg, overhead kg (keys without positive weight) and the absolute billed total."""
    weights = sums.where(F.col("kind") == "usage").groupBy(*C.KEY).agg(F.sum("share").alias("w"))
    return sums.where(F.col("kind") == "bill").join(weights, list(C.KEY), "left").agg(
        sum0("amount").alias("billed"),
        sum0(F.when(~positive("w"), F.col("amount"))).alias("overhead"),
        sum0("abs_amount").alias("abs_total"),
    )


def reconciled_totals(bill_totals: DataFrame, emissions: DataFrame, tolerance: float) -> DataFrame:
    """Billed, allocated and overhead totals, with the reconciliation residual check."""
    allocated = emissions.agg(sum0(KG)).scalar()
    billed = F.col("billed")
    return bill_totals.select(
        billed.alias("total_billed_emissions_kgco2"),
        allocated.alias("exact_allocated_emissions_kgco2"),
        F.col("overhead").alias("shared_overhead_emissions_kgco2"),
        safe_ratio(allocated, billed).alias("exact_allocation_share"),
        safe_ratio("overhead", billed).alias("shared_overhead_share"),
        (F.abs(allocated + F.col("overhead") - billed) <= F.lit(tolerance) * F.greatest(F.lit(1.0), "abs_total")).alias(
            "_reconciled"
        ),
    )


def streaming_allocation(
    bill_rows: DataFrame,
    usage_rows: DataFrame,
    target: str,
    checkpoint: str,
    *,
    tolerance: float = C.RECONCILE_TOLERANCE,
    available_now: bool = True,
):
    """Maintain the sums behind project emissions and portfolio totals in ``target``; returns the query.

    Before a micro-batch is written, the keys that it changes have to reconcile; if they do
    not, the query stops with an error and the earlier state stays.  Read the results with
    :func:`current_emissions` and :func:`current_totals`.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The batch is evaluated once, here; each batch replaces the pending one before it.
        pending = f"{target.rstrip('/')}-pending"
        batch.write.mode("overwrite").parquet(pending)
        changed = batch.sparkSession.read.parquet(pending)
        touched = changed
        earlier = read_batches(batch.sparkSession, target, SUMS_SCHEMA, "bigint").where(F.col(BATCH) < batch_id)
        if not earlier.isEmpty():
            of_keys = earlier.join(changed.select(*C.KEY).distinct(), list(C.KEY), "left_semi")
            touched = _newest(of_keys.unionByName(changed.withColumn(BATCH, F.lit(batch_id).cast("bigint"))), GROUP)
        totals = totals_of_keys(_key_totals(touched), tolerance=tolerance).first()
        if not totals["reconciled"]:
            raise StreamReconciliationError(f"batch {batch_id} does not reconcile: {totals.asDict()}")
        write_batch(changed, target, batch_id)

    return _start(_key_sums(bill_rows, usage_rows), publish, checkpoint, available_now)


def current_sums(spark: SparkSession, target: str) -> DataFrame:
    """The newest sums of every group that an allocation stream maintains in ``target``.

    A single batch has every group once and is read as it is.  Of several batches the newest
    sums are stored, since results read them in several places.
    """
    batches = read_batches(spark, target, SUMS_SCHEMA, "bigint")
    first, last = batches.agg(F.min(BATCH), F.max(BATCH)).first()
    return batches.drop(BATCH) if first == last else stored(_newest(batches, GROUP), "stream-sums")


def current_emissions(spark: SparkSession, target: str) -> DataFrame:
    """Allocated kg and matched share per project and region, as of the last micro-batch."""
    return emissions_from_sums(current_sums(spark, target))


def current_totals(spark: SparkSession, target: str, tolerance: float = C.RECONCILE_TOLERANCE) -> DataFrame:
    """Billed, allocated and overhead totals with their shares, as of the last micro-batch."""
    sums = current_sums(spark, target)
    return reconciled_totals(bill_totals_from_sums(sums), emissions_from_sums(sums), tolerance).drop("_reconciled")


# --- jobs over a folder of source tables --------------------------------------------------


def streaming_sku_weights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    base = job_dir(spark, "streaming_key_weights", source_dir)
    streaming_weights(table_stream(spark, source_dir, USAGE_TABLE), f"{base}/weights", f"{base}/checkpoint").awaitTermination()
    return current_weights(spark, f"{base}/weights")


def _allocation(spark: SparkSession, source_dir: str) -> str:
    base = job_dir(spark, "streaming_allocation_sums", source_dir)
    streaming_allocation(
        table_stream(spark, source_dir, BILL_TABLE),
        table_stream(spark, source_dir, USAGE_TABLE),
        f"{base}/sums",
        f"{base}/checkpoint",
    ).awaitTermination()
    return f"{base}/sums"


def streaming_project_emissions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_emissions(spark, _allocation(spark, source_dir))


def streaming_portfolio_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_totals(spark, _allocation(spark, source_dir))
