"""Streaming ingestion of sheet rows into cleaned tables, each sheet row kept once.

Rows are cleaned like batch rows, then de-duplicated on their lineage (file,
version, sheet row) by Structured Streaming's state store, so a repeat arriving
in a later batch is still dropped.  Each micro-batch is written to its own
partition ``_batch=<id>`` with dynamic partition overwrite: a batch replayed
after a failure rewrites exactly its own partition, so restarts neither lose
nor duplicate rows.  Nothing is dropped for lateness (there is no watermark).

For very large inputs use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so de-duplication state
lives on local disk rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apportion import config as C
from apportion.operators import cleaning
from apportion.sources.batches import read_batches, write_batch
from apportion.sources.tables import BILL_TABLE, USAGE_TABLE, require_columns
from apportion.sources.workspace import job_dir
from apportion.streaming.sources import table_stream


def ingest_sheet_rows(
    rows: DataFrame, kind: str, target: str, checkpoint: str, *, available_now: bool = True
):
    """Start the ingestion of a stream of raw sheet rows; returns the running query.

    ``kind`` is 'bill' or 'usage'.  Required columns are checked before the
    first batch.  With ``available_now`` the query processes what is there and stops.
    """
    if kind == "bill":
        require_columns(rows, C.BILL_REQUIRED, "bill stream")
        cleaned = cleaning.select_columns(cleaning.clean_bill(rows), cleaning.BILL_SHEET_COLUMNS)
    else:
        require_columns(rows, C.USAGE_REQUIRED, "usage stream")
        cleaned = cleaning.select_columns(cleaning.clean_project(rows), cleaning.USAGE_SHEET_COLUMNS)
    unique = cleaned.dropDuplicates(list(C.LINEAGE))
    writer = unique.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, target, batch_id)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, target: str, columns: tuple[str, ...]) -> DataFrame:
    """The cleaned table maintained by an ingestion stream (empty if nothing arrived yet)."""
    types = {"file_modified": "timestamp", "sheet_row": "bigint", C.AMOUNT: "double", C.SHARE: "double"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in columns)
    return read_batches(spark, target, schema, "bigint").select(*columns)


def _run(spark: SparkSession, source_dir: str, table: str, kind: str, columns: tuple[str, ...]) -> DataFrame:
    base = job_dir(spark, f"ingest_{kind}", source_dir)
    query = ingest_sheet_rows(table_stream(spark, source_dir, table), kind, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return read_ingested(spark, f"{base}/table", columns)


def stream_ingest_bill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, BILL_TABLE, "bill", cleaning.BILL_SHEET_COLUMNS)


def stream_ingest_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, USAGE_TABLE, "usage", cleaning.USAGE_SHEET_COLUMNS)
