"""Exact de-duplication of texts, safe for groups that hold a large part of all rows.

Equal texts meet in three steps, each of which groups by the digest and the whole
text, so two texts are only ever merged when their content is equal:

1. every task merges the copies among its own rows (Spark's partial aggregation),
2. what the tasks found is merged per salt, the salts spreading a large group,
3. the winners of the salts are merged.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SALTS = 32


def normalised(text: Column) -> Column:
    """The text as it is compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _winners(docs: DataFrame, salts: int) -> DataFrame:
    """One row per distinct text: text_sha256, keep_id, group_size."""
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", text.alias("content"), F.sha2(text, 256).alias("text_sha256"))
    per_salt = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("text_sha256", "content", "salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    )
    groups = per_salt.groupBy("text_sha256", "content").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    clash = F.raise_error(F.concat(F.lit("two different texts share the digest "), F.col("text_sha256")))
    return (
        groups.groupBy("text_sha256")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.count("*").alias("contents"))
        .select("text_sha256", "keep_id", F.when(F.col("contents") > 1, clash.cast("bigint")).otherwise(F.col("group_size")).alias("group_size"))
    )


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): which row of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256.  The largest doc_id stays.
    A null text counts as empty.  A null doc_id stays only if no row of its group has
    an id.  Rows that repeat both doc_id and text are all marked alike.  An empty
    table gives no rows; other columns are ignored.
    """
    rows = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return rows.join(_winners(docs, salts), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def deduplicated(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    The row that stays is the one :func:`duplicate_groups` keeps; of rows that repeat
    both doc_id and text, one stays.
    """
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    winners = _winners(docs, salts).select(
        F.coalesce(F.col("keep_id").cast("string"), F.lit("")).alias("name"), F.col("text_sha256").alias("digest")
    )
    rows = docs.select(
        F.struct("*").alias("row"), name.alias("name"), F.sha2(normalised(F.col("text")), 256).alias("digest")
    )
    once = F.row_number().over(Window.partitionBy("name", "digest").orderBy("name"))
    return rows.join(winners, ["name", "digest"], "left_semi").withColumn("nth", once).where("nth = 1").select("row.*")
