"""Bounded training samples that are the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(labels: DataFrame, texts: DataFrame, per_label: int) -> DataFrame:
    """Texts for at most ``per_label`` rows of each label: columns label, text.

    ``labels`` has doc_id and label, ``texts`` has doc_id and text.  Rows are drawn
    by a hash of doc_id, so reruns draw the same ones.  Rows without label, id or
    text are left out, and a label with fewer rows gives all it has.  Only the drawn
    ids, ``per_label`` times the number of labels, are broadcast; texts are not shuffled.
    """
    rows = labels.select("doc_id", "label").dropna().withColumn("draw", F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5)
    counts = rows.groupBy("label").agg(F.count("*").alias("n"))
    likely = rows.join(counts, "label").where(F.col("draw") * F.col("n") < 2 * per_label + 20)
    first = F.row_number().over(Window.partitionBy("label").orderBy("draw", "doc_id"))
    drawn = likely.withColumn("nth", first).where(F.col("nth") <= per_label).select("doc_id", "label")
    return texts.select("doc_id", "text").dropna().join(F.broadcast(drawn), "doc_id").select("label", "text")
