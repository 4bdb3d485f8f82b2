"""Mixing the sources of a corpus to target weights, measured in words.

How often a document is taken is a whole number near its source's rate (target words
over words there are).  The whole part of the rate is taken for certain; the rest is
drawn by balanced sampling with the cube method.  Inclusion probabilities move along
directions that keep both the expected number of documents and the expected number of
words unchanged, until each probability is 0 or 1; only a small landing problem is
left at the end, which is solved by trying its outcomes.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apportion.sources.workspace import ensure_checkpointing

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 4096
LANDING = 12
CERTAIN = 1e-9
UNIT = "doc_id bigint, source string, size bigint, source_size bigint, target double, whole bigint, share double, blocks bigint"


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Target words per source: source, source_size, n_docs, target.

    ``sizes`` has one row per source: source, source_size, n_docs.  Sources in code
    point order, null last, get ``weights`` in turn and share the sum of all sizes by
    them.  No target exceeds ``most_repeats`` times its source's size: what a source
    cannot take is shared again among the others by weight.  That has a closed form:
    with sources ordered by cap per weight, the capped ones come first.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    rows = weighted.withColumn("cap", (F.col("source_size") * most_repeats).cast("double"))
    everything = Window.partitionBy()
    tightest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / weight_left).withColumn("free", F.col("cap") > F.col("level") * F.col("weight"))
    # The first source below its cap sets the level for itself and all after it.
    level = F.min(F.when(F.col("free"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    return rows.withColumn("level", level).select(
        "source", "source_size", "n_docs", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")
    )


def flight(sizes: np.ndarray, shares: np.ndarray, draw: random.Random, leave: int) -> np.ndarray:
    """Move ``shares`` until at most ``leave`` (2 at least) lie strictly between 0 and 1.

    Three documents move at a time, along the one direction that changes neither
    their summed shares nor their summed words.  Steps up and down are drawn so that
    each document's expected share stays what it was.
    """
    out = shares.astype(float).copy()
    open_ = [i for i in np.argsort(-sizes, kind="stable") if 0 < out[i] < 1]
    # Those kept to the end halve in size from one to the next: their sums come close to any number.
    halves = [sizes[open_[0]] / 2**k for k in range(leave)] if open_ else []
    last = sorted({int(np.abs(sizes[open_] - h).argmin()) for h in halves})
    kept = set(last)
    waiting = [open_[i] for i in [*range(len(open_))] if i not in kept] + [open_[i] for i in last]
    waiting.reverse()
    moving: list[int] = []
    while len(waiting) + len(moving) > max(2, leave):
        while len(moving) < 3:
            moving.append(waiting.pop())
        a, b, c = (float(sizes[i]) for i in moving)
        way = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        up = min((1 - out[i]) / w if w > 0 else out[i] / -w for i, w in zip(moving, way) if w)
        down = min(out[i] / w if w > 0 else (1 - out[i]) / -w for i, w in zip(moving, way) if w)
        step = up if draw.random() * (up + down) < down else -down
        for i, w in zip(moving, way):
            x = out[i] + step * w
            out[i] = 0.0 if x < CERTAIN else 1.0 if x > 1 - CERTAIN else x
        moving = [i for i in moving if 0 < out[i] < 1]
    return out


def land(sizes: np.ndarray, shares: np.ndarray, words_off: float) -> np.ndarray:
    """Decide the last few documents so that the words taken come nearest to the target.

    ``words_off`` is what the documents decided before lie above their share.
    """
    open_ = np.nonzero((shares > 0) & (shares < 1))[0]
    picks = (np.arange(1 << len(open_))[:, None] >> np.arange(len(open_))) & 1
    off = picks - shares[open_]
    cost = np.abs(off @ sizes[open_] + words_off) + 1e-3 * np.abs(off.sum(axis=1))
    out = shares.copy()
    out[open_] = picks[int(cost.argmin())]
    return out


def _decide(rows: pd.DataFrame) -> pd.DataFrame:
    """One block of one source; the last block of a source also lands."""
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable").reset_index(drop=True)
    last = rows["blocks"].iloc[0] == 1
    name = f"{rows['source'].iloc[0]}|{rows['doc_id'].iloc[0]}|{len(rows)}"
    sizes, shares = rows["size"].to_numpy(float), rows["share"].to_numpy(float)
    moved = flight(sizes, shares, random.Random(zlib.crc32(name.encode())), LANDING if last else 2)
    rows["share"] = land(sizes, moved, float((moved - shares) @ sizes)) if last else moved
    return rows


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """How often each document of ``docs`` (doc_id, text, source) is taken for the mix.

    Returns doc_id, source, size (words), source_size, target (words of its source to
    take), copies and taken (copies times size).  A null source is a source of its
    own, a null text has no words, and a source without words is not taken.  Draws
    depend on ids and sizes alone, so reruns agree.  A source of any size is decided
    in blocks of about ``BLOCK_ROWS`` rows; the two or so documents each block leaves
    open are gathered into blocks again until one block is left.
    """
    ensure_checkpointing(docs.sparkSession)
    sized = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sizes, weights, most_repeats).checkpoint()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = targets.withColumnRenamed("source", "named")
    units = (
        sized.join(known, F.col("source").eqNullSafe(F.col("named")))
        .withColumn("whole", F.floor(rate + CERTAIN))
        .withColumn("share", F.greatest(rate - F.col("whole"), F.lit(0.0)))
        .withColumn("blocks", F.ceil(F.col("n_docs") / BLOCK_ROWS))
        .select("doc_id", "source", "size", "source_size", "target", "whole", "share", "blocks")
    )
    blocks = targets.agg(F.max(F.ceil(F.col("n_docs") / BLOCK_ROWS))).first()[0] or 1
    decided = []
    while True:
        block = F.pmod(F.xxhash64("doc_id", "size", F.lit(len(decided))), F.col("blocks"))
        moved = units.withColumn("block", block).groupBy("source", "block").applyInPandas(
            lambda rows: _decide(rows.drop(columns="block")), UNIT
        ).checkpoint()
        if blocks == 1:
            decided.append(moved)
            break
        # A source whose last block is behind it has nothing open any more.
        open_ = (F.col("share") > 0) & (F.col("share") < 1)
        decided.append(moved.where(~open_))
        units = moved.where(open_).withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK_ROWS))
        blocks = -(-2 * blocks // BLOCK_ROWS)
    rows = decided[0]
    for more in decided[1:]:
        rows = rows.union(more)
    copies = F.col("whole") + F.col("share").cast("bigint")
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, columns unchanged.

    Rows that repeat a doc_id are each taken as often as the first of them.  A row
    without doc_id is drawn with the others that have none.
    """
    copies = mix(docs.select("doc_id", "text", "source"), weights, most_repeats)
    copies = copies.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    taken = rows.join(copies, F.col("id").eqNullSafe(F.col("mixed_id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
