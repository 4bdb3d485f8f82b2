"""Near-duplicate documents by SimHash, found without missing a pair.

A document's fingerprint is the bitwise majority of its word shingles' hashes.
Documents are linked when their fingerprints differ in at most ``max_bits`` bits.

Covering masks find the candidates: each of the 64 bits gets a non-zero vector of
``max_bits + 1`` bits, and each non-zero vector v gives a mask that keeps the bits
whose vector has an odd product with v.  Any ``max_bits`` differing bits have a v at
right angles to all of them, so the pair is equal under that v's mask: it meets in a
table for certain.  Candidates are then verified exactly, without comparing pairs:
two fingerprints differ in at most two bits exactly when some value lies within one
bit of both, and at most 65 fingerprints lie within one bit of a value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.llm.graph import components
from apportion.sources.workspace import ensure_checkpointing

BITS = 64
SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes | None, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 for one without words.

    A-Z count as lower case, words are split at ASCII white space, and repeated
    shingles count each time.  A text shorter than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - words_per_shingle + 1)
    stops = (ends[words_per_shingle - 1 :] - 1).tolist() if n > 1 else [len(line)]
    starts = [0, *ends[: n - 1].tolist()]
    hashed = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.array(
            [hashed(line[i:j], SEED) for i, j in zip(starts[at : at + BLOCK], stops[at : at + BLOCK])], np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """doc_id and the signed 64-bit fingerprint of every text."""

    @F.pandas_udf("bigint")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = np.array([fingerprint(t, words_per_shingle) for t in batch], np.uint64)
            yield pd.Series(values.view(np.int64))

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("fingerprint"))


def covering_masks(max_bits: int) -> list[int]:
    """Masks, as signed 64-bit numbers, under one of which any two values within ``max_bits`` bits are equal."""
    vectors = (2 << max_bits) - 1
    masks = [
        sum(1 << bit for bit in range(BITS) if ((bit % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links a, b between fingerprints that connect all within ``max_bits`` of each other."""
    tables = F.array(
        *(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(covering_masks(max_bits)))
    )
    entries = prints.select("fingerprint", F.inline(tables))
    shared = entries.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1").select("mask", "key")
    candidates = entries.join(shared, ["mask", "key"], "left_semi").select("fingerprint").distinct()
    flips = [1 << bit if bit < BITS - 1 else -(1 << bit) for bit in range(BITS)]
    if max_bits == 1:
        # Equal once a bit is cleared: the pair differs in that bit alone.
        near = F.array(*(F.struct(F.lit(i).alias("bit"), F.col("fingerprint").bitwiseAND(F.lit(~f)).alias("value")) for i, f in enumerate(flips)))
    else:
        near = F.array(*(F.struct(F.lit(0).alias("bit"), F.col("fingerprint").bitwiseXOR(F.lit(f)).alias("value")) for f in (0, *flips)))
    meeting = candidates.select("fingerprint", F.inline(near)).groupBy("bit", "value").agg(F.collect_set("fingerprint").alias("nodes"))
    return meeting.where(F.size("nodes") > 1).select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (signed) and component_id, the smallest doc_id reachable over links.

    ``max_bits`` is 0, 1 or 2.  Null and empty texts share fingerprint zero and are
    linked like any others.  A row whose doc_id is null takes part under its
    fingerprint; its component_id is null only if no linked row has an id.  Repeated
    rows are returned as often as they come; an empty table gives no rows.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    ensure_checkpointing(docs.sparkSession)
    rows = fingerprints(docs, words_per_shingle).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("component_id"))
    if max_bits:
        found = components(_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
        # A group is named by its smallest doc_id, whichever fingerprint holds it.
        linked = prints.join(found, "fingerprint")
        names = linked.groupBy("component").agg(F.min("component_id").alias("name"))
        named = found.join(names, "component").select("fingerprint", "name")
        prints = prints.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("name", "component_id").alias("component_id"))
    return rows.join(prints, "fingerprint").select("doc_id", "fingerprint", "component_id")


def representatives(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near duplicates, columns unchanged.

    Rows without a doc_id cannot be named as a group's representative and stay.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), words_per_shingle, max_bits)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("dropped_id"))
    return rows.join(dropped, "dropped_id", "left_anti").select("row.*")
