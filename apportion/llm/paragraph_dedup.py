"""Paragraphs that repeat across documents, word for word or nearly so.

A paragraph is a line of text.  Equal paragraphs share a digest.  Others are compared
by MinHash: signatures are cut into bands, as many as find a similar pair almost
certainly; paragraphs that collide in a band are compared by the exact Jaccard
similarity of their word shingles; and similar ones are joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apportion.llm.graph import components
from apportion.sources.workspace import ensure_checkpointing

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
BAND_ROWS = 2
LEAST_WORDS = 20
SMALL_BUCKET = 16
BLOCK_MEMBERS = 128
BLOCK = 1 << 12


def bands_for(similarity: float, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """How many bands of ``rows`` hashes find a pair of that similarity with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(similarity, 0.999999) ** rows)))


def shingles(content: str) -> np.ndarray:
    """The hashes of a paragraph's word shingles; a shorter paragraph is one shingle."""
    line = content.encode()
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts, stops = [0, *(blanks + 1).tolist()], [*blanks.tolist(), len(line)]
    pairs = zip(starts, stops[SHINGLE_WORDS - 1 :] or stops[-1:])
    hashed = xxhash.xxh3_64_intdigest
    return np.array([hashed(line[i:j]) for i, j in pairs], np.uint64)


@cache
def _factors(n: int) -> np.ndarray:
    """Odd multipliers, one for each hash function."""
    return np.random.default_rng(1).integers(0, 1 << 63, (n, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(hashes: np.ndarray, bands: int) -> np.ndarray:
    """One key per band from the MinHash signature of the shingles."""
    factor = _factors(bands * BAND_ROWS)
    least = reduce(np.minimum, ((hashes[i : i + BLOCK] * factor).min(axis=1) for i in range(0, len(hashes), BLOCK)))
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for row in least.reshape(bands, BAND_ROWS).T:
        key = (key ^ (row >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15)
    return key.view(np.int64)


def paragraphs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, line (from 0), n_words, digest and content of every line of ``least_words`` or more.

    Content is compared with A-Z in lower case and single blanks.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\x0b\x0c\r", "abcdefghijklmnopqrstuvwxyz    ")
    lines = docs.select("doc_id", F.posexplode(F.split(lower, "\n")).alias("line", "raw"))
    single = F.when(F.contains("raw", F.lit("  ")), F.regexp_replace("raw", " +", " ")).otherwise(F.col("raw"))
    content = F.trim(single)
    n_words = F.length(content) - F.length(F.translate(content, " ", "")) + 1
    rows = lines.select("doc_id", "line", n_words.alias("n_words"), content.alias("content")).where(F.col("n_words") >= least_words)
    return rows.withColumn("digest", F.unhex(F.md5("content")))


def _band_keys(content: Column, bands: int) -> Column:
    @F.pandas_udf("array<bigint>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([band_keys(shingles(t), bands) for t in batch], dtype=object)

    return keys(content)


def _jaccard(a: Column, b: Column) -> Column:
    @F.pandas_udf("double")
    def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        def of(x: str, y: str) -> float:
            p, q = np.unique(shingles(x)), np.unique(shingles(y))
            both = len(np.intersect1d(p, q, assume_unique=True))
            return both / max(1, len(p) + len(q) - both)

        return pd.Series([of(x, y) for x, y in zip(left, right)], dtype=float)

    return similarity(a, b)


def _similar(pairs: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs a, b (digests) whose paragraphs are similar."""
    a = contents.select(F.col("digest").alias("a"), F.col("content").alias("left"))
    b = contents.select(F.col("digest").alias("b"), F.col("content").alias("right"))
    found = pairs.select("a", "b").distinct().join(a, "a").join(b, "b")
    return found.where(_jaccard(F.col("left"), F.col("right")) >= similarity).select("a", "b")


def connected(digests: list[bytes], contents: list[str], similarity: float) -> list[tuple[bytes, bytes]]:
    """Links that connect the similar ones of a few hundred paragraphs: each to the first of its component."""
    hashes = [np.unique(shingles(t)) for t in contents]
    sizes = np.array([len(h) for h in hashes])
    _, place = np.unique(np.concatenate(hashes), return_inverse=True)
    has = np.zeros((len(hashes), place.max(initial=-1) + 1), np.float32)
    has[np.repeat(np.arange(len(hashes)), sizes), place] = 1
    both = has @ has.T
    near = both >= similarity * (sizes[:, None] + sizes - both)
    label = np.arange(len(hashes))
    while True:
        lower = np.where(near, label, len(label)).min(axis=1, initial=len(label))
        lower = np.minimum(lower, label)
        if (lower == label).all():
            break
        label = lower
    return [(digests[i], digests[k]) for i, k in enumerate(label) if i != k]


def _similar_in_blocks(entries: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """Links within large buckets: blocks of paragraphs are compared with each other, one pair of blocks at a time.

    Every pair is compared, but only links that connect the similar ones leave a task.
    """

    @F.pandas_udf("array<struct<a: binary, b: binary>>")
    def links(digests: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in connected(list(d), list(t), similarity)] for d, t in zip(digests, texts)], dtype=object)

    block = F.pmod(F.xxhash64("digest"), F.ceil(F.col("n") / BLOCK_MEMBERS))
    members = entries.join(contents, "digest").groupBy("key", block.alias("block")).agg(F.collect_list(F.struct("digest", "content")).alias("members"))
    other = members.select("key", F.col("block").alias("next"), F.col("members").alias("more"))
    both = members.join(other, "key").where("block <= next")
    rows = both.select(F.when(F.col("block") == F.col("next"), F.col("members")).otherwise(F.concat("members", "more")).alias("rows"))
    return rows.select(F.inline(links("rows.digest", "rows.content")))


def _links(keyed: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Links a, b between digests of similar paragraphs with different content.

    ``keyed`` has the digest and the band keys of every paragraph, ``lines`` its content.

    Paragraphs that share a band's key are a bucket, within which every pair is compared:
    in a join up to ``SMALL_BUCKET`` paragraphs, in blocks beyond that.
    """
    entries = keyed.select("digest", "keys").distinct().select("digest", F.explode("keys").alias("key"))
    buckets = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = entries.join(buckets, "key").checkpoint()
    known = entries.select("digest").distinct()
    contents = lines.select("digest", "content").join(known, "digest", "left_semi").groupBy("digest").agg(F.min("content").alias("content")).checkpoint()

    small = entries.where(F.col("n") <= SMALL_BUCKET).select("key", F.col("digest").alias("a"))
    pairs = small.join(small.withColumnRenamed("a", "b"), "key").where("a < b")
    large = entries.where(F.col("n") > SMALL_BUCKET)
    return _similar(pairs, contents, similarity).union(_similar_in_blocks(large, contents, similarity))


def repeated_paragraphs(docs: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every occurrence of a paragraph that is found more than once in ``docs`` (doc_id, text).

    Returns doc_id, line, n_words, passage_id (hex; one for all that are similar,
    directly or over others), copies (occurrences of the passage), first_doc_id and
    removed: true for all but the first occurrence, by doc_id and line.  Null and
    short texts have no paragraphs to repeat; rows with a null doc_id count as
    occurrences that come first.  Repeated rows repeat their paragraphs.
    """
    ensure_checkpointing(docs.sparkSession)
    lines = paragraphs(docs, least_words)
    keys = _band_keys(F.col("content"), bands_for(similarity)).alias("keys")
    keyed = lines.select("doc_id", "line", "n_words", "digest", keys).checkpoint()
    classes = components(_links(keyed, lines, similarity)).select(F.col("node").alias("digest"), "component")
    found = keyed.join(classes, "digest", "left").select(
        "doc_id", "line", "n_words", F.coalesce("component", "digest").alias("passage")
    ).checkpoint()
    place = F.struct("doc_id", "line")
    passages = found.groupBy("passage").agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    return found.join(passages, "passage").select(
        "doc_id", "line", "n_words", F.lower(F.hex("passage")).alias("passage_id"), "copies",
        F.col("first.doc_id").alias("first_doc_id"), (~place.eqNullSafe(F.col("first"))).alias("removed"),
    )
