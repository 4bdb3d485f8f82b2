"""Hot-key splitting for joins whose large side is skewed on the join key.

A single provider-SKU key can hold a large fraction of all usage rows.  A plain
shuffle join would send all of them to one task.  Here each hot key gets a
number of salts proportional to its row count; its large-side rows are spread
over the salts by a deterministic row hash (so a retried task sees the same
split) and its small-side rows are replicated once per salt.  Cold keys keep salt
0 and are not replicated.

The hot-key list is broadcast.  Its size is bounded by construction: a key is
hot only when it holds more than ``hot_share`` of the rows, so there are at most
``1 / hot_share`` hot keys, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apportion.config import SkewPolicy

SALT = "_salt"
_SALTS = "_salts"
_BUCKET = "_key_bucket"
_BUCKETS = 20_000


def hot_keys(
    key_counts: DataFrame,
    keys: Sequence[str],
    rows_col: str,
    *,
    hot_share: float,
    rows_per_task: int,
) -> DataFrame:
    """Keys holding more than ``rows_per_task`` rows and more than ``hot_share`` of all rows.

    Returns the keys with ``_salts`` = ceil(rows / rows_per_task).  At most
    ``1 / hot_share`` rows, so the result may be broadcast.
    """
    total = key_counts.agg(F.sum(rows_col)).scalar()
    threshold = F.greatest(F.lit(rows_per_task).cast("double"), total * F.lit(hot_share))
    return key_counts.where(F.col(rows_col) > threshold).select(
        *keys, F.ceil(F.col(rows_col) / F.lit(rows_per_task)).cast("int").alias(_SALTS)
    )


def found_hot_keys(key_counts: DataFrame, keys: Sequence[str], rows_col: str, policy: SkewPolicy) -> DataFrame | None:
    """The hot keys as a local table that every salted join broadcasts, or None when no key is hot.

    This runs a small job over the per-key counts.
    """
    lazy = hot_keys(key_counts, keys, rows_col, hot_share=policy.hot_share, rows_per_task=policy.rows_per_task)
    rows = lazy.collect()
    return key_counts.sparkSession.createDataFrame(rows, lazy.schema) if rows else None


def hot_keys_of_rows(rows: DataFrame, keys: Sequence[str], policy: SkewPolicy) -> DataFrame | None:
    """The hot keys of ``rows``, found before any key's rows are gathered; None when no key is hot.

    Rows are first counted per bucket of keys, which moves a bounded table.  Only keys
    in hot buckets are then counted one by one.
    """
    placed = rows.select(*keys, F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS)).alias(_BUCKET))
    count = F.count(F.lit(1)).alias("_rows")
    buckets = found_hot_keys(placed.groupBy(_BUCKET).agg(count), [_BUCKET], "_rows", policy)
    if buckets is None:
        return None
    candidates = placed.join(F.broadcast(buckets), [_BUCKET], "left_semi")
    return found_hot_keys(candidates.groupBy(*keys).agg(count), keys, "_rows", policy)


def gather_by_key(
    df: DataFrame, keys: Sequence[str], hot: DataFrame | None, hash_cols: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """``df`` with each key's rows in one partition; those of a hot key in one per salt, named in ``_salt``.

    Sums by key and :func:`salted_join` with the same ``hot`` then leave the rows where they are.
    The number of partitions is fixed, so that two tables gathered by the same keys fit together.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if hot is None:
        return df.repartition(n, *keys)
    return salt_large_side(df, hot, keys, hash_cols).repartition(n, *keys, SALT)


def salt_large_side(df: DataFrame, hot: DataFrame, keys: Sequence[str], hash_cols: Sequence[str]) -> DataFrame:
    """Add ``_salt``: a row-hash bucket for rows of hot keys, 0 otherwise (map-side only)."""
    salted = df.join(F.broadcast(hot), list(keys), "left")
    row_hash = F.xxhash64(*[F.col(c) for c in hash_cols])
    return salted.withColumn(
        SALT, F.when(F.col(_SALTS).isNotNull(), F.pmod(row_hash, F.col(_SALTS))).otherwise(F.lit(0)).cast("int")
    ).drop(_SALTS)


def replicate_small_side(df: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_salt``: one copy per salt for rows of hot keys, a single copy with 0 otherwise."""
    salted = df.join(F.broadcast(hot), list(keys), "left")
    salts: Column = F.when(
        F.col(_SALTS).isNotNull(), F.sequence(F.lit(0), F.col(_SALTS) - 1)
    ).otherwise(F.array(F.lit(0)))
    return salted.withColumn(SALT, F.explode(salts)).drop(_SALTS)


def salted_join(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None,
    large_hash_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``large`` to ``small`` on ``keys`` with hot keys split over several tasks.

    ``how`` is 'inner', 'left' or 'left_semi' with ``large`` on the left: each
    large row meets exactly the small rows an unsalted join would give it.  With ``hot`` None
    it is a plain join.  Salts that ``large`` has from :func:`gather_by_key` are used and kept.
    """
    if hot is None:
        return large.join(small, list(keys), how)
    salted = SALT in large.columns
    big = large if salted else salt_large_side(large, hot, keys, large_hash_cols)
    little = replicate_small_side(small, hot, keys)
    joined = big.join(little, [*keys, SALT], how)
    return joined if salted else joined.drop(SALT)
