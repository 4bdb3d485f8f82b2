"""Runs of words that repeat across documents, wherever they begin and however their lines break.

The words of a document are cut where the hash of the next few words is the smallest of
its surroundings, so equal runs are cut alike in any document.  Of two documents that
share ``RUN_WORDS`` words in a row, both have at least one equal piece for certain:
the hashes that lie whole in the run fill two windows, and the first of two cuts leaves
room for ``LEAST_WORDS``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from apportion.llm.paragraph_dedup import LEAST_WORDS

RUN_WORDS = 50
CONTEXT = 5
WINDOW = (RUN_WORDS - CONTEXT + 1) // 2
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BATCH_PIECES = 1 << 15


def _cuts(words: list[bytes]) -> np.ndarray:
    """Where the hash of ``CONTEXT`` words is the smallest of a window of ``WINDOW`` such hashes."""
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - CONTEXT + 1
    hashes = reduce(lambda before, i: before * FACTOR + each[i : i + n], range(CONTEXT), np.zeros(n, np.uint64))
    least = _over_window(np.minimum, hashes)
    # The largest minimum of the windows around a place is its own hash exactly if it is the smallest of one.
    edge = np.zeros(WINDOW - 1, np.uint64)
    return np.flatnonzero(_over_window(np.maximum, np.concatenate([edge, least, edge])) == hashes)


def _over_window(of: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``of`` over every ``WINDOW`` values in a row, by doubling."""
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        values = of(values[:-step], values[step:])
        width += step
    return values


def pieces(text: str) -> Iterator[tuple[int, int, int, bytes]]:
    """Line and word (from 0) where each piece begins, its number of words and their digest.

    A piece reaches to the next cut, and over it if it would have less than
    ``LEAST_WORDS``.  Words are compared with A-Z in lower case and single blanks.
    """
    lines = [x.split() for x in text.encode().lower().split(b"\n")]
    words = list(chain.from_iterable(lines))
    if len(words) < RUN_WORDS:
        return iter(())
    cuts = _cuts(words)
    starts, stops = cuts[:-1], np.maximum(cuts[1:], cuts[:-1] + LEAST_WORDS)
    whole = stops <= len(words)
    starts, stops = starts[whole], stops[whole]
    line = np.searchsorted(np.cumsum([len(x) for x in lines]), starts, side="right").tolist()
    starts, stops = starts.tolist(), stops.tolist()
    digests = (xxhash.xxh3_128_digest(b" ".join(words[i:j])) for i, j in zip(starts, stops))
    return zip(line, starts, (j - i for i, j in zip(starts, stops)), digests)


def _cut(docs: DataFrame) -> DataFrame:
    """doc_id, line, word, n_words and digest of every piece of every text."""
    numbers = [StructField(name, IntegerType()) for name in ("line", "word", "n_words")]
    schema = StructType([docs.schema["doc_id"], *numbers, StructField("digest", BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(ids: pa.Array, at: list[int], found: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
            types = (pa.int32(), pa.int32(), pa.int32(), pa.binary())
            columns = [pa.array(x, t) for x, t in zip(zip(*found), types)]
            return pa.RecordBatch.from_arrays([ids.take(pa.array(at)), *columns], names=schema.names)

        for batch in batches:
            at, found = [], []
            for i, text in enumerate(batch.column(1)):
                more = list(pieces(text.as_py()))
                at += [i] * len(more)
                found += more
                if len(found) >= BATCH_PIECES:
                    yield batch_of(batch.column(0), at, found)
                    at, found = [], []
            if found:
                yield batch_of(batch.column(0), at, found)

    return docs.select("doc_id", "text").where("text IS NOT NULL").mapInArrow(cut, schema)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Every occurrence of a piece of text that is found more than once in ``docs`` (doc_id, text).

    Returns doc_id, line and word (where it begins), n_words, passage_id (hex), copies,
    first_doc_id and removed: true for all but the first occurrence, by doc_id and word.
    Pieces may overlap by a few words.  Rows with a null doc_id come first.
    """
    found, place = _cut(docs), F.struct("doc_id", "word")
    repeated = found.groupBy("digest").agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    return found.join(repeated, "digest").select(
        "doc_id", "line", "word", "n_words", F.lower(F.hex("digest")).alias("passage_id"), "copies",
        F.col("first.doc_id").alias("first_doc_id"), (~place.eqNullSafe(F.col("first"))).alias("removed"),
    )
