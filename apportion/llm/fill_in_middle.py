"""Fill-in-the-middle training texts: a document's middle part moves to its end.

A text is cut into lines, two cuts part it into prefix, middle and suffix, and a
sentinel goes before each part.  The parts are then exchanged in place, inside one
buffer, by rotating neighbouring blocks; the inverse rotation restores the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
ROWS_OUT = 200


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the blocks start:middle and middle:end by reversing each and then both together."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, middle), (middle, end), (start, end)):
        view[a:b] = view[a:b][::-1]


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line break included; the first value is the start of the text."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    rest = [len(text)] if text and not text.endswith(b"\n") else []
    return np.concatenate([[0], breaks, rest]).astype(np.int64)


def rearrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The text with its parts, cut at the bytes ``first`` and ``second``, in the order of ``form``."""
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[:0] = PREFIX
    at_suffix = second + len(PREFIX + MIDDLE)
    exchange(buffer, first + len(PREFIX) if form == PREFIX_FIRST else 0, at_suffix, len(buffer))
    return buffer


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` was given."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    if form == PREFIX_FIRST:
        exchange(buffer, buffer.find(SUFFIX), buffer.find(MIDDLE), len(buffer))
    else:
        exchange(buffer, 0, buffer.find(PREFIX), len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.find(sentinel)
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def characters(text: bytes) -> int:
    """Code points in UTF-8 text: all bytes but continuation bytes."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def _transform(name: str, text: bytes, rate: int, suffix_first: int, seed: int) -> tuple:
    ends = line_ends(text)
    lines = len(ends) - 1
    digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or h[2] % 100 >= rate or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return lines, PLAIN, None, None, text
    first, second = (int(ends[i]) for i in sorted((h[0] % (lines + 1), h[1] % (lines + 1))))
    form = SUFFIX_FIRST if h[3] % 100 < suffix_first else PREFIX_FIRST
    return lines, form, characters(text[:first]), characters(text[first:second]), bytes(rearrange(text, first, second, form))


def rearranged(docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Every text of ``docs`` (doc_id, text) with its middle moved to the end.

    Returns doc_id, n (lines), form, prefix_chars, middle_chars and output.  Of all texts
    ``rate`` percent are rearranged, and of those ``suffix_first`` percent begin with the
    suffix.  Seed and doc_id alone decide the cuts, so a rerun gives the same output and
    repeated rows are treated alike; a null doc_id counts as an empty name.  A null text
    counts as empty.  Empty texts and those that contain a sentinel stay as they are, in
    the form ``plain``, with null part lengths.  Any part may be empty.  An empty table
    gives no rows; other columns are ignored.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            # Small batches go back, so a task holds few rearranged texts at a time.
            for at in range(0, whole.num_rows, ROWS_OUT):
                batch = whole.slice(at, ROWS_OUT)
                names, texts = batch.column("name").to_pylist(), batch.column("text").to_pylist()
                rows = [_transform(name, text, rate, suffix_first, seed) for name, text in zip(names, texts)]
                lines, forms, prefixes, middles, outputs = zip(*rows)
                columns = [
                    batch.column("doc_id"),
                    pa.array(lines, pa.int64()),
                    pa.array(forms, pa.string()),
                    pa.array(prefixes, pa.int64()),
                    pa.array(middles, pa.int64()),
                    pa.array(outputs, pa.binary()).view(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    rows = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    return rows.mapInArrow(transform, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text, as binary UTF-8, of an output and its form."""

    @F.pandas_udf("binary")
    def undo(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(o, f) for o, f in zip(outputs, forms)], dtype=object)

    return undo(output.cast("binary"), form)
