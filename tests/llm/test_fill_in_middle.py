"""Middle parts moved to the end and back, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from apportion.llm import fill_in_middle as fim

ODD_TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", "é\n中🙂\r\nx\x85y\n", "has <M> inside\nb", "<P\n<S\n>", "line\n" * 5000, "x" * 100_000]


def plain(doc_id, text, rate=100, suffix_first=50):
    """The same result by slicing a string."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(x, 16) for x in re.findall(".{8}", hashlib.sha256(f"7:{doc_id}".encode()).hexdigest())[:4]]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_plain_slicing_and_restore_exactly(spark):
    draw = random.Random(1)
    texts = ODD_TEXTS * 3 + ["".join(draw.choices(["a", "é", "\n", "<", "S>", "M", " "], k=draw.randint(1, 40))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, n int")
    for settings in ({}, {"rate": 60, "suffix_first": 10}):
        rows = fim.rearranged(docs, **settings)
        rows = rows.withColumn("restored", fim.restored(rows["output"], rows["form"]).cast("string")).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text = texts[row.doc_id]
            assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == plain(row.doc_id, text, **settings)
            assert row.restored == (text or "")


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id bigint, text string, output string, form string"
    docs = spark.createDataFrame([(None, "a\nb\nc", "x", "y"), (3, "a\nb\nc", None, None), (3, "a\nb\nc", None, None)], schema)
    rows = fim.rearranged(docs).collect()
    assert [r.output for r in rows if r.doc_id == 3] == [plain(3, "a\nb\nc")[-1]] * 2
    assert [r.output for r in rows if r.doc_id is None] == [plain("", "a\nb\nc")[-1]]
    assert fim.rearranged(docs.limit(0)).count() == 0
