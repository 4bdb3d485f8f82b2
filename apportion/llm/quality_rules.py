"""Quality rules for web text, tried in the order that rejects most for the least work.

Measures and rules are Spark SQL expressions.  Rules form a cascade: a text that fails
one is not tested on the next.  What a rule costs and how much it rejects is measured on
a small sample, and rules are ordered by rejection per cost.  The order changes the
running time alone: a text is kept when it fails no rule, in any order.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "\x20\t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """A text fails when ``fails`` is true; a null result passes."""

    name: str
    fails: Column


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""

    def windows(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(0)))
        return F.sort_array(
            F.transform(starts, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
        )

    def repeated(s: Column) -> Column:
        def twice(e: Column, j: Column) -> Column:
            return F.coalesce(e["h"] == F.get(s, j - 1)["h"], F.lit(False)) | F.coalesce(e["h"] == F.get(s, j + 1)["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(s, twice), lambda e: e["i"]))

    def covered(p: Column) -> Column:
        new = F.transform(p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0).cast("bigint"), lambda total, n: total + n)

    return _let(words, lambda w: _let(windows(w), lambda s: _let(repeated(s), covered)))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, text and the measures of each text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, SPACE, "")) > 0)
    return rows.select(
        "doc_id",
        "text",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.translate("text", SPACE, "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        _let(lines, lambda all_: F.size(all_) - F.size(F.array_distinct(all_))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def web_text_rules() -> list[Rule]:
    """Rules on measured texts: word length, symbols, repeated lines, capitals, list marks."""
    words = F.col("n_words")
    capitals = F.regexp_count("text", F.lit(r"\p{Lu}"))
    letters = F.regexp_count("text", F.lit(r"\p{L}"))
    return [
        Rule("word_length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 25 * words)),
        Rule("symbols", 4 * F.col("n_symbols") > words),
        Rule("repeated_lines", 10 * F.col("n_dup_lines") > 3 * F.size(F.split("text", "\n"))),
        Rule("capitals", 2 * capitals > letters),
        Rule("few_letters", 2 * letters < F.col("word_chars")),
    ]


def ordered(rows: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejection per second, both measured on up to ``sample_rows`` of ``rows``."""
    sample = rows.limit(sample_rows).persist()
    try:
        total = sample.count()
        gain = {}
        for rule in rules:
            start = time.perf_counter()
            failed = sample.agg(F.count_if(rule.fails)).first()[0]
            gain[rule.name] = failed / max(total, 1) / (time.perf_counter() - start)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def passes(rules: Sequence[Rule]) -> Column:
    """True when no rule fails; a rule is evaluated only if all before it passed."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.fails, F.lit(False)).otherwise(verdict)
    return verdict


def judged(docs: DataFrame, rules: Sequence[Rule] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The measures of each text of ``docs`` (doc_id, text), base_failed and kept.

    A null text has no words and fails.  Repeated rows are judged each, an empty table
    gives no rows, and other columns are ignored.
    """
    rules = web_text_rules() if rules is None else rules
    rows = measured(docs)
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(ordered(rows, rules, sample_rows)))
    return rows.withColumn("base_failed", base_failed()).withColumn("kept", kept).drop("text")
