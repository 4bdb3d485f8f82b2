"""Language identification by compression.

Each language has a dictionary of sample text.  A text is compressed with every
language's dictionary, and the language whose dictionary makes it smallest wins.  When
the runner-up comes too close the text is rejected.  Only letters count, in lower case,
so capitals, digits and symbols do not speak for a language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.llm.sampling import labelled_sample

UNKNOWN = "und"
SAMPLE_TEXTS = 600
DICTIONARY_BYTES = 128 << 10
PIECE_BYTES = 4 << 10
MARGIN = 0.01
LEVEL = 9
NO_LETTERS = re.compile(r"[\W\d_]+")


def _joined(pieces: list[str], size: int) -> bytes:
    """The pieces in the order of their hashes, each cut to its share of ``size`` bytes."""
    share = max(1, size // max(1, len(pieces)) - 1)
    raw = sorted((p.encode() for p in pieces), key=lambda p: (xxhash.xxh3_64_intdigest(p), p))
    return b"\n".join(p[:share] for p in raw)[:size]


def dictionaries(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A zstandard raw-content dictionary per language, from ``docs`` (doc_id, text, lang).

    At most ``sample_texts`` texts of a language are read.  Each gives an equal share of
    the dictionary, so neither long texts nor copies fill it alone.  The result has at
    most ``size`` bytes for each language, a number that does not grow with the rows.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    share = F.lit(size // 50)
    whole = F.regexp_replace(F.lower("text"), r"[^\p{L}]+", " ")
    # A text gives a piece from its middle; the pieces are then cut to the dictionary's size.
    piece = F.substring(whole, F.greatest(F.lit(1), F.floor((F.length(whole) - share) / 2)).cast("int"), share.cast("int"))
    texts = labelled_sample(labels, docs, sample_texts).select("label", piece.alias("piece"))
    merged = texts.groupBy("label").agg(F.collect_set("piece").alias("pieces")).collect()
    return {row.label: _joined(row.pieces, size) for row in sorted(merged, key=lambda r: r.label)}


class Classifier:
    def __init__(self, by_language: dict[str, bytes]):
        self.languages = list(by_language)
        self.packers = []
        for content in by_language.values():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False))

    def sizes(self, text: str) -> np.ndarray:
        """Compressed bytes of the whole text under each language, in pieces that each start from the dictionary."""
        raw = NO_LETTERS.sub(" ", text.lower()).encode()
        pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
        return np.array([sum(len(p.compress(x)) for x in pieces) for p in self.packers], float)

    def best(self, text: str | None) -> tuple[str, float, float]:
        """Language, score and margin: how much smaller the best is than the next, as a part of the next."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        sizes = self.sizes(text)
        order = np.argsort(sizes, kind="stable")
        best = int(order[0])
        # A byte saved is eight bits of evidence; the score is the language's part of all evidence.
        score = 1 / np.exp2(np.maximum(sizes[best] - sizes, -40.0)).sum()
        margin = 1.0 if len(sizes) == 1 else float(1 - sizes[best] / sizes[order[1]])
        return self.languages[best], float(score), margin


def identify(docs: DataFrame, by_language: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """``docs`` with a struct column ``language``: lang_pred, score, margin, accepted.

    Whole texts are compressed.  A null text or one without a letter is ``und`` with
    score 0 and is not accepted; a text whose margin is below ``margin`` keeps its best
    guess but is not accepted.  Of equally small results the first language by name
    wins.  Only the text is looked at.
    """

    @F.pandas_udf("lang_pred string, score double, margin double, accepted boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(by_language)
        for batch in texts:
            found = pd.DataFrame([classifier.best(t) for t in batch], columns=["lang_pred", "score", "margin"])
            yield found.assign(accepted=(found["lang_pred"] != UNKNOWN) & (found["margin"] >= margin))

    return docs.withColumn("language", predict("text"))


def identified(docs: DataFrame, by_language: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """``docs`` without the texts whose language is rejected, columns unchanged."""
    rows = identify(docs.select(F.struct("*").alias("row"), "text"), by_language, margin)
    return rows.where("language.accepted").select("row.*")
