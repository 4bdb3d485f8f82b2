"""The operators applied to the tables of a folder: ``documents``, ``labels`` and ``pages``.

Each job takes a SparkSession and the folder, reads the whole table and returns a
DataFrame.  Classifiers learn from fixed folds of the labelled rows, so the rest can
serve to measure them; a fold is the crc32 of a row's id modulo the number of folds.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm import bpe, exact_dedup, fill_in_middle, hidden_markov, language, mixing, paragraph_dedup, passage_dedup, quality_ranking, quality_rules, simhash, toxicity, warc
from apportion.llm.sampling import fold
from apportion.sources.tables import read_table
from apportion.sources.workspace import shared_dir

WORD_VOCABULARY = "word_bpe_49k.json"
TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score, margin, accepted."""
    docs = _documents(spark, source_dir)
    held_out = fold("doc_id", 4) == 2
    known = language.dictionaries(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), known).select("doc_id", held_out.alias("held_out"), "language.*")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic: doc_id, held_out, score, predicted."""
    docs = _documents(spark, source_dir)
    held_out = fold("doc_id", 3) == 1
    labels = read_table(spark, source_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.scored(docs, toxicity.train(labels, docs))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as tokens and back: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    tokens = bpe.encoded(_documents(spark, source_dir), vocabulary_file(), ids=False)
    return tokens.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document's text and whether it passes the quality rules."""
    return quality_rules.judged(_documents(spark, source_dir))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to web archives and read them back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to (the
    page_id that a revisit refers to).  The archives stay in the shared work folder.
    """
    folder = f"{shared_dir(spark)}/apportion/archives/{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, source_dir, "pages"), folder)
    records = warc.read_archives(spark, folder, payloads=False).where("problem IS NULL")
    return records.select(
        warc.page_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_of("refers_to").alias("refers_to"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weights 1, 2, 3 takes."""
    return mixing.mix(_documents(spark, source_dir)).select("doc_id", "size", "source_size", "target", "taken", "copies")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How good every document is, learned from preferences: doc_id, held_out, score, predicted."""
    docs = _documents(spark, source_dir)
    held_out = fold("doc_id", 5) == 0
    labels = read_table(spark, source_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality_ranking.scored(docs, quality_ranking.train(labels, docs))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every occurrence of a passage that repeats in the documents.

    Whole paragraphs repeat exactly or nearly and have a null ``word``; runs of words
    inside or across paragraphs repeat exactly and begin at that word of the document.
    """
    docs = _documents(spark, source_dir)
    runs = passage_dedup.repeated_runs(docs)
    return paragraph_dedup.repeated_paragraphs(docs).unionByName(runs, allowMissingColumns=True)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group: doc_id, fingerprint (hex), component_id."""
    groups = simhash.near_duplicates(_documents(spark, source_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of equal texts and which of them stays."""
    return exact_dedup.duplicate_groups(_documents(spark, source_dir))


def middle_filling_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document with its middle moved to the end, and of the text restored from that.

    Returns doc_id, n (lines), form, prefix_chars, middle_chars, output_sha256 and restored_sha256.
    """
    rows = fill_in_middle.rearranged(_documents(spark, source_dir))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256")
    )


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document's text is: doc_id, held_out, word counts, base_score, score (both log10)."""
    held_out = fold("doc_id", 7) == 2
    scores = hidden_markov.scored(_documents(spark, source_dir), ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
