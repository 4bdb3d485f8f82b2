"""Tokens, languages, quality, toxicity, archives and mixing, on small texts made up for the tests."""

from __future__ import annotations

import glob
import gzip
import os
import random
import re
import tempfile
from collections import Counter

import pytest
from tokenizers import Tokenizer

from apportion.llm import bpe, language, mixing, quality_ranking, quality_rules, toxicity, warc
from apportion.llm.jobs import vocabulary_file

DOCS = "doc_id bigint, text string, lang string, source string, copies int"
ODD_TEXTS = [None, "", " \n\t", "A", "a b c " * 3000, "Été ΣΣ 🙂".encode("utf-16", "surrogatepass").decode("utf-16"), "don't <|endoftext|> STOP 123", "x" * 3000]


def docs_of(spark, texts, lang="en", source="s"):
    return spark.createDataFrame([(i, t, lang, source, 7) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_file())


def test_tokens_equal_the_library(spark, library):
    rows = bpe.encoded(docs_of(spark, ODD_TEXTS), vocabulary_file()).collect()
    for row in rows:
        expected = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens) == (expected, len(expected))


def test_decoding_equals_the_library_on_random_texts(library):
    with open(vocabulary_file(), encoding="utf-8") as f:
        vocabulary = bpe.Vocabulary(f.read())
    encoder, draw = bpe.Encoder(vocabulary), random.Random(3)
    parts = ["'s", "'re", " ", "\n", "A", "é", "İ", "Σ", "<|endoftext|>", "12", "the", "THE", "!!", "\x1c", "\x85", "中"]
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert vocabulary.decode(ids) == library.decode(ids, skip_special_tokens=False)


def measures(text):
    """The measures counted plainly, one window at a time."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(hit)


def test_quality_measures_equal_plain_counts_and_order_does_not_matter(spark):
    draw = random.Random(5)
    texts = ODD_TEXTS + ["".join(draw.choices(["a ", "b ", "c\n", "## ", "d e ", "\n"], k=draw.randint(0, 90))) for _ in range(60)]
    docs = docs_of(spark, texts)
    rows = quality_rules.judged(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    other = quality_rules.judged(docs, quality_rules.web_text_rules()[::-1], sample_rows=3)
    assert {r.doc_id: r.kept for r in other.collect()} == {r.doc_id: r.kept for r in rows}
    assert quality_rules.judged(docs.where("false")).count() == 0


def test_languages_are_told_apart_on_texts_not_learned_from(spark):
    words = {"en": "the and with from house water", "de": "der und mit von haus wasser", "fr": "le et avec de maison eau"}
    draw = random.Random(7)
    text = lambda lang: " ".join(draw.choices(words[lang].split(), k=40))
    train = spark.createDataFrame([(i, text(x), x, "s", 1) for i, x in enumerate(list(words) * 20)] + [(None, None, None, None, None)], DOCS)
    known = language.dictionaries(train)
    tests = [(i, text(x), x, "s", 1) for i, x in enumerate(list(words) * 10)]
    rows = language.identify(spark.createDataFrame(tests, DOCS), known).collect()
    assert all(r.language.lang_pred == r.lang and r.language.accepted and 0 <= r.language.score <= 1 for r in rows)
    odd = language.identify(docs_of(spark, [None, "", "12 !?"]), known).collect()
    assert all((r.language.lang_pred, r.language.score, r.language.accepted) == ("und", 0, False) for r in odd)
    assert language.dictionaries(train.where("false")) == {}
    assert language.identified(docs_of(spark, [None, text("de")]), known).columns == train.columns


def test_every_sampled_text_has_its_share_of_the_dictionary(spark):
    name = lambda i: "".join(chr(97 + int(d)) for d in f"{i:03}")
    texts = [f"{name(i)} " * 900 for i in range(200)] + ["aaaa copy " * 300] * 100
    known = language.dictionaries(docs_of(spark, texts))["en"]
    assert len(known) <= language.DICTIONARY_BYTES
    counts = Counter(known.decode().split())
    assert all(counts[name(i)] > 100 for i in range(200)) and 0 < counts["copy"] < 100


def test_toxic_and_poor_texts_are_found_on_texts_not_learned_from(spark):
    draw = random.Random(9)
    plain = lambda n: " ".join(draw.choices("calm river stone garden window letter music winter".split(), k=n))
    # Insults and junk here are made up for the test.
    toxic = lambda: f"{plain(30)} you dreadful blockhead {plain(30)}"
    texts, labels = [plain(60) for _ in range(60)] + [toxic() for _ in range(60)], [0] * 60 + [1] * 60
    model, grams = toxicity.fit(texts, labels, 0.5), toxicity.Grams()
    assert all(model.score(grams.of(toxic())) > 0.7 > model.score(grams.of(plain(500))) for _ in range(10))
    scores = toxicity.scored(docs_of(spark, ODD_TEXTS), model).collect()
    assert len(scores) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in scores)

    pages = docs_of(spark, [plain(80) if i % 4 else "$$$ BUY!! " * 40 for i in range(80)])
    labels = pages.selectExpr("doc_id", "int(doc_id % 4 > 0) AS label")
    ranking = quality_ranking.train(labels, pages)
    found = quality_ranking.scored(docs_of(spark, [plain(70), "$$$ BUY!! " * 30, None]), ranking).collect()
    assert found[0].score >= 0.3 > found[1].score and 0 <= found[2].score <= 1
    for module in (toxicity, quality_ranking):
        nothing = module.train(labels.where("false"), pages)
        assert module.scored(pages, nothing).count() == 80


def test_quality_is_learned_from_every_labelled_text(spark):
    texts = ["calm river " * (i % 7 + 1) if i % 5 else "$! " * (i % 11 + 1) for i in range(3000)]
    docs = docs_of(spark, texts)
    ranking = quality_ranking.train(docs.selectExpr("doc_id", "int(doc_id % 5 > 0) AS label"), docs)
    assert ranking.centre == pytest.approx(quality_ranking.feature_rows(texts).mean(axis=0), rel=1e-9)


def test_archives_come_back_whole_with_revisits(spark):
    long = "é" * 600
    rows = [(1, "http://a", long), (2, None, long), (3, "http://b", None), (4, "http://c", "short"), (5, "http://d", "short"), (6, "http://e\r\nX: y", "a\r\n\r\nWARC/1.1\r\n" * 100)]
    folder = f"{tempfile.mkdtemp(prefix='archives-')}/w"
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    back = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(back) == len(rows) and not any(r.problem for r in back.values())
    first = back["<urn:page:1>"]
    assert (first.record_type, first.refers_to, first.payload_bytes) == ("revisit", "<urn:page:2>", 1200)
    assert first.payload_digest == back["<urn:page:2>"].payload_digest
    assert [back[f"<urn:page:{i}>"].record_type for i in range(2, 7)] == ["response"] * 5
    assert bytes(back["<urn:page:6>"].payload).decode() == rows[5][2]


def test_damage_to_a_written_archive_costs_only_the_records_it_hits(spark):
    draw = random.Random(13)
    rows = [(i, f"http://{i}", "".join(draw.choices("abcdefgh <>", k=3000))) for i in range(40)]
    folder = f"{tempfile.mkdtemp(prefix='archives-')}/w"
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1), folder)
    names = lambda data: [x.headers["warc-record-id"] for x in warc.salvage(data) if isinstance(x, warc.Record)]
    total = 0
    for path in glob.glob(f"{folder}/part-*"):
        with open(path, "rb") as f:
            data = f.read()
        whole = names(data)
        total += len(whole)
        assert gzip.decompress(data).count(b"WARC-Record-ID") == len(whole)
        for _ in range(60):
            # Deliberately corrupted: one byte of the archive is changed.
            at = draw.randrange(len(data))
            left = names(data[:at] + bytes([data[at] ^ draw.randrange(1, 256)]) + data[at + 1 :])
            assert len(left) >= len(whole) - 1 and set(left) <= set(whole)
    assert total == len(rows)


def test_records_before_damage_in_the_same_member_are_kept():
    record = lambda n: b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: 400\r\n\r\n%s\r\n\r\n" % (n, random.Random(n).randbytes(400))
    packed = gzip.compress(b"".join(map(record, range(20))))
    # Deliberately corrupted: the second half is overwritten.
    broken = packed[: len(packed) // 2] + b"\xff" * (len(packed) // 2)
    names = {x.headers["warc-record-id"] for x in warc.salvage(broken) if isinstance(x, warc.Record)}
    assert {f"<{n}>" for n in range(8)} <= names


def test_a_record_of_many_megabytes_is_a_member_that_ends_with_nul():
    large = bytes(17 << 20)
    assert warc.member(large)[-1] == 0 and gzip.decompress(warc.member(large)) == large


def test_records_behind_damage_are_salvaged():
    def record(n):
        body = f"payload {n}".encode()
        return b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n" % (n, len(body)) + body + b"\r\n\r\n"

    names = lambda data: [x.headers["warc-record-id"] for x in warc.salvage(data) if isinstance(x, warc.Record)]
    gaps = lambda data: [x[:2] for x in warc.salvage(data) if not isinstance(x, warc.Record)]
    plain = [record(n) for n in range(4)]
    assert names(b"".join(plain)) == ["<0>", "<1>", "<2>", "<3>"] and gaps(b"".join(plain)) == []
    # Deliberately corrupted: the second record is cut short.
    cut = plain[0] + plain[1][:-9] + plain[2] + plain[3]
    assert gaps(cut + b"")[0][0] == len(plain[0]) and {"<0>", "<3>"} <= set(names(cut))
    members = [gzip.compress(p) for p in plain]
    broken = members[0] + members[1][:20] + b"\x00" * 9 + members[2] + members[3]
    assert {"<0>", "<2>", "<3>"} <= set(names(broken)) and len(gaps(broken)) >= 1
    assert names(b"") == [] and gaps(b"noise") == [(0, 5)]


def test_the_mix_meets_its_targets(spark):
    draw = random.Random(11)
    rows = [(i, " ".join(["w"] * draw.randint(0, 80)), "en", draw.choice(["a", "a", "a", "b", "c", None]), 9) for i in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mixing.mix(docs).collect()
    total, by = sum(r["size"] for r in mix), {}
    for r in mix:
        assert r.taken == r["size"] * r.copies and 0 <= r.copies <= 3
        by.setdefault(r.source, []).append(r)
    targets = {s: x[0].target for s, x in by.items()}
    assert sum(targets.values()) == pytest.approx(total)
    for source, x in by.items():
        assert sum(r.taken for r in x) == pytest.approx(targets[source], rel=0.01)
    again = {r.doc_id: r.copies for r in mixing.mix(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.copies for r in mix}
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in mix)
    assert mixing.mix(docs.where("false")).count() == 0


def test_targets_are_capped_and_shared_again(spark):
    sizes = spark.createDataFrame([("a", 1000, 5), ("b", 10, 5), ("c", 50, 5), (None, 0, 1)], "source string, source_size bigint, n_docs bigint")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": pytest.approx(880), "b": 30, "c": 150, None: 0}


def test_vocabulary_folder_comes_from_the_environment():
    assert os.path.dirname(vocabulary_file()) == os.environ["TOKENIZER_DIR"].rstrip("/")
