"""Exact, near and paragraph duplicates against brute force, on small texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from apportion.llm import exact_dedup, graph, paragraph_dedup, passage_dedup, simhash

DOCS = "doc_id bigint, text string, keep_id string, row int"


def classes(pairs, nodes):
    """The smallest node of each node's component, by walking over all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(1)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    pairs += [(draw.randint(200, 400), draw.randint(200, 400)) for _ in range(90)]
    found = {r.node: r.component for r in graph.components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    nodes = {n for a, b in pairs if a != b for n in (a, b)}
    assert found == {n: c for n, c in classes(pairs, {n for p in pairs for n in p}).items() if n in nodes}


def test_exact_groups_and_the_row_that_stays(spark):
    texts = ["Same", "same", None, "", "É", "é", "x" * 50_000, "same"]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)] + [(None, "other", "k", 1), (7, "same", "k", 1)], DOCS)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs, salts=3).collect()}
    assert found == {
        0: (7, 4, False), 1: (7, 4, False), 7: (7, 4, True), 2: (3, 2, False), 3: (3, 2, True),
        4: (4, 1, True), 5: (5, 1, True), 6: (6, 1, True), None: (None, 1, True),
    }
    left = exact_dedup.deduplicated(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["3", "4", "5", "6", "7", "None"]
    assert exact_dedup.duplicate_groups(docs.where("false")).count() == 0


def test_covering_masks_miss_no_pair():
    draw = random.Random(2)
    for radius in (0, 1, 2):
        masks = simhash.covering_masks(radius)
        for _ in range(3000):
            flips = sum(1 << b for b in draw.sample(range(64), radius))
            assert any(not m & flips for m in masks)


def test_near_duplicates_equal_all_pairs_compared(spark):
    draw = random.Random(3)
    base = [" ".join(draw.choices("red blue green gold grey pink".split(), k=60)) for _ in range(12)]
    texts = [None, "", "one", "One"]
    for text in base:
        words = text.split()
        for _ in range(12):
            words[draw.randrange(60)] = draw.choice(["red", "teal"])
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], DOCS)
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    for bits in (0, 1, 2):
        close = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= bits]
        found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, max_bits=bits).collect()}
        assert found == classes(close, range(len(texts)))
    kept = simhash.representatives(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(found.values())


def test_rows_without_an_id_link_their_neighbours(spark, monkeypatch):
    # The texts are their own fingerprints here: 0 and 15 are linked only through 3, which has no id.
    own = lambda docs, words: docs.selectExpr("doc_id", "bigint(text) AS fingerprint")
    monkeypatch.setattr(simhash, "fingerprints", own)
    docs = spark.createDataFrame([(8, "0", "k", 1), (None, "3", "k", 1), (5, "15", "k", 1), (None, "4080", "k", 1)], DOCS)
    found = {r.fingerprint: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {0: 5, 3: 5, 15: 5, 4080: None}


def test_repeated_paragraphs_equal_all_pairs_compared(spark):
    draw = random.Random(4)
    line = lambda: " ".join(f"w{draw.randrange(500)}" for _ in range(60))
    shared, texts = [line() for _ in range(3)], [None, "", "short line"]
    for i in range(60):
        words = shared[i % 3].split()
        for _ in range(i % 5):
            words[draw.randrange(60)] = "new"
        texts.append(f"{line()}\n{' '.join(words).upper()}\n{line()}")
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], DOCS)
    lines = {(i, k): set(paragraph_dedup.shingles(p.lower()).tolist()) for i, t in enumerate(texts) for k, p in enumerate((t or "").split("\n")) if p.count(" ") >= 19}
    alike = [(a, b) for a in lines for b in lines if b < a and len(lines[a] & lines[b]) >= 0.8 * len(lines[a] | lines[b])]
    expected = classes(alike, lines)
    sizes = {c: sum(x == c for x in expected.values()) for c in set(expected.values())}
    for small in (2, 100):  # once in blocks, once in a join
        paragraph_dedup.SMALL_BUCKET, before = small, paragraph_dedup.SMALL_BUCKET
        try:
            rows = paragraph_dedup.repeated_paragraphs(docs).collect()
        finally:
            paragraph_dedup.SMALL_BUCKET = before
        assert {(r.doc_id, r.line): (r.copies, r.removed) for r in rows} == {
            place: (sizes[c], place != c) for place, c in expected.items() if sizes[c] > 1
        }
    assert paragraph_dedup.repeated_paragraphs(docs.where("false")).count() == 0


def test_runs_shared_inside_longer_lines_are_found(spark):
    draw = random.Random(6)
    words = lambda n: [f"w{draw.randrange(500)}" for _ in range(n)]
    texts = [None, "", " ".join(words(300))]
    for _ in range(100):
        run = words(passage_dedup.RUN_WORDS)
        texts.append(" ".join(words(draw.randrange(90)) + run + words(draw.randrange(90))))
        broken = "\n".join(" ".join(run[i : i + 7]) for i in range(0, len(run), 7))
        texts.append(" ".join(words(draw.randrange(90))) + f"\n{broken.upper()} " + " ".join(words(draw.randrange(90))))
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], DOCS)
    rows = passage_dedup.repeated_runs(docs).collect()
    assert {(r.doc_id, r.first_doc_id, r.removed) for r in rows} == {(i, i - (i + 1) % 2, i % 2 == 0) for i in range(3, len(texts))}
    for r in rows:
        assert r.copies == 2 and r.n_words >= paragraph_dedup.LEAST_WORDS
        assert texts[r.doc_id].split()[r.word] in texts[r.doc_id].split("\n")[r.line].split()
        here = " ".join(texts[r.doc_id].lower().split()[r.word : r.word + r.n_words])
        assert here in " ".join(texts[r.first_doc_id].split())
    assert passage_dedup.repeated_runs(docs.where("false")).count() == 0


def test_bands_find_similar_pairs_almost_surely():
    bands = paragraph_dedup.bands_for(0.8)
    assert (1 - 0.8**paragraph_dedup.BAND_ROWS) ** bands <= 0.001
    hashes = np.arange(9, dtype=np.uint64)
    assert (paragraph_dedup.band_keys(hashes, bands) == paragraph_dedup.band_keys(hashes[::-1].copy(), bands)).all()
