"""Byte-pair encoding and decoding with a published vocabulary file.

Reads the JSON files of the ``tokenizers`` library for vocabularies that lower-case
the text, drop white space and mark word ends.  A word is encoded on a flat array of
ranks: it starts as one part per byte, beside each part stands the rank of merging it
with the next one, and the lowest rank is looked for again and again, each merge
deleting one boundary and refreshing the ranks next to it.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

NEVER = 1 << 60
SHORT = 256
WORDS_KEPT = 400_000
ROWS_OUT = 256


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others for the code points from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in shown)}
    return [hidden.get(b, chr(b)) for b in range(256)]


class Vocabulary:
    """Token ids and merge ranks of one vocabulary file, given as its JSON text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        pairs = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in {**self.ids, **self.special}.items()}
        self.letters = byte_letters()
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # Python's \s also takes the four separators U+001C to U+001F, which are not white space here.
        pattern = split["pattern"]["Regex"].replace(r"[^\s", r"[^\p{White_Space}")
        self.words = regex.compile(pattern)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def normal(self, text: str) -> str:
        """Composed (NFC) and lower case, letter by letter: a final sigma is an ordinary one."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode_word(self, word: str) -> list[int]:
        parts = [self.letters[b] for b in word.encode()]
        parts[-1] += self.end
        merged = self._merge_short(parts) if len(parts) <= SHORT else self._merge_long(parts)
        return [self.ids[p] for p in merged if p in self.ids]

    def _merge_short(self, parts: list[str]) -> list[str]:
        ranks = [self.ranks.get(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NEVER:
            at = ranks.index(lowest)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at < len(ranks):
                ranks[at] = self.ranks.get((parts[at], parts[at + 1]), NEVER)
            if at:
                ranks[at - 1] = self.ranks.get((parts[at - 1], parts[at]), NEVER)
        return parts

    def _merge_long(self, parts: list[str]) -> list[str]:
        """The same merges for very long words, where scanning all ranks each time would be quadratic."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j >= n or self.ranks.get((parts[i], parts[j])) != rank:
                continue
            parts[i] += parts[j]
            parts[j] = ""
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (r := self.ranks.get((parts[k], parts[after[k]]))) is not None:
                    heapq.heappush(heap, (r, k))
        return [p for p in parts if p]

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` with a blank between them, as the vocabulary file (which names no decoder) has it."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def text(self, ids: list[int]) -> str:
        """Readable text: bytes put together again, with a blank after each word."""
        byte = {c: b for b, c in enumerate(self.letters)}
        raw = bytearray()
        for token in map(self.tokens.__getitem__, ids):
            word = token.removesuffix(self.end) if self.end else token
            raw += token.encode() if token in self.special else bytes(byte[c] for c in word)
            if word != token or token in self.special:
                raw += b" "
        return raw.decode(errors="replace").rstrip(" ")


class Encoder:
    """Encodes texts, keeping the ids of words seen before (up to ``WORDS_KEPT`` of them)."""

    def __init__(self, vocabulary: Vocabulary):
        class Known(dict):
            def __missing__(known, word: str) -> bytes:
                if len(known) >= WORDS_KEPT:
                    known.clear()
                ids = known[word] = array("I", vocabulary.encode_word(word)).tobytes()
                return ids

        self.vocabulary, self.known = vocabulary, Known()

    def encode(self, text: str | None) -> np.ndarray:
        v = self.vocabulary
        text = text or ""
        if v.specials is None or not any(s in text for s in v.special):
            pieces = [text]
        else:
            pieces = v.specials.split(text)
        found = []
        for piece in pieces:
            if piece in v.special:
                found.append(array("I", [v.special[piece]]).tobytes())
            else:
                found.extend(map(self.known.__getitem__, v.words.findall(v.normal(piece))))
        return np.frombuffer(b"".join(found), np.uint32)


def encoded(docs: DataFrame, vocabulary_file: str, ids: bool = True) -> DataFrame:
    """Encode the whole text of every row, and decode the ids again.

    Returns doc_id, n_tokens, ids (array of int), ids_sha256 (of the ids as
    little-endian unsigned 32-bit integers) and decoded_sha256 (of the decoded text in
    UTF-8).  A null text is encoded as an empty one, which has no tokens.  The strings
    of special tokens in a text become those tokens.  Repeated rows are encoded each;
    other columns are ignored.  With ``ids`` false that column is null.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        spec = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(spec)
        encoder = Encoder(vocabulary)
        for whole in batches:
            # Small batches go back, so a task holds the ids of few texts at a time.
            for at in range(0, whole.num_rows, ROWS_OUT):
                batch = whole.slice(at, ROWS_OUT)
                found = [encoder.encode(text) for text in batch.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32)) if ids else pa.nulls(len(found), pa.list_(pa.int32()))
                digests = [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in found]
                decoded = [hashlib.sha256(vocabulary.decode(x.tolist()).encode()).hexdigest() for x in found]
                columns = [batch.column("doc_id"), pa.array(np.diff(ends), pa.int64()), lists, pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids array<int>, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)
