"""Text likelihood under a hidden Markov model of words.

A text is a row of words, each emitted by a latent state, and an end.  A state chooses a
word's group, and the group the word: words that make up a set share of all words are
groups of their own, all others are grouped by their last letters.  So states are learned
over a bounded number of groups, while every word keeps its own count in the corpus.

1. Tasks cut documents into blocks, each with a list of its distinct words.
2. Words are counted over all blocks, and each block gets back the counts of its words.
3. Baum-Welch rounds add up each task's expected counts of starts, moves and groups.
4. The scaled forward recursion gives every text's exact likelihood.
"""

from __future__ import annotations

import string
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apportion.sources.workspace import shared_dir

STATES = 12
ROUNDS = 5
FREQUENT = 100_000  # a word with this part of all words, or more, is a group of its own
ENDINGS = 4096
END = b""
BASE_SHARE = 0.01
BLOCK_WORDS = 4_000_000
ROWS_AT_ONCE = 500
STRETCH = 256
STRETCHES = 2048
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII blanks, then the end."""
    return [*(text or b"").translate(LOWER).split(), END]


# --- counting ---------------------------------------------------------------------------


class Block:
    """Documents as numbers of words, and the distinct words behind these numbers."""

    def __init__(self):
        self.numbers = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.doc_ids, self.learned, self.documents, self.size = [], [], [], 0

    def add(self, doc_id, learned: bool, text: bytes | None) -> None:
        found = words(text)
        self.doc_ids.append(doc_id)
        self.learned.append(learned)
        self.documents.append(np.fromiter(map(self.numbers.__getitem__, found), np.int32, len(found)))
        self.size += len(found)

    def row(self, name: int, kind: pa.DataType) -> pa.RecordBatch:
        lengths = np.array([len(d) for d in self.documents])
        tokens = np.concatenate(self.documents)
        counts = np.bincount(tokens[np.repeat(self.learned, lengths)], minlength=len(self.numbers))
        return pa.RecordBatch.from_pydict(
            {
                "block": pa.array([name], pa.int64()),
                "doc_ids": pa.array([self.doc_ids], pa.list_(kind)),
                "learned": pa.array([self.learned], pa.list_(pa.bool_())),
                "lengths": pa.array([lengths], pa.list_(pa.int32())),
                "tokens": pa.array([tokens.tobytes()], pa.binary()),
                "words": pa.array([list(self.numbers)], pa.list_(pa.binary())),
                "counts": pa.array([counts], pa.list_(pa.int64())),
            }
        )


def _blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """Documents in blocks of about BLOCK_WORDS words, one row each; ``tokens`` holds 32-bit word numbers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, block = TaskContext.get().partitionId() << 32, Block()
        for whole in batches:
            kind = whole.schema.field("doc_id").type
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "learned", "text"))):
                    block.add(*row)
                    if block.size >= BLOCK_WORDS:
                        yield block.row(name, kind)
                        name, block = name + 1, Block()
        if block.size:
            yield block.row(name, kind)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block bigint, doc_ids array<{kind}>, learned array<boolean>, lengths array<int>, tokens binary, words array<binary>, counts array<bigint>"
    return docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learned"), F.col("text").cast("binary").alias("text")).mapInArrow(cut, schema)


def _kept(df: DataFrame, folder: str) -> DataFrame:
    """Write a table that several jobs read, and read it back."""
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


@dataclass
class Vocabulary:
    """Counts over all learned words; ``totals`` has, per group, the sum of count + 1 of its words."""

    tokens: int
    distinct: int
    totals: np.ndarray

    @property
    def size(self) -> int:
        return self.tokens + self.distinct + 1

    @property
    def unknown(self) -> int:
        """The group of words that were not learned, the last one."""
        return len(self.totals) - 1

    def base(self) -> np.ndarray:
        """Each group's share when every word has its count + 1, and unknown words 1."""
        return self.totals / self.size


def _counted(blocks: DataFrame, folder: str) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary, and for each block the count and group of each of its words."""
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "w"))
    everywhere = Window.partitionBy("word")
    counted = _kept(
        pairs.select("block", "number", F.col("w.words").alias("word"), F.col("w.counts").alias("n")).select(
            "block", "number", "word", F.sum("n").over(everywhere).alias("count"), (F.min("block").over(everywhere) == F.col("block")).alias("first")
        ),
        f"{folder}/words",
    )
    known = counted.where("first AND count > 0")
    tokens, distinct = known.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = [r.word for r in known.where(F.col("count") * FREQUENT >= tokens).select("word").orderBy("word").collect()]
    numbered = counted.sparkSession.createDataFrame([(bytes(w), i) for i, w in enumerate(frequent)], "word binary, own int")
    ending = F.crc32(F.substring("word", -3, 3)) % ENDINGS + len(frequent)
    unknown = len(frequent) + ENDINGS
    grouped = counted.join(F.broadcast(numbered), "word", "left").withColumn(
        "group", F.when(F.col("count") == 0, unknown).otherwise(F.coalesce("own", ending)).cast("int")
    )
    totals = np.zeros(unknown + 1)
    for group, total in grouped.where("first AND count > 0").groupBy("group").agg(F.sum(F.col("count") + 1)).collect():
        totals[group] = total
    totals[unknown] = 1
    back = grouped.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("number", "count", "group"))).alias("w"))
    return Vocabulary(tokens, distinct, totals), back.select("block", F.col("w.count").alias("count"), F.col("w.group").alias("group"))


def _flat(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy(zero_copy_only=False)


def _sequences(blocks: DataFrame, info: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row per document: its groups, and the sums over its words that do not depend on states."""
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                count, group = _flat(batch, "count", row), _flat(batch, "group", row)
                within = np.where(count > 0, np.log10((count + 1) / vocabulary.totals[group]), 0.0)
                base = np.log10((count + 1) / vocabulary.size)
                tokens = np.frombuffer(batch.column("tokens")[row].as_buffer(), np.int32)
                lengths = _flat(batch, "lengths", row)
                starts = np.cumsum(lengths) - lengths
                # The groups as 32-bit numbers, four bytes each.
                places = pa.py_buffer(np.append(starts, len(tokens)).astype(np.int32) * np.int32(4))
                groups = pa.py_buffer(group[tokens].astype(np.int32))
                columns = {
                    "doc_id": batch.column("doc_ids")[row].values,
                    "learned": batch.column("learned")[row].values,
                    "n_tokens": pa.array(lengths, pa.int64()),
                    "n_known": pa.array(np.add.reduceat((count > 0)[tokens].astype(np.int64), starts)),
                    "base_score": pa.array(np.add.reduceat(base[tokens], starts)),
                    "within": pa.array(np.add.reduceat(within[tokens], starts)),
                    "groups": pa.Array.from_buffers(pa.binary(), len(lengths), [None, places, groups]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {kind}, learned boolean, n_tokens bigint, n_known bigint, base_score double, within double, groups binary"
    return blocks.drop("words", "counts").join(info, "block").mapInArrow(describe, schema)


# --- the model --------------------------------------------------------------------------


@dataclass
class Model:
    """``starts`` has the states' shares at a text's beginning and within one; ``emit`` one row per group."""

    starts: np.ndarray
    moves: np.ndarray
    emit: np.ndarray


def untrained(vocabulary: Vocabulary, states: int) -> Model:
    """States that tend to last, each with its own random leaning from the groups' shares."""
    base = vocabulary.base()[:, None]
    emit = base * np.exp(0.5 * np.random.default_rng(0).standard_normal((len(base), states)))
    moves = np.full((states, states), 0.1 / max(1, states - 1)) + np.eye(states) * 0.9
    return Model(np.full((2, states), 1 / states), moves / moves.sum(1, keepdims=True), emit / emit.sum(0))


def retrained(vocabulary: Vocabulary, starts: np.ndarray, moves: np.ndarray, emit: np.ndarray) -> Model:
    """The model of expected counts; each state keeps a small share of the groups' overall shares."""
    base = vocabulary.base()[:, None]
    emit = emit + 1e-9 * base  # a state that nothing passed through emits as the base does
    emit /= emit.sum(0)
    emit = (1 - BASE_SHARE) * (1 - base[-1]) * emit + BASE_SHARE * base
    emit[-1] = base[-1]
    return Model(*(((x + 1) / (x + 1).sum(1, keepdims=True)) for x in (starts, moves)), emit / emit.sum(0))


class Expected:
    """Expected counts under a model, added up over texts."""

    def __init__(self, model: Model):
        self.starts, self.moves, self.emit = (x.astype(np.float32) for x in (model.starts, model.moves, model.emit))
        self.by_state = np.ascontiguousarray(self.emit.T)
        self.sums = [np.zeros(x.shape) for x in (self.starts, self.moves, self.emit)]

    def add(self, groups: np.ndarray, offsets: np.ndarray) -> None:
        """Learn from texts in stretches of STRETCH words, as many side by side as fit."""
        places = [np.arange(a, b, STRETCH) for a, b in zip(offsets[:-1], offsets[1:])]
        begins = np.concatenate(places)
        later = np.concatenate([np.arange(len(p)) > 0 for p in places]).astype(int)
        lengths = np.minimum(np.repeat(offsets[1:], [len(p) for p in places]) - begins, STRETCH)
        order = np.argsort(-lengths, kind="stable")
        for at in range(0, len(order), STRETCHES):
            some = order[at : at + STRETCHES]
            self._stretches(groups, begins[some], lengths[some], later[some])

    def _stretches(self, groups: np.ndarray, begins: np.ndarray, lengths: np.ndarray, later: np.ndarray) -> None:
        """Forward and backward over stretches, longest first; those that have ended drop out at the back."""
        steps = np.arange(lengths[0])[:, None]
        inside = steps < lengths
        tokens = groups[np.where(inside, begins + steps, begins)]
        active = inside.sum(1)
        # States come before stretches, so that every step works along long rows.
        emitted = np.empty((len(tokens), len(self.moves), len(lengths)), np.float32)
        for t, row in enumerate(tokens):
            np.take(self.by_state, row, axis=1, out=emitted[t], mode="clip")
        forward, scale = np.empty_like(emitted), np.ones(tokens.shape, np.float32)
        for t, m in enumerate(active):
            ahead = self.starts.T[:, later] if t == 0 else self.moves.T @ forward[t - 1, :, :m]
            np.multiply(ahead, emitted[t, :, :m], out=forward[t, :, :m])
            scale[t, :m] = forward[t, :, :m].sum(0)
            forward[t, :, :m] /= scale[t, :m]
        backward, moves = np.ones(emitted.shape[1:], np.float32), np.zeros(self.moves.shape)
        for t in range(len(active) - 1, -1, -1):
            if t + 1 < len(active):
                m = active[t + 1]
                onward = emitted[t + 1, :, :m] * backward[:, :m] / scale[t + 1, :m]
                moves += forward[t, :, :m] @ onward.T
                backward[:, :m] = self.moves @ onward
            forward[t, :, : active[t]] *= backward[:, : active[t]]
        self.sums[1] += moves * self.moves
        np.add.at(self.sums[0], later, forward[0].T)
        seen = tokens[inside]
        for state in range(len(self.moves)):
            self.sums[2][:, state] += np.bincount(seen, forward[:, state][inside], len(self.emit))


def _groups(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The groups of all texts of a batch, and where each text begins and ends."""
    texts = batch.column("groups")
    _, places, values = texts.buffers()
    places = np.frombuffer(places, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(values, np.int32, places[-1] // 4), places.astype(np.int64) // 4


def _round(sequences: DataFrame, model: Model) -> tuple[np.ndarray, ...]:
    """One pass of Baum-Welch: each task sends its sums, one row per group, and Spark adds them up."""
    states = model.moves.shape[0]
    columns = [f"s{i}" for i in range(states)]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected, any_text = Expected(model), False
        for batch in batches:
            if batch.num_rows:
                expected.add(*_groups(batch))
                any_text = True
        if any_text:
            rows = np.concatenate(expected.sums)
            used = np.flatnonzero(rows.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(rows[used, i]) for i in range(states))], names=["row", *columns])

    sums = sequences.where("learned").select("groups").mapInArrow(expect, f"row bigint, {', '.join(f'{c} double' for c in columns)}")
    found = sums.groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    rows = np.zeros((2 + states + len(model.emit), states))
    rows[found["row"].to_numpy(int)] = found[columns].to_numpy(float)
    return rows[:2], rows[2 : 2 + states], rows[2 + states :]


def log_likelihoods(groups: np.ndarray, offsets: np.ndarray, model: Model) -> np.ndarray:
    """log10 of the likelihood of each whole text, by the forward recursion over all texts side by side."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = offsets[:-1][order], lengths[order]
    total, state = np.zeros(len(order)), np.repeat(model.starts[:1], len(order), 0)
    active = len(order)
    for t in range(lengths[0]):
        while lengths[active - 1] <= t:
            active -= 1
        state = (state if t == 0 else state[:active] @ model.moves) * model.emit[groups[begins[:active] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:active] += np.log10(scale)
    result = np.empty(len(order))
    result[order] = total
    return result


def scored(docs: DataFrame, learn: Column, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """The likelihood of every whole text of ``docs`` (doc_id, text), learned from the rows where ``learn`` is true.

    Returns doc_id, learned, n_tokens (words and one end), n_known (those that occur in
    learned texts), train_tokens (all learned ones), base_score (log10 likelihood under
    word counts + 1 alone) and score (under the model).  All words that were not learned
    count as one further word, as rare as in the base.

    A null text has no words, only its end.  Where ``learn`` is null a row is not learned
    from.  Repeated rows are learned from and scored each.  If no row is learned from,
    every score is 0.  An empty table gives no rows; other columns are ignored.  Tables
    that rounds read again stay in the shared work folder.
    """
    folder = f"{shared_dir(docs.sparkSession)}/apportion/language-model/{uuid.uuid4().hex}"
    blocks = _kept(_blocks(docs, learn), f"{folder}/blocks")
    vocabulary, info = _counted(blocks, folder)
    sequences = _kept(_sequences(blocks, info, vocabulary), f"{folder}/sequences")
    model = untrained(vocabulary, states)
    for _ in range(rounds if vocabulary.tokens else 0):
        model = retrained(vocabulary, *_round(sequences, model))

    kept = ("doc_id", "learned", "n_tokens", "n_known", "base_score")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = log_likelihoods(*_groups(batch), model) + batch.column("within").to_numpy()
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found)], names=[*kept, "score"])

    kind = sequences.schema["doc_id"].dataType.simpleString()
    rows = sequences.mapInArrow(score, f"doc_id {kind}, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return rows.select("doc_id", "learned", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
