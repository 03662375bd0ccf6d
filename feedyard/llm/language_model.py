"""A hidden Markov language model trained on a corpus, and the probability of each text.

Every text is a sequence of words and one end.  The most frequent words are
symbols of their own; all others share symbols by their checksum, and within a
shared symbol a word has its share of the training words there.  So the model
has the same size for every corpus while each word keeps a probability.

Training is Baum-Welch: tasks count what the model expects in their texts, the
sums over all tasks give the next model.  The first pass updates the model
after each part of the texts, so that the states differ early; the later
passes take all texts together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.frames import ready_workers, table
from feedyard.llm.hidden_markov import Model, expected_counts, likelihoods
from feedyard.session import scratch_dir

STATES = 8
OWN = 1 << 15        # the end and the most frequent words have symbols of their own; any other word is under 1/OWN of all
SHARED = 1 << 12     # symbols for all other words
PARTS = 8            # updates of the model in the first pass
PASSES = 2           # later passes over all texts
PIECE = 512          # training reads longer texts in pieces; scoring does not
PRIOR = 100.0        # words that each state has seen before training, in the corpus's proportions
DISTINCT = 300_000   # words a task counts before it hands them on
RARE = 500_000       # rare words a task holds before it hands them on
END = b""            # stands for the end of a text; no word is empty


def words(text: bytes | None) -> list[bytes]:
    """Words between ASCII blanks, A-Z in lower case; NULL has none."""
    return text.lower().split() if text else []


def count_words(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word and of the end."""
    seen: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    for frame in frames:
        for text in frame.column(0):
            seen.update(words(text.as_py()))
            seen[END] += 1
            if len(seen) > DISTINCT:
                yield counted()
                seen.clear()
    yield counted()


def encode(frames: Iterator[pa.RecordBatch], own: dict[bytes, int], logs: np.ndarray, shared: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Symbols and rare words of each text, with the sums that need no rare word's count.

    ``logs`` has log10(count + 1) of each own word, ``shared`` that of all words of
    each shared symbol.  ``row`` names a text, as ids may repeat.
    """
    names = ["row", "doc_id", "train", "part", "n_tokens", "n_known", "known", "spread", "symbols", "rare"]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(),
             pa.list_(pa.binary())]
    row, rows, held = TaskContext.get().partitionId() << 33, [], 0
    end = own[END]

    def packed() -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    for frame in frames:
        for doc_id, text, train in zip(*(frame.column(i) for i in range(3))):
            found = words(text.as_py())
            symbols = np.fromiter(map(own.get, found, repeat(-1)), np.int64, len(found))
            unknown = np.flatnonzero(symbols < 0)
            rare = [found[i] for i in unknown]
            known = logs[symbols[symbols >= 0]].sum() + logs[end]
            places = np.fromiter(map(crc32, rare), np.int64, len(rare)) % SHARED
            symbols[unknown] = OWN + places
            own_words = len(found) - len(rare) + int(logs[end] > 0)
            rows.append((row, doc_id.as_py(), train.as_py(), row % PARTS, len(found) + 1, own_words, known, shared[places].sum(),
                         np.append(symbols, end).astype(np.uint16).tobytes(), rare))
            row, held = row + 1, held + len(rare) + 1
            if held > RARE:
                yield packed()
                rows, held = [], 0
    if rows:
        yield packed()


def expect(frames: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Expected counts over a task's texts: a row per symbol, then per state, then the first states."""
    total = np.zeros((len(model.symbols) + len(model.first) + 1, len(model.first)))
    for frame in frames:
        texts = [np.frombuffer(t.as_py(), np.uint16) for t in frame.column(0)]
        found = expected_counts(model, [t[i:i + PIECE] for t in texts for i in range(0, len(t), PIECE)])
        total += np.concatenate([found.symbols, found.moves, found.first[None]])
    used = np.flatnonzero(total.any(1))
    yield pa.record_batch([pa.array(used, pa.int32()), *(pa.array(total[used, s]) for s in range(total.shape[1]))],
                          ["item", *(f"s{s}" for s in range(total.shape[1]))])


def gathered(texts: DataFrame, model: Model) -> np.ndarray:
    """Expected counts over all ``texts``; their number depends on the model's size only."""
    names = [f"s{s}" for s in range(len(model.first))]
    counts = texts.select("symbols").mapInArrow(partial(expect, model=model), ", ".join(["item int", *(f"{n} double" for n in names)]))
    sums = counts.groupBy("item").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    total = np.zeros((len(model.symbols) + len(model.first) + 1, len(model.first)))
    total[sums["item"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], 1)
    return total


def fitted(total: np.ndarray, usual: np.ndarray) -> Model:
    """The most likely model for expected counts.

    As in the plain word frequencies, each symbol counts as seen once more than it
    was, here in equal parts by all states; that keeps new words possible.
    """
    symbols = total[:len(usual)] + PRIOR * usual[:, None] + (usual[:, None] > 0) / total.shape[1]
    moves, first = total[len(usual):-1] + 1, total[-1] + 1
    return Model(first / first.sum(), moves / moves.sum(1, keepdims=True), symbols / symbols.sum(0))


def train(texts: DataFrame, usual: np.ndarray, states: int = STATES) -> Model:
    """Baum-Welch over encoded texts, from states that differ at random; ``usual`` has each symbol's share."""
    random = np.random.default_rng(1)
    symbols = usual[:, None] * random.gamma(1.0, size=(len(usual), states))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), symbols / symbols.sum(0))
    total = 0.0
    for part in range(PARTS):
        total = total / 2 + gathered(texts.where(F.col("part") == part), model)
        model = fitted(total, usual)
    for _ in range(PASSES):
        model = fitted(gathered(texts, model), usual)
    return model


def forward(frames: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Add log10 of the probability of each text's symbols."""
    for frame in frames:
        texts = [np.frombuffer(t.as_py(), np.uint16) for t in frame.column("symbols")]
        plain = frame.drop_columns(["symbols"])
        yield pa.record_batch([*plain.columns, pa.array(likelihoods(model, texts) / np.log(10))], [*plain.schema.names, "states"])


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of each text under a model trained on the texts where ``learn`` is true.

    Returns doc_id, train, n_tokens (words and one end), n_known (tokens that
    training has), train_tokens, base_score (each token by its own frequency,
    one added to every count) and score (the hidden Markov model).  NULL texts
    count as empty: they have an end only.  Repeated rows are scored, and
    learned from, each by itself.  A NULL in ``learn`` means false.  Without
    training texts all scores come from the priors; an empty table gives an
    empty result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    stored = scratch_dir(spark, "language_model")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("train"))
    (rows.where("train").select("text").mapInArrow(count_words, "word binary, n long")
     .groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{stored}/counts"))
    counts = spark.read.schema("word binary, n long").parquet(f"{stored}/counts")

    # Everything collected here has a size fixed by OWN or SHARED.
    is_end = F.col("word") == F.lit(END)
    zero = F.lit(0).cast("long")
    tokens, distinct, ends = counts.agg(F.coalesce(F.sum("n"), zero), F.count("*"), F.coalesce(F.sum(F.when(is_end, F.col("n"))), zero)).first()
    often = counts.where(~is_end).orderBy(F.desc("n"), "word").limit(OWN - 1).toArrow().to_pylist()
    own = {r["word"]: i for i, r in enumerate(often)} | {END: len(often)}
    own_counts = np.array([*(r["n"] for r in often), ends], float)
    places = counts.where(~is_end).groupBy((F.crc32("word") % SHARED).alias("place")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).toArrow()
    held = np.zeros((SHARED, 2))
    held[places["place"].to_numpy()] = np.stack([places["n"].to_numpy(), places["v"].to_numpy()], 1)
    for r in often:
        held[crc32(r["word"]) % SHARED] -= r["n"], 1
    usual = np.concatenate([own_counts + 1, np.zeros(OWN - len(own)), held[:, 0] + 1])  # unused symbols stay at 0
    usual /= usual.sum()

    encoder = partial(encode, own=own, logs=np.log10(own_counts + 1), shared=np.log10(held.sum(1) + 1))
    (rows.mapInArrow(encoder, "row long, doc_id long, train boolean, part int, n_tokens long, n_known long, known double, "
                              "spread double, symbols binary, rare array<binary>")
     .write.partitionBy("part").parquet(f"{stored}/texts"))
    texts = spark.read.schema("row long, doc_id long, train boolean, n_tokens long, n_known long, known double, "
                              "spread double, symbols binary, rare array<binary>, part int").parquet(f"{stored}/texts")
    model = train(texts.where("train"), usual)

    # No rare word is hot: each has less than 1/OWN of all training words.
    rare = (texts.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum")))
    scored = texts.drop("rare", "part").mapInArrow(partial(forward, model=model), "row long, doc_id long, train boolean, n_tokens long, "
                                                   "n_known long, known double, spread double, states double")
    tail = F.coalesce("rare_sum", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "train", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("known") + tail - F.col("n_tokens") * F.lit(float(np.log10(tokens + distinct + 1)))).alias("base_score"),
        (F.col("states") + tail - F.col("spread")).alias("score"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learned from six sevenths of them; ``held_out`` marks the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return (score(table(spark, folder, "documents"), ~held_out).withColumn("held_out", ~F.col("train"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
