"""Token counts of whole texts by merging ragged arrays of symbols.

New words of a batch lie one after another in flat numpy arrays.  Each
round finds every word's lowest-ranked pair and merges it in all words at
once; a word is done when no pair of it is in the merge list, and the
symbols left are its tokens.  Counts of known words are looked up.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.frames import ready_workers, table, tokenizer_file
from feedyard.llm.vocabulary import Vocabulary, load

NONE = np.int64(1 << 40)  # rank of a pair that is not in the merge list
ROUND_BYTES = 1 << 22     # words merged together, in bytes
KNOWN_WORDS = 1 << 19     # counts kept per Python worker


class RaggedMerger:
    """Counts the symbols that survive all merges, many words at a time."""

    def __init__(self, vocabulary: Vocabulary):
        keys = np.array([a << 32 | b for a, b in vocabulary.pairs], np.int64)
        self.order = np.argsort(keys).astype(np.int64)
        self.keys = keys[self.order]
        self.merged = np.array(vocabulary.merged, np.int64)
        self.inner = np.array(vocabulary.inner, np.int64)
        self.final = np.array(vocabulary.final, np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], NONE)

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each (non-empty) word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        counts, active = sizes.copy(), np.arange(len(words))
        if not len(words):
            return counts
        data = np.frombuffer(b"".join(words), np.uint8)
        last = np.cumsum(sizes) - 1
        symbols = self.inner[data]
        symbols[last] = self.final[data[last]]
        rank = np.append(self.ranks(symbols[:-1], symbols[1:]), NONE)
        rank[last] = NONE
        while len(active):
            lowest = np.minimum.reduceat(rank, np.cumsum(sizes) - sizes)
            open_ = lowest < NONE
            if not open_.all():
                counts[active[~open_]] = sizes[~open_]
                kept = np.repeat(open_, sizes)
                symbols, rank = symbols[kept], rank[kept]
                active, sizes, lowest = active[open_], sizes[open_], lowest[open_]
                if not len(active):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # "aaa" offers the pair (a, a) twice; the left one is merged, as in a left-to-right scan.
            fresh = np.append(True, np.diff(hit) != 1)
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run_start) % 2 == 0]
            word = np.searchsorted(np.cumsum(sizes), hit, side="right")
            symbols[hit] = self.merged[rank[hit]]
            rank[hit] = rank[hit + 1]  # NONE where the word now ends
            ends = rank[hit] == NONE
            kept = np.ones(len(symbols), bool)
            kept[hit + 1] = False
            final = np.zeros(len(symbols), bool)
            final[np.cumsum(sizes) - 1] = True
            ends &= final[hit + 1]
            symbols, rank = symbols[kept], rank[kept]
            sizes = sizes - np.bincount(word, minlength=len(sizes))
            hit = hit - np.arange(len(hit))
            right = hit[~ends]
            rank[right] = self.ranks(symbols[right], symbols[right + 1])
            starts = np.cumsum(sizes) - sizes
            left = hit[~np.isin(hit, starts)] - 1
            rank[left] = self.ranks(symbols[left], symbols[left + 1])
        return counts


class TokenCounter:
    """Counts the tokens of texts; remembers the counts of words seen before."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.merger, self.known = vocabulary, RaggedMerger(vocabulary), {}

    def learn(self, chunks: list[str]) -> None:
        """Count new chunks, a bounded number of bytes per round of merging."""
        words, owners, fixed, size = [], [], np.zeros(len(chunks), np.int64), 0
        totals = fixed.astype(np.float64)
        for i, chunk in enumerate(chunks):
            for piece in self.vocabulary.pieces(chunk):
                if isinstance(piece, int):
                    fixed[i] += 1
                else:
                    words.append(piece)
                    owners.append(i)
                    size += len(piece)
            if size > ROUND_BYTES or i == len(chunks) - 1:
                if words:
                    totals += np.bincount(owners, self.merger.counts(words), len(chunks))
                words, owners, size = [], [], 0
        self.known.update(zip(chunks, (totals.astype(np.int64) + fixed).tolist()))

    def count(self, text: str) -> int:
        chunks = self.vocabulary.chunks(text)
        new = set(chunks).difference(self.known)
        if new:
            if len(self.known) + len(new) > KNOWN_WORDS:
                self.known = {}
                new = set(chunks)
            self.learn(list(new))
        return sum(map(self.known.__getitem__, chunks))

    def count_all(self, texts: list[str]) -> list[int]:
        """Counts of many texts; their new words are merged together."""
        out, start, size = [], 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size > ROUND_BYTES or i == len(texts) - 1:
                block = [self.vocabulary.chunks(t) for t in texts[start:i + 1]]
                new = set().union(*block).difference(self.known)
                if len(self.known) + len(new) > KNOWN_WORDS:
                    self.known, new = {}, set().union(*block)
                if new:
                    self.learn(list(new))
                out += [sum(map(self.known.__getitem__, chunks)) for chunks in block]
                start, size = i + 1, 0
        return out


@functools.lru_cache(maxsize=2)
def counter(raw: bytes) -> TokenCounter:
    """The counter of one tokenizer file, shared by the tasks of a Python worker."""
    return TokenCounter(load(raw))


def token_count(text: Column, tokenizer: bytes) -> Column:
    """Number of tokens of ``text``; NULL counts as empty, so 0.

    Special tokens' strings inside the text count as one token each.
    """
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = counter(tokenizer)
        for batch in batches:
            yield pa.array(tokens.count_all(batch.to_pylist()), pa.int64())

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer: bytes, limit: int = 2048, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """One row per document: key, bytes, tokens and whether it exceeds ``limit`` tokens.

    Repeated rows are counted each; other columns of ``docs`` are left out,
    so their names cannot clash.
    """
    ready_workers(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    return (docs.select(F.col(key), F.octet_length(body).cast("long").alias("n_bytes"),
                        token_count(F.col(text), tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, flagging those over a 2,048-token context."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
