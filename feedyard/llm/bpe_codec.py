"""BPE encoding with bounded look-ahead, and incremental decoding to text.

The encoder is a transducer over the symbols of a word: from the merge list
follows how many symbols to the right can still change a token, so tokens
further left are final and leave the window at once.  A word of any length
is encoded in constant memory.  The decoder is a state machine that turns
token ids to text block by block and carries unfinished characters over.
"""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.frames import ready_workers, table, tokenizer_file
from feedyard.llm.vocabulary import ChunkCache, Vocabulary

DECODED_AT_ONCE = 1 << 14  # token ids per step of the decoder


def sufficient_lookahead(vocabulary: Vocabulary) -> int:
    """Symbols to the right of a token that can still change it.

    A merge (a, b) fails only if an earlier merge takes b, or a part at b's
    right edge before b was whole, together with what follows.  That earlier
    merge depends in the same way on yet earlier ones, so one pass over the
    merges in order of rank finds the longest such chain.
    """
    size = dict.fromkeys(chain(vocabulary.inner, vocabulary.final), 1)
    taken: dict[int, int] = {}   # by left part: reach of the merges so far that take it
    edge: dict[int, int] = {}    # by symbol: reach of what could take its right edge while it formed
    for (a, b), whole in zip(vocabulary.pairs, vocabulary.merged):
        reach = max(taken.get(b, 0), edge.get(b, 0))
        size[whole] = size[a] + size[b]
        edge[whole] = reach
        taken[a] = max(taken.get(a, 0), size[b] + reach)
    return max([1, *taken.values()])


class Encoder:
    """Encodes texts; chunks between white space are remembered, in bounded memory."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.ranks, self.merged = vocabulary, vocabulary.ranks, vocabulary.merged
        self.lookahead = sufficient_lookahead(vocabulary)
        self.size = {i: 1 for i in chain(vocabulary.inner, vocabulary.final)}
        for (a, b), whole in zip(vocabulary.pairs, vocabulary.merged):
            self.size[whole] = self.size[a] + self.size[b]
        self.known = ChunkCache(self.chunk)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to a short list of symbols, lowest rank and leftmost first."""
        ranks, none = self.ranks, len(self.merged)
        found = [ranks.get(p, none) for p in zip(symbols, symbols[1:])]
        while found and (low := min(found)) < none:
            i = found.index(low)
            symbols[i:i + 2] = [self.merged[low]]
            del found[i]
            if i < len(found):
                found[i] = ranks.get((symbols[i], symbols[i + 1]), none)
            if i:
                found[i - 1] = ranks.get((symbols[i - 1], symbols[i]), none)
        return symbols

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of a stream of symbols, each emitted once nothing ahead can change it."""
        source, window, step = iter(symbols), [], 2 * self.lookahead
        while True:
            more = list(islice(source, step))
            window += more
            tokens = self.merge(window[:])
            if len(more) < step:
                yield from tokens
                return
            final, done = len(window) - self.lookahead, 0
            for token in tokens:
                if done + self.size[token] > final:
                    break
                yield token
                done += self.size[token]
            window = window[done:]

    def word(self, word: bytes) -> Iterable[int]:
        """Tokens of one word; one that fits into the window is merged at once."""
        if len(word) > 2 * self.lookahead:
            return self.stream(chain(map(self.vocabulary.inner.__getitem__, word[:-1]), (self.vocabulary.final[word[-1]],)))
        symbols = list(map(self.vocabulary.inner.__getitem__, word))
        symbols[-1] = self.vocabulary.final[word[-1]]
        return self.merge(symbols)

    def chunk(self, chunk: str) -> bytes:
        """Token ids of a chunk as packed 32-bit integers."""
        out = array("i")
        for piece in self.vocabulary.pieces(chunk):
            if isinstance(piece, int):
                out.append(piece)
            else:
                out.extend(self.word(piece))
        return out.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.vocabulary.chunks(text))), np.int32)


class Decoder:
    """Turns token ids into text: token names with one space between."""

    def __init__(self, vocabulary: Vocabulary):
        self.surface = [name.encode() for name in vocabulary.names]

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Pieces of the text; bytes of an unfinished character wait for the next step."""
        state, source, between = codecs.getincrementaldecoder("utf-8")("replace"), iter(ids), b""
        while block := list(islice(source, DECODED_AT_ONCE)):
            yield state.decode(between + b" ".join(map(self.surface.__getitem__, block)))
            between = b" "
        yield state.decode(b"", final=True)


def codes(text: Column, tokenizer: bytes) -> Column:
    """struct<ids, decoded>: token ids of ``text`` and the text they decode to; NULL counts as empty.

    Both are made in one step, so that a core has one Python process with one vocabulary.
    Spark keeps that process for other work, so a task takes its vocabulary and remembered
    words with it when it ends.
    """
    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(tokenizer)
        to_ids, to_text = Encoder(vocabulary), Decoder(vocabulary)
        for batch in batches:
            rows = [to_ids.encode(text.as_py()) for text in batch]
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int64).astype(np.int32)
            decoded = pa.array(["".join(to_text.decode(row.tolist())) for row in rows], pa.string())
            ids = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *rows]))
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])
        del to_ids.known  # it refers back to the encoder, which would keep both until the next collection

    return encode(F.coalesce(text, F.lit("")))


def encode_documents(docs: DataFrame, tokenizer: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, token ids and the text they decode to.

    Repeated rows are encoded each; other columns of ``docs`` are left out,
    so their names cannot clash.
    """
    ready_workers(docs.sparkSession)
    return docs.select(F.col(key), codes(F.col(text), tokenizer).alias("codes")).select(key, "codes.*")


def encoding_digests(encoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document the number of tokens and digests of its ids and decoded text."""
    return encoded.select(
        key, F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests of ids and text."""
    return encoding_digests(encode_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")))
