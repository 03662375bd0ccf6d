"""Chat conversations as token ids with a loss mask over the assistant's texts.

Every role and text is encoded on its own, and reserved ids that no text can
produce are put around them:

    <|im_start|> role <|im_sep|> text <|im_end|>

Control strings inside a text are escaped in a way that can be undone, so
they stay harmless when the tokens are printed and encoded again.  A
conversation is a run of rows, one per turn, each with its tokens and their
offset in the conversation; so no row grows with the length of a
conversation, and a very long one is streamed.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedyard.llm.frames import ready_workers, tokenizer_file
from feedyard.llm.vocabulary import byte_names

CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
OPENED = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
TURNS = "conv_id long, turn long, offset long, ids array<int>, loss_start long, loss_end long"


def escape(text: str) -> str:
    """Text without "<|": a backslash goes in between, one more where there are some already."""
    return OPENED.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return ESCAPED.sub(r"<\1|", text)


class ChatCodec:
    """Encodes segments with a byte-level tokenizer and turns ids back into text."""

    def __init__(self, raw: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the only one it may use
        self.tokenizer = Tokenizer.from_buffer(raw)
        self.tokenizer.encode_special_tokens = True
        spec = json.loads(raw)
        value = {name: byte for byte, name in enumerate(byte_names())}
        names = {i: bytes(value[c] for c in name) for name, i in spec["model"]["vocab"].items()}
        names |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.start, self.sep, self.end = range(max(names) + 1, max(names) + 4)
        self.surface = [names.get(i, b"") for i in range(max(names) + 1)] + [c.encode() for c in CONTROL]

    def encode(self, texts: list[str]) -> list[list[int]]:
        encoded = self.tokenizer.encode_batch([escape(t) for t in texts], add_special_tokens=False)
        return [e.ids for e in encoded]

    def text(self, ids: list[int]) -> str:
        """Text of ids as printed: reserved ids as their control strings, contents escaped."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", errors="replace")

    def read(self, ids: list[int]) -> tuple[str, str]:
        """Role and text of one turn's tokens."""
        sep = ids.index(self.sep)
        return unescape(self.text(ids[1:sep])), unescape(self.text(ids[sep + 1:-1]))


@functools.lru_cache(maxsize=2)
def codec(raw: bytes) -> ChatCodec:
    return ChatCodec(raw)


def format_conversations(turns: DataFrame, tokenizer: bytes, learned_role: str = "assistant") -> DataFrame:
    """One row per turn in conversation order: its tokens, their offset and the span under the loss mask.

    ``turns`` has conv_id, turn, role and text.  ``loss_start`` and
    ``loss_end`` are token positions in the conversation; they are equal
    unless the role is ``learned_role``.  NULL roles and texts are empty,
    NULL ids and turn numbers sort first, turns with the same number are
    ordered by their tokens, and repeated rows are turns of their own.
    Rows come sorted within partitions that hold whole conversations.
    """
    ready_workers(turns.sparkSession)

    @F.arrow_udf("struct<ids: array<int>, body_start: int, body_end: int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        chat = codec(tokenizer)
        for roles, texts in batches:
            n = len(roles)
            encoded = chat.encode(roles.to_pylist() + texts.to_pylist())
            ids, spans = [], []
            for head, body in zip(encoded[:n], encoded[n:]):
                ids.append([chat.start, *head, chat.sep, *body, chat.end])
                spans.append((len(head) + 2, len(head) + 2 + len(body)))
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.list_(pa.int32())), *(pa.array([s[k] for s in spans], pa.int32()) for k in (0, 1))],
                ["ids", "body_start", "body_end"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prefix sums of the turns' lengths, carried from batch to batch."""
        current, total = object(), 0
        for batch in batches:
            conv = batch.column("conv_id").to_pylist()
            size = pc.list_value_length(batch.column("ids")).to_numpy(zero_copy_only=False).astype(np.int64)
            before = np.cumsum(size) - size
            starts = [i for i, c in enumerate(conv) if c != (conv[i - 1] if i else current)]
            base = np.full(len(conv), -total, np.int64)
            for i in starts:
                base[i:] = before[i]
            offset = before - base
            if len(conv):
                current, total = conv[-1], int(offset[-1] + size[-1])
            start = offset + batch.column("body_start").to_numpy(zero_copy_only=False)
            end = np.where(batch.column("learned").to_numpy(zero_copy_only=False),
                           offset + batch.column("body_end").to_numpy(zero_copy_only=False), start)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(offset), batch.column("ids"),
                 pa.array(start), pa.array(end)],
                names=["conv_id", "turn", "offset", "ids", "loss_start", "loss_end"])

    role = F.coalesce("role", F.lit(""))
    encoded = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), (role == learned_role).alias("learned"),
                           encode(role, F.coalesce("text", F.lit(""))).alias("segment"))
    ordered = (encoded.select("conv_id", "turn", "learned", "segment.*")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids"))
    return ordered.mapInArrow(place, TURNS)


def conversation_digests(formatted: DataFrame, tokenizer: bytes) -> DataFrame:
    """Per conversation what its tokens say when read back.

    conv_id, n_turns, turns_sha256 over role, newline, text, newline of each
    turn, loss_chars and loss_sha256 over all text under the loss mask, and
    formatted_chars, the length of the printed form.  Takes the output of
    ``format_conversations`` as it is, sorted within partitions.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, state, key = codec(tokenizer), None, None

        def result(done: list[tuple]) -> pa.RecordBatch:
            rows = [(k, n, turns.hexdigest(), chars, loss.hexdigest(), printed)
                    for k, (n, turns, chars, loss, printed) in done]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = [field.split()[0] for field in schema.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

        for batch in batches:
            done = []
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "offset", "ids", "loss_start", "loss_end")]
            for conv, offset, ids, start, end in zip(*columns):
                if state is None or offset == 0:  # a conversation begins
                    if state is not None:
                        done.append((key, state))
                    key, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = chat.read(ids)
                learned = unescape(chat.text(ids[start - offset:end - offset]))
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(chat.text(ids))
            yield result(done)
        if state is not None:
            yield result([(key, state)])

    return formatted.mapInArrow(read_back, schema)


def formatted_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what is read back from their tokens."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    return conversation_digests(format_conversations(turns, tokenizer), tokenizer)
