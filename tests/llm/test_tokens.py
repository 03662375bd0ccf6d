"""Token counts, encoding and decoding against the tokenizer library."""

from __future__ import annotations

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from feedyard.llm import bpe_codec, token_counts
from feedyard.llm.frames import tokenizer_file
from feedyard.llm.vocabulary import load

RAW = tokenizer_file("word_bpe_49k.json")
LIBRARY = Tokenizer.from_buffer(RAW)

# Made up for the tests: control strings, letters outside Latin, repeats and a word longer than the encoder's window.
TEXTS = [
    "", " \n\t ", "Hello, wörld's END", "<|endoftext|>ab<|startoftext|> < |endoftext", "aaaa" * 40,
    "ΑΣ ΣΑΣ İstanbul ǅ ﬁ ß ẞ", "a\x1cb \x1f c\x85d e​f", "I'LL we'Re 123½ ٣٤ 漢字 🎉👨‍👩‍👧", "é ́x",
    "".join(random.Random(1).choices("aeinrst", k=3000)), "ing" * 500 + "é" * 300,
]


def random_texts(n: int) -> list[str]:
    pick = random.Random(7)
    ranges = [(32, 127), (0xA0, 0x250), (0x300, 0x370), (0x370, 0x3000), (0x10000, 0x1F900)]
    letters = [chr(pick.randrange(*pick.choice(ranges))) for _ in range(300)] + [" ", "'", "s", "ing"] * 30
    return ["".join(pick.choices(letters, k=pick.randrange(1, 40))) for _ in range(n)]


def test_counts_and_ids_equal_the_library():
    counter, encoder, decoder = token_counts.TokenCounter(load(RAW)), bpe_codec.Encoder(load(RAW)), bpe_codec.Decoder(load(RAW))
    texts = TEXTS + random_texts(400)
    want = [e.ids for e in LIBRARY.encode_batch(texts, add_special_tokens=False)]
    assert counter.count_all(texts) == [len(ids) for ids in want]
    assert [encoder.encode(t).tolist() for t in texts] == want
    assert ["".join(decoder.decode(ids)) for ids in want] == [LIBRARY.decode(ids, skip_special_tokens=False) for ids in want]


def test_stream_equals_merging_at_once():
    encoder, pick = bpe_codec.Encoder(load(RAW)), random.Random(3)
    for letters in ("aeinrst", "th", "abcdefghijklmnopqrstuvwxyz"):
        word = "".join(pick.choices(letters, k=5 * encoder.lookahead)).encode()
        symbols = [encoder.vocabulary.inner[b] for b in word]
        assert list(encoder.stream(symbols)) == encoder.merge(symbols[:])


def test_decoder_carries_over_block_borders(monkeypatch):
    monkeypatch.setattr(bpe_codec, "DECODED_AT_ONCE", 3)
    ids = LIBRARY.encode("one two thrée four 漢字", add_special_tokens=False).ids
    assert "".join(bpe_codec.Decoder(load(RAW)).decode(ids)) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_caches_stay_bounded(monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 10)
    counter = token_counts.TokenCounter(load(RAW))
    texts = [f"word{i} other{i % 3}" for i in range(50)]
    assert [counter.count(t) for t in texts] == [len(LIBRARY.encode(t).ids) for t in texts]
    assert len(counter.known) <= 12


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(100, None, "x"), (None, "a b", "x"), (3, TEXTS[3], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_count_documents(docs):
    got = token_counts.count_tokens(docs, RAW, limit=100).collect()
    assert len(got) == len(TEXTS) + 3
    for row in got:
        text = "a b" if row.doc_id is None else "" if row.doc_id == 100 else TEXTS[row.doc_id]
        tokens = len(LIBRARY.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 100)


def test_encode_documents(docs):
    got = bpe_codec.encoding_digests(bpe_codec.encode_documents(docs, RAW)).collect()
    assert len(got) == len(TEXTS) + 3
    for row in got:
        text = "a b" if row.doc_id is None else "" if row.doc_id == 100 else TEXTS[row.doc_id]
        ids = LIBRARY.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(LIBRARY.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_empty_table(docs):
    none = docs.where("false")
    assert token_counts.count_tokens(none, RAW).collect() == []
    assert bpe_codec.encode_documents(none, RAW).collect() == []
