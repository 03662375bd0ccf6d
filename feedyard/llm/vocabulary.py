"""Merge list, split rules and token names of a word-level BPE tokenizer file.

Covers files whose pre-tokenizer keeps the matches of one pattern and drops
white space, so that a text can be cut at white space first and each
distinct chunk encoded once.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import regex
from tokenizers import Tokenizer

# Characters that str.split() treats as white space although \s does not.
SEPARATORS_KEPT = regex.compile(r"[\x1c-\x1f]")
SPACE = regex.compile(r"\s+")
# Up to here letters are in composed form and lower-cased one by one.
LATIN = "\u024f"


def byte_names() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Vocabulary:
    """What encoding and decoding need from one tokenizer file."""

    def __init__(self, raw: bytes):
        spec = json.loads(raw)
        model, pre = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        if (model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or not pre[0].get("invert")
                or pre[0]["behavior"] != "Removed" or spec.get("decoder")):
            raise ValueError("not a word-level BPE file that drops white space")
        self.library = Tokenizer.from_buffer(raw)
        self.bytes = {name: byte for byte, name in enumerate(byte_names())}
        ids = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        self.pattern = regex.compile(pre[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.names = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for name, i in [*ids.items(), *self.special.items()]:
            self.names[i] = name
        self.inner = [ids[c] for c in byte_names()]
        self.final = [ids[c + end] for c in byte_names()]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.pairs = [(ids[a], ids[b]) for a, b in merges]
        self.merged = [ids[a + b] for a, b in merges]
        self.ranks = {pair: rank for rank, pair in enumerate(self.pairs)}

    def chunks(self, text: str) -> list[str]:
        """The text cut at white space; no token of the tokenizer crosses a cut."""
        if SEPARATORS_KEPT.search(text):
            return [c for c in SPACE.split(text) if c]
        return text.split()

    def pieces(self, chunk: str) -> Iterator[int | bytes]:
        """Words of one chunk as UTF-8, and ids where it holds a special token's string."""
        for part in self.special_pattern.split(chunk) if "<" in chunk else (chunk,):
            if part in self.special:
                yield self.special[part]
                continue
            if part and max(part) > LATIN:  # which letters exist depends on the library's Unicode version
                part = self.library.normalizer.normalize_str(part)
                for word, _ in self.library.pre_tokenizer.pre_tokenize_str(part):
                    yield bytes(map(self.bytes.__getitem__, word))
                continue
            part = part.lower()
            if part.isalpha():
                yield part.encode()
            else:
                for word in self.pattern.findall(part):
                    yield word.encode()


@functools.lru_cache(maxsize=4)
def load(raw: bytes) -> Vocabulary:
    """The vocabulary of a file's content, built once per Python worker."""
    return Vocabulary(raw)


class ChunkCache(dict):
    """Results by chunk in bounded memory: when full, the older half goes.

    Words repeat, so most chunks are found here; a miss calls ``make``.
    """

    def __init__(self, make, size: int = 1 << 19):
        super().__init__()
        self.make, self.size, self.older = make, size // 2, {}

    def __missing__(self, chunk: str):
        value = self.older.get(chunk)
        if value is None:
            value = self.make(chunk)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[chunk] = value
        return value
