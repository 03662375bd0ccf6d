"""Languages of a text as a mixture, by expectation maximisation.

Every language is a distribution over hashed n-grams, counted over all
labelled texts.  A text is cut into short windows; each window has one
likelihood per language.  Expectation maximisation finds the proportions in
which languages explain the windows, and a penalty per language decides how
many of them the text really has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.frames import ready_workers, table

BUCKETS = 1 << 15     # n-gram buckets of the model
GRAM = 4              # bytes of an n-gram
WINDOW = 64           # n-grams of a window
ROUNDS = 12           # of expectation maximisation
PENALTY = 3.0         # log-likelihood that each further language must gain, per log(windows)
UNKNOWN = "und"
BLOCK = 1 << 21       # bytes worked on at once
MAYBE_LETTER = re.compile(r"[^\W\d_]")  # also finds numerals such as the ones for halves and squares
BLANKS = bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256))


def has_letter(text: str) -> bool:
    """Whether any character of the text is a letter."""
    return any(found[0].isalpha() for found in MAYBE_LETTER.finditer(text))


def buckets(text: str) -> np.ndarray:
    """Bucket of every n-gram of the lower-cased text; anything but letters is a blank."""
    data = np.frombuffer(b" " + b" ".join(text.lower().encode().translate(BLANKS).split()) + b" ", np.uint8).astype(np.uint32)
    if len(data) < GRAM:
        data = np.append(data, np.full(GRAM - len(data), 32, np.uint32))
    code = data[:len(data) - GRAM + 1].copy()
    for i in range(1, GRAM):
        code = (code << np.uint32(8)) | data[i:len(data) - GRAM + 1 + i]
    return ((code * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64)


def gram_counts(labelled: DataFrame, text: str, lang: str) -> pd.DataFrame:
    """lang, bucket, n over all labelled texts.

    Tasks add up their texts first and send at most BUCKETS rows a
    language, so the result that reaches the driver is bounded by the
    number of languages.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text_, lang_ in zip(batch.column(0), batch.column(1)):
                total = totals.setdefault(lang_.as_py(), np.zeros(BUCKETS, np.int64))
                total += np.bincount(buckets(text_.as_py()), minlength=BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                                             names=["lang", "bucket", "n"])

    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    return usable.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()


class Mixture:
    """Infers the language proportions of texts from n-gram statistics."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        table_ = np.full((BUCKETS, len(self.languages)), 0.5)
        table_[counts["bucket"], np.searchsorted(self.languages, counts["lang"])] += counts["n"]
        # n-grams overlap, so each counts for one part in GRAM.
        self.log = (np.log(table_ / table_.sum(axis=0)) / GRAM).astype(np.float32)

    def windows(self, text: str) -> np.ndarray:
        """Log-likelihood of each window of the text (rows) under each language."""
        code = buckets(text)
        return np.add.reduceat(self.log[code], np.arange(0, len(code), WINDOW), axis=0)

    def fit(self, windows: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Proportions (texts x languages) and log-likelihood of each text.

        ``first`` is the first window of each text and ``allowed`` masks the
        languages a text may have.
        """
        sizes = np.diff(np.append(first, len(windows)))
        top = windows.max(axis=1, keepdims=True)
        likely = np.exp(windows - top)
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(ROUNDS):
            part = likely * np.repeat(share, sizes, axis=0)
            part /= np.maximum(part.sum(axis=1, keepdims=True), 1e-300)
            share = np.add.reduceat(part, first, axis=0) / sizes[:, None]
        total = np.log(np.maximum((likely * np.repeat(share, sizes, axis=0)).sum(axis=1), 1e-300)) + top[:, 0]
        return share, np.add.reduceat(total, first)

    def shares(self, texts: list[str]) -> np.ndarray:
        """Proportions of the selected languages for each text."""
        parts = [self.windows(t) for t in texts]
        sizes = np.array(list(map(len, parts)))
        windows, first = np.concatenate(parts).astype(np.float64), np.cumsum(sizes) - sizes
        single = np.add.reduceat(windows, first, axis=0)
        best = np.eye(len(self.languages))[single.argmax(axis=1)]
        price = PENALTY * np.log(1 + sizes)
        # No mixture explains a text better than the best language of every window.
        open_ = np.flatnonzero(np.add.reduceat(windows.max(axis=1), first) - single.max(axis=1) > price)
        if len(open_):
            own = np.concatenate([parts[i] for i in open_]).astype(np.float64)
            start = np.cumsum(sizes[open_]) - sizes[open_]
            score = single.max(axis=1)[open_]
            order = np.argsort(-self.fit(own, start, np.ones((len(open_), len(self.languages))))[0], axis=1, kind="stable")
            for n in range(2, len(self.languages) + 1):
                allowed = np.zeros((len(open_), len(self.languages)))
                np.put_along_axis(allowed, order[:, :n], 1.0, axis=1)
                share, fitted = self.fit(own, start, allowed)
                gain = fitted - (n - 1) * price[open_]
                better = gain > score
                best[open_[better]], score[better] = share[better], gain[better]
        return best

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, list[str]]]:
        """Main language, its share and all selected languages of each text."""
        out: list = [(UNKNOWN, 0.0, [])] * len(texts)
        known = [i for i, t in enumerate(texts) if t and has_letter(t)] if self.languages else []
        while known:
            size, n = 0, 0
            while n < len(known) and size < BLOCK:
                size, n = size + len(texts[known[n]]), n + 1
            for i, share in zip(known[:n], self.shares([texts[i] for i in known[:n]])):
                order = np.argsort(-share, kind="stable")
                names = [self.languages[j] for j in order if share[j] > 0]
                out[i] = (names[0], float(min(1.0, share[order[0]])), names)
            known = known[n:]
        return out


def language(text: Column, model: Mixture) -> Column:
    """struct<lang, score, languages> of a text."""
    @F.arrow_udf("struct<lang: string, score: double, languages: array<string>>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = model.predict(batch.to_pylist())
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[2] for f in found], pa.list_(pa.string()))], ["lang", "score", "languages"])

    return predict(text)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Mixture:
    """The model of all languages that label a text; rows without text or label are skipped."""
    ready_workers(labelled.sparkSession)
    return Mixture(gram_counts(labelled, text, lang))


def held_out(key: Column) -> Column:
    """True for the quarter of the documents that no model may learn from; false for a NULL key."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame, model: Mixture, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, lang_pred, score and languages.

    ``score`` is the share of the main language and ``languages`` lists all
    selected ones.  A text that is NULL or has no letter, or any text when
    nothing was learned, is ``und`` with score 0.  Equal shares go to the first
    language by name.  Repeated rows are answered each; other columns are left out.
    """
    return (docs.select(F.col(key).alias("doc_id"), language(F.col(text), model).alias("found"))
            .select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages"))


def in_known_language(docs: DataFrame, model: Mixture, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` without texts of unknown language; missing values of ``lang`` are filled in."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    found = docs.select(row.alias("row"), language(F.col(text), model).alias("found")).where(F.col("found.lang") != UNKNOWN)
    filled = F.coalesce(F.col(f"row.`{lang}`"), F.col("found.lang")).alias(lang)
    return found.select(*(filled if c == lang else F.col(f"row.`{c}`") for c in docs.columns))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")
