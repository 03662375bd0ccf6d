"""Exact duplicates found in two passes with a filter of repeated hashes.

The first pass sends a few bytes per text, its place in a Bloom filter, and
keeps the places that were hit more than once.  In the second pass a text
whose place was hit once is certainly unique and passes straight through;
only possibly repeated texts are shuffled and compared by full digest.  A
filter that is too small costs extra shuffling, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.frames import table

FILTER_WORDS = 1 << 17  # words of the filter, the most rows it can have; 64 places each
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def comparable(text: Column) -> Column:
    """The form in which texts are compared: A-Z in lower case, NULL as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def place(key: Column) -> Column:
    """Place of a key in the filter."""
    return F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS * 64))


def filter_words(places: DataFrame) -> DataFrame:
    """The filter (word, places) with every ``place`` of the input set.

    It has at most FILTER_WORDS rows of 16 bytes whatever the input's size.
    """
    return (places.groupBy(F.shiftright("place", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("places")))


def repeated_places(digests: DataFrame, digest: str = "digest") -> DataFrame:
    """Filter with the places that at least two rows hit.

    Rows are combined by place before the shuffle, so a text that makes up a
    third of the table sends one row per task.
    """
    hits = digests.select(place(F.col(digest)).alias("place")).groupBy("place").count()
    return filter_words(hits.where("count > 1"))


def marked_by_filter(rows: DataFrame, key: Column, words: DataFrame, name: str) -> DataFrame:
    """Add boolean ``name``: false only if the filter certainly lacks ``key``.

    The filter is broadcast: its size is bounded by FILTER_WORDS.
    """
    return (rows.withColumn("_place", place(key))
            .join(F.broadcast(words), F.shiftright("_place", 6) == F.col("word"), "left")
            .withColumn(name, F.coalesce(F.expr("(shiftright(places, cast(_place & 63 as int)) & 1L) = 1L"), F.lit(False)))
            .drop("_place", "word", "places"))


def split_by_filter(rows: DataFrame, digest: str = "digest") -> DataFrame:
    """Add boolean ``repeated``: false only if no other row has the same digest."""
    return marked_by_filter(rows, F.col(digest), repeated_places(rows, digest), "repeated")


def duplicate_report(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document, dropped ones too: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest ``key`` stays; if that row is
    itself repeated, one of its repeats does.  A NULL key counts as the
    smallest.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.sha2(comparable(F.col(text)), 256).alias("digest"))
    split = split_by_filter(rows)
    single = split.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    # Repeats of a row are counted first, so that a hot text sends one row per doc_id.
    copies = split.where("repeated").groupBy("digest", "doc_id").agg(F.count("*").alias("n"))
    groups = copies.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size"))
    shared = (copies.join(groups, "digest")
              .select("doc_id", "keep_id", "group_size", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("i"), "digest")
              .select("doc_id", "keep_id", "group_size",
                      (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("i") == 1)).alias("kept"),
                      F.col("digest").alias("text_sha256")))
    return single.unionByName(shared)


def without_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row per distinct text, all its columns as they were.

    Unique rows are not shuffled; of possibly repeated ones each task sends
    at most one per text.  Rows that tie on ``key`` are ordered by their
    other columns.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    packed = docs.select(F.sha2(comparable(F.col(text)), 256).alias("digest"), F.col(key).alias("order"), row.alias("row"))
    split = split_by_filter(packed)
    kept = (split.where("repeated").groupBy("digest")
            .agg(F.max_by("row", F.struct("order", F.xxhash64("row"))).alias("row")))
    return split.where("not repeated").select("row").unionByName(kept.select("row")).select("row.*")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text and which row of each group stays."""
    return duplicate_report(table(spark, folder, "documents"))
