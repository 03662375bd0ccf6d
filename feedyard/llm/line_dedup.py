"""Lines that repeat an earlier line of the corpus, exactly or but for one word.

Two lines are alike if one word was replaced, added or left out; in lines of
up to eight words, where a word is too much, one character.  Every line
emits, as hashed keys, all variants that lack one word or character; lines
that meet in a variant are at most one edit apart.  Within a variant only the earliest line
counts, so a template with a million fillings costs one comparison a line.

Lines one edit apart also share their first or their last words or characters.  Only lines
that share such an end with another line emit variants.  Bounded filters keep
texts that need no comparison out of the shuffles; what they let through by
chance is sorted out by the exact joins behind them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.exact_dedup import filter_words, marked_by_filter, place
from feedyard.llm.frames import table
from feedyard.session import scratch_dir

SHORT = 8  # most words of a line that is compared by characters
WHOLE = -1  # place of the missing word in the variant that lacks none
# Words or characters of a shared end, and the lengths of the lines that are compared by it.
# Neighbouring lengths always have an end in common; one or two characters
# share nothing for sure once one of them differs.
ENDS = ((1, 3, 5), (2, 5, 9), (4, 9, 17), (8, 17, 33), (16, 33, 1 << 30))


def line_table(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Every line with its document (doc_id and a hash of the text), number, trimmed text and hash; blank lines have no hash."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = docs.select(F.struct(F.col(key).alias("id"), F.xxhash64(body).alias("text")).alias("doc"),
                        F.posexplode(F.split(body, "\n")).alias("number", "line"))
    return lines.withColumn("line", F.trim("line")).withColumn("hash", F.when(F.col("line") != "", F.xxhash64("line")))


def units(words: Column) -> Column:
    """What a line is compared by: its words, or the characters of a short line.

    Characters have a blank in front, so that none equals a word.
    """
    characters = F.transform(F.split(F.array_join(words, " "), ""), lambda c: F.concat(F.lit(" "), c))
    return F.when(F.size(words) > SHORT, words).otherwise(characters)


def line_ends(words: Column) -> Column:
    """Hashes of the ends by which a line is compared."""
    size = F.size(words)
    ends = [F.when(size.between(low, high), F.array(
        F.xxhash64(F.lit(n), F.slice(words, 1, n)), F.xxhash64(F.lit(-n), F.slice(words, -n, n)))).otherwise(F.array().cast("array<bigint>"))
        for n, low, high in ENDS]
    return F.concat(*ends)


def variants(lines: DataFrame) -> DataFrame:
    """order and key of each line without its i-th word, and of the whole line (i is WHOLE).

    Lines that differ in one word meet in key and i; a line that has one word
    fewer meets the others' keys as a whole.  Keys combine one hash per
    word and place, so running sums give all variants of a line in one pass.
    """
    words = lines.select("order", F.posexplode("words").alias("i", "word"))
    line = Window.partitionBy("order")
    upto = line.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = (words.withColumn("here", F.xxhash64("word", "i")).withColumn("left", F.xxhash64("word", F.col("i") - 1))
              .withColumn("before", F.bit_xor("here").over(upto).bitwiseXOR(F.col("here")))
              .withColumn("after", F.bit_xor("left").over(line).bitwiseXOR(F.bit_xor("left").over(upto)))
              .withColumn("whole", F.bit_xor("here").over(line)))
    rest = F.col("before").bitwiseXOR(F.col("after"))

    whole = F.struct(F.lit(WHOLE).alias("i"), F.col("whole").alias("key"))
    emitted = F.array_compact(F.array(F.struct("i", rest.alias("key")), F.when(F.col("i") == 0, whole)))
    return summed.select("order", F.explode(emitted).alias("v")).select("order", "v.*")


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two lists of words differ by at most one replaced, added or missing word."""
    def shared(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda v, w: v.eqNullSafe(w)), False)
        return F.when(differs > 0, differs - 1).otherwise(F.least(F.size(x), F.size(y)))

    return shared(a, b) + shared(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def near_repeats(lines: DataFrame, folder: str) -> DataFrame:
    """``order`` of the lines that are one edit from an earlier line.

    ``lines`` has the words of each distinct line and its ``order``, a
    number that grows with its first place in the corpus.  The variants are
    written to ``folder`` once.
    """
    emitted = variants(lines)
    emitted.write.parquet(f"{folder}/variants")
    emitted = lines.sparkSession.read.schema(emitted.schema).parquet(f"{folder}/variants")
    lacking = emitted.where(F.col("i") != WHOLE)
    replaced = lacking.select("order", F.xxhash64("key", "i").alias("key"))
    earliest = replaced.groupBy("key").agg(F.min("order").alias("earlier"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = marked_by_filter(replaced, F.col("key"), filter_words(earliest.select(place(F.col("key")).alias("place"))), "shared")
    same = met.where("shared").join(earliest, "key").where("earlier < order").select("order", "earlier")
    whole = emitted.where(F.col("i") == WHOLE).select("key", F.col("order").alias("other"))
    longer = marked_by_filter(lacking, F.col("key"), filter_words(whole.select(place(F.col("key")).alias("place"))), "shared")
    less = (longer.where("shared").join(whole, "key").where("order != other")
            .select(F.greatest("order", "other").alias("order"), F.least("order", "other").alias("earlier")))
    pairs = same.unionByName(less).groupBy("order").agg(F.min("earlier").alias("earlier"))
    own, theirs = lines.select("order", F.col("words").alias("a")), lines.select(F.col("order").alias("earlier"), F.col("words").alias("b"))
    return pairs.join(own, "order").join(theirs, "earlier").where(one_edit_apart(F.col("a"), F.col("b"))).select("order")


def without_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, text without repeated lines, n_lines and n_removed.

    Lines are ordered by doc_id (NULL first) and place.  A line goes if an
    earlier one has the same words or, from nine words on, all but one of
    them; shorter lines of three characters and more may differ in one character.  Blank lines stay, and a NULL text is like an empty one.  Repeats
    of a row count as one document and share its result.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "line-dedup")
    lines = line_table(docs, text, key)
    first = F.min(F.struct("doc", "number")).alias("first")
    compared = lines.where("hash IS NOT NULL").withColumn("words", F.split("line", " ")).withColumn("units", units(F.col("words")))
    narrow = compared.select("hash", "doc", "number", line_ends(F.col("units")).alias("ends"))
    distinct = narrow.groupBy("hash").agg(first, F.any_value("ends").alias("ends"), F.count("*").alias("n"))
    distinct.write.parquet(f"{folder}/lines")
    distinct = spark.read.schema(distinct.schema).parquet(f"{folder}/lines")
    ends = distinct.select("hash", "first", F.explode("ends").alias("end"))
    shared = ends.groupBy("end").agg(F.min("hash").alias("x"), F.max("hash").alias("y")).where("x != y").select("end")
    open_ = ends.join(shared, "end").select("hash", "first").distinct()
    open_.write.parquet(f"{folder}/open")
    open_ = spark.read.schema(open_.schema).parquet(f"{folder}/open")
    # Their texts are looked up by hash, so that no line is split into words again.
    worded = marked_by_filter(lines.where("hash IS NOT NULL").select("hash", "line"), F.col("hash"),
                              filter_words(open_.select(place(F.col("hash")).alias("place"))), "open")
    worded = worded.where("open").groupBy("hash").agg(F.any_value("line").alias("line"))
    # Numbers given within sorted ranges follow the order of the corpus.
    candidates = (open_.join(worded, "hash").repartitionByRange("first").sortWithinPartitions("first")
                  .select("hash", "line", F.monotonically_increasing_id().alias("order")))
    candidates.write.parquet(f"{folder}/candidates")
    candidates = spark.read.schema(candidates.schema).parquet(f"{folder}/candidates")
    near = (near_repeats(candidates.select("order", units(F.split("line", " ")).alias("words")), folder).join(candidates, "order")
            .select("hash", F.lit(True).alias("near")))
    # Lines that occur once and resemble no earlier line need no decision.
    decided = distinct.join(near, "hash", "left").where("n > 1 OR near").select("hash", "first", F.coalesce("near", F.lit(False)).alias("near"))
    kept = F.coalesce(~F.col("near") & (F.struct("doc", "number") == F.col("first")), F.lit(True))
    flags = (lines.select("doc", "number", "hash").join(decided, "hash", "left").groupBy("doc")
             .agg(F.array_sort(F.collect_set(F.struct("number", kept.alias("kept")))).alias("flags"))
             .where(F.exists("flags", lambda f: ~f["kept"])))
    flags.write.parquet(f"{folder}/flags")
    flags = spark.read.schema(flags.schema).parquet(f"{folder}/flags")
    body = F.coalesce(F.col(text), F.lit(""))
    whole = docs.select(F.col(key).alias("doc_id"), body.alias("text"), F.xxhash64(body).alias("hash"))
    # Documents that lose no line are not shuffled.
    changed = filter_words(flags.select(place(F.col("doc.text")).alias("place")))
    whole = marked_by_filter(whole, F.col("hash"), changed, "changed")
    same = F.col("doc_id").eqNullSafe(F.col("doc.id")) & (F.col("hash") == F.col("doc.text"))
    left = F.filter(F.arrays_zip(F.split("text", "\n").alias("line"), F.col("flags")), lambda x: x["flags"]["kept"])
    removed = F.size(F.filter("flags", lambda f: ~f["kept"]))
    n_lines = F.size(F.split("text", "\n")).cast("long").alias("n_lines")
    return (whole.where("NOT changed").select("doc_id", "text", n_lines, F.lit(0).cast("long").alias("n_removed"))
            .unionByName(whole.where("changed").join(flags, same, "left").select(
                "doc_id", F.when(F.col("flags").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda x: x["line"]), "\n")).alias("text"),
                n_lines, F.when(F.col("flags").isNull(), 0).otherwise(removed).cast("long").alias("n_removed"))))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return without_repeated_lines(table(spark, folder, "documents"))
