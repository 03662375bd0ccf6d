"""Near-duplicate documents by weighted Jaccard similarity of word shingles.

Signatures follow BagMinHash: every shingle starts Poisson processes over
the levels of its weight, each point falls on one register of the signature,
and a register keeps its earliest point.  Levels double in width, so a
shingle that occurs w times needs about log(w) processes, and two texts
agree on a register with the probability of their weighted similarity.

Registers are banded into buckets.  In each bucket texts are first compared
with one leader, and linked texts become one class, so a large group of near
copies costs about one comparison a text.  Buckets that still hold several
classes are mostly texts that share a passage but little else.  Their texts
are grouped anew by their rarest shingles: two texts that reach the
similarity share one of the rarest fifth, and a common passage is not in it.
The many shingles of a passage group the same texts, and one of them is enough.
Further leaders are compared until every group holds one class or all its
pairs were compared, so no link is lost to a cap.  A short sketch of each text
tells how much two texts differ at least; pairs that differ too much by it are
left out before any text is fetched, and each text meets its nearest leader first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from feedyard.llm.exact_dedup import filter_words, marked_by_filter, place
from feedyard.llm.frames import ready_workers, table
from feedyard.operators.components import Tables, components

WORDS = 5             # words of a shingle
SIMILARITY = 0.8      # least weighted Jaccard similarity of near duplicates
BANDS, ROWS = 25, 5   # a pair at 0.8 shares no band once in 20,000 times
MORE_LEADERS = 32     # growth of the number of leaders from one pass to the next
SLOTS = 1 << 20       # counters that tell common shingles from rare ones
BLOCK = 1 << 17       # shingles signed at once
SKETCH = 32           # 64-bit words of a sketch

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
U30, U27, U31, U11, U24 = (np.uint64(n) for n in (30, 27, 31, 11, 24))


def mix(x: np.ndarray) -> np.ndarray:
    """Splitmix64: a well-mixed 64-bit value for each input."""
    x = (x ^ (x >> U30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U27)) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> U31)


def words(text: str) -> list[str]:
    """Lower-case words between white space."""
    return text.lower().split()


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of a text and how often each occurs.

    A text of fewer than five words is one shingle; one without words has none.
    """
    own = words(text)
    if not own:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    data = " ".join(own).encode()
    letters = np.frombuffer(data + b" ", np.uint8)
    ends = np.flatnonzero(letters == 32)
    starts = np.append(0, ends[:-1] + 1)
    place = np.arange(len(letters), dtype=np.uint64) - np.repeat(starts, ends - starts + 1).astype(np.uint64)
    word = mix(np.add.reduceat(mix(letters.astype(np.uint64) + (place << np.uint64(8)) + GOLDEN), starts))
    span = min(WORDS, len(word))
    whole = np.zeros(len(word) - span + 1, np.uint64)
    for i in range(span):
        whole = mix(whole + GOLDEN) + word[i:len(word) - span + 1 + i]
    return np.unique(mix(whole), return_counts=True)


def digest(own: list[str]) -> bytes | None:
    """Digest of a text's words, None without words."""
    return hashlib.blake2b(" ".join(own).encode(), digest_size=16).digest() if own else None


@F.arrow_udf(BinaryType())
def word_digest(text: pa.Array) -> pa.Array:
    """Digest of each text's words; texts that share it count as copies."""
    return pa.array([digest(words(t.as_py() or "")) for t in text], pa.binary())


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts.

    Each distinct text is read once, and all partners of one text are
    compared with it together, in blocks of bounded size.
    """
    left, right = left.dictionary_encode(), right.dictionary_encode()
    one, other = (np.asarray(x.indices) for x in (left, right))
    found = [shingles(t.as_py()) for t in right.dictionary]
    sizes = np.array([len(x) for x, _ in found])
    out, order = np.ones(len(one)), np.argsort(one, kind="stable")
    for text, rows in zip(left.dictionary, np.split(order, np.cumsum(np.bincount(one))[:-1])):
        own, times = shingles(text.as_py())
        out[rows] = 1.0 * (sizes[other[rows]] == len(own))  # right if one of them has no words
        rows = rows[sizes[other[rows]] > 0] if len(own) else rows[:0]
        for block in np.split(rows, np.flatnonzero(np.diff(np.cumsum(sizes[other[rows]]) // BLOCK)) + 1):
            if len(block):
                theirs, counts = (np.concatenate([found[i][k] for i in other[block]]) for k in (0, 1))
                starts = np.cumsum(sizes[other[block]]) - sizes[other[block]]
                at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
                shared = np.add.reduceat(np.where(own[at] == theirs, np.minimum(times[at], counts), 0), starts)
                out[block] = shared / (times.sum() + np.add.reduceat(counts, starts) - shared)
    return out


def signatures(found: list[tuple[np.ndarray, np.ndarray]], size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash registers (texts x size) of texts given by their counted shingles."""
    doc = np.repeat(np.arange(len(found)), [len(x) for x, _ in found])
    shingle, weight = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    # One source of points per shingle and level: [0, 1), [1, 2), [2, 4), [4, 8) and so on up to its weight.
    sources, low, level = [], 0, 0
    while (reached := np.flatnonzero(weight > low)).size:
        wide = max(1, low)
        sources.append((doc[reached], mix(shingle[reached] + np.uint64(level * int(GOLDEN) % 2 ** 64)), np.full(len(reached), low),
                        np.full(len(reached), wide), weight[reached]))
        low, level = low + wide, level + 1
    registers = np.full(len(found) * size, np.inf)
    doc, state, low, wide, weight = (np.concatenate(c) for c in zip(*sources))
    time, steps = np.zeros(len(doc)), 0
    while len(doc):
        steps += 1
        state = state + GOLDEN
        draw = mix(state)
        time = time - np.log(((draw >> U11).astype(np.float64) + 1) * 2.0 ** -53) / wide
        second = mix(draw)
        height = low + (second >> U24).astype(np.float64) * 2.0 ** -40 * wide
        counts = height < weight
        at = doc * size + (second & np.uint64(0xFFFFFF)).astype(np.int64) % size
        np.minimum.at(registers, at[counts], time[counts])
        if steps > 8 and steps % 8:  # few sources are left; later points change nothing
            continue
        open_ = time < registers.reshape(-1, size).max(axis=1)[doc]
        doc, state, low, wide, weight, time = (c[open_] for c in (doc, state, low, wide, weight, time))
    return registers.reshape(-1, size).view(np.uint64)


def buckets(registers: np.ndarray) -> np.ndarray:
    """One 64-bit bucket per band (texts x BANDS)."""
    banded = registers.reshape(len(registers), BANDS, ROWS)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), banded.shape[:2])
    for row in range(ROWS):
        out = mix(out * GOLDEN + banded[:, :, row])
    return out.view(np.int64)


def signed(text: Column) -> Column:
    """struct<digest, buckets>: a digest of the text's words and its buckets; NULL for a text without words."""
    @F.arrow_udf("struct<digest: binary, buckets: array<bigint>>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            digests, rows, block, size = [], [], [], 0
            for i, value in enumerate(batch):
                value = value.as_py() or ""
                own = words(value)
                digests.append(digest(own))
                if own:
                    block.append(shingles(value))
                    size += len(block[-1][0])
                if block and (size > BLOCK or i == len(batch) - 1):
                    rows.append(buckets(signatures(block)))
                    block, size = [], 0
            filled = np.array([d is not None for d in digests], bool)
            ends = np.append(0, np.cumsum(filled * BANDS)).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.int64), *(r.ravel() for r in rows)])
            yield pa.StructArray.from_arrays([pa.array(digests, pa.binary()), pa.ListArray.from_arrays(ends, flat)], ["digest", "buckets"])

    return sign(text)


def with_digest_in(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """The rows of ``texts`` that ``digests`` (one column) may name; most others are left out where they are read."""
    wanted = filter_words(digests.select(place(F.col(digests.columns[0])).alias("place")))
    return marked_by_filter(texts, F.col("digest"), wanted, "wanted").where("wanted").drop("wanted")


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``pairs`` whose texts ``a`` and ``b`` reach SIMILARITY."""
    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(similarities(left, right))

    left, right = (with_digest_in(texts, pairs.select(side)).select(F.col("digest").alias(side), F.col("text").alias(f"text_{side}"))
                   for side in ("a", "b"))
    return (pairs.join(right, "b").join(left, "a")
            .where(compare("text_a", "text_b") >= SIMILARITY).select(*pairs.columns))


def sketched(own: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Whether each of 64 * SKETCH groups of shingles occurs an odd number of times in a text, as bits of SKETCH words."""
    group = (own[times % 2 == 1] >> np.uint64(32)) % np.uint64(64 * SKETCH)
    return np.packbits(np.bincount(group.astype(np.int64), minlength=64 * SKETCH) % 2 == 1).view(np.int64)


def least_difference(one: str, other: str) -> Column:
    """Number of groups in which two sketches differ; the texts differ by as many shingles at least."""
    return sum((F.bit_count(F.col(one)[i].bitwiseXOR(F.col(other)[i])) for i in range(SKETCH)), F.lit(0))


def may_link(one: str, size: str, other: str, other_size: str) -> Column:
    """Whether two texts can reach SIMILARITY by their sketches and numbers of shingles; never false for those that do."""
    return least_difference(one, other) * (1 + SIMILARITY) <= (F.col(size) + F.col(other_size)) * (1 - SIMILARITY) + 1e-6


def rare_shingles(texts: DataFrame) -> DataFrame:
    """digest, size, sketch and rare: the shingles by which each text is grouped.

    All texts order their shingles alike, by how common their counter is.  A
    text may miss a fifth of its shingles in a similar one, so one more than
    that many, from the rarest on, always include a shared one.  Of these, the
    ones that no other text has are left out.  Shared counters cost time but no link.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, shingles(text.as_py())[0] % SLOTS, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    # At most SLOTS rows reach the driver, however many texts there are.
    found = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(SLOTS, np.int64)
    common[found["slot"].to_numpy()] = found["n"].to_numpy()

    @F.arrow_udf("struct<size: bigint, sketch: array<bigint>, rare: array<bigint>>")
    def rarest(text: pa.Array) -> pa.Array:
        sizes, sketches, out = [], [], []
        for value in text:
            own, times = shingles(value.as_py())
            texts_with = common[own % SLOTS]
            order = np.lexsort((own, texts_with))
            before = np.cumsum(times[order]) - times[order]
            out.append(own[order][(before <= times.sum() * (1 - SIMILARITY) + 1e-6) & (texts_with[order] > 1)].view(np.int64))
            sizes.append(times.sum())
            sketches.append(sketched(own, times))
        columns = [pa.array(sizes, pa.int64()), *(pa.array(c, pa.list_(pa.int64())) for c in (sketches, out))]
        return pa.StructArray.from_arrays(columns, ["size", "sketch", "rare"])

    return texts.select("digest", rarest("text").alias("r")).select("digest", "r.*")


def open_buckets(members: DataFrame, *figures: Column) -> DataFrame:
    """Each bucket that holds more than one class, with ``figures`` of its rows; classes are told apart by a 64-bit hash."""
    label = F.xxhash64("class")
    return members.groupBy("bucket").agg(F.min(label).alias("x"), F.max(label).alias("y"), *figures).where("x != y").drop("x", "y")


def several(members: DataFrame) -> DataFrame:
    """The rows of ``members`` in buckets that hold more than one class."""
    return members.join(open_buckets(members).select("bucket"), "bucket", "left_semi")


def several_once(members: DataFrame) -> DataFrame:
    """Like :func:`several`, with one bucket in place of all that hold the same texts.

    Two 64-bit sums of hashes and a count tell whether buckets hold the same texts.
    """
    held = open_buckets(members, F.bit_xor(F.xxhash64("digest")).alias("p"), F.bit_xor(F.xxhash64(F.lit(1), "digest")).alias("q"),
                        F.count("*").alias("n"))
    return members.join(held.groupBy("p", "q", "n").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket", "left_semi")


def with_leader(members: DataFrame) -> DataFrame:
    """One pair for each text: with the least text of one of its buckets."""
    leaders = members.groupBy("bucket").agg(F.min(F.struct("digest", "class")).alias("l"))
    return (members.join(leaders, "bucket").where("class != l.class").groupBy(F.col("digest").alias("b"))
            .agg(F.min(F.struct(F.col("l.digest").alias("a"), F.col("l.class").alias("c"), "class")).alias("p")).select("b", "p.*"))


def with_nearest_leader(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """One pair for each text that may link to the least text of one of its buckets: the pair of the closest sketches."""
    leaders = members.groupBy("bucket").agg(F.min(F.struct("digest", "class")).alias("l")).select("bucket", F.col("l.digest").alias("a"), F.col("l.class").alias("c"))
    leaders = leaders.join(sketches.select(F.col("digest").alias("a"), F.col("size").alias("n"), F.col("sketch").alias("s")), "a")
    near = members.join(leaders, (members["bucket"] == leaders["bucket"]) & (F.col("class") != F.col("c")) & may_link("sketch", "size", "s", "n"))
    return (near.groupBy(F.col("digest").alias("b")).agg(F.min(F.struct(least_difference("sketch", "s").alias("apart"), "a", "c", "class")).alias("p"))
            .select("b", "p.a", "p.c", "p.class"))


def digest_classes(marked: DataFrame, texts_of: DataFrame, tables: Tables) -> DataFrame:
    """digest and class for every text that shares a bucket with another one.

    ``marked`` has the digest and buckets of each document, ``texts_of`` the
    text of each digest, repeats included.
    """
    # Texts with the same words are one member; only buckets with several members matter.
    distinct = marked.where("digest IS NOT NULL").groupBy("digest").agg(F.any_value("buckets").alias("buckets"))
    members = distinct.select("digest", F.explode("buckets").alias("bucket"), F.col("digest").alias("class"))
    members = tables.keep(several(members))
    classes = tables.keep(members.select("digest", "class").distinct())
    texts = with_digest_in(texts_of, classes.select("digest")).join(classes, "digest", "left_semi")
    texts = tables.keep(texts.groupBy("digest").agg(F.any_value("text").alias("text")))

    def merge(pairs: DataFrame, *frames: DataFrame) -> list[DataFrame]:
        """``frames`` with one class for all classes that similar pairs connect."""
        links = linked(tables.keep(pairs), texts)
        roots = components(links.select(F.col("c").alias("a"), F.col("class").alias("b")), tables).withColumnRenamed("node", "class")
        return [tables.keep(f.join(roots, "class", "left").withColumn("class", F.coalesce("root", "class")).select(*f.columns)) for f in frames]

    members, classes = merge(with_leader(members), members, classes)
    open_ = tables.keep(several(members).select("digest", "class").distinct())
    if open_.isEmpty():
        return classes
    rare = tables.keep(rare_shingles(texts.join(open_, "digest", "left_semi")))
    sketches = rare.drop("rare")
    grouped = tables.keep(several_once(rare.select("digest", F.explode("rare").alias("bucket")).join(open_, "digest")))
    members = grouped.join(sketches, "digest")
    members, classes = merge(with_nearest_leader(members, sketches), members, classes)
    order = Window.partitionBy("bucket").orderBy("digest")
    members = tables.keep(several(members).withColumn("rank", F.row_number().over(order)))
    low, high = 1, MORE_LEADERS
    while not members.isEmpty():
        leaders = members.where(F.col("rank").between(low, high - 1)).select(
            "bucket", F.col("digest").alias("a"), F.col("rank").alias("r"), F.col("class").alias("c"), F.col("size").alias("n"),
            F.col("sketch").alias("s"))
        pairs = (members.join(leaders, "bucket")
                 .where((F.col("rank") > F.col("r")) & (F.col("class") != F.col("c")) & may_link("sketch", "size", "s", "n"))
                 .select("a", F.col("digest").alias("b"), "c", "class").distinct())
        members, classes = merge(pairs, members, classes)
        low, high = high, high * MORE_LEADERS
        members = tables.keep(several(members.where(F.col("rank") >= low)))
    return classes


def classify(docs: DataFrame, text: str, key: str) -> DataFrame:
    """doc_id, digest, class_id, class_size and kept of every document."""
    spark = docs.sparkSession
    ready_workers(spark)
    tables = Tables(spark, "near-dedup")
    marked = tables.keep(docs.select(F.col(key).alias("doc_id"), signed(F.col(text)).alias("s")).select("doc_id", "s.*"))
    texts_of = docs.select(F.col(text).alias("text"), word_digest(F.col(text)).alias("digest"))
    classes = digest_classes(marked, texts_of, tables)
    placed = marked.select("doc_id", "digest").join(classes, "digest", "left").withColumn("class", F.coalesce("class", "digest"))
    sizes = (placed.where("class IS NOT NULL").groupBy("class")
             .agg(F.min("doc_id").alias("least"), F.count("*").alias("n")))
    alone = F.col("class").isNull()
    return (placed.join(sizes, "class", "left")
            .select("doc_id", "digest", F.when(alone, F.col("doc_id")).otherwise(F.col("least")).alias("class_id"),
                    F.coalesce("n", F.lit(1)).cast("long").alias("class_size"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id"))))


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, class_id, class_size and kept.

    Two documents are in one class if a chain of texts with a similarity of
    at least 0.8 connects them.  ``class_id`` is the smallest doc_id of the
    class, and the row that has it is kept; repeats of a row share its
    answer.  A text without words is alone in its class.
    """
    return classify(docs, text, key).drop("digest")


def without_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row per class of near duplicates, its columns as they were."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    packed = docs.select(F.col(key).alias("doc_id"), word_digest(F.col(text)).alias("digest"), row.alias("row"))
    gone = classify(docs, text, key).where("NOT kept").select(F.col("doc_id").alias("i"), F.col("digest").alias("d")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("i")) & (F.col("digest") == F.col("d"))
    return packed.join(gone, same, "left_anti").select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicate_classes(table(spark, folder, "documents"))
