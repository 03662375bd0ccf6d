"""Whitened principal components of embeddings by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed.  A pass over the vectors multiplies it
with a thin block of directions, and a Chebyshev polynomial of such products
shrinks what the block holds of all other components.  QR keeps the directions
apart, a Rayleigh-Ritz step turns them into components, and the residuals of
the wanted ones say when they are right to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.frames import ready_workers, table
from feedyard.session import scratch_dir

BLOCK = 4096        # vectors stored in one row
SPARE = 32          # directions beside the wanted ones; they speed up the filter
DEGREE = 10         # products in one filter
ROUNDS = 60         # filters before giving up
EXACT = 5e-15       # residual, as a part of the largest eigenvalue, that rounding leaves
SHIFT = 100_000     # keeps whole numbers positive
LONG = 2 ** 63 - 1


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and ``x``, the components as whole numbers, of all vectors that are complete and finite."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return (rows.where(F.col("embedding").isNotNull() & usable)
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c * scale).cast("long") + SHIFT).alias("x")))


def pack(frames: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors as matrices; missing components at the end of a vector count as those of 0."""
    for frame in frames:
        for start in range(0, len(frame), BLOCK):
            part = frame.slice(start, BLOCK)
            matrix = np.full((len(part), width), SHIFT, np.int64)
            sizes = part.column("x").value_lengths().to_numpy()
            matrix[np.arange(width) < sizes[:, None]] = part.column("x").flatten().to_numpy()
            yield pa.record_batch([pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())), pa.array([matrix.tobytes()])], ["ids", "x"])


def centred(x: bytes, count: int, sums: np.ndarray) -> np.ndarray:
    """Distance of each vector from the mean; only the last division rounds."""
    return (np.frombuffer(x, np.int64).reshape(-1, len(sums)) * count - sums) / count


def multiply(frames: Iterator[pa.RecordBatch], count: int, sums: np.ndarray, block: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's part of the covariance times ``block``, with the squares of its vectors in the last row."""
    total = np.zeros((block.shape[0] + 1, block.shape[1]))
    for frame in frames:
        for x in frame.column("x"):
            near = centred(x.as_py(), count, sums)
            total[:-1] += near.T @ (near @ block)
            total[-1] += np.square(near).sum()
    yield pa.record_batch([pa.array([total.tobytes()])], ["part"])


def add_parts(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [np.frombuffer(p.as_py()) for frame in frames for p in frame.column(0)]
    if parts:
        yield pa.record_batch([pa.array([np.sum(parts, axis=0).tobytes()])], ["part"])


class Covariance:
    """Products with the covariance of stored vectors; each is one pass over them."""

    def __init__(self, blocks: DataFrame, count: int, sums: np.ndarray):
        self.blocks, self.count, self.sums, self.trace = blocks.select("x"), count, sums, 0.0

    def __matmul__(self, block: np.ndarray) -> np.ndarray:
        parts = self.blocks.mapInArrow(partial(multiply, count=self.count, sums=self.sums, block=block), "part binary")
        # Tasks' parts meet in about as many groups as a group has parts, then in the driver.
        groups = max(1, round(self.blocks.rdd.getNumPartitions() ** 0.5))
        rows = parts.repartition(groups).mapInArrow(add_parts, "part binary").collect()
        total = np.sum([np.frombuffer(r["part"]) for r in rows], axis=0).reshape(-1, block.shape[1]) / self.count
        self.trace = float(total[-1, 0])
        return total[:-1]


def filtered(covariance, block: np.ndarray, product: np.ndarray, cut: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``: small up to ``cut``, 1 at ``top``."""
    half = cut / 2  # the unwanted eigenvalues lie in [0, cut]
    ratio = first = half / (half - top)
    before, now = block, (product - half * block) * (ratio / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - ratio)
        before, now = now, 2 * following / half * (covariance @ now - half * now) - ratio * following * before
        ratio = following
    return now


def components(covariance, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit eigenvectors.

    ``covariance`` is anything that multiplies a block of columns.  Stops when
    every wanted residual is down to rounding, and fails if that does not come.
    """
    size = min(width, wanted + SPARE)
    block = np.linalg.qr(np.random.default_rng(5).standard_normal((width, size)))[0]
    least = np.inf
    for _ in range(ROUNDS):
        product = covariance @ block
        small = block.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        wrong = np.linalg.norm(product - block * values, axis=0)[:wanted].max()
        # Rounding leaves a little more in wide matrices; there a residual that no longer falls is the last one.
        if wrong <= EXACT * values[0] or (wrong <= 100 * EXACT * values[0] and wrong > least / 2):
            return values[:wanted], block[:, :wanted]
        least = min(least, wrong)
        block = np.linalg.qr(filtered(covariance, block, product, max(values[-1], 1e-3 * values[0]), values[0]))[0]
    raise ArithmeticError(f"components not found after {ROUNDS} filters: residual {wrong:.1e}")


def moments(frames: Iterator[pa.RecordBatch], project) -> Iterator[pa.RecordBatch]:
    """Sums and products of a task's whitened vectors."""
    total = 0.0
    for frame in frames:
        for x in frame.column("x"):
            values = project(x.as_py())
            total = total + np.concatenate([values.sum(0)[None], values.T @ values])
    if np.ndim(total):
        yield pa.record_batch([pa.array([total.tobytes()])], ["part"])


def exact_deviation(x: np.ndarray, count: int, sums: np.ndarray) -> list[int]:
    """Sum of (count * x - sums)^2 of each row; beyond 64 bits it stops at the largest long."""
    far = x * count - sums
    if float(np.abs(far).max(initial=0)) ** 2 * x.shape[1] < LONG:
        return np.square(far).sum(1).tolist()
    return [min(sum(int(v) ** 2 for v in row), LONG) for row in far]


def whiten(vectors: DataFrame, wanted: int = 8, scale: int = 1024) -> DataFrame:
    """Each vector's place along the main components, scaled to variance 1.

    ``vectors`` has vec_id and embedding; a component c of it counts as the whole
    number x = floor(scale * c) + 100000.  Returns a row per vector and component:
    vec_id, component (from 1, by falling variance), n (vectors), deviation (sum of
    (n * x - sum of x)^2), whitened, explained (part of the variance) and
    identity_error (how far the covariance of all whitened vectors is from the
    identity at most).

    Vectors that are NULL or hold a NULL or a number that is not finite take no part.
    A shorter vector counts as ending in zeros.  Repeated rows count each time and a
    NULL vec_id stays; other columns are ignored.  Components of equal variance can
    come out turned.  A component without variance, as if all vectors were equal, has
    whitened NULL and explained 0.  No vectors give an empty result.
    """
    spark = vectors.sparkSession
    ready_workers(spark)
    rows = whole_vectors(vectors, scale)
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    fields = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not width:
        return spark.createDataFrame([], fields)
    stored = scratch_dir(spark, "whitening")
    rows.mapInArrow(partial(pack, width=width), "ids array<long>, x binary").write.parquet(f"{stored}/blocks")
    blocks = spark.read.schema("ids array<long>, x binary").parquet(f"{stored}/blocks")

    def sum_up(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for x in frame.column("x"):
                matrix = np.frombuffer(x.as_py(), np.int64).reshape(-1, width)
                yield pa.record_batch([pa.array(np.arange(width)), pa.array(matrix.sum(0)), pa.array(np.full(width, len(matrix)))], ["i", "s", "n"])

    per_component = blocks.select("x").mapInArrow(sum_up, "i long, s long, n long").groupBy("i").agg(F.sum("s"), F.sum("n")).orderBy("i").collect()
    count, sums = per_component[0][2], np.array([r[1] for r in per_component])

    covariance = Covariance(blocks, count, sums)
    values, axes = components(covariance, width, min(wanted, width))
    varied = values > 1e-12 * max(covariance.trace, 1e-300)
    explained = np.where(varied, values / (covariance.trace or 1.0), 0.0)
    scaled = axes[:, varied] / np.sqrt(values[varied])

    def project(x: bytes) -> np.ndarray:
        return centred(x, count, sums) @ scaled

    error = 0.0
    if varied.any():
        found = (blocks.select("x").mapInArrow(partial(moments, project=project), "part binary")
                 .repartition(1).mapInArrow(add_parts, "part binary").first()["part"])
        total = np.frombuffer(found).reshape(-1, int(varied.sum())) / count
        error = float(np.abs(total[1:] - np.outer(total[0], total[0]) - np.eye(total.shape[1])).max())

    def report(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = len(values)
        for frame in frames:
            for ids, x in zip(frame.column("ids").to_pylist(), frame.column("x").to_pylist()):
                places = np.full((len(ids), many), np.nan)
                places[:, varied] = project(x)
                deviation = exact_deviation(np.frombuffer(x, np.int64).reshape(-1, width), count, sums)
                yield pa.record_batch([
                    pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), many))),
                    pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(ids))), pa.array(np.full(len(ids) * many, count)),
                    pa.array(np.repeat(deviation, many)), pa.array(places.ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(ids))), pa.array(np.full(len(ids) * many, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.mapInArrow(report, fields)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their eight main components."""
    return whiten(table(spark, folder, "embeddings"))
