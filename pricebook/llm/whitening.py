"""Whiten embeddings: turn them so that their components are uncorrelated and of variance 1.

Entries are scaled to whole numbers (:func:`scaled`), so every sum below is exact and does
not depend on how rows are dealt to tasks.

1. Repeated vectors count once.
2. Each task packs the bits of its rows into planes: one for each dimension and binary
   digit, with a bit for each row.  The sum of the products of two dimensions is a
   weighted sum of the one-bits that their planes have in common.  Only these sums,
   one for each pair of dimensions, leave a task.
3. They are centred as whole numbers.  The eigenvectors of the resulting covariance are
   the components.

Defined results: vectors that are null, or hold a null, an infinity, a NaN or an entry of
``2**23`` or more, take no part, nor do vectors of another length than most have.
Components without variance whiten to null.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from pricebook.llm.storage import stored

SCALE = 256
LARGEST = 2.0**23


def scaled(vector: Column) -> Column:
    """``vector`` in whole steps of 1/256, rounded down; null if it takes no part."""
    usable = F.forall(vector, lambda entry: F.coalesce(F.abs(entry.cast("double")) < LARGEST, F.lit(False)))
    steps = F.transform(vector, lambda entry: F.floor(entry.cast("double") * SCALE).cast("int"))
    return F.when(usable & (F.size(vector) > 0), steps)


def usable_vectors(rows: DataFrame, vector: str, name: str = "steps") -> DataFrame:
    """``rows`` with their scaled vectors, without those that take no part."""
    filled = rows.withColumn(name, scaled(F.col(vector))).where(F.col(name).isNotNull())
    lengths = filled.groupBy(F.size(name).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    length = lengths.agg(F.max_by("length", F.struct("n", "length"))).first()[0]
    return filled.where(F.size(name) == (length or 0))


def bit_planes(steps: np.ndarray, digits: int) -> np.ndarray:
    """For rows of non-negative integers, the planes of all digits of all columns, packed
    into words of 64 rows: column 0's lowest digit first."""
    n, width = steps.shape
    planes = np.zeros((width, digits, -(-n // 64) * 8), np.uint8)
    for digit in range(digits):
        planes[:, digit, : -(-n // 8)] = np.packbits((steps.T >> digit) & 1 != 0, axis=1)
    return planes.reshape(width * digits, -1).view(np.uint64)


def cross_products(steps: np.ndarray) -> np.ndarray:
    """Exact sums of the products of every two columns, as Python integers."""
    low = steps.min(axis=0)
    shifted = steps - low
    digits, width = max(1, int(shifted.max()).bit_length()), steps.shape[1]
    planes = bit_planes(shifted, digits)
    common = np.stack([np.bitwise_count(planes & plane).sum(axis=1, dtype=np.int64) for plane in planes])
    # Weigh one side as 64-bit integers, the other as Python integers, which never overflow.
    weights = np.int64(1) << np.arange(digits, dtype=np.int64)
    half = (common.reshape(width * digits, width, digits) @ weights).reshape(width, digits, width)
    products = sum(half[:, digit].astype(object) * (1 << digit) for digit in range(digits))
    sums, low = shifted.sum(axis=0, dtype=np.int64).astype(object), low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(steps) * np.outer(low, low)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products over a task's rows, each row with a 1 put in front."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            steps = _matrix(batch.column(0))
            total = total + cross_products(np.hstack((np.ones((len(steps), 1), np.int64), steps)))
    if not isinstance(total, int):
        i, j = np.triu_indices(len(total))
        sums = pa.array([str(product) for product in total[i, j]])
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], names=["i", "j", "product"])


@dataclass(frozen=True)
class Whitening:
    """Exact ``sums`` of ``n`` vectors, and their components, a column each, with eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    @property
    def explained(self) -> np.ndarray:
        """The share of each component in the whole variance."""
        return self.eigenvalues / self.trace if self.trace else np.zeros_like(self.eigenvalues)

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each row from the mean, as exact integers."""
        largest = self.n * int(np.abs(steps).max(initial=0)) + max(map(abs, self.sums), default=0)
        exact = np.int64 if steps.shape[1] * largest**2 < 2**63 else object
        return self.n * steps.astype(exact) - self.sums.astype(exact)

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        """Components of variance 1; NaN for those without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.eigenvalues > 1e-12 * self.trace, 1 / np.sqrt(self.eigenvalues), np.nan)
        return (centred / self.n).astype(np.float64) @ self.components * scale


def fit_whitening(steps: DataFrame, n_components: int) -> Whitening | None:
    """Fit to different vectors, one column of scaled entries.  None if there are none.

    The driver receives a number for each pair of dimensions, however many rows there are.
    """
    partial = steps.mapInArrow(_scatter, "i int, j int, product string")
    products = partial.groupBy("i", "j").agg(F.sum(F.col("product").cast("decimal(38,0)")).alias("product")).collect()
    if not products:
        return None
    size = max(row.i for row in products) + 1
    scatter = np.zeros((size, size), object)
    for row in products:
        scatter[row.i, row.j] = scatter[row.j, row.i] = int(row.product)
    n, sums = scatter[0, 0], scatter[0, 1:]
    covariance = ((n * scatter[1:, 1:] - np.outer(sums, sums)) / n**2).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    best = np.argsort(-values, kind="stable")[:n_components]
    return Whitening(n, sums, vectors[:, best], np.maximum(values[best], 0), float(np.trace(covariance)))


def whiten_vectors(rows: DataFrame, steps: str, whitening: Whitening) -> DataFrame:
    """``rows`` without ``steps``, with ``deviation`` (the exact squared distance from the
    mean times the square of ``n``; null beyond 64 bits) and ``whitened``."""
    others = [name for name in rows.columns if name != steps]

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = whitening.centred(_matrix(batch.column(batch.num_columns - 1)))
            deviation = [int(d) if d < 2**63 else None for d in (centred * centred).sum(axis=1)]
            whitened = whitening.whiten(centred)
            values = pa.array(whitened.ravel(), from_pandas=True)
            ends = pa.array(np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1])
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(ends, values)],
                names=[*others, "deviation", "whitened"],
            )

    schema = rows.select(*others).schema.add("deviation", LongType()).add(
        "whitened", ArrayType(DoubleType())
    )
    return rows.select(*others, steps).mapInArrow(whiten, schema)


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """How far the covariance of ``whitened`` is from the identity: its largest difference."""
    entry = lambda i: F.get("whitened", F.lit(i))
    pairs = [(i, j) for i in range(n_components) for j in range(i + 1)]
    sums = whitened.agg(
        *(F.avg(entry(i) * entry(j)) for i, j in pairs), *(F.avg(entry(i)) for i in range(n_components))
    ).first()
    products, means = sums[: len(pairs)], sums[len(pairs):]
    return max((abs(product - means[i] * means[j] - (i == j)) for (i, j), product in zip(pairs, products) if product is not None), default=0.0)


def whitened_embeddings(embeddings: DataFrame, n_components: int = 4) -> DataFrame:
    """For each usable row of ``vec_id, embedding`` and component: ``vec_id, component,
    n, deviation, whitened, explained, identity_error``."""
    usable = usable_vectors(embeddings.select("vec_id", "embedding"), "embedding").select("vec_id", "steps")
    fit_list = stored(usable.select("steps").distinct())
    model = fit_whitening(fit_list, n_components)
    if model is None:
        model = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    found = len(model.eigenvalues)
    error = identity_error(whiten_vectors(fit_list, "steps", model), found) if found else 0.0
    shares = F.array(*(F.lit(float(share)) for share in model.explained)).cast("array<double>")
    return whiten_vectors(usable, "steps", model).select(
        "vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", shares.alias("explained"))).alias("at", "one")
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
        "one.whitened", "one.explained", F.lit(error).alias("identity_error"),
    )
