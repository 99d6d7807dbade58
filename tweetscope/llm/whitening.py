"""Whitening of embeddings from exact integer statistics.

Entries become whole steps of 1/256. Each task cuts the bits of its vectors into
planes: one row of 64-bit words for each dimension and bit, with one bit for each
vector. The number of ones that two planes share, weighted by the values of their
bits, gives the exact sum of products of two dimensions. Only these sums leave the
tasks, and they are added and centred as integers, so neither the number of
vectors nor a common offset costs any precision before the eigenvectors are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.llm.texts import map_columns

STEPS = 256  # steps of a whole unit
COMPONENTS = 4
# Vectors whose bit planes are compared at once: 64 words for each plane.
BLOCK = 4096
# A sum leaves its task in limbs of 32 bits, which Spark adds without overflow.
LIMBS, LIMB_BITS = 6, 32
# Eigenvalues below this share of the largest are rounding noise.
SMALLEST_SHARE = 1e-13


def to_steps(vectors: list[list[float] | None]) -> list[np.ndarray | None]:
    """Each vector in whole steps; None for one that is null or has a null or non-finite entry."""
    out = []
    for vector in vectors:
        values = None if vector is None or None in vector else np.array(vector, np.float64)
        if values is None or not np.isfinite(values).all():
            out.append(None)
            continue
        steps = np.floor(STEPS * values)
        # The largest double below 2**63; entries beyond it stay at the end of the range.
        out.append(np.clip(steps, -(2.0**63), 2.0**63 - 1024).astype(np.int64))
    return out


def _packed(steps: np.ndarray) -> bytes:
    """The shortest of four layouts that holds all entries; equal vectors get equal bytes."""
    low, high = (int(steps.min()), int(steps.max())) if len(steps) else (0, 0)
    for kind in (np.int8, np.int16, np.int32, np.int64):
        if np.iinfo(kind).min <= low and high <= np.iinfo(kind).max:
            return bytes([np.dtype(kind).itemsize]) + steps.astype(kind).astype(f"<i{np.dtype(kind).itemsize}").tobytes()
    raise AssertionError("64 bits hold every entry")


def _matrix(packed: list[bytes]) -> np.ndarray:
    """Packed vectors as rows; shorter ones end in zeros."""
    rows = np.zeros((len(packed), max((len(data) - 1) // data[0] for data in packed)), np.int64)
    for row, data in zip(rows, packed):
        values = np.frombuffer(data, f"<i{data[0]}", offset=1)
        row[:len(values)] = values
    return rows


def cross_products(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of each dimension and of the products of each two, as Python integers."""
    n, dimensions = rows.shape
    low = rows.min(0)
    shifted = rows.view(np.uint64) - low.view(np.uint64)  # below 2**64, as differences of 64-bit numbers
    bits = max(int(shifted.max()).bit_length(), 1)
    planes = np.zeros((dimensions, bits, -(-n // 64) * 8), np.uint8)
    for bit in range(bits):
        ones = (shifted >> np.uint64(bit) & np.uint64(1)).astype(np.uint8)
        packed = np.packbits(ones, axis=0)
        planes[:, bit, :len(packed)] = packed.T
    planes = planes.view(np.uint64)
    value = np.array([1 << bit for bit in range(bits)], object)
    sums = np.bitwise_count(planes).sum(2, dtype=np.int64).astype(object) @ value
    products = np.zeros((dimensions, dimensions), object)
    flat = planes.reshape(dimensions * bits, -1)
    for i in range(dimensions):
        shared = np.zeros((bits, dimensions - i, bits), np.int64)
        for bit in range(bits):
            both = np.bitwise_count(planes[i, bit] & flat[i * bits:])
            shared[bit] = both.sum(1, dtype=np.int64).reshape(dimensions - i, bits)
        if bits <= 20:  # all weighted counts of a block fit 64 bits
            weights = value.astype(np.int64)
            products[i, i:] = np.einsum("b,bjc,c->j", weights, shared, weights).astype(object)
        else:
            products[i, i:] = [sum(int(c) << a + b for (a, b), c in np.ndenumerate(shared[:, j])) for j in range(dimensions - i)]
        products[i:, i] = products[i, i:]
    low = low.astype(object)
    products += np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)
    return sums + n * low, products


@dataclass
class Whitening:
    """Number and sums of the vectors fitted, and their components by falling variance."""

    n: int
    sums: list[int]
    axes: np.ndarray  # one column for each component
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def _from_sums(n: int, sums: list[int], products: np.ndarray, components: int) -> Whitening:
    dimensions = len(sums)
    total = np.array(sums, object)
    centred = n * products - np.outer(total, total)  # n * n times the covariance, exact
    covariance = np.array([[float(Fraction(int(v), n * n)) for v in row] for row in centred]).reshape(dimensions, dimensions)
    values, vectors = np.linalg.eigh(covariance) if dimensions else (np.zeros(0), np.zeros((0, 0)))
    count = min(components, dimensions)
    values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
    exact = covariance.astype(np.longdouble)
    values = np.einsum("ik,ij,jk->k", vectors, exact, vectors).astype(float) if count else values
    real = values > SMALLEST_SHARE * max(values.max(initial=0.0), 0.0)
    variances = np.where(real, values, np.nan)
    trace = float(Fraction(int(sum(centred[i, i] for i in range(dimensions))), n * n))
    explained = np.where(real, values, 0.0) / trace if trace else np.zeros(count)
    error = None
    if real.any():
        scaled = vectors[:, real] / np.sqrt(variances[real])
        error = float(np.abs(scaled.T @ exact @ scaled - np.eye(int(real.sum()))).max())
    return Whitening(n, [int(s) for s in sums], vectors, variances, explained, error)


def fit_whitening(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors of a column of arrays; None if no row has a usable one.

    Copies of a vector are removed within each task before they travel. What
    reaches the driver is one sum for each two dimensions, whatever the rows.
    """
    def pack():
        return lambda batch: {"packed": [None if s is None else _packed(s) for s in to_steps(batch[column])]}

    distinct = map_columns(embeddings.select(column), pack, [column], "packed binary", (column,)).where("packed IS NOT NULL").distinct()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(0, object), np.zeros((0, 0), object)
        for batch in batches:
            packed = batch.column(0).to_pylist()
            for start in range(0, len(packed), BLOCK):
                rows = _matrix(packed[start:start + BLOCK])
                n, dimensions = n + len(rows), rows.shape[1]
                if dimensions > len(sums):
                    wider_sums, wider_products = np.zeros(dimensions, object), np.zeros((dimensions, dimensions), object)
                    wider_sums[:len(sums)], wider_products[:len(sums), :len(sums)] = sums, products
                    sums, products = wider_sums, wider_products
                if dimensions:
                    block_sums, block_products = cross_products(rows)
                    sums[:dimensions] += block_sums
                    products[:dimensions, :dimensions] += block_products
        if not n:
            return
        dimensions = len(sums)
        i, j = np.triu_indices(dimensions)
        keys = np.stack([np.append(i, np.full(dimensions + 1, -1)), np.append(j, np.arange(-1, dimensions))]).astype(np.int32)
        values = [*products[i, j], n, *sums]
        limbs = [[v >> LIMB_BITS * k & (1 << LIMB_BITS) - 1 for v in values] for k in range(LIMBS - 1)]
        limbs.append([v >> LIMB_BITS * (LIMBS - 1) for v in values])
        yield pa.RecordBatch.from_arrays([pa.array(k) for k in keys] + [pa.array(x, pa.int64()) for x in limbs],
                                         names=["i", "j", *(f"limb{k}" for k in range(LIMBS))])

    schema = "i int, j int, " + ", ".join(f"limb{k} bigint" for k in range(LIMBS))
    added = distinct.mapInArrow(add, schema).groupBy("i", "j").agg(*(F.sum(f"limb{k}").alias(f"limb{k}") for k in range(LIMBS)))
    collected = added.collect()
    if not collected:
        return None
    dimensions = max(j for _, j, *_ in collected) + 1
    products, sums = np.zeros((dimensions, dimensions), object), [0] * (dimensions + 1)
    for i, j, *limbs in collected:
        value = sum(limb << LIMB_BITS * k for k, limb in enumerate(limbs))
        if i < 0:
            sums[j] = value  # the number of vectors comes last, at -1
        else:
            products[i, j] = products[j, i] = value
    return _from_sums(sums[-1], sums[:-1], products, components)


def _deviations(rows: np.ndarray, model: Whitening) -> tuple[list[int | None], np.ndarray]:
    """Squared distance of each row from the mean times n * n, exact, and the row less the mean."""
    sums = np.array(model.sums, object)
    largest = max(int(np.abs(rows.astype(np.float64)).max(initial=0)) * model.n + max(map(abs, model.sums), default=0), 1)
    if largest**2 * max(len(sums), 1) < 2**62:
        centred = rows * model.n - sums.astype(np.int64)
        return (centred * centred).sum(1).tolist(), centred / model.n
    centred = rows.astype(object) * model.n - sums
    squares = [int(s) for s in (centred * centred).sum(1)] if len(sums) else [0] * len(rows)
    return [s if s < 2**63 else None for s in squares], np.array(centred / model.n, np.float64).reshape(rows.shape)


_WHITENED = "array<struct<component: int, n: bigint, deviation: bigint, whitened: double, explained: double, identity_error: double>>"


def whiten(embeddings: DataFrame, model: Whitening | None, column: str = "embedding") -> DataFrame:
    """Add the ``components`` of each usable vector: an array with one entry for each, by number.

    An entry holds ``component`` (from 1), ``n`` (vectors fitted), ``deviation``
    (squared distance from the mean times n * n, exact; null beyond 64 bits),
    ``whitened`` (null where the vectors don't vary), ``explained`` (share of all
    variance) and ``identity_error`` (how far the whitened vectors' covariance
    is from the identity). Rows whose vector is null or has a null or non-finite
    entry go. Repeated rows stay. Vectors shorter than the longest one fitted count as ending
    in zeros; dimensions beyond the fitted ones are ignored.
    """
    if model is None:
        model = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), None)

    def score():
        def scored(batch):
            steps = to_steps(batch[column])
            usable = [i for i, s in enumerate(steps) if s is not None]
            out: list[list[dict] | None] = [None] * len(steps)
            if model.n == 0:
                return {"components": out}
            rows = np.zeros((len(usable), len(model.sums)), np.int64)
            for row, i in zip(rows, usable):
                row[:len(steps[i])] = steps[i][:len(row)]
            deviations, centred = _deviations(rows, model)
            whitened = (centred @ model.axes / np.sqrt(model.variances)).tolist()
            for i, deviation, values in zip(usable, deviations, whitened):
                out[i] = [{"component": k + 1, "n": model.n, "deviation": deviation, "whitened": None if value != value else value,
                           "explained": float(model.explained[k]), "identity_error": model.identity_error}
                          for k, value in enumerate(values)]
            return {"components": out}
        return scored

    return map_columns(embeddings, score, [column], f"components {_WHITENED}").where("components IS NOT NULL")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of each stored embedding, one row for each."""
    embeddings = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    return whiten(embeddings, fit_whitening(embeddings)).select("vec_id", F.inline("components"))
