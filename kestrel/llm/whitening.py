"""Whiten embeddings on principal components taken from an exact characteristic polynomial.

Vectors are put on an integer grid, so their scatter matrix is a matrix of integers and
is summed without rounding.  Its characteristic polynomial is found modulo many primes,
each by reduction to Hessenberg form, and joined by the Chinese remainder theorem.  All
roots are real, so the sign changes of the shifted coefficients count the roots above any
point exactly; bisection isolates the largest ones to 150 bits.  A component is the null
vector of the matrix less its root, by one step of inverse iteration in long integers.

Only sums over the vectors leave the tasks: their number is the square of the dimension.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import reduce
from math import comb, isqrt, prod, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.runtime import written
from kestrel.sources.tables import read_table

STEPS, OFFSET = 64, 1_000_000       # an entry c becomes floor(STEPS * c) + OFFSET
MOST_COMPONENTS = 16
LARGEST = 2.0 ** 56                 # entries from here on do not fit the grid
LIMB, BLOCK_ROWS = 20, 4096         # products of LIMB-bit numbers over a block are exact in floating point
PRECISION = 160                     # bits of the largest root
MATRIX_CELLS = 1 << 19              # cells of all matrices that a task reduces at once


def on_grid(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x) of the rows whose ``embedding`` is complete and finite."""
    fits = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return (embeddings.where(fits & (F.size("embedding") > 0))
            .select("vec_id", F.transform("embedding", lambda c: F.floor(STEPS * c.cast("double")) + OFFSET).alias("x")))


def blocks(batches, dimension: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of at most BLOCK_ROWS rows, with ``x`` as a matrix."""
    for whole in batches:
        for a in range(0, whole.num_rows, BLOCK_ROWS):
            batch = whole.slice(a, BLOCK_ROWS)
            yield batch, batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def exact_products(vectors: DataFrame, dimension: int) -> np.ndarray:
    """Sums over ``vectors`` of the products of any two of (x - OFFSET, 1), as Python integers."""
    rows, columns = np.triu_indices(dimension + 1)

    def run(batches):
        sums, n = {}, 0

        def totals():
            for shift, total in sums.items():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), shift, dtype=np.int32)), pa.array(np.arange(len(rows), dtype=np.int32)),
                                                  pa.array(total)], ["shift", "cell", "total"])

        for _, x in blocks(batches, dimension):
            rest, limbs = np.concatenate([x - OFFSET, np.ones((len(x), 1), dtype=np.int64)], axis=1), []
            while np.abs(rest).max() >> LIMB:
                limbs.append((rest & ((1 << LIMB) - 1)).astype(float))
                rest = rest >> LIMB
            limbs.append(rest.astype(float))
            for i, a in enumerate(limbs):
                for j, b in enumerate(limbs):
                    total = (a.T @ b)[rows, columns].astype(np.int64)
                    sums[LIMB * (i + j)] = sums.get(LIMB * (i + j), 0) + total
            n += 1
            if n % 128 == 0:   # before the sums outgrow 63 bits
                yield from totals()
                sums = {}
        yield from totals()

    parts = (vectors.select("x").mapInArrow(run, "shift int, cell int, total long")
             .groupBy("shift", "cell").agg(F.sum(F.col("total").cast("decimal(19,0)")).alias("total")).collect())
    out = np.zeros((dimension + 1, dimension + 1), dtype=object)
    for part in parts:
        out[rows[part.cell], columns[part.cell]] += int(part.total) << part.shift
    return np.triu(out) + np.triu(out, 1).T


def in_tasks(spark: SparkSession, items: list, function: Callable) -> list:
    """``function`` of each item, each in a task of its own; items and results must be few and small."""
    def run(batches):
        for batch in batches:
            at = batch.column("id").to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array([pickle.dumps(function(items[i])) for i in at], pa.binary())],
                                             ["id", "result"])

    rows = spark.range(0, len(items), 1, max(len(items), 1)).mapInArrow(run, "id long, result binary").collect()
    return [pickle.loads(row.result) for row in sorted(rows, key=lambda r: r.id)]


def is_prime(n: int) -> bool:
    """Miller-Rabin test of an odd number above 7; these bases decide every one below 2 ** 31."""
    twos = (n - 1 & 1 - n).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, n - 1 >> twos, n)
        if x != 1 and n - 1 not in (pow(x, 1 << k, n) for k in range(twos)):
            return False
    return True


def largest_primes(least_product: int) -> list[int]:
    """The largest primes below 2 ** 31 whose product exceeds ``least_product``."""
    found, product, n = [], 1, (1 << 31) + 1
    while product <= least_product:
        n -= 2
        if is_prime(n):
            found.append(n)
            product *= n
    return found


def polynomials_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Characteristic polynomial of ``matrix`` modulo each prime, lowest coefficient first."""
    size, p = len(matrix), np.array(primes, dtype=np.int64)
    a = np.stack([(matrix % q).astype(np.int64) for q in primes])
    p1, p2, every = p[:, None], p[:, None, None], np.arange(len(p))
    for k in range(size - 2):   # zeros below the subdiagonal of column k
        pivot = k + 1 + np.argmax(a[:, k + 1:, k] != 0, axis=1)
        a[every, pivot], a[:, k + 1] = a[:, k + 1].copy(), a[every, pivot].copy()
        a[every, :, pivot], a[:, :, k + 1] = a[:, :, k + 1].copy(), a[every, :, pivot].copy()
        inverse = np.array([pow(int(x), q - 2, q) for x, q in zip(a[:, k + 1, k], primes)], dtype=np.int64)
        factor = a[:, k + 2:, k] * inverse[:, None] % p1
        a[:, k + 2:, k:] = (a[:, k + 2:, k:] - factor[:, :, None] * a[:, k + 1:k + 2, k:] % p2) % p2
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2:] * factor[:, None, :] % p2).sum(axis=2)) % p1
    found = np.zeros((len(p), size + 1, size + 1), dtype=np.int64)   # of each leading submatrix
    found[:, 0, 0] = 1
    below = np.zeros((len(p), 0), dtype=np.int64)                    # products of subdiagonal entries down to row k
    for k in range(size):
        if k:
            below = np.concatenate([below, np.ones((len(p), 1), dtype=np.int64)], axis=1) * a[:, k, k - 1:k] % p1
        weights = np.concatenate([a[:, :k, k] * below % p1, a[:, k:k + 1, k]], axis=1)
        found[:, k + 1, 1:] = found[:, k, :-1]
        found[:, k + 1] = (found[:, k + 1] - (weights[:, :, None] * found[:, :k + 1] % p2).sum(axis=1)) % p1
    return found[:, size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Integer coefficients, lowest first, for a symmetric matrix without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    bound = max(comb(size, k) * trace ** k // size ** k + 1 for k in range(size + 1))
    primes = largest_primes(2 * bound)
    at_once = max(1, MATRIX_CELLS // size ** 2)
    groups = [primes[i:i + at_once] for i in range(0, len(primes), at_once)]
    remainders = np.concatenate(in_tasks(spark, groups, lambda group: polynomials_modulo(matrix, group)))
    product = prod(primes)
    parts = [product // q * pow(product // q, -1, q) for q in primes]
    out = [sum(int(r) * part for r, part in zip(column, parts)) % product for column in remainders.T]
    return [c - product if 2 * c > product else c for c in out]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``: the sign changes of the shifted coefficients, as all roots are real."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, i - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[tuple[int, int]]:
    """The ``most`` largest positive roots of a monic polynomial with integer, real, non-negative roots' coefficients.

    Returns (root rounded up, multiplicity) in falling order; the last multiplicity may reach beyond ``most``.
    """
    def value(x: int) -> int:
        return reduce(lambda total, c: total * x + c, reversed(polynomial), 0)

    found, left = [], [(0, -polynomial[-2], roots_above(polynomial, 0), 0)]
    while left:
        low, high, above_low, above_high = left.pop()
        if above_low == above_high or above_high >= most:
            continue
        if high - low == 1:
            found.append((high, above_low - above_high))
        elif above_low - above_high == 1:
            positive = above_high % 2 == 0   # the sign beyond the root, up to the next one
            while high - low > 1:
                middle = (low + high) // 2
                at_middle = value(middle)
                low, high = (low, middle) if at_middle == 0 or (at_middle > 0) == positive else (middle, high)
            found.append((high, 1))
        else:
            middle = (low + high) // 2
            above = roots_above(polynomial, middle)
            left += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_vectors(matrix: np.ndarray, n: int) -> np.ndarray:
    """``n`` orthonormal vectors that an almost singular matrix of long integers sends almost to zero, as columns."""
    size, a = len(matrix), matrix.copy()
    draws = np.random.default_rng(size).integers(1 << 20, 1 << 30, (size, n))
    right = np.array([[int(x) << PRECISION for x in row] for row in draws], dtype=object)
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]], right[[k, pivot]] = a[[pivot, k]], right[[pivot, k]]
        if a[k, k] == 0:
            a[k, k] = 1
        factor = (a[k + 1:, k] << PRECISION) // a[k, k]
        a[k + 1:, k:] -= factor[:, None] * a[k, k:] >> PRECISION
        right[k + 1:] -= factor[:, None] * right[k] >> PRECISION
    for k in reversed(range(size)):
        right[k] = ((right[k] << PRECISION) - (a[k, k + 1:, None] * right[k + 1:]).sum(axis=0)) // a[k, k]
    longest = [max(abs(x) for x in column) or 1 for column in right.T]
    return np.linalg.qr(np.array([[x / y for x, y in zip(row, longest)] for row in right], dtype=float))[0]


def components(spark: SparkSession, scatter: np.ndarray, most: int) -> tuple[list[float], np.ndarray]:
    """The ``most`` largest positive eigenvalues of an integer scatter matrix, falling, and their unit vectors as columns."""
    size, trace = len(scatter), int(np.trace(scatter))
    if trace == 0:
        return [], np.zeros((size, 0))
    shift = max(0, PRECISION - trace.bit_length())
    polynomial = [c << shift * (size - k) for k, c in enumerate(characteristic_polynomial(spark, scatter))]
    roots = largest_roots(polynomial, most)
    scaled = scatter * (1 << shift)
    vectors = in_tasks(spark, roots, lambda r: null_vectors(scaled - r[0] * np.eye(size, dtype=int).astype(object), r[1]))
    values = [root / (1 << shift) for root, times in roots for _ in range(times)]
    return values[:most], np.concatenate(vectors, axis=1)[:, :most]


def whiten(embeddings: DataFrame, most: int = MOST_COMPONENTS) -> DataFrame:
    """Whitened components of ``embeddings`` (vec_id, embedding), one row for each vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (distinct vectors, which
    alone the components are fitted on), deviation (exact squared distance from their mean,
    times n squared), whitened, explained (share of the variance) and identity_error (how far
    the whitened covariance of the distinct vectors is from the identity at most).

    Vectors that are null or empty or hold null, non-finite or huge entries have no rows; nor
    have those of another length than most distinct vectors.  There are no more components than
    directions in which the vectors differ, so equal vectors give no rows at all.  Repeated and
    null ids come back as given.
    """
    spark = embeddings.sparkSession
    points = on_grid(embeddings)
    distinct = written(points.select("x").distinct(), "vectors")
    ids = embeddings.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {ids}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    common = distinct.groupBy(F.size("x").alias("dimension")).count().orderBy(F.desc("count"), F.desc("dimension")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    dimension, n = common
    points, distinct = (df.where(F.size("x") == dimension) for df in (points, distinct))
    products = exact_products(distinct, dimension)
    sums = products[:-1, -1]
    scatter = n * products[:-1, :-1] - sums[:, None] * sums
    values, vectors = components(spark, scatter, most)
    if not values:
        return spark.createDataFrame([], schema)
    explained = [v / int(np.trace(scatter)) for v in values]
    scale = vectors / np.array([sqrt(v) for v in values])   # of n times the centred vectors
    widest = isqrt((1 << 62) // dimension)                  # deviations of so much can be squared in 63 bits

    def centred(x: np.ndarray) -> np.ndarray:
        """n * x less the sums, exactly."""
        x = x - OFFSET
        if n * int(np.abs(x).max()) + max(abs(int(s)) for s in sums) >= widest:
            return n * x.astype(object) - sums
        return n * x - sums.astype(np.int64)

    def covariance(batches):
        total = np.zeros((len(values) + 1, len(values) + 1))
        for _, x in blocks(batches, dimension):
            w = np.concatenate([centred(x).astype(float) @ scale, np.ones((len(x), 1))], axis=1)
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    sums_of = distinct.mapInArrow(covariance, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((len(values) + 1, len(values) + 1))
    total.flat[[r.cell for r in sums_of]] = [r.total for r in sums_of]
    means = total[:-1, -1] / n
    identity_error = float(np.abs(total[:-1, :-1] / n - means[:, None] * means - np.eye(len(values))).max())

    def project(batches):
        for batch, x in blocks(batches, dimension):
            exact = centred(x)
            row = np.repeat(np.arange(len(x)), len(values))
            squares = (exact * exact).sum(axis=1)
            squares = pa.array(squares) if squares.dtype != object else pa.array([Decimal(s) for s in squares], pa.decimal128(38, 0))
            columns = [batch.column("vec_id").take(pa.array(row)), np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x)), np.full(len(row), n),
                       squares.cast(pa.decimal128(38, 0)).take(pa.array(row)), (exact.astype(float) @ scale).ravel(),
                       np.tile(explained, len(x)), np.full(len(row), identity_error)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                             ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.mapInArrow(project, schema)


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """The first whitened components of every embedding; deviations beyond 63 bits are null here."""
    return whiten(read_table(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))
