"""PCA whitening of integer vectors: project onto principal components scaled to unit variance.

Embeddings are anisotropic, so cosine similarity is uninformative until they are centred and all
directions are weighted equally. Tasks sum the vectors and their products as exact integers, so even
a large mean causes no loss of precision. The components are derived from the exact characteristic
polynomial of the scatter matrix (`spectrum`), parallelised over primes and eigenvectors. Driver
memory depends only on the number of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import spectrum
from mailsift.llm.frames import arrow_schema
from mailsift.llm.vectors import as_matrix, is_complete_vector

COMPONENTS = 32

# Arbitrary-precision sums are split into limbs of this many bits, which Spark sums as bigints.
_LIMB_BITS = 32
_INT64_LIMIT = 1 << 63
# Doubles represent every integer below this, so sums that stay under it are exact in any order.
_EXACT_DOUBLE_LIMIT = 1 << 53

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class Whitening:
    """A whitening model: the training vectors' `count`, exact `sums` and leading components.

    Each row of `components` is a unit eigenvector of the population covariance (divisor `count`),
    ordered by descending eigenvalue. `variances` holds the eigenvalues, and `explained` the
    explained variance ratios.
    """

    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Transform each (vec_id, vector) row into (vec_id, deviation, whitened) without a shuffle.

        `whitened` has one element per component. `deviation` is the exact squared norm of
        count * vector - sums, useful for ranking outliers, or null if it overflows a bigint.

        Rows are dropped if the id, the vector or any element is null, or if the vector's dimension
        differs from the model's. Duplicate rows get the same result, extra columns are ignored,
        and empty input returns no rows.
        """
        schema = "vec_id bigint, deviation bigint, whitened array<double>"

        def whiten(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                centred = self._offsets(batch)
                whitened = self._project(centred)
                list_offsets = (
                    np.arange(len(batch) + 1, dtype=np.int32) * whitened.shape[1]
                )
                whitened_lists = pa.ListArray.from_arrays(
                    list_offsets, whitened.ravel()
                )
                columns = [batch["vec_id"], self._deviations(centred), whitened_lists]
                yield pa.record_batch(columns, ["vec_id", "deviation", "whitened"])

        return _filter_valid_vectors(vectors, len(self.sums)).mapInArrow(whiten, schema)

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        This measures rounding error on the training vectors and drift on new ones.
        Return 0 if there are no vectors or no components.
        """
        num_components = len(self.components)

        def sum_products(batches: Batches) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((num_components + 1, num_components + 1))
            for batch in filter(len, batches):
                augmented = _prepend_ones_column(self._project(self._offsets(batch)))
                totals += augmented.T @ augmented
            yield pa.record_batch(
                {"cell": np.arange(totals.size), "total": totals.ravel()}
            )

        valid_vectors = _filter_valid_vectors(vectors, len(self.sums)).select("vector")
        cells = valid_vectors.mapInArrow(
            sum_products, "cell bigint, total double"
        ).groupBy("cell")
        totals = np.array([total for _, total in sorted(cells.sum("total").collect())])
        if not (num_components and totals.any()):
            return 0.0
        moments = totals.reshape(num_components + 1, num_components + 1) / totals[0]
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        return float(np.abs(covariance - np.eye(num_components)).max())

    def _offsets(self, batch: pa.RecordBatch) -> np.ndarray:
        """Centre the vectors by subtracting the floor of the mean."""
        mean_floor = [total // max(self.count, 1) for total in self.sums]
        return _subtract_exact(
            as_matrix(batch["vector"], len(self.sums)), np.array(mean_floor, np.int64)
        )

    def _project(self, centred: np.ndarray) -> np.ndarray:
        mean_fraction = np.array(
            [total % self.count / self.count for total in self.sums]
        )
        return (
            (centred.astype(float) - mean_fraction)
            @ self.components.T
            / np.sqrt(self.variances)
        )

    def _deviations(self, centred: np.ndarray) -> pa.Array:
        remainders = np.array([total % self.count for total in self.sums], np.int64)
        if len(remainders) * (self.count * (_max_abs(centred) + 1)) ** 2 < _INT64_LIMIT:
            return pa.array(
                ((self.count * centred - remainders) ** 2).sum(axis=1), pa.int64()
            )
        squared_norms = ((self.count * centred.astype(object) - remainders) ** 2).sum(
            axis=1
        )
        return pa.array(
            np.where(squared_norms < _INT64_LIMIT, squared_norms, None), pa.int64()
        )


def fit_whitening(vectors: DataFrame, num_components: int = COMPONENTS) -> Whitening:
    """Fit the leading principal components on all (vec_id, vector) rows of integer vectors.

    Use `vectors.quantise` to convert float vectors. Zero-variance directions cannot be scaled and
    are excluded, so empty input, a single row or identical rows yield no components. Repeated
    eigenvalues get an arbitrary orthonormal basis of their eigenspace, independent of partitioning.

    Rows are dropped if the id, the vector or any element is null. Only vectors of the most common
    dimension are used, with ties going to the largest. Duplicate rows are all counted, and extra
    columns are ignored.
    """
    width_counts = (
        _filter_valid_vectors(vectors).groupBy(F.size("vector").alias("width")).count()
    )
    _, width = width_counts.agg(F.max(F.struct("count", "width"))).first()[0] or (0, 0)
    moments = _exact_moments(_filter_valid_vectors(vectors, width), width)
    count, sums = moments[0, 0], moments[0, 1:]
    # This is the covariance matrix scaled by count ** 2.
    scatter = count * moments[1:, 1:] - np.outer(sums, sums)

    def compute_residues(prime: int) -> np.ndarray:
        return spectrum.characteristic_polynomial_mod(scatter, prime)

    def compute_basis(root: tuple) -> np.ndarray:
        return spectrum.compute_eigenvectors(scatter, *root).ravel()

    spark = vectors.sparkSession
    primes = spectrum.select_primes(scatter)
    residues_by_prime = dict(
        zip(primes, _map_on_executors(spark, compute_residues, primes, "bigint"))
    )
    roots = spectrum.largest_roots(
        spectrum.combine_residues(residues_by_prime), num_components
    )
    eigenvalues = [root for root, multiplicity in roots for _ in range(multiplicity)]
    eigenvectors = np.concatenate(
        [[], *_map_on_executors(spark, compute_basis, roots, "double")]
    )
    return Whitening(
        count,
        tuple(sums),
        eigenvectors.reshape(len(eigenvalues), width),
        np.array([float(value / count**2) for value in eigenvalues]),
        np.array([float(value / scatter.trace()) for value in eigenvalues]),
    )


def exact_gram(matrix: np.ndarray) -> np.ndarray:
    """Compute `matrix.T @ matrix` exactly as Python integers, for elements of any magnitude.

    NumPy multiplies doubles much faster than integers, so elements are split into limbs small
    enough that sums of their products are never rounded. Quantised embeddings need only one limb.
    """
    limb_bits = ((_EXACT_DOUBLE_LIMIT // max(len(matrix), 1)).bit_length() - 1) // 2
    *lower_shifts, top_shift = range(
        0, max(_max_abs(matrix).bit_length(), 1), limb_bits
    )
    limbs = {
        shift: ((matrix >> shift) % (1 << limb_bits)).astype(float)
        for shift in lower_shifts
    }
    limbs[top_shift] = (matrix >> top_shift).astype(float)
    return sum(
        (limbs[left].T @ limbs[right]).astype(np.int64).astype(object) << left + right
        for left, right in product(limbs, repeat=2)
    )


def _filter_valid_vectors(vectors: DataFrame, width: int | None = None) -> DataFrame:
    # Wrap in explode so that pushed-down filters do not recompute a derived vector column.
    vector = F.explode(F.array(F.col("vector").cast("array<bigint>"))).alias("vector")
    df = vectors.select(F.col("vec_id").cast("bigint"), vector)
    df = df.filter(F.isnotnull("vec_id") & is_complete_vector("vector"))
    return df if width is None else df.filter(F.size("vector") == width)


def _exact_moments(vectors: DataFrame, width: int) -> np.ndarray:
    """Sum the outer products of (1, vector) with itself, as Python integers."""
    upper_idx = np.triu_indices(width + 1)

    def sum_products(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((width + 1, width + 1), object)
        for batch in filter(len, batches):
            totals += _batch_moments(as_matrix(batch["vector"], width))
        signs = np.sign(totals[upper_idx])
        remaining = np.abs(totals[upper_idx])
        limb_idx = 0
        while len(cells := np.flatnonzero(remaining)):
            limbs = (signs[cells] * (remaining[cells] % (1 << _LIMB_BITS))).astype(
                np.int64
            )
            yield pa.record_batch(
                {"cell": cells, "limb": [limb_idx] * len(cells), "digit": limbs}
            )
            remaining = remaining >> _LIMB_BITS
            limb_idx = limb_idx + 1

    partial_sums = vectors.drop("vec_id").mapInArrow(
        sum_products, "cell bigint, limb bigint, digit bigint"
    )
    totals = np.zeros(len(upper_idx[0]), object)
    for cell, limb_idx, limb_sum in (
        partial_sums.groupBy("cell", "limb").sum("digit").collect()
    ):
        totals[cell] += limb_sum << _LIMB_BITS * limb_idx
    moments = np.zeros((width + 1, width + 1), object)
    moments[upper_idx] = moments.T[upper_idx] = totals
    return moments


def _batch_moments(matrix: np.ndarray) -> np.ndarray:
    """Compute a batch's moments, shifting by its first row to keep intermediate values small."""
    shifted_moments = exact_gram(
        _prepend_ones_column(_subtract_exact(matrix, matrix[0]))
    )
    shift = np.array([0, *matrix[0].tolist()], object)
    cross_terms = np.outer(shift, shifted_moments[0])
    return (
        shifted_moments
        + cross_terms
        + cross_terms.T
        + len(matrix) * np.outer(shift, shift)
    )


def _subtract_exact(matrix: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Subtract `row` from `matrix` in int64, or in Python integers if that could overflow."""
    fits_int64 = _max_abs(matrix) + _max_abs(row) < _INT64_LIMIT
    return matrix - row if fits_int64 else matrix.astype(object) - row.astype(object)


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _prepend_ones_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(matrix), matrix.dtype), matrix])


def _map_on_executors(
    spark: SparkSession, func: Callable, items: Sequence, element_type: str
) -> list:
    """Apply `func` to each item on the executors and collect the numeric arrays in input order."""
    schema = f"id bigint, numbers array<{element_type}>"
    batch_schema = arrow_schema(schema)

    def map_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [func(items[idx]) for idx in batch["id"].to_pylist()]
            yield pa.record_batch([batch["id"], results], schema=batch_schema)

    num_partitions = max(min(len(items), spark.sparkContext.defaultParallelism), 1)
    results = (
        spark.range(0, len(items), 1, num_partitions)
        .mapInArrow(map_batches, schema)
        .collect()
    )
    return [values for _, values in sorted(results)]
