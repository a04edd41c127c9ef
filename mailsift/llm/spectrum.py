"""Eigendecomposition of an integer scatter matrix via its characteristic polynomial.

The polynomial is computed modulo many primes and reconstructed exactly with the Chinese remainder
theorem (Cohen, 1993, algorithms 2.2.9 and 1.3.12). The rank is therefore exact, and small
eigenvalues have the same relative precision as large ones. Matrices hold Python integers, and
polynomials are lists of coefficients in ascending order of degree.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, count, pairwise

import numpy as np

# Relative precision, in bits, to which roots are refined.
ROOT_BITS = 128

# The product of two residues must fit into an int64.
_PRIME_UPPER_BOUND = 1 << 31
_DECIMAL_PRECISION = 76
_ITERATIONS = 3


def select_primes(scatter: np.ndarray) -> list[int]:
    """Select enough primes to reconstruct every coefficient, including its sign.

    The coefficients are sums of principal minors, and by Hadamard's inequality each such minor of
    a scatter matrix is bounded by the product of its diagonal entries.
    """
    modulus_bound = 2 * math.prod(1 + entry for entry in scatter.diagonal())
    divisors = np.arange(3, math.isqrt(_PRIME_UPPER_BOUND) + 1, 2)
    primes = []
    product = 1
    for candidate in count(_PRIME_UPPER_BOUND - 1, -2):
        if product > modulus_bound:
            return primes
        if pow(2, candidate - 1, candidate) == 1 and (candidate % divisors).all():
            primes.append(candidate)
            product *= candidate


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo `prime` using the Hessenberg recurrence."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    # Row k holds the characteristic polynomial of the leading k x k submatrix.
    polynomials = np.zeros((len(hessenberg) + 1, len(hessenberg) + 1), np.int64)
    polynomials[0, 0] = 1
    subdiagonal_products = np.ones(len(hessenberg), np.int64)
    for k in range(len(hessenberg)):
        subdiagonal_products[:k] = (
            subdiagonal_products[:k] * hessenberg[k, k - 1] % prime
        )
        weights = subdiagonal_products[: k + 1] * hessenberg[: k + 1, k] % prime
        lower_terms = (weights[:, None] * polynomials[: k + 1] % prime).sum(axis=0)
        polynomials[k + 1] = (np.roll(polynomials[k], 1) - lower_terms) % prime
    return polynomials[-1]


def combine_residues(residues: Mapping[int, Sequence[int]]) -> list[int]:
    """Return the integers of smallest absolute value with the given residues modulo each prime."""
    values, modulus = 0, 1
    for prime, prime_residues in residues.items():
        digits = (
            (np.array(list(map(int, prime_residues)), object) - values)
            * pow(modulus, -1, prime)
            % prime
        )
        values, modulus = values + modulus * digits, modulus * prime
    return [value - modulus if 2 * value > modulus else value for value in values]


def largest_roots(
    polynomial: Sequence[int], max_roots: int
) -> list[tuple[Fraction, int]]:
    """Return up to `max_roots` of the largest positive roots as (root, multiplicity) pairs.

    The polynomial must be monic with only real, non-negative roots. Descartes' rule of signs is
    then exact and is used to isolate the roots by bisection. Roots that agree to half of
    `ROOT_BITS` are merged into one multiple root.
    """
    polynomial = list(
        polynomial[next(n for n, value in enumerate(polynomial) if value) :]
    )
    if len(polynomial) == 1:
        return []
    # Each entry is a half-open interval (low, high] and the number of roots above each endpoint.
    intervals = [
        (
            Fraction(0),
            Fraction(1 << polynomial[-2].bit_length()),
            len(polynomial) - 1,
            0,
        )
    ]
    roots = []
    while intervals:
        low, high, n_above_low, n_above_high = intervals.pop()
        if (n_roots := min(n_above_low, max_roots) - n_above_high) <= 0:
            continue
        if (high - low) * 2**ROOT_BITS > high:
            mid = (low + high) / 2
            if n_above_low - n_above_high > 1:
                n_above_mid = _count_roots_above(polynomial, mid)
            else:
                n_above_mid = n_above_high + (
                    _sign_at(polynomial, mid) == (-1) ** n_above_low
                )
            intervals += [
                (low, mid, n_above_low, n_above_mid),
                (mid, high, n_above_mid, n_above_high),
            ]
        elif roots and (roots[-1][0] - high) * 2 ** (ROOT_BITS // 2) < high:
            roots[-1] = roots[-1][0], roots[-1][1] + n_roots
        else:
            roots.append((high, n_roots))
    return roots


def compute_eigenvectors(
    scatter: np.ndarray, eigenvalue: Fraction, multiplicity: int
) -> np.ndarray:
    """Return orthonormal eigenvectors as float64 rows whose largest-magnitude entry is positive.

    Uses inverse iteration: `scatter` shifted by `eigenvalue` is nearly singular, so each solve
    amplifies a vector's component in the eigenspace. High-precision decimals separate nearby
    eigenvalues that would be indistinguishable in float64.
    """
    with localcontext(
        prec=_DECIMAL_PRECISION
        + math.ceil(math.log10(scatter.trace() // eigenvalue + 1))
    ):
        # Perturb the shift, since an exact eigenvalue would make the matrix singular.
        shift = eigenvalue + eigenvalue / 2**ROOT_BITS
        shifted = scatter * Decimal(1)
        shifted[np.diag_indices(len(scatter))] -= (
            Decimal(shift.numerator) / shift.denominator
        )
        lu, permutation = _lu_factorise(shifted)
        initial_vectors = np.random.default_rng(0).integers(
            1, 1 << 62, (len(scatter), multiplicity)
        )
        vectors = initial_vectors.astype(object) * Decimal(1)
        for _ in range(_ITERATIONS):
            vectors = _orthonormalise(_lu_solve(lu, vectors[permutation]))
    rows = vectors.T.astype(float)
    return rows * np.sign(
        np.take_along_axis(rows, np.abs(rows).argmax(axis=1)[:, None], axis=1)
    )


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce to upper Hessenberg form in place, preserving the characteristic polynomial."""
    for k in range(1, len(matrix) - 1):
        if not len(pivots := k + np.flatnonzero(matrix[k:, k - 1])):
            continue
        matrix[[k, pivots[0]]] = matrix[[pivots[0], k]]
        matrix[:, [k, pivots[0]]] = matrix[:, [pivots[0], k]]
        factors = matrix[k + 1 :, k - 1] * pow(int(matrix[k, k - 1]), -1, prime) % prime
        matrix[k + 1 :] = (matrix[k + 1 :] - factors[:, None] * matrix[k]) % prime
        matrix[:, k] = (
            matrix[:, k] + (matrix[:, k + 1 :] * factors % prime).sum(axis=1)
        ) % prime
    return matrix


def _count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """Count roots above `point` by applying Descartes' rule of signs to p(point * (1 + x))."""
    degree = len(polynomial) - 1
    bits = point.denominator.bit_length() - 1
    coefficients = [
        value * point.numerator**n << bits * (degree - n)
        for n, value in enumerate(polynomial)
    ]
    coefficients, signs = coefficients[::-1], []
    while coefficients:
        *coefficients, value = accumulate(coefficients)
        if value:
            signs.append(value > 0)
    return sum(previous != current for previous, current in pairwise(signs))


def _sign_at(polynomial: Sequence[int], point: Fraction) -> int:
    value = 0
    bits = point.denominator.bit_length() - 1
    for n, coefficient in enumerate(reversed(polynomial)):
        value = value * point.numerator + (coefficient << bits * n)
    return (value > 0) - (value < 0)


def _lu_factorise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorise in place with partial pivoting and return the LU factors and row permutation."""
    permutation = np.arange(len(matrix))
    for k in range(len(matrix)):
        pivot = k + np.abs(matrix[k:, k]).argmax()
        matrix[[k, pivot]], permutation[[k, pivot]] = (
            matrix[[pivot, k]],
            permutation[[pivot, k]],
        )
        matrix[k + 1 :, k] /= matrix[k, k]
        matrix[k + 1 :, k + 1 :] -= np.outer(matrix[k + 1 :, k], matrix[k, k + 1 :])
    return matrix, permutation


def _lu_solve(lu: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    for k in range(len(lu)):
        rhs[k + 1 :] -= np.outer(lu[k + 1 :, k], rhs[k])
    for k in reversed(range(len(lu))):
        rhs[k] /= lu[k, k]
        rhs[:k] -= np.outer(lu[:k, k], rhs[k])
    return rhs


def _orthonormalise(columns: np.ndarray) -> np.ndarray:
    for k, column in enumerate(columns.T):
        column /= (column @ column).sqrt()
        columns[:, k + 1 :] -= np.outer(column, column @ columns[:, k + 1 :])
    return columns
