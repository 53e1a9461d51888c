"""Eigenvalues and eigenvectors of an integer matrix, to any precision.

The characteristic polynomial of a symmetric matrix of integers has integer
coefficients. They are worked out modulo many primes, each by reduction to
Hessenberg form, and put together by the Chinese remainder theorem. All its
roots are real, so the signs of its coefficients, moved to a place, tell exactly
how many roots lie beyond that place; halving intervals isolates each root.
Eigenvectors come from inverse iteration with decimals of matching precision.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Roots are found to this many binary places after the point.
FRACTION_BITS = 64
# Rounds of inverse iteration; each gains many digits.
ROUNDS = 3


def is_prime(n: int) -> bool:
    """Exact for numbers below 2**31."""
    if n < 2 or n % 2 == 0:
        return n == 2
    twos = (n - 1 & -(n - 1)).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, n - 1 >> twos, n)
        if base % n and x != 1 and all(pow(x, 1 << i, n) != n - 1 for i in range(twos)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds ``bound``."""
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def hessenberg(matrix: np.ndarray, p: int) -> np.ndarray:
    """A matrix similar to ``matrix`` modulo the prime ``p``, with zeros below
    the first subdiagonal."""
    h = matrix.copy()
    for m in range(1, len(h) - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        pivot = m + int(below[0])
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % p).sum(1)) % p
    return h


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo ``p``, constant term first."""
    h, d = hessenberg(matrix, p), len(matrix)
    leading = np.zeros((d + 1, d + 1), np.int64)
    leading[0, 0] = 1
    for k in range(1, d + 1):
        # Column k of the upper part, each entry times the subdiagonal below it.
        weights, product = np.empty(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (weights[:, None] * leading[:k] % p).sum(0)) % p
    return leading[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(xI - matrix), constant term first, for a symmetric
    matrix of Python integers without negative eigenvalues. Primes are dealt
    to tasks."""
    d, trace = len(matrix), int(np.trace(matrix))
    # Sums of products of eigenvalues are largest when all are equal.
    bound = 2 * max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    primes = primes_beyond(bound)

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [polynomial_modulo((matrix % p).astype(np.int64), p) for p in batch["prime"].tolist()]
            yield pd.DataFrame({"prime": batch["prime"], "residues": found})

    dealt = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), 32))
    rows = dealt.mapInPandas(residues, "prime long, residues array<long>").collect()
    product, total = 1, [0] * (d + 1)
    for row in rows:
        product *= row.prime
    for row in rows:
        others = product // row.prime
        unit = others * pow(others, -1, row.prime)
        total = [(t + unit * r) % product for t, r in zip(total, row.residues)]
    return [t - product if 2 * t > product else t for t in total]


def roots_beyond(polynomial: list[int], place: int) -> int:
    """How many roots of a polynomial with only real roots exceed ``place``."""
    moved = polynomial[:]
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += place * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, limit: int) -> list[int]:
    """The largest positive roots, falling and repeated by multiplicity, times
    2**FRACTION_BITS and rounded up. ``limit`` is no smaller than any root."""
    degree = len(polynomial) - 1
    fine = [c << FRACTION_BITS * (degree - i) for i, c in enumerate(polynomial)]
    roots: list[int] = []
    for k in range(min(count, roots_beyond(polynomial, 0))):
        # Whole numbers first, as they are shorter.
        for form, low, high in ((polynomial, 0, limit), (fine, None, None)):
            if low is None:
                low, high = place - 1 << FRACTION_BITS, place << FRACTION_BITS
            while high - low > 1:
                middle = low + high >> 1
                if roots_beyond(form, middle) > k:
                    low = middle
                else:
                    high = middle
            place = high
        roots.append(place)
    return roots


def factorise(matrix: np.ndarray, tiny: decimal.Decimal) -> tuple[np.ndarray, np.ndarray]:
    """Triangular factors in one array, and the order of the rows. A pivot of
    zero, which an exact eigenvalue gives, becomes ``tiny``."""
    lu, order = matrix.copy(), np.arange(len(matrix))
    for k in range(len(lu)):
        pivot = k + int(np.argmax(np.abs(lu[k:, k])))
        lu[[k, pivot]], order[[k, pivot]] = lu[[pivot, k]], order[[pivot, k]]
        lu[k, k] = lu[k, k] or tiny
        lu[k + 1 :, k] /= lu[k, k]
        lu[k + 1 :, k + 1 :] -= np.outer(lu[k + 1 :, k], lu[k, k + 1 :])
    return lu, order


def solve(lu: np.ndarray, order: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = right[order]
    for k in range(1, len(x)):
        x[k] -= lu[k, :k] @ x[:k]
    for k in range(len(x) - 1, -1, -1):
        x[k] = (x[k] - (lu[k, k + 1 :] @ x[k + 1 :] if k + 1 < len(x) else 0)) / lu[k, k]
    return x


def eigenvectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit eigenvector for each root of ``largest_roots``, as rows. Those of
    repeated roots are orthogonal, too."""
    digits = len(str(int(np.trace(matrix)) << FRACTION_BITS))
    with decimal.localcontext(prec=2 * digits + 20) as context:
        number = np.vectorize(context.create_decimal, otypes=[object])
        whole = number(matrix)
        scale, tiny = decimal.Decimal(2**FRACTION_BITS), decimal.Decimal(10) ** -digits
        # Any start will do that no eigenvector is orthogonal to.
        start = number(np.random.Generator(np.random.PCG64(11)).integers(1, 1000, len(matrix)).astype(object))
        found: list[np.ndarray] = []
        for root in roots:
            lu, order = factorise(whole - np.diag([root / scale] * len(matrix)), tiny)
            vector = start
            for _ in range(ROUNDS):
                vector = solve(lu, order, vector)
                for earlier in found:
                    vector = vector - (vector @ earlier) * earlier
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
        return np.array(found, object)
