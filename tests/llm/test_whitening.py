"""Whitened vectors and exact spectra, against NumPy and known results."""

import numpy as np
import pytest

from millrace.llm.exact_spectrum import FRACTION_BITS, characteristic_polynomial, eigenvectors, is_prime, largest_roots
from millrace.llm.whitening import products, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, key int"


def test_vectors_are_whitened_exactly(spark):
    draw = np.random.Generator(np.random.PCG64(2))
    vectors = (draw.normal(size=(300, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(vectors)]
    rows.append((5, vectors[5].tolist(), "x", 0))
    # Vectors that cannot be used.
    odd = [None, [], [None] + [0.0] * 11, [float("nan")] * 12, [float("-inf")] * 12, [3e38] * 12, [1.0] * 5]
    table = spark.createDataFrame(rows + [(900 + i, v, None, None) for i, v in enumerate(odd)], SCHEMA)
    found = whiten(table.repartition(3)).collect()
    assert len(found) == 8 * len(rows)

    used = np.vstack((vectors, vectors[5:6])).astype(float)
    x = np.floor(1024 * used) + 100_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    ids = [r[0] for r in rows]
    for k in range(8):
        ours = sorted((r.vec_id, r.whitened, r.explained) for r in found if r.component == k + 1)
        theirs = centred @ axes[:, -1 - k] / values[-1 - k] ** 0.5
        theirs = theirs[np.argsort(ids, kind="stable")]
        whitened = np.array([w for _, w, _ in ours])
        assert whitened * np.sign(whitened[0] * theirs[0]) == pytest.approx(theirs, abs=1e-9)
        assert [e for *_, e in ours] == pytest.approx([values[-1 - k] / values.sum()] * len(x))
    whole = [[int(c) for c in v] for v in x]
    sums = [sum(c) for c in zip(*whole)]
    deviation = {i: sum((len(x) * c - s) ** 2 for c, s in zip(v, sums)) for i, v in zip(ids, whole)}
    assert all(int(r.deviation) == deviation[r.vec_id] and r.n == len(x) and r.identity_error < 1e-9 for r in found)


def test_tables_without_spread(spark):
    one = (1, [1.0, 2.0], "x", 0)
    for rows in ([], [one], [one, one], [(1, None, "x", 0)]):
        result = whiten(spark.createDataFrame(rows, SCHEMA))
        assert result.count() == 0 and result.columns[0] == "vec_id"
    # All vectors on one line have one component.
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], "x", 0) for i in range(5)], SCHEMA)
    assert {(r.component, r.explained) for r in whiten(line).collect()} == {(1, 1.0)}


def test_repeated_and_close_eigenvalues(spark):
    """Eigenvalues 9, 9, 4 and 0 on axes turned by a Hadamard matrix, and two
    that doubles cannot tell apart."""
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]]).astype(object)
    matrix = turn @ np.diag([9, 9, 4, 0]).astype(object) @ turn.T
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -36 * 36 * 16, 36 * 36 + 2 * 36 * 16, -(36 + 36 + 16), 1]
    roots = largest_roots(polynomial, 8, 100)
    assert [r / 2**FRACTION_BITS for r in roots] == [36, 36, 16]
    vectors = eigenvectors(matrix, roots).astype(float)
    assert vectors @ vectors.T == pytest.approx(np.eye(3), abs=1e-15)
    assert vectors @ matrix.astype(float) == pytest.approx(np.diag([36, 36, 16]) @ vectors, abs=1e-12)

    close = np.array([[10**17 + 1, 0], [0, 10**17]], object)
    roots = largest_roots(characteristic_polynomial(spark, close), 2, 10**18)
    assert roots == [(10**17 + 1) << FRACTION_BITS, 10**17 << FRACTION_BITS]
    assert np.abs(eigenvectors(close, roots).astype(float)) == pytest.approx(np.eye(2))


def test_sums_of_products_of_large_numbers():
    parts = np.random.Generator(np.random.PCG64(4)).integers(-(2**50), 2**50, (5000, 3))
    parts[:100] //= 2**45
    wide = parts.astype(object)
    assert (products(parts) == wide.T @ wide).all()


def test_primes():
    assert [n for n in range(60) if is_prime(n)] == [2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43, 47, 53, 59]
    assert is_prime(2**31 - 1) and not is_prime(46337 * 46327)
