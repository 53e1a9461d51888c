"""Whitening of embeddings along their principal components.

Parts are rounded to whole numbers, so the scatter matrix of all vectors is
exact: partial sums of products are added up as decimals. Its eigenvalues and
eigenvectors come from ``exact_spectrum``. The driver holds nothing but that
matrix, whose size depends on the length of a vector alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.exact_spectrum import FRACTION_BITS, characteristic_polynomial, eigenvectors, largest_roots
from millrace.session import work_path

STEPS = 1024
# Larger parts are no sensible embeddings, and their squares outgrow a decimal.
LARGEST_PART = 2.0**40
# Rows multiplied at once, and bits of a factor: sums stay below 2**53.
BLOCK_ROWS, DIGIT_BITS = 4096, 20
WHITENED = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whole_parts(vectors: pd.Series) -> np.ndarray:
    return np.floor(STEPS * np.stack(vectors.to_numpy()).astype(np.float64)).astype(np.int64)


def products(parts: np.ndarray) -> np.ndarray:
    """The exact sums of products of all pairs of columns, as Python integers.

    Factors are cut into short digits, so that products of floating-point
    matrices are exact as well."""
    total = np.zeros((parts.shape[1], parts.shape[1]), object)
    for first in range(0, len(parts), BLOCK_ROWS):
        rest, digits = parts[first : first + BLOCK_ROWS], []
        while rest.any():
            digit = (rest + (1 << DIGIT_BITS - 1)) % (1 << DIGIT_BITS) - (1 << DIGIT_BITS - 1)
            rest = rest - digit >> DIGIT_BITS
            digits.append(digit.astype(np.float64))
        for i, a in enumerate(digits):
            for j, b in enumerate(digits):
                total += (a.T @ b).astype(np.int64).astype(object) << DIGIT_BITS * (i + j)
    return total


def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's sums of parts, then of their products, numbered."""
    total = None
    for batch in batches:
        if len(batch):
            parts = whole_parts(batch["vector"])
            found = np.concatenate(([len(parts)], parts.astype(object).sum(0), products(parts).ravel()))
            total = found if total is None else total + found
    if total is not None:
        yield pd.DataFrame({"place": np.arange(len(total)), "total": [Decimal(int(t)) for t in total]})


def scatter(vectors: DataFrame, length: int) -> tuple[int, np.ndarray, np.ndarray]:
    """``n``, the sums of the parts, and n**2 times their covariance, all exact."""
    parts = vectors.select("vector").mapInPandas(partial_sums, "place int, total decimal(38,0)")
    sums = parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    values = np.array([int(row.total) for row in sums], object)
    n, s = values[0], values[1 : length + 1]
    return n, s, n * values[length + 1 :].reshape(length, length) - np.outer(s, s)


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """One row per vector and principal component: ``key``, ``component`` (from
    1, by falling variance), ``n`` (vectors), ``deviation`` (n**2 times the
    squared distance from the mean), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the
    covariance of all whitened values is from the identity, at most).

    Parts count in steps of 1/1024, rounded down; ``deviation`` is in steps, too.
    Left out are vectors that are null or empty, hold null, NaN, infinite or
    larger parts than LARGEST_PART, or have another length than most. Repeated
    rows count each. Directions without variance give no component, so equal
    vectors, a single one or none give no rows.
    """
    spark, kind = df.sparkSession, df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.size("vector") > 0).where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST_PART)))
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    nothing = spark.createDataFrame([], f"key {kind}, {WHITENED}").withColumnRenamed("key", key)
    if usual is None:
        return nothing
    rows = rows.where(F.size("vector") == usual.length)
    n, sums, matrix = scatter(rows, usual.length)
    trace = int(np.trace(matrix))
    if not trace:
        return nothing
    roots = largest_roots(characteristic_polynomial(spark, matrix), components, trace + 1)
    # The matrix is n**2 times the covariance.
    spreads = np.array([root / 2**FRACTION_BITS for root in roots]) ** 0.5
    axes = (eigenvectors(matrix, roots).astype(np.float64) / spreads[:, None]).T

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                # Python integers, as these outgrow 64 bits.
                apart = n * whole_parts(batch["vector"]).astype(object) - sums
                deviation = [Decimal(d) for d in (apart * apart).sum(1)]
                yield pd.DataFrame({"key": batch["key"], "deviation": deviation, "whitened": list(apart.astype(np.float64) @ axes)})

    path = work_path(spark, "whitened")
    rows.mapInPandas(project, f"key {kind}, deviation decimal(38,0), whitened array<double>").write.parquet(path)
    found = spark.read.parquet(path)
    pairs = [(i, j) for i in range(len(roots)) for j in range(i + 1)]
    errors = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - int(i == j)) for i, j in pairs]
    error = max(found.agg(*errors).first())
    explained = F.array(*[F.lit(root / (trace << FRACTION_BITS)) for root in roots])
    return found.select("key", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("key").alias(key),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
