"""Whitening of embeddings by principal components, fitted with shifted CholeskyQR.

Components become long grid values first, so counts, sums and centred rows are exact.  The fit uses every
distinct grid vector once: thousands of copies weigh as much as one row.

Each pass over the fit list adds up the Gram matrix of the centred rows, orthogonalised by the triangular
factors found so far, and its Cholesky factor joins them.  The first Gram matrix gets a small shift, so that
rounding can't make it indefinite; the following passes repair what the shift left over.  The product R of all
factors has the singular values and right vectors of the centred rows, so its small SVD gives the components
without ever squaring their condition.  Only sums of one vector's width squared reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.texts import list_array, written

# Grid values are floor(GRID * component) + OFFSET.
GRID, OFFSET = 64, 1_000_000
COMPONENTS = 16
# Larger components count as not finite: exact sums need room for their grid values times the number of rows.
LARGEST = float(1 << 24)
BLOCK_ROWS = 8_192
# A pass over the fit list gives one sum per task, so this bounds what one group adds up.
FIT_TASKS = 2_048
# Singular values below this share of the largest are rounding noise.
RANK_TOLERANCE = 1e-11


def grid_vector(vector: Column) -> Column:
    """The grid values of a vector; null if it is null or holds a null, non-finite or huge component."""
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))
    grid = F.transform(vector, lambda c: F.floor(c.cast("double") * GRID).cast("bigint") + OFFSET)
    return F.when(vector.isNotNull() & whole, grid)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The column x of each batch as rows of a table."""
    for batch in batches:
        values = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        for start in range(0, len(values), BLOCK_ROWS):
            yield values[start:start + BLOCK_ROWS]


def _summed(fit: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of ``fit`` of the table that ``measure`` makes of one, added up in Spark."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches, width):
            part = measure(block)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), list_array(list(total), total.dtype)],
                                             ["line", "part"])

    def combined(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": rows["line"].iloc[:1], "part": [np.sum(np.stack(rows["part"].to_list()), 0)]})

    kind = "bigint" if measure(np.zeros((1, width), np.int64)).dtype == np.int64 else "double"
    schema = f"line bigint, part array<{kind}>"
    lines = fit.coalesce(FIT_TASKS).mapInArrow(partial, schema).groupBy("line").applyInPandas(combined, schema).collect()
    return np.array([row.part for row in sorted(lines)])


def _orthogonal(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn."""
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def triangular_factor(fit: DataFrame, count: int, sums: np.ndarray, passes: int = 6) -> np.ndarray:
    """R of the QR decomposition of the centred rows of ``fit``, which has ``count`` rows with ``sums``."""
    width = len(sums)
    factors: list[np.ndarray] = []
    product = np.eye(width)
    # Rounding grows with the longest chain of additions: rows in a block, then blocks.
    chain = min(count, BLOCK_ROWS) + count // BLOCK_ROWS
    while len(factors) < passes:
        def gram(block: np.ndarray, done: tuple = tuple(factors)) -> np.ndarray:
            rows = _orthogonal((count * block - sums) / count, done)
            return rows.T @ rows

        total = _summed(fit, width, gram)
        shift = 11 * width * (chain + width + 1) * np.finfo(float).eps / 2 * np.linalg.norm(total, 2)
        if not shift:
            return np.zeros((width, width))
        try:
            factor = np.linalg.cholesky(total + (0 if factors else shift) * np.eye(width)).T
        except np.linalg.LinAlgError:
            # Constant or dependent dimensions leave no direction to normalise.
            factor = np.linalg.cholesky(total + shift * np.eye(width)).T
        factors.append(factor)
        product = factor @ product
        # Orthonormal but for missing directions: applying the matrix twice changes nothing.
        if np.abs(total @ total - total).max() < 1e-8:
            break
    return product


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Rows of ``vectors`` (vec_id, embedding) projected on their first principal components, scaled to variance 1.

    Returns vec_id, component (from 1), n (distinct grid vectors), deviation (decimal: exact sum of (n * x - S)^2
    over the dimensions, S being their sums), whitened, explained (the component's share of all variance) and
    identity_error (the largest entry by which the covariance of whitened differs from the identity).

    Rows whose vector is null, empty or holds a null, non-finite or huge component take no part.  Repeated rows
    are returned as often as they come.  Vectors of different lengths are fitted apart, each with its own n.
    Directions without variance are no components, so a table of equal vectors gives no rows.
    """
    grid = vectors.select("vec_id", grid_vector(F.col("embedding")).alias("x")).where(F.size("x") > 0)
    fit = written(grid.select("x").distinct(), "whitening-fit")
    widths = [row[0] for row in fit.select(F.size("x")).distinct().collect()]
    parts = [_whitened(grid.where(F.size("x") == width), fit.where(F.size("x") == width), width, components)
             for width in sorted(widths)]
    result = vectors.sparkSession.createDataFrame([], OUTPUT)
    for part in parts:
        result = result.unionByName(part)
    return result


OUTPUT = ("vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, "
          "identity_error double")


def _whitened(grid: DataFrame, fit: DataFrame, width: int, components: int) -> DataFrame:
    totals = _summed(fit, width, lambda block: np.stack([block.sum(0), np.full(width, len(block), np.int64)]))
    sums, count = totals[0], int(totals[1][0])
    _, sizes, directions = np.linalg.svd(triangular_factor(fit, count, sums))
    kept = int((sizes[:components] > RANK_TOLERANCE * sizes[0]).sum()) if sizes[0] else 0
    explained = sizes[:kept] ** 2 / max((sizes ** 2).sum(), np.finfo(float).tiny)
    # Columns that turn a centred row into its whitened components.
    projection = directions[:kept].T / (sizes[:kept] / np.sqrt(count))

    def covariance(block: np.ndarray) -> np.ndarray:
        rows = (count * block - sums) / count @ projection
        return rows.T @ rows / count

    error = float(np.abs(_summed(fit, width, covariance) - np.eye(kept)).max()) if kept else 0.0

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                rows = count * np.concatenate(list(_blocks([part], width))) - sums
                # Squares of large numbers leave 64 bits, so those are added up as Python integers.
                wide = width * float(np.abs(rows).max()) ** 2 >= 2.0 ** 62
                deviation = np.square(rows.astype(object) if wide else rows).sum(1).tolist()
                each = np.repeat(np.arange(len(part)), kept)
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(part))),
                    pa.array(np.full(len(each), count)),
                    pa.array([Decimal(d) for d in deviation], pa.decimal128(38, 0)).take(pa.array(each)),
                    pa.array((rows / count @ projection).ravel()),
                    pa.array(np.tile(explained, len(part))),
                    pa.array(np.full(len(each), error)),
                ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.mapInArrow(projected, OUTPUT) if kept else grid.sparkSession.createDataFrame([], OUTPUT)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first sixteen whitened components of every embedding."""
    result = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return result.withColumn("deviation", F.col("deviation").cast("bigint"))
