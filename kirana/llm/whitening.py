"""Whitening of embeddings, with every distinct vector worked on once.

Vectors of whole numbers that are equal are grouped first.  The covariance is then a sum over
distinct vectors: each task multiplies its centred vectors, weighted by their number of copies
(or by one), and Spark adds up the products, one number per pair of dimensions.  Each
distinct vector is projected on the covariance's eigenvectors, scaled to variance one, and
the result is given back to all rows that hold the vector.

The driver holds tables of dimension times dimension only.

Defined results: vectors that are null, or hold an entry that is null, not finite or of 2 ** 31
or more, are left out, as are vectors that differ in length from most (of equally frequent
lengths, the greatest stays).  Directions without variance have no component, so equal vectors
alone, or an empty table, yield no rows.  Repeated rows and ids are each returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.tables import given_back, saved
from kirana.sources.tables import read_table

COMPONENTS = 32
GRID = 64
SHIFT = 1_000_000
#: Entries of vectors that a task works on at once.
SLICE = 1 << 21


@dataclass(frozen=True)
class Whitening:
    n: int                    # vectors in the fit, copies included if they count
    sums: np.ndarray          # per dimension
    axes: np.ndarray          # dimensions x components
    variances: np.ndarray     # per component, falling
    explained: np.ndarray     # share of the total variance


def on_grid(vector: Column, grid: int = GRID, shift: int = SHIFT) -> Column:
    """The vector in whole steps of 1 / ``grid``, moved up by ``shift``; null if it can't be used."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0**31, F.lit(False)) & ~F.isnan(c.cast("double")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * grid) + shift))


def _slices(batches: Iterator[pa.RecordBatch], *more: str) -> Iterator[tuple[np.ndarray, ...]]:
    """The vectors of some rows as a matrix, and those rows' other columns."""
    for batch in batches:
        if not batch.num_rows:
            continue
        width = len(batch.column("vector")[0])
        step = max(1, SLICE // max(1, width))
        for first in range(0, batch.num_rows, step):
            part = batch.slice(first, step)
            yield (part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, width),
                   *(part.column(c).to_numpy(zero_copy_only=False) for c in more))


def _added_up(table: DataFrame, of_slice: Callable[..., np.ndarray], shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum of an array that each slice of ``table`` yields."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_slice(*found) for found in _slices(batches, "weight"))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = table.select("vector", "weight").mapInArrow(run, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(int(np.prod(shape)), dtype=np.int64 if kind == "bigint" else np.float64)
    for row in cells.collect():
        total[row["cell"]] = row["value"]
    return total.reshape(shape)


def fit(distinct: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Means and main axes of ``distinct``: ``vector`` (of ``width`` whole numbers) and ``weight``."""
    n = int(distinct.agg(F.sum("weight")).first()[0])
    sums = _added_up(distinct, lambda x, w: w @ x, (width,), "bigint")
    # Centred as whole numbers, so that a large common shift costs no digits.
    centred = lambda x: (n * x - sums) / n
    products = _added_up(distinct, lambda x, w: centred(x).T @ (centred(x) * w[:, None]), (width, width), "double")
    covariance = products / n
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > max(variances.max(initial=0.0), 0.0) * 1e-11]
    return Whitening(n, sums, axes[:, order], variances[order], variances[order] / max(np.trace(covariance), 1e-300))


def project(distinct: DataFrame, model: Whitening) -> DataFrame:
    """Add ``deviation``, the sum of squares of n * vector - sums (null if it is no 64-bit number), and
    ``whitened``, one number per component."""
    kept = [c for c in distinct.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations, values = [], []
            for (x,) in _slices(iter([batch])):
                apart = model.n * x - model.sums
                fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                deviations.append(pa.array((apart * apart).sum(axis=1), mask=~fits))
                values.append((apart / model.n) @ (model.axes / np.sqrt(model.variances)))
            if values:
                flat = np.concatenate(values)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]), pa.array(flat.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.concat_arrays(deviations), lists], names=[*kept, "deviation", "whitened"])

    schema = distinct.withColumns({"deviation": F.lit(None).cast("long"), "whitened": F.array(F.lit(0.0))}).schema
    return distinct.mapInArrow(run, schema)


def identity_error(projected: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most, in any entry."""
    k = len(model.variances)
    table = projected.select(F.col("whitened").alias("vector"), "weight")
    means = _added_up(table, lambda y, w: w @ y, (k,), "double") / model.n
    products = _added_up(table, lambda y, w: (y - means).T @ ((y - means) * w[:, None]), (k, k), "double")
    return float(np.abs(products / model.n - np.eye(k)).max())


def whiten(df: DataFrame, vector: str, components: int = COMPONENTS, count_copies: bool = True) -> tuple[DataFrame, Whitening | None, float | None]:
    """``df`` with ``deviation`` and ``whitened`` for every row whose ``vector`` of whole numbers can be
    used; the model; and its ``identity_error``.  Copies of a vector count each, or once.  Columns of
    ``df`` with those two names are replaced."""
    usable = df.withColumn("_vector", F.col(vector)).where(F.col("_vector").isNotNull())
    distinct = saved(usable.groupBy(F.col("_vector").alias("vector")).agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "weight", F.col("copies") if count_copies else F.lit(1).cast("long")), "distinct-vectors")
    most = distinct.groupBy(F.size("vector").alias("width")).agg(F.sum("copies").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    nothing = df.withColumns({"deviation": F.lit(None).cast("long"), "whitened": F.array(F.lit(0.0))}).where("false")
    if not most or not most["width"]:
        return nothing, None, None
    distinct = distinct.where(F.size("vector") == most["width"])
    model = fit(distinct, most["width"], components)
    if not len(model.variances):
        return nothing, model, None
    projected = saved(project(distinct, model), "whitened-vectors")
    own = projected.select(F.col("vector").alias("_vector"), F.col("copies").alias("_copies"), "deviation", "whitened")
    clash = [c for c in ("deviation", "whitened") if c in df.columns]
    back = given_back(usable.drop(*clash), own, "_vector", "_copies").drop("_vector", "_copies")
    return back, model, identity_error(projected, model)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 32 whitened components of every row of ``embeddings``, on a grid of 1/64, one row each."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", on_grid(F.col("embedding")).alias("x"))
    rows, model, error = whiten(vectors, "x")
    shares = F.array(*[F.lit(float(s)) for s in model.explained]) if model and len(model.explained) else F.array(F.lit(0.0))
    each = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened"))
    return each.select("vec_id", (F.col("_place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
                       "whitened", F.get(shares, F.col("_place")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
