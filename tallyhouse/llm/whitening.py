"""Whitening of embeddings: their leading principal components, scaled to variance 1.

Vectors are given as whole numbers (fixed point), so that sums and distances are exact. Mean and
covariance are taken over the distinct vectors: partial sums are made in tasks and added by Spark,
and only the covariance, as wide as one vector, reaches the driver, where
:mod:`tallyhouse.llm.spectrum` finds its eigenvectors. Every vector is then projected where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.spectrum import leading_pairs
from tallyhouse.llm.tables import stored

COMPONENTS = 16
LARGEST_LONG = 9.2e18


@dataclass(frozen=True)
class Centre:
    """The mean of ``n`` whole-number vectors with exact sums, split in whole and fraction to lose no digits."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, n: int, sums: list[int]) -> Centre:
        whole = [round(s / n) for s in sums]
        return cls(n, np.array(whole, np.int64), np.array([s - n * w for s, w in zip(sums, whole, strict=True)], np.int64))

    def centred(self, points: np.ndarray) -> np.ndarray:
        return (points - self.whole).astype(np.float64) - self.rest / self.n

    def deviations(self, points: np.ndarray) -> pa.Array:
        """Sum over dimensions of ``(n * x - sum)²``, exact; null where a long can't hold it."""
        apart = self.n * (points - self.whole) - self.rest
        fits = (apart.astype(np.float64) ** 2).sum(axis=1) < LARGEST_LONG
        return pa.array((apart * apart).sum(axis=1), pa.int64(), mask=~fits)


def whiten(vectors: DataFrame, id_col: str, vector_col: str, components: int = COMPONENTS) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)``, a row per vector and component.

    ``vector_col`` is ``array<bigint>`` without nulls. ``n`` is the number of distinct vectors,
    ``deviation`` the squared distance from their mean times n², ``explained`` the component's share
    of all variance, and ``identity_error`` how far the covariance of the whitened distinct vectors is
    from the identity, measured on them. A null vector is left out; one shorter than the longest counts
    as ending in zeros. Repeated rows are all returned but weigh once. Directions without variance have
    no component, so a table of equal vectors, or an empty one, gives no rows.
    """
    given = vectors.where(F.col(vector_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).alias("x"))
    width = given.agg(F.max(F.size("x"))).first()[0] or 0
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("x")))
    given = given.withColumn("x", padded)
    distinct = stored(given.select("x").distinct(), "whitening-fit")
    centre = _centre(distinct, width)
    covariance = _second_moments(distinct, centre, np.eye(width))
    values, axes = leading_pairs(covariance, components)
    scaled = axes / np.sqrt(values)
    error = float(np.abs(_second_moments(distinct, centre, scaled) - np.eye(len(values))).max(initial=0))
    share = values / np.trace(covariance) if len(values) else values
    kind = vectors.schema[id_col].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            points = _points(batch["x"], width)
            rows = pa.array(np.repeat(np.arange(len(points)), k))
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"].take(rows),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(points)),
                    "n": np.full(len(rows), centre.n, np.int64),
                    "deviation": centre.deviations(points).take(rows),
                    "whitened": (centre.centred(points) @ scaled).ravel(),
                    "explained": np.tile(share, len(points)),
                    "identity_error": np.full(len(rows), error),
                }
            )

    out = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    return given.mapInArrow(project, f"id {kind}, {out}").withColumnRenamed("id", id_col)


def _points(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _centre(points: DataFrame, width: int) -> Centre:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _points(batch["x"], width).sum(axis=0)
            yield pa.RecordBatch.from_pydict({"place": np.arange(width), "total": sums})

    sums = points.mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    total = dict(sums.collect())
    n = points.count()
    return Centre.of(max(n, 1), [int(total.get(i, 0)) for i in range(width)])


def _second_moments(points: DataFrame, centre: Centre, axes: np.ndarray) -> np.ndarray:
    """The covariance of the centred ``points`` along ``axes``."""
    width, wide = axes.shape
    upper = np.triu_indices(wide)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((wide, wide))
        for batch in batches:
            along = centre.centred(_points(batch["x"], width)) @ axes
            total += along.T @ along
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(upper[0])), "total": total[upper]})

    sums = points.mapInArrow(multiply, "place bigint, total double").groupBy("place").agg(F.sum("total")).collect()
    out = np.zeros((wide, wide))
    for place, total in sums:
        i, j = upper[0][place], upper[1][place]
        out[i, j] = out[j, i] = total / centre.n
    return out
