"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, and each has a table from its value to the codes that have it.
A search looks at the values within a radius of the query's own in one segment after the
other, then widens the radius. Once all segments were searched to radius r, every code
within ``segments * (r + 1) - 1`` bits has been seen, and the search ends as soon as the
k-th best distance found lies within what has been covered.

Codes are packed into blocks of fixed size, each searched by one task for each block of
queries. Equal codes are searched once, and of all their ids only the k smallest can be
among a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_BITS = 16
BLOCK_CODES = 1 << 16
BLOCK_QUERIES = 1 << 12


def sign_code(vector: Column | str) -> Column:
    """64-bit code of a vector: bit i is set where element i is positive, elements beyond the 64th fold back.

    Null for a null vector.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), (i % 64).cast("int"))).otherwise(F.lit(0).cast("bigint")))
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b))


class SegmentTables:
    """The codes of one block, with a table per 16-bit segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order, self.starts = [], []
        for values in self._segments(codes):
            order = np.argsort(values, kind="stable")
            self.order.append(order)
            self.starts.append(np.searchsorted(values[order], np.arange((1 << SEGMENT_BITS) + 1)))

    @staticmethod
    def _segments(codes: np.ndarray) -> list[np.ndarray]:
        mask = np.uint64((1 << SEGMENT_BITS) - 1)
        return [(codes >> np.uint64(shift) & mask).astype(np.int64) for shift in range(0, 64, SEGMENT_BITS)]

    def nearest(self, query: np.uint64, k: int, masks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of every code no farther than the k-th nearest; all codes if there are fewer."""
        values = [int(v[0]) for v in self._segments(np.array([query]))]
        seen = np.zeros(len(self.codes), bool)
        found, distance = np.empty(0, np.int64), np.empty(0, np.int64)
        covered = -1
        for radius in range(SEGMENT_BITS + 1):
            for order, starts, value in zip(self.order, self.starts, values, strict=True):
                near = masks[radius] ^ value
                low, size = starts[near], starts[near + 1] - starts[near]
                at = order[np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())]
                at = at[~seen[at]]
                seen[at] = True
                found = np.r_[found, at]
                distance = np.r_[distance, np.bitwise_count(self.codes[at] ^ query).astype(np.int64)]
                # One more bit is covered with every segment searched to this radius.
                covered += 1
                if len(found) >= k:
                    worst = np.partition(distance, k - 1)[k - 1]
                    if worst <= covered:
                        return found[distance <= worst], distance[distance <= worst]
        return found, distance


def radius_masks() -> list[np.ndarray]:
    """For each radius, all segment values with so many bits set."""
    bits = [1 << i for i in range(SEGMENT_BITS)]
    return [np.array([sum(c) for c in combinations(bits, r)], np.int64) for r in range(SEGMENT_BITS + 1)]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "id", code_col: str = "code") -> DataFrame:
    """``(query_id, rank, neighbour_id, distance)``: the ``k`` nearest rows of ``codes`` for every query.

    Both tables have an id and a 64-bit code. Ties go to the smaller id and a query's own id
    is left out. Rows without a code or an id are neither found nor answered; a repeated row
    counts once. Fewer than ``k`` neighbours come back where the table has no more.
    """
    base = codes.select(F.col(id_col).alias("id"), F.col(code_col).alias("code")).dropna().distinct()
    by_id = Window.partitionBy("code").orderBy("id")
    members = base.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1).drop("n")
    asked = queries.select(F.col(id_col).alias("query_id"), F.col(code_col).alias("code")).dropna().distinct()
    distinct = asked.select("code").distinct()
    grid = _blocks(members.select("code").distinct(), "codes", BLOCK_CODES).crossJoin(
        _blocks(distinct, "queries", BLOCK_QUERIES)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = radius_masks()
        for batch in batches:
            for own, wanted in zip(batch.column(0), batch.column(1), strict=True):
                tables = SegmentTables(np.sort(own.values.to_numpy().astype(np.uint64)))
                for query in wanted.values.to_numpy().astype(np.uint64):
                    at, distance = tables.nearest(query, k + 1, masks)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "code": np.full(len(at), query).astype(np.int64),
                            "near": tables.codes[at].astype(np.int64),
                            "distance": distance,
                        }
                    )

    # A block may return more codes than k where distances tie; the ids decide below.
    near = grid.repartition(F.xxhash64("codes", "queries")).mapInArrow(search, "code bigint, near bigint, distance bigint")
    best = Window.partitionBy("code").orderBy("distance", "id")
    ranked = (
        near.join(members.withColumnRenamed("code", "near"), "near")
        .withColumn("n", F.row_number().over(best))
        .where(F.col("n") <= k + 1)
        .drop("n", "near")
    )
    own_best = Window.partitionBy("query_id", "code").orderBy("distance", "id")
    return (
        asked.join(ranked, "code")
        .where(F.col("query_id") != F.col("id"))
        .withColumn("rank", F.row_number().over(own_best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias("neighbour_id"), "distance")
    )


def _blocks(codes: DataFrame, name: str, size: int) -> DataFrame:
    """The distinct codes packed into arrays of about ``size``."""
    blocks = max(1, -(-codes.count() // size))
    return codes.groupBy(F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block")).agg(F.collect_list("code").alias(name)).drop("block")
