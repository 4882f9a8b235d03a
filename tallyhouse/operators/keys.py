"""Consecutive numbers for rows in a fixed order, without a single-task sort.

Parquet tables have no identity columns. Surrogate keys are consecutive integers after
the largest existing key, in a fixed order, and existing keys never change. Rows are
range-partitioned on the order, materialised, and numbered by their partition's offset
(the row counts of all earlier partitions) plus their place in the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import cut_lineage

# monotonically_increasing_id() keeps the partition above this bit and the place below it.
PARTITION_SHIFT = 33


def max_key(df: DataFrame, key: str) -> int:
    """Largest existing key, 0 for an empty table (one scalar to the driver)."""
    row = df.agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def number_rows(df: DataFrame, order: Sequence[str | Column], base: int, name: str) -> DataFrame:
    """Number ``df`` ``base + 1, base + 2, ...`` in ``order``, as bigint column ``name``.

    ``order`` should tell rows apart, so that the numbers do not depend on how the set is
    computed; a value that many rows share must be followed by columns that split it, or
    its rows meet in one task. Only one count per partition reaches the driver.
    """
    ranged = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order))
    placed = ranged.withColumn("__row_place", F.monotonically_increasing_id())
    part = F.shiftright("__row_place", PARTITION_SHIFT).cast("int")
    sizes = {r["p"]: r["n"] for r in placed.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, seen = [], base
    for p in range(max(sizes, default=0) + 1):
        offsets.append(str(seen))
        seen += sizes.get(p, 0)
    offset = F.element_at(F.split(F.lit(",".join(offsets)), ",").cast("array<bigint>"), part + 1)
    place = F.col("__row_place").bitwiseAND(F.lit((1 << PARTITION_SHIFT) - 1))
    return placed.withColumn(name, offset + place + 1).drop("__row_place")
