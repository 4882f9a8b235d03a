"""Order documents along a Hilbert curve over their metadata and cut the order into shards.

Each dimension is quantised to equally full steps. Neighbours on the curve are close in all
dimensions, so each shard spans a small range of each, and readers skip shards by any of
them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.llm.tables import stored
from tallyhouse.operators.keys import number_rows
from tallyhouse.session import cut_lineage

CURVE_BITS = 5


def hilbert_index(steps: list[np.ndarray], bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points whose coordinates have ``bits`` bits each."""
    x = [np.array(s, np.int64) for s in steps]
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations, from the coarsest cells to the finest
        low = q - 1
        for i in range(len(x)):
            flip = (x[i] & q) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[i]
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    q = top
    while q > 1:
        turned = np.where(x[-1] & q, turned ^ (q - 1), turned)
        q >>= 1
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for value in x:
            index = index << 1 | ((value ^ turned) >> bit & 1)
    return index


def ranked(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the strings of column ``name`` replaced by their places among all its distinct ones; null stays null."""
    # Stored, so that Spark knows its size and sends a small table to the rows instead of shuffling them.
    places = stored(number_rows(rows.select(name).dropna().distinct(), [name], -1, "__place"), "places")
    return rows.join(places, name, "left").drop(name).withColumnRenamed("__place", name)


def curve_shards(
    docs: DataFrame, dimensions: Sequence[Column], shards: int, tie_break: Sequence[str], bits: int = CURVE_BITS
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot``, its place there from 0.

    ``dimensions`` are numbers or strings over ``docs``; nulls take the lowest step. Shard
    sizes differ by one row at most. ``tie_break`` columns order the rows of one cell of the
    curve, so that a cell with very many rows is sorted by many tasks; only rows that agree
    in them and in every dimension may change places between runs.
    """
    names = [f"__dimension_{i}" for i in range(len(dimensions))]
    valued = cut_lineage(docs.select("*", *[d.alias(n) for d, n in zip(dimensions, names, strict=True)]))
    for name in names:
        if isinstance(valued.schema[name].dataType, StringType):
            valued = ranked(valued, name)
    valued = valued.withColumns({n: F.col(n).cast("double") for n in names})
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = valued.agg(*[F.percentile_approx(n, cuts, 10_000).alias(n) for n in names]).first()
    edges = [np.unique(found[n] or []) for n in names]

    @F.arrow_udf("bigint")
    def position(*values: pa.Array) -> pa.Array:
        steps = []
        for value, edge in zip(values, edges, strict=True):
            number = value.to_numpy(zero_copy_only=False).astype(float)
            steps.append(np.where(np.isnan(number), 0, np.searchsorted(edge, number, side="left")))
        return pa.array(hilbert_index(steps, bits))

    placed = valued.withColumn("__curve", position(*names)).drop(*names)
    numbered = number_rows(placed, ["__curve", *tie_break], -1, "__number")
    total = numbered.count()
    first = F.expr(f"(__shard * {total} + {shards - 1}) div {shards}")
    return (
        numbered.withColumn("__shard", F.expr(f"__number * {shards} div {max(total, 1)}"))
        .withColumn("slot", F.col("__number") - first)
        .withColumn("shard", F.col("__shard").cast("int"))
        .drop("__curve", "__number", "__shard")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as Parquet files of its own folder, in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
