"""Join helpers that spread hot keys.

Whether a join side is broadcast is left to Spark: the planner knows the bytes of a
stored table, and AQE the measured bytes of a derived one.

:func:`salted_join` handles a key that holds a large share of the big side (one
merchant may carry a third of all payments): rows of hot keys are spread over
``buckets`` salt values, and only the matching small-side rows are replicated,
so no task receives a whole hot key. Hot keys are found exactly, by counting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def hot_keys(df: DataFrame, keys: Sequence[str], share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the rows of ``df``.

    At most ``1 / share`` keys can qualify, so the result is bounded and safe to
    broadcast. Counting uses partial aggregation, so the hot keys themselves do not
    skew it.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("t")).first()["t"] or 0
    threshold = max(1, int(total * share))
    return counts.where(F.col("_n") >= threshold).select(*keys)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys`` with hot keys spread over salts.

    ``small`` must have at most one row per key combination for ``how='left'`` to
    keep its meaning; it is replicated ``buckets`` times for hot keys only.
    """
    keys = list(keys)
    if hot is None:
        hot = hot_keys(big, keys)
    hot_flag = F.broadcast(hot.select(*keys).distinct().withColumn("_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(x) for x in big.columns])
    salted_big = big.join(hot_flag, keys, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    salted_small = (
        small.join(hot_flag, keys, "left")
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
        )
        .drop("_hot")
    )
    return salted_big.join(salted_small, keys + ["_salt"], how).drop("_salt")


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join a large input to a lookup keyed by ``keys`` (at most one row per key).

    Without ``hot`` this is a plain equi-join: Spark broadcasts the lookup when its
    estimated or, under AQE, measured size is below the broadcast threshold, and
    otherwise sort-merge joins with skewed partitions split at runtime. Counting a
    derived lookup up front would run its whole plan twice. When the caller
    already knows the hot keys (from counts it has materialised), they are salted.
    """
    if hot is None:
        return big.join(small, list(keys), how)
    return salted_join(big, small, keys, how, hot=hot)
