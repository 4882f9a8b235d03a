"""Exact overlaps of shingle sets that an earlier step has brought together.

Sets are rows ``(set_id, n, grams)``, one for each: an id made from the set, its size and its
sorted 64-bit shingle hashes, packed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shingles import WordHashes, shingle_set
from tallyhouse.llm.tables import rows_at_once, stored

ROWS_AT_ONCE = 1000

# What one block of a family may hold: sets, and shingles in all of them.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 2_000_000
# Shingles of the common order whose overlaps are counted at a time.
SLICE_SHINGLES = 4096


def set_hash(grams: np.ndarray) -> int:
    """The signed 64-bit id of a shingle set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).astype(np.int64))


def read_sets(docs: DataFrame, id_col: str, text_col: str, words: int, wanted: DataFrame) -> DataFrame:
    """``(set_id, n, grams)`` of the ``wanted(set_id, id)`` sets, one row each.

    They are read again from the texts, which are smaller than the shingles of all documents.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), hashes, words) for text in batch["text"]]
            packed = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_pydict({"set_id": [set_hash(s) for s in sets], "n": [len(s) for s in sets], "grams": packed})

    texts = docs.select(F.col(id_col).alias("own"), F.col(text_col).cast("binary").alias("text"))
    held = texts.join(wanted.select("id"), F.col("own").eqNullSafe(F.col("id")), "left_semi").select("text")
    with rows_at_once(docs.sparkSession, ROWS_AT_ONCE):
        found = held.mapInArrow(read, "set_id bigint, n bigint, grams binary")
        return stored(found.groupBy("set_id").agg(F.first("n").alias("n"), F.first("grams").alias("grams")), "sets-met")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs(a, b)`` whose sets overlap in at least ``percent`` of their union."""

    @F.arrow_udf("bigint")
    def common(a: pa.Array, b: pa.Array) -> pa.Array:
        counts = [
            len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), True))
            for x, y in zip(a, b, strict=True)
        ]
        return pa.array(counts, pa.int64())

    left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
    near = (100 * F.least("n_a", "n_b")) >= (percent * F.greatest("n_a", "n_b"))
    both = pairs.join(left, "a").join(right, "b").where(near).withColumn("common", common("grams_a", "grams_b"))
    return both.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def block_links(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """``(set_id, least)``: each set with the smallest set that links within its blocks reach.

    ``families(node, component)`` says which sets to compare with each other. A family too large
    for one block is cut into several, by sets and by shingles, and each pair of blocks is one
    group; no pair of sets is written out.
    """
    members = families.select(F.col("node").alias("set_id"), F.col("component").alias("family"))
    one = sets.join(members, "set_id")
    sizes = one.groupBy("family").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    placed = one.join(sizes.select("family", blocks.alias("blocks")), "family").withColumn(
        "block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    )
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("block")) | (F.col("blocks") == 1))
    groups = placed.withColumn("other", F.explode(others)).select(
        "family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "set_id", "n", "grams"
    )

    def compare(group: pa.Table) -> pa.Table:
        ids, n = group["set_id"].to_numpy(), group["n"].to_numpy()
        grams = [np.frombuffer(g.as_buffer(), np.uint64) for g in group["grams"]]
        return pa.table({"set_id": ids, "least": least_reached(linked(grams, n, percent), ids)})

    return groups.groupBy("family", "i", "j").applyInArrow(compare, "set_id bigint, least bigint")


def linked(grams: list[np.ndarray], n: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of the given sets link: a symmetric matrix without its diagonal.

    The common order of all shingles is cut into slices; partial overlaps are counted in each
    and summed per pair.
    """
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    _, gram = np.unique(np.concatenate(grams), return_inverse=True)
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    overlap = np.zeros((len(grams), len(grams)), np.float32)
    for start in range(0, int(gram[-1]) + 1, SLICE_SHINGLES):
        low, high = np.searchsorted(gram, (start, start + SLICE_SHINGLES))
        part = np.zeros((len(grams), SLICE_SHINGLES), np.float32)
        part[owner[low:high], gram[low:high] - start] = 1
        overlap += part @ part.T
    common = overlap.astype(np.int64)
    found = 100 * common >= percent * (n[:, None] + n - common)
    np.fill_diagonal(found, False)
    return found


def least_reached(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every row, the smallest id that its links reach."""
    least, open_rows = np.empty_like(ids), np.ones(len(ids), bool)
    for start in np.argsort(ids):
        if open_rows[start]:
            front = np.array([start])
            while len(front):
                open_rows[front] = False
                least[front] = ids[start]
                front = np.flatnonzero(links[front].any(axis=0) & open_rows)
    return least
