"""Near-duplicate documents by MinHash with tensored banding.

A table of plain banding is keyed by eight minhashes of a document, and 256 tables would take
2048 of them. Here two collections of 16 short keys, of four minhashes each, are computed, and
every pair of one key from each collection is the key of one table: 256 tables from 128
minhashes. Two sets with a similarity of 0.8 share a table with a probability of 0.9996, two with
0.3 with one of 0.015.

A short key that one set alone holds cannot bring it together with another, so only shared short
keys are paired. In each table bucket the sets are compared with the bucket's smallest one, by
their whole shingle sets. Where that leaves a bucket in several components, all its sets are
compared with each other, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.overlaps import block_links, read_sets, set_hash, similar_pairs
from tallyhouse.llm.shingles import WordHashes, shingle_set
from tallyhouse.llm.tables import rows_at_once, stored

SHINGLE_WORDS = 2
SHORT_KEYS = 16
KEY_HASHES = 4
# Shingles hashed at a time, which bounds what a very long text takes of a worker's memory.
HASH_AT_ONCE = 8192
ROWS_AT_ONCE = 1000


def near_duplicate_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    Two documents link when their sets of ``words``-word shingles overlap in at least ``percent``
    of their union; ``component_id`` is the smallest id that links reach, and ``kept`` marks the
    row that has it. A null or blank text has no shingles and links with nothing. Repeated rows
    link like any equal texts, so all rows with the smallest id are kept; a null id is never a
    component's id unless all its rows lack one. Other columns of ``docs`` are not read.
    """
    sets = keyed_sets(docs, id_col, text_col, words)
    led = table_buckets(sets)
    met = stored(led.where("leader != high").drop("high"), "minhash-met")
    wanted = sets.join(met.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(F.min("id").alias("id"))
    component = component_of_sets(read_sets(docs, id_col, text_col, words, wanted), met, percent)
    labelled = sets.select("id", "set_id", "n").join(component, "set_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
    smallest = labelled.where("n > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    reached = F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id"))
    return labelled.join(smallest, "component", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        reached.alias("component_id"),
        reached.eqNullSafe(F.col("id")).alias("kept"),
    )


def keyed_sets(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``(id, set_id, n, first, second)``: each row's shingle set by its hash and size, and its two collections of short keys."""
    kind = docs.schema[id_col].dataType.simpleString()
    factors = hash_factors()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), hashes, words) for text in batch["text"]]
            keys = [short_keys(s, factors) for s in sets]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"],
                    "set_id": [set_hash(s) for s in sets],
                    "n": np.array([len(s) for s in sets], np.int64),
                    "first": pa.array([k[:SHORT_KEYS] for k in keys], pa.list_(pa.int64())),
                    "second": pa.array([k[SHORT_KEYS:] for k in keys], pa.list_(pa.int64())),
                }
            )

    columns = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    with rows_at_once(docs.sparkSession, ROWS_AT_ONCE):
        return stored(
            columns.mapInArrow(read, f"id {kind}, set_id bigint, n bigint, first array<bigint>, second array<bigint>"),
            "minhash-sets",
        )


def hash_factors() -> np.ndarray:
    """Odd multipliers, one per minhash, the same in every run."""
    return np.random.default_rng(11).integers(0, 1 << 63, 2 * SHORT_KEYS * KEY_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def short_keys(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The short keys of both collections, each a hash of its place and its minhashes; none for an empty set."""
    if not len(grams):
        return np.empty(0, np.int64)
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), HASH_AT_ONCE):
        np.minimum(least, (grams[start : start + HASH_AT_ONCE, None] * factors).min(axis=0), out=least)
    key = np.arange(2 * SHORT_KEYS, dtype=np.uint64)
    for part in least.reshape(-1, KEY_HASHES).T:
        key = (key ^ part) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    return key.astype(np.int64)


def table_buckets(sets: DataFrame) -> DataFrame:
    """``(bucket, set_id, leader, high, size)`` for every table bucket of a set that may hold another one too.

    ``leader`` and ``high`` are the bucket's smallest and largest set, ``size`` is how many it has.
    """
    short = sets.select("set_id", F.explode(F.concat("first", "second")).alias("key"))
    shared = short.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low != high")
    held = short.join(shared.select("key"), "key", "left_semi").groupBy("set_id").agg(F.collect_set("key").alias("held"))
    own = sets.select("set_id", "first", "second").join(held, "set_id").select(
        "set_id", F.array_intersect("first", "held").alias("first"), F.array_intersect("second", "held").alias("second")
    )
    pairs = own.withColumn("a", F.explode("first")).select("set_id", "a", F.explode("second").alias("b"))
    buckets = stored(pairs.select(F.xxhash64("a", "b").alias("bucket"), "set_id").distinct(), "minhash-buckets")
    return buckets.join(
        buckets.groupBy("bucket").agg(
            F.min("set_id").alias("leader"), F.max("set_id").alias("high"), F.count("*").alias("size")
        ),
        "bucket",
    )


def component_of_sets(sets: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """``(set_id, component)`` of the ``sets`` that link with another one of a bucket of ``met(bucket, set_id, leader, size)``."""
    stars = stored(stars_of_leaders(met), "minhash-stars")
    links = stored(similar_pairs(stars.select("a", "b"), sets, percent), "minhash-links")
    component = stored(connected_components(links), "minhash-components").select(
        F.col("node").alias("set_id"), "component"
    )
    open_edges = stored(unsettled_stars(stars, component), "minhash-open")
    if open_edges.isEmpty():
        return component
    more = block_links(sets, connected_components(open_edges), percent).select(
        F.col("set_id").alias("a"), F.col("least").alias("b")
    )
    return connected_components(links.union(stored(more, "minhash-more"))).select(F.col("node").alias("set_id"), "component")


def stars_of_leaders(met: DataFrame) -> DataFrame:
    """``(a, b, crowd)``: each set ``a`` once with every leader ``b`` it met, and whether other sets were there too in some bucket."""
    return (
        met.where("set_id != leader")
        .groupBy(F.col("set_id").alias("a"), F.col("leader").alias("b"))
        .agg(F.max(F.col("size") > 2).alias("crowd"))
    )


def unsettled_stars(stars: DataFrame, component: DataFrame) -> DataFrame:
    """The ``(a, b)`` of leaders whose links did not join all the sets that met them in a crowd: those are not all compared yet.

    A set shares up to 256 buckets with one leader, so this is asked once for each leader and not for each bucket.
    """
    crowd = stars.where("crowd").select("a", "b")
    of_a, of_b = (component.select(F.col("set_id").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab")
    labelled = crowd.join(of_a, "a", "left").join(of_b, "b", "left")
    apart = labelled.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("b").distinct()
    return crowd.join(apart, "b", "left_semi").select("a", "b")
