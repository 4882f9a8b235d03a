"""Remove lines that repeat across documents, keeping one document's copy.

Most lines of a corpus occur once, so they should not be shuffled to learn that. A first
pass sets bits for every line in two Bloom filters: lines seen once, and lines seen in a
second document. Only lines that the second filter holds are shuffled, counted exactly and
compared; a filter that is too small for its corpus sends more lines to the exact count
but changes no result.

A line's key is the line without blanks (space, tab to carriage return) at both ends and
with A-Z in lower case. Keys are compared by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import packed, unpacked
from tallyhouse.session import cut_lineage

# Bits of each Bloom filter: 16 MB, the most that is sent to every executor.
FILTER_BITS = 1 << 27
SLICES = 64
KEY_TYPE = "array<struct<a:bigint,b:bigint>>"
_LOW = (1 << 64) - 1


def _line_key(line: bytes, min_chars: int) -> int | None:
    """The 128-bit hash of a line's key, or None where the key is shorter than ``min_chars`` code points."""
    key = line.strip().lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_intdigest(key)


def _keys(text: bytes | None, min_chars: int) -> set[int]:
    found = {_line_key(line, min_chars) for line in (text or b"").split(b"\n")}
    found.discard(None)
    return found


def _bits(keys: np.ndarray, filter_bits: int) -> np.ndarray:
    """The two bit positions of each key: columns of its two 64-bit halves."""
    return (keys % np.uint64(filter_bits)).astype(np.int64)


def _halves(keys: list[int]) -> np.ndarray:
    return np.array([(k & _LOW, k >> 64) for k in keys], np.uint64).reshape(-1, 2)


def seen_twice(docs: DataFrame, text: str, min_chars: int, filter_bits: int) -> bytes:
    """The Bloom filter of line keys that at least two rows of ``docs`` hold.

    Each task sends the positions of its set bits, cut by filter slice; one task per slice
    merges them into the once-seen and the twice-seen bits.
    """
    width = filter_bits // SLICES

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [k for t in batch.column(0).to_pylist() for k in _keys(t, min_chars)]
            bits, times = np.unique(_bits(_halves(keys), filter_bits), return_counts=True)
            cuts = np.searchsorted(bits, np.arange(SLICES + 1) * width)
            for s in range(SLICES):
                part = slice(cuts[s], cuts[s + 1])
                once = (bits[part] - s * width).astype(np.uint32)
                if len(once):
                    yield pa.RecordBatch.from_pydict(
                        {"slice": [s], "once": [once.tobytes()], "twice": [once[times[part] > 1].tobytes()]}
                    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for s, once, twice in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                one, two = filters.setdefault(s, (np.zeros(width, bool), np.zeros(width, bool)))
                once, twice = np.frombuffer(once, np.uint32), np.frombuffer(twice, np.uint32)
                two[once[one[once]]] = True
                two[twice] = True
                one[once] = True
        for s, (_, two) in filters.items():
            yield pa.RecordBatch.from_pydict({"slice": [s], "bits": [np.packbits(two, bitorder="little").tobytes()]})

    found = (
        docs.select(F.col(text).cast("binary"))
        .mapInArrow(positions, "slice bigint, once binary, twice binary")
        .repartition(SLICES, "slice")
        .mapInArrow(merge, "slice bigint, bits binary")
        .collect()
    )
    slices = {r["slice"]: bytes(r["bits"]) for r in found}
    return b"".join(slices.get(s, bytes(width // 8)) for s in range(SLICES))


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """``docs`` without the lines whose key at least ``min_docs`` documents hold.

    Such lines stay only in the document with the largest id that holds them. Columns
    ``n_lines`` (before) and ``n_dropped`` are added, replacing columns of those names.

    A null or empty text is one empty line and comes back as an empty text. Rows with one
    id count as one document, null ids as one document that sorts first; a line repeated
    within a document counts once and stays or goes with all its copies.
    """
    spark = docs.sparkSession
    bits = spark.sparkContext.broadcast(seen_twice(docs, text_col, min_chars, filter_bits))

    @F.arrow_udf(KEY_TYPE)
    def suspected(texts: pa.Array) -> pa.Array:
        seen = np.frombuffer(bits.value, np.uint8)
        out, offsets = [], [0]
        for text in texts.to_pylist():
            keys = _halves(sorted(_keys(text, min_chars)))
            at = _bits(keys, filter_bits)
            keys = keys[(seen[at >> 3] >> (at & 7) & 1).all(axis=1)]
            out.append(keys)
            offsets.append(offsets[-1] + len(keys))
        flat = np.concatenate(out).astype(np.int64) if out else np.empty((0, 2), np.int64)
        pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)

    held = cut_lineage(
        docs.select(F.col(id_col).alias("id"), F.explode(suspected(F.col(text_col).cast("binary"))).alias("key"))
        .select("id", "key.*")
        .distinct()
    )
    repeated = (
        held.groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_docs)
        .drop("n")
    )
    dropped = (
        held.join(repeated, ["a", "b"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id")
        .agg(F.collect_list(F.struct("a", "b")).alias("drop"))
    )
    rows = packed(docs).withColumn("key", F.col("row")[id_col])
    joined = rows.join(dropped, F.col("key").eqNullSafe(F.col("id")), "left")
    kept = _without(min_chars)(F.col("row")[text_col].cast("binary"), F.col("drop"))
    return unpacked(
        joined.withColumn("kept", kept),
        docs.columns,
        **{text_col: F.col("kept.text"), "n_lines": F.col("kept.n_lines"), "n_dropped": F.col("kept.n_dropped")},
    )


def _without(min_chars: int):
    """A function of a text and the keys to drop: the text without those lines, and its line counts."""

    @F.arrow_udf("struct<text:string,n_lines:bigint,n_dropped:bigint>")
    def without(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out, before, gone = [], [], []
        for text, drop in zip(texts.to_pylist(), drops.to_pylist(), strict=True):
            lines = kept = (text or b"").split(b"\n")
            if drop:
                keys = {(d["b"] & _LOW) << 64 | d["a"] & _LOW for d in drop}
                kept = [x for x in lines if _line_key(x, min_chars) not in keys]
            out.append(b"\n".join(kept))
            before.append(len(lines))
            gone.append(len(lines) - len(kept))
        columns = [pa.array(out, pa.binary()).cast(pa.string()), pa.array(before), pa.array(gone)]
        return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])

    return without


def text_digest(text: Column | str) -> Column:
    """Lower-case hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"), 256)
