"""Pack tokenised documents into sequences of fixed length.

Documents are placed largest first. Each goes to the open sequence whose gap, after the
move, leaves the smallest sum of squared counts of open sequences per gap; a new sequence
starts only where no open one has room. That decision depends on lengths alone, and there
are no more lengths than tokens in a sequence, so it is made on the counts per length, for
a bounded number of batches of equally long documents. The result is a table of runs:
documents first..last of a length take that many consecutive sequences at one offset. Each
document then looks up its run by its number among the documents of its length.
"""

from __future__ import annotations

import base64
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import packed, stored, unpacked
from tallyhouse.operators.keys import number_rows

SEQUENCE_TOKENS = 1024
# Documents of one length choose among open sequences in about so many batches, which bounds the table of runs.
BATCHES_PER_LENGTH = 64
END_TOKEN = 2
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class CachedEncoder:
    """Token ids of texts, as little-endian 32-bit integers.

    ``ranks`` is a rank file of a byte-level BPE vocabulary. Its split pattern never joins
    the two sides of a single space between other characters, so words are encoded once and
    remembered; texts with other blanks beside a space are encoded whole.
    """

    LIMIT = 300_000

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self._known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        words = text.split(" ")
        if any(not w or w[0].isspace() or w[-1].isspace() for w in words):
            return self._encode(text)
        if len(self._known) > self.LIMIT:
            self._known.clear()
        out = [self._encode(words[0])]
        for word in words[1:]:
            ids = self._known.get(word)
            if ids is None:
                ids = self._known[word] = self._encode(" " + word)
            out.append(ids)
        return b"".join(out)

    def _encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), "<u4").tobytes()


def pack_documents(
    docs: DataFrame,
    rank_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """One row per piece: ``(id, piece, start, length, ids_crc32, sequence_id, offset)``.

    A document's tokens are its text's ids, then ``end_token``; a null text is an empty one.
    Longer documents than ``capacity`` are cut into pieces of that length, of which the first
    may be shorter. Every sequence is filled without gaps from offset 0. Repeated rows are
    packed like different documents. ``rank_file`` is read through Spark.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(bytes(spark.read.format("binaryFile").load(rank_file).first()["content"]))
    encoders: list[CachedEncoder] = []

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def pieces(texts: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(CachedEncoder(ranks.value))
        out, offsets = [], [0]
        for text in texts:
            ids = encoders[0](text.as_py() or "") + end_token.to_bytes(4, "little")
            total = len(ids) // 4
            cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
            for k, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                out.append((k, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
            offsets.append(len(out))
        columns = [pa.array(c) for c in np.array(out, np.int64).reshape(-1, 4).T]
        columns[0] = columns[0].cast(pa.int32())
        values = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    cut = stored(
        docs.select(F.col(id_col).alias("id"), F.explode(pieces(text_col)).alias("p")).select("id", "p.*"), "pieces"
    )
    return place(cut, capacity).withColumnRenamed("id", id_col)


def place(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` for their ``length``, which is 1 to ``capacity``."""
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[row["length"]] = row["n"]
    runs = pieces.sparkSession.sparkContext.broadcast(plan_runs(counts))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def look_up(number: pa.Array) -> pa.Array:
        first, sequence, offset = runs.value
        number = number.to_numpy(zero_copy_only=False)
        at = np.searchsorted(first, number, side="right") - 1
        found = [pa.array(sequence[at] + number - first[at]), pa.array(offset[at])]
        return pa.StructArray.from_arrays(found, ["sequence_id", "offset"])

    # All columns order the rows, so that only equal rows can change places.
    order = [F.desc("length"), *[F.col(c) for c in pieces.columns if c != "length"]]
    numbered = number_rows(packed(pieces).select("row", "row.*"), order, -1, "number").select("row", "number")
    spot = F.col("spot")
    return unpacked(
        numbered.withColumn("spot", look_up("number")),
        pieces.columns,
        sequence_id=spot["sequence_id"],
        offset=spot["offset"],
    )


def plan_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs ``(first number, first sequence, offset)`` for items numbered from the longest to the shortest.

    ``counts[s]`` is the number of items of length ``s``; the last index is the capacity.
    """
    capacity = len(counts) - 1
    open_bins = np.zeros(capacity + 1, np.int64)
    groups: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences as (first, count)
    runs, number, sequences = [], 0, 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            open_bins[gap] += count
            groups.setdefault(gap, []).append((first, count))

    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        batch = -(-left // BATCHES_PER_LENGTH)
        while left and (gap := _best_gap(open_bins, size)) is not None:
            first, count = groups[gap].pop()
            taken = min(left, count, batch)
            open_bins[gap] -= count
            leave(gap, first + taken, count - taken)
            leave(gap - size, first, taken)
            runs.append((number, first, capacity - gap))
            number, left = number + taken, left - taken
        # Now no open sequence has room, so each new one takes all it can hold before the next opens.
        # A run has one offset: the first item of every new sequence, then the second of each, and so on.
        held = capacity // size
        for place in range(min(held, left)):
            runs.append((number, sequences, place * size))
            number += -(-(left - place) // held)
        full, rest = divmod(left, held)
        leave(capacity - held * size, sequences, full)
        leave(capacity - rest * size, sequences + full, int(rest > 0))
        sequences += full + (rest > 0)
    columns = np.array(runs, np.int64).reshape(-1, 3).T
    return columns[0], columns[1], columns[2]


def _best_gap(open_bins: np.ndarray, size: int) -> int | None:
    """The gap from which a move of one sequence to ``gap - size`` leaves the least sum of squares, if any has room."""
    before, after = open_bins[size:], open_bins[: len(open_bins) - size]
    # (a + 1)^2 - a^2 where it arrives, unless that fills the sequence, and (b - 1)^2 - b^2 where it leaves.
    change = 2 * after + 1 - 2 * before + 1
    change[0] = 1 - 2 * before[0]
    change = np.where(before > 0, change, np.iinfo(np.int64).max)
    best = int(np.argmin(change))
    return best + size if before[best] > 0 else None
