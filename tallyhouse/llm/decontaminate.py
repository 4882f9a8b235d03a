"""Find benchmark items in training documents with a BM25 index of the items.

The items are few and the passages many, so the items are indexed and every passage is a
query. An item's score is its BM25 score divided by the score it reaches against itself, so
one threshold fits all items. Postings are kept in blocks of items with the largest score
part of each term per block: a passage scores only the blocks whose summed maxima reach the
threshold, and no item above it is missed. What is retrieved counts as a leak only where the
passage also covers enough of the item's question and of its answer.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import packed, unpacked

PASSAGE_WORDS = 256
SCORE_SHARE = 0.4
QUESTION_SHARE = 0.5
ANSWER_SHARE = 0.5
GRAM_WORDS = 3
BLOCK_ITEMS = 16
# Items of one index; more items take further passes over the documents.
INDEX_ITEMS = 20_000
K1, B = 1.2, 0.75


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case (A-Z) words without punctuation at their ends."""
    return [w for w in (p.strip(b".,;:!?\"'()[]") for p in (text or b"").lower().split()) if w]


def split_item(text: bytes) -> tuple[bytes, bytes]:
    """Question and answer of an item without an answer column: all but its last sentence, and that sentence.

    An item of one sentence is all question.
    """
    parts = [s for s in text.replace(b"\n", b". ").split(b". ") if words_of(s)]
    return (b". ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, b"")


def _grams(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


class ItemIndex:
    """Inverted index of items, in blocks, with block maxima per term."""

    def __init__(self, items: list[tuple[object, bytes, bytes]]):
        texts = [words_of(question) + words_of(answer) for _, question, answer in items]
        self.ids = [item for item, _, _ in items]
        asked = [words_of(question) for _, question, _ in items]
        # A question shorter than a gram is one gram of its own length.
        self.gram_words = [min(GRAM_WORDS, len(q)) for q in asked]
        self.questions = [_grams(q, size) for q, size in zip(asked, self.gram_words, strict=True)]
        self.answers = [set(words_of(answer)) for _, _, answer in items]
        self.longest = max(map(len, texts), default=0)
        holders = Counter(w for t in texts for w in set(t))
        self.terms = {w: i for i, w in enumerate(holders)}
        mean = sum(map(len, texts)) / max(1, len(texts))
        terms, docs, parts = [], [], []
        for i, text in enumerate(texts):
            norm = K1 * (1 - B + B * len(text) / mean)
            score = {
                w: math.log(1 + (len(items) - holders[w] + 0.5) / (holders[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                for w, n in Counter(text).items()
            }
            total = sum(score.values())
            terms += [self.terms[w] for w in score]
            docs += [i] * len(score)
            parts += [s / total for s in score.values()]
        order = np.lexsort((docs, terms))
        self.items, self.parts = np.array(docs, np.int32)[order], np.array(parts, np.float64)[order]
        self.starts = np.searchsorted(np.array(terms)[order], np.arange(len(self.terms) + 1))
        blocks = -(-len(items) // BLOCK_ITEMS)
        keys = np.array(terms)[order] * blocks + self.items // BLOCK_ITEMS
        self.block_keys, first = np.unique(keys, return_index=True)
        self.maxima = np.maximum.reduceat(self.parts, first) if len(first) else self.parts
        self.block_starts = np.searchsorted(self.block_keys, np.arange(len(self.terms) + 1) * blocks)
        self.blocks = blocks

    @staticmethod
    def _spans(starts: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Positions of all postings of ``terms``."""
        low, size = starts[terms], starts[terms + 1] - starts[terms]
        return np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """``(item, score)`` of every item that scores ``threshold`` or more for the distinct ``terms``."""
        at = self._spans(self.block_starts, terms)
        bounds = np.bincount(self.block_keys[at] % self.blocks, self.maxima[at], self.blocks)
        open_blocks = bounds >= threshold - 1e-9
        if not open_blocks.any():
            return []
        at = self._spans(self.starts, terms)
        at = at[open_blocks[self.items[at] // BLOCK_ITEMS]]
        scores = np.bincount(self.items[at], self.parts[at], len(self.ids))
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= threshold - 1e-9)]


def _leaks(index: ItemIndex, text: bytes | None, shares: tuple[float, float, float]) -> dict[int, tuple]:
    """``item: (score, question share, answer share, first word)`` of the best passage per leaked item."""
    words = words_of(text)
    known = np.array([index.terms.get(w, -1) for w in words], np.int64)
    best: dict[int, tuple] = {}
    # Passages overlap by the longest item, so each occurrence lies whole in one of them.
    width = max(PASSAGE_WORDS, 2 * index.longest)
    for start in range(0, max(1, len(words) - index.longest), width - index.longest):
        terms = np.unique(known[start : start + width])
        terms = terms[terms >= 0]
        found = index.search(terms, shares[0]) if len(terms) else []
        if found:
            passage = words[start : start + width]
            grams, bag = {size: _grams(passage, size) for size in {index.gram_words[i] for i, _ in found}}, set(passage)
            for item, score in found:
                question, answer = index.questions[item], index.answers[item]
                asked = len(question & grams[index.gram_words[item]]) / len(question) if question else 1.0
                answered = len(answer & bag) / len(answer) if answer else 1.0
                if asked >= shares[1] and answered >= shares[2] and (asked, score) > best.get(item, (0, 0))[1::-1]:
                    best[item] = (score, asked, answered, start)
    return best


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
    score_share: float = SCORE_SHARE,
    question_share: float = QUESTION_SHARE,
    answer_share: float = ANSWER_SHARE,
) -> DataFrame:
    """``(id, item, score, question_share, answer_share, word)``: each benchmark item that a document holds.

    ``word`` is the first word of the passage. Null and blank documents and items match
    nothing. A row repeated in ``docs`` is reported as often; items that repeat in
    ``benchmark`` are each reported. Without ``answer_col`` the answer is an item's last
    sentence. The index is sent to every executor in parts of :data:`INDEX_ITEMS` items.
    """
    shares = (score_share, question_share, answer_share)
    answer = F.col(answer_col) if answer_col else F.lit(None)
    items = benchmark.select(
        F.col(item_col), F.col(question_col).cast("binary"), answer.cast("string").cast("binary")
    ).toDF("item", "question", "answer")
    parts = max(1, -(-items.count() // INDEX_ITEMS))
    numbered = items.withColumn("part", F.pmod(F.xxhash64("item", "question"), F.lit(parts)))
    out = None
    types = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = "id {}, item {}, score double, question_share double, answer_share double, word bigint".format(*types)
    for part in range(parts):
        rows = [(r["item"], bytes(r["question"] or b""), r["answer"]) for r in numbered.where(F.col("part") == part).collect()]
        rows = [(i, q, bytes(a)) if a is not None else (i, *split_item(q)) for i, q, a in rows]
        found = _search_all(docs, id_col, text_col, [r for r in rows if words_of(r[1])], shares, schema)
        out = found if out is None else out.union(found)
    return out.withColumnsRenamed({"id": id_col, "item": item_col if item_col != id_col else f"benchmark_{item_col}"})


def _search_all(docs: DataFrame, id_col: str, text_col: str, items: list, shares: tuple, schema: str) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(ItemIndex(items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                for item, leak in _leaks(index.value, text.as_py(), shares).items():
                    rows.append(row)
                    found.append((index.value.ids[item], *leak))
            if rows:
                columns = [batch.column(0).take(pa.array(rows)), *map(pa.array, zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "item", "score", "question_share", "answer_share", "word"])

    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(search, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    held = benchmark_leaks(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("held")).distinct()
    return unpacked(packed(docs).join(held, F.col("row")[id_col].eqNullSafe(F.col("held")), "left_anti"), docs.columns)
