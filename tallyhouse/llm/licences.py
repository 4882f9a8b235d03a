"""Find licence notices in texts by the Dice coefficient over word bigrams.

Texts and templates are normalised to words. A passage of a text is compared with a
template by twice the number of their common bigrams over the number of both. Sizes bound
it: a passage of w bigrams can reach the threshold t only for templates of t / (2 - t) to
(2 - t) / t times w, so others are skipped unread.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICE = 0.8
_WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")

# Notices that name a licence, and the opening grants of those that are quoted whole.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MIT-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "BSD-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"
    ),
}


def normalised_words(text: str) -> list[str]:
    """Lower-case words; numbers keep inner points and hyphens, other signs and layout go."""
    return _WORD.findall(text.lower())


def bigrams(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:], strict=False))


class TemplateIndex:
    """Templates by their bigrams."""

    def __init__(self, templates: Mapping[str, str], dice: float):
        self.dice = dice
        self.sets = {name: set(bigrams(normalised_words(text))) for name, text in templates.items()}
        self.sets = {name: grams for name, grams in self.sets.items() if grams}
        self.holders = defaultdict(list)
        for name, grams in self.sets.items():
            for gram in grams:
                self.holders[gram].append(name)

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(template, dice, first word, words)`` of the best passage of each template that reaches the threshold."""
        words = normalised_words(text)
        grams = bigrams(words)
        places = defaultdict(list)
        for i, gram in enumerate(grams):
            for name in self.holders.get(gram, ()):
                places[name].append(i)
        found = []
        for name, at in places.items():
            best = self._best(grams, np.array(at), self.sets[name])
            if best:
                found.append((name, *best))
        return found

    def _best(self, grams: list, at: np.ndarray, template: set) -> tuple[float, int, int] | None:
        size = len(template)
        least, most = size * self.dice / (2 - self.dice), size * (2 - self.dice) / self.dice
        best = None
        # The best passage starts and ends with a bigram of the template.
        for i, start in enumerate(at):
            ends = at[i : np.searchsorted(at, start + most, side="right")]
            ends = ends[ends - start + 1 >= least]
            # Even if all bigrams in between were different ones of the template.
            bound = 2 * np.minimum(np.searchsorted(at, ends) - i + 1, size) / (ends - start + 1 + size)
            for end in ends[bound >= max(self.dice, best[0] if best else 0)]:
                passage = set(grams[start : end + 1])
                dice = 2 * len(passage & template) / (len(passage) + size)
                if dice >= self.dice and (best is None or dice > best[0]):
                    best = (dice, int(start), int(end - start + 2))
        return best


def licence_notices(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    dice: float = DICE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, licence, dice, word, words)``: the best passage per document and template that reaches ``dice``.

    ``word`` and ``words`` give its place among the normalised words. Null and empty texts
    have no notices, and a repeated row is reported as often. ``templates`` maps names to
    texts and is sent to every executor; one without two words matches nothing.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates, dice)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                for notice in index.find(text.as_py() or ""):
                    rows.append(row)
                    found.append(notice)
            if rows:
                columns = [batch.column(0).take(pa.array(rows)), *map(pa.array, zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "licence", "dice", "word", "words"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, licence string, dice double, word bigint, words bigint"
    return docs.select(id_col, text_col).mapInArrow(search, schema).withColumnRenamed("id", id_col)
