"""Finding licence notices in documents.

A notice may differ from the usual wording in a fifth of the words.  So many differences cannot
break every run of words: one of a certain length stays whole.  Such runs, looked up in the texts
wherever lines break, give the blocks that may hold a notice.  A block is compressed with each
wording as zstandard dictionary, and the wordings are tried in the order of what they save: the
first whose words fit names the licence.  Words that tell licences apart must be the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slocast.llm.batches import quoted
from slocast.llm.words import ALPHANUMERIC, Words, split_words, window_hashes
from slocast.session import ship_package

# Usual wordings of licence notices, by SPDX identifier where there is one.  Those of the GPL family
# leave out what is licensed: "This program", "This library" or a name.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work.",
                "This work is in the public domain."],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
        "is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License version 2 as published by the Free Software Foundation.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-2.1": [
        "is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction.',
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "all-rights-reserved": ["All rights reserved."],
}

# Most words that may differ, as a share of the wording's.
MAX_DIFFERENCE = 0.2
# Words that may neither be missing nor added, as they change which licence it is or deny it; nor may numbers.
DENIALS = frozenset(["not", "no", "never", "nor", "neither", "cannot", "isn", "longer", "except"])
DECIDING = DENIALS | frozenset([
    "affero", "agpl", "apache", "attribution", "bsd", "by", "cc", "commons", "creative", "domain", "general", "gnu", "gpl", "lesser",
    "lgpl", "library", "mit", "mozilla", "mpl", "nc", "nd", "noncommercial", "noderivatives", "noderivs", "public", "sa",
    "sharealike"])


@dataclass
class Wording:
    """A licence's wording by words, the most that may differ, and the run of words that then stays whole."""

    name: str
    words: list[str]
    hashes: list[int]
    most: int
    run: int
    compressor: zstandard.ZstdCompressor


@dataclass
class Notice:
    """Words ``start`` to ``end`` of a group of texts, which are a wording but for some words."""

    start: int
    end: int
    wording: Wording
    missing: list[str]
    added: list[str]
    saved: int      # bytes that the wording saves where the notice was found

    @property
    def rank(self) -> tuple[int, int, int]:
        """Lowest for the wording that saves most; of equals, that with the fewest differences."""
        return -self.saved, len(self.missing) + len(self.added), self.start


@lru_cache
def _wordings() -> tuple[list[Wording], dict[int, tuple[np.ndarray, dict[int, list[tuple[int, int]]]]]]:
    """All wordings; and by length, the hashes of their runs in order and where each run stands in which wording."""
    found, runs = [], {}
    for name, texts in NOTICES.items():
        for text in texts:
            words = next(split_words(pa.array([text]), ALPHANUMERIC, lower=True))
            hashes, n = words.hashes(), len(words.start)
            most = int(MAX_DIFFERENCE * n)
            run = -(-(n - most) // (most + 1))
            for at, h in enumerate(window_hashes(hashes, run).tolist()):
                runs.setdefault(run, {}).setdefault(h, []).append((len(found), at))
            known = zstandard.ZstdCompressionDict(words.data.tobytes(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=3)
            found.append(Wording(name, [_word(words, i) for i in range(n)], hashes.tolist(), most, run,
                                 zstandard.ZstdCompressor(level=3, dict_data=known)))
    return found, {k: (np.array(sorted(v), np.uint64), v) for k, v in runs.items()}


@lru_cache(10_000)
def size_reductions(block: bytes) -> list[tuple[int, int]]:
    """Bytes that each wording saves as dictionary for a block, and its number; most first."""
    alone = len(zstandard.ZstdCompressor(level=3).compress(block))
    return sorted(((alone - len(w.compressor.compress(block)), k) for k, w in enumerate(_wordings()[0])), reverse=True)


def _word(words: Words, i: int) -> str:
    return words.data[words.start[i]:words.end[i]].tobytes().decode()


def _decides(word: str) -> bool:
    return word in DECIDING or word.isdecimal()


@lru_cache(10_000)
def align(wording: tuple[str, ...], text: tuple[str, ...]) -> tuple[int, int, list[int], list[int]]:
    """Where in ``text`` the wording fits best: start, end, places missing in the wording and added in the text.

    A word that decides weighs more than all others together.
    """
    weights = [[len(wording) + 1 if _decides(word) else 1 for word in words] for words in (wording, text)]
    costs = [[0] * (len(text) + 1)]
    for i, word in enumerate(wording):
        above, left = costs[-1], weights[0][i]
        row = [above[0] + left]
        for j, other in enumerate(text):
            row.append(above[j] if word == other else min(above[j + 1] + left, row[j] + weights[1][j]))
        costs.append(row)
    i, j = len(wording), min(range(len(text) + 1), key=costs[-1].__getitem__)
    end, missing, added = j, [], []
    while i:
        if j and wording[i - 1] == text[j - 1]:
            i, j = i - 1, j - 1
        elif j and costs[i][j] == costs[i][j - 1] + weights[1][j - 1]:
            j -= 1
            added.append(j)
        else:
            i -= 1
            missing.append(i)
    return j, end, missing[::-1], added[::-1]


def _goes_on(words: Words, start: int, end: int, first: int, last: int) -> bool:
    """Whether the words around a notice deny it, or make its version another one, as 2.1 is not 2."""
    if start > first and _word(words, start - 1) in DENIALS:
        return True
    follows = end < last and words.start[end] == words.end[end - 1] + 1 and words.data[words.end[end - 1]] == ord(".")
    return bool(follows) and _word(words, end - 1).isdecimal() and _word(words, end).strip("0").isdecimal()


def _winner(words: Words, hashes: np.ndarray, a: int, b: int, first: int, last: int) -> Notice | None:
    """The wording that saves most of those that fit words ``a`` to ``b`` of a text from ``first`` to ``last``."""
    around = set(hashes[a:b].tolist())
    text = tuple(_word(words, i) for i in range(a, b))
    for saved, k in size_reductions(words.data[words.start[a]:words.end[b - 1]].tobytes()):
        w = _wordings()[0][k]
        if len(set(w.hashes).difference(around)) > w.most:
            continue
        start, end, missing, added = align(tuple(w.words), text)
        differing = [w.words[i] for i in missing] + [text[j] for j in added]
        if len(differing) <= w.most and not any(map(_decides, differing)) and not _goes_on(words, a + start, a + end, first, last):
            return Notice(a + start, a + end, w, differing[:len(missing)], differing[len(missing):], saved)
    return None


def find_notices(words: Words) -> list[Notice]:
    """The notices in a group of texts, in order; where several fit the same words, the one that saves most."""
    wordings, runs = _wordings()
    hashes, blocks = words.hashes(), set()
    for run, (known, where) in runs.items():
        windows = window_hashes(hashes, run)
        hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, windows), len(known) - 1)] == windows)
        for at, h in zip(hits.tolist(), windows[hits].tolist(), strict=True):
            text = int(np.searchsorted(words.bounds, at, "right")) - 1
            first, last = int(words.bounds[text]), int(words.bounds[text + 1])
            for k, before in where[h]:
                w = wordings[k]
                a, b = max(at - before - w.most, first), min(at - before + len(w.words) + w.most, last)
                if len(set(w.hashes).difference(hashes[a:b].tolist())) <= w.most:
                    blocks.add((a, b, first, last))
    found = {(n.start, n.end, n.wording.name): n for block in blocks if (n := _winner(words, hashes, *block))}
    taken, chosen = set(), []
    for notice in sorted(found.values(), key=lambda x: x.rank):
        span = range(notice.start, notice.end)
        if taken.isdisjoint(span):
            taken.update(span)
            chosen.append(notice)
    return sorted(chosen, key=lambda x: x.start)


def _scan(texts: pa.Array) -> Iterator[tuple[int, int, str, float, list[str], list[str]]]:
    """Row, line, licence, size reduction and differing words of each notice."""
    for words in split_words(texts, ALPHANUMERIC, lower=True):
        for notice in find_notices(words):
            text = int(np.searchsorted(words.bounds, notice.start, "right")) - 1
            first, start = int(words.text_at[text]), int(words.start[notice.start])
            passage = words.data[start:int(words.end[notice.end - 1])].tobytes()
            alone = len(zstandard.ZstdCompressor(level=3).compress(passage))
            yield (words.first_row + text, int(np.count_nonzero(words.data[first:start] == 10)), notice.wording.name,
                   1 - len(notice.wording.compressor.compress(passage)) / alone, notice.missing, notice.added)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, line, license, reduction, missing, added``: one row per notice found.

    ``line`` counts from 0 and is where the notice starts, ``reduction`` is the share of its
    compressed size that the wording saves, ``missing`` and ``added`` are the words that differ
    from it, in lower case.  Null and empty texts have no notices.  Each row is scanned by
    itself, so repeated rows give repeated findings.  Other columns are left out.
    """
    ship_package(docs.sparkSession)
    ids = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_scan(batch.column(1)))
            columns = [[f[k] for f in found] for k in range(6)]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int32()))]
                + [pa.array(c, t) for c, t in zip(columns[1:], kinds, strict=True)],
                names=["id", "line", "license", "reduction", "missing", "added"])

    texts = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
    return texts.mapInArrow(
        run, f"id {ids.simpleString()}, line bigint, license string, reduction double, missing array<string>, "
             "added array<string>").withColumnRenamed("id", id_col)
