"""Licence notices in documents, found by Dice similarity over word bigrams.

Passages of a text (each line, each paragraph and the whole) are compared with
licence templates. A passage's size bounds its best possible similarity, so
only templates of a fitting size are looked at, and only passages that share
enough bigrams with any template at all are compared exactly. A notice may also
share its line with other words: windows of each template's length are laid on
the bigrams that match it, and those with enough matches are compared too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.shingles import located_words, sequence_hashes, shared_count, text_buffers
from tablekit.session import ship_package

#: Public wordings of common licence notices, by SPDX name or short name.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("All rights reserved", "All rights reserved."),
]


def bigrams(words: np.ndarray) -> np.ndarray:
    """Sorted distinct pairs of neighbouring words."""
    return np.unique(sequence_hashes(words, 2))


def _passages(data: np.ndarray, places: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges of all lines, paragraphs and whole texts that have words, and their texts."""
    first, last = int(places[0]), int(places[-1])
    lines = np.flatnonzero(data[first:last] == 10) + first
    blank = lines[1:][np.diff(lines) == 1]
    begin, end = [], []
    for ends in (lines, blank, np.empty(0, np.int64)):
        cuts = np.union1d(np.searchsorted(starts, ends), bounds)
        begin.append(cuts[:-1])
        end.append(cuts[1:])
    ranges = np.unique(np.stack([np.concatenate(begin), np.concatenate(end)]), axis=1)
    return ranges[0], ranges[1], np.searchsorted(bounds, ranges[0], side="right") - 1


def _windows(hits: np.ndarray, length: int, need: float, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows of ``length`` words that hold ``need`` matching bigrams, and their texts.

    A window begins with a match, or ends with its text.
    """
    text = np.searchsorted(bounds, hits, side="right") - 1
    begin = np.minimum(hits, bounds[text + 1] - length)
    held = np.searchsorted(hits, begin + length - 1) - np.searchsorted(hits, begin)
    fits = (begin >= bounds[text]) & (held >= need)
    begin, first = np.unique(begin[fits], return_index=True)
    return begin, text[fits][first]


def _scan(names: list[str], sets: list[np.ndarray], lengths: list[int], least: float):
    sizes = np.array([len(s) for s in sets])
    known = np.unique(np.concatenate(sets))
    holds = [np.isin(known, s) for s in sets]

    def likest(own: np.ndarray) -> tuple[float, int]:
        """The best similarity of a set of bigrams to any template, and that template."""
        fits = np.minimum(sizes, len(own)) * 2 >= least * (sizes + len(own))
        scores = {k: 2 * shared_count(sets[k], own) / (len(own) + sizes[k]) for k in np.flatnonzero(fits)}
        k = max(scores, key=scores.get, default=-1)
        return scores.get(k, 0.0), k

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, places = text_buffers(batch.column("text"))
            words, bounds, starts = located_words(batch.column("text"), plain=True)
            best: dict[tuple[int, str], tuple[float, int, int]] = {}

            def keep(score: float, k: int, begin: int, end: int, text: int) -> None:
                stop = starts[end] if end < bounds[text + 1] else places[text + 1]
                best[text, names[k]] = (score, int(starts[begin] - places[text]), int(stop - places[text]))

            if len(words) > 1:
                pairs = sequence_hashes(words, 2)
                at = np.searchsorted(known, pairs)
                at[at == len(known)] = 0
                matches = known[at] == pairs
                matches[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(words))] - 1] = False  # pairs across two texts
                hits = np.concatenate([[0], np.cumsum(matches), [0]])
                hits[-1] = hits[-2]
                begin, end, text = _passages(data, places, starts, bounds)
                # Dice >= least needs least / (2 - least) of a passage's bigrams in the template
                found = hits[np.maximum(end - 1, begin)] - hits[begin]
                likely = (found >= 1) & (found >= np.minimum(end - begin - 1, sizes.min()) * least / (2 - least))
                for b, e, t in zip(begin[likely], end[likely], text[likely], strict=True):
                    score, k = likest(bigrams(words[b:e]))
                    if score >= max(least, best.get((t, names[k]), (0,))[0]):
                        keep(score, k, b, e, t)
                matched, windows = np.flatnonzero(matches), []
                for k, length in enumerate(lengths):
                    own_hits = matched[holds[k][at[matched]]]
                    for b, t in zip(*_windows(own_hits, length, sizes[k] * least / (2 - least), bounds), strict=True):
                        score, like = likest(bigrams(words[b:b + length]))
                        if score >= least:
                            windows.append((-score, -length, int(b), int(t), int(like)))
                # where windows overlap, the best one says which licence it is
                taken: dict[int, str] = {}
                for score, length, b, t, k in sorted(windows):
                    inside = range(b, b - length - 1)
                    if all(taken.get(p, names[k]) == names[k] for p in inside):
                        taken.update(dict.fromkeys(inside, names[k]))
                        if -score > best.get((t, names[k]), (0,))[0]:
                            keep(-score, k, b, b - length, t)
            docs = batch.column("doc_id").to_pylist()
            rows = [(docs[t], name, *found) for (t, name), found in sorted(best.items())]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "licence", "dice", "start", "stop"]
            )

    return run


def licence_notices(
    docs: DataFrame, templates: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8,
) -> DataFrame:
    """Licences named in each document: a passage names the template most like it.

    Returns doc_id, ``licence``, the best ``dice`` similarity and the bytes
    (``start``, ``stop``) of the passage that has it, one row per document and
    licence. Words are compared in lower case without punctuation. Templates
    and passages of fewer than two words match nothing, as do null texts.
    Repeated rows are reported each time.
    """
    ship_package(docs.sparkSession)
    chosen = TEMPLATES if templates is None else templates
    words, bounds, _ = located_words(pa.array([text for _, text in chosen], pa.string()), plain=True)
    sets = [bigrams(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    kept = [i for i, s in enumerate(sets) if len(s)]
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, licence string, dice double, start long, stop long"
    if not kept:
        return docs.sparkSession.createDataFrame([], schema)
    lengths = [int(bounds[i + 1] - bounds[i]) for i in kept]
    return texts.mapInArrow(_scan([chosen[i][0] for i in kept], [sets[i] for i in kept], lengths, least), schema)
