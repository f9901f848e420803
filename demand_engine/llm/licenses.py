"""Licence scan: passages compared with licence texts and notices by word bigrams.

Texts are normalised (lower case, letters and digits only). Wherever enough of a
notice's word pairs lie close together, windows of words from two thirds to three
halves of the notice's size are compared with it by the Dice coefficient of their
sets of word pairs; no other window can reach the usual threshold. Line breaks and
the text around a notice do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from demand_engine.llm import texts
from demand_engine.llm.texts import read_table

_GNU = (("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
        ("AGPL-3.0", "GNU Affero General Public License", "3"))
_CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Usual short notices and file headers by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    *((spdx, f"This work is licensed under the {name}, version {version}.") for spdx, name, version in _GNU),
    *((spdx, f"This program is free software; you can redistribute it and/or modify it under the terms of the {name} as "
             f"published by the Free Software Foundation; either version {version} of the License, or (at your option) "
             "any later version.") for spdx, name, version in _GNU),
    *((f"CC-{code}-{version}", text) for code, name in _CREATIVE.items() for version, kind in (("4.0", "International"),
                                                                                           ("3.0", "Unported"))
      for text in (f"Licensed under CC {code} {version}.",
                   f"This work is licensed under a Creative Commons {name} {version} {kind} License.")),
)
MATCHES = "license string, dice double, start long, passage string"
# Letters and digits in lower case; everything else separates words.
_NORMAL = np.array([c if chr(c).isalnum() or c >= 128 else 32 for c in texts.LOWER], np.uint8)
_SHIFT = np.uint64(0x9FB21C651E98DF25)


@cache
def standard_notices() -> tuple[tuple[str, str], ...]:
    """The short notices and the full licence texts, by SPDX identifier."""
    full = sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files(__package__).joinpath("license_texts").iterdir())
    return (*NOTICES, *full)


def _pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(hash, start, end, text) of every two neighbouring words of one text."""
    plain = _NORMAL[data]
    start, end, row = texts.words(plain, offsets)
    h = texts.word_hashes(plain, start, end)
    same = np.flatnonzero(row[1:] == row[:-1])
    return texts.mix(h[same] * _SHIFT + h[same + 1]), start[same], end[same + 1], row[same]


def _distinct(at: np.ndarray, before: np.ndarray, size: int, n: int) -> np.ndarray:
    """For each window of ``size`` among ``n`` positions, how many of ``at`` it holds whose last equal lies before it."""
    change = np.bincount(np.maximum(before + 1, at - size + 1), minlength=n + 1) - np.bincount(at + 1, minlength=n + 1)
    return np.cumsum(change)[:n - size + 1]


def best_windows(pairs: np.ndarray, shared: np.ndarray, distinct: int, sizes: range) -> tuple[np.ndarray, np.ndarray]:
    """Highest Dice coefficient of the windows from each position, and the size that has it.

    ``shared`` marks the pairs that the notice has, ``distinct`` is its number of different pairs.
    """
    n, order = len(pairs), np.argsort(pairs, kind="stable")
    before = np.full(n, -1)
    again = pairs[order][1:] == pairs[order][:-1]
    before[order[1:][again]] = order[:-1][again]
    every, hit = np.arange(n), np.flatnonzero(shared)
    best, size_at = np.zeros(n), np.zeros(n, np.int64)
    for size in sizes:
        if size > n:
            break
        dice = 2 * _distinct(hit, before[hit], size, n) / (_distinct(every, before, size, n) + distinct)
        better = np.flatnonzero(dice > best[:len(dice)])
        best[better], size_at[better] = dice[better], size
    return best, size_at


def scan_licenses(docs: DataFrame, notices=None, threshold: float = 0.8) -> DataFrame:
    """The best passage for each licence that a document names.

    ``docs`` has doc_id and text; ``notices`` are (licence, text), by default the
    standard ones. Returns doc_id, license, dice, start (the passage's byte offset)
    and passage, from its first to its last word. A passage names the licence whose
    notice explains most of it; of equally good passages the first counts. Notices
    need two words. Documents without a notice, null and empty texts give no row.
    """
    known = []
    for name, text in standard_notices() if notices is None else notices:
        raw = np.frombuffer(text.encode(), np.uint8)
        pairs = _pairs(raw, np.array([0, len(raw)]))[0]
        if len(pairs):
            own = np.unique(pairs)
            # 2 * min(a, b) / (a + b) >= threshold bounds the passage's size and the pairs that it must share.
            least = max(1, int(np.ceil(len(own) * threshold / (2 - threshold) - 1e-9)))
            sizes = range(least, int(len(pairs) * (2 - threshold) / threshold) + 2, max(1, len(pairs) // 32))
            known.append((name, own, least, sizes))
    every = np.unique(np.concatenate([np.zeros(0, np.uint64), *[k[1] for k in known]]))
    has = np.array([np.isin(every, k[1]) for k in known])
    near = np.zeros(1 << 20, bool)
    near[every >> np.uint64(44)] = True

    def candidates(pair: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, float, float, int, int, str]]:
        """(text, weight, dice, first pair, last pair, licence) of windows that reach the threshold."""
        hit = np.flatnonzero(near[pair >> np.uint64(44)])
        which = np.searchsorted(every, pair[hit])
        real = every[np.minimum(which, len(every) - 1)] == pair[hit] if len(every) else np.zeros(len(hit), bool)
        hit, which = hit[real], which[real]
        for (name, own, least, sizes), member in zip(known, has):
            at = hit[member[which]]
            if len(at) < least:
                continue
            first, last = at[:len(at) - least + 1], at[least - 1:]
            dense = np.flatnonzero((last - first < sizes[-1]) & (row[first] == row[last]))
            if not len(dense):
                continue
            text = row[first[dense]]
            low = np.maximum(last[dense] - sizes[-1] + 1, np.searchsorted(row, text))
            high = np.minimum(first[dense] + sizes[-1], np.searchsorted(row, text, "right"))
            new = np.flatnonzero(np.r_[True, low[1:] >= high[:-1]])
            for i, j in zip(low[new], high[np.r_[new[1:], len(low)] - 1]):
                shared = np.zeros(j - i, bool)
                shared[at[np.searchsorted(at, i):np.searchsorted(at, j)] - i] = True
                best, size = best_windows(pair[i:j], shared, len(own), sizes)
                step = max(1, least // 2)
                for k in range(0, j - i, step):
                    k += int(best[k:k + step].argmax())
                    if best[k] >= threshold:
                        yield int(row[i]), best[k] ** 2 * len(own), best[k], int(i + k), int(i + k + size[k]), name

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for first, data, offsets in texts.chunks(b["text"]):
                pair, start, end, row = _pairs(data, offsets)
                taken: dict[int, list] = {}
                best: dict[tuple, tuple] = {}
                for doc, _, dice, i, j, name in sorted(candidates(pair, row), key=lambda c: (c[0], -c[1], c[3])):
                    # A passage counts for one licence only; neighbours may share a few words.
                    if any(min(j, y) - max(i, x) > min(j - i, y - x) / 2 for x, y, other in taken.get(doc, ()) if other != name):
                        continue
                    taken.setdefault(doc, []).append((i, j, name))
                    if dice > best.get((doc, name), (0,))[0]:
                        best[doc, name] = dice, i, j
                for (doc, name), (dice, i, j) in sorted(best.items()):
                    passage = data[start[i]:end[j - 1]].tobytes().decode("utf-8", "replace")
                    rows.append((first + doc, name, dice, int(start[i] - offsets[doc]), passage))
            column = lambda i, kind: pa.array([r[i] for r in rows], kind)
            yield pa.record_batch([b["doc_id"].take(column(0, pa.int64())), column(1, pa.string()),
                                   column(2, pa.float64()), column(3, pa.int64()), column(4, pa.string())],
                                  ["doc_id", "license", "dice", "start", "passage"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(scanned, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {MATCHES}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in the documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
