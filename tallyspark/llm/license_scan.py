"""Find license notices in texts, also misspelt or slightly altered ones.

Two searches run over each text. License phrases are found as consecutive words. Short
notices are found with up to a tenth of their characters edited: a notice with at
most ``k`` edits contains one of its ``k + 1`` pieces unchanged, so exact searches for
the pieces locate all candidates, and a bounded-error match around each verifies the
edits and gives the span. White space counts as one blank however long it is, and so do a line's end and the
comment marks that begin the next line, so notices wrapped over several lines of source code are found whole.
Lines that name licenses by their SPDX identifiers are read too. A text is scanned alone, so no data moves between tasks.

Defined results: a null or empty text has no words and no labels, and score 0; repeated
rows give repeated results.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tallyspark.llm import arrays as A

#: License phrases and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices, in lower case, and their labels.
NOTICES = {
    "this work is licensed under the gnu general public license": "gpl",
    "this program is free software: you can redistribute it and/or modify": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "licensed under the apache license, version 2.0": "apache",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms, with or without modification": "bsd",
    "licensed under the bsd license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "common development and distribution license": "cddl",
    "european union public licence": "eupl",
    "boost software license": "bsl",
    "the artistic license 2.0": "artistic",
    "python software foundation license": "psf",
    "this software is provided 'as-is', without any express or implied warranty": "zlib",
    "sil open font license": "ofl",
    "open data commons open database license": "odbl",
    "do what the fuck you want to public license": "wtfpl",
    "licensed under cc by-nc 4.0": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution-sharealike": "cc-by-sa",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "creative commons zero": "cc0",
    "all rights reserved": "all-rights-reserved",
    "released into the public domain": "public-domain",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: A line that names licenses, such as ``SPDX-License-Identifier: (GPL-2.0-only OR MIT)``.
SPDX = re.compile(rb"spdx-license-identifier:[ (]*([a-z0-9.+-]+(?:[ )]+(?:or|and|with)[ (]+[a-z0-9.+-]+)*)")
COMMENT_OR_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r#*/;%!>|-"))
SCHEMA = """n_words bigint, n_phrases bigint, first_word bigint, last_word bigint, phrase_labels string,
            labels string, score double, notices array<struct<label:string,start:bigint,stop:bigint,edits:int>>"""
_SPAN = pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("edits", pa.int32())])


@dataclass
class Notice:
    text: str
    label: str
    max_edits: int

    def __post_init__(self) -> None:
        cuts = np.linspace(0, len(self.text), self.max_edits + 2).astype(int)
        self.pieces = [(int(a), self.text[a:b].encode()) for a, b in zip(cuts, cuts[1:])]
        # one replaced letter in a few words makes other words ("all lights"), a lost or added one is a slip
        edits = f"e<={self.max_edits}" if self.max_edits > 1 else "i<=1,d<=1,e<=1"
        self.pattern = regex.compile(f"(?:{regex.escape(self.text)}){{{edits}}}", regex.BESTMATCH)


def unwrap(texts: A.Texts) -> tuple[A.Texts, np.ndarray]:
    """``texts`` in lower case with one blank for each run of white space and for each line's end with the comment marks
    after it, and where each of their bytes was."""
    data, n = texts.data, len(texts.data)
    first = np.zeros(n + 1, bool)
    first[texts.bounds] = True
    may_go = COMMENT_OR_SPACE[data]
    begins = may_go & (first[:-1] | ~np.concatenate(([False], may_go[:-1])))
    run_start = np.maximum.accumulate(np.where(begins, np.arange(n), 0))
    lines = np.concatenate(([0], np.cumsum(data == 0x0A)))
    blank = ~A.SPACED_WORD[data] | (may_go & (lines[1:] > lines[run_start]))
    kept = np.flatnonzero(~blank | first[:-1] | ~np.concatenate(([False], blank[:-1])))
    short = np.where(blank[kept], np.uint8(0x20), data[kept])
    short[(short >= 0x41) & (short <= 0x5A)] += 32
    return A.Texts(texts.first, short, np.searchsorted(kept, texts.bounds)), kept


def find_phrases(hashes: np.ndarray, rows: np.ndarray, phrases: dict[str, str]) -> Iterator[tuple[str, np.ndarray]]:
    """For each phrase its label and the positions where its words stand in one text."""
    for phrase, label in phrases.items():
        data = np.frombuffer(phrase.encode(), np.uint8)
        starts, ends, _ = A.spans(A.Texts(0, data, np.array([0, len(data)])), A.PLAIN_WORD)
        words = A.hash_spans(data, starts, ends, A.FOLDED_VALUES)
        at = np.flatnonzero(hashes[:max(0, len(hashes) - len(words) + 1)] == words[0])
        for i in range(1, len(words)):
            at = at[(hashes[at + i] == words[i]) & (rows[at + i] == rows[at])]
        yield label, at


def _occurrences(data: bytes, piece: bytes) -> Iterator[int]:
    at = data.find(piece)
    while at >= 0:
        yield at
        at = data.find(piece, at + 1)


def _spdx_labels(expression: bytes) -> set[str]:
    """The licenses of an SPDX expression without versions; what follows ``with`` is an exception, not a license."""
    words = re.split(r"[ ()]+", expression.decode())
    return {re.sub(r"-v?[0-9].*|[+.]+$", "", word) for before, word in zip(["", *words], words)
            if word not in ("or", "and", "with") and before != "with"} - {""}


def find_notices(texts: A.Texts, notices: list[Notice]) -> dict[int, list[tuple[str, int, int, int, float]]]:
    """By row: label, character span, edits and likeness of each notice found."""
    short, origin = unwrap(texts)
    data = short.data.tobytes()
    found: dict[int, list] = defaultdict(list)

    def add(label: str, row: int, start: int, stop: int, edits: int, likeness: float) -> None:
        low = int(texts.bounds[row])
        chars_to = lambda n: int(np.count_nonzero((texts.data[low:n] & 0xC0) != 0x80))
        found[row].append((label, chars_to(int(origin[start])), chars_to(int(origin[stop - 1]) + 1), edits, likeness))

    row_at = lambda at: int(np.searchsorted(short.bounds, at, "right")) - 1
    for notice in notices:
        margin, seen = 4 * notice.max_edits, defaultdict(int)
        places = sorted({(at - offset, at) for offset, piece in notice.pieces for at in _occurrences(data, piece)})
        for start, at in places:
            row = row_at(at)
            low, high = int(short.bounds[row]), int(short.bounds[row + 1])
            if at < seen[row]:
                continue  # inside the notice found before
            first, last = max(low, seen[row], start - margin), min(high, start + len(notice.text.encode()) + margin)
            match = notice.pattern.search(window := data[first:last].decode(errors="ignore"))
            if match:
                bytes_to = lambda n: first + len(window[:n].encode())
                seen[row] = bytes_to(match.end())
                edits = sum(match.fuzzy_counts)
                add(notice.label, row, bytes_to(match.start()), seen[row], edits, 1 - edits / len(notice.text))
    for match in SPDX.finditer(data):
        row = row_at(match.start())
        stop = min(match.end(), int(short.bounds[row + 1]))
        for label in sorted(_spdx_labels(data[match.start(1):stop])):
            add(label, row, match.start(), stop, 0, 1.0)
    return found


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  edit_share: float = 0.1) -> DataFrame:
    """One row per row of ``docs``: its words (letters and digits), the places of license
    phrases, the labels of phrases and of all finds, the notices with character spans and edits, and ``score``,
    the likeness of the best find (1: exact)."""
    wanted = [(text, label, max(1, int(edit_share * len(text)))) for text, label in notices.items()]

    def scan(texts: A.Texts, compiled: list[Notice]) -> list[list]:
        n = len(texts)
        starts, ends, rows = A.spans(texts, A.PLAIN_WORD)
        hashes = A.hash_spans(texts.data, starts, ends, A.FOLDED_VALUES)
        n_words = A.per_row(rows, n)
        before = np.concatenate(([0], np.cumsum(n_words)))
        places, labels = defaultdict(list), defaultdict(set)
        for label, at in find_phrases(hashes, rows, phrases):
            for i in at:
                places[int(rows[i])].append(int(i - before[rows[i]]))
                labels[int(rows[i])].add(label)
        near = find_notices(texts, compiled)
        out = []
        for row in range(n):
            at, spans = places.get(row), near.get(row, [])
            mine = labels.get(row, set())
            out.append([int(n_words[row]), len(at or ()), min(at) if at else None, max(at) if at else None,
                        ",".join(sorted(mine)), ",".join(sorted(mine | {s[0] for s in spans})),
                        1.0 if mine else max((s[4] for s in spans), default=0.0),
                        [dict(zip(("label", "start", "stop", "edits"), s)) for s in spans]])
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [Notice(*x) for x in wanted]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(_SPAN)]
        names = [id_col, "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score", "notices"]
        for batch in batches:
            rows = [row for texts in A.texts_of(batch.column(1)) for row in scan(texts, compiled)]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, docs[text_col].cast("string").alias("_text")).mapInArrow(run, f"`{id_col}` {id_type}, {SCHEMA}")
