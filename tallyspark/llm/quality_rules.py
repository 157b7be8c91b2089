"""Quality rules that reject short and repetitive texts.

For each text, running hashes of several n-gram lengths find word windows that occur
again in the same text; the rules compare the share of characters inside them, and
inside repeated lines, with fixed limits. A text is judged alone, so no data moves
between tasks.

Words are runs without ASCII white space. Defined results: a null or empty text has no
words and fails; repeated rows are judged alike; extra columns pass through
``keep_good_texts`` unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyspark.llm import arrays as A

MEASURES = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(),
    "repeated_line_share": pa.float64(), "repeated_ngram_share": pa.float64(), "symbol_share": pa.float64(),
}
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    """``ngram_shares``: for each n-gram length, the largest share of a text's word characters
    that may lie in n-grams seen before. ``line_share``: the same for lines.
    ``symbols_per_word``: most characters of ``#*$%&|<>`` for each word."""

    min_words: int = 50
    repeat_words_percent: int = 50
    ngram_shares: dict[int, float] = field(default_factory=lambda: {5: 0.20, 7: 0.18, 10: 0.15})
    line_share: float = 0.30
    symbols_per_word: float = 0.10


def measure(texts: A.Texts, limits: Limits) -> dict[str, np.ndarray]:
    """The columns of ``MEASURES`` for a slice of texts."""
    n = len(texts)
    data = texts.data
    starts, ends, rows = A.spans(texts, A.SPACED_WORD)
    chars_before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    length = chars_before[ends] - chars_before[starts]
    n_words, word_chars = A.per_row(rows, n), A.per_row(rows, n, length)
    symbol = np.zeros(256, np.int64)
    symbol[list(SYMBOLS)] = 1
    n_symbols = np.diff(np.concatenate(([0], np.cumsum(symbol[data])))[texts.bounds])

    line_starts, line_ends, line_rows = A.spans(texts, A.NOT_NEWLINE)
    words_before = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    filled = words_before[1] > words_before[0]
    line_starts, line_ends, line_rows = line_starts[filled], line_ends[filled], line_rows[filled]
    _, seen = A.repeated(A.in_row(A.hash_spans(data, line_starts, line_ends), line_rows))
    chars_to_word = np.concatenate(([0], np.cumsum(length)))
    line_chars = chars_to_word[words_before[1][filled]] - chars_to_word[words_before[0][filled]]
    per_text = np.maximum(word_chars, 1)
    line_share = A.per_row(line_rows[seen], n, line_chars[seen]) / per_text

    hashes = A.hash_spans(data, starts, ends)
    keys, at = A.windows(hashes, rows, 3)
    copies, _ = A.repeated(A.in_row(keys, rows[at]))
    n_repeat = A.per_row(rows[A.covered(at[copies], 3, len(rows))], n)
    # a longer window occurs again only where the three-word window at its start does
    may_repeat = np.zeros(len(rows), bool)
    may_repeat[at[copies]] = True
    worst, fits = np.zeros(n), np.ones(n, bool)
    for size, most in limits.ngram_shares.items():
        keys, at = A.windows(hashes, rows, size)
        chosen = may_repeat[at] if size >= 3 else slice(None)
        keys, at = keys[chosen], at[chosen]
        _, later = A.repeated(A.in_row(keys, rows[at]))
        inside = A.covered(at[later], size, len(rows))
        share = A.per_row(rows[inside], n, length[inside]) / per_text
        worst, fits = np.maximum(worst, share), fits & (share <= most)
    failed = (n_words < limits.min_words) | (100 * n_repeat > limits.repeat_words_percent * n_words)
    symbol_share = n_symbols / np.maximum(n_words, 1)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
        "n_dup_lines": A.per_row(line_rows[seen], n), "n_repeat_words": n_repeat, "base_failed": failed,
        "kept": ~failed & fits & (line_share <= limits.line_share) & (symbol_share <= limits.symbols_per_word),
        "repeated_line_share": line_share, "repeated_ngram_share": worst, "symbol_share": symbol_share,
    }


def _measures(column: pa.Array, limits: Limits) -> list[pa.Array]:
    parts = [measure(texts, limits) for texts in A.texts_of(column)]
    return [pa.array(np.concatenate([p[name] for p in parts]) if parts else [], kind)
            for name, kind in MEASURES.items()]


def text_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 limits: Limits = Limits()) -> DataFrame:
    """One row per row of ``docs``: its id, the measures and the verdict ``kept``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *_measures(batch.column(1), limits)],
                                             [id_col, *MEASURES])

    kinds = {"int64": "bigint", "bool": "boolean", "double": "double"}
    schema = ", ".join([f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}",
                        *[f"{name} {kinds[str(kind)]}" for name, kind in MEASURES.items()]])
    return docs.select(id_col, docs[text_col].cast("string").alias("_text")).mapInArrow(run, schema)


def keep_good_texts(docs: DataFrame, text_col: str = "text", limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = _measures(batch.column(at), limits)[list(MEASURES).index("kept")]
            yield batch.filter(kept)

    return docs.mapInArrow(run, docs.schema)
