"""Count the tokens of texts with a given tokenizer file.

Token ids are never kept: each Arrow batch returns lengths only. A tokenizer that drops
white space cuts texts there anyway, so texts are split at all white space, each distinct piece
is encoded once, and pieces go to the tokenizer in batches of about equal bytes; one very
long text costs no more memory than many short ones. Counts of recent pieces are kept
up to a fixed number. Texts for other tokenizers are encoded whole.

Defined results: a null or empty text has 0 bytes and 0 tokens; repeated rows count alike.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyspark.llm import arrays as A

#: Bytes of pieces that go to the tokenizer in one call, and pieces whose counts are kept.
CALL_BYTES = 1 << 18
KEPT_PIECES = 2_000_000


def read_shared_file(spark, path: str) -> bytes:
    """The content of a file that the driver's session can open, local or in shared storage."""
    if "://" not in path and os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def drops_white_space(tokenizer: Tokenizer) -> bool:
    """Whether white space only separates tokens, so that texts can be cut there."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    apart = ids("one") + ids("Two") + ids("3,") + ids("four")
    return all(ids(sep.join(("one", "Two", "3,", "four"))) == apart for sep in (" ", "\n", "\t", "\r\n ", "\x0b", "\x0c"))


def _lengths(tokenizer: Tokenizer, pieces: list[str]) -> np.ndarray:
    """Number of tokens of each piece, in calls of about equal bytes."""
    if not pieces:
        return np.zeros(0, np.int64)
    call = np.cumsum([len(p) for p in pieces]) // CALL_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(call)) + 1), len(pieces)]
    return np.array([len(e) for a, b in zip(cuts, cuts[1:])
                     for e in tokenizer.encode_batch(pieces[a:b], add_special_tokens=False)], np.int64)


class PieceCounts:
    """Token counts by piece hash, for up to ``KEPT_PIECES`` pieces."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count(self, texts: A.Texts) -> np.ndarray:
        starts, ends, rows = A.spans(texts, A.SPACED_WORD)
        hashes, first, which = np.unique(A.hash_spans(texts.data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        counts = np.zeros(len(hashes), np.int64)
        counts[known] = self.counts[at[known]]
        data = texts.data.tobytes()
        fresh = np.flatnonzero(~known)
        counts[fresh] = _lengths(self.tokenizer, [data[starts[i]:ends[i]].decode() for i in first[fresh]])
        if len(self.hashes) + len(fresh) > KEPT_PIECES:
            self.hashes, self.counts = hashes, counts
        else:
            order = np.argsort(merged := np.concatenate((self.hashes, hashes[fresh])), kind="stable")
            self.hashes, self.counts = merged[order], np.concatenate((self.counts, counts[fresh]))[order]
        return A.per_row(rows, len(texts), counts[which])


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """One row per row of ``docs``: its id, UTF-8 bytes, tokens, and whether these exceed ``limit``."""
    content = read_shared_file(docs.sparkSession, tokenizer_file).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pieces = PieceCounts(tokenizer) if drops_white_space(tokenizer) else None
        for batch in batches:
            n_bytes, n_tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for texts in A.texts_of(batch.column(1)):
                n_bytes.append(np.diff(texts.bounds))
                n_tokens.append(pieces.count(texts) if pieces else
                                _lengths(tokenizer, [texts.row(i).decode() for i in range(len(texts))]))
            n_bytes, n_tokens = np.concatenate(n_bytes), np.concatenate(n_tokens)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes), pa.array(n_tokens),
                                              pa.array(n_tokens > limit)], [id_col, "n_bytes", "n_tokens", "over_limit"])

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return docs.select(id_col, docs[text_col].cast("string").alias("_text")).mapInArrow(run, schema)
