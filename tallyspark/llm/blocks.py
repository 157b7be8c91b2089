"""Look up every word of a corpus in a table that is too large to send to each task.

Documents are dealt into blocks of some tens of megabytes. Each block lists its distinct words
once; those rows, not the millions of occurrences, are shuffled to the table and back. A
block's texts then meet the values of all their words and put them in the order of the
text. A frequent word costs one row for each block, a hot key never more. A task takes several
blocks, one after another, so its memory doesn't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import arrays as A

BLOCK_BYTES = 32 << 20
MIN_BLOCKS = 16

#: Finds words in texts: start, end and row of each, and their hashes.
Splitter = Callable[[A.Texts], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def codec() -> pa.Codec:
    return pa.Codec("zstd", compression_level=6)


def deal_into_blocks(docs: DataFrame, columns: list[str], text_col: str) -> DataFrame:
    """Rows of a block number, ``columns`` as lists, and their texts compressed together."""
    chosen = docs.select(*columns, F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("_text"))
    size = chosen.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    n = max(MIN_BLOCKS, -(-size // BLOCK_BYTES))
    lists = [f"`{c}` array<{docs.schema[c].dataType.simpleString()}>" for c in columns]
    schema = ", ".join(["block int", *lists, "lengths array<bigint>", "texts binary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            order = np.argsort(blocks, kind="stable")
            for part in A.texts_of(batch.column(batch.num_columns - 1).take(pa.array(order)), 8 * A.SLICE_BYTES):
                rows = order[part.first:part.first + len(part)]
                cuts = np.concatenate(([0], np.flatnonzero(np.diff(blocks[rows])) + 1, [len(rows)]))
                offsets = pa.array(cuts, pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, batch.column(i + 1).take(pa.array(rows)))
                         for i in range(len(columns))]
                texts = [codec().compress(part.data[part.bounds[a]:part.bounds[b]].tobytes(), asbytes=True)
                         for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks[rows[cuts[:-1]]], pa.int32()), *lists,
                     pa.ListArray.from_arrays(offsets, pa.array(np.diff(part.bounds))), pa.array(texts, pa.binary())],
                    ["block", *columns, "lengths", "texts"])

    block = F.pmod(F.xxhash64(*columns, "_text"), F.lit(n)).cast("int").alias("block")
    return chosen.select(block, *columns, "_text").mapInArrow(run, schema).repartition("block")


def unpack(table: pa.Table | pa.RecordBatch, row: int) -> A.Texts:
    """The texts of one row that ``deal_into_blocks`` made."""
    lengths = table.column("lengths")[row].values.to_numpy()
    bounds = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    data = codec().decompress(table.column("texts")[row].as_py(), int(bounds[-1])) if bounds[-1] else b""
    return A.Texts(0, np.frombuffer(data, np.uint8), bounds)


def small_slices(texts: A.Texts) -> Iterator[A.Texts]:
    """``texts`` in slices small enough for work on every character."""
    return A.slices(texts.data, texts.bounds, A.SLICE_BYTES // 8)


def distinct_words(blocks: DataFrame, splitter: Callable[[], Splitter], as_bytes: bool) -> DataFrame:
    """Each block's distinct words: ``block`` and ``word``, its bytes or its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = splitter(), {}
        for batch in batches:
            for block, texts in ((batch.column("block")[row].as_py(), part) for row in range(batch.num_rows)
                                 for part in small_slices(unpack(batch, row))):
                starts, ends, _, hashes = split(texts)
                hashes, first = np.unique(hashes, return_index=True)
                known = seen.get(block, np.zeros(0, np.uint64))
                at = np.searchsorted(known, hashes)
                new = np.ones(len(hashes), bool)
                new[at < len(known)] = known[at[at < len(known)]] != hashes[at < len(known)]
                seen[block] = np.insert(known, at[new], hashes[new])
                data, first = texts.data.tobytes(), np.sort(first[new])
                words = pa.array([data[a:b] for a, b in zip(starts[first], ends[first])], pa.binary()) if as_bytes else pa.array(
                    hashes[new].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), block, np.int32)), words], ["block", "word"])
        pa.default_memory_pool().release_unused()

    return blocks.mapInArrow(run, f"block int, word {'binary' if as_bytes else 'bigint'}")


def find(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of ``hashes`` in ``sorted_hashes``, all of which it holds."""
    at = np.searchsorted(sorted_hashes, hashes)
    if len(hashes) and not np.array_equal(sorted_hashes[np.minimum(at, len(sorted_hashes) - 1)], hashes):
        raise ValueError("a word of the block has no value")
    return at


def gather(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The runs ``values[bounds[i]:bounds[i + 1]]`` for each ``i`` of ``which``, one after another."""
    lengths = bounds[which + 1] - bounds[which]
    shift = bounds[which] - np.concatenate(([0], np.cumsum(lengths)))[:-1]
    return values[np.repeat(shift, lengths) + np.arange(lengths.sum())]
