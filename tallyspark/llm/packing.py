"""Pack tokenized examples into training sequences of a fixed length.

A sequence has three limits at once: tokens, number of segments (pieces of different examples, each
masked from the others), and tokens that bear loss (those of a response, not of its prompt). Each step
adds the piece whose needs point most nearly the way of what is left in the sequence: the one
with the largest dot product of both, weighted by how scarce each of the three is. If no whole piece
fits, one is cut to fill the sequence. The rest of a slice of documents that fills no
sequence is cut into sequences of powers of two, which need no padding.

Every task encodes and packs the documents that it reads, some megabytes at a time, so nothing is shuffled and
memory stays bounded.

Defined results: a null or empty text has no tokens but its end token; repeated rows are packed each for itself;
an empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from tallyspark.llm import arrays as A
from tallyspark.llm.byte_bpe import PATTERN, read_ranks, unsplit_encoding
from tallyspark.llm.token_counts import read_shared_file

#: Bytes of text that are encoded and packed together.
SLICE_BYTES = 8 << 20
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


class Encoder:
    """Encodes texts; special strings get their own ids."""

    def __init__(self, ranks: dict[bytes, int], special_ids: dict[str, int]) -> None:
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special_ids)
        self.unsplit = unsplit_encoding(ranks)

    def text(self, text: str) -> list[np.ndarray]:
        # the library's splitter fails on white space of some hundred thousand characters: all of it but
        # the last character is one word, except at the end of the text
        out, at = [], 0
        for space in LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            out += [self.encoding.encode_to_numpy(text[at:space.start()], allowed_special="all"), self.unsplit.encode_to_numpy(text[space.start():end])]
            at = end
        return [*out, self.encoding.encode_to_numpy(text[at:], allowed_special="all")]

    def all(self, texts: A.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and their bounds."""
        ids = [self.text(texts.row(i).decode()) for i in range(len(texts))]
        sizes = [sum(map(len, parts)) for parts in ids]
        return np.concatenate([np.zeros(0, np.uint32), *(p for parts in ids for p in parts)]), np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)


@dataclass
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("a sequence must hold at least one token, segment and loss-bearing token")


@dataclass
class Packer:
    """Packs examples of ``sizes`` tokens, the first ``prompts`` of which bear no loss. ``pieces`` lists
    the result: example, start, length, sequence, offset."""

    sizes: np.ndarray
    prompts: np.ndarray
    limits: Limits
    pieces: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0

    def reach(self, example: int, start: int, tokens: int, loss: int) -> int:
        """How many of the example's tokens from ``start`` on fit into so many tokens and loss-bearing tokens."""
        free = max(0, int(self.prompts[example]) - start)
        return min(int(self.sizes[example]) - start, tokens, free + loss)

    def loss(self, example: int, start: int, length: int) -> int:
        return start + length - min(max(start, int(self.prompts[example])), start + length)

    def run(self) -> list[tuple[int, int, int, int, int]]:
        limits, whole = self.limits, []
        for example in range(len(self.sizes)):
            start = 0
            while start < self.sizes[example]:
                length = self.reach(example, start, limits.tokens, limits.loss_tokens)
                if length == limits.tokens:
                    self.close([(example, start, length)])
                else:
                    whole.append((example, start, length, self.loss(example, start, length)))
                start += length
        if whole:
            self.fill(np.array(whole, np.int64))
        return self.pieces

    def close(self, members: list[tuple[int, int, int]]) -> None:
        offset = 0
        for example, start, length in members:
            self.pieces.append((example, start, length, self.sequences, offset))
            offset += length
        self.sequences += 1

    def fill(self, items: np.ndarray) -> None:
        """Pack ``items`` (example, start, length, loss), none of which fills a sequence alone."""
        limits = self.limits
        kinds, order = np.unique(items[:, 2:], axis=0, return_inverse=True)
        order = order.ravel()
        by_kind, left = items[np.argsort(order, kind="stable")], np.bincount(order, minlength=len(kinds))
        last = np.cumsum(left)
        size = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        needs = np.column_stack((kinds[:, 0], np.ones(len(kinds)), kinds[:, 1])) / size
        weights = (needs * left[:, None]).sum(0) / left.sum()
        rest: tuple[int, int, int] | None = None
        waiting = int(left.sum())
        while waiting or rest:
            members, tokens, loss = [], limits.tokens, limits.loss_tokens
            if rest:
                members, tokens, loss, rest = [rest], tokens - rest[2], loss - self.loss(*rest), None
            while waiting and tokens and len(members) < limits.segments:
                room = np.array([tokens, limits.segments - len(members), loss]) / size
                fit = needs @ (weights * room)
                fit[(left == 0) | (kinds[:, 0] > tokens) | (kinds[:, 1] > loss)] = -1
                kind = int(np.argmax(fit))
                whole = fit[kind] >= 0
                if not whole:
                    kind = int(np.argmax(np.where(left > 0, kinds[:, 0], -1)))
                example, start, length, _ = map(int, by_kind[last[kind] - left[kind]])
                part = length if whole else self.reach(example, start, tokens, loss)
                if not part:
                    break  # only loss-bearing tokens are left, and no room for them
                left[kind] -= 1
                waiting -= 1
                members.append((example, start, part))
                tokens, loss = tokens - part, loss - self.loss(example, start, part)
                if part < length:
                    rest = (example, start + part, length - part)
                    break
            if waiting or rest or not tokens:
                self.close(members)
            else:
                self.close_in_powers(members)

    def close_in_powers(self, members: list[tuple[int, int, int]]) -> None:
        """Cut the last pieces into sequences whose lengths are powers of two."""
        total, members = sum(m[2] for m in members), members[::-1]
        while total:
            room = 1 << total.bit_length() - 1
            total -= room
            chosen = []
            while room:
                example, start, length = members.pop()
                part = min(length, room)
                chosen.append((example, start, part))
                room -= part
                if part < length:
                    members.append((example, start + part, length - part))
            self.close(chosen)


def pack_examples(examples: DataFrame, rank_file: str, special_ids: dict[str, int], end_id: int, limits: Limits = Limits(),
                  id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None) -> DataFrame:
    """One row per piece: the example's id, ``start`` and ``length`` within the example's tokens (prompt, text, then ``end_id``),
    ``ids`` (packed little-endian unsigned 32-bit integers), ``doc_tokens``, ``loss_tokens`` (of the piece), ``sequence_id`` and
    ``offset`` within that sequence. Tokens of ``prompt_col`` bear no loss.
    ``special_ids`` has the ids of special strings that texts may hold."""
    ranks = read_shared_file(examples.sparkSession, rank_file)

    def texts_in(batch: pa.RecordBatch) -> Iterator[tuple[int, list[A.Texts]]]:
        """The rows of ``batch`` in slices, each with its prompts and texts."""
        columns = [next(A.texts_of(c, 1 << 62)) for c in batch.columns[1:]]
        both = sum(c.bounds for c in columns)
        for part in A.slices(np.zeros(0, np.uint8), both, SLICE_BYTES):
            rows = slice(part.first, part.first + len(part) + 1)
            yield part.first, [A.Texts(0, c.data[c.bounds[rows][0]:c.bounds[rows][-1]], c.bounds[rows] - c.bounds[rows][0]) for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(ranks), special_ids)
        sequence = TaskContext.get().partitionId() << 32
        for batch in (b for b in batches if b.num_rows):
            for first, columns in texts_in(batch):
                encoded = [encoder.all(c) for c in columns]
                prompts = np.diff(encoded[0][1]) if len(encoded) > 1 else np.zeros(len(columns[0]), np.int64)
                sizes = sum(np.diff(bounds) for _, bounds in encoded) + 1
                packer = Packer(sizes, prompts, limits)
                rows, starts, lengths, sequences, offsets = np.array(packer.run(), np.int64).T
                ids = []
                for row, start, length in zip(rows, starts, lengths):
                    at, parts = 0, []
                    for flat, bounds in (*encoded, (np.array([end_id], np.uint32), None)):
                        a, b = (bounds[row], bounds[row + 1]) if bounds is not None else (0, 1)
                        parts.append(flat[a + max(0, start - at):max(a, min(b, a + start + length - at))])
                        at += b - a
                    ids.append(np.concatenate(parts).astype("<u4").tobytes())
                loss = starts + lengths - np.clip(prompts[rows], starts, starts + lengths)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows + first)), *map(pa.array, (starts, lengths)), pa.array(ids, pa.binary()),
                     *map(pa.array, (sizes[rows], loss, sequence + sequences, offsets))], names)
                sequence += packer.sequences

    names = [id_col, "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
    schema = (f"`{id_col}` {examples.schema[id_col].dataType.simpleString()}, start bigint, length bigint, ids binary, "
              "doc_tokens bigint, loss_tokens bigint, sequence_id bigint, offset bigint")
    columns = [examples[c].cast("string").alias(f"_{i}") for i, c in enumerate([prompt_col, text_col] if prompt_col else [text_col])]
    return examples.select(F.col(id_col), *columns).mapInArrow(run, schema)
