"""Byte-level BPE encoding and decoding with a tiktoken rank file.

Encoding: texts are split into words (pre-tokens); each distinct word of the corpus is
shuffled to one place and encoded once; its ids are joined back to the blocks of
documents that hold it, and put together by the words' positions in each text. Decoding
looks ids up in the table of token bytes, which the vocabulary bounds.

The splitter follows the rank files' pattern: ``'s 't 're 've 'm 'll 'd``, then runs of
letters, digits or other characters, each with one space before it, then white space.

Defined results: a null text encodes like an empty one, to no ids; repeated rows give
repeated results.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tallyspark.llm import arrays as A
from tallyspark.llm import blocks as B
from tallyspark.llm.token_counts import read_shared_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTER, DIGIT, OTHER, SPACE, UNKNOWN = range(5)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from the text of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class CharacterKinds:
    """Whether a character counts as letter, digit, white space or other, by the encoding
    library's own Unicode tables. Each character is asked for once."""

    def __init__(self) -> None:
        ranks = {bytes([i]): i for i in range(256)}
        for first in b"a1!":
            ranks |= {bytes([first, i]): len(ranks) + i for i in range(256)}
        self._pairs = tiktoken.Encoding("pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)

    def _ask(self, character: str) -> int:
        # a pair merges only if both characters are in one word
        size = len(character.encode())
        return next((kind for kind, first in enumerate("a1!")
                     if len(self._pairs.encode_ordinary(first + character)) == size), SPACE)

    def of(self, codes: np.ndarray) -> np.ndarray:
        kinds = self.kinds[codes]
        for code in np.unique(codes[kinds == UNKNOWN]):
            self.kinds[code] = self._ask(chr(code))
        return self.kinds[codes]


def code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points of the UTF-8 characters that start ``at``."""
    first = data[at]
    codes = first.astype(np.int32)
    for size, low, high, bits in ((2, 0xC0, 0xDF, 0x1F), (3, 0xE0, 0xEF, 0x0F), (4, 0xF0, 0xF7, 0x07)):
        long = np.flatnonzero((first >= low) & (first <= high))
        value = codes[long] & bits
        for i in range(1, size):
            value = value << 6 | data[at[long] + i] & 0x3F
        codes[long] = value
    return codes


def pre_tokens(texts: A.Texts, kinds: CharacterKinds) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row and hash of each word that the split pattern finds."""
    at = np.flatnonzero((texts.data & 0xC0) != 0x80)
    n = len(at)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    codes = code_points(texts.data, at)
    kind = kinds.of(codes)
    text_start = np.zeros(n + 1, bool)
    text_start[np.searchsorted(at, texts.bounds)] = True
    begins = text_start[:n].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    # the last white space before other characters: a plain space joins them, another one stands alone
    after_space = np.flatnonzero(begins[1:] & ~text_start[1:n] & (kind[:-1] == SPACE)) + 1
    begins[after_space - 1] = True
    begins[after_space[codes[after_space - 1] == 0x20]] = False
    # 's 't 'm 'd 're 've 'll where a word begins with the apostrophe
    next_one, next_two = np.zeros(n, np.int32), np.zeros(n, np.int32)
    next_one[:-1] = np.where(text_start[1:n], 0, codes[1:])
    next_two[:-1] = np.where(text_start[1:n], 0, next_one[1:])
    quote = begins & (codes == ord("'"))
    short = quote & np.isin(next_one, [ord(c) for c in "stmd"])
    pairs = [(next_one == ord(a)) & (next_two == ord(b)) for a, b in ("re", "ve", "ll")]
    long = quote & np.logical_or.reduce(pairs)
    for found, letters in ((short, 1), (long, 2)):
        where = np.flatnonzero(found)
        begins[where + 1] = False
        rest = where + 1 + letters
        begins[rest[rest < n]] = True
    starts = at[begins]
    ends = np.append(starts[1:], len(texts.data))
    return starts, ends, np.searchsorted(texts.bounds, starts, "right") - 1, A.hash_spans(texts.data, starts, ends)


def _splitter() -> B.Splitter:
    kinds = CharacterKinds()
    return lambda texts: pre_tokens(texts, kinds)


def unsplit_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Encodes each text as a single word, however long it is."""
    return tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def id_type(ranks: bytes) -> str:
    """The smallest unsigned type that holds every id of the vocabulary."""
    return "<u2" if max(read_ranks(ranks).values()) < 1 << 16 else "<u4"


def encode_words(words: DataFrame, ranks: bytes) -> DataFrame:
    """The hash of each of ``words`` with its packed ids. All rows of a word come to one task in a
    row, so each distinct word is encoded once."""
    kind = id_type(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = unsplit_encoding(read_ranks(ranks))
        last_word, last_ids = None, b""
        for batch in batches:
            coded = batch.column("word").dictionary_encode()
            words, ids = coded.dictionary.to_pylist(), []
            for word in words:
                if word != last_word:
                    last_word, last_ids = word, np.array(encoding.encode_ordinary(word.decode()), kind).tobytes()
                ids.append(last_ids)
            bounds = np.concatenate(([0], np.cumsum([len(w) for w in words], dtype=np.int64)))
            hashes = A.hash_spans(np.frombuffer(b"".join(words), np.uint8), bounds[:-1], bounds[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), pa.array(hashes).take(coded.indices), pa.array(ids, pa.binary()).take(coded.indices)],
                ["block", "word_hash", "ids"])

    return (words.repartition("word").sortWithinPartitions("word")
            .mapInArrow(run, "block int, word_hash bigint, ids binary"))


class Decoder:
    """The table of token bytes."""

    def __init__(self, ranks: bytes) -> None:
        tokens = {rank: token for token, rank in read_ranks(ranks).items()}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bounds = np.concatenate(([0], np.cumsum([len(t) for t in table])))
        self.data = np.frombuffer(b"".join(table), np.uint8)

    def rows(self, ids: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        """For each row of ``ids`` the bytes that they stand for, and the ids as 32-bit integers."""
        parts = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        return [pa.array([B.gather(self.data, self.bounds, x).tobytes() for x in parts], pa.binary()),
                pa.array([x.astype("<u4").tobytes() for x in parts], pa.binary())]


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and the token ids of its text, ``ids`` (array<int>)."""
    ranks = read_shared_file(docs.sparkSession, rank_file)
    return _assembled(docs, ranks, id_col, text_col, {"ids": "array<int>"}, lambda: lambda ids, bounds: [
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))])


def round_trip(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the token ids of its text as little-endian 32-bit integers, ``id_bytes``, and
    the bytes that these decode to, ``decoded``."""
    ranks = read_shared_file(docs.sparkSession, rank_file)
    return _assembled(docs, ranks, id_col, text_col, {"decoded": "binary", "id_bytes": "binary"}, lambda: Decoder(ranks).rows)


def _assembled(docs: DataFrame, ranks: bytes, id_col: str, text_col: str, columns: dict[str, str],
               finisher: Callable[[], Callable[[np.ndarray, np.ndarray], list[pa.Array]]]) -> DataFrame:
    """Each row's id and the ``columns`` that the finisher makes of some rows' token ids and their bounds."""
    dealt = B.deal_into_blocks(docs, [id_col], text_col)
    kind = id_type(ranks)
    words = encode_words(B.distinct_words(dealt, _splitter, as_bytes=True), ranks)

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        split, finish = _splitter(), finisher()
        words = words.sort_by("word_hash").combine_chunks()
        hashes = words.column("word_hash").to_numpy()
        packed = words.column("ids").cast(pa.large_binary()).combine_chunks()
        packed = packed.chunk(0) if isinstance(packed, pa.ChunkedArray) and packed.num_chunks else packed
        ids, bounds = np.zeros(0, kind), np.zeros(1, np.int64)
        if len(hashes):
            bounds = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset:packed.offset + len(packed) + 1] // np.dtype(kind).itemsize
            ids = np.frombuffer(packed.buffers()[2], kind, int(bounds[-1]))
        out = []
        for row in range(texts.num_rows):
            doc_ids = texts.column(id_col)[row].values
            for part in B.small_slices(B.unpack(texts, row)):
                _, _, rows, found = split(part)
                at = B.find(hashes, found.view(np.int64))
                sizes = np.bincount(rows, bounds[at + 1] - bounds[at], len(part)).astype(np.int64)
                made = finish(B.gather(ids, bounds, at), np.concatenate(([0], np.cumsum(sizes))))
                out.append(pa.table([doc_ids.slice(part.first, len(part)), *made], [id_col, *columns]))
        pa.default_memory_pool().release_unused()  # else waiting workers keep what this block took
        return pa.concat_tables(out)

    schema = ", ".join([f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}", *(f"{c} {t}" for c, t in columns.items())])
    return dealt.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(assemble, schema)


def decode_texts(encoded: DataFrame, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` with the bytes that each row's ``ids`` stand for, ``decoded``, and with the ids
    themselves as little-endian 32-bit integers, ``id_bytes``."""
    ranks = read_shared_file(encoded.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(ranks)
        for batch in (b.slice(at, 100) for b in batches for at in range(0, b.num_rows, 100)):
            ids = [np.zeros(0, np.int64) if row.values is None else row.values.to_numpy() for row in batch.column("ids")]
            made = decoder.rows(np.concatenate(ids), np.concatenate(([0], np.cumsum([len(x) for x in ids]))))
            yield pa.RecordBatch.from_arrays([batch.column(id_col), batch.column("ids"), *made], [id_col, "ids", "decoded", "id_bytes"])

    id_kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(run, f"`{id_col}` {id_kind}, ids array<int>, decoded binary, id_bytes binary")
