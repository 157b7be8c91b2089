"""Find test items that occur in texts, also with their parts in another order.

Greedy string tiling: windows of ``min_tile`` consecutive words shared by an item and a
text are the seeds, found by running hashes; joined seeds give the longest common
matches, which are marked from the longest down so that none overlaps another. The
share of an item's words that the tiles cover decides. Passages that were reordered or partly
rewritten still count with what is left of them.

Test sets are small beside the corpus but not bounded: they are handled in blocks of
limited bytes, each compared with all texts. Texts don't move between tasks.

Words are runs of letters and digits, A-Z as a-z; in scripts written without spaces, such as Chinese, Japanese and
Thai, every character is a word. Defined results: null and empty texts match nothing; an item of fewer than
``min_tile`` words is found where it is a line of its own, as within a sentence such words stand by chance;
repeated items and texts are each reported.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import arrays as A

BLOCK_BYTES = 4 << 20
#: Most pairs of equal windows of one item and one text that are listed; with more, longest matches are searched one by one.
MOST_SEEDS = 100_000


@dataclass
class TestItems:
    """A block of items: the hashes of each item's words, and the sorted hashes of all windows of ``min_tile``
    words with the item and position of each. ``groups``: where the next hash or item begins in them. ``short``: by number of
    words, the sorted hashes and numbers of the items with fewer words."""

    ids: list
    words: list[np.ndarray]
    n_words: np.ndarray
    seeds: np.ndarray
    items: np.ndarray
    positions: np.ndarray
    groups: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def words_of(texts: A.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and start of every word."""
    starts, ends, rows = A.spans(texts, A.PLAIN_WORD)
    lead = np.flatnonzero((texts.data >= 0xE0) & (texts.data <= 0xE9))
    if len(lead):  # characters of three bytes: from U+3000 to U+9FFF, Thai and Lao, Burmese, Khmer
        first, second = texts.data[lead], texts.data[lead + 1]
        alone = lead[(first >= 0xE3) | ((first == 0xE0) & (second >= 0xB8))
                     | ((first == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F)))]
        after = alone + 3
        after = after[after < ends[np.searchsorted(starts, alone, "right") - 1]]
        cuts = np.unique(np.concatenate((starts, alone, after)))
        span = np.searchsorted(starts, cuts, "right") - 1
        starts, ends, rows = cuts, np.minimum(ends[span], np.append(cuts[1:], len(texts.data))), rows[span]
    return A.hash_spans(texts.data, starts, ends, A.FOLDED_VALUES), rows, starts


def index_items(ids: list, texts: list[str | None], min_tile: int) -> TestItems:
    words, seeds, items, positions = [], [], [], []
    for part in A.texts_of(pa.array(texts, pa.string())):
        hashes, rows, _ = words_of(part)
        keys, at = A.windows(hashes, rows, min_tile)
        before = np.concatenate(([0], np.cumsum(A.per_row(rows, len(part)))))
        words += [hashes[a:b] for a, b in zip(before, before[1:])]
        seeds.append(keys)
        items.append(rows[at] + part.first)
        positions.append(at - before[rows[at]])
    seeds, items, positions = (np.concatenate(x) for x in (seeds, items, positions))
    order = np.lexsort((positions, items, seeds))
    seeds, items, positions = seeds[order], items[order], positions[order]
    new = np.ones(len(seeds) + 1, bool)
    new[1:-1] = (np.diff(items) != 0) | (seeds[1:] != seeds[:-1])
    n_words, short = np.array([len(w) for w in words]), {}
    for n in np.unique(n_words[(n_words > 0) & (n_words < min_tile)]):
        which = np.flatnonzero(n_words == n)
        keys = np.concatenate([A.long_windows(words[i], n) for i in which])
        short[int(n)] = np.sort(keys), which[np.argsort(keys, kind="stable")]
    return TestItems(ids, words, n_words, seeds, items, positions, np.flatnonzero(new), short)


def tile(item_at: np.ndarray, text_at: np.ndarray, min_tile: int) -> list[tuple[int, int, int]]:
    """Tiles (length, item position, text position) from the seeds of one item and one text."""
    order = np.lexsort((item_at, text_at - item_at))
    item_at, text_at = item_at[order], text_at[order]
    joined = (np.diff(item_at) == 1) & (np.diff(text_at) == 1)
    first = np.flatnonzero(np.concatenate(([True], ~joined)))
    length = np.diff(np.concatenate((first, [len(item_at)]))) + min_tile - 1
    matches = [(-int(n), int(i), int(j)) for n, i, j in zip(length, item_at[first], text_at[first])]
    heapq.heapify(matches)
    item_used, text_used, tiles = set(), set(), []
    while matches:
        n, i, j = heapq.heappop(matches)
        free = [i + k not in item_used and j + k not in text_used for k in range(-n)]
        if all(free):
            tiles.append((-n, i, j))
            item_used.update(range(i, i - n))
            text_used.update(range(j, j - n))
            continue
        k = 0  # what earlier tiles left of this match may still be the longest later
        while k < len(free):
            end = k
            while end < len(free) and free[end]:
                end += 1
            if end - k >= min_tile:
                heapq.heappush(matches, (k - end, i + k, j + k))
            k = end + 1
    return tiles


def tile_words(item: np.ndarray, text: np.ndarray, min_tile: int) -> list[tuple[int, int, int]]:
    """The tiles that ``tile`` gives, from the words' hashes. Memory grows with the words, not with the pairs of equal
    windows, of which texts that repeat a few words have very many."""
    used, tiles = [np.zeros(len(item), bool), np.zeros(len(text), bool)], []

    def free_windows(n: int) -> list[tuple[np.ndarray, np.ndarray]]:
        out = []
        for words, taken in zip((item, text), used):
            before = np.concatenate(([0], np.cumsum(taken)))
            at = np.flatnonzero(before[n:] == before[:-n])
            out.append((at, A.long_windows(words, n)[at]))
        return out

    def is_shared(n: int) -> bool:
        (_, ours), (_, theirs) = free_windows(n)
        return bool(np.isin(ours, theirs).any())

    longest = min(len(item), len(text))
    while longest >= min_tile and is_shared(min_tile):
        low, high = min_tile, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if is_shared(middle) else (low, middle - 1)
        (item_at, ours), (text_at, theirs) = free_windows(low)
        order = np.argsort(theirs, kind="stable")
        text_at, theirs = text_at[order], theirs[order]
        first, stop = np.searchsorted(theirs, ours), np.searchsorted(theirs, ours, "right")
        reached: dict[int, int] = {}
        for k in np.flatnonzero(stop > first):
            i = int(item_at[k])
            if used[0][i] or used[0][i + low - 1]:
                continue
            place = reached.get(first[k], first[k])
            while place < stop[k] and (used[1][text_at[place]] or used[1][text_at[place] + low - 1]):
                place += 1
            reached[first[k]] = place
            if place < stop[k]:
                j = int(text_at[place])
                tiles.append((low, i, j))
                used[0][i:i + low] = used[1][j:j + low] = True
        longest = low - 1
    return tiles


def short_matches(hashes: np.ndarray, rows: np.ndarray, lines: np.ndarray, tests: TestItems) -> Iterator[tuple[int, int, int, int, int]]:
    """As ``matches_in``, for the short items: lines that have the same words."""
    edge = np.ones(len(lines) + 1, bool)
    edge[1:-1] = np.diff(lines) != 0
    for n, (keys, items) in tests.short.items():
        at = np.flatnonzero(edge[:-n] & edge[n:]) if len(lines) >= n else np.zeros(0, int)
        at = at[lines[at] == lines[at + n - 1]]
        found = A.long_windows(hashes, n)[at]
        low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, "right")
        for row, item in sorted({(int(rows[a]), int(i)) for a, x, y in zip(at, low, high) for i in items[x:y]}):
            yield row, item, n, 1, n


def matches_in(texts: A.Texts, tests: TestItems, min_tile: int, min_share: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, item, covered words, number of tiles and longest tile of each match."""
    hashes, rows, starts = words_of(texts)
    if tests.short and len(rows):
        yield from short_matches(hashes, rows, np.cumsum(texts.data == 0x0A)[starts] + rows, tests)
    keys, at = A.windows(hashes, rows, min_tile)
    low = np.searchsorted(tests.seeds, keys)
    hit = np.flatnonzero(tests.seeds[np.minimum(low, len(tests.seeds) - 1)] == keys) if len(tests.seeds) else []
    if not len(hit):
        return
    # each text's distinct windows, and the items that have them
    order = hit[np.lexsort((low[hit], rows[at[hit]]))]
    at, low, keys = at[order], low[order], keys[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(low) != 0) | (np.diff(rows[at]) != 0))))
    n_places = np.diff(np.append(first, len(at)))
    group = np.searchsorted(tests.groups, low[first])
    n_groups = np.searchsorted(tests.groups, np.searchsorted(tests.seeds, keys[first], "right")) - group
    window = np.repeat(np.arange(len(first)), n_groups)
    group = np.repeat(group - np.cumsum(n_groups) + n_groups, n_groups) + np.arange(len(window))
    seed, n_seeds = tests.groups[group], tests.groups[group + 1] - tests.groups[group]
    item, row, place, n_places = tests.items[seed], rows[at[first[window]]], first[window], n_places[window]
    order = np.lexsort((item, row))
    item, row, seed, n_seeds, place, n_places = (x[order] for x in (item, row, seed, n_seeds, place, n_places))
    cuts = np.flatnonzero(np.concatenate(([True], (np.diff(item) != 0) | (np.diff(row) != 0), [True])))
    enough = min_tile * np.add.reduceat(n_seeds, cuts[:-1]) >= min_share * tests.n_words[item[cuts[:-1]]]  # else no tiling covers enough
    for begin, end in zip(cuts[:-1][enough], cuts[1:][enough]):
        pairs, mine, r = n_seeds[begin:end] * n_places[begin:end], int(item[begin]), int(row[begin])
        if pairs.sum() > MOST_SEEDS:
            tiles = tile_words(tests.words[mine], hashes[slice(*np.searchsorted(rows, (r, r + 1)))], min_tile)
        else:
            which = np.repeat(np.arange(begin, end), pairs)
            offset = np.arange(len(which)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
            tiles = tile(tests.positions[seed[which] + offset // n_places[which]], at[place[which] + offset % n_places[which]], min_tile)
        words = sum(t[0] for t in tiles)
        if words >= min_share * tests.n_words[mine]:
            yield r, mine, words, len(tiles), max(t[0] for t in tiles)


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, min_tile: int) -> Iterator[TestItems]:
    """The items in blocks of about ``BLOCK_BYTES``, one at a time."""
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == block).collect()
        if rows:
            yield index_items([r.id for r in rows], [r.text for r in rows], min_tile)


def find_test_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text", min_tile: int = 5,
                    min_share: float = 0.5) -> DataFrame:
    """One row per text and test item of which tiles cover ``min_share`` of the words or more."""
    texts = docs.select(docs[id_col].alias("doc"), docs[text_col].cast("string").alias("text"))
    kinds = [docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_id_col].dataType.simpleString()]
    schema = f"`{id_col}` {kinds[0]}, `{item_id_col}` {kinds[1]}, n_item_words bigint, n_shared_words bigint, coverage double, n_tiles bigint, longest_tile bigint"

    def search(tests: TestItems) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(row + part.first, *rest) for part in A.texts_of(batch.column(1))
                         for row, *rest in matches_in(part, tests, min_tile, min_share)]
                row, item, words, n_tiles, longest = (np.array(x, np.int64) for x in (zip(*found) if found else [()] * 5))
                total = tests.n_words[item]
                columns = [batch.column(0).take(pa.array(row)), pa.array([tests.ids[i] for i in item], item_type),
                           total, words, words / np.maximum(total, 1), n_tiles, longest]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

        return texts.mapInArrow(run, schema)

    item_type = benchmark.select(item_id_col).limit(0).toArrow().schema.field(0).type
    names = [id_col, item_id_col, "n_item_words", "n_shared_words", "coverage", "n_tiles", "longest_tile"]
    found = [search(tests) for tests in item_blocks(benchmark, item_id_col, item_text_col, min_tile)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text", min_tile: int = 5, min_share: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item, with all their columns."""
    at = docs.columns.index(text_col)

    def without(kept: DataFrame, tests: TestItems) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for part in A.texts_of(batch.column(at)):
                    for row, *_ in matches_in(part, tests, min_tile, min_share):
                        clean[part.first + row] = False
                yield batch.filter(pa.array(clean))

        return kept.mapInArrow(run, docs.schema)

    return reduce(without, item_blocks(benchmark, item_id_col, item_text_col, min_tile), docs)
