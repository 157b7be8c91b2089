"""Group spelling variants: words that differ from a much more frequent word by one letter.

Two words with one letter inserted, deleted or replaced agree in a first and a last part that together miss
at most one letter of the longer word. So they share their first or their last half, and only words
that do so meet. Tasks lay them out as matrices of code points, one row for each word, and compare
whole blocks of rows with each other: the lengths of the common first and last parts of all pairs come
from a few steps for each letter position. Halves that very many words share are dealt over
several tasks by pairs of blocks.

Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF), A-Z as a-z. Defined results: a null or empty text
has no words; repeated rows count again; an empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import arrays as A
from tallyspark.llm.storage import stored

#: Words in a block that one task gets for a frequent half, and rows compared with each other in one step.
BLOCK, TILE = 2048, 256


def letter_runs(texts: A.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each longest run of Latin letters."""
    letters = ((texts.data | 0x20) >= 0x61) & ((texts.data | 0x20) <= 0x7A) & (texts.data < 0x80) | (texts.data == 0xC3)
    letters[1:] |= texts.data[:-1] == 0xC3
    marks = np.zeros(256, bool)
    marks[1] = True
    return A.spans(A.Texts(0, letters.view(np.uint8), texts.bounds), marks)


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words with enough letters and occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in A.texts_of(batch.column(0), 8 * A.SLICE_BYTES):
                starts, ends, _ = letter_runs(texts)
                long = np.flatnonzero(ends - starts >= min_length)
                starts, ends = starts[long], ends[long]
                _, first, n = np.unique(A.hash_spans(texts.data, starts, ends, A.FOLDED_VALUES), return_index=True, return_counts=True)
                data = texts.data.tobytes()
                # bytes.lower changes A-Z only
                words = pa.array([data[starts[i]:ends[i]].lower() for i in first], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([words, pa.array(n.astype(np.int64))], ["word", "n"])

    counted = docs.select(docs[text_col].cast("string").alias("text")).mapInArrow(run, "word string, n bigint")
    return (counted.where(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _by_halves(words: DataFrame) -> DataFrame:
    """``words`` once for each half that they may share with a word as long or a letter longer or shorter:
    ``longer`` (letters of the longer word), ``first`` (first half or last) and ``half``."""
    longer = words.withColumn("longer", F.explode(F.array(F.char_length("word"), F.char_length("word") + 1)))
    size = F.floor(F.col("longer") / 2).cast("int")
    halves = F.array(F.struct(F.lit(True).alias("first"), F.left("word", size).alias("half")),
                     F.struct(F.lit(False).alias("first"), F.right("word", size).alias("half")))
    return longer.select("word", "n", "longer", F.inline(halves))


def _dealt(halves: DataFrame) -> DataFrame:
    """Rows with the group (``meets``) in which they are compared. The words of a frequent half are split into blocks, and
    each pair of blocks is a group, whose sides 0 and 1 are compared; side null: with all."""
    key = ["longer", "first", "half"]
    frequent = halves.groupBy(*key).count().where(F.col("count") > BLOCK)
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK).cast("int")
    own, other = F.pmod(F.xxhash64("word"), blocks).cast("int"), F.col("other")
    split = halves.join(frequent, key, "left").select(
        *key, "word", "n", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    side = F.when(F.col("own") != other, (F.col("own") > other).cast("int"))
    return split.select("word", "n", "longer", "first", side.alias("side"),
                        F.xxhash64(*key, F.least("own", other), F.greatest("own", other)).alias("meets"))


def _matrix(words: list[bytes]) -> np.ndarray:
    """Code points of ``words``, one row each, filled up with zeros."""
    packed = np.array(words, np.bytes_)
    return packed.view(np.uint8).reshape(len(words), packed.dtype.itemsize)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first letters each row of ``a`` shares with each row of ``b``."""
    same, length = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.int32)
    for i in range(min(a.shape[1], b.shape[1])):
        same &= (a[:, i, None] == b[None, :, i]) & (a[:, i, None] != 0)
        if not same.any():
            break
        length += same
    return length


def _single_edits(words: list[bytes], longer: np.ndarray, first: np.ndarray, side: np.ndarray, meets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words that differ by one edit, each pair in both orders. Rows of a group lie together."""
    found = [np.zeros((2, 0), np.int64)]
    sizes = np.array([len(w) for w in words])
    for a in range(0, len(words), TILE):
        end = min(a + TILE, len(words))
        for b in range(a, len(words), TILE):
            if b > a and meets[b] != meets[end - 1]:
                break
            i, j = slice(a, end), slice(b, min(b + TILE, len(words)))
            (head_i, tail_i), (head_j, tail_j) = ((_matrix(words[s]), _matrix([w[::-1] for w in words[s]])) for s in (i, j))
            begins = _common(head_i, head_j)
            near = begins + _common(tail_i, tail_j) >= longer[i, None] - 1
            near &= (meets[i, None] == meets[None, j]) & (np.maximum(sizes[i, None], sizes[None, j]) == longer[i, None])
            near &= (side[i, None] != side[None, j]) | (side[i, None] < 0)
            near &= first[i, None] | (begins < longer[i, None] // 2)  # else they meet by their first half, too
            pairs = np.array(np.nonzero(near)) + [[a], [b]]
            pairs = pairs[:, pairs[0] < pairs[1]]
            found += [pairs, pairs[::-1]]
    return tuple(np.concatenate(found, 1))


def near_words(words: DataFrame) -> DataFrame:
    """For each row of ``words`` (``word``, ``n``; no word twice) that differs from others by a single edit: ``word``,
    ``n_near`` (how many such others), and ``best`` (n and word of the most frequent, of equals the first by code points)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        for batch in (*batches, None):
            rows = pa.Table.from_batches([batch]) if batch is not None else None
            if waiting is not None:
                rows = waiting if rows is None else pa.concat_tables([waiting, rows])
            if rows is None or not rows.num_rows:
                continue
            meets = rows.column("meets").to_numpy()
            # the last group may go on in the next batch
            full = len(meets) if batch is None else int(np.flatnonzero(np.append(True, meets[1:] != meets[:-1]))[-1])
            waiting, rows, meets = rows.slice(full), rows.slice(0, full), meets[:full]
            words = [w.encode("latin-1") for w in rows.column("word").to_pylist()]
            a, b = _single_edits(words, rows.column("longer").to_numpy(), rows.column("first").to_numpy(),
                                 rows.column("side").fill_null(-1).to_numpy(), meets)
            word, n = rows.column("word").combine_chunks(), rows.column("n").combine_chunks()
            yield from pa.table([word.take(pa.array(a)), word.take(pa.array(b)), n.take(pa.array(b))], ["word", "near", "near_n"]).to_batches()

    dealt = _dealt(_by_halves(words)).repartition("meets").sortWithinPartitions("longer", "meets")
    pairs = dealt.mapInArrow(run, "word string, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("word")))
    return pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.minus_n")).alias("n"), "best.word").alias("best"))


def _followed(forms: DataFrame, factor: int) -> DataFrame:
    """``forms`` (``word``, ``root``, ``n``) with each root replaced by the last one that can be reached. A step multiplies the
    number of occurrences by ``factor`` at least, which bounds the number of steps; each round doubles those taken."""
    most = forms.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, factor)))):
        following = forms.select(F.col("word").alias("root"), F.col("root").alias("later"))
        forms = stored(forms.join(following, "root", "left").select("word", F.coalesce("later", "root").alias("root"), "n"), "roots")
    return forms


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """One row per word with at least ``min_length`` letters and ``min_count`` occurrences: ``word``, ``n``, ``n_near`` (words that differ
    by one letter), ``form`` and ``form_n`` (the most frequent of these if it is ``factor`` times as frequent, else null)
    and ``root`` (the last word reached by following forms)."""
    words = stored(count_words(docs, text_col, min_length, min_count), "words")
    near = words.join(near_words(words), "word", "left")
    chosen = F.when(F.col("best.n") >= factor * F.col("n"), F.col("best"))
    table = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                               chosen["word"].alias("form"), chosen["n"].alias("form_n")), "forms")
    roots = _followed(table.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"), F.col("form_n").alias("n")), factor)
    return table.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
