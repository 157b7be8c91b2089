"""Link texts that share most of their five-word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches the limit. Similar sets
share one of their first shingles, however shingles are ordered, so only short prefixes
need to be compared. Rare shingles come first in the order. A document whose prefix
would still meet many others gets a longer one, and a pair must then share as many more
prefix shingles before its sets are compared: a set of ``n`` shingles has a prefix of
``n - ceil(t n) + m`` and its pairs need ``m`` shared ones, and so many that the rest of the
sets can still make up the similarity. Each prefix shingle carries its place in the set, as a pair
of about equal sets has to share one in little more than half of the prefix: a copy with
too many shingles of its own meets no other copy of the same text.

Texts with equal sets are one node. Each list of nodes with a common prefix shingle
first links all to the node with the fewest rarer shingles, most likely the text that the others
were copied from, which joins large groups of near copies without
their pairs; then all other pairs of nodes that are still apart are compared. How often shingles occur
is estimated from all texts in a table of fixed size; it decides only the order, never
a result.

Words end at ASCII white space, A-Z as a-z. Defined results: a text of fewer than five
words has one shingle, the whole text; null and empty texts have none and link with
nothing; repeated rows link like other equal texts; a null id is passed over as group id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from tallyspark.llm import arrays as A
from tallyspark.llm.components import connected_components
from tallyspark.llm.storage import stored
from tallyspark.llm.tables import SCHEMA as TABLE_SCHEMA
from tallyspark.llm.tables import add_up, parts_of

SLOTS = 1 << 22
MAX_MATCHES = 4
#: Bits of the filter that tells which texts' sets are needed.
FILTER_BITS = 1 << 27


def shingle_sets(texts: A.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and the row of each, ordered by row and hash."""
    starts, ends, rows = A.spans(texts, A.SPACED_WORD)
    words = A.hash_spans(texts.data, starts, ends, A.FOLDED_VALUES)
    hashes, at = A.windows(words, rows, size)
    rows_of = rows[at]
    few = np.flatnonzero((A.per_row(rows, len(texts)) < size)[rows])  # words of short texts
    count = A.per_row(rows[few], len(texts))
    for n in range(1, size):
        short, begin = A.windows(words[few], rows[few], n)
        chosen = count[rows[few][begin]] == n
        hashes = np.concatenate((hashes, A.mix(short[chosen] + np.uint64(n))))
        rows_of = np.concatenate((rows_of, rows[few][begin][chosen]))
    order = A.row_order(rows_of, hashes)
    hashes, rows_of = hashes[order], rows_of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows_of[1:] != rows_of[:-1])
    return hashes[new], rows_of[new]


def set_nodes(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each row's set, and a hash that equal sets share."""
    sizes = A.per_row(rows, n)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(A.mix(hashes), dtype=np.uint64)))
    ends = np.cumsum(sizes)
    return sizes, A.mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _rows(docs: DataFrame, function, schema: str) -> DataFrame:
    """``function`` of each slice of texts and the rows' first column, as Arrow batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in A.texts_of(batch.column(1)):
                yield function(texts, batch.column(0).slice(texts.first, len(texts)))

    return docs.mapInArrow(run, schema)


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``n_shingles`` and ``node`` of every text."""
    def describe(texts: A.Texts, ids: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, set_nodes(*shingle_sets(texts, size), len(texts)))],
                                          ["id", "n_shingles", "node"])

    return _rows(docs, describe, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles bigint, node bigint")


def shingle_frequency(docs: DataFrame, size: int) -> np.ndarray:
    """How many texts hold a shingle of each of ``SLOTS`` hash slots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.float32)
        for batch in batches:
            for texts in A.texts_of(batch.column(1)):
                hashes, _ = shingle_sets(texts, size)
                np.add.at(counts, (hashes % np.uint64(SLOTS)).astype(np.int64), np.float32(1))
        yield parts_of(counts, TaskContext.get().partitionId(), 16)

    return add_up(docs.mapInArrow(run, TABLE_SCHEMA), SLOTS, "float32")


def prefixes(docs: DataFrame, frequency: np.ndarray, size: int, percent: int) -> DataFrame:
    """``shingle``, ``node``, ``matches`` (shared ones that its pairs need) and ``rest`` (shingles of the
    set from this one to the last) of each prefix."""
    usual = float(frequency.mean())
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for texts in A.texts_of(batch.column(1)):
                hashes, rows = shingle_sets(texts, size)
                sizes, nodes = set_nodes(hashes, rows, len(texts))
                first = np.zeros(len(texts), bool)
                first[np.unique(nodes, return_index=True)[1]] = True
                first &= ~np.isin(nodes, seen)  # equal sets are listed once by each task
                seen = np.concatenate((seen, nodes[first]))
                often = shared.value[(hashes % np.uint64(SLOTS)).astype(np.int64)]
                order = np.lexsort((often, rows))  # equally frequent ones stay in the order of their hashes
                hashes, often = hashes[order], often[order]
                begin = np.cumsum(sizes) - sizes
                rank = np.arange(len(hashes)) - begin[rows]
                length = sizes - (percent * sizes + 99) // 100 + 1
                cost = np.bincount(rows, np.where(rank < length[rows], np.maximum(often - 2 * usual - 8, 0), 0), len(texts))
                matches = 1 + np.minimum(MAX_MATCHES - 1, np.log2(1 + cost / 64).astype(np.int64))
                matches = np.minimum(matches, 1 + sizes // 128)  # a few more places are much of a short prefix
                chosen = (rank < (length + matches - 1)[rows]) & first[rows]
                rows = rows[chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[chosen].view(np.int64)), pa.array(nodes[rows]), pa.array(matches[rows].astype(np.int8)),
                     pa.array((sizes[rows] - rank[chosen]).astype(np.int32))], ["shingle", "node", "matches", "rest"])

    return docs.mapInArrow(run, "shingle bigint, node bigint, matches tinyint, rest int")


def shared_only(lists: DataFrame) -> DataFrame:
    """The rows whose shingle more than one node has, each once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_shared = None, False  # the last row waits for the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]).combine_chunks() if held else rows
            shingle, node = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            same = shingle[1:] == shingle[:-1]
            new = np.concatenate(([True], ~same | (node[1:] != node[:-1])))
            rows, shingle = rows.filter(pa.array(new)), shingle[new]
            same = shingle[1:] == shingle[:-1]
            shared = np.concatenate(([held_shared], same)) | np.concatenate((same, [False]))
            held, held_shared = rows.slice(len(rows) - 1), bool(shared[-1])
            yield from rows.slice(0, len(rows) - 1).filter(pa.array(shared[:-1])).to_batches()
        if held and held_shared:
            yield from held.to_batches()

    return lists.repartition("shingle").sortWithinPartitions("shingle", "node").mapInArrow(run, lists.schema)


def within_reach(percent: int, a: str = "a", b: str = "b") -> str:
    """Whether two similar sets can share this shingle as one of the first that they need to share."""
    return (f"{percent} * (n_{a} + n_{b}) <= {100 + percent} * "
            f"(least(rest_{a}, rest_{b}) + least(matches_{a}, matches_{b}) - 1)")


def promising(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that may be similar by all the shingles ``within_reach`` that they share. Whatever else
    is common to both sets comes behind the last of these."""
    return (shared.groupBy("node_a", "node_b", "n_a", "n_b", F.least("matches_a", "matches_b").alias("needed"))
            .agg(F.count("*").alias("shared"), F.min(F.least("rest_a", "rest_b")).alias("rest"))
            .where(f"shared >= needed and {100 + percent} * (shared + rest - 1) >= {percent} * (n_a + n_b)")
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")))


def node_filter(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which each of ``nodes`` has its bit set."""
    slot = F.pmod("node", F.lit(FILTER_BITS)) + 1
    parts = nodes.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        out[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def sets_of(texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node`` and ``shingles`` of each of ``nodes``, and of few others. The texts stay where they are."""
    shared = texts.sparkSession.sparkContext.broadcast(node_filter(nodes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for part in A.texts_of(batch.column(1)):
                hashes, rows = shingle_sets(part, size)
                count, found = set_nodes(hashes, rows, len(part))
                ends = np.cumsum(count)
                _, first = np.unique(found, return_index=True)
                slot = found[first] % FILTER_BITS
                wanted = shared.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0
                chosen = first[wanted & ~np.isin(found[first], seen) & (count[first] > 0)]
                seen = np.concatenate((seen, found[chosen]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[chosen]), pa.array([hashes[ends[i] - count[i]:ends[i]].tobytes() for i in chosen], pa.binary())],
                    ["node", "shingles"])

    return texts.mapInArrow(run, "node bigint, shingles binary").dropDuplicates(["node"])


def similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the stored ``pairs`` (``a``, ``b``) whose shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    sets = sets_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")), size)
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, the size of its shingle set, and ``component_id``, the smallest
    id of all texts that links lead to. Links need a similarity of ``percent`` / 100."""
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    described = stored(describe_sets(texts, size), "shingle-sets")
    sizes = described.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("id"), F.max("n_shingles").alias("n"))
    nodes = stored(sizes, "nodes")
    shared = shared_only(prefixes(texts, shingle_frequency(texts, size), size, percent))
    shared = stored(shared.join(nodes.select("node", "n"), "node"), "shared-shingles")

    side = lambda rows, name: rows.select("shingle", *[F.col(c).alias(f"{c}_{name}") for c in rows.columns if c != "shingle"])
    similar_size = f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    hubs = shared.groupBy("shingle").agg(
        F.min_by(F.struct("node", "n", "matches", "rest"), F.struct(F.expr("n - rest"), F.xxhash64("node"))).alias("hub"))
    stars = side(shared, "a").join(side(hubs.select("shingle", "hub.*"), "b"), "shingle").where("node_a != node_b")
    stars = stars.where(similar_size).where(within_reach(percent)).select(
        F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()
    compared = stored(stars, "pairs")
    linked = stored(similar(compared, texts, size, percent), "links")
    groups = stored(connected_components(linked), "components")

    grouped = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    apart = stored(grouped.join(mixed.select("shingle"), "shingle", "left_semi"), "lists-apart")
    # the smaller set of a pair shares a shingle that is within reach of a set of its own size
    smaller = side(apart, "a").where(within_reach(percent, "a", "a"))
    pairs = smaller.join(side(apart, "b"), "shingle").where("component_a != component_b").where(
        "n_a < n_b or n_a = n_b and node_a < node_b").where(similar_size).where(within_reach(percent))
    new = stored(promising(pairs, percent).join(compared, ["a", "b"], "left_anti"), "pairs")
    groups = connected_components(linked.unionAll(similar(new, texts, size, percent)))

    labelled = stored(described.join(groups, "node", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("label")), "labels")
    roots = stored(labelled.where("label is not null").groupBy("label").agg(F.min("id").alias("root")), "roots")
    return labelled.join(roots, "label", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id, and only
    one of several with that id. Documents without words stay."""
    key = F.struct(docs[id_col].isNull().alias("no_id"), docs[id_col].alias("id"), F.monotonically_increasing_id().alias("number"))
    # stored, as row numbers can change when a table is computed again
    numbered = stored(docs.select(F.struct("*").alias("row"), key.alias("key")), "numbered-rows")
    found = near_duplicates(numbered.select("key", F.col("row")[text_col].alias("text")), "key", "text", **options)
    copies = found.where("key != component_id").select("key.number")
    return numbered.join(copies, F.col("key.number") == copies["number"], "left_anti").select("row.*")
