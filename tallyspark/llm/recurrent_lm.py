"""Score texts with a gated recurrent language model trained on the corpus.

The output is a tree over the words: the network predicts each turn on the way to the next word. Frequent words have
short ways, and ways grow only with the logarithm of the number of words. Rare and unseen words are grouped by their last two
bytes and share each group's probability by their counts, with room for words never seen, so
every text has a proper likelihood. Training runs truncated backpropagation in each task over every word
of its training texts, and averages the tasks' weights. Scoring carries the
state from window to window through the whole text.

Words end at ASCII white space, A-Z as a-z; each text closes with an end token. Word counts cover all
training texts and are joined to the blocks of documents that use them. Defined results:
a null or empty text is an end token alone; repeated rows score alike; without training
texts the untrained network scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from tallyspark.llm import arrays as A
from tallyspark.llm import blocks as B
from tallyspark.llm.storage import stored
from tallyspark.llm.tables import SCHEMA as TABLE_SCHEMA
from tallyspark.llm.tables import add_up, parts_of

ENDINGS, STATE = 61, 32
#: Forks that are computed for all tokens at once, as most ways pass many of them.
TOP = 32
#: Least root of the number of words with weights of their own.
SIDE = 32
#: A word is rare if it occurs less often than the square root of all occurrences over this. Words above that grow
#: more slowly than the corpus, so that their weights still fit into each task.
RARE = 64
END = np.array([0x5EED], np.uint64)
WINDOW, RUN = 16, 64


def _shapes(side: int) -> dict[str, tuple[int, ...]]:
    leaves = side * side + ENDINGS
    return {"inputs": (leaves, STATE), "mix": (STATE + 1, 3 * STATE), "gates": (STATE, 3 * STATE),
            "forks": (leaves - 1, STATE), "leanings": (leaves - 1,)}


def size_of(side: int) -> int:
    """Number of weights, filled up for ``add_up``."""
    return -(-sum(int(np.prod(s)) for s in _shapes(side).values()) // 16) * 16


@dataclass
class Tree:
    """The way to each token: at every fork one turn, 1 or -1. The ``TOP`` forks passed most often come first,
    then the others in the order of the tokens. A way begins with some of the first: ``crowns`` has the turns there
    (0 at the ``besides`` others) for each ``crown`` that a token can be in; ``crown_forks`` and ``crown_turns`` list
    them without the zeros, each crown's from ``crown_begin``. The others are in ``forks`` and ``turns``, ``depth`` of
    them from ``begin``."""

    crown: np.ndarray
    crowns: np.ndarray
    besides: np.ndarray
    crown_begin: np.ndarray
    crown_forks: np.ndarray
    crown_turns: np.ndarray
    begin: np.ndarray
    depth: np.ndarray
    forks: np.ndarray
    turns: np.ndarray
    leanings: np.ndarray


@lru_cache(2)
def tree(side: int) -> Tree:
    """Cuts the tokens, endings first and then words by falling count, into halves of about equal
    share, and those again. Words are taken to occur as often as their rank lets expect."""
    n = side * side + ENDINGS
    share = np.concatenate((np.full(ENDINGS, 0.25 / ENDINGS), 1 / np.arange(2, side * side + 2)))
    share[ENDINGS:] *= 0.75 / share[ENDINGS:].sum()
    sums = np.append(0, np.cumsum(share))
    low, high, leaf = np.zeros(n, np.int64), np.full(n, n), np.arange(n)
    steps, passed, lean = [], np.zeros(n - 1), np.zeros(n - 1)
    while len(leaf):
        cut = np.clip(np.searchsorted(sums, (sums[low] + sums[high]) / 2), low + 1, high - 1)
        right = leaf >= cut
        passed[cut - 1], lean[cut - 1] = sums[high] - sums[low], np.log((sums[high] - sums[cut]) / (sums[cut] - sums[low]))
        steps.append((leaf, cut - 1, np.where(right, 1, -1)))
        low, high = np.where(right, cut, low), np.where(right, high, cut)
        more = high - low > 1
        low, high, leaf = low[more], high[more], leaf[more]
    by_use = np.argsort(-passed, kind="stable")[:TOP]
    by_use = np.append(by_use, np.setdiff1d(np.arange(n - 1), by_use))
    number = np.empty(n - 1, np.int64)
    number[by_use] = np.arange(n - 1)
    leaf, forks, turns = map(np.concatenate, zip(*steps))
    leaf, forks = (leaf - ENDINGS) % n, number[forks]  # words come first in the numbers of tokens
    first = forks < TOP
    crowns = np.zeros((n, TOP), np.int8)
    crowns[leaf[first], forks[first]] = turns[first]
    _, one, crown = np.unique((crowns + 1) @ 3 ** np.arange(TOP), return_index=True, return_inverse=True)
    crowns = crowns[one]
    order = np.flatnonzero(~first)[np.argsort(leaf[~first], kind="stable")]
    depth = np.bincount(leaf[order], minlength=n)
    besides, (row, fork) = (crowns == 0).sum(1), np.nonzero(crowns)
    return Tree(crown.astype(np.int16), crowns.astype(np.float32), besides, np.cumsum(TOP - besides) - TOP + besides, fork,
                crowns[row, fork].astype(np.float32), np.cumsum(depth) - depth, depth,
                forks[order].astype(np.int32), turns[order].astype(np.float32), lean[by_use])


def words_of(texts: A.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending and row of every word, each text closed by its end token."""
    starts, ends, rows = A.spans(texts, A.SPACED_WORD)
    lower = np.arange(256)
    lower[0x41:0x5B] += 32
    last = lower[texts.data[ends - 1]] if len(ends) else ends
    before = np.where(ends - starts > 1, lower[texts.data[ends - 2]], 0) if len(ends) else ends
    closing = np.searchsorted(rows, np.arange(len(texts)), "right")
    hashes = np.insert(A.hash_spans(texts.data, starts, ends, A.FOLDED_VALUES), closing, END[0])
    return hashes, np.insert((before * 256 + last) % ENDINGS, closing, 0), np.insert(rows, closing, np.arange(len(texts)))


def count_words(texts: DataFrame) -> DataFrame:
    """``word_hash``, ``ending`` and ``n``, the word's number of occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in A.texts_of(batch.column(0), 8 * A.SLICE_BYTES):
                hashes, endings, _ = words_of(part)
                hashes, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(endings[first].astype(np.int32)),
                                                  pa.array(n.astype(np.int64))], ["word_hash", "ending", "n"])

    counted = texts.select("text").mapInArrow(run, "word_hash bigint, ending int, n bigint")
    return counted.groupBy("word_hash").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The sorted hashes of all words but rare ones with their numbers, log10 of the total that a rare
    word's count is divided by, for each ending, and the root of the number of words, rounded up."""

    hashes: np.ndarray
    numbers: np.ndarray
    rare_total: np.ndarray
    side: int

    def tokens(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], self.side ** 2 + endings)


def vocabulary(counts: DataFrame) -> Vocabulary:
    n, other = F.col("n"), F.col("word_hash") != int(END.view(np.int64)[0])
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    own = n >= total ** 0.5 / RARE
    top = counts.where(other & own).select("word_hash", "n").toArrow()
    found = top.column("word_hash").to_numpy()
    hashes = np.append(END, found[np.lexsort((found, -top.column("n").to_numpy()))].view(np.uint64))
    order = np.argsort(hashes)
    totals = np.ones(ENDINGS)
    for row in counts.where(other & ~own).groupBy("ending").agg((F.sum("n") + F.count("*")).alias("total")).collect():
        totals[row.ending] += row.total
    return Vocabulary(hashes[order], order, np.log10(totals), max(SIDE, int(np.ceil(len(hashes) ** 0.5))))


def unpack(flat: np.ndarray, side: int = SIDE) -> dict[str, np.ndarray]:
    """Views of the weights in one flat array."""
    out, at = {}, 0
    for name, shape in _shapes(side).items():
        n = int(np.prod(shape))
        out[name] = flat[at:at + n].reshape(shape)
        at += n
    return out


def side_of(w: dict[str, np.ndarray]) -> int:
    return isqrt(len(w["inputs"]) - ENDINGS)


def initial_weights(side: int = SIDE) -> np.ndarray:
    flat = np.random.default_rng(5).normal(0, 0.1, size_of(side)).astype(np.float32)
    w = unpack(flat, side)
    w["inputs"] *= 5
    w["leanings"][:] = tree(side).leanings
    return flat


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def by_gate(table: np.ndarray) -> np.ndarray:
    """The columns for the reset gate, the keep gate and the new values as three tables."""
    return table.reshape(-1, 3, STATE).swapaxes(0, 1)


def read_words(w: dict[str, np.ndarray], inputs: np.ndarray) -> np.ndarray:
    """What the words with these input vectors bring to both gates and the new values, whatever the states before."""
    return inputs @ by_gate(w["mix"][:-1]) + by_gate(w["mix"][-1])


def step(w: dict[str, np.ndarray], state: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state after the words of ``given``, and what backpropagation needs. Each row is a text."""
    own = state @ by_gate(w["gates"])
    reset, keep = _sigmoid(given[:2] + own[:2])
    new = np.tanh(given[2] + reset * own[2])
    return new + keep * (state - new), reset, keep, new, own[2]


def _turn(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Loss of turns with log odds ``x``, at most some 80 each, and its slope (falling)."""
    odds = np.exp(np.minimum(-x, 80))
    total = odds + 1
    odds /= total
    return np.log(total, out=total), odds


def layers(begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[slice, int]]]:
    """The places of runs, of which the longest come first: the first places of all runs, then all second ones
    and so on. Gives each place, its run, and for each layer its slice and how many runs reach it.
    Adding up layers takes one array operation for each, not one for each run."""
    sizes = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    ends = np.cumsum(sizes)
    run = np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes)
    return begin[run] + np.repeat(np.arange(len(sizes)), sizes), run, [
        (slice(end - size, end), size) for size, end in zip(sizes.tolist(), ends.tolist())]


def sorted_places(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers below 2**31 in order, and the place of each. Sorting both as one number is faster than ``argsort``."""
    keys = np.sort(x.astype(np.int64) << 32 | np.arange(len(x)))
    return keys >> 32, keys & 0xFFFFFFFF


def alike(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of ``x``, the places of all values in their order, and where each value's begin there."""
    values, places = sorted_places(x)
    first = np.flatnonzero(np.diff(values, prepend=-1))
    return values[first], places, first


def sum_alike(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the rows from each of ``first`` to the next."""
    # two columns as one complex number take half the time
    return np.add.reduceat(rows.view(np.result_type(rows, np.complex64)), first).view(rows.dtype)


def predict(w: dict[str, np.ndarray], states: np.ndarray, tokens: np.ndarray,
            slopes: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
    """Natural log probability of each token, the product of the turns on the way to it.
    With ``slopes``, zeros, sets the gradients of the mean loss by the weights there and returns those by the states
    and the forks passed."""
    ways, n, top = tree(side_of(w)), len(tokens), w["forks"][:TOP]
    depth, order = sorted_places(ways.depth[tokens])
    depth, order = depth[::-1], order[::-1]
    tokens, states = tokens[order], states.take(order, 0)
    # the first forks: all states meet all of them
    crown = ways.crown[tokens]
    passed = TOP - ways.besides[crown]
    whose = np.repeat(np.arange(n), passed)
    at = np.arange(len(whose)) + np.repeat(ways.crown_begin[crown] - np.cumsum(passed) + passed, passed)
    cells = whose * TOP + ways.crown_forks[at]
    # the others: each state meets those on its way
    below, run, cuts = layers(ways.begin[tokens], depth)
    forks = ways.forks[below]
    weights, ones = w["forks"].take(forks, 0), np.ones(STATE, states.dtype)
    x = np.concatenate(((states @ top.T + w["leanings"][:TOP]).ravel()[cells], w["leanings"][forks]))
    others = x[len(cells):]
    for layer, size in cuts:
        others[layer] += (weights[layer] * states[:size]) @ ones
    turns = np.concatenate((ways.crown_turns[at], ways.turns[below]))
    x *= turns
    loss, fall = _turn(x)
    logs = np.empty(n)
    logs[order] = -np.bincount(whose, loss[:len(cells)], n) - np.bincount(run, loss[len(cells):], n)
    if slopes is None:
        return logs, None, None
    turns *= np.float32(-1 / max(1, n))
    fall *= turns
    slope, fall = np.bincount(cells, fall[:len(cells)], n * TOP).astype(fall.dtype).reshape(n, TOP), fall[len(cells):]
    back = slope @ top
    for layer, size in cuts:
        back[:size] += weights[layer] * fall[layer, None]
    used, places, first = alike(forks)
    slopes["forks"][used] = sum_alike(states.take(run[places], 0) * fall[places, None], first)
    slopes["leanings"][:] = np.bincount(forks, fall, len(w["forks"]))
    slopes["forks"][:TOP] = slope.T @ states
    slopes["leanings"][:TOP] = slope.sum(0)
    out = np.empty_like(back)
    out[order] = back
    return logs, out, np.concatenate((np.arange(TOP), used))


def window_slopes(w: dict[str, np.ndarray], state: np.ndarray, tokens: np.ndarray,
                  flat: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, float, dict[str, np.ndarray]]:
    """Gradient of the mean loss over one window (``tokens``: steps x texts, -1 after a text's end),
    backpropagated to the window's start only, with the state after it, the loss and the rows of
    each table that have a gradient. ``flat``: zeros to write the gradient to."""
    side = side_of(w)
    flat = np.zeros(size_of(side), np.float32) if flat is None else flat
    slopes, there = unpack(flat, side), (tokens >= 0)[..., None]
    read, inside = np.maximum(tokens, 0).ravel(), np.flatnonzero(there)
    inputs = w["inputs"].take(read, 0)
    given = read_words(w, inputs).reshape(3, len(tokens), *state.shape)
    states, reset, keep, new, own = np.empty((5, len(tokens), *state.shape), state.dtype)
    for t in range(len(tokens)):
        states[t] = state
        after, reset[t], keep[t], new[t], own[t] = step(w, state, given[:, t])
        state = after if there[t].all() else np.where(there[t], after, state)
    logs, back, forks = predict(w, states.reshape(-1, STATE).take(inside, 0), read[inside], slopes)
    from_output = np.zeros_like(states)
    from_output.reshape(-1, STATE)[inside] = back
    # how the new values, seen from the state before and in themselves, and the gates between move the next state
    moves = np.empty((4, *states.shape), state.dtype)
    np.multiply(1 - keep, 1 - new * new, out=moves[3])
    np.multiply(moves[3], reset, out=moves[0])
    np.multiply(moves[0], own * (1 - reset), out=moves[1])
    np.multiply((states - new) * keep, 1 - keep, out=moves[2])
    gates, carried = by_gate(w["gates"])[[2, 0, 1]].swapaxes(1, 2), np.zeros_like(state)
    for t in range(len(tokens) - 1, -1, -1):
        change = carried * there[t]
        moves[:, t] *= change
        carried -= change
        change *= keep[t]
        carried += change
        carried += from_output[t]
        for move, gate in zip(moves[:3, t], gates):
            carried += move @ gate
    moves = moves.reshape(4, -1, STATE)
    by_gate(slopes["gates"])[[2, 0, 1]] = states.reshape(-1, STATE).T @ moves[:3]
    by_gate(slopes["mix"][:-1])[:] = inputs.T @ moves[1:]
    slopes["mix"][-1] = moves[1:].sum(1).ravel()
    words, places, first = alike(read[inside])
    by_input = (moves[1:] @ by_gate(w["mix"][:-1]).swapaxes(1, 2)).sum(0)
    slopes["inputs"][words] = sum_alike(by_input.take(inside[places], 0), first)
    return flat, state, -float(logs.mean()) if len(logs) else 0.0, {
        "mix": np.arange(STATE + 1), "gates": np.arange(STATE), "inputs": words, "forks": forks, "leanings": forks}


def train(flat: np.ndarray, runs: np.ndarray, rate: float, side: int = SIDE, batch: int = 64) -> np.ndarray:
    """One pass of Adam over ``runs`` (texts x words), window by window with the state carried on.
    Of the words' weights, each window changes only those that it used."""
    flat, slope = flat.copy(), np.zeros(len(flat), np.float32)
    w, slopes, n = unpack(flat, side), unpack(slope, side), 0
    means, squares = unpack(np.zeros(len(flat), np.float32), side), unpack(np.zeros(len(flat), np.float32), side)
    for at in range(0, len(runs), batch):
        some = runs[at:at + batch].T.astype(np.int64)
        state = np.zeros((some.shape[1], STATE), np.float32)
        for begin in range(0, len(some), WINDOW):
            window = some[begin:begin + WINDOW]
            if (window < 0).all():
                break
            _, state, _, used = window_slopes(w, state, window, slope)
            changes = {name: slopes[name].take(i, 0) for name, i in used.items()}
            shrink = np.float32(min(1, 1 / (sum(float(np.vdot(x, x)) for x in changes.values()) ** 0.5 + 1e-6)))
            n += 1
            for name, i in used.items():
                change, mean, square = changes[name], means[name].take(i, 0), squares[name].take(i, 0)
                change *= shrink
                mean += np.float32(0.1) * (change - mean)
                change *= change
                square += np.float32(0.01) * (change - square)
                means[name][i], squares[name][i], slopes[name][i] = mean, square, 0
                square /= np.float32(1 - 0.99 ** n)
                np.sqrt(square, out=square)
                square += np.float32(1e-6)
                mean /= square
                mean *= np.float32(rate / (1 - 0.9 ** n))
                w[name][i] -= mean
    return flat


def cut_runs(tokens: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Each text's words as runs of ``RUN``, -1 after its end."""
    count = np.bincount(rows, minlength=n)
    begin = np.cumsum(count) - count
    pieces = -(-count // RUN)
    text = np.repeat(np.arange(n), pieces)
    offset = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * RUN
    at = offset[:, None] + np.arange(RUN)
    inside = at < count[text][:, None]
    return np.where(inside, tokens[np.minimum(begin[text][:, None] + at, len(tokens) - 1)], -1).astype(np.int32)


def fit(texts: DataFrame, words: Vocabulary, warm_up: int) -> np.ndarray:
    """Weights trained on all ``texts``: first on ``warm_up`` runs (repeated if there
    are fewer), then in every task at once."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in A.texts_of(batch.column(0)):
                hashes, endings, rows = words_of(part)
                runs = cut_runs(words.tokens(hashes, endings), rows, len(part))
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in runs], pa.binary())], ["run"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, seen = start, 0
        for batch in batches:
            runs = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32).reshape(-1, RUN)
            mine, seen = train(mine, runs, 4e-3, words.side, 256), seen + len(runs)
        if seen:
            changes = np.concatenate(((mine - start) * np.float32(seen), np.full(16, seen, np.float32)))
            yield parts_of(changes, TaskContext.get().partitionId(), 16)

    runs = stored(texts.select("text").mapInArrow(cut, "run binary"), "training-runs")
    first = runs.orderBy(F.xxhash64("run")).limit(warm_up).collect()
    start = initial_weights(words.side)
    if not first:
        return start
    sample = np.stack([np.frombuffer(r.run, np.int32) for r in first])[np.arange(warm_up) % len(first)]
    for rate in (1e-2, 5e-3, 2e-3):
        start = train(start, sample, rate, words.side)
    total = add_up(runs.mapInArrow(learn, TABLE_SCHEMA), len(start) + 16, "float32")
    return start + total[:-16] / total[-1]


def log_likelihood(w: dict[str, np.ndarray], tokens: np.ndarray, rows: np.ndarray, n: int, lanes: int = 1024, at_once: int = 8192) -> np.ndarray:
    """For each text the summed natural log probability of its tokens, rare words by their endings."""
    count = np.bincount(rows, minlength=n)
    begin, out = np.cumsum(count) - count, np.zeros(n)
    order = np.argsort(-count, kind="stable")
    for at in range(0, n, lanes):
        texts = order[at:at + lanes]
        state = np.zeros((len(texts), STATE), np.float32)
        t, longest = 0, int(count[texts[0]])
        while t < longest:
            steps = np.arange(t, min(longest, t + max(1, at_once // len(state))))
            active = np.searchsorted(-count[texts], -steps, "left")  # texts longer than that
            whose = np.concatenate([texts[:a] for a in active])
            read = tokens[begin[whose] + np.repeat(steps, active)]
            given, states = read_words(w, w["inputs"].take(read, 0)), np.empty((len(read), STATE), np.float32)
            for a, end in zip(active, np.cumsum(active)):
                states[end - a:end] = state[:a]
                state = step(w, state[:a], given[:, end - a:end])[0]
            out += np.bincount(whose, predict(w, states, read)[0], n)
            t += len(steps)
    return out


def score_texts(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text",
                warm_up: int = 2048) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (log10 likelihood by smoothed word counts) and ``score`` (by the network).
    ``trains`` marks the rows to learn from."""
    learnt = docs.where(trains).select(docs[text_col].cast("string").alias("text"))
    counts = stored(count_words(learnt), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = vocabulary(counts)
    weights = fit(learnt, words, warm_up)

    def splitter() -> B.Splitter:
        def split(texts: A.Texts) -> tuple[np.ndarray, ...]:
            starts, ends, rows = A.spans(texts, A.SPACED_WORD)
            return starts, ends, rows, A.hash_spans(texts.data, starts, ends, A.FOLDED_VALUES)
        return split

    dealt = B.deal_into_blocks(docs, [id_col], text_col)
    used = B.distinct_words(dealt, splitter, as_bytes=False).join(
        counts.select(F.col("word_hash").alias("word"), "n"), "word")
    end_count = counts.where(F.col("word_hash") == int(END.view(np.int64)[0])).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        hashes, n = known.column("word").to_numpy().view(np.uint64), known.column("n").to_numpy()
        hashes, n = np.append(hashes, END), np.append(n, end_count)
        order = np.argsort(hashes)
        hashes, n, out, read, total_rows = hashes[order], n[order], [], [], 0
        for i in range(texts.num_rows):
            part = B.unpack(texts, i)
            found, endings, rows = words_of(part)
            at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            c = np.where(hashes[at] == found, n[at], 0)
            tokens = words.tokens(found, endings)
            rare = tokens >= words.side ** 2
            from_counts = np.where(rare, np.log10(c + 1) - words.rare_total[np.where(rare, tokens - words.side ** 2, 0)], 0)
            read.append((tokens.astype(np.int32), (rows + total_rows).astype(np.int32)))
            total_rows += len(part)
            n_tokens = np.bincount(rows, minlength=len(part))
            columns = [n_tokens, np.bincount(rows[c > 0], minlength=len(part)), np.full(len(part), total),
                       np.bincount(rows, np.log10(c + 1), len(part)) - n_tokens * np.log10(total + distinct + 1),
                       np.bincount(rows, from_counts, len(part))]
            out.append(pa.table([texts.column(id_col)[i].values, *map(pa.array, columns)], names))
        # all texts of the block step through the network together, which costs far less for each
        result, by_network = pa.concat_tables(out), log_likelihood(unpack(weights, words.side), *map(np.concatenate, zip(*read)), total_rows)
        score = result.column("score").to_numpy() + by_network / np.log(10)
        return result.set_column(result.num_columns - 1, "score", pa.array(score))

    names = [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return dealt.groupBy("block").cogroup(used.groupBy("block")).applyInArrow(score, schema)
