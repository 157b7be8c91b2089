"""Packed sequences hold every token once and keep their limits."""

import collections
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyspark.llm.packing import Limits, pack_examples

SCHEMA = "doc_id bigint, text string, prompt string, ids string"
ODD = [None, "", " ", "a  b   c  d", "été  là\n\n x <|endoftext|> <|endoftext|>y", "中文 　 z", "it's we'll", "a" + " \t" * 300_000 + "b", " " * 600_000]


SPECIAL = {"<|endoftext|>": 50256}


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    """Another library's tokenizer with the same vocabulary."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def texts(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcde  .,\n1é'", k=int(rng.paretovariate(0.8) * 40) % 20000)) for _ in range(n)]


def sequences(rows):
    by_sequence = collections.defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append(r)
    for members in by_sequence.values():
        members.sort(key=lambda r: r.offset)
        assert [r.offset for r in members] == [0, *np.cumsum([r.length for r in members])[:-1]]
    return by_sequence


def rebuilt(rows):
    """Each document's ids from its pieces."""
    out = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(out[r.doc_id]) and len(r.ids) == 4 * r.length
        out[r.doc_id] += np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(out[r.doc_id]) <= r.doc_tokens
    return out


def test_every_token_is_in_one_piece_without_padding(spark, rank_file, tokenizer):
    given = [*ODD, *texts(1, 400), "word " * 600_000]
    docs = spark.createDataFrame([(i, t, "p", "x") for i, t in enumerate(given)], SCHEMA).coalesce(1)
    rows = pack_examples(docs, rank_file, SPECIAL, 1).collect()
    found = rebuilt(rows)
    for i, text in enumerate(given):
        assert found[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    lengths = [sum(r.length for r in members) for members in sequences(rows).values()]
    assert max(lengths) == 2048 and all(n & n - 1 == 0 for n in lengths)
    assert len(rows) < len(given) + 1.5 * len(lengths)  # few documents are cut


def test_three_limits_hold_together(spark, rank_file, tokenizer):
    prompts, answers = texts(2, 300), texts(3, 300)
    docs = spark.createDataFrame([(i, a, p, "x") for i, (a, p) in enumerate(zip(answers, prompts))], SCHEMA)
    limits = Limits(512, 6, 200)
    rows = pack_examples(docs, rank_file, SPECIAL, 1, limits, prompt_col="prompt").collect()
    found, n_prompt = rebuilt(rows), {}
    for i, (prompt, answer) in enumerate(zip(prompts, answers)):
        before, after = (tokenizer.encode(t, add_special_tokens=False).ids for t in (prompt, answer))
        assert found[i] == [*before, *after, 1]
        n_prompt[i] = len(before)
    for members in sequences(rows).values():
        assert all(r.loss_tokens == sum(k >= n_prompt[r.doc_id] for k in range(r.start, r.start + r.length)) for r in members)
        assert sum(r.length for r in members) <= 512 and len(members) <= 6 and sum(r.loss_tokens for r in members) <= 200


def test_empty_table_and_impossible_limits(spark, rank_file, tokenizer):
    assert pack_examples(spark.createDataFrame([], SCHEMA), rank_file, SPECIAL, 1).count() == 0
    with pytest.raises(ValueError):
        Limits(loss_tokens=0)
