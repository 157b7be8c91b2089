"""Spelling variants against a comparison of all pairs."""

import collections
import random
import re

import pytest

from tallyspark.llm import spelling
from tallyspark.llm.spelling import spelling_variants

SCHEMA = "doc_id bigint, text string, word string, n bigint"


def is_single_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    return any(b[:i] + b[i + 1:] == (a[:i] + a[i + 1:] if len(a) == len(b) else a) for i in range(len(b)))


def direct(texts):
    n = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    forms, out = {}, {}
    for w in n:
        near = [x for x in n if is_single_edit(w, x)]
        best = min(near, key=lambda x: (-n[x], x), default=None)
        forms[w] = best if best and n[best] >= 5 * n[w] else None
        out[w] = [n[w], len(near)]
    for w in n:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] += [forms[w], n.get(forms[w]), root]
    return {w: tuple(v) for w, v in out.items()}


def misspelt(seed, words, n):
    """Texts whose words are invented and then misspelt for the test."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        word = list(rng.choice(words))
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            i = rng.randrange(len(word))
            word[i:i + rng.choice([0, 1])] = rng.choice(["", "a", "é", "b"])
        out.append("".join(word))
    return [" ".join(out[i:i + 50]) for i in range(0, n, 50)]


@pytest.mark.parametrize("block", [2048, 16])
def test_variants_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "TILE", 7)
    words = ["aaaaaaa", "Ababab", "abcabcabc", "Àb×cdéfgh", "station", "stations", "nation" * 3, "abababab"]
    texts = [None, "", "12 !", "z" * 3000, *["y" * 70_000] * 5, *["y" * 70_001] * 6, *misspelt(5, words, 9000)]
    docs = spark.createDataFrame([(i, t, "w", 0) for i, t in enumerate(texts)], SCHEMA)
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(docs).collect()}
    assert found == direct(texts)
    assert sum(v[2] is not None for v in found.values()) > 50


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
