"""Each text operator against a direct version on small, invented rows, odd ones included."""

import collections
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm import byte_bpe, decontamination, ngram_join, recurrent_lm
from tallyspark.llm.arrays import texts_of
from tallyspark.llm.decontamination import drop_contaminated, find_test_items
from tallyspark.llm.license_scan import scan_licenses
from tallyspark.llm.line_dedup import drop_boilerplate, remove_boilerplate_lines
from tallyspark.llm.ngram_join import keep_one_of_each, near_duplicates, similar
from tallyspark.llm.pseudonyms import permute_digits, pseudonymise
from tallyspark.llm.quality_classifier import score_quality
from tallyspark.llm.quality_rules import keep_good_texts, text_quality
from tallyspark.llm.token_counts import count_tokens

SCHEMA = "doc_id bigint, text string, source string, row string, node bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "it's  we'll café \U0001f600 x́ 12345\n\n end ", "a b c d e " * 3000]


def table(spark, texts, sources=None):
    """Documents with two extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, sources[i] if sources else f"s{i % 3}", "r", None) for i, t in enumerate(texts)], SCHEMA)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def test_quality_rules(spark):
    rng = random.Random(1)
    good = prose(rng, 200)
    texts = [*ODD, good, "\n".join([prose(rng, 30)] * 9), prose(rng, 60).replace(" ", "# ")]
    rows = text_quality(table(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        words = WORD.findall(text or "")
        triples = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
    kept = keep_good_texts(table(spark, texts))
    assert [r.text for r in kept.collect()] == [good] and kept.columns == table(spark, []).columns


def test_line_dedup_keeps_the_first_copy(spark):
    shared = "this line is on every site"
    texts = [f"own text number {i}\n{shared}\nshort" for i in range(12)] + [None, "", shared]
    docs = table(spark, texts, [f"site{i}" for i in range(15)])
    rows = {r.row.doc_id: r for r in remove_boilerplate_lines(docs).collect()}
    assert rows[0].row.text == texts[0] and rows[5].row.text == "own text number 5\nshort"
    assert rows[12].row.text is None and rows[13].row.text == ""
    left = {r.doc_id for r in drop_boilerplate(docs).collect()}
    assert left == set(range(14))  # the last text held nothing else
    few = remove_boilerplate_lines(table(spark, texts, ["one site"] * 15))
    assert few.agg(F.sum("n_removed")).first()[0] == 0


def test_short_and_long_lines_have_their_own_site_limits(spark):
    passage = prose(random.Random(13), 50)
    texts = [f"own text number {i}\nRead more." + "\nBy chance" * (i < 19) + f"\n{passage}" * (i < 3) + f"\n{passage[:-8]}" * (i < 2)
             for i in range(20)]
    rows = {r.row.doc_id: r.row.text for r in remove_boilerplate_lines(table(spark, texts, [f"site{i}" for i in range(20)])).collect()}
    assert rows[0] == texts[0] and rows[19] == "own text number 19"
    assert rows[1] == f"own text number 1\nBy chance\n{passage[:-8]}" and rows[2] == "own text number 2\nBy chance"


def direct_groups(texts):
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and group[a] < group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    texts = [*ODD, "One", "x y", "X  Y"]
    for _ in range(6):
        base = prose(rng, 120).split()
        for _ in range(12):  # copies with up to four changed words: some link only through others
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "edit%d" % rng.randrange(3)
            texts.append(" ".join(copy))
    docs = table(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    want = direct_groups(texts)
    assert got == want
    assert {r.doc_id for r in keep_one_of_each(docs).collect()} == {g for _, g in want.values()}


def test_one_row_of_each_group_stays_whatever_its_ids(spark):
    copied, unique = prose(random.Random(14), 30), prose(random.Random(15), 30)
    rows = [(1, copied), (1, copied), (2, copied), (2, unique), (None, copied), (3, None), (3, "")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, copied), (2, unique), (3, None), (3, "")], key=str)


def test_near_duplicates_of_unequal_length_match_all_pairs(spark):
    rng = random.Random(12)
    texts = []
    for _ in range(4):
        base = prose(rng, 150).split()
        for _ in range(40):  # copies that lost or gained words, many of them just beyond the limit
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                at = rng.randrange(len(copy) - 20)
                copy[at:at + rng.choice((0, 1, 12))] = prose(rng, rng.choice((0, 1, 12))).split()
            texts.append(" ".join(copy))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(spark, texts)).collect()}
    want = direct_groups(texts)
    assert got == want
    assert 4 < len({group for _, group in want.values()}) < len(texts)


def test_near_duplicates_compare_no_pair_twice(spark, monkeypatch):
    compared = []

    def recorded(pairs, *options):
        compared.extend((min(p), max(p)) for p in pairs.select("a", "b").collect())
        return similar(pairs, *options)

    monkeypatch.setattr(ngram_join, "similar", recorded)
    rng = random.Random(21)
    base = prose(rng, 150).split()
    # each text has lost other words of the same original, so most pairs are just beyond the limit
    texts = [" ".join(base[:at] + base[at + 15:]) for at in range(0, 130, 10)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(spark, texts)).collect()}
    assert got == direct_groups(texts)
    assert len(compared) == len(set(compared)) > 0


def test_bytes_go_round(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(open(path, "rb").read())
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    pieces = ["a", "'s", "'", "'re", "ll", " ", "  ", "\n", "é", "　", "7", "!?", "²", "\U0001f600", "<|endoftext|>"]
    texts = ODD + ["".join(rng.choices(pieces, k=40)) for _ in range(300)]
    rows = byte_bpe.decode_texts(byte_bpe.encode_texts(table(spark, texts), path), path).collect()
    again = {r.doc_id: (bytes(r.id_bytes), bytes(r.decoded)) for r in byte_bpe.round_trip(table(spark, texts), path).collect()}
    assert again == {r.doc_id: (bytes(r.id_bytes), bytes(r.decoded)) for r in rows}
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_quality_scores_on_unseen_texts(spark):
    rng = random.Random(4)
    texts = [prose(rng, 80) if i % 3 else " ".join(rng.choice(["buy", "now", "cheap", "zz9"]) for _ in range(80)) for i in range(300)]
    docs = table(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(151, None)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert len(scores) == 306 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] > 0.5) == (i % 3 > 0) for i in range(150, 300)]) > 0.95
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_language_model(spark):
    rng = random.Random(5)
    texts = ["the cat sat on the mat and the dog ran " * rng.randint(1, 9) for _ in range(60)] + ODD
    rows = recurrent_lm.score_texts(table(spark, texts), F.col("doc_id") % 2 == 0).collect()
    words = [WORD.findall((t or "").lower()) + ["\n"] for t in texts]
    counts = collections.Counter(w for i, ws in enumerate(words) if i % 2 == 0 for w in ws)
    total = sum(counts.values())
    for r in rows:
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.score <= 0
        assert (r.n_tokens, r.n_known) == (len(words[r.doc_id]), sum(w in counts for w in words[r.doc_id]))
    unseen = [r for r in rows if r.doc_id < 60 and r.doc_id % 2]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_every_word_trains_the_network():
    texts = ["one two three", "", "word " * 200, *(f"short text {i}" for i in range(40))]
    tokens = np.arange(sum(len(t.split()) + 1 for t in texts))
    rows = np.repeat(np.arange(len(texts)), [len(t.split()) + 1 for t in texts])
    runs = recurrent_lm.cut_runs(tokens, rows, len(texts))
    assert runs[runs >= 0].tolist() == tokens.tolist()


def test_classes_grow_with_the_words(spark):
    texts = [" ".join(f"w{i}" for i in range(3000))] * 20
    words = recurrent_lm.vocabulary(recurrent_lm.count_words(table(spark, texts)))
    hashes, endings, _ = recurrent_lm.words_of(next(texts_of(pa.array([texts[0] + " unseen"]))))
    tokens = words.tokens(hashes, endings)
    assert len(set(tokens)) == 3002 and words.side == 55 and (tokens >= 55 ** 2).sum() == 1


def test_gradient_of_the_network():
    rng = np.random.default_rng(0)
    flat = recurrent_lm.initial_weights().astype(float)
    tokens, state = rng.integers(0, 1000, (5, 4)), rng.normal(size=(4, recurrent_lm.STATE))
    tokens[3:, 1] = -1
    loss = lambda x: recurrent_lm.window_slopes(recurrent_lm.unpack(x), state, tokens)[2]
    slope = recurrent_lm.window_slopes(recurrent_lm.unpack(flat), state, tokens)[0]
    for i in np.argsort(-np.abs(slope))[:2000:200]:
        up, down = flat.copy(), flat.copy()
        up[i] += 1e-5
        down[i] -= 1e-5
        assert slope[i] == pytest.approx((loss(up) - loss(down)) / 2e-5, rel=1e-3)


def test_ways_to_words_stay_short():
    rng = np.random.default_rng(0)
    for side in (32, 300):
        w = recurrent_lm.unpack(recurrent_lm.initial_weights(side).astype(float), side)
        every = np.arange(side ** 2 + recurrent_lm.ENDINGS)
        states = np.repeat(rng.normal(size=(1, recurrent_lm.STATE)), len(every), 0)
        assert np.exp(recurrent_lm.predict(w, states, every)[0]).sum() == pytest.approx(1)
        ways = recurrent_lm.tree(side)
        assert (np.abs(ways.crowns).sum(1)[ways.crown] + ways.depth).max() < 3 * np.log2(len(every))


def test_prediction_grows_with_the_tokens_alone():
    # many different rare words at once: each needs only the forks on its own way
    w, peaks = recurrent_lm.unpack(recurrent_lm.initial_weights(150), 150), []
    for n in (2000, 8000):
        tokens = np.arange(22000 - n, 22000)
        states = np.zeros((n, recurrent_lm.STATE), np.float32)
        recurrent_lm.predict(w, states[:1], tokens[:1])
        tracemalloc.start()
        recurrent_lm.predict(w, states, tokens)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 5 * peaks[0]


def test_reordered_test_items_are_found(spark):
    rng = random.Random(6)
    item = prose(rng, 40).split()
    turned = " ".join(item[20:] + ["between"] + item[:20])
    texts = [*ODD, prose(rng, 50) + " " + turned.upper(), prose(rng, 90) + " ".join(item[:12]), " ".join(item)]
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "one"), (7, " ".join(item))], "item_id int, text string")
    found = find_test_items(table(spark, texts), tests).collect()
    assert sorted((r.doc_id, r.item_id, r.n_shared_words) for r in found) == [(3, 9, 1)] + [(6, 7, 40)] * 2 + [(8, 7, 40)] * 2
    assert {r.doc_id for r in drop_contaminated(table(spark, texts), tests).collect()} == {0, 1, 2, 4, 5, 7}
    assert find_test_items(table(spark, texts), tests.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    texts = ["so\nTwo  words!\nend", "two words in a line", "前置き。吾輩は猫である名前はまだ無い。", "ฉันไปตลาดทุกเช้า", "吾輩は犬", "two\nwords"]
    tests = spark.createDataFrame([(1, "two words"), (2, "吾輩は猫である"), (3, "ไปตลาดทุกเช้า")], "item_id int, text string")
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in find_test_items(table(spark, texts), tests).collect()) == [(0, 1, 1), (2, 2, 1), (3, 3, 1)]


def tiles_by_hand(item, text, min_tile):
    """Greedy string tiling as defined: mark the longest match of free words, the first of several, until none is left."""
    used, tiles = (set(), set()), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and i + n not in used[0] and j + n not in used[1]:
                    n += 1
                best = min(best, (-n, i, j))
        if -best[0] < min_tile:
            return tiles
        n, i, j = -best[0], *best[1:]
        tiles.append((n, i, j))
        used[0].update(range(i, i + n))
        used[1].update(range(j, j + n))


def test_tiles_against_the_definition():
    rng = np.random.default_rng(3)
    for _ in range(200):
        item, text = (rng.integers(1, rng.integers(2, 5), rng.integers(1, 25)).astype(np.uint64) for _ in range(2))
        seeds = [(i, j) for i in range(len(item) - 2) for j in range(len(text) - 2) if (item[i:i + 3] == text[j:j + 3]).all()]
        expected = tiles_by_hand(item, text, 3)
        assert decontamination.tile_words(item, text, 3) == expected
        assert not seeds or decontamination.tile(*np.array(seeds).T, 3) == expected


def test_very_repetitive_texts_take_little_memory():
    tests = decontamination.index_items([1], ["x " * 2000], 5)
    tracemalloc.start()
    found = list(decontamination.matches_in(next(texts_of(pa.array(["x " * 40_000]))), tests, 5, 0.5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(0, 0, 2000, 1, 2000)] and peak < 100e6


def test_pseudonyms_keep_format_and_links(spark):
    # invented personal data
    texts = ["call +1 (202) 555-0147 or mail jo.b@example.org", "card 4111 1111 1111 1111 on 2024-02-29", "again 4111 1111 1111 1111!",
             "at 10.0.0.1, not 300.1.1.1 or 2024-13-01", None, "", "nothing here"]
    rows = {r.row.doc_id: r.row.text for r in pseudonymise(table(spark, texts), "key").collect()}
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", rows[1])[0]
    assert card in rows[2] and card != "4111 1111 1111 1111"
    digits = [int(d) for d in card.replace(" ", "")][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"call \+\d \(\d{3}\) \d{3}-\d{4} or mail \S+@mail\.invalid", rows[0]) and "555-0147" not in rows[0]
    assert "300.1.1.1 or 2024-13-01" in rows[3] and "10.0.0.1" not in rows[3]
    assert [rows[4], rows[5], rows[6]] == texts[4:]


def test_pseudonyms_link_values_however_written(spark):
    # invented personal data; the account number is a published example
    texts = ["(202) 555-0147", "+1 202 555 0147", "+1.202.555.0147", "+49 30 1234567", "+49 (30) 123-4567", "DE89370400440532013000",
             "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "1985-03-12", "12.03.1985", "3/12/1985", "25/12/1985",
             "version 10.20.30.40, v1.2.3.4", "32.13.1985 and AB12 CDEF GHIJ"]
    out = {r.row.doc_id: r.row.text for r in pseudonymise(table(spark, texts), "key").collect()}
    digits = [re.sub(r"\D", "", out[i]) for i in range(len(texts))]
    assert digits[0] == digits[1][1:] == digits[2][1:] and digits[0] != "2025550147" and out[1].startswith("+1 ")
    assert digits[3] == digits[4] != "49301234567" and re.fullmatch(r"\+49 \d\d \d{7}", out[3])
    assert out[5] == out[6].replace(" ", "") != texts[5]
    for account in (out[5], out[7].replace(" ", "")):
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert re.fullmatch(r"GB\d\d WEST \d{4} \d{4} \d{4} \d\d", out[7]) and out[7] != texts[7]
    y, m, d = out[8].split("-")
    assert out[8] != texts[8] and out[9] == f"{d}.{m}.{y}" and out[10] == f"{int(m)}/{int(d)}/{y}" and out[11] != texts[11]
    assert [out[12], out[13]] == texts[12:]


def test_digits_are_permuted_one_to_one(spark):
    df = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    out = [r[0] for r in df.select(permute_digits(F.col("d"), "key", F.lit("t"))).collect()]
    assert len(set(out)) == 1000 and all(len(x) == 3 for x in out)


def test_license_notices(spark):
    texts = [*ODD, "GNU  General\nPublic License; the MIT License", "relaesed under the MIT licence", "all right reserved", "submit license"]
    rows = {r.doc_id: r for r in scan_licenses(table(spark, texts)).collect()}
    assert (rows[6].n_phrases, rows[6].first_word, rows[6].last_word, rows[6].phrase_labels) == (2, 0, 5, "gpl,mit")
    assert rows[7].phrase_labels == "" and rows[7].labels == "mit" and 0.8 < rows[7].score < 1
    span = rows[8].notices[0]
    assert rows[8].labels == "all-rights-reserved" and texts[8][span.start:span.stop] == texts[8]
    assert rows[9].labels == "" and rows[0].n_words == 0 and rows[0].score == 0


@pytest.mark.parametrize("text,labels,found", [
    ("x under the GNU Lesser\n    General Public License.", "lgpl", "GNU Lesser\n    General Public License"),
    ("# Permission is hereby\r\n#  granted, free of charge, to any\n# person obtaining a copy of", "mit",
     "Permission is hereby\r\n#  granted, free of charge, to any\n# person obtaining a copy"),
    ("anything under the MIT license", "mit", None),
    ("é // SPDX-License-Identifier: GPL-2.0\nint x;", "gpl", "SPDX-License-Identifier: GPL-2.0"),
    ("SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR BSD-3-Clause)", "bsd,gpl", None),
    ("all lights reserved", "", None),
    ("all right\n\n * reserved", "all-rights-reserved", "all right\n\n * reserved"),
])
def test_wrapped_and_named_licenses(spark, text, labels, found):
    row = scan_licenses(table(spark, ["all rights", text, "reserved"])).where("doc_id = 1").first()
    assert row.labels == labels
    assert found is None or found in [text[n.start:n.stop] for n in row.notices]


def test_token_counts_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD + ["<|endoftext|> A<|endoftext|>b don't STOP café é ́x 123", "café" * 500]
    rows = count_tokens(table(spark, texts), path).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 2048)


def test_empty_tables(spark):
    empty, path = table(spark, []), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for result in (text_quality(empty), near_duplicates(empty), drop_boilerplate(empty), byte_bpe.encode_texts(empty, path),
                   pseudonymise(empty, "k"), scan_licenses(empty), recurrent_lm.score_texts(empty, F.lit(True))):
        assert result.count() == 0


def test_long_white_space_goes_round(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = ["a" + " \t" * 1_200_000 + "b", "\n" * 700_000]  # the library alone fails on these
    rows = byte_bpe.round_trip(table(spark, texts), path).orderBy("doc_id").collect()
    assert [bytes(r.decoded).decode() for r in rows] == texts
