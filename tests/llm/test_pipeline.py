"""The pipeline from documents to token ids, on invented texts."""

import os
import random

import corpus_pipeline


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def test_each_stage_drops_what_it_finds_and_keeps_the_rest(spark, out_dir):
    rng = random.Random(8)
    clean = [prose(rng, 200) for _ in range(12)]
    item = prose(rng, 40)
    texts = [*clean, clean[0], clean[1] + " end", "again and again " * 80, prose(rng, 150) + " " + item + " " + prose(rng, 20), None, ""]
    rows = [(i, t, "en", f"site{i}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(os.path.join(out_dir, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(os.path.join(out_dir, "benchmark.parquet"))
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, out_dir).collect()}
    assert len(kept) == 12 and set(range(2, 12)) <= set(kept)
    assert len({0, 12} & set(kept)) == 1 and len({1, 13} & set(kept)) == 1  # one of each pair of copies
    assert all(r.n_tokens == len(r.ids) > 200 for r in kept.values())
