"""The operators of this package applied to the tables of a data folder.

Each function reads its tables whole, runs one operator with production settings, and
returns its result by document id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.byte_bpe import round_trip
from tallyspark.llm.decontamination import find_test_items
from tallyspark.llm.license_scan import scan_licenses
from tallyspark.llm.line_dedup import remove_boilerplate_lines
from tallyspark.llm.ngram_join import near_duplicates
from tallyspark.llm.packing import pack_examples
from tallyspark.llm.pseudonyms import pseudonymise
from tallyspark.llm.quality_classifier import fold, score_quality
from tallyspark.llm.quality_rules import text_quality
from tallyspark.llm.recurrent_lm import score_texts
from tallyspark.llm.token_counts import count_tokens
from tallyspark.llm.whitening import fixed_point, whiten
from tallyspark.sources.tables import read_table

#: Key of the pseudonyms when the session sets none under ``tallyspark.pseudonym.key``.
DEFAULT_KEY = "documents"


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition measures of every document, and whether it passes."""
    return text_quality(read_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return remove_boilerplate_lines(docs).select("row.doc_id", "row.text", "n_removed")


def pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    key = spark.conf.get("tallyspark.pseudonym.key", DEFAULT_KEY)
    return pseudonymise(docs, key).select("row.doc_id", "row.text", "n_values")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds half or more."""
    return find_test_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.col("phrase_labels").alias("base_labels"), "labels", "score", "notices")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document under the word tokenizer in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the multilingual byte-level vocabulary in
    ``TOKENIZER_DIR`` and decoded again: number of tokens and digests of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id", (F.octet_length("id_bytes") / 4).cast("bigint").alias("n_tokens"), F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document as learnt from the labels of four folds in five."""
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a language model learnt from six folds in seven."""
    scored = score_texts(read_table(spark, data_dir, "documents"), fold("doc_id", 7) != 2)
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 32 strongest components, uncorrelated and of equal spread."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", fixed_point(vectors["embedding"], 64, 1_000_000).alias("x"))
    return whiten(vectors).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens as pieces of training sequences of at most 2048 tokens."""
    pieces = pack_examples(read_table(spark, data_dir, "documents"),
                           os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256}, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
