"""Turn raw documents into token ids for training, in five stages.

Each stage reads what the one before it kept, as Parquet in the shared folder, so a
lost executor or a restart repeats one stage at most. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.byte_bpe import encode_texts
from tallyspark.llm.decontamination import drop_contaminated
from tallyspark.llm.line_dedup import drop_boilerplate
from tallyspark.llm.ngram_join import keep_one_of_each
from tallyspark.llm.quality_rules import keep_good_texts
from tallyspark.llm.storage import stored
from tallyspark.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_texts(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many sources share."""
    return drop_boilerplate(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    ids = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return ids.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("n-gram join", near_duplicates),
    ("decontamination", decontaminate),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
