"""Turn raw documents into training sequences.

Stages run in order, each on all that the one before kept: reject documents of
poor quality, drop exact copies, keep one document of each group of near copies,
replace personal data, and pack the texts into sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import exact_dedup, near_dedup, packing, quality, surrogates
from tabulon.session import shared_dir, ship_package


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learnt from the table `labels` accepts."""
    ship_package(spark)
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality")
    return quality.score(docs, model, score_col="_score").filter(F.col("_score") >= quality.ACCEPTED).drop("_score")


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.mark_copies(docs).filter("kept").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    return near_dedup.drop_near_copies(docs)


def with_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with surrogates for personal data, keyed by the environment variable SURROGATE_KEY or, without it, by a random key."""
    return surrogates.replace_entities(docs, surrogates.secret_key())


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of token ids, with the tokenizer in the folder TOKENIZER_DIR."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("surrogates", with_surrogates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table `documents`; what each returns is written and read again.

    A null text counts as empty.  Repeated texts leave one document; rows that
    repeat an id are documents of their own.  An empty table gives no sequences.
    """
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = shared_dir(spark, folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
