"""From raw documents to training sequences, in five stages.

Each stage takes what the one before kept, stored as Parquet in between, so
a run that stops can be taken up at its last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import near_copies, packing, quality_model, quality_rules, source_mix
from clickflow.llm.shared_files import new_folder
from clickflow.llm.tokens import word_encoder
from clickflow.llm.word_table import encode_words
from clickflow.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the labelled ones, rates below one half."""
    model = quality_model.fit(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.where(quality_model.score_column(model)(F.col("text")) >= 0.5)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or a cutoff proven on the labelled ones."""
    measured = quality_rules.measure(docs)
    cutoffs = quality_rules.calibrate(measured, spark.read.parquet(table_path(folder, "labels")))
    return quality_rules.judge(measured, cutoffs).where("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_copies.keep_one(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that the sources reach their target numbers of words."""
    return source_mix.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and cut them into power-of-two sequences."""
    encoder = word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(docs, encode_words(docs, encoder), end_id=1)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed sequences."""
    store = new_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{k}")
        docs = spark.read.parquet(f"{store}/{k}")
    return docs
