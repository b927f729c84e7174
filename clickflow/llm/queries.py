"""Each text operator applied to the whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import html_text, near_copies, ngram_model, packing, quality_model, quality_rules, source_mix, token_files, tokens, vector_graph, word_table
from clickflow.llm.shared_files import new_folder
from clickflow.session import materialise
from clickflow.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _fold(folds: int):
    """A document's fold: the checksum of its id as text, modulo the number of folds."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a word model trained on six sevenths of them."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(7) == 2
    model = ngram_model.train(docs.where(~held_out))
    scored = ngram_model.score(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and the risk-controlled verdict of every document."""
    measured = quality_rules.measure(_table(spark, folder, "documents").select("doc_id", "lang", "text"))
    narrow = materialise(measured.withColumn("doc", F.struct("doc.doc_id", "doc.lang")))
    judged = quality_rules.judge(narrow, quality_rules.calibrate(narrow, _table(spark, folder, "labels")))
    return judged.select("doc.doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    planned = source_mix.plan_copies(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return planned.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of every document to be of good quality, learned from two thirds of the labelled ones."""
    docs, held_out = _table(spark, folder, "documents"), _fold(3) == 1
    model = quality_model.fit(docs, _table(spark, folder, "labels").where(~held_out))
    scored = quality_model.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into power-of-two sequences of at most 2048 ids."""
    docs = _table(spark, folder, "documents")
    table = word_table.encode_words(docs, tokens.word_encoder(_tokenizer("word_bpe_49k.json")))
    pieces = packing.pack(docs, table, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from compressed token files written in id order."""
    encoder = tokens.byte_level_encoder(_tokenizer("byte_bpe_50k.json"))
    to = new_folder(spark, "token-files")
    files = token_files.write_tokens(_table(spark, folder, "documents"), encoder, end_id=0, folder=to)
    return token_files.read_tokens(spark, to, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies.groups(_table(spark, folder, "documents"), words=3, percent=90)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return vector_graph.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
