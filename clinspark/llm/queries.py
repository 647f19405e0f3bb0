"""Whole corpus jobs over a folder of Parquet tables, each ``(spark, data_dir) -> DataFrame``.

The tokenizer file lies in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.llm import (
    decontamination,
    exact_dedup,
    language_id,
    language_model,
    licenses,
    packing,
    repeats,
    secrets,
    simhash,
    token_counts,
    toxicity,
)
from clinspark.sources.tables import read_table


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def in_fold(folds: int, fold: int) -> Callable[[Column], Column]:
    """Whether an id falls into one of ``folds`` parts, by the CRC-32 of its digits; never for a null id."""
    return lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """A classifier fitted on labelled documents outside the held-out fold."""
    held_out = in_fold(4, 2)
    labels = read_table(spark, data_dir, "labels")
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels, lambda doc_id: ~held_out(doc_id))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of the held-out fold are not learnt."""
    scores = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scores.select("doc_id", in_fold(4, 2)(F.col("doc_id")).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left of every document once passages seen in a smaller id are removed."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; the held-out fold is not learnt."""
    docs, held_out = read_table(spark, data_dir, "documents"), in_fold(3, 1)
    network = language_id.fit(docs, lambda doc_id: ~held_out(doc_id))
    found = language_id.identify_language(docs, network)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document and whether the document stays."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group that its links lead to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=3)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path())


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with a digest of the plain pattern matches."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document by word counts and by the language model; the held-out fold is not learnt."""
    docs, held_out = read_table(spark, data_dir, "documents"), in_fold(5, 1)
    scores = language_model.score_texts(docs, language_model.fit(docs, lambda doc_id: ~held_out(doc_id)))
    return scores.withColumn("held_out", held_out(F.col("doc_id"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
