"""Jobs over a data folder that prepare documents and embeddings as training data.

Each takes ``(spark, data_dir)`` and reads ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketbars.llm import collocations, embeddings, fill_in_middle, mixing, packing, quality_classifier, quality_rules, secret_scan, simhash, subwords, toxicity

#: Share of tokens that each language is to have.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def piece_model(path: str | None = None) -> bytes:
    """Content of a SentencePiece model file; without a path, of the merged-piece model in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _remainder(parts: int) -> Column:
    """Splits documents for held-out tests by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _with_decision(scores: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is good text, learnt from four fifths of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality_classifier.fit_quality(docs, labels.where(_remainder(5) != 0))
    return _with_decision(quality_classifier.score_quality(docs, model), _remainder(5) == 0, 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, learnt from two thirds of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_remainder(3) != 1))
    return _with_decision(toxicity.score_toxicity(docs, model), _remainder(3) == 1, 0.7)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near copies."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    found = secret_scan.find_secrets(read(spark, data_dir, "documents"))
    known = F.filter("secrets", lambda s: s["order"] < len(secret_scan.BASE_KINDS))
    orders = F.transform("secrets", lambda s: s["order"])
    counts = [F.size(F.array_remove(orders, i)) for i in range(len(secret_scan.BASE_KINDS))]
    counts = [(F.size(orders) - others).cast("long").alias(f"n_{kind}") for kind, others in zip(secret_scan.BASE_KINDS, counts, strict=True)]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"), secret_scan.span_list(F.col("secrets")).alias("spans"))


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that languages get their share of all tokens; mixed documents count for each in part."""
    docs = read(spark, data_dir, "documents")
    return mixing.document_rates(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of nearly equal embeddings with one label."""
    return embeddings.near_duplicates(read(spark, data_dir, "embeddings"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece numbers of each document, and whether decoding gives back its text."""
    return subwords.encode_documents(read(spark, data_dir, "documents"), piece_model())


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether rules and comparison with its language and source keep it."""
    return quality_rules.judge_documents(read(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(read(spark, data_dir, "documents"), packing.rank_file()))


def phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most, compared with chance."""
    return collocations.top_phrases(read(spark, data_dir, "documents"))


def documents_with_moved_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's fill-in-the-middle form and of the text restored from it."""
    found = fill_in_middle.fill_in_middle(read(spark, data_dir, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )
