"""A corpus pipeline: from raw documents to piece numbers for training.

Each stage takes the session, the documents left by the stage before and the
data folder. ``run`` writes every stage's result under the shared checkpoint
folder and reads it again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketbars.llm import jobs, mixing, secret_scan, simhash, subwords, toxicity

log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the chance that best parts toxic from other calibration texts. Rows whose id repeats or is null are judged one by one."""
    model = toxicity.fit_toxicity(docs, jobs.read(spark, sf_dir, "labels"))
    log.info("toxic texts found in calibration: %.3f, other texts spared: %.3f", model.found, model.spared)
    return docs.where(toxicity.toxic_chance(F.col("text"), model) < model.cut)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies, also where rows share an id or have none."""
    # kept, as the rows could be numbered differently when they are read again
    numbered = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    keyed = numbered.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("key"), "text")
    copies = simhash.near_duplicates(keyed, id_col="key").where("key != component_id").select("key._row")
    return numbered.join(copies, "_row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a marker in place of each secret and the new length. Null texts stay null."""
    found = secret_scan.find_secrets(docs, spans_col="_secrets")
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("_secrets")))
    return clean.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, some repeated, so that languages reach their weights."""
    return mixing.mix_documents(docs, docs.select("doc_id", F.col("lang").alias("domain")), jobs.LANGUAGE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece numbers of each document."""
    return subwords.encode_documents(docs, jobs.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_languages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = f"{root.rstrip('/')}/corpus/{uuid.uuid4().hex}"
    docs = jobs.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
