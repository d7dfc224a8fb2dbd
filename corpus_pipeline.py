"""Turns raw documents into packed training sequences.

Documents of poor quality go, one of each group of near-duplicates stays, documents that hold benchmark
text go, credentials are masked, and what is left is cut into sequences of token ids. ``run`` does it all;
each stage is also usable alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.llm import decontamination, packing, secret_scan
from viewscope.llm.near_duplicates import near_duplicate_groups
from viewscope.llm.quality_classifier import score_quality
from viewscope.session import work_path


#: Documents that Spark hands to a Python worker at once: few, as texts are long and every worker holds a batch coming and going.
BATCH_ROWS = 1000


def _hand_over_few(spark: SparkSession) -> None:
    """Sets the session's batch size, which also holds when the caller runs what a stage returns."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def _in_hand(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage works on, and all others in one struct, where their names can't clash with the stage's own."""
    others = [c for c in docs.columns if c not in used]
    return docs.select(*used, *([F.struct(*others).alias("others")] if others else []))


def _put_back(found: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``_in_hand`` in the form that they had before."""
    return found.select(*(F.col(c) if c in found.columns and c != "others" else F.col("others")[c].alias(c) for c in columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier accepts, after training on the table ``labels``."""
    _hand_over_few(spark)
    used = ["doc_id", "text", "lang", "source"]
    scored = score_quality(_in_hand(docs, *used), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _put_back(scored.where("accepted").drop("quality_probability", "accepted"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; of repeated rows one stays."""
    _hand_over_few(spark)
    kept = near_duplicate_groups(docs).where("kept").groupBy(F.col("doc_id").alias("kept_id")).agg(F.count("*").alias("n_rows"))
    rows = _in_hand(docs, "doc_id", "text")
    found = rows.join(kept, rows["doc_id"].eqNullSafe(kept["kept_id"]))
    repeated = found.where("n_rows > 1").select(rows.columns).dropDuplicates(["doc_id", "text"])
    return _put_back(found.where("n_rows = 1").select(rows.columns).union(repeated), docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with an item of the table ``benchmark``."""
    _hand_over_few(spark)
    rows = _in_hand(docs, "text")
    found = decontamination.benchmark_overlap(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _put_back(found.where("n_hit = 0").select(rows.columns), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential; n_chars, if there is one, follows the new text."""
    _hand_over_few(spark)
    masked = _put_back(secret_scan.redact(secret_scan.find_secrets(_in_hand(docs, "doc_id", "text"))), docs.columns)
    if "n_chars" not in docs.columns:
        return masked
    length = F.when(F.col("n_chars").isNotNull() & F.col("text").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 token ids."""
    _hand_over_few(spark)
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each one's result is written to the shared folder and read again."""
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
