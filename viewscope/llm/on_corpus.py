"""Runnable corpus jobs: each function takes a SparkSession and the folder that holds the
corpus tables (``documents``, ``benchmark``, ``labels``, ``embeddings``) and returns one
result row per document, piece or match, with digests instead of long texts.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.llm import decontamination, packing, secret_scan
from viewscope.llm.language_id import identify_languages
from viewscope.llm.language_model import score_texts
from viewscope.llm.license_scan import find_licenses
from viewscope.llm.merkle_manifest import build_manifest, field_digest, folded_root
from viewscope.llm.near_duplicates import Settings, near_duplicate_groups
from viewscope.llm.nearest_vectors import top_inner_products
from viewscope.llm.paragraph_dedup import repeated_passages
from viewscope.llm.quality_classifier import score_quality
from viewscope.llm.substring_dedup import remove_repeats
from viewscope.llm.token_alignment import TokenizerFiles, align_tokens


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids packed into sequences of 2048 tokens: one row per piece."""
    pieces = packing.pack_documents(_table(spark, path, "documents"), packing.read_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )


def _span_list(spans) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_spans(spark: SparkSession, path: str) -> DataFrame:
    """Where every document holds credentials: counts of the base kinds and all spans."""
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    found = secret_scan.find_secrets(_table(spark, path, "documents").select("doc_id", "text"))
    spans = F.col("secret_spans")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    base_spans = F.filter(spans, lambda s: s["kind"].isin(base))
    return found.select("doc_id", *counts, F.sha2(_span_list(base_spans), 256).alias("base_sha256"), _span_list(spans).alias("spans"))


def benchmark_contamination(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document repeats ten or more words of a benchmark item."""
    docs = _table(spark, path, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, _table(spark, path, "benchmark"))
    items = decontamination.matched_items()
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Every document's group of near-duplicates over pairs of words, and whether it is the one kept."""
    return near_duplicate_groups(_table(spark, path, "documents"), Settings(words=2))


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The five rows with the highest inner product for every fiftieth embedding, in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double"))).cast("double"))
    found = top_inner_products(_table(spark, path, "embeddings").select("vec_id", steps.alias("vector")), every=50, k=5)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def text_likelihoods(spark: SparkSession, path: str) -> DataFrame:
    """Every document's log10 probability under a language model trained on about six in seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(_table(spark, path, "documents"), held_out)


def license_notices(spark: SparkSession, path: str) -> DataFrame:
    """The licences that every document names, with its most similar notice."""
    found = find_licenses(_table(spark, path, "documents").select("doc_id", "text"))
    notices = F.col("license_notices")
    return found.select(
        "doc_id",
        F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["license"]))).alias("licenses"),
        F.size(notices).alias("n_notices"),
        F.get(notices, F.lit(0))["score"].alias("best_score"),
        F.get(notices, F.lit(0))["notice"].alias("best_notice"),
    )


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Every document's probability of good quality and whether it is accepted."""
    scored = score_quality(_table(spark, path, "documents"), _table(spark, path, "labels"))
    return scored.select("doc_id", "quality_probability", "accepted")


def paragraph_repeats(spark: SparkSession, path: str) -> DataFrame:
    """Every document's passages that also stand elsewhere in the corpus, the copies among them, and shorter lines that repeat."""
    found = repeated_passages(_table(spark, path, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_paragraphs", F.size("passages").alias("n_repeated"), "passages", "copies", "short_lines")


def repeated_strings(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document lies in strings of 200 bytes that occur twice, and a digest of the rest."""
    found = remove_repeats(_table(spark, path, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def tamper_evidence(spark: SparkSession, path: str) -> DataFrame:
    """Every document's Merkle proof, and whether it still verifies after line breaks went missing from every other document."""
    own = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    manifest = build_manifest(
        _table(spark, path, "documents"), field_digest(*own, F.col("text")), F.col("source"), F.col("doc_id"), {"damaged": field_digest(*own, damaged)}
    )
    siblings = F.concat_ws("", F.zip_with("left", "right", lambda x, y: F.concat(x, y)))
    found = manifest.proofs().withColumn("folded_root", folded_root(F.col("damaged")))
    return found.select(
        F.col("row_key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def token_alignment(spark: SparkSession, path: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in every document."""

    def digest(groups: pa.Array) -> pa.Array:
        return pa.array([g and sha256(g.encode()).hexdigest() for g in groups.to_pylist()], pa.string())

    return align_tokens(_table(spark, path, "documents"), TokenizerFiles.read(), digest).withColumnRenamed("groups", "groups_sha256")


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Every document's language by its text, learned from about four in five of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(_table(spark, path, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("probability").alias("score"), "rejected")
