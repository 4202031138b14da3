"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slocast.llm import (
    decontaminate, languages, licenses, manifest, mixing, near_duplicates, passages, quality_model, quality_rules,
    search, sharding,
)
from slocast.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages that an earlier document has."""
    cut = passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain benchmark items, and how much of them those make up."""
    marked = decontaminate.mark_contamination(
        _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"),
        keep_text=False)
    found = F.col("contamination")
    return marked.select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(found).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and which member to keep."""
    classes = near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id", "n_members", "kept")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repetition in every document, and whether it reads like prose."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    measured = quality_rules.measure_quality(docs, quality_rules.language_references(docs), keep_text=False)
    found = F.col("quality")
    return measured.select(
        "doc_id", *[found[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                "character_distance", "word_distance")],
        quality_rules.base_failed(found).alias("base_failed"), quality_rules.is_prose(found).alias("kept"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from three quarters of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit(quality_model.with_labels(docs, labels))
    scored = quality_model.score(docs, model, keep_text=False)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("score.value").alias("score"),
                         (F.col("score.value") >= 0.7).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards of equally many rows."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.assign_shards(docs, 24, text_col="text_crc32")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with large and small sources drawn together, in random order."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, mixing.repetition_rates(docs))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its line and how it differs from the usual wording."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proof for every document that it belongs to the dataset, tried on altered texts for a third of them."""
    docs = _table(spark, tables_dir, "documents")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    first = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = manifest.row_digest(*first, F.col("text"))
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", "lang", leaf.alias("digest"),
                         F.when(altered, manifest.row_digest(*first, lower)).alias("altered"))
    proven = manifest.prove_rows(manifest.build_manifest(leaves, "digest", "lang", "doc_id"))
    siblings = F.array_join(F.transform("proof", lambda run: F.concat(run["before"], run["after"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        manifest.proven_root(F.coalesce("altered", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those that name one."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = languages.fit(docs.where(~held_out))
    found = languages.identify(docs.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.value").alias("lang_pred"),
                        F.col("language.score").alias("score"))
