"""Runnable jobs on the text tables: each takes a SparkSession and the folder
that holds ``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings`` as
Parquet."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import decontaminate, hard_negatives, html_text, language_id, learned_index, mixing, near_duplicates
from crashlens.llm import quality_model, quality_rules, sharding, token_counts, token_files, vector_codes
from crashlens.llm.common import held_out
from crashlens.sources.tables import read_table, work_dir

SHINGLE, MAX_BITS = 4, 4  # near duplicates: words of a shingle, differing fingerprint bits
SHARDS = 16
# Target shares of the languages in a training mixture; any others share the rest.
LANGUAGE_WEIGHTS = {("en",): 0.50, ("de",): 0.18, ("fr",): 0.18, ("es",): 0.12}


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE, MAX_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Number of unigram tokens of every document."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), token_counts.unigram_pieces(model_file))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    out = held_out(F.col("doc_id"), 5, 0)
    texts = docs.select("doc_id", "text", "n_chars")
    drawn = texts.withColumn("draw", quality_model.draw_of(F.col("text")))
    labelled = drawn.join(labels.select("doc_id", "quality").where(~out), "doc_id")
    model = quality_model.train_quality_model(labelled, draw_column="draw")
    scored = quality_model.score_quality(texts, model)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, with the item and the alignment score."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return decontaminate.find_leaks(docs, benchmark).drop("key")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    verdicts = quality_rules.document_verdicts(docs, labels.select("doc_id", "quality"))
    return verdicts.select(F.col("id").alias("doc_id"), *quality_rules.MEASURES, "base_failed", "kept")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a seeded shuffle with even row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    out = held_out(F.col("doc_id"), 4, 2)
    found = language_id.identify_language(docs, language_id.train_language_model(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to seekable files and report what they hold."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = out_dir or work_dir(spark, "token_files", uuid.uuid4().hex)
    token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file, folder)
    return token_files.read_token_files(spark, folder).withColumnRenamed("id", "doc_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a training mixture with target language shares takes each document."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.mix(docs, ["lang", "source"], LANGUAGE_WEIGHTS)
    return mixed.select("row.doc_id", "row.lang", "row.source", "tokens", "copies")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows found for every twentieth embedding."""
    rows = read_table(spark, data_dir, "embeddings")
    found = learned_index.nearest_vectors(learned_index.build_index(rows), rows.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with a digest of the codebooks that decode them."""
    found = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return found.rows.select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def hard_negatives_of_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.  Every seventh label is
    moved on by one, as a noisy labelling would."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)
