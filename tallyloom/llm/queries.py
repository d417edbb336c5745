"""Queries that run the corpus operators with production parameters on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, sha2, size

from tallyloom.llm.bpe import Vocabulary, decode_tokens, encode_texts
from tallyloom.llm.corpus import DOCUMENTS
from tallyloom.llm.embeddings import link_similar_vectors
from tallyloom.llm.jaccard import link_similar_documents
from tallyloom.llm.language import fit_language_model, identify_language
from tallyloom.llm.lines import remove_repeated_lines
from tallyloom.llm.mixing import MixPlan, plan_mix
from tallyloom.llm.quality import assess_quality
from tallyloom.llm.substrings import remove_repeated_substrings
from tallyloom.runtime import spread

VOCABULARY_FILE = "byte_bpe_50k.json"


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the token ids and decoded text."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    encoded = encode_texts(
        spread(DOCUMENTS.read(spark, sf_dir)), vocabulary, packed=True
    )
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        expr("octet_length(tokens) div 4").alias("n_tokens"),
        sha2("tokens", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    docs = DOCUMENTS.read(spark, sf_dir).withColumn("held_out", held_out)
    return identify_language(
        spread(docs),
        fit_language_model(docs.filter(~held_out)),
        carry=["doc_id", "held_out"],
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more; return removal counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(DOCUMENTS.read(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base statistics, filter result and probability of being good."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = assess_quality(spread(DOCUMENTS.read(spark, sf_dir)))
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "p_good")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines; return each document's remaining text and removed line numbers."""
    deduped = remove_repeated_lines(DOCUMENTS.read(spark, sf_dir))
    n_removed = size("removed_lines").cast("bigint")
    return deduped.select(
        "doc_id", "text", n_removed.alias("n_removed"), "removed_lines"
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with source weights cycling through 3, 1 and 2, a 150% word budget and at most two epochs."""
    return plan_mix(docs, (3, 1, 2), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled word count in the standard mix."""
    plan = plan_standard_mix(DOCUMENTS.read(spark, sf_dir))
    return plan.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster vectors within each label at cosine similarity >= 0.98, keeping the first in each cluster."""
    return link_similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have Jaccard similarity >= 0.8."""
    return link_similar_documents(DOCUMENTS.read(spark, sf_dir))
