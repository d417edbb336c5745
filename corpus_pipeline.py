"""Training data pipeline: filter documents, remove repeated lines and near-duplicates, mix sources, and tokenize.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
only the `documents` columns, dropping any extra input columns. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size

from tallyloom.llm.bpe import Vocabulary, decode_tokens, encode_texts
from tallyloom.llm.corpus import (
    DOCUMENTS,
    WORD_PATTERN,
    deduplicate_by_id,
    hint_shuffle_join,
    store,
    stored,
)
from tallyloom.llm.jaccard import link_similar_documents
from tallyloom.llm.lines import remove_repeated_lines
from tallyloom.llm.mixing import apply_mix
from tallyloom.llm.quality import assess_quality, learn_label_model
from tallyloom.llm.queries import VOCABULARY_FILE, plan_standard_mix
from tallyloom.runtime import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicate rows pass or fail together."""
    return (
        assess_quality(docs, model=learn_label_model(docs), carry=COLUMNS)
        .filter("kept")
        .select(*COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines and drop documents left with no words as a result. Keeps one row per id."""
    deduped_df = remove_repeated_lines(docs.select(*COLUMNS))
    return _recompute_n_chars(
        deduped_df.filter(
            (size("removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and keep the first document of each connected component of similar documents.

    Rows with a null id or no words are always kept.
    """
    docs = deduplicate_by_id(docs.select(*COLUMNS))
    duplicates_df = link_similar_documents(docs).filter("doc_id != component_id")
    return docs.join(hint_shuffle_join(duplicates_df), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights.

    The input is deduplicated by id first. Rows with a null id or no words are dropped.
    """
    docs = deduplicate_by_id(docs.select(*COLUMNS).filter("doc_id is not null"))
    return _recompute_n_chars(apply_mix(docs, plan_standard_mix(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text) and whether they decode back to the original text."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    hashed_df = docs.select(
        *COLUMNS, sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    )
    encoded_df = encode_texts(
        hashed_df, vocabulary, carry=["doc_id", "lang", "source", "text_sha256"]
    )
    return decode_tokens(encoded_df, vocabulary).select(
        *encoded_df.columns,
        size("tokens").cast("bigint").alias("n_tokens"),
        (sha2("decoded", 256) == col("text_sha256")).alias("round_trip"),
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(*COLUMNS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next one is written.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    *preprocessing_stages, (_, final_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for _, stage in preprocessing_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(stored(stage(spark, docs, sf_dir)))
        return store(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument("--target", required=True, help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.target)
