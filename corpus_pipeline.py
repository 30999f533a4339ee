"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the corpus directory. Every
stage except the last returns the ``documents`` schema. The filters run first so that later stages
read less data, and so that deduplication keeps a copy that has passed them.

Texts are never truncated. Null and empty texts fail the quality rules. If a later stage receives
one, it scores it as empty, groups it with other texts that have no words, treats it as
uncontaminated, or packs only its end-of-document token. Rows with a null id, language, source or
length are processed normally, and extra columns are passed through regardless of their names.
Deduplication keeps one of each set of duplicate rows. An empty labels table rejects nothing, an
empty benchmark removes nothing, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from spokecast.llm.decontamination import remove_contamination
from spokecast.llm.frames import read_table
from spokecast.llm.packing import pack_documents
from spokecast.llm.quality_classifier import (
    filter_high_quality,
    train_quality_classifier,
)
from spokecast.llm.quality_rules import filter_by_quality_rules
from spokecast.llm.queries import PACKING_TOKENIZER
from spokecast.llm.simhash import drop_near_duplicates
from spokecast.llm.tokenization import get_vocabulary_path
from spokecast.operators.joins import unique_column_name
from spokecast.operators.staging import stage_as_table
from spokecast.sources.files import scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from sources dominated by them."""
    return filter_by_quality_rules(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    The classifier is trained on the raw corpus, which still contains all negative examples.
    """
    classifier = train_quality_classifier(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_high_quality(docs, classifier)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from the texts and reduce ``n_chars`` accordingly."""
    length_before_col = unique_column_name("length_before", docs)
    with_length_df = docs.withColumn(length_before_col, length("text"))
    cleaned_df = remove_contamination(
        with_length_df, read_table(spark, sf_dir, "benchmark")
    )
    removed_chars = zeroifnull(col(length_before_col) - length("text"))
    return cleaned_df.withColumn("n_chars", col("n_chars") - removed_chars).drop(
        length_before_col
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning their chunks with ids and sequence positions."""
    return pack_documents(docs, get_vocabulary_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage.

    Intermediate outputs are deleted when the run ends.
    """
    docs, (*filter_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with scratch_folder(spark, "pipeline") as scratch_dir:
        for name, stage in filter_stages:
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{scratch_dir}/{name}")
            docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
        return stage_as_table(final_stage(spark, docs, sf_dir))
