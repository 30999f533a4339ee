"""Report queries that run each operator on a full table in a corpus directory, one row per item.

In reports with a holdout split, rows with a null id are scored but never used for training, and
their ``held_out`` is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, desc, expr, lit, lower, lpad

from spokecast.llm import web_archives
from spokecast.llm.chat import render_maximal_conversations
from spokecast.llm.collocations import mine_frequent_phrases, score_collocations
from spokecast.llm.decontamination import find_contamination
from spokecast.llm.divergence import (
    rank_distinctive_terms,
    profile_sources,
    compute_source_distances,
)
from spokecast.llm.frames import in_fold, read_table
from spokecast.llm.language import train_language_identifier
from spokecast.llm.licenses import find_licenses
from spokecast.llm.ngram_model import score_documents, train_ngram_model
from spokecast.llm.packing import pack_documents
from spokecast.llm.quality_classifier import train_quality_classifier
from spokecast.llm.quality_rules import evaluate_documents
from spokecast.llm.simhash import find_near_duplicate_groups
from spokecast.llm.token_counts import count_tokens, read_word_pieces
from spokecast.llm.tokenization import get_vocabulary_path
from spokecast.operators.ranking import with_rank
from spokecast.session import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, tokenizer_path or get_vocabulary_path(PACKING_TOKENIZER)
    )
    crc = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the words, greedy word-piece tokens and untokenizable words in each document."""
    vocabulary = read_word_pieces(
        vocabulary_path or get_vocabulary_path(COUNTING_VOCABULARY)
    )
    docs = read_table(spark, data_dir, "documents")
    counts_df = docs.select("doc_id", count_tokens("text", vocabulary).alias("counts"))
    return counts_df.select("doc_id", "counts.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, into="found").selectExpr(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        "CAST(size(found.item_ids) AS long) AS n_items",
        "sha2(array_join(found.item_ids, ','), 256) AS items_sha256",
        "found.n_hit > 0 AS contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    identifier = train_language_identifier(docs.filter(~held_out))
    return docs.select("doc_id", identifier.predict("text").alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
    )


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as training text, dropping duplicates and prefixes of longer ones."""
    return render_maximal_conversations(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity, with a one-seventh holdout split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_ngram_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score, holding out one third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    score = train_quality_classifier(docs, labels).assess("text")["score"]
    return docs.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    ).withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it and its source pass the quality rules."""
    return evaluate_documents(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to web archives, then read them back and summarize each record."""
    archive_dir = out_dir or new_scratch_path(spark, "packages")
    web_archives.write_packages(read_table(spark, data_dir, "pages"), archive_dir)
    return web_archives.read_packages(
        web_archives.list_packages(spark, archive_dir)
    ).selectExpr(
        "page_id",
        "CAST(length(payload) AS long) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and the similarity of its best match.

    The ``base`` columns and the two word positions cover only the three most common license names.
    """

    def build_labels_expr(matches_col: str) -> str:
        return f"array_join(sort_array(array_distinct({matches_col}.label)), ',')"

    matches_df = find_licenses(read_table(spark, data_dir, "documents"))
    return matches_df.selectExpr(
        "*", "filter(matches, m -> m.kind = 'common name') AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS long) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        f"{build_labels_expr('base')} AS base_labels",
        f"{build_labels_expr('matches')} AS labels",
        "coalesce(array_max(matches.similarity), 0) AS score",
    )


def source_divergence(
    spark: SparkSession, data_dir: str, top_terms: int = 50
) -> DataFrame:
    """Return each source's distances to other sources and most distinctive terms, per language."""
    profiles = profile_sources(read_table(spark, data_dir, "documents"))
    pairs = compute_source_distances(profiles).selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "distance AS value", "rank"
    )
    terms = rank_distinctive_terms(profiles, top_terms).selectExpr(
        "lang", "source", "'term' AS part", "term AS item", "excess AS value", "rank"
    )
    return pairs.unionByName(terms)


def top_collocations(
    spark: SparkSession, data_dir: str, top_phrases: int = 2000
) -> DataFrame:
    """Return the top-scoring collocations per language, excluding fragments of longer phrases.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts at its
    weakest split, and ``n`` is the language's total word count.
    """
    scored = score_collocations(
        mine_frequent_phrases(read_table(spark, data_dir, "documents"))
    )
    order_by = [desc("score"), desc("count"), "phrase"]
    # Spark only pushes limits up to 1000 below the shuffle, so a window would get a whole language.
    ranked = with_rank(scored.filter("NOT is_fragment"), ["lang"], order_by, "rank")
    return ranked.filter(col("rank") <= top_phrases).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "first_count AS l",
        "rest_count AS r",
        "lang_words AS n",
        "score",
    )
