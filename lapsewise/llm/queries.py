"""Queries that run the operators over a data directory's full `documents`, `labels`, `benchmark` and `pages` tables.

Models train on most documents and score all of them. Documents reserved for evaluation are flagged `held_out`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from lapsewise.llm import recipe
from lapsewise.llm.decontamination import find_contamination
from lapsewise.llm.documents import text_or_empty
from lapsewise.llm.html_extraction import fit_extraction_model
from lapsewise.llm.language_id import fit_language_model
from lapsewise.llm.line_dedup import dedup_lines
from lapsewise.llm.mixing import document_sizes, allocate_words
from lapsewise.llm.near_dedup import near_duplicate_groups
from lapsewise.llm.quality_classifier import document_statistics, fit_quality_model
from lapsewise.llm.quality_rules import apply_quality_rules
from lapsewise.llm.recipe import read
from lapsewise.llm.sharding import build_uniform_tree, shard_for_key, write_shards
from lapsewise.llm.toxicity import fit_toxicity_model

MIN_QUALITY_SCORE = 0.7
MIN_TOXICITY_SCORE = 0.5


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, from a model trained on 75% of the labels."""
    held_out = _in_fold(2, 4)
    statistics = document_statistics(read(spark, data_dir, "documents"))
    model = fit_quality_model(
        statistics, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _with_predicted_label(model.score(statistics), held_out, MIN_QUALITY_SCORE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic, from a model trained on 80% of the labels."""
    held_out = _in_fold(0, 5)
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _with_predicted_label(model.score(docs), held_out, MIN_TOXICITY_SCORE)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    sizes_df = document_sizes(read(spark, data_dir, "documents"))
    allocated_df = allocate_words(sizes_df, recipe.plan_standard_mix(sizes_df))
    return allocated_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and compression metrics, and whether it passes the quality rules."""
    return apply_quality_rules(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and language switch count, training on 75% of the documents."""
    held_out = _in_fold(2, 4)
    docs = read(spark, data_dir, "documents")
    predictions_df = fit_language_model(docs.filter(~held_out)).identify(docs)
    n_switches = greatest(size("spans") - 1, lit(0)).alias("n_switches")
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_switches
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items, with a SHA-256 digest of the matched item IDs."""
    contamination_df = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using a model trained on the pages that have article markup."""
    pages = read(spark, data_dir, "pages")
    extracted_df = fit_extraction_model(pages).extract(pages)
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Documents with a null ID are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _with_predicted_label(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *scored_df.columns[2:]
    )
