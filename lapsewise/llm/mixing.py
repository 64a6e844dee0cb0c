"""Mix data sources according to target weights, measured in words.

Each source is read in random order for as many epochs as needed and truncated at its exact word budget. Planning
needs only ids and sizes. A plan has one row per source, so it can be applied to the texts without a sort.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_substr,
    sequence,
    struct,
    try_divide,
    when,
)

from lapsewise.frames import lookup_side
from lapsewise.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    require_document_columns,
    text_or_empty,
)
from lapsewise.llm.ordering import random_key, with_exclusive_prefix_sum
from lapsewise.schemas import require_columns
from lapsewise.workspace import stage


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` (the word count, split on ASCII whitespace), materialised for reuse."""
    require_document_columns(docs, "source")
    return stage(docs.select("doc_id", "source", _word_count()))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    total_words: float,
    max_epochs: float = math.inf,
    seed: int = 42,
) -> DataFrame:
    """Allocate `total_words` across the sources in `document_sizes` and compute each source's cutoff.

    `weights` has `source` and `weight` columns. Null is a valid source, weights of duplicate sources are summed, and
    a source with no positive weight or no words is allocated nothing. Each `target` is capped at `max_epochs` times
    the `source_size`; the excess is redistributed by weight to the other sources, up to their own caps.
    """
    require_columns(weights, ["source", "weight"])
    if total_words < 0 or max_epochs <= 0:
        raise ValueError(
            "The total must not be negative, and the epochs must be positive."
        )
    grouped_by_key = sizes.groupBy(
        _null_safe_source_key(), random_key(col("doc_id"), seed).alias("key")
    )
    key_sizes = stage(grouped_by_key.agg(F.sum("size").alias("size")))
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = stage(
        key_sizes.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "stratum", "left")
    )

    budget = least(F.round("target"), col("source_size") * float(max_epochs)).cast(
        "long"
    )
    targets = lookup_side(
        sources.withColumn(
            "target", _target_word_count(sources, total_words, max_epochs)
        ).select(
            "stratum",
            "source_size",
            "target",
            call_function("div", budget, greatest("source_size", lit(1))).alias(
                "epochs"
            ),
            (budget % greatest("source_size", lit(1))).alias("last_epoch_words"),
        )
    )
    cutoffs = (
        with_exclusive_prefix_sum(key_sizes, "stratum", "key", col("size"))
        .join(targets, "stratum")
        .selectExpr(
            "stratum",
            "key AS cut_key",
            "size AS cut_size",
            "last_epoch_words - total_before AS cut_words",
        )
        .filter("cut_words BETWEEN 1 AND cut_size")
    )
    return lookup_side(
        stage(cutoffs)
        .join(stage(targets), "stratum", "right")
        .withColumn("seed", lit(seed))
    )


def allocate_words(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's `source_size` and `target`, and the words `taken` across all epochs, to `document_sizes`.

    Within a source, `taken` sums to the rounded target. Rows with the same id have the same sort key; if the cutoff
    falls on that key, they split the remaining words in proportion to their sizes, each rounded down.
    """
    rows = sizes.withColumn("stratum", _null_safe_source_key()).join(plan, "stratum")
    key = random_key(col("doc_id"), col("seed"))
    words_at_cutoff = expr("CAST(size AS decimal(19)) * cut_words DIV cut_size")
    partial_epoch_words = (
        when(key < col("cut_key"), col("size"))
        .when(key == col("cut_key"), words_at_cutoff)
        .otherwise(0)
    )
    allocated_words = col("epochs") * col("size") + partial_epoch_words
    return rows.select(
        *sizes.columns, "source_size", "target", allocated_words.alias("taken")
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the plan, emitting each row with all its columns once per zero-based `epoch` that includes it.

    The last copy of the document at a source's cutoff is truncated to fit the word budget. Documents without
    words, including null texts, are never included.
    """
    require_document_columns(docs, "source")
    rows = allocate_words(
        docs.select("doc_id", "source", _word_count(), struct("*").alias("row")), plan
    )
    n_copies = ceil(try_divide("taken", "size")).cast("int")
    rows = rows.withColumn(
        "epoch", explode(when(n_copies > 0, sequence(lit(0), n_copies - 1)))
    )
    remaining_words = col("taken") - col("epoch") * col("size")
    prefix_pattern = concat(
        lit(f"^(?>{WHITESPACE_PATTERN}*{WORD_PATTERN}){{"), remaining_words, lit("}")
    )
    text = when(
        remaining_words < col("size"), regexp_substr("row.text", prefix_pattern)
    ).otherwise(col("row.text"))
    updated_row = col("row").withField("text", text).withField("epoch", col("epoch"))
    return rows.withColumn("row", updated_row).select("row.*")


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("stratum")


def _target_word_count(
    sources: DataFrame, total_words: float, max_epochs: float
) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    is_eligible = (col("weight") > 0) & (col("source_size") > 0)
    word_cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = word_cap <= words_per_weight * col("weight")
        aggregates = [
            count_if(is_capped),
            F.sum(when(is_capped, word_cap)),
            F.sum(when(~is_capped, col("weight"))),
        ]
        n_capped, capped_words, uncapped_weight = (
            sources.filter(is_eligible).agg(*aggregates).first()
        )
        if n_capped <= prev_n_capped or not uncapped_weight:
            return when(
                is_eligible, least(word_cap, words_per_weight * col("weight"))
            ).otherwise(0.0)
        words_per_weight = (total_words - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped
