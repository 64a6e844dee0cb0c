"""Test source mixing: word targets, exact truncation and repeated epochs."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from lapsewise.llm.mixing import document_sizes, mix_documents, plan_mix, allocate_words
from lapsewise.llm.ordering import (
    random_key,
    sample_examples,
    with_exclusive_prefix_sum,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import make_df, collect_sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


def test_prefix_sum_matches_sequential_sum(spark, any_partitioning):
    df = spark.range(500).selectExpr(
        "id", "IF(id < 400, 0, id % 7) AS team", "id % 5 AS amount"
    )
    df = df.withColumn("key", random_key(col("id") % 300, 1))
    running_totals = Counter()
    prefix_sum_df = with_exclusive_prefix_sum(
        df, "team", "key", col("amount"), [col("id")]
    )
    for row in prefix_sum_df.orderBy("key", "id").collect():
        assert row.total_before == running_totals[row.team]
        running_totals[row.team] += row.amount


def test_sample_size_is_capped_per_label(spark):
    docs_df = documents(spark, [(i, f"text {i}") for i in range(100)])
    labels_df = spark.range(100).selectExpr(
        "id AS doc_id", "CASE WHEN id < 90 THEN 0 WHEN id < 95 THEN 1 END AS label"
    )
    assert collect_sorted_rows(
        sample_examples(docs_df, labels_df, 20, 1).groupBy("label").count()
    ) == [(0, 20), (1, 5)]


def test_allocates_exact_word_budget_per_source(spark):
    sources = ["web"] * 60 + ["news"] * 10 + [None] * 20 + ["unweighted"] * 5
    rows = [(i, generate_text(i, 50), None, source) for i, source in enumerate(sources)]
    rows += [
        (200, generate_text(200, 60_000), None, "books"),
        (201, None, None, "blank"),
        (202, "", None, "web"),
    ]
    docs_df = documents(spark, rows)
    weights = [
        ("web", 1.0),
        ("news", 5.0),
        (None, 1.0),
        ("books", 20.0),
        ("blank", 9.0),
        ("absent", 9.0),
    ]
    sizes_df = document_sizes(docs_df)
    plan = plan_mix(
        sizes_df,
        make_df(spark, weights, WEIGHTS_SCHEMA),
        1000 + 22 * 1510,
        max_epochs=2,
    )
    targets = {
        "web": 1510,
        "news": 1000,
        None: 1510,
        "books": 30_200,
        "blank": 0,
        "unweighted": 0,
    }

    allocations = allocate_words(sizes_df, plan).collect()
    words_by_source = Counter()
    for row in allocations:
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 2 * row.size
        )
        words_by_source[row.source] += row.taken
    assert (
        words_by_source == targets
        and sum(row.taken % (row.size or 1) > 0 for row in allocations) == 3
    )

    mixed_df = mix_documents(docs_df, plan)
    words_by_doc = Counter()
    texts = {row[0]: row[1] for row in rows}
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text) and row.size == "size"
        words_by_doc[row.doc_id] += len(split_words(row.text))
    assert words_by_doc == {row.doc_id: row.taken for row in allocations if row.taken}


def test_oversized_budget_allocates_max_epochs_to_edge_case_rows(spark):
    sizes_df = document_sizes(documents(spark, make_edge_case_rows()))
    plan = plan_mix(
        sizes_df,
        make_df(spark, [("web", 1.0), ("books", 1.0), (None, 1.0)], WEIGHTS_SCHEMA),
        1e9,
        max_epochs=2,
    )
    expected = [(row[0], 2 * len(split_words(row[1]))) for row in make_edge_case_rows()]
    assert collect_sorted_rows(
        allocate_words(sizes_df, plan), "doc_id", "taken"
    ) == sorted(expected, key=repr)


def test_duplicate_rows_split_remaining_budget_evenly(spark):
    sizes_df = document_sizes(
        documents(spark, [(1, generate_text(1, 10), None, "web")] * 2)
    )
    plan = plan_mix(sizes_df, make_df(spark, [("web", 1.0)], WEIGHTS_SCHEMA), 66)
    assert collect_sorted_rows(allocate_words(sizes_df, plan), "taken") == [
        (33,),
        (33,),
    ]
