"""Tests for exact deduplication against an in-memory reference implementation."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, when

from fuelstats.llm import exact, queries
from tests.builders import settings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    split_words,
)


@pytest.mark.parametrize("counters", [1, 4, exact.DEFAULT_COUNTERS])
def test_deduplication_is_independent_of_number_of_counters(spark, counters):
    rng = random.Random(1)
    hot_texts = [
        rng.choice(["hot text", "hottext", "h o t\ttext ", "ho t\ntex t"])
        for _ in range(90)
    ]
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *hot_texts,
            *(f"text {rng.randrange(60)}" for _ in range(70)),
        ]
    )
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    expected = [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    ]
    marked = exact.mark_duplicates(make_documents_df(spark, rows), counters)
    assert_same_rows(collect_rows(marked.drop("digest")), expected)
    expected_ids = {min(group)[1] for group in groups.values()}
    deduplicated = exact.drop_duplicates(
        make_documents_df(spark, rows), counters
    ).select("doc_id", "text")
    assert_same_rows(
        collect_rows(deduplicated), [row for row in rows if row[0] in expected_ids]
    )


def test_heavy_hitter_duplicates_are_dropped_before_shuffle(spark):
    texts = [*["hot text"] * 300, *(f"text {i // 2}" for i in range(40))]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduplicated = exact.drop_duplicates(
            make_documents_df(spark, assign_doc_ids(texts)), counters=3
        )
        assert len(deduplicated.collect()) == 1 + 20
    plan_node = deduplicated._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() == 1 + 40


def test_finds_heavy_hitter_among_unique_digests(spark):
    digest = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    df = spark.range(60_000, numPartitions=2)
    df = df.select(digest.cast("binary").alias("digest"), col("id").alias("precedence"))
    assert collect_rows(exact.find_heavy_hitters(df, counters=3)) == [
        (b"hot", 20_000, 0)
    ]


@pytest.mark.parametrize("counters", [1, 100])
def test_deduplicates_identical_rows_and_preserves_columns(spark, counters):
    docs = make_documents_df(
        spark, [(1, "a b"), (1, "a b"), (2, "ab"), (3, "c"), (4, None), (5, "d")]
    )
    marked = (
        exact.mark_duplicates(docs, counters)
        .filter("keep_id = 1")
        .select("group_size", "kept")
    )
    assert sorted(collect_rows(marked)) == [(3, False), (3, False), (3, True)]
    deduplicated = exact.drop_duplicates(docs, counters)
    assert deduplicated.columns == docs.columns
    assert sorted(row[:2] for row in collect_rows(deduplicated)) == [
        (1, "a b"),
        (3, "c"),
        (4, None),
        (5, "d"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact.mark_duplicates(make_documents_df(spark, [])).count() == 0
    assert exact.drop_duplicates(make_documents_df(spark, [])).count() == 0
