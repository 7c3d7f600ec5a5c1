"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from fuelstats.llm import minhash, queries
from fuelstats.llm.components import connected_components
from fuelstats.llm.frames import select_keyed_texts
from fuelstats.llm.minhash import MinHashSettings
from fuelstats.sources.literal import literal_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_documents_df,
    split_lowercase_words,
    assign_doc_ids,
    random_words,
)


def brute_force(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = split_lowercase_words(text)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


@pytest.mark.parametrize(
    "method",
    [
        MinHashSettings(2),
        MinHashSettings(2, bits=1, tile_shingles=500),
        MinHashSettings(5, bits=4),
    ],
    ids=str,
)
def test_clusters_match_brute_force_near_threshold(spark, method):
    rng = random.Random(4)
    base = random_words(rng, 15 * method.shingle_words + 30)
    edit_chain = [random_words(rng, 90)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        apply_random_edits(rng, base, rng.randrange(9)) for _ in range(70)
    ] + edit_chain
    long_doc = random_words(rng, 20_000)
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 100),
        *(random_words(rng, rng.randrange(9), 3) for _ in range(30)),
    ]
    rows = assign_doc_ids([*EDGE_CASE_TEXTS, "LONE", "", *map(" ".join, texts)])
    rows += rows[-3:]
    result_df = minhash.mark_near_duplicates(make_documents_df(spark, rows), method)
    assert_same_rows(collect_rows(result_df), brute_force(rows, method.shingle_words))


@pytest.mark.parametrize("tile_shingles", [100, 1_000_000])
def test_links_near_duplicates_that_do_not_match_bucket_leader(spark, tile_shingles):
    shared_words = [f"s{i}" for i in range(200)]
    pair_words = {
        doc_id: [f"{doc_id // 2}-{i}" for i in range(4)] for doc_id in range(1, 8)
    }
    rows = [
        (doc_id, " ".join([*shared_words, *words, f"only{doc_id}"]))
        for doc_id, words in pair_words.items()
    ]
    method = MinHashSettings(
        1, min_percent=99, bands=1, band_rows=1, tile_shingles=tile_shingles
    )
    result_df = minhash.mark_near_duplicates(
        make_documents_df(spark, rows), method
    ).select("doc_id", "component_id")
    assert dict(collect_rows(result_df)) == {1: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6, 7: 6}


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "p q r"),
        (4, "p q r s"),
        (5, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = minhash.drop_near_duplicates(docs_df, MinHashSettings(shingle_words=1))
    assert deduped_df.columns == docs_df.columns
    assert sorted(row[0] for row in collect_rows(deduped_df)) == [1, 3, 4, 5]


def test_compares_all_texts_with_same_doc_id(spark):
    originals = [(1, "a b c d"), (1, "p q r s"), (4, "x y")]
    duplicates = [(2, "a b c d e"), (3, "p q r s t"), (4, "A B C D")]
    deduped_df = minhash.drop_near_duplicates(
        make_documents_df(spark, originals + duplicates),
        MinHashSettings(shingle_words=1),
    )
    assert sorted(row[:2] for row in collect_rows(deduped_df)) == originals


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_similarity_estimate_corrects_for_hash_collisions(spark, bits):
    method = MinHashSettings(shingle_words=1, bits=bits)
    rows = [
        (2 * pair + side, " ".join(f"{pair}-{word + 50 * side}" for word in range(100)))
        for pair in range(100)
        for side in (0, 1)
    ]
    pairs = minhash.compute_sketches(
        select_keyed_texts(make_documents_df(spark, rows)), method
    ).groupBy(expr("doc_id div 2"))
    pairs = pairs.agg(
        F.min("signature").alias("one"), F.max("signature").alias("other")
    )
    estimate = minhash.estimate_similarity(col("one"), col("other"), method)
    assert pairs.agg(avg(estimate)).first()[0] == pytest.approx(1 / 3, abs=0.02)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(100), 40)
    edges = [
        *pairwise(path),
        (7_000, 7_000),
        *((leaf, 999) for leaf in range(500, 900)),
    ]
    components_df = connected_components(
        literal_table(spark, edges, "one bigint, other bigint")
    )
    expected = dict.fromkeys(sorted(path)[1:], min(path))
    assert dict(collect_rows(components_df)) == expected | dict.fromkeys(
        [*range(501, 900), 999], 500
    )


def test_empty_input_returns_no_rows(spark):
    assert minhash.mark_near_duplicates(make_documents_df(spark, [])).count() == 0
