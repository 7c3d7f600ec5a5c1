"""Test closed syncmers against their definition, using hashes computed outside Spark."""

import random
from functools import reduce
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql.functions import col

from fuelstats.llm import syncmers
from fuelstats.llm.syncmers import SyncmerSettings
from fuelstats.sources.literal import literal_table
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    random_words,
    split_words,
)


def chained_hash(words):
    """Reproduce Spark's ``xxhash64`` over multiple strings."""
    unsigned = reduce(
        lambda seed, word: xxhash.xxh64_intdigest(word.encode(), seed), words, 42
    )
    return (unsigned ^ 2**63) - 2**63


@pytest.mark.parametrize(("k", "s"), [(8, 2), (5, 4), (7, 3), (4, 1)])
def test_anchors_match_closed_syncmer_definition(spark, k, s):
    rng = random.Random(14)
    texts = [
        " ".join(random_words(rng, size, 30)) for size in [*range(20), 300, 20_000]
    ]
    rows = assign_doc_ids([*EDGE_CASE_TEXTS, *texts]) + [(1, texts[15])] * 2
    actual = collect_rows(
        syncmers.fingerprint_documents(
            make_documents_df(spark, rows), SyncmerSettings(k, s)
        )
    )
    assert len(actual) == len(rows)
    kmer_hash_pairs = set()
    for doc_id, anchors, fingerprint in actual:
        words = split_words(dict(rows)[doc_id])
        smer_hashes = [
            chained_hash(words[pos : pos + s]) for pos in range(len(words) - s + 1)
        ]
        smer_windows = {
            pos: smer_hashes[pos : pos + k - s + 1] for pos in range(len(words) - k + 1)
        }
        syncmer_positions = [
            pos
            for pos, hashes in smer_windows.items()
            if min(hashes) in (hashes[0], hashes[-1])
        ]
        assert [anchor["position"] for anchor in anchors] == (syncmer_positions or [0])
        assert all(
            next_pos - pos <= k - s for pos, next_pos in pairwise(syncmer_positions)
        )
        assert fingerprint == " ".join(
            f"{anchor['hash'] % 2**64:X}" for anchor in anchors
        )
        kmer_hash_pairs |= {
            (tuple(words[pos : pos + k]), anchor["hash"])
            for pos, anchor in zip(syncmer_positions, anchors)
        }
    assert (
        len(kmer_hash_pairs)
        == len(dict(kmer_hash_pairs))
        == len({kmer_hash for _, kmer_hash in kmer_hash_pairs})
    )


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(15)
    original = random_words(rng, 3_000)
    unrelated = random_words(rng, 3_000)
    versions = [
        "\n".join(original),
        " ".join(original[:2_000] + unrelated[:1_000]),
        " ".join(unrelated),
        None,
    ]
    rows = [(" ".join(original), version, "clash") for version in versions] + [
        (None, " ", "clash")
    ]
    docs_df = literal_table(
        spark, rows, "text string, new_text string, fingerprint string"
    )
    actual = syncmers.compare_versions(docs_df, ["new"]).collect()
    assert [row.near_new for row in actual] == [
        1,
        pytest.approx(0.5, abs=0.04),
        0,
        0,
        1,
    ]
    assert [row.fingerprint == row.new_fingerprint for row in actual] == [1, 0, 0, 0, 1]


def test_shifted_passage_matches_at_constant_offset(spark):
    rng = random.Random(16)
    passage = random_words(rng, 100)
    row = (
        " ".join(random_words(rng, 10) + passage),
        " ".join(random_words(rng, 47) + passage + passage),
    )
    left_anchors, right_anchors = (
        SyncmerSettings().anchors(col(name)) for name in ("one", "other")
    )
    texts_df = literal_table(spark, [row], "one string, other string")
    (matches,) = texts_df.select(
        syncmers.matching_positions(left_anchors, right_anchors)
    ).first()
    assert len(matches) > 15
    assert {match.other_position - match.position for match in matches} == {37}


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = (
        syncmers.fingerprint_documents(docs_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))


def test_empty_input_returns_no_rows(spark):
    assert syncmers.fingerprint_documents(make_documents_df(spark, [])).count() == 0
