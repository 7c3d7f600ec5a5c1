"""Test the filtered similarity join against a brute-force comparison with all earlier lines."""

import random

import numpy as np
import pytest

from fuelstats.llm import queries, set_filters
from fuelstats.llm.frames import TEXT_KEY, select_keyed_texts, salted_join
from fuelstats.llm.lines import LineDedupSettings, drop_similar_lines
from fuelstats.operators.joins import MAX_BROADCAST_KEYS_SETTING
from tests.builders import settings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_documents_df,
    split_lowercase_words,
    assign_doc_ids,
    random_words,
)


def brute_force(rows, min_percent):
    seen_word_sets, results = set(), {}
    for doc_id, text in sorted(set(rows)):
        lines, removed = (text or "").split("\n"), []
        for line_number, line in enumerate(lines):
            if words := frozenset(split_lowercase_words(line)):
                overlaps = (
                    (len(words & seen), len(words) + len(seen))
                    for seen in seen_word_sets
                )
                if any(
                    100 * common >= min_percent * (total - common)
                    for common, total in overlaps
                ):
                    removed.append(line_number)
                seen_word_sets.add(words)
        deduped_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        results[doc_id] = (doc_id, deduped_text, len(lines), len(removed), removed)
    return [results[doc_id] for doc_id, _ in rows]


@pytest.mark.parametrize(
    "search",
    [
        LineDedupSettings(),
        LineDedupSettings(80, counters=97, task_postings=60),
        LineDedupSettings(50),
        LineDedupSettings(100),
    ],
    ids=str,
)
def test_line_dedup_matches_brute_force_near_threshold(spark, search):
    rng = random.Random(6)
    lines = [random_words(rng, rng.randrange(12), 14) for _ in range(150)]
    for size in (5, 9, 20, 70, 85, 190, 900):
        base = random_words(rng, size)
        lines += [
            apply_random_edits(rng, base, rng.randrange(2 + size // 3))
            for _ in range(40)
        ]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[start : start + 7])) for start in range(0, 430, 7)
    ]
    rows = assign_doc_ids([*EDGE_CASE_TEXTS, "LONE\r\nlone lone", *texts])
    rows += rows[-2:]
    result_df = drop_similar_lines(make_documents_df(spark, rows), search)
    assert_same_rows(collect_rows(result_df), brute_force(rows, search.min_percent))


def test_deduplicates_lines_across_texts_with_same_doc_id(spark):
    rng = random.Random(22)
    lines = [" ".join(random_words(rng, rng.randrange(12), 14)) for _ in range(200)]
    docs_df = make_documents_df(
        spark, [(n % 3, "\n".join(rng.sample(lines, 1 + n))) for n in range(15)]
    )
    sorted_rows = collect_rows(select_keyed_texts(docs_df).orderBy(*TEXT_KEY))
    results = brute_force(
        [(index, row[1]) for index, row in enumerate(sorted_rows)], 80
    )
    expected = [(sorted_rows[index][0], *result) for index, *result in results]
    assert_same_rows(collect_rows(drop_similar_lines(docs_df)), expected)


def test_candidate_quota_avoids_all_pairs_expansion():
    postings = np.zeros(3_000, set_filters.POSTING)
    postings["role"] = set_filters.PROBE | set_filters.INDEX
    postings["doc_id"] = np.arange(len(postings))
    postings["size"] = postings["rest"] = 20
    later, earlier, unfinished = set_filters.find_candidate_pairs(postings, 80, quota=1)
    assert sorted(later) == list(range(1, 3_000))
    assert (earlier < later).all()
    assert list(unfinished) == list(range(2, 3_000))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " \n")]], ids=["no rows", "no words"]
)
def test_removes_no_lines_from_empty_or_blank_corpus(spark, rows):
    assert_same_rows(
        collect_rows(drop_similar_lines(make_documents_df(spark, rows))),
        brute_force(rows, 80),
    )


@pytest.mark.parametrize(("limit", "shuffled"), [("100", False), ("1", True)])
def test_shuffles_word_sets_only_above_broadcast_limit(
    spark, monkeypatch, limit, shuffled
):
    join_calls = []
    monkeypatch.setattr(
        "fuelstats.llm.lines.salted_join",
        lambda *args: join_calls.append(args) or salted_join(*args),
    )
    rows = assign_doc_ids(["a b c d e\nf g", "h\na b c d"])
    with settings(spark, {MAX_BROADCAST_KEYS_SETTING: limit}):
        assert_same_rows(
            collect_rows(drop_similar_lines(make_documents_df(spark, rows))),
            brute_force(rows, 80),
        )
    assert bool(join_calls) == shuffled
