"""Test seed-and-extend substring deduplication against brute-force n-gram counts."""

import random
from collections import Counter
from itertools import groupby

import pytest

from fuelstats.llm import queries
from fuelstats.llm.substrings import (
    SubstringDedupSettings,
    remove_repeated_spans,
    deduplicate_substrings,
)
from fuelstats.sources.literal import literal_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_documents_df,
    assign_doc_ids,
    random_words,
    split_words,
)


def brute_force(rows, ngram_size):
    words_per_doc = [split_words(text) for _, text in rows]
    ngrams_per_doc = [
        list(zip(*(words[offset:] for offset in range(ngram_size))))
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(
        rows, words_per_doc, ngrams_per_doc, strict=True
    ):
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed_positions = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, remaining_words, len(words), len(removed_positions), spans


def assert_matches_brute_force(spark, rows, search):
    actual = collect_rows(remove_repeated_spans(make_documents_df(spark, rows), search))
    actual = [(doc_id, split_words(text), *rest) for doc_id, text, *rest in actual]
    assert_same_rows(actual, brute_force(rows, search.min_words))


@pytest.mark.parametrize("max_task_occurrences", [3, 10_000])
def test_detects_repeated_spans_of_varying_lengths(spark, max_task_occurrences):
    rng = random.Random(2)
    passage, texts = random_words(rng, 120), []
    for _ in range(60):
        start = rng.randrange(80)
        span = apply_random_edits(
            rng, passage[start : start + rng.randint(25, 70)], rng.randint(0, 2)
        )
        texts.append(
            random_words(rng, rng.randrange(30))
            + span
            + random_words(rng, rng.randrange(30))
        )
    for size in (34, 35, 36):
        span = random_words(rng, size)
        texts += [["one", *span, "end"], ["other", *span]]
    intra_doc_span = random_words(rng, 40)
    texts += [
        intra_doc_span + random_words(rng, 30_000) + intra_doc_span,
        ["la"] * 35,
        ["lo"] * 36,
    ]
    rows = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *(rng.choice([" ", "\n "]).join(words) for words in texts)]
    )
    duplicate_rows = [(7, " ".join(random_words(rng, 50)))] * 2
    assert_matches_brute_force(
        spark,
        rows + duplicate_rows,
        SubstringDedupSettings(max_task_occurrences=max_task_occurrences),
    )


@pytest.mark.parametrize(
    "search",
    [
        SubstringDedupSettings(12, 3),
        SubstringDedupSettings(12, 5, 40),
        SubstringDedupSettings(11, 11),
    ],
    ids=str,
)
def test_handles_ties_and_partial_matches_with_two_word_vocabulary(spark, search):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(50))) for _ in range(60)]
    assert_matches_brute_force(spark, assign_doc_ids(texts), search)


def test_preserves_columns_and_texts_without_duplicates(spark):
    docs_df = make_documents_df(
        spark, [(1, "x  y a b c\tz "), (2, "a b c"), (3, " clean\r\n text "), (4, None)]
    )
    deduped_df = deduplicate_substrings(docs_df, SubstringDedupSettings(3, 2))
    assert deduped_df.columns == docs_df.columns
    expected = [(1, "x  y\nz"), (3, " clean\r\n text "), (4, "")]
    assert sorted(row[:2] for row in collect_rows(deduped_df)) == expected


@pytest.mark.parametrize("max_task_occurrences", [2, 10_000])
def test_treats_texts_with_same_doc_id_as_separate_documents(
    spark, max_task_occurrences
):
    rng = random.Random(21)
    rows = [
        (n % 4, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(30)
    ]
    assert_matches_brute_force(
        spark, rows, SubstringDedupSettings(7, 3, max_task_occurrences)
    )


def test_deduplicated_text_maps_back_to_source_row(spark):
    rows = [
        (1, "p a b c", ["first"]),
        (1, "a b c q r", None),
        (2, "s", []),
        (2, "s", ["again"]),
    ]
    docs_df = literal_table(spark, rows, "doc_id int, text string, tags array<string>")
    deduped_df = deduplicate_substrings(docs_df, SubstringDedupSettings(3, 2))
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_rows(deduped_df), [(1, "p", ["first"]), (1, "q r", None), *rows[2:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).count() == 0
